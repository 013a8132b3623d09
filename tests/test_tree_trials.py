from itertools import product

import numpy as np
import pytest

from mikomi.models import forest, tree_trials
from mikomi.models.tree_trials import Fold, grow_forests, compute_holdout_errors
from mikomi.models.trees import Forest, ForestParams, grow_forest

SEED = 5
GRID = [
    ForestParams(*values)
    for values in product((0, 2, None), (1, 2, 4), (2, 10), (3, 8))
]


def trial(n_train, n_holdout=4):
    rng = np.random.default_rng(n_train)
    n = n_train + n_holdout
    x = np.column_stack(
        [np.full(n, 2.0), rng.normal(size=(n, 3)), rng.integers(3, size=n)]
    )
    y = 1e5 * (3 + 2 * x[:, 1] + x[:, 4] + 0.3 * rng.normal(size=n))
    return Fold(x[:n_train], y[:n_train], x[n_train:], y[n_train:])


def reference_holdout_mse(fold, params):
    predicted = grow_forest(fold.x, fold.y, params, SEED).predict(fold.held_x)
    return np.square(predicted - fold.held_y).mean()


@pytest.mark.parametrize(("rows_at_once", "nodes_at_once"), [(10_000, 10_000), (60, 5)])
def test_batched_holdout_errors_match_individual_fits(
    monkeypatch, rows_at_once, nodes_at_once
):
    monkeypatch.setattr(tree_trials, "_ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(tree_trials, "_NODES_AT_ONCE", nodes_at_once)
    base_fold = trial(20)
    folds = [
        *(
            trial(n_train, n_holdout)
            for n_train, n_holdout in [(1, 1), (6, 2), (45, 11), (300, 70)]
        ),
        base_fold._replace(x=np.zeros_like(base_fold.x)),
        base_fold._replace(x=base_fold.x.round()),
        base_fold._replace(x=base_fold.x * 1e-7),
        base_fold._replace(x=base_fold.x[:, [1, 1, 2, 2, 3]]),
        base_fold._replace(y=np.full(20, 0.1)),
        base_fold._replace(y=np.where(np.arange(20) == 7, 1e17, base_fold.y)),
    ]
    expected = [
        [reference_holdout_mse(fold, params) for params in GRID] for fold in folds
    ]
    assert compute_holdout_errors(folds, GRID, SEED) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_split_work_is_shared_across_series_and_leaf_sizes(monkeypatch):
    original_split = tree_trials._FoldBatch._split
    split_sizes = []

    def split_spy(batch, nodes, measures):
        split_sizes.append(nodes.members.size)
        return original_split(batch, nodes, measures)

    def record_splits(folds, leaf_sizes):
        split_sizes.clear()
        compute_holdout_errors(
            folds, [ForestParams(min_leaf=size) for size in leaf_sizes], SEED
        )
        return list(split_sizes)

    monkeypatch.setattr(tree_trials._FoldBatch, "_split", split_spy)
    folds, leaf_sizes = [trial(40)], (1, 2, 4)
    assert sum(record_splits(folds, leaf_sizes)) < 0.7 * sum(
        sum(record_splits(folds, [size])) for size in leaf_sizes
    )
    assert len(record_splits(folds * 5, leaf_sizes)) == len(
        record_splits(folds, leaf_sizes)
    )


@pytest.mark.parametrize(("rows_at_once", "nodes_at_once"), [(10_000, 10_000), (60, 5)])
def test_batched_forests_match_individual_fits(
    monkeypatch, rows_at_once, nodes_at_once
):
    monkeypatch.setattr(tree_trials, "_ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(tree_trials, "_NODES_AT_ONCE", nodes_at_once)
    x, y, x_test, _ = trial(20, 30)
    datasets = [
        *(trial(n_train)[:2] for n_train in (1, 6, 45, 130)),
        *(
            (edge_case_x, y)
            for edge_case_x in (
                np.zeros_like(x),
                x.round(),
                x * 1e-7,
                x[:, [1, 1, 2, 2, 3]],
            )
        ),
        *(
            (x, edge_case_y)
            for edge_case_y in (
                np.full(20, 0.1),
                np.where(np.arange(20) == 7, 1e17, y),
                y / 1e200,
            )
        ),
    ]
    series, param_sets = zip(*product(datasets, GRID))
    for dataset, params, batched in zip(
        series, param_sets, grow_forests(series, param_sets, SEED)
    ):
        reference = grow_forest(*dataset, params, SEED)
        nodes = (
            sorted(zip(model.feature, model.threshold, model.size))
            for model in (batched, reference)
        )
        assert next(nodes) == next(nodes)
        assert batched.predict(x_test) == pytest.approx(
            reference.predict(x_test), rel=1e-12, abs=0
        )
        assert batched.importance(5) == pytest.approx(reference.importance(5), abs=1e-9)


def test_forest_is_independent_of_other_series_in_batch():
    series = [trial(n)[:2] for n in (30, 9, 50)]
    param_sets = [ForestParams(), GRID[-1], ForestParams(5, 2)]
    for dataset, params, batched in zip(
        series, param_sets, grow_forests(series, param_sets, SEED)
    ):
        np.testing.assert_equal(
            tuple(batched), tuple(grow_forests([dataset], [params], SEED)[0])
        )


def test_batch_supports_different_feature_counts():
    x, y, x_test, _ = trial(20)
    feature_counts = (5, 3, 4, 3)
    params = ForestParams(n_trees=8)
    forests = grow_forests(
        [(x[:, :n], y) for n in feature_counts], [params] * len(feature_counts), SEED
    )
    for n, batched in zip(feature_counts, forests):
        reference = grow_forest(x[:, :n], y, params, SEED)
        assert batched.predict(x_test[:, :n]) == pytest.approx(
            reference.predict(x_test[:, :n])
        )


def test_fit_and_forecast_are_vectorized_across_series(monkeypatch):
    calls, (x, y, _, _) = [], trial(40)

    def spy_on(cls, name):
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    def fit_batch(factors):
        calls.clear()
        forecast_args = (x[-1], np.zeros(5), np.ones(5), 2, 12)
        rows = [
            (x, y * factor, 32, ForestParams()._asdict(), *forecast_args)
            for factor in factors
        ]
        fits = forest._fit_forest_batch(rows, SEED, keep_trees=False)
        call_counts = calls.count("_split"), calls.count("predict") - len(rows)
        return [list(fit["forecasts"]) for fit in fits], call_counts

    spy_on(tree_trials._FoldBatch, "_split")
    spy_on(Forest, "predict")
    factors = [2.0**-power for power in range(17, 22)]
    batch_forecasts, call_counts = fit_batch(factors)
    assert [fit_batch([factor]) for factor in factors] == [
        ([forecast], call_counts) for forecast in batch_forecasts
    ]


def test_batcher_sort_matches_numpy_across_node_sizes():
    for size in range(1, 67):
        keys = np.random.default_rng(size).integers(
            500, size=(size, 2, 600), dtype=np.uint16
        )
        assert (tree_trials._batcher_sort(keys.copy()) == np.sort(keys, axis=0)).all()
