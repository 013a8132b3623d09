import numpy as np
import pytest

from mikomi.models.trees import ForestParams, grow_forest

SEED = 5


@pytest.fixture
def data():
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=(40, 3)), rng.integers(3, size=40), np.full(40, 2.0)]
    )
    x = x.astype(np.float32).astype(float)
    return x, 1e5 * (3 + 2 * x[:, 0] + x[:, 3] + 0.3 * rng.normal(size=40))


def squared_error(y):
    return ((y - y.mean()) ** 2).sum()


def brute_force_best_gain(x, y, rows, min_leaf):
    """Return the maximum gain over all valid splits of the bootstrapped ``rows``."""
    gains = [0.0]
    for column in x[rows].T:
        for threshold in np.unique(column)[:-1]:
            children = rows[column <= threshold], rows[column > threshold]
            if min(len(set(child_rows)) for child_rows in children) >= min_leaf:
                gains.append(
                    squared_error(y[rows])
                    - sum(squared_error(y[child_rows]) for child_rows in children)
                )
    return max(gains)


@pytest.mark.parametrize(
    "setting",
    [
        ForestParams(None, 1, 2, 6),
        ForestParams(3, 2, 5, 6),
        ForestParams(None, 4, 10, 6),
    ],
    ids=str,
)
def test_every_split_maximizes_gain(data, setting):
    x, y = data
    forest = grow_forest(x, y, setting, SEED)

    def check_subtree(node, rows, depth):
        assert forest.value[node] == pytest.approx(y[rows].mean())
        assert forest.size[node] == len(set(rows)) >= setting.min_leaf
        can_split = depth != setting.max_depth and len(set(rows)) >= setting.min_split
        gain = brute_force_best_gain(x, y, rows, setting.min_leaf) if can_split else 0
        assert forest.gain[node] == pytest.approx(gain)
        assert (forest.child[node] != node) == (gain > 0)
        if gain:
            is_left = x[rows, forest.feature[node]] <= forest.threshold[node]
            children = rows[is_left], rows[~is_left]
            residual_error = sum(
                squared_error(y[child_rows]) for child_rows in children
            )
            assert squared_error(y[rows]) - residual_error == pytest.approx(gain)
            for offset, child_rows in enumerate(children):
                check_subtree(forest.child[node] + offset, child_rows, depth + 1)

    bootstrap_samples = np.random.default_rng(SEED).integers(
        len(y), size=(setting.n_trees, len(y))
    )
    for tree, sample in enumerate(bootstrap_samples):
        check_subtree(tree, sample, 0)


def test_importance_identifies_predictive_feature_and_ignores_constants(data):
    x, y = data
    x[:, 4] += 1e-15 * np.arange(len(y))
    importance = grow_forest(x, y, ForestParams(), SEED).importance(5)
    assert importance.sum() == pytest.approx(1)
    assert importance[0] > 0.6 and importance[4] == 0


def test_duplicate_features_have_similar_importance(data):
    x, y = data
    importance = grow_forest(
        x[:, [0, 0]], y, ForestParams(n_trees=400), SEED
    ).importance(2)
    assert importance == pytest.approx([0.5, 0.5], abs=0.1)


@pytest.mark.parametrize("constant", ["features", "target"])
def test_constant_features_or_target_produce_no_splits(data, constant):
    x, y = data
    x, y = (
        (np.zeros_like(x), y) if constant == "features" else (x, np.full(len(y), 0.1))
    )
    forest = grow_forest(x, y, ForestParams(n_trees=30), SEED)
    assert len(forest.value) == 30 and not forest.importance(5).any()
    assert y.min() <= forest.predict(x).min() == forest.predict(x).max() <= y.max()


def test_extreme_outlier_does_not_reduce_leaf_precision(data):
    x, y = data
    y[7] = 1e17
    forest = grow_forest(x, y, ForestParams(n_trees=20), SEED)
    is_leaf = forest.child == np.arange(len(forest.child))
    assert set(forest.value[is_leaf]) <= set(y)
