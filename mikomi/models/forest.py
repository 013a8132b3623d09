"""Per-series random forests trained on lags and feature means.

Spark builds, splits and standardises the feature tables and packs each into a *training set*: one
row per series, whose size depends only on its number of months. Tuning explodes the training sets
by fold, aggregates the fold errors and ranks the hyperparameter settings. Only tree fitting and
prediction run in NumPy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.functions.aggregates import collect_sorted
from mikomi.functions.months import month_start_ahead
from mikomi.functions.numbers import array_mean
from mikomi.models.packed import join_series, map_series_batched
from mikomi.models.tree_trials import Fold, grow_forests, compute_holdout_errors
from mikomi.models.trees import Forest, ForestParams, stack_forests
from mikomi.operators.training import TrainingConfig, scaler_aggregates, standardized
from mikomi.session import materialize, spread

SEED = 42
DEFAULT_PARAMS = ForestParams()

# Grid search candidates for each hyperparameter.
GRID_VALUES = {
    "max_depth": (10, 20, None),
    "min_leaf": (1, 2, 4),
    "min_split": (2, 5, 10),
    "n_trees": (50, 100, 200),
}
GRID = tuple(
    ForestParams(*values)
    for values in product(*map(GRID_VALUES.get, ForestParams._fields))
)

# Tuning this many series takes about a minute on one core.
_SERIES_PER_TASK = 2_000
_FOLDS_PER_BATCH = 5_000
_FORESTS_PER_BATCH = 128

# Columns to persist in order to forecast with a fitted forest later.
MODEL_COLUMNS = (
    "features",
    "n_lags",
    "center",
    "scale",
    "trees",
    "origin_ds",
    "origin",
)

_RECURSION_INPUTS = ("origin", "center", "scale", "n_lags")
_TREES_SCHEMA = """struct<n_trees: int, feature: array<smallint>, threshold: array<double>,
    child: array<int>, value: array<double>>"""


def build_training_sets(
    split_df: DataFrame,
    key: str,
    config: TrainingConfig,
    from_training_end: bool = False,
) -> DataFrame:
    """Pack the output of :func:`~mikomi.operators.training.split_train_test` into a row per series.

    ``ds``, ``y`` and the standardised inputs ``x`` are arrays ordered by month, starting with the
    ``n_train`` training months; ``fold`` covers only those. Forecasts start after ``origin_ds``
    from the unscaled inputs in ``origin``. The forecast origin is the last month, or the last
    training month if ``from_training_end`` is set.
    """
    is_origin_candidate = F.col("is_train") if from_training_end else F.lit(True)
    origin_ds = F.when(is_origin_candidate, F.col("ds"))
    packed = split_df.groupBy(key).agg(
        F.max("ds").alias("last_ds"),
        F.count_if("is_train").cast("int").alias("n_train"),
        F.count_if(~F.col("is_train")).cast("int").alias("n_test"),
        F.max(origin_ds).alias("origin_ds"),
        F.max_by(F.array(*config.next_inputs), origin_ds).alias("origin"),
        *scaler_aggregates(config.inputs, damp_constants=True),
        collect_sorted(
            "ds", "y", "fold", F.array(*config.inputs).alias("inputs")
        ).alias("months"),
    )
    return packed.withColumns(
        {
            "ds": F.col("months.ds"),
            "y": F.col("months.y"),
            "x": F.transform("months.inputs", standardized),
            "fold": F.array_compact("months.fold"),
            "features": F.lit(config.inputs),
            "n_lags": F.lit(config.n_lags),
        }
    ).drop("months")


def score_grid(
    training_sets: DataFrame,
    key: str,
    grid: Sequence[ForestParams] = GRID,
    seed: int = SEED,
    min_tasks: int = 1,
) -> DataFrame:
    """Cross-validate every setting for every series; ``setting_id`` is the 1-based ``grid`` index.

    ``is_best`` marks each series' lowest ``mean_mse``, with ties going to the earlier setting.
    """
    folds = training_sets.withColumn("held_out", F.explode(F.array_distinct("fold")))
    errors = map_series_batched(
        spread(folds, key, "held_out", min_tasks=min_tasks),
        partial(_compute_fold_errors, grid=grid, seed=seed),
        arguments=["x", "y", "fold", "held_out"],
        returns="size int, mse array<double>",
        keep=[key, "held_out"],
        at_once=_FOLDS_PER_BATCH,
    )
    settings = F.expr(f"array({', '.join(map(_params_to_sql, grid))})")
    rank_window = Window.partitionBy(key).orderBy("mean_mse", "setting_id")
    return (
        errors.groupBy(key)
        .agg(collect_sorted("held_out", "size", "mse").alias("folds"))
        .select(key, "folds", F.posexplode(settings).alias("place", "setting"))
        .select(
            key,
            (F.col("place") + 1).alias("setting_id"),
            "setting.*",
            F.col("folds.size").alias("fold_sizes"),
            F.transform("folds", lambda fold: F.get(fold["mse"], "place")).alias(
                "fold_mse"
            ),
        )
        .withColumn("mean_mse", array_mean("fold_mse"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def with_best_params(
    training_sets: DataFrame,
    key: str,
    grid: Sequence[ForestParams] = GRID,
    seed: int = SEED,
) -> DataFrame:
    """Add the ``setting`` with the lowest cross-validation error to each training set."""
    training_sets = materialize(training_sets)
    best_params = score_grid(
        training_sets, key, grid, seed, training_sets.count() // _SERIES_PER_TASK
    ).filter("is_best")
    return join_series(
        training_sets,
        best_params.select(key, F.struct(*ForestParams._fields).alias("setting")),
        key,
    )


def with_params(
    training_sets: DataFrame, setting: ForestParams = DEFAULT_PARAMS
) -> DataFrame:
    """Add the same hyperparameter ``setting`` to every training set."""
    return training_sets.withColumn("setting", F.expr(_params_to_sql(setting)))


def fit_forests(
    training_sets: DataFrame,
    key: str,
    horizon: Column | int = 0,
    keep_trees: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Fit a forest to each training set using the hyperparameters in its ``setting`` column.

    Adds ``test_predictions`` from the test months' observed inputs, ``horizon`` recursive
    ``forecasts``, each feature's ``importance`` and, if ``keep_trees`` is set, the ``trees``.
    """
    fitted = map_series_batched(
        spread(training_sets, key).withColumn("horizon", F.lit(horizon)),
        partial(_fit_forest_batch, seed=seed, keep_trees=keep_trees),
        arguments=["x", "y", "n_train", "setting", *_RECURSION_INPUTS, "horizon"],
        returns=f"""test_predictions array<double>, forecasts array<double>,
            importance array<double>, trees {_TREES_SCHEMA}""",
        keep=[
            column for column in training_sets.columns if column not in ("x", "fold")
        ],
        at_once=_FORESTS_PER_BATCH,
    )
    return fitted if keep_trees else fitted.drop("trees")


def forecast_stored(models: DataFrame, key: str, horizon: int) -> DataFrame:
    """Return ``origin_ds`` and recursive ``forecasts`` using only the stored ``MODEL_COLUMNS``."""

    def forecast_batch(rows: list[tuple]) -> list[dict]:
        requests = [
            (Forest(**trees), *recursion_inputs, horizon)
            for trees, *recursion_inputs in rows
        ]
        return [
            {"forecasts": forecasts} for forecasts in _forecast_recursively(requests)
        ]

    return map_series_batched(
        models,
        forecast_batch,
        arguments=["trees", *_RECURSION_INPUTS],
        returns="forecasts array<double>",
        keep=[key, "origin_ds"],
        at_once=_FORESTS_PER_BATCH,
    )


def holdout_slice(column: str) -> Column:
    """Slice a training set's ``ds`` or ``y`` array to the test months."""
    return F.slice(column, F.col("n_train") + 1, F.col("n_test"))


def holdout_predictions(fitted: DataFrame, key: str) -> DataFrame:
    """Return actual ``y`` and predicted ``yhat`` per test month, with the min and max test ``y``."""
    test_points = F.arrays_zip(
        holdout_slice("ds"), holdout_slice("y"), "test_predictions"
    )
    return fitted.select(
        key,
        F.inline(test_points).alias("test_ds", "test_y", "yhat"),
        F.array_min(holdout_slice("y")).alias("line_min"),
        F.array_max(holdout_slice("y")).alias("line_max"),
    ).withColumnsRenamed({"test_ds": "ds", "test_y": "y"})


def explode_forecasts(fitted: DataFrame, key: str) -> DataFrame:
    """Return one row per series and forecast ``step``, with its month ``ds`` and value ``yhat``."""
    exploded = fitted.select(
        key, "origin_ds", F.posexplode("forecasts").alias("place", "yhat")
    )
    step = F.col("place") + 1
    ds = month_start_ahead("origin_ds", step)
    return exploded.select(key, step.alias("step"), ds.alias("ds"), "yhat")


def build_timeline(fitted: DataFrame, key: str) -> DataFrame:
    """Return each series' 'actual', 'test' and 'future' points in long format, tagged by ``kind``."""
    null_double = F.lit(None).cast("double")

    def make_point(kind: str, ds: Column, y: Column, yhat: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), ds.alias("ds"), y.alias("y"), yhat.alias("yhat")
        )

    def make_actual_point(ds: Column, y: Column) -> Column:
        return make_point("actual", ds, y, null_double)

    def make_test_point(yhat: Column, index: Column) -> Column:
        month_index = F.col("n_train") + index
        return make_point(
            "test", F.get("ds", month_index), F.get("y", month_index), yhat
        )

    def make_future_point(yhat: Column, index: Column) -> Column:
        return make_point(
            "future", month_start_ahead("origin_ds", index + 1), null_double, yhat
        )

    points = F.concat(
        F.zip_with("ds", "y", make_actual_point),
        F.transform("test_predictions", make_test_point),
        F.transform("forecasts", make_future_point),
    )
    return fitted.select(key, points.alias("points")).select(key, F.inline("points"))


def rank_feature_importance(fitted: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per series and ``feature``, ranked by ``importance`` and then by name."""

    def make_entry(importance: Column, feature: Column) -> Column:
        return F.struct(
            -importance, feature.alias("feature"), importance.alias("importance")
        )

    ranked = F.sort_array(F.zip_with("importance", "features", make_entry))
    return fitted.select(
        *keep_columns, F.posexplode(ranked).alias("place", "entry")
    ).select(
        *keep_columns,
        "entry.feature",
        "entry.importance",
        (F.col("place") + 1).alias("rank"),
    )


def _params_to_sql(setting: ForestParams) -> str:
    values = ("NULL" if value is None else int(value) for value in setting)
    fields = (
        f"int({value}) AS {name}" for name, value in zip(ForestParams._fields, values)
    )
    return f"struct({', '.join(fields)})"


def _compute_fold_errors(
    folds: list[tuple], grid: Sequence[ForestParams], seed: int
) -> list[dict]:
    """Compute the MSE of every setting on each fold. Folds may come from different series."""
    splits = []
    for x, y, fold_ids, holdout_fold in folds:
        train_idx = np.flatnonzero(fold_ids != holdout_fold)
        holdout_idx = np.flatnonzero(fold_ids == holdout_fold)
        splits.append(Fold(x[train_idx], y[train_idx], x[holdout_idx], y[holdout_idx]))
    errors = compute_holdout_errors(splits, grid, seed)
    return [
        {"size": len(split.held_y), "mse": mse} for split, mse in zip(splits, errors)
    ]


def _fit_forest_batch(rows: list[tuple], seed: int, keep_trees: bool) -> list[dict]:
    train_data = [(x[:n_train], y[:n_train]) for x, y, n_train, *_ in rows]
    forests = grow_forests(train_data, [ForestParams(**row[3]) for row in rows], seed)
    batch_forecasts = _forecast_recursively(
        [(forest, *row[4:]) for forest, row in zip(forests, rows)]
    )
    return [
        {
            "test_predictions": forest.predict(x[n_train:]),
            "forecasts": forecasts,
            "importance": forest.importance(x.shape[1]),
            "trees": forest._asdict() if keep_trees else None,
        }
        for forest, forecasts, (x, _, n_train, *_) in zip(
            forests, batch_forecasts, rows
        )
    ]


def _forecast_recursively(requests: list[tuple]) -> list[np.ndarray]:
    """Forecast month by month, feeding each prediction back as lag 1. Non-lag inputs stay constant.

    Each request holds a forest, its ``_RECURSION_INPUTS`` and a horizon. Requests with the same
    shape are batched together.
    """
    indices_by_shape = defaultdict(list)
    forecasts = {}
    for index, (forest, origin, _, _, n_lags, horizon) in enumerate(requests):
        indices_by_shape[forest.n_trees, len(origin), n_lags, horizon].append(index)
    for (_, _, n_lags, horizon), indices in indices_by_shape.items():
        forests, *recursion_inputs = zip(*(requests[index][:4] for index in indices))
        (forest, first_roots), (inputs, center, scale) = stack_forests(forests), map(
            np.array, recursion_inputs
        )
        predictions = np.empty((len(indices), max(horizon, 0)))
        for step_predictions in predictions.T:
            step_predictions[:] = forest.predict((inputs - center) / scale, first_roots)
            inputs[:, :n_lags] = np.column_stack(
                [step_predictions, inputs[:, : n_lags - 1]]
            )
        forecasts.update(zip(indices, predictions))
    return [forecasts[index] for index in range(len(requests))]
