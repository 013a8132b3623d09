"""Random forest jobs: one tuned model per series, or one pooled model for all shops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.functions.accuracy import array_accuracy_metrics
from mikomi.functions.numbers import rounded, truncated
from mikomi.models import forest, pooled_forest
from mikomi.models.trees import ForestParams
from mikomi.operators.series import HORIZON, monthly_series
from mikomi.operators.training import (
    TrainingConfig,
    get_skipped_series,
    split_train_test,
)
from mikomi.plans.layout import (
    BY_SHOP,
    FORECAST_HEADERS,
    IMPORTANCE_HEADERS,
    Grain,
    publish_performance,
)
from mikomi.schema import SHOP
from mikomi.session import materialize, run_concurrently
from mikomi.sources.output import Output


def forecast_with_forests(
    df: DataFrame,
    grain: Grain,
    output: Output,
    config: TrainingConfig,
    horizon: int = HORIZON,
    grid: Sequence[ForestParams] = forest.GRID,
) -> DataFrame:
    """Tune, evaluate and forecast with one forest per series, and return one result row for each.

    Publishes, with the prefix ``rf_<grain>_``: ``models`` (trees and scalers), ``performance``,
    ``forecast``, ``feature_importance``, ``timeline`` (for charts) and ``skipped``. Features that
    are missing from ``df`` or are not numeric are ignored.
    """
    key, prefix, config = grain.key, f"rf_{grain.name}", config.restricted_to(df)
    series = materialize(monthly_series(df, key, config.features))
    training_sets = forest.build_training_sets(
        split_train_test(series, key, config), key, config
    )
    tuned_df = forest.with_best_params(training_sets, key, grid)
    fitted_df = forest.fit_forests(tuned_df, key, horizon, keep_trees=True)
    models = output.write(f"{prefix}_models", fitted_df)
    results = models.select(
        key,
        "last_ds",
        "n_train",
        "n_test",
        *(
            f"setting.{name}"
            for name in ("n_trees", "max_depth", "min_split", "min_leaf")
        ),
        "test_predictions",
        *array_accuracy_metrics(forest.holdout_slice("y"), "test_predictions"),
        F.transform("forecasts", truncated).alias("forecasts"),
    )
    importance = forest.rank_feature_importance(models, key)
    run_concurrently(
        output.spark,
        [
            lambda: publish_performance(output, prefix, results, horizon),
            lambda: _publish_forecasts(output, prefix, grain, models),
            lambda: publish_importance(output, grain, importance),
            lambda: output.write(
                f"{prefix}_timeline", forest.build_timeline(models, key)
            ),
            lambda: output.write_csv(
                f"{prefix}_skipped", get_skipped_series(series, key, config)
            ),
        ],
    )
    return results


def publish_importance(output: Output, grain: Grain, importance: DataFrame) -> None:
    """Write each series' feature importances as CSV, in descending order."""
    table_name = f"rf_{grain.name}_feature_importance"
    grain.publish(output, table_name, importance, "rank", IMPORTANCE_HEADERS)


def backtest_saved_forests(
    df: DataFrame,
    key: str,
    output: Output,
    config: TrainingConfig,
    horizon: int = HORIZON,
) -> DataFrame:
    """Save untuned forests as ``backtest_models``, reload and forecast from the training cutoff.

    Each step has the actual ``y`` (if available), ``yhat`` from the reloaded model, and
    ``yhat_unsaved`` from the same model before it was saved.
    """
    series = materialize(monthly_series(df, key, config.features))
    split_df = split_train_test(series, key, config)
    training_sets = forest.with_params(
        forest.build_training_sets(split_df, key, config, from_training_end=True)
    )
    fitted_df = materialize(
        forest.fit_forests(training_sets, key, horizon, keep_trees=True)
    )
    saved_models = output.write(
        "backtest_models", fitted_df.select(key, *forest.MODEL_COLUMNS)
    )
    pre_save_forecasts = forest.explode_forecasts(fitted_df, key).withColumnRenamed(
        "yhat", "yhat_unsaved"
    )
    return (
        forest.explode_forecasts(
            forest.forecast_stored(saved_models, key, horizon), key
        )
        .join(pre_save_forecasts.drop("step"), [key, "ds"])
        .join(series, [key, "ds"], "left")
        .select(key, "step", "ds", "y", "yhat", "yhat_unsaved")
    )


def forecast_with_pooled_forest(
    df: DataFrame,
    output: Output,
    config: TrainingConfig,
    horizon: int = HORIZON,
    params: pooled_forest.PooledSetting = pooled_forest.DEFAULT,
) -> DataFrame:
    """Train, evaluate and forecast with one forest for all shops; return one result row per shop.

    Publishes, with the prefix ``pooled_``: ``model`` (in MLlib format), ``levels``, ``results``,
    ``forecast`` and ``feature_importance``. The results are empty if no shop has enough history.
    """
    series = monthly_series(df, SHOP, config.features)
    normalized_df = pooled_forest.levelled_rows(
        split_train_test(series, SHOP, config), SHOP, config
    )
    if normalized_df.isEmpty():
        schema = f"""{SHOP} string, last_ds date, n_train int, n_test int, level double,
            test_predictions array<double>, mae double, forecasts array<double>"""
        return output.write("pooled_results", output.spark.createDataFrame([], schema))

    model = pooled_forest.train(normalized_df.filter("is_train"), config, params)
    joined_df = pooled_forest.forecast(
        model, normalized_df, SHOP, config, horizon
    ).join(pooled_forest.holdout_results(model, normalized_df, SHOP, config), SHOP)
    columns = (
        "last_ds",
        "n_train",
        "n_test",
        "level",
        "test_predictions",
        "mae",
        "forecasts",
    )
    results = output.write("pooled_results", joined_df.select(SHOP, *columns))
    raw_importance = output.spark.range(1, numPartitions=1).select(
        F.lit(config.inputs).alias("features"),
        F.lit(model.featureImportances.toArray().tolist()).alias("importance"),
    )
    importance = (
        forest.rank_feature_importance(raw_importance)
        .drop("rank")
        .toDF(*IMPORTANCE_HEADERS.values())
    )
    forecasts = results.withColumnRenamed("last_ds", "origin_ds")

    def save_model() -> None:
        with output.new_version("pooled_model") as path:
            model.save(path)

    run_concurrently(
        output.spark,
        [
            save_model,
            lambda: output.write("pooled_levels", results.select(SHOP, "level")),
            lambda: _publish_forecasts(output, "pooled", BY_SHOP, forecasts),
            lambda: output.write_csv("pooled_feature_importance", importance),
        ],
    )
    return results


def _publish_forecasts(
    output: Output, prefix: str, grain: Grain, fitted_df: DataFrame
) -> None:
    forecasts = forest.explode_forecasts(fitted_df, grain.key).withColumn(
        "yhat", rounded("yhat")
    )
    grain.publish(output, f"{prefix}_forecast", forecasts, "step", FORECAST_HEADERS)
