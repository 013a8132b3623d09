"""End-to-end pipeline runs, from archived source files to published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mikomi.functions.accuracy import METRIC_NAMES
from mikomi.functions.aggregates import collect_sorted
from mikomi.operators.series import HORIZON
from mikomi.plans.forecast_run import (
    RunOptions,
    forecast_from_files,
    forecast_from_models,
    forecast_from_rows,
    read_model_features,
)
from mikomi.plans.full_run import run_all
from mikomi.sources.output import Output
from mikomi.sources.tables import table_path

# Custom feature list. Random forests ignore non-numeric or missing columns (here, the last two).
CHOSEN_FEATURES = (
    "avg_monthly_population",
    "rating_score",
    "num_seats",
    "dinner_info",
    "floor_area",
)


def forecast_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both model families for every cuisine and shop in the shop files, returning one table."""
    output = Output.scratch(spark, "forecast")
    return forecast_from_files(table_path(data_dir, "shop_files"), output, RunOptions())


def forecast_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial on the first three cuisines and shops; trend-season models cover all shops."""
    output = Output.scratch(spark, "trial")
    return forecast_from_files(
        table_path(data_dir, "shop_files"), output, RunOptions(trial=True)
    )


def forecast_chosen_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two modes in order, the second with custom features, then predict from saved models."""
    output = Output.scratch(spark, "chosen-modes")
    series_keys = ["mode", "series_key"]
    forecast_from_files(
        table_path(data_dir, "shop_files"), output, RunOptions(modes=["cat"])
    )
    options = RunOptions(modes=["rf_shop"], features=CHOSEN_FEATURES)
    results_df = forecast_from_rows(output.read("shop_rows"), output, options)
    grouped_forecasts = forecast_from_models(output, HORIZON).groupBy(series_keys)
    reloaded_df = grouped_forecasts.agg(
        collect_sorted("step", "yhat")["yhat"].alias("reloaded_forecasts")
    )
    result_columns = (
        "n_scored",
        "last_ds",
        "predictions",
        *METRIC_NAMES,
        "forecasts",
        "reloaded_forecasts",
    )
    joined_df = (
        results_df.hint("merge")
        .join(read_model_features(output), series_keys)
        .join(reloaded_df, series_keys)
    )
    return joined_df.select(*series_keys, "features", *result_columns)


def full_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through exploration, resume it, and return each output's row count."""
    source_paths = table_path(data_dir, "shop_files"), table_path(
        data_dir, "category_files"
    )
    output = Output.scratch(spark, "full-run")
    run_all(*source_paths, output, RunOptions(), stop_after="explore")
    return run_all(*source_paths, output, RunOptions())
