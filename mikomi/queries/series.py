"""Monthly time series, lag features and model training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mikomi.functions.listing import max_party
from mikomi.functions.months import calendar_months_between
from mikomi.functions.numbers import array_mean, array_to_columns
from mikomi.operators import series, training
from mikomi.operators.features import MEASURED_REGRESSORS
from mikomi.operators.training import DEFAULT_TRAINING_CONFIG
from mikomi.plans import preparation
from mikomi.schema import CUISINE, SHOP, SHOP_FEATURES
from mikomi.sources import tables
from mikomi.sources.output import Output


def category_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount and feature means per cuisine and month."""
    return series.monthly_series(
        tables.shop_months(spark, data_dir), CUISINE, SHOP_FEATURES
    )


def shop_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount and feature means per shop and month."""
    return series.monthly_series(
        tables.shop_months(spark, data_dir), SHOP, SHOP_FEATURES
    )


def shop_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly shop totals with lag features for the previous six observed months."""
    totals_df = series.monthly_totals(tables.shop_months(spark, data_dir), SHOP)
    return series.with_lags(totals_df, SHOP)


def shop_calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar lags over each shop's monthly date spine, with nulls for missing months."""
    totals_df = series.monthly_totals(tables.shop_months(spark, data_dir), SHOP)
    return series.with_lags(series.fill_missing_months(totals_df, SHOP), SHOP)


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report if each shop and cuisine has enough usable months for a random forest, or why not."""
    shops_df = tables.shop_months(spark, data_dir)
    grains = {"shop": F.col(SHOP), "category": F.col(CUISINE)}
    id_columns = [column for column in shops_df.columns if column not in grains]
    keyed_df = shops_df.withColumns(grains).unpivot(
        id_columns, list(grains), "grain", "series_key"
    )
    keyed_df = keyed_df.dropna(subset=["series_key"]).withColumn(
        "key", F.struct("grain", "series_key")
    )
    monthly_df = series.monthly_series(keyed_df, "key", SHOP_FEATURES)
    eligibility_df = training.check_eligibility(
        monthly_df, "key", DEFAULT_TRAINING_CONFIG
    )
    return eligibility_df.select("key.*", "n_months", "n_usable", "status")


def shop_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's lags and feature means, with a chronological train/test split and folds."""
    shops_df = tables.shop_months(spark, data_dir)
    output = Output.scratch(spark, "training-rows")
    return preparation.build_training_rows(
        shops_df, SHOP, output, DEFAULT_TRAINING_CONFIG
    )


def shop_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each shop's model inputs using statistics from its own training months."""
    shops_df = tables.shop_months(spark, data_dir)
    output = Output.scratch(spark, "scalers")
    return preparation.standardize_features(
        shops_df, SHOP, output, DEFAULT_TRAINING_CONFIG
    )


def shop_forecast_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs for each shop's next-month forecast and their staleness in months."""
    shops_df = tables.shop_months(spark, data_dir)
    monthly_df = series.monthly_series(shops_df, SHOP, SHOP_FEATURES)
    months_behind = calendar_months_between(
        "last_ds", series.get_max_month(shops_df)
    ).alias("months_behind")
    inputs_df = training.build_forecast_inputs(
        monthly_df, SHOP, DEFAULT_TRAINING_CONFIG
    )
    return inputs_df.select(
        SHOP, "last_ds", "next_ds", months_behind, *DEFAULT_TRAINING_CONFIG.inputs
    )


def shop_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twelve future periods per shop, with its measured regressors held at their means."""
    shops_df = tables.shop_months(spark, data_dir).withColumn("max_party", max_party())
    return series.build_future_frame(shops_df, SHOP, MEASURED_REGRESSORS)


def shop_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each shop's last twelve monthly totals into columns for comparison with forecasts."""
    totals_df = series.monthly_totals(tables.shop_months(spark, data_dir), SHOP)
    return series.collect_latest_months(totals_df, SHOP, 12).select(
        SHOP,
        F.size("latest").alias("n_months"),
        F.array_min("latest.ds").alias("first_ds"),
        F.array_max("latest.ds").alias("last_ds"),
        *array_to_columns("latest.y", "recent", 12),
        array_mean("latest.y").alias("recent_mean"),
    )
