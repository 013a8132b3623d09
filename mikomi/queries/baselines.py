"""Naive baseline forecasts and simple curve fits for every shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mikomi.functions.numbers import rounded
from mikomi.operators import baselines, curves
from mikomi.operators.series import HORIZON, monthly_totals
from mikomi.plans.layout import publish_performance, pivot_forecasts
from mikomi.schema import SHOP
from mikomi.session import materialize
from mikomi.sources import tables
from mikomi.sources.output import Output


def shop_recursive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months per shop as the mean of six lags, recursively like the forest models."""
    return baselines.recursive_baseline(_load_shop_totals(spark, data_dir), SHOP)


def shop_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of three naive forecasts per shop as a benchmark for its models."""
    return baselines.baseline_accuracy(_load_shop_totals(spark, data_dir), SHOP)


def shop_seasonal_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fallback forecast in wide format for every shop, regardless of series length."""
    forecasts = F.transform("forecasts", rounded).alias("forecasts")
    baseline_df = baselines.seasonal_baseline(_load_shop_totals(spark, data_dir), SHOP)
    results = materialize(
        baseline_df.select(SHOP, "last_ds", "n_scored", "mae", "rmse", forecasts)
    )
    publish_performance(Output.scratch(spark, "baseline"), "baseline", results, HORIZON)
    return pivot_forecasts(results, HORIZON)


def baseline_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive baseline, returning its error by origin month and horizon step."""
    metrics = baselines.rolling_backtest(_load_shop_totals(spark, data_dir), SHOP)
    return metrics.withColumnRenamed("n_series", "n_shops").drop("r2")


def shop_compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's compound annual growth and project its level one year ahead."""
    return curves.fit_compound_growth(_load_shop_totals(spark, data_dir), SHOP)


def shop_harmonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend plus one yearly harmonic per shop to measure its seasonality."""
    return curves.fit_harmonic(_load_shop_totals(spark, data_dir), SHOP)


def _load_shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(tables.shop_months(spark, data_dir), SHOP)
