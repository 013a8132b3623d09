"""Holdout evaluation and comparison of the forecasting models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.functions.accuracy import array_accuracy_metrics
from mikomi.functions.months import (
    sales_month_start,
    month_start_ahead,
    calendar_months_between,
)
from mikomi.functions.numbers import array_mean
from mikomi.models import forest, trend_season
from mikomi.models.packed import join_series
from mikomi.models.trend_fit import TrendSettings
from mikomi.operators.lookup import Lookup
from mikomi.operators.series import HORIZON, get_max_month, monthly_totals
from mikomi.operators.training import TrainingConfig, split_train_test
from mikomi.schema import CUISINE, SHOP
from mikomi.session import materialize


def compare_lag_counts(
    series: DataFrame, key: str, config: TrainingConfig, lag_counts: Sequence[int]
) -> DataFrame:
    """Evaluate an untuned forest for each series and ``n_lags``.

    All variants use the same months: those available with the largest lag count.
    """
    split_df = materialize(
        split_train_test(series, key, replace(config, n_lags=max(lag_counts)))
    )
    variants = (
        forest.build_training_sets(split_df, key, replace(config, n_lags=n))
        for n in lag_counts
    )
    fitted = forest.fit_forests(
        forest.with_params(reduce(DataFrame.unionByName, variants)), key
    )
    metrics = array_accuracy_metrics(forest.holdout_slice("y"), "test_predictions")
    scored = fitted.select(
        key, "n_lags", "n_train", "n_test", "test_predictions", *metrics
    )
    return scored.withColumn("is_best", _has_lowest_mae(key, "n_lags"))


def compare_model_families(
    series: DataFrame, key: str, config: TrainingConfig
) -> DataFrame:
    """Evaluate 'forest', 'trend_season' and 'last_value' forecasts on each series' test months.

    No ``model`` uses data after the last training month: the forest forecasts recursively.
    """
    series = materialize(series)
    split_df = split_train_test(series, key, config)
    training_sets = forest.with_params(
        forest.build_training_sets(split_df, key, config, from_training_end=True)
    )
    forests = materialize(
        forest.fit_forests(
            training_sets, key, calendar_months_between("origin_ds", "last_ds")
        )
    )
    train_df = series.join(forests.select(key, "origin_ds"), key).filter(
        "ds <= origin_ds"
    )
    trends = trend_season.fit_totals(train_df, key).select(
        key, *trend_season.PARAMETER_COLUMNS
    )
    predictors = {
        "forest": lambda ds: F.element_at(
            "forecasts", calendar_months_between("origin_ds", ds)
        ),
        "trend_season": trend_season.yhat,
        "last_value": lambda _: F.element_at("y", F.col("n_train")),
    }
    wide_df = join_series(forests.drop("last_ds"), trends, key).select(
        key,
        "n_test",
        forest.holdout_slice("y").alias("actuals"),
        *(
            F.transform(forest.holdout_slice("ds"), predict).alias(name)
            for name, predict in predictors.items()
        ),
    )
    return (
        wide_df.unpivot(
            [key, "n_test", "actuals"], list(predictors), "model", "predictions"
        )
        .select("*", *array_accuracy_metrics("actuals", "predictions"))
        .withColumn("is_best", _has_lowest_mae(key, "model"))
    )


def predict_trend_holdout(
    series: DataFrame,
    key: str,
    settings: TrendSettings,
    holdout_months: int = 12,
    min_months: int = 36,
) -> DataFrame:
    """Fit each series without its last ``holdout_months`` and predict those with intervals.

    Series shorter than ``min_months`` are skipped.
    """
    newest_first = Window.partitionBy(key).orderBy(F.desc("ds"))
    series_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    eligible_series = series.withColumns(
        {
            "age": F.row_number().over(newest_first),
            "length": F.count("*").over(series_window),
        }
    ).filter(F.col("length") >= min_months)
    models = trend_season.fit_totals(
        eligible_series, key, settings, seen=F.col("age") > holdout_months
    )
    train_history = F.filter("history", lambda month: month["n_obs"] > 0)
    holdout_history = F.filter("history", lambda month: month["n_obs"] == 0)
    train_stats = {
        "n_train": F.col("n_months"),
        "train_mean": array_mean(train_history["y"]),
    }
    holdout_df = models.withColumns(train_stats).select(
        key, *train_stats, *trend_season.PARAMETER_COLUMNS, F.inline(holdout_history)
    )
    is_covered = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return trend_season.with_predictions(holdout_df).select(
        key,
        "ds",
        "n_train",
        "y",
        "train_mean",
        *trend_season.PREDICTION_COLUMNS,
        is_covered.alias("covered"),
    )


def compare_with_bottom_up(
    sales: DataFrame, horizon: int = HORIZON, min_months: int = 24
) -> DataFrame:
    """Compare each cuisine's direct forecast with the sum of its open shops' forecasts.

    Returns one row per shop and month. A shop is open if it has a cuisine in the latest month of
    ``sales``, and is included only if it has at least ``min_months`` of history.
    """
    open_shops = (
        sales.filter(sales_month_start() == get_max_month(sales))
        .dropna(subset=[SHOP, CUISINE])
        .groupBy(SHOP)
        .agg(F.min(CUISINE).alias(CUISINE))
    )
    shop_series = monthly_totals(sales, SHOP).join(open_shops, SHOP, "left_semi")
    shop_fits = trend_season.fit_totals(
        shop_series, SHOP, trend_season.SMOOTH_SETTINGS
    ).drop("history")
    eligible_fits = shop_fits.filter(F.col("n_months") >= min_months)
    shop_models = materialize(join_series(eligible_fits, open_shops, SHOP))
    shop_forecasts = trend_season.forecast(
        shop_models, horizon, month_start_ahead
    ).select(SHOP, "ds", CUISINE, F.col("yhat").alias("shop_yhat"))
    cuisine_fits = trend_season.fit_totals(monthly_totals(sales, CUISINE), CUISINE)
    cuisine_models = trend_season.filter_fitted_series(cuisine_fits)
    cuisine_forecasts = trend_season.forecast(
        cuisine_models, horizon, month_start_ahead
    ).select(CUISINE, "ds", F.col("yhat").alias("category_yhat"))
    cuisine_totals = (
        shop_forecasts.groupBy(CUISINE, "ds")
        .agg(F.count("*").alias("n_shops"), F.sum("shop_yhat").alias("bottom_up"))
        .join(cuisine_forecasts, [CUISINE, "ds"], "left")
        .withColumn("gap", F.col("category_yhat") - F.col("bottom_up"))
    )
    comparison = Lookup(cuisine_totals, [CUISINE, "ds"], "n_shops").attach_to(
        shop_forecasts
    )
    metric_columns = ("n_shops", "shop_yhat", "bottom_up", "category_yhat", "gap")
    return comparison.select(SHOP, "ds", CUISINE, *metric_columns)


def _has_lowest_mae(key: str, tie_breaker: str) -> Column:
    return F.row_number().over(Window.partitionBy(key).orderBy("mae", tie_breaker)) == 1
