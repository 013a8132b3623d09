"""Trend and seasonality jobs: per cuisine on monthly totals, per shop on rows with regressors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.functions.accuracy import METRIC_NAMES, array_accuracy_metrics
from mikomi.functions.months import month_start_ahead
from mikomi.functions.numbers import rounded
from mikomi.models import regressors, trend_season
from mikomi.models.packed import join_series
from mikomi.models.trend_fit import TrendSettings
from mikomi.operators.features import indicator_columns, numeric_regressors
from mikomi.operators.series import HORIZON, series_window, monthly_totals
from mikomi.plans.layout import (
    BY_CUISINE,
    BY_SHOP,
    FORECAST_HEADERS,
    Grain,
    publish_performance,
)
from mikomi.schema import CATEGORY, CUISINE, SHOP
from mikomi.session import materialize, run_concurrently
from mikomi.sources.output import Output


def fit_cuisine_models(df: DataFrame) -> DataFrame:
    """Fit one model per cuisine on its monthly totals."""
    return trend_season.fit_totals(monthly_totals(df, CUISINE), CUISINE)


def fit_shop_models(
    prepared_df: DataFrame, settings: TrendSettings = trend_season.SMOOTH_SETTINGS
) -> DataFrame:
    """Fit one model per shop, using all regressors in ``prepared_df``."""
    numeric_cols = numeric_regressors(prepared_df)
    indicator_cols = indicator_columns(prepared_df)
    return regressors.fit_observations(
        prepared_df, SHOP, numeric_cols, indicator_cols, settings
    )


def forecast_outlets(df: DataFrame, horizon: int = 6) -> DataFrame:
    """Predict sales per outlet for each category, on the dates in ``df`` and future month ends."""
    observations = trend_season.aggregate_monthly_observations(
        df, CATEGORY, F.col("sales_date")
    )
    models = trend_season.filter_fitted_series(
        trend_season.fit_months(observations, CATEGORY)
    )
    timeline = trend_season.build_timeline(models, CATEGORY, horizon)
    return timeline.select(
        CATEGORY, "ds", "is_future", "n_obs", "y", *trend_season.PREDICTION_COLUMNS
    )


def forecast_totals(
    df: DataFrame, grain: Grain, output: Output, horizon: int = HORIZON
) -> DataFrame:
    """Fit monthly totals and return one row per series with in-sample accuracy and forecasts.

    Publishes, with the prefix ``<grain>_``: ``models``, ``performance``, ``forecast`` (with
    prediction intervals), ``components``, ``skipped`` and ``unconverged``.
    """
    key = grain.key
    fits = trend_season.fit_totals(monthly_totals(df, key), key)
    fits = materialize(_with_predictions(fits, horizon))
    models = trend_season.filter_fitted_series(fits)
    metrics = array_accuracy_metrics("history.y", "fitted")
    results = models.select(key, "n_months", "last_ds", "fitted", *metrics, "forecasts")
    components = trend_season.predict_components(models, key, horizon)
    write_actions = _build_write_actions(output, grain, fits, results, horizon)
    write_actions.append(
        lambda: output.write_csv(f"{grain.name}_components", components)
    )
    run_concurrently(output.spark, write_actions)
    return results


def forecast_shops(
    prepared_df: DataFrame,
    output: Output,
    horizon: int = HORIZON,
    settings: TrendSettings = trend_season.SMOOTH_SETTINGS,
) -> DataFrame:
    """Fit the shop models and return one row per shop with in-sample accuracy and forecasts.

    Publishes, with the prefix ``shop_``: ``models``, ``performance``, ``forecast`` (with
    prediction intervals), ``skipped`` and ``unconverged``.
    """
    fits = materialize(
        _with_predictions(fit_shop_models(prepared_df, settings), horizon)
    )
    models = trend_season.filter_fitted_series(fits)
    scored_df = join_series(
        models, regressors.observation_accuracy(models, prepared_df, SHOP), SHOP
    )
    last_ds = F.col("latest_ds").alias("last_ds")
    results = materialize(
        scored_df.select(
            SHOP, "n_obs", "n_months", last_ds, "fitted", *METRIC_NAMES, "forecasts"
        )
    )
    run_concurrently(
        output.spark, _build_write_actions(output, BY_SHOP, fits, results, horizon)
    )
    return results


def explain_shop_models(
    prepared_df: DataFrame, output: Output, horizon: int = HORIZON
) -> DataFrame:
    """Publish the same tables as :func:`forecast_shops`, but return each shop's model components.

    An observation is predicted as trend × (1 + yearly + Σ effect × (value − mean)), and ``rmse``
    is the error of that prediction. ``trend`` and ``yearly`` hold one value per observed month.
    """
    fits = materialize(_with_predictions(fit_shop_models(prepared_df), horizon))
    effects = F.zip_with("regressors.effect_per_std", "regressors.std", F.try_divide)
    components = {
        "trend": F.transform("history.ds", trend_season.trend),
        "yearly": F.transform("history.ds", trend_season.yearly),
    }
    models = trend_season.filter_fitted_series(fits).withColumns(components)
    results = models.select(
        SHOP,
        "n_obs",
        "n_months",
        F.col("latest_ds").alias("last_ds"),
        F.col("regressors.regressor").alias("regressors"),
        F.col("regressors.mean").alias("means"),
        F.transform(effects, lambda effect: F.coalesce(effect, F.lit(0.0))).alias(
            "effects"
        ),
        *components,
        F.col("fit_rmse").alias("rmse"),
        "forecasts",
    )
    run_concurrently(
        output.spark, _build_write_actions(output, BY_SHOP, fits, results, horizon)
    )
    return results


def publish_cuisine_forecasts(
    df: DataFrame, output: Output, horizon: int = HORIZON
) -> DataFrame:
    """Write only ``cat_forecast``, one CSV file per cuisine, and return the files' contents."""
    models = materialize(trend_season.filter_fitted_series(fit_cuisine_models(df)))
    forecasts = trend_season.interval_forecast(models, CUISINE, horizon)
    BY_CUISINE.publish(output, "cat_forecast", forecasts, "step", FORECAST_HEADERS)
    published_df = output.read_csv_per_key(
        "cat_forecast",
        "`日付` date, `予測売上` bigint, `予測下限` bigint, `予測上限` bigint",
    ).toDF(CUISINE, *FORECAST_HEADERS)
    step = F.row_number().over(series_window(CUISINE)).alias("step")
    return published_df.select(CUISINE, step, *FORECAST_HEADERS)


def publish_shop_forecasts(
    prepared_df: DataFrame, output: Output, horizon: int = HORIZON
) -> DataFrame:
    """Write and return ``shop_intervals``, a Parquet table of forecasts with prediction intervals.

    Files are range-partitioned by shop, so a query for one shop can use file statistics to skip
    the other files.
    """
    models = trend_season.filter_fitted_series(fit_shop_models(prepared_df))
    parameters = materialize(
        models.select(SHOP, "latest_ds", *trend_season.PARAMETER_COLUMNS)
    )
    forecasts = trend_season.interval_forecast(
        parameters.repartitionByRange(SHOP), SHOP, horizon
    )
    return output.write("shop_intervals", forecasts.sortWithinPartitions(SHOP, "step"))


def score_saved_models(
    series: DataFrame, key: str, output: Output, horizon: int
) -> DataFrame:
    """Save models of monthly totals to ``saved_models``, reload them and forecast month starts.

    ``yhat`` uses only the reloaded parameters; ``yhat_unsaved`` uses the model before saving.
    """
    fits = trend_season.fit_totals(series, key, trend_season.SMOOTH_SETTINGS)
    parameters = trend_season.filter_fitted_series(fits).select(
        key, "latest_ds", *trend_season.PARAMETER_COLUMNS
    )
    models = materialize(parameters)
    saved_models = output.write("saved_models", models)
    expected = trend_season.forecast_array(horizon, month_start_ahead)
    joined_df = join_series(
        saved_models, models.select(key, expected.alias("unsaved")), key
    )
    yhat_unsaved = F.element_at("unsaved", F.col("step")).alias("yhat_unsaved")
    scored_df = trend_season.forecast(joined_df, horizon, month_start_ahead)
    return scored_df.select(key, "step", "ds", "trend", "yearly", "yhat", yhat_unsaved)


def _with_predictions(models: DataFrame, horizon: int) -> DataFrame:
    """Filter ``history`` to the observed months; add their ``fitted`` values and ``forecasts``."""
    observed_df = models.withColumn(
        "history", F.filter("history", lambda month: month["n_obs"] > 0)
    )
    return observed_df.withColumns(
        {
            "fitted": F.transform("history.ds", trend_season.yhat),
            "forecasts": F.transform(trend_season.forecast_array(horizon), rounded),
        }
    )


def _build_write_actions(
    output: Output, grain: Grain, fits: DataFrame, results: DataFrame, horizon: int
) -> list[Callable[[], object]]:
    prefix = grain.name
    models = trend_season.filter_fitted_series(fits)
    forecasts = trend_season.interval_forecast(models, grain.key, horizon)
    unconverged_df = trend_season.find_unconverged_series(fits, grain.key)
    return [
        lambda: output.write(
            f"{prefix}_models", models.drop("history", "fitted", "forecasts")
        ),
        lambda: publish_performance(output, prefix, results, horizon),
        lambda: grain.publish(
            output, f"{prefix}_forecast", forecasts, "step", FORECAST_HEADERS
        ),
        lambda: output.write_csv(
            f"{prefix}_skipped", trend_season.too_short(fits, grain.key)
        ),
        lambda: output.write_csv(f"{prefix}_unconverged", unconverged_df),
    ]
