"""Forecasts using a piecewise-linear trend with multiplicative yearly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mikomi.models import comparison, regressors, trend_season
from mikomi.operators.features import prepare_features, prepare_regressors
from mikomi.operators.series import HORIZON, monthly_totals
from mikomi.plans import trend_jobs
from mikomi.plans.layout import BY_CUISINE, pivot_forecasts
from mikomi.plans.loading import load_categories
from mikomi.schema import CUISINE, SHOP
from mikomi.sources import tables
from mikomi.sources.deliveries import unpack_archive
from mikomi.sources.output import Output

# Regressors describing a shop's site. Columns missing from the table are ignored.
SITE_REGRESSORS = ("avg_monthly_population", "rating_score", "num_seats", "floor_area")


def category_trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted values, in-sample accuracy and a twelve-month forecast per cuisine."""
    shops_df = tables.shop_months(spark, data_dir)
    output = Output.scratch(spark, "cuisine-trends")
    return pivot_forecasts(
        trend_jobs.forecast_totals(shops_df, BY_CUISINE, output), HORIZON
    )


def shop_trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shop models with regressors; return fitted values, in-sample accuracy and forecasts."""
    features_df = prepare_features(tables.shop_months(spark, data_dir))
    return pivot_forecasts(
        trend_jobs.forecast_shops(features_df, Output.scratch(spark, "shop-trends")),
        HORIZON,
    )


def shop_chosen_regressor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shop models with the site regressors; return their effects, components and forecasts."""
    features_df = prepare_regressors(
        tables.shop_months(spark, data_dir), SITE_REGRESSORS
    )
    return trend_jobs.explain_shop_models(
        features_df, Output.scratch(spark, "chosen-regressors")
    )


def category_short_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-outlet sales by category for history and six future month ends, with intervals."""
    return trend_jobs.forecast_outlets(tables.category_months(spark, data_dir)).drop(
        "n_obs", "y"
    )


def category_files_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the category files and forecast per-outlet sales from the resulting table."""
    output = Output.scratch(spark, "category-forecast")
    load_categories(unpack_archive(tables.category_files(spark, data_dir)), output)
    return trend_jobs.forecast_outlets(tables.category_months(spark, output.root))


def category_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cuisine's forecast and bounds to a separate CSV file and read them back."""
    shops_df = tables.shop_months(spark, data_dir)
    output = Output.scratch(spark, "forecast-files")
    return trend_jobs.publish_cuisine_forecasts(shops_df, output)


def shop_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each shop's dated twelve-month forecast with 80% prediction intervals."""
    features_df = prepare_features(tables.shop_months(spark, data_dir))
    return trend_jobs.publish_shop_forecasts(
        features_df, Output.scratch(spark, "shop-intervals")
    )


def category_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cuisine's fitted and forecast values into trend and yearly seasonality."""
    models_df = trend_jobs.fit_cuisine_models(tables.shop_months(spark, data_dir))
    return trend_season.predict_components(
        trend_season.filter_fitted_series(models_df), CUISINE, HORIZON
    )


def shop_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each shop's fitted and forecast values into trend and yearly seasonality."""
    models_df = trend_jobs.fit_shop_models(
        prepare_features(tables.shop_months(spark, data_dir))
    )
    return trend_season.predict_components(
        trend_season.filter_fitted_series(models_df), SHOP, HORIZON
    )


def category_trend_season_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each cuisine's model parameters, which allow predicting without history."""
    models_df = trend_jobs.fit_cuisine_models(tables.shop_months(spark, data_dir))
    params_df = trend_season.filter_fitted_series(models_df).select(
        CUISINE, *trend_season.PARAMETER_COLUMNS, "objective"
    )
    saved_df = Output.scratch(spark, "cuisine-parameters").write(
        "cat_parameters", params_df
    )
    return saved_df.drop("slope_error")


def shop_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each shop's model, then forecast 24 months without refitting."""
    totals_df = monthly_totals(tables.shop_months(spark, data_dir), SHOP)
    output = Output.scratch(spark, "saved-trends")
    return trend_jobs.score_saved_models(totals_df, SHOP, output, horizon=24)


def shop_regressor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's non-constant regressors by their effect on its amount, largest first."""
    models_df = trend_jobs.fit_shop_models(
        prepare_features(tables.shop_months(spark, data_dir))
    )
    return regressors.regressor_effects(
        trend_season.filter_fitted_series(models_df), SHOP
    )


def shop_trend_season_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forecasts and intervals on a twelve-month holdout for shops with enough history."""
    totals_df = monthly_totals(tables.shop_months(spark, data_dir), SHOP)
    return comparison.predict_trend_holdout(
        totals_df, SHOP, trend_season.SMOOTH_SETTINGS
    )


def shop_versus_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cuisine's forecast with the bottom-up sum of its active shops' forecasts."""
    return comparison.compare_with_bottom_up(tables.shop_months(spark, data_dir))
