"""Exploratory analysis of amounts and features: the full report and its individual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mikomi.functions.listing import listing_flags, is_strictly_reservable
from mikomi.operators import distributions, profile, relations
from mikomi.plans import exploration
from mikomi.plans.forecast_run import publish_correlation_importance
from mikomi.schema import (
    AMOUNT,
    CATEGORY,
    CATEGORY_FEATURES,
    CITY,
    CUISINE,
    SHOP_FEATURES,
    STATION,
    numeric_columns,
)
from mikomi.session import materialize
from mikomi.sources import tables
from mikomi.sources.output import Output


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all chart tables; return ranked means by four dimensions and ranked correlations."""
    df = tables.category_months(spark, data_dir)
    return exploration.explore(df, Output.scratch(spark, "exploration"))


def category_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the category table's size, date range and categories in one row."""
    df = tables.category_months(spark, data_dir)
    return profile.overview(profile.calendar_totals(df), len(df.columns))


def category_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly total, mean and range of each category's amounts."""
    return profile.trend_lines(
        profile.calendar_totals(tables.category_months(spark, data_dir))
    )


def category_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's mean amount year over year."""
    return profile.year_comparison(
        profile.calendar_totals(tables.category_months(spark, data_dir))
    )


def month_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's seasonal profile: its mean amount pivoted by calendar month."""
    totals = profile.calendar_totals(tables.category_months(spark, data_dir))
    profiles = materialize(profile.seasonal_profiles(totals))
    exploration.publish_cross_table(profiles, Output.scratch(spark, "cross-table"))
    return profiles


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by their amounts' mean coefficient of variation within calendar months."""
    df = tables.category_months(spark, data_dir)
    return profile.seasonal_strength(profile.amount_totals(df, CATEGORY, "sales_month"))


def top_stations_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean amount in each category."""
    return profile.top_stations(tables.category_months(spark, data_dir))


def top_and_bottom_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five shops of each cuisine by total amount."""
    return profile.extreme_shops(tables.shop_months(spark, data_dir), CUISINE)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact count, mean, stddev, range and quartiles per numeric category table column."""
    df = tables.category_months(spark, data_dir)
    return distributions.exact_summary(df, numeric_columns(df.schema))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of foot traffic, rating and seats for each category."""
    return distributions.box_statistics(
        tables.category_months(spark, data_dir), CATEGORY
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose foot traffic, rating or seats fall outside their category's IQR fences."""
    df = tables.category_months(spark, data_dir)
    return distributions.box_outliers(df, CATEGORY, details=["sales_date", STATION])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the amount and the numeric features for the heat map."""
    df = tables.category_months(spark, data_dir)
    return relations.correlation_matrix(df, [AMOUNT, *CATEGORY_FEATURES])


def category_correlation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cuisine's numeric features by their absolute correlation with the amount."""
    df = tables.shop_months(spark, data_dir)
    return publish_correlation_importance(
        df, Output.scratch(spark, "correlation-importance")
    )


def listing_flag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean amounts with and without each listing flag, per cuisine."""
    flags = listing_flags() | {"reservable_strict": is_strictly_reservable()}
    return relations.flag_effects(tables.shop_months(spark, data_dir), CUISINE, flags)


def feature_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all (feature, amount) points in 2D bins so that scatter plots scale to any size."""
    binned_df = relations.with_scatter_bins(tables.category_months(spark, data_dir))
    return relations.scatter_density(
        profile.grouping_set_totals(binned_df, relations.SCATTER_GRID_KEYS)
    )


def feature_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of 500 rows per category for the scatter plots."""
    return relations.scatter_sample(tables.category_months(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the shop table's amount and features in one scan, with approximate quartiles."""
    df = tables.shop_months(spark, data_dir)
    return distributions.approximate_summary(df, [AMOUNT, *SHOP_FEATURES])


def approx_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of the amount by city and cuisine."""
    df = tables.shop_months(spark, data_dir)
    return distributions.approximate_box_statistics(df, [CITY, CUISINE], AMOUNT)


def approx_distinct_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cuisine's distinct shop count per month, per year and overall."""
    return profile.estimate_distinct_shops(tables.shop_months(spark, data_dir), CUISINE)
