"""Data quality reports and feature preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mikomi.functions.months import sales_month_start, calendar_months_between
from mikomi.operators import features, quality
from mikomi.operators.series import get_max_month
from mikomi.plans import preparation
from mikomi.schema import CATEGORY, SHOP
from mikomi.sources import tables
from mikomi.sources.output import Output


def shop_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty and distinct values per column to identify usable features."""
    return quality.column_completeness(tables.shop_months(spark, data_dir))


def shop_series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's gaps, multi-row months, duplicates and null or non-positive amounts."""
    return quality.series_quality(tables.shop_months(spark, data_dir), SHOP)


def opening_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit opening dates for parse failures and for sales recorded before the opening."""
    return quality.audit_opening_dates(tables.shop_months(spark, data_dir))


def prepare_shop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shop features: age, listing flags, party size and one-hot encoded city and cuisine."""
    shops_df = tables.shop_months(spark, data_dir)
    return preparation.publish_prepared_features(
        shops_df, Output.scratch(spark, "prepared")
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-hot columns for city and cuisine, including the dropped reference levels."""
    return features.build_vocabulary(tables.shop_months(spark, data_dir))


def prepare_with_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the last twelve months with the median age and encodings fitted on older data."""
    shops_df = tables.shop_months(spark, data_dir)
    output = Output.scratch(spark, "feature-state")
    is_recent = (
        calendar_months_between(sales_month_start(), get_max_month(shops_df)) < 12
    )
    preparation.fit_preprocessing_state(shops_df.filter(~is_recent), output)
    return preparation.apply_preprocessing_state(shops_df.filter(is_recent), output)


def clip_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the scores, review counts and amounts of category rows to their valid ranges."""
    categories_df = tables.category_months(spark, data_dir)
    return features.clip_values(
        categories_df.select(CATEGORY, "sales_date", *features.VALID_RANGES)
    )
