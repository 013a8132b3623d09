"""Running totals and summary statistics over streams of shop rows and category rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.functions.aggregates import correlation, total
from mikomi.functions.months import sales_month_start
from mikomi.schema import AMOUNT, CATEGORY, CUISINE
from mikomi.sources.output import Output
from mikomi.streaming.runner import upsert_stream

# Input columns required by each job.
TOTALS_INPUT_COLUMNS = (CUISINE, "sales_year", "sales_month", AMOUNT)
PROFILE_INPUT_COLUMNS = (CATEGORY, "sales_date", "avg_monthly_population", AMOUNT)


def keep_monthly_totals(
    shop_rows: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain ``monthly_totals``: row and amount counts and total ``y`` per cuisine and month."""
    totals_df = (
        shop_rows.filter(F.col(CUISINE).isNotNull())
        .groupBy(CUISINE, sales_month_start().alias("ds"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(AMOUNT).alias("n_amounts"),
            total(AMOUNT).alias("y"),
        )
    )
    return upsert_stream(totals_df, [CUISINE, "ds"], output, "monthly_totals", every)


def keep_category_profile(
    category_rows: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain ``category_profile``. State is limited to a few mergeable moments per category."""
    profile_df = (
        category_rows.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("sales_date").alias("last_date"),
            F.count(AMOUNT).alias("n_amounts"),
            F.avg(AMOUNT).alias("mean_amount"),
            F.stddev_samp(AMOUNT).alias("std_amount"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            correlation("avg_monthly_population", AMOUNT).alias(
                "population_correlation"
            ),
        )
    )
    return upsert_stream(profile_df, [CATEGORY], output, "category_profile", every)
