"""Aggregations of sales amounts by time and group for the trend and seasonality charts.

Most are rollups of :func:`calendar_totals`, so a report can compute them from a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.functions.aggregates import collect_sorted, total
from mikomi.functions.months import sales_month_start
from mikomi.operators.ranking import with_row_number, top_n_per_group
from mikomi.schema import AMOUNT, CATEGORY, SHOP, STATION
from mikomi.session import materialize

CALENDAR_MONTHS = range(1, 13)
CALENDAR_COLUMNS = (CATEGORY, "sales_year", "sales_month", "sales_date")
# Dimensions that :func:`calendar_totals` can be averaged by, mapped to their columns.
CALENDAR_DIMENSIONS = {
    "category": CATEGORY,
    "month": "sales_month",
    "year": "sales_year",
}


def amount_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute row and amount counts and the amount's total, variance, min and max per group."""
    return df.groupBy(*group_cols).agg(*_amount_aggregates())


def grouping_set_totals(
    df: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Compute :func:`amount_totals` for several grouping sets in a single scan."""
    columns = list(
        dict.fromkeys(
            column for group_cols in groupings.values() for column in group_cols
        )
    )
    grouped = df.groupingSets(list(map(list, groupings.values())), *columns)
    totals = materialize(
        grouped.agg(F.grouping_id().alias("left_out"), *_amount_aggregates())
    )

    def select_grouping_set(group_cols: Sequence[str]) -> DataFrame:
        excluded_bits = {
            name: 2**bit
            for bit, name in enumerate(columns[::-1])
            if name not in group_cols
        }
        return totals.filter(F.col("left_out") == sum(excluded_bits.values())).drop(
            "left_out", *excluded_bits
        )

    return {
        name: select_grouping_set(group_cols) for name, group_cols in groupings.items()
    }


def calendar_totals(df: DataFrame) -> DataFrame:
    """Compute :func:`amount_totals` per category and month, including null keys."""
    return amount_totals(df, *CALENDAR_COLUMNS)


def mean_amount() -> Column:
    """Roll up :func:`amount_totals` rows to a mean amount, or null if there are no amounts."""
    return F.try_divide(F.sum("total"), F.sum("n_amounts"))


def category_counts(totals: DataFrame) -> DataFrame:
    """Return the row count and date range per category, with uncategorized rows under null."""
    return totals.groupBy(CATEGORY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
    )


def overview(totals: DataFrame, n_columns: int) -> DataFrame:
    """Return one row with the table's size, date range and categories by descending row count."""
    has_category = F.col(CATEGORY).isNotNull()
    entry = F.when(has_category, F.struct(-F.col("n_rows"), CATEGORY, "n_rows"))
    sorted_entries = F.sort_array(F.collect_list(entry))
    return category_counts(totals).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.lit(n_columns).alias("n_columns"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(CATEGORY).alias("n_categories"),
        sorted_entries[CATEGORY].alias("categories"),
        sorted_entries["n_rows"].alias("category_rows"),
        F.coalesce(F.sum(F.when(~has_category, F.col("n_rows"))), F.lit(0)).alias(
            "n_without_category"
        ),
    )


def trend_lines(totals: DataFrame) -> DataFrame:
    """Compute counts and the total, mean, min and max amount per category and date."""
    return (
        totals.dropna(subset=[CATEGORY, "sales_date"])
        .groupBy(CATEGORY, "sales_date")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_rows", "n_amounts", "total")
            ),
            mean_amount().alias("mean_amount"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def dimension_means(totals: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Compute the amount count (``n``) and mean (``figure``) per dimension and non-null label."""
    labels = (
        F.col(column).cast("string").alias(dimension)
        for dimension, column in dimensions.items()
    )
    return (
        totals.select("n_amounts", "total", *labels)
        .unpivot(["n_amounts", "total"], list(dimensions), "topic", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("topic", "label")
        .agg(F.sum("n_amounts").alias("n"), mean_amount().alias("figure"))
    )


def rank_dimension_labels(metrics: DataFrame) -> DataFrame:
    """Rank the labels within each dimension (``topic``) by ``figure`` descending, nulls last."""
    return with_row_number(
        metrics, [F.desc_nulls_last("figure"), "label"], within="topic"
    )


def year_comparison(totals: DataFrame) -> DataFrame:
    """Compute each category's yearly mean amount and its ratio to the previous calendar year."""
    prev_year_window = (
        Window.partitionBy(CATEGORY).orderBy("sales_year").rangeBetween(-1, -1)
    )
    return (
        totals.dropna(subset=[CATEGORY, "sales_year"])
        .groupBy(CATEGORY, "sales_year")
        .agg(F.sum("n_amounts").alias("n"), mean_amount().alias("mean_amount"))
        .withColumn("previous_mean", F.first("mean_amount").over(prev_year_window))
        .withColumn("growth", F.try_divide("mean_amount", "previous_mean"))
    )


def seasonal_profiles(totals: DataFrame) -> DataFrame:
    """Pivot mean amounts into ``month_1`` to ``month_12`` for each category that has amounts."""
    return (
        totals.filter(F.col(CATEGORY).isNotNull() & (F.col("n_amounts") > 0))
        .groupBy(CATEGORY)
        .pivot("sales_month", list(CALENDAR_MONTHS))
        .agg(mean_amount())
        .toDF(CATEGORY, *(f"month_{month}" for month in CALENDAR_MONTHS))
    )


def crosstab_csv_lines(profiles: DataFrame) -> DataFrame:
    """Transpose :func:`seasonal_profiles` into CSV lines: a row per month, a column per category.

    Categories may be empty or differ only in case, so they cannot be Spark column names and the
    lines are built as strings instead. ``line_no`` 0 is the header.
    """
    quoted_name = F.concat(
        F.lit('"'), F.replace(F.col(CATEGORY), F.lit('"'), F.lit('""')), F.lit('"')
    )
    means = (
        F.expr(f"coalesce(string(month_{month}), '')") for month in CALENDAR_MONTHS
    )
    cells = profiles.select(
        CATEGORY, F.posexplode(F.array(quoted_name, *means)).alias("line_no", "cell")
    )
    row_label = F.when(F.col("line_no") == 0, "MONTH").otherwise(
        F.col("line_no").cast("string")
    )
    line = F.concat_ws(",", row_label, collect_sorted(CATEGORY, "cell")["cell"])
    return cells.groupBy("line_no").agg(line.alias("line"))


def seasonal_strength(totals: DataFrame) -> DataFrame:
    """Rank categories by the amount's coefficient of variation, averaged over calendar months."""
    month_window = Window.partitionBy(CATEGORY, "sales_month")
    n = F.col("n_amounts")
    month_mean = F.try_divide(
        F.sum("total").over(month_window), F.sum(n).over(month_window)
    )
    mean_diff = F.try_divide("total", n) - month_mean
    is_constant = F.min("min_amount") == F.max("max_amount")
    variance = F.try_divide(
        F.when(is_constant, 0.0).otherwise(F.sum("scatter")), F.sum(n) - 1
    )
    strengths = (
        totals.dropna(subset=[CATEGORY, "sales_month"])
        .withColumn("scatter", n * (F.col("variance") + mean_diff**2))
        .groupBy(CATEGORY, "sales_month")
        .agg(F.try_divide(F.sqrt(variance), mean_amount()).alias("variation"))
        .groupBy(CATEGORY)
        .agg(
            F.count("variation").cast("int").alias("n_months"),
            F.avg("variation").alias("strength"),
        )
    )
    return with_row_number(strengths, [F.desc_nulls_last("strength"), CATEGORY])


def top_stations(df: DataFrame, n: int = 10) -> DataFrame:
    """Return each category's top ``n`` stations by mean amount, with the ratio to its mean."""
    totals = amount_totals(
        df.dropna(subset=[CATEGORY, STATION, AMOUNT]), CATEGORY, STATION
    )
    category_means = totals.groupBy(CATEGORY).agg(mean_amount().alias("category_mean"))
    station_means = totals.withColumn(
        "mean_amount", F.col("total") / F.col("n_amounts")
    )
    ranked_df = top_n_per_group(
        station_means, [CATEGORY], [F.desc("mean_amount"), STATION], n
    )
    return ranked_df.join(category_means, CATEGORY).select(
        CATEGORY,
        "rank",
        STATION,
        F.col("n_amounts").alias("n"),
        "mean_amount",
        F.try_divide("mean_amount", "category_mean").alias("ratio"),
    )


def extreme_shops(df: DataFrame, group_col: str, n: int = 5) -> DataFrame:
    """Return each group's top and bottom ``n`` shops by total amount, labelled in ``side``."""
    shop_totals = (
        df.dropna(subset=[group_col, SHOP, AMOUNT])
        .groupBy(group_col, SHOP)
        .agg(
            F.sum(AMOUNT).alias("total"),
            F.count_distinct(sales_month_start()).cast("int").alias("n_months"),
        )
        .withColumn("side", F.explode(F.lit(["top", "bottom"])))
    )
    sort_key = F.when(F.col("side") == "top", -F.col("total")).otherwise(F.col("total"))
    ranked_df = top_n_per_group(shop_totals, [group_col, "side"], [sort_key, SHOP], n)
    return ranked_df.select(group_col, "side", "rank", SHOP, "total", "n_months")


def estimate_distinct_shops(df: DataFrame, group_col: str) -> DataFrame:
    """Estimate the distinct shop count per group and ``period`` (each month, each year and 'all').

    Theta sketches are built once per month and unioned for the longer periods.
    Counts are exact up to 4,096 shops and have a standard error of 1.6% above that.
    """
    monthly_sketches = (
        df.dropna(subset=[group_col, SHOP])
        .groupBy(group_col, "sales_year", "sales_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64(SHOP)).alias("shops"),
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", "sales_year", "sales_month"),
        F.format_string("%04d", "sales_year"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy(group_col, "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("shops")).alias("n_shops"),
        )
    )


def _amount_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count(AMOUNT).alias("n_amounts"),
        total(AMOUNT).alias("total"),
        F.var_pop(AMOUNT).alias("variance"),
        F.min(AMOUNT).alias("min_amount"),
        F.max(AMOUNT).alias("max_amount"),
    ]
