"""Data quality reports on raw shop rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from mikomi.functions.listing import parse_opening_date
from mikomi.functions.months import sales_month_start, calendar_months_between
from mikomi.operators.series import series_window
from mikomi.schema import AMOUNT, SHOP


def column_completeness(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts for every column in a single scan.

    Rows are first aggregated by value, so even a heavily skewed value is shuffled once per task.
    """
    stack_args = ", ".join(
        (
            f"'{field.name}', `{field.name}`, double(NULL)"
            if isinstance(field.dataType, StringType)
            else f"'{field.name}', string(NULL), double(`{field.name}`)"
        )
        for field in df.schema
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(F.count("*").alias("n"))
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("n")
    )
    is_missing = F.col("text").isNull() & F.col("number").isNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            _sum_where("n", is_missing).alias("n_missing"),
            _sum_where("n", F.col("text") == "").alias("n_empty"),
            F.count_if(~is_missing).alias("n_distinct"),
        )
        .withColumn("missing_share", F.try_divide("n_missing", "n_rows"))
    )


def series_quality(df: DataFrame, key: str) -> DataFrame:
    """Report gaps, multi-row months, duplicates and missing, zero or negative amounts per series.

    Duplicates are detected by a SHA-256 digest of the whole row, to avoid shuffling wide rows.
    """
    distinct_rows = (
        df.filter(F.col(key).isNotNull())
        .groupBy(
            key,
            sales_month_start().alias("ds"),
            AMOUNT,
            _row_digest(df).alias("digest"),
        )
        .agg(F.count("*").alias("copies"))
    )
    monthly_counts = distinct_rows.groupBy(key, "ds").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeated_rows"),
        F.count(AMOUNT).alias("n_amounts"),
        _sum_where("copies", F.col(AMOUNT) == 0).alias("n_zero_rows"),
        _sum_where("copies", F.col(AMOUNT) < 0).alias("n_negative_rows"),
    )
    gap = F.coalesce(
        calendar_months_between(F.lag("ds").over(series_window(key)), "ds") - 1,
        F.lit(0),
    )
    return (
        monthly_counts.withColumn("gap", gap)
        .groupBy(key)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").cast("int").alias("n_months"),
            F.sum("gap").cast("int").alias("n_absent"),
            F.max("gap").alias("longest_gap"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_repeated_rows").alias("n_repeated_rows"),
            F.count_if(F.col("n_rows") > 1).cast("int").alias("n_multi_row_months"),
            F.count_if(F.col("n_amounts") == 0).cast("int").alias("n_no_amount_months"),
            F.sum("n_zero_rows").alias("n_zero_rows"),
            F.sum("n_negative_rows").alias("n_negative_rows"),
        )
    )


def audit_opening_dates(df: DataFrame) -> DataFrame:
    """Report parse status and counts of rows, shops and pre-opening sales per opening date string."""
    is_before_opening = F.last_day(sales_month_start()) < parse_opening_date()
    counts = (
        df.filter(F.col("opening_date").isNotNull())
        .groupBy("opening_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(SHOP).alias("n_shops"),
            F.count_if(is_before_opening).alias("n_before_opening"),
        )
    )
    status = (
        F.when(parse_opening_date().isNotNull(), "parsed")
        .when(F.col("opening_date") == "", "empty")
        .otherwise("unparsed")
    )
    return counts.select(
        "opening_date",
        parse_opening_date().alias("opened_on"),
        status.alias("status"),
        "n_rows",
        "n_shops",
        "n_before_opening",
    )


def _sum_where(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _row_digest(df: DataFrame) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal numbers serialize identically.
    value_exprs = (
        (
            f"`{field.name}` + 0"
            if isinstance(field.dataType, DoubleType)
            else f"`{field.name}`"
        )
        for field in df.schema
    )
    array_args = ", ".join(f"string({expr})" for expr in value_exprs)
    return F.unhex(F.sha2(F.to_json(F.expr(f"array({array_args})")), 256))
