"""Monthly series: one row per key and month, with the month in ``ds`` and the amount in ``y``.

:func:`monthly_series` is the only step that reads raw rows, and it uses map-side aggregation. Even
the largest chain then has one row per month, so windows partitioned by key are cheap and unskewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mikomi.functions.aggregates import collect_sorted, total
from mikomi.functions.months import (
    sales_month_start,
    month_end_ahead,
    month_start_ahead,
    calendar_months_between,
    horizon_steps,
)
from mikomi.schema import AMOUNT

N_LAGS = 6
HORIZON = 12


def lag_column_names(n_lags: int = N_LAGS) -> list[str]:
    """Return the column names ``lag_1`` (most recent) through ``lag_<n_lags>``."""
    return [f"lag_{lag}" for lag in range(1, n_lags + 1)]


def series_window(key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by month."""
    return Window.partitionBy(key).orderBy("ds")


def with_month_columns(df: DataFrame) -> DataFrame:
    """Derive ``sales_year`` and ``sales_month`` from ``sales_date`` if either is missing.

    An invalid ``sales_date`` fails the job, as its amount would otherwise be silently dropped.
    """
    if {"sales_year", "sales_month"} <= set(
        df.columns
    ) or "sales_date" not in df.columns:
        return df
    error_message = F.format_string("sales_date is not a date: %s", "sales_date")
    sales_date = F.coalesce(
        F.col("sales_date").try_cast("date"), F.raise_error(error_message)
    )
    return df.withColumns(
        {"sales_year": F.year(sales_date), "sales_month": F.month(sales_date)}
    )


def monthly_series(df: DataFrame, key: str, features: Sequence[str] = ()) -> DataFrame:
    """Aggregate by non-null key and month into ``n_rows``, the total ``y`` and feature means.

    Months without rows are omitted. ``y`` is 0 if all of a month's amounts are null.
    """
    return (
        with_month_columns(df)
        .filter(F.col(key).isNotNull())
        .groupBy(key, sales_month_start().alias("ds"))
        .agg(
            F.count("*").alias("n_rows"),
            total(AMOUNT).alias("y"),
            *(F.avg(feature).alias(feature) for feature in features),
        )
    )


def monthly_totals(df: DataFrame, key: str) -> DataFrame:
    """Return only the key, ``ds`` and ``y`` columns of :func:`monthly_series`."""
    return monthly_series(df, key).drop("n_rows")


def get_max_month(df: DataFrame) -> Column:
    """Eagerly compute the latest month in ``df`` and return it as a date literal."""
    return F.lit(df.agg(F.max(sales_month_start()).cast("string")).first()[0]).cast(
        "date"
    )


def with_lags(series: DataFrame, key: str, n_lags: int = N_LAGS) -> DataFrame:
    """Add lags of ``y``. Lags are row-based, so missing months are skipped unless filled first."""
    names = lag_column_names(n_lags)
    return series.withColumns(
        {
            name: F.lag("y", lag).over(series_window(key))
            for lag, name in enumerate(names, start=1)
        }
    )


def fill_missing_months(series: DataFrame, key: str) -> DataFrame:
    """Fill gaps within each series with rows where ``is_present`` is false and ``y`` is null."""
    months_to_next = F.coalesce(
        calendar_months_between("ds", F.lead("ds").over(series_window(key))), F.lit(1)
    )
    spans = series.withColumn("span", months_to_next)
    months = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    is_present = F.col("offset") == 0
    return months.select(
        key,
        F.add_months("ds", "offset").alias("ds"),
        is_present.alias("is_present"),
        F.when(is_present, F.col("y")).alias("y"),
    )


def collect_latest_months(series: DataFrame, key: str, n_months: int) -> DataFrame:
    """Collect each key's last ``n_months`` (``ds``, ``y``) structs in ``latest``, newest first."""
    latest = F.slice(F.reverse(collect_sorted("ds", "y")), 1, n_months)
    return series.groupBy(key).agg(latest.alias("latest"))


def build_future_frame(
    df: DataFrame, key: str, features: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Generate ``horizon`` steps after each key's last month, with features at row-level means.

    Forests use ``month_start`` as a step's date; trend models use ``month_end``, one day earlier.
    """
    means = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(sales_month_start()).alias("last_ds"),
            *(F.avg(f).alias(f) for f in features),
        )
    )
    step = F.col("step")
    return means.withColumn("step", F.explode(horizon_steps(horizon))).select(
        key,
        "step",
        month_start_ahead("last_ds", step).alias("month_start"),
        month_end_ahead("last_ds", step).alias("month_end"),
        *features,
    )
