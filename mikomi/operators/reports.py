"""Upsert reports, which restate a shop's monthly total, into stored series.

Reports are deduplicated by latest ``received_at``, then highest ``report_id``. Taking a maximum is
order-independent and idempotent under redelivery, so the same rule works for batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.functions.months import sales_month_start
from mikomi.operators.series import N_LAGS, lag_column_names, with_lags
from mikomi.schema import AMOUNT, SHOP

SHOP_MONTH_KEYS = [SHOP, "ds"]
# Amounts that differ by less than this are treated as equal.
AMOUNT_TOLERANCE = 0.005


def is_valid_report() -> Column:
    """Return a predicate matching reports with a non-null shop and amount."""
    return F.col(SHOP).isNotNull() & F.col(AMOUNT).isNotNull()


def report_sort_key() -> Column:
    """Return a struct of ``received_at``, ``report_id`` and ``y``; its max is the latest report."""
    return F.struct("received_at", "report_id", F.col(AMOUNT).alias("y"))


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report (``received_at``, ``report_id``, ``y``) per shop and month."""
    return (
        reports.filter(is_valid_report())
        .groupBy(SHOP, sales_month_start().alias("ds"))
        .agg(F.max(report_sort_key()).alias("winner"))
        .select(*SHOP_MONTH_KEYS, "winner.*")
    )


def with_null_report_columns(series: DataFrame) -> DataFrame:
    """Conform a series to the schema of :func:`get_latest_reports`, with null report metadata."""
    return series.select(
        *SHOP_MONTH_KEYS,
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("report_id"),
        "y",
    )


def left_join_stored(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Left-join a large stored table onto ``reports`` by shop and month.

    A left outer join cannot broadcast its left side. The preceding semi-join can broadcast the
    reports if Spark estimates them to be small enough, which avoids shuffling the stored table.
    """
    return reports.join(
        stored.join(reports, SHOP_MONTH_KEYS, "left_semi"), SHOP_MONTH_KEYS, "left"
    )


def compute_report_changes(stored: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Label each report's ``action`` on the stored series: 'inserted', 'updated' or 'confirmed'.

    A report is dropped as stale if the stored amount already comes from a later report.
    """
    version = F.struct("received_at", "report_id")
    old_df = stored.select(
        *SHOP_MONTH_KEYS, F.col("y").alias("old_y"), version.alias("old_origin")
    )
    action = (
        F.when(F.col("old_y").isNull(), "inserted")
        .when(_moved(F.col("old_y"), F.col("y")), "updated")
        .otherwise("confirmed")
    )
    return (
        left_join_stored(latest_reports, old_df)
        .filter(F.col("old_origin").isNull() | (version >= F.col("old_origin")))
        .select(*latest_reports.columns, action.alias("action"))
    )


def apply_upserts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``stored`` with ``changes`` upserted by shop and month."""
    unchanged_df = stored.join(changes, SHOP_MONTH_KEYS, "left_anti")
    return unchanged_df.unionByName(changes.select(stored.columns))


def get_changed_series(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full updated series (shop, ``ds``, ``y``) for only the shops in ``changes``."""
    history = stored.select(*SHOP_MONTH_KEYS, "y").join(changes, SHOP, "left_semi")
    return apply_upserts(history, changes)


def compute_lag_changes(
    lag_table: DataFrame, latest_reports: DataFrame, n_lags: int = N_LAGS
) -> DataFrame:
    """Return the lag table rows that ``latest_reports`` inserts or updates, with new values."""
    value_cols = ["y", *lag_column_names(n_lags)]
    affected_df = lag_table.join(latest_reports, SHOP, "left_semi")
    old_df = affected_df.select(*SHOP_MONTH_KEYS, F.array(*value_cols).alias("old"))
    new_df = with_lags(
        apply_upserts(affected_df.select(*SHOP_MONTH_KEYS, "y"), latest_reports),
        SHOP,
        n_lags,
    )
    has_changed = F.array_contains(
        F.zip_with("old", F.array(*value_cols), _moved), True
    )
    action = F.when(F.col("old").isNull(), "inserted").when(has_changed, "updated")
    diff_df = new_df.join(old_df, SHOP_MONTH_KEYS, "left").select(
        *SHOP_MONTH_KEYS, action.alias("action"), *value_cols
    )
    return diff_df.filter(F.col("action").isNotNull())


def _moved(old: Column, new: Column) -> Column:
    return F.coalesce(F.abs(new - old) >= AMOUNT_TOLERANCE, new.isNotNull())
