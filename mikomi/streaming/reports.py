"""Streaming jobs for shop reports, which include duplicate deliveries and late corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.functions.accuracy import accuracy_metrics
from mikomi.functions.months import sales_month_start, calendar_months_between
from mikomi.functions.numbers import array_mean, array_to_columns
from mikomi.operators.reports import (
    SHOP_MONTH_KEYS,
    get_changed_series,
    is_valid_report,
    report_sort_key,
    get_latest_reports,
    left_join_stored,
)
from mikomi.operators.series import N_LAGS, collect_latest_months
from mikomi.schema import SHOP, WHOLESALER
from mikomi.session import materialize
from mikomi.sources.output import KeyedTable, Output
from mikomi.streaming.runner import upsert_stream, run_foreach_batch

# A report is late if it is received at least this many calendar months after its sales month.
ALLOWED_LATENESS_MONTHS = 2

# Number of hash buckets used to cluster stored forecasts by shop.
_NUM_SHOP_BUCKETS = 2**14


def keep_latest_reports(
    reports: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain ``latest_reports``: the latest and first reported amounts per shop and month."""
    latest_df = (
        reports.filter(is_valid_report())
        .dropDuplicates(["report_id"])
        .groupBy(SHOP, sales_month_start().alias("ds"))
        .agg(
            F.max(report_sort_key()).alias("last"),
            F.min(report_sort_key()).alias("first"),
            F.count("*").alias("n_reports"),
        )
        .withColumn("first_y", F.col("first.y"))
        .select(*SHOP_MONTH_KEYS, "last.report_id", "last.y", "first_y", "n_reports")
    )
    return upsert_stream(latest_df, SHOP_MONTH_KEYS, output, "latest_reports", every)


def keep_report_arrivals(
    reports: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain ``report_arrivals``: report counts and delays per wholesaler and day."""
    day = F.col("received_on")
    arrivals_df = (
        reports.filter(F.col(WHOLESALER).isNotNull())
        .dropDuplicates(["report_id"])
        .withColumn("received_on", F.to_date("received_at"))
        .groupBy(WHOLESALER, day)
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(
                calendar_months_between(sales_month_start(), day)
                >= ALLOWED_LATENESS_MONTHS
            ).alias("n_late"),
            F.max(F.datediff(day, F.last_day(sales_month_start()))).alias(
                "max_delay_days"
            ),
        )
    )
    return upsert_stream(
        arrivals_df, [WHOLESALER, "received_on"], output, "report_arrivals", every
    )


def keep_next_month_forecast(
    reports: DataFrame, history: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain ``next_month_forecast``: each shop's lags and moving-average forecast.

    The table is initialized from the monthly totals in ``history`` and stores each shop's latest
    months. Reports never delete a month, so older months cannot re-enter the window and batches do
    not need the full history. Each batch reads only the buckets that contain its shops.
    """
    initial_df = _forecast_next_month(history)
    table = KeyedTable(
        output, "next_month_forecast", ["bucket", SHOP], initial_df.schema, sorted=True
    )
    if not table.exists():
        table.replace(initial_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        affected_buckets_df = table.read().filter(
            _build_pushdown_filter(batch_df.select(_shop_bucket()), "bucket")
        )
        stored_months_df = affected_buckets_df.select(SHOP, F.inline("latest"))
        table.upsert(
            _forecast_next_month(get_changed_series(stored_months_df, batch_df))
        )

    run_foreach_batch(
        get_latest_reports(reports), upsert_batch, output, table.name, every
    )
    return table.read().drop("latest", "bucket")


def keep_forecast_accuracy(
    reports: DataFrame, history: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain ``forecast_accuracy``: monthly accuracy of seasonal naive (prior-year) forecasts.

    ``scored_reports`` pairs each shop's actual with its baseline forecast. A correction replaces
    that row and its month's metrics are recomputed, because subtracting an outlier's error from
    running sums would leave floating-point error. Each batch reads only its months of both tables.
    """
    if not output.has("standing_forecasts"):
        forecast_month = F.add_months("ds", 12).alias("ds")
        forecasts_df = history.select(SHOP, forecast_month, F.col("y").alias("yhat"))
        output.write("standing_forecasts", forecasts_df.orderBy("ds", SHOP))
    baseline_df = output.read("standing_forecasts")
    scored_schema = f"{SHOP} string, ds date, y double, yhat double"
    scored_table = KeyedTable(
        output, "scored_reports", ["ds", SHOP], scored_schema, sorted=True
    )
    table = KeyedTable(
        output,
        "forecast_accuracy",
        ["ds"],
        _compute_monthly_accuracy(scored_table.read()).schema,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        is_affected = _build_pushdown_filter(batch_df, "ds")
        scored_table.upsert(left_join_stored(batch_df, baseline_df.filter(is_affected)))
        table.upsert(_compute_monthly_accuracy(scored_table.read().filter(is_affected)))

    run_foreach_batch(
        get_latest_reports(reports), upsert_batch, output, table.name, every
    )
    return table.read()


def _shop_bucket() -> Column:
    return F.pmod(F.hash(SHOP), F.lit(_NUM_SHOP_BUCKETS)).alias("bucket")


def _build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build an IN filter on a low-cardinality ``column``, using literals for predicate pushdown."""
    sql_type = batch_df.schema[column].dataType.simpleString()
    values = batch_df.agg(F.collect_set(column)).first()[0]
    literals = ", ".join(f"{sql_type}('{value}')" for value in values)
    return F.expr(f"{column} IN ({literals or 'NULL'})")


def _forecast_next_month(series_df: DataFrame) -> DataFrame:
    return collect_latest_months(series_df, SHOP, N_LAGS).select(
        SHOP,
        F.add_months(F.col("latest")[0]["ds"], 1).alias("next_ds"),
        *array_to_columns("latest.y", "lag", N_LAGS),
        F.when(F.size("latest") == N_LAGS, array_mean("latest.y")).alias("yhat"),
        "latest",
        _shop_bucket(),
    )


def _compute_monthly_accuracy(scored_df: DataFrame) -> DataFrame:
    metrics_df = scored_df.groupBy("ds").agg(
        F.count("yhat").alias("n_scored"),
        F.count_if(F.col("yhat").isNull()).alias("n_unforecast"),
        *accuracy_metrics(F.col("y"), F.col("yhat")),
    )
    return metrics_df.drop("r2")
