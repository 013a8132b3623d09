"""Jobs that incrementally update the stored series, lags and forecasts from reports.

Each job reads the target table, computes the changes from the reports and upserts only those rows.
Upserts are atomic, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.functions.months import month_start_ahead
from mikomi.functions.numbers import rounded
from mikomi.models import trend_season
from mikomi.operators import reports as rules
from mikomi.operators.reports import SHOP_MONTH_KEYS
from mikomi.operators.series import HORIZON, lag_column_names, with_lags
from mikomi.schema import SHOP
from mikomi.session import materialize
from mikomi.sources.output import KeyedTable, Output


def series_table(output: Output) -> KeyedTable:
    """Return ``shop_series``: each shop's monthly ``y`` with its source report, if any."""
    schema = (
        f"{SHOP} string, ds date, received_at timestamp_ntz, report_id bigint, y double"
    )
    return KeyedTable(output, "shop_series", SHOP_MONTH_KEYS, schema)


def lag_table(output: Output) -> KeyedTable:
    """Return ``shop_lags``: each shop's monthly ``y`` with its lags."""
    value_fields = ", ".join(f"{name} double" for name in ("y", *lag_column_names()))
    return KeyedTable(
        output, "shop_lags", SHOP_MONTH_KEYS, f"{SHOP} string, ds date, {value_fields}"
    )


def forecast_table(output: Output) -> KeyedTable:
    """Return ``shop_forecasts``: each shop's forecast for the month starts after its last month."""
    schema = f"{SHOP} string, n_months int, last_ds date, forecasts array<bigint>"
    return KeyedTable(output, "shop_forecasts", [SHOP], schema)


def init_series_table(series: DataFrame, output: Output) -> None:
    """Initialise ``shop_series`` from booked monthly totals."""
    series_table(output).replace(rules.with_null_report_columns(series))


def init_lag_table(series: DataFrame, output: Output) -> None:
    """Initialise ``shop_lags`` from booked monthly totals."""
    lag_table(output).replace(with_lags(series, SHOP))


def init_forecast_table(output: Output) -> None:
    """Initialise ``shop_forecasts`` by fitting a model for every shop in ``shop_series``."""
    forecast_table(output).replace(_fit_and_forecast(series_table(output).read()))


def merge_reports(reports: DataFrame, output: Output) -> DataFrame:
    """Merge ``reports`` into ``shop_series`` and return all its rows with their merge ``action``.

    Reports without a shop or an amount are quarantined in ``reports_set_aside``.
    """
    _quarantine_invalid_reports(reports, output)
    table = series_table(output)
    existing_df = table.read()
    changes = table.upsert(
        rules.compute_report_changes(existing_df, rules.get_latest_reports(reports))
    )
    merged_df = rules.apply_upserts(
        existing_df.withColumn("action", F.lit("kept")), changes
    )
    return merged_df.select(*SHOP_MONTH_KEYS, "y", "report_id", "action")


def refresh_lags(reports: DataFrame, output: Output) -> DataFrame:
    """Upsert and return the rows of ``shop_lags`` changed by ``reports``."""
    table = lag_table(output)
    return table.upsert(
        rules.compute_lag_changes(table.read(), rules.get_latest_reports(reports))
    )


def refresh_forecasts(reports: DataFrame, output: Output) -> DataFrame:
    """Merge ``reports``, refit only the shops whose series changed, and upsert their forecasts.

    Returns every shop's old and new forecasts with its ``action``: 'added', 'refitted' or 'kept'.
    The series is updated last so that a rerun after a partial failure still detects the changes.
    """
    series = series_table(output)
    forecasts = forecast_table(output)
    latest_reports = rules.get_latest_reports(reports)
    previous_forecasts = forecasts.read()
    existing_df = series.read().join(latest_reports, SHOP, "left_semi")
    changes = materialize(rules.compute_report_changes(existing_df, latest_reports))
    value_changes = changes.filter(F.col("action") != "confirmed")
    updated_forecasts = forecasts.upsert(
        _fit_and_forecast(rules.get_changed_series(existing_df, value_changes))
    )
    series.upsert(changes)

    old_df = previous_forecasts.alias("old")
    new_df = updated_forecasts.alias("new")
    action = (
        F.when(F.col("old.forecasts").isNull(), "added")
        .when(F.col("new.forecasts").isNotNull(), "refitted")
        .otherwise("kept")
    )
    n_months, last_ds, current_forecasts = (
        F.coalesce(f"new.{name}", f"old.{name}").alias(name)
        for name in ("n_months", "last_ds", "forecasts")
    )
    return old_df.join(new_df, SHOP, "full").select(
        SHOP,
        n_months,
        last_ds,
        action.alias("action"),
        F.col("old.forecasts").alias("old_forecasts"),
        current_forecasts,
    )


def refresh_all(reports: DataFrame, output: Output) -> DataFrame:
    """Apply ``reports`` to the series and both derived tables, creating the latter if missing.

    Returns the result of :func:`refresh_forecasts`.
    """
    existing_df = series_table(output).read()
    lags = lag_table(output)
    if not lags.exists():
        init_lag_table(existing_df.select(*SHOP_MONTH_KEYS, "y"), output)
    if not forecast_table(output).exists():
        init_forecast_table(output)
    _quarantine_invalid_reports(reports, output)
    changes = materialize(
        rules.compute_report_changes(existing_df, rules.get_latest_reports(reports))
    )
    lags.upsert(rules.compute_lag_changes(lags.read(), changes))
    return refresh_forecasts(reports, output)


def _quarantine_invalid_reports(reports: DataFrame, output: Output) -> None:
    output.write("reports_set_aside", reports.filter(~rules.is_valid_report()))


def _fit_and_forecast(series: DataFrame) -> DataFrame:
    models = trend_season.filter_fitted_series(
        trend_season.fit_totals(series, SHOP, trend_season.SMOOTH_SETTINGS)
    )
    forecasts = F.transform(
        trend_season.forecast_array(HORIZON, month_start_ahead), rounded
    )
    return models.select(SHOP, "n_months", "last_ds", forecasts.alias("forecasts"))
