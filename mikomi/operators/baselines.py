"""Naive baseline forecasts and their errors, used as benchmarks and fallbacks for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.functions.accuracy import accuracy_metrics
from mikomi.functions.months import month_number, month_start_ahead, horizon_steps
from mikomi.operators.series import (
    HORIZON,
    N_LAGS,
    series_window,
    lag_column_names,
    collect_latest_months,
    with_lags,
)


def lag_mean_forecast(lags: Sequence[str], horizon: int) -> Column:
    """Return an array of ``horizon`` moving-average forecasts, each fed back as the latest lag.

    The recursion is linear, so each step is a fixed weighted sum of the initial ``lags``.
    Weighting their differences from the latest lag keeps a constant series exactly constant.
    """
    n_lags = len(lags)
    window = [
        [float(row == column) for column in range(n_lags)] for row in range(n_lags)
    ]
    forecasts = []
    for _ in range(horizon):
        weights = [sum(column) / n_lags for column in zip(*window)]
        window = [weights, *window[:-1]]
        terms = (
            f"{weight!r}D * ({lag} - {lags[0]})" for weight, lag in zip(weights, lags)
        )
        forecasts.append(F.expr(f"{lags[0]} + ({' + '.join(terms)})"))
    return F.array(*forecasts)


def recursive_baseline(
    series: DataFrame, key: str, n_lags: int = N_LAGS, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series with at least ``n_lags`` months using :func:`lag_mean_forecast`."""
    lags = [f"latest[{i}].y" for i in range(n_lags)]
    forecasts = (
        collect_latest_months(series, key, n_lags)
        .filter(F.size("latest") == n_lags)
        .select(
            key,
            F.col("latest")[0]["ds"].alias("last_ds"),
            F.posexplode(lag_mean_forecast(lags, horizon)).alias("place", "yhat"),
        )
    )
    step = F.col("place") + 1
    return forecasts.select(
        key, step.alias("step"), month_start_ahead("last_ds", step).alias("ds"), "yhat"
    )


def rolling_backtest(
    series: DataFrame, key: str, n_lags: int = N_LAGS, horizon: int = HORIZON
) -> DataFrame:
    """Run the recursive baseline from every past month and score it per origin and step.

    Step k is scored against the actual value k calendar months after the origin, if present.
    """
    lags = ["y", *lag_column_names(n_lags - 1)]
    horizon_window = Window.partitionBy(key).orderBy("month").rangeBetween(1, horizon)
    origins = (
        with_lags(series, key, n_lags - 1)
        .withColumn("month", month_number("ds"))
        .withColumn(
            "outcomes", F.collect_list(F.struct("month", "y")).over(horizon_window)
        )
        .dropna(subset=lags)
        .withColumn("path", lag_mean_forecast(lags, horizon))
    )
    step = F.col("outcome.month") - F.col("month")
    return (
        origins.select("ds", "month", "path", F.explode("outcomes").alias("outcome"))
        .groupBy(F.col("ds").alias("origin_ds"), step.alias("step"))
        .agg(
            F.count("*").alias("n_series"),
            *accuracy_metrics(F.col("outcome.y"), F.get("path", step - 1)),
        )
    )


def baseline_accuracy(series: DataFrame, key: str, n_lags: int = N_LAGS) -> DataFrame:
    """Score the one-step baselines 'last_value', 'lag_mean' and 'last_year' for every series."""
    last_year_window = (
        Window.partitionBy(key).orderBy(month_number("ds")).rangeBetween(-12, -12)
    )
    predictions = {
        "last_value": F.col("lag_1"),
        "lag_mean": lag_mean_forecast(lag_column_names(n_lags), 1)[0],
        "last_year": F.first("y").over(last_year_window),
    }
    # Unlike unpivot, exploding a map keeps the rows partitioned by key.
    prediction_map = F.map_from_arrays(F.lit(list(predictions)), F.array(*predictions))
    return (
        with_lags(series, key, n_lags)
        .withColumns(predictions)
        .select(key, "y", F.explode(prediction_map).alias("baseline", "yhat"))
        .filter(F.col("yhat").isNotNull())
        .groupBy(key, "baseline")
        .agg(
            F.count("*").cast("int").alias("n_scored"),
            F.count_if(F.col("y") == 0).cast("int").alias("n_zero_actual"),
            *accuracy_metrics(F.col("y"), F.col("yhat")),
        )
    )


def seasonal_baseline(series: DataFrame, key: str, horizon: int = HORIZON) -> DataFrame:
    """Compute a seasonal naive forecast from each calendar month's latest amount.

    Calendar months with no history fall back to the series' latest amount. Returns one row per
    series with ``last_ds``, the ``forecasts`` array, and the backtest accuracy over the
    ``n_scored`` months after the first.
    """
    month_window = Window.partitionBy(key, F.month("ds")).orderBy("ds")
    backtest = series.withColumns(
        {
            "yhat": F.coalesce(
                F.lag("y").over(month_window), F.lag("y").over(series_window(key))
            ),
            "is_latest": F.lead("ds").over(month_window).isNull(),
        }
    )
    latest_entry = F.when(F.col("is_latest"), F.struct(F.month("ds"), "y"))
    summary = backtest.groupBy(key).agg(
        F.max("ds").alias("last_ds"),
        F.count("yhat").cast("int").alias("n_scored"),
        *accuracy_metrics(F.col("y"), F.col("yhat")),
        F.map_from_entries(F.collect_list(latest_entry)).alias("by_calendar_month"),
        F.max_by("y", "ds").alias("last_y"),
    )

    def forecast_step(step: Column) -> Column:
        calendar_month = F.month(month_start_ahead("last_ds", step))
        return F.coalesce(
            F.try_element_at("by_calendar_month", calendar_month), "last_y"
        )

    forecasts = F.transform(horizon_steps(horizon), forecast_step)
    return summary.withColumn("forecasts", forecasts).drop(
        "by_calendar_month", "last_y"
    )
