"""Fit one trend and seasonality model per series, and predict from the resulting model table.

Spark aggregates the rows to a few statistics per series and month, so the cost of a fit does not
depend on the input row count. The model table has one row per series. Predictions are column
expressions over that row and need neither Python workers nor the history.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.functions.aggregates import collect_sorted
from mikomi.functions.months import month_end_ahead, horizon_steps
from mikomi.functions.numbers import array_mean, array_sum, rounded
from mikomi.models.packed import map_series
from mikomi.models.trend_fit import DAYS_PER_YEAR, Equations, TrendSettings, fit_trend
from mikomi.schema import AMOUNT
from mikomi.session import spread

MIN_MONTHS = 2
INTERVAL_WIDTH = 0.8

STANDARD_SETTINGS = TrendSettings()
# Twelve dates a year identify five harmonics. Any more would only overfit a single shop's noise.
SMOOTH_SETTINGS = TrendSettings(harmonics=5, cautious=True)

# Model table columns required for prediction.
PARAMETER_COLUMNS = (
    "first_ds",
    "last_ds",
    "y_scale",
    "changepoints",
    "m",
    "k",
    "deltas",
    "betas",
    "sigma",
    "slope_error",
)
FIT_SCHEMA = """
    y_scale double, changepoints array<double>, m double, k double, deltas array<double>,
    betas array<double>, sigma double, slope_error double, fit_rmse double, objective double,
    converged boolean"""
COVERAGE_COLUMNS = ("n_obs", "n_months", "first_ds", "last_ds", "latest_ds", "history")
# The point forecast and its prediction interval bounds.
PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Maps a series' latest month and a forecast step to the forecast date.
ForecastDateFn = Callable[[str, Column], Column]


def aggregate_monthly_observations(df: DataFrame, key: str, ds: Column) -> DataFrame:
    """Aggregate individual observations by series and month.

    Computes the count, mean, sum of squared deviations (``scatter``) and maximum absolute value
    (``peak``).
    """
    return (
        df.filter(F.col(key).isNotNull() & ds.isNotNull())
        .groupBy(key, ds.alias("ds"))
        .agg(
            F.count(AMOUNT).alias("n_obs"),
            F.avg(AMOUNT).alias("y"),
            (F.var_pop(AMOUNT) * F.count(AMOUNT)).alias("scatter"),
            F.max(F.abs(AMOUNT)).alias("peak"),
        )
    )


def coverage_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``COVERAGE_COLUMNS`` over a series' months.

    ``first_ds`` and ``last_ds`` span the ``n_months`` that have observations. ``latest_ds`` and
    ``history`` also include months without observations.
    """
    observed_ds = F.when(F.col("n_obs") > 0, F.col("ds"))
    aggregates = (
        F.sum("n_obs"),
        F.count(observed_ds).cast("int"),
        F.min(observed_ds),
        F.max(observed_ds),
        F.max("ds"),
        collect_sorted("ds", "n_obs", "y"),
    )
    return [expr.alias(name) for name, expr in zip(COVERAGE_COLUMNS, aggregates)]


def fit_months(
    monthly: DataFrame, key: str, settings: TrendSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Fit a model table to the output of :func:`aggregate_monthly_observations`.

    Series with fewer than ``MIN_MONTHS`` observed months get null parameters.
    """
    packed = monthly.groupBy(key).agg(
        *coverage_aggregates(),
        F.sum("scatter").alias("scatter"),
        F.max("peak").alias("peak"),
    )
    return map_series(
        spread(packed, key),
        partial(_fit_series, settings=settings),
        arguments=["history", "scatter", "peak"],
        returns=FIT_SCHEMA,
        keep=[key, *COVERAGE_COLUMNS],
    )


def fit_totals(
    series: DataFrame,
    key: str,
    settings: TrendSettings = STANDARD_SETTINGS,
    seen: Column | None = None,
) -> DataFrame:
    """Fit a model table to monthly totals, treating each month as one observation.

    Months where ``seen`` is false are held out of the fit but stay in ``history`` with ``n_obs`` 0.
    """
    seen = F.lit(True) if seen is None else seen
    monthly = series.withColumns(
        {
            "n_obs": seen.cast("bigint"),
            "scatter": F.lit(0.0),
            "peak": F.when(seen, F.abs("y")),
        }
    )
    return fit_months(monthly, key, settings)


def filter_fitted_series(fits: DataFrame) -> DataFrame:
    """Return the series with enough observed months to be fitted."""
    return fits.filter(F.col("n_months") >= MIN_MONTHS)


def too_short(fits: DataFrame, key: str) -> DataFrame:
    """Return the series that are too short to fit, with their number of observed months."""
    short_series = fits.filter(F.col("n_months") < MIN_MONTHS)
    return short_series.select(key, "n_months", F.lit("too_short").alias("status"))


def find_unconverged_series(fits: DataFrame, key: str) -> DataFrame:
    """Return the series that hit the iteration limit before converging. Their models are kept."""
    return fits.filter(~F.col("converged")).select(key, "n_months", "objective")


def trend(ds: Column) -> Column:
    """Return the model's trend on date ``ds``, in yen."""
    t = _scaled_time(ds)

    def changepoint_term(delta: Column, changepoint: Column) -> Column:
        return F.when(
            (delta != 0) & (t > changepoint), delta * (t - changepoint)
        ).otherwise(0.0)

    adjustment = array_sum(F.zip_with("deltas", "changepoints", changepoint_term))
    return F.col("y_scale") * (F.col("m") + F.col("k") * t + adjustment)


def yearly(ds: Column) -> Column:
    """Return the model's yearly seasonality on date ``ds``, relative to the trend."""
    angle = F.unix_date(ds) * (2 * math.pi / DAYS_PER_YEAR)

    def fourier_term(beta: Column, index: Column) -> Column:
        phase = angle * (F.shiftright(index, 1) + 1)
        return beta * F.when(index % 2 == 0, F.sin(phase)).otherwise(F.cos(phase))

    return array_sum(F.transform("betas", fourier_term))


def yhat(ds: Column) -> Column:
    """Return the model's prediction for date ``ds``, with any regressors held at their means."""
    return trend(ds) * (1 + yearly(ds))


def forecast_array(horizon: int, date_fn: ForecastDateFn = month_end_ahead) -> Column:
    """Return an array of predictions for ``horizon`` steps after the series' latest month."""
    return F.transform(
        F.transform(horizon_steps(horizon), lambda step: date_fn("latest_ds", step)),
        yhat,
    )


def with_predictions(df: DataFrame, width: float = INTERVAL_WIDTH) -> DataFrame:
    """Add ``trend``, ``yearly``, ``yhat`` and bounds to rows with model parameters and a ``ds``.

    Future changepoints are assumed to have the same rate and magnitude as in the history: c per
    unit of t, with Laplace-distributed slope changes whose scale b is the mean absolute delta. At a
    distance d past the history, the trend variance is 2 * c * b^2 * d^3 / 3, and a slope error s
    adds s^2 * d * (1 + d). The bounds come from a normal distribution with that variance, plus the
    observation noise for ``yhat``.
    """
    ds = F.col("ds")
    z = NormalDist().inv_cdf((1 + width) / 2)
    distance = F.greatest(_scaled_time(ds) - 1, F.lit(0.0))
    scale = F.coalesce(
        array_mean(F.transform("deltas", lambda delta: F.abs(delta))), F.lit(0.0)
    )
    slope_term = F.col("slope_error") * F.sqrt(distance * (1 + distance))
    trend_std = F.hypot(
        scale * F.sqrt(2 * F.size("deltas") * distance**3 / 3), slope_term
    )
    components = df.withColumns(
        {"trend": trend(ds), "yearly": yearly(ds), "_drift": trend_std}
    )
    seasonal_factor = 1 + F.col("yearly")
    margin_scale = z * F.col("y_scale")
    trend_margin = margin_scale * F.col("_drift")
    margin = margin_scale * F.hypot(F.col("_drift") * seasonal_factor, "sigma")
    prediction = F.col("trend") * seasonal_factor
    return components.withColumns(
        {
            "trend_lower": F.col("trend") - trend_margin,
            "trend_upper": F.col("trend") + trend_margin,
            "yhat": prediction,
            "yhat_lower": prediction - margin,
            "yhat_upper": prediction + margin,
        }
    ).drop("_drift")


def forecast(
    models: DataFrame, horizon: int, date_fn: ForecastDateFn = month_end_ahead
) -> DataFrame:
    """Apply :func:`with_predictions` to each model and ``step`` after its series' latest month."""
    future = models.withColumn("step", F.explode(horizon_steps(horizon)))
    return with_predictions(
        future.withColumn("ds", date_fn("latest_ds", F.col("step")))
    )


def interval_forecast(models: DataFrame, key: str, horizon: int) -> DataFrame:
    """Return month-end forecasts and their bounds, rounded to whole yen for publishing."""
    value_cols = (rounded(name).alias(name) for name in PREDICTION_COLUMNS)
    return forecast(models, horizon).select(key, "step", "ds", *value_cols)


def predict_components(models: DataFrame, key: str, horizon: int) -> DataFrame:
    """Return trend, seasonality and prediction for the history and ``horizon`` more month ends."""
    value_cols = ("trend", "trend_lower", "trend_upper", "yearly", *PREDICTION_COLUMNS)
    return build_timeline(models, key, horizon).select(
        key, "ds", "is_future", "y", *value_cols
    )


def build_timeline(models: DataFrame, key: str, horizon: int) -> DataFrame:
    """Apply :func:`with_predictions` to the historical dates and the next ``horizon`` month ends.

    The result also includes ``is_future``, ``n_obs`` and ``y``.
    """

    def future_point(step: Column) -> Column:
        ds = month_end_ahead(F.trunc(F.date_add("latest_ds", 1), "month"), step).alias(
            "ds"
        )
        defaults = (
            F.lit(0).cast("bigint").alias("n_obs"),
            F.lit(None).cast("double").alias("y"),
        )
        return F.struct(ds, *defaults)

    points = F.concat("history", F.transform(horizon_steps(horizon), future_point))
    timeline = models.select(key, "latest_ds", *PARAMETER_COLUMNS, F.inline(points))
    return with_predictions(timeline).withColumn(
        "is_future", F.col("ds") > F.col("latest_ds")
    )


def _scaled_time(ds: Column) -> Column:
    return F.try_divide(F.datediff(ds, "first_ds"), F.datediff("last_ds", "first_ds"))


def _fit_series(
    history: dict, scatter: float, peak: float, settings: TrendSettings
) -> dict:
    observed_idx = np.flatnonzero(history["n_obs"])
    if len(observed_idx) < MIN_MONTHS:
        return {}
    counts = history["n_obs"][observed_idx]
    weight = np.sqrt(counts)
    empty_regressors = np.empty((len(observed_idx), 0))
    y = weight * history["y"][observed_idx]
    days = history["ds"][observed_idx]
    n = counts.sum()
    equations = Equations(days, weight, y, empty_regressors, n, scatter, peak)
    return fit_trend(equations, settings)
