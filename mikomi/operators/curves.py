"""Simple least-squares curve fits for each series, solved in closed form from aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.functions.aggregates import collect_sorted
from mikomi.functions.months import month_number
from mikomi.functions.numbers import array_mean, zero_below

# Coefficients below this fraction of a series' largest absolute amount are floating-point noise.
_RELATIVE_TOLERANCE = 1e-7


def fit_compound_growth(series: DataFrame, key: str, min_months: int = 12) -> DataFrame:
    """Fit ``base * growth^years`` to each series' positive months by log-linear regression.

    ``projected`` is the fitted value one year after the last positive month.
    """
    fits = (
        series.filter(F.col("y") > 0)
        .withColumns({"log_y": F.log("y"), "month": month_number("ds")})
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.regr_slope("log_y", "month").alias("slope"),
            F.avg("month").alias("mean_month"),
            F.avg("log_y").alias("mean_log_y"),
        )
    )

    def predict(month: Column) -> Column:
        return F.exp(
            F.col("mean_log_y") + F.col("slope") * (month - F.col("mean_month"))
        )

    return fits.filter(F.col("n_months") >= min_months).select(
        key,
        "n_months",
        "first_ds",
        "last_ds",
        predict(month_number("first_ds")).alias("base"),
        F.exp(12 * F.col("slope")).alias("growth"),
        predict(month_number("last_ds") + 12).alias("projected"),
    )


def fit_harmonic(series: DataFrame, key: str) -> DataFrame:
    """Fit a linear trend plus one yearly harmonic to each series covering all 12 calendar months.

    The slope is per month since the start of the series, and the phase is 0 in January. The error
    is computed directly from the residuals to avoid catastrophic cancellation on a perfect fit.
    """
    angle = (F.month("ds") - 1) * (2 * math.pi / 12)
    terms = {"slope": "month", "sin_coef": "sine", "cos_coef": "cosine"}
    points = series.withColumns(
        {"month": month_number("ds"), "sine": F.sin(angle), "cosine": F.cos(angle)}
    )
    columns = [*terms.values(), "y"]
    moments = points.groupBy(key).agg(
        collect_sorted(*columns).alias("points"),
        *(
            F.covar_pop(*sorted([a, b])).alias(f"{a}_{b}")
            for a in columns
            for b in terms.values()
        ),
    )
    *matrix, rhs = ([F.col(f"{a}_{b}") for b in terms.values()] for a in columns)
    first_month = F.col("points")[0]["month"]

    def partial_residual(point: Column) -> Column:
        seasonality = (
            F.col("sin_coef") * point["sine"] + F.col("cos_coef") * point["cosine"]
        )
        return (
            point["y"] - F.col("slope") * (point["month"] - first_month) - seasonality
        )

    calendar_months = F.array_distinct(
        F.transform("points.month", lambda month: month % 12)
    )
    squared_residuals = F.transform("rests", lambda x: (x - F.col("intercept")) ** 2)
    fits = (
        moments.filter(F.size(calendar_months) == 12)
        .withColumns(dict(zip(terms, _solve_3x3(matrix, rhs))))
        .withColumn("rests", F.transform("points", partial_residual))
        .withColumn("intercept", array_mean("rests"))
        .withColumns(
            {
                "amplitude": F.hypot("sin_coef", "cos_coef"),
                "rmse": F.sqrt(array_mean(squared_residuals)),
                "peak": F.greatest(F.array_max("points.y"), -F.array_min("points.y")),
            }
        )
    )
    value_cols = (
        zero_below(F.col(name), _RELATIVE_TOLERANCE * F.col("peak")).alias(name)
        for name in ("intercept", *terms, "amplitude", "rmse")
    )
    return fits.select(key, F.size("points").alias("n_months"), *value_cols)


def _solve_3x3(
    matrix: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a symmetric 3x3 linear system using Cramer's rule."""
    replaced = ([*matrix[:row], rhs, *matrix[row + 1 :]] for row in range(3))
    return [F.try_divide(_determinant(rows), _determinant(matrix)) for rows in replaced]


def _determinant(rows: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = rows
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
