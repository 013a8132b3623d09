"""Forecast accuracy metrics: MAE, RMSE, R² and MAPE.

For constant actuals, R² is 1 for a perfect forecast and 0 otherwise. MAPE is a percentage and
excludes months whose actual is 0; it is null if no months remain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mikomi.functions.aggregates import has_variation
from mikomi.functions.numbers import array_mean

METRIC_NAMES = ("mae", "rmse", "r2", "mape")
_PERFECT_MAE = 1e-6


def accuracy_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the metrics as aggregate expressions, ignoring rows where either value is null."""
    error = actual - predicted
    scored_actual = F.when(error.isNotNull(), actual)
    return _build_metric_columns(
        mae=F.avg(F.abs(error)),
        mse=F.avg(error * error),
        variance=F.when(has_variation(scored_actual), F.var_pop(scored_actual)),
        relative_error=F.avg(F.abs(F.try_divide(error, actual))),
    )


def array_accuracy_metrics(
    actuals: Column | str, predictions: Column | str
) -> list[Column]:
    """Compute the metrics per row from two aligned arrays, without a shuffle."""
    errors = F.zip_with(
        actuals, predictions, lambda actual, predicted: F.abs(actual - predicted)
    )
    relative_errors = F.zip_with(
        errors, actuals, lambda error, actual: F.try_divide(error, F.abs(actual))
    )
    means = F.array_repeat(array_mean(actuals), F.size(actuals))
    deviations = F.zip_with(actuals, means, lambda actual, mean: (actual - mean) ** 2)
    return _build_metric_columns(
        mae=array_mean(errors),
        mse=array_mean(F.transform(errors, lambda error: error * error)),
        variance=F.when(
            F.array_min(actuals) < F.array_max(actuals), array_mean(deviations)
        ),
        relative_error=array_mean(F.array_compact(relative_errors)),
    )


def _build_metric_columns(
    mae: Column, mse: Column, variance: Column, relative_error: Column
) -> list[Column]:
    r2 = F.coalesce(
        1 - F.try_divide(mse, variance), (mae < _PERFECT_MAE).cast("double")
    )
    values = (mae, F.sqrt(mse), r2, 100 * relative_error)
    return [value.alias(name) for name, value in zip(METRIC_NAMES, values)]
