"""Rounding, clipping and array arithmetic expressions that propagate nulls and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = float(2**63)


def truncated(value: Column) -> Column:
    """Truncate ``value`` to a bigint; null on overflow."""
    return F.when(value < _BIGINT_LIMIT, value.try_cast("bigint"))


def rounded(value: Column | str) -> Column:
    """Round ``value`` half to even and cast it to bigint; null on overflow."""
    return truncated(F.rint(value))


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clip ``value`` to the given bounds. Nulls are preserved rather than replaced by a bound."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def zero_below(value: Column, tolerance: Column | float) -> Column:
    """Replace values of magnitude below ``tolerance`` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def array_to_columns(values: Column | str, prefix: str, count: int) -> list[Column]:
    """Expand the first ``count`` elements into columns ``prefix_1``, ...; null if out of bounds."""
    return [
        F.get(values, index).alias(f"{prefix}_{index + 1}") for index in range(count)
    ]
