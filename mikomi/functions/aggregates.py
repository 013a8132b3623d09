"""Aggregate expressions that handle empty and degenerate groups without raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mikomi.functions.numbers import clip


def total(value: Column | str) -> Column:
    """Return the sum of the values, or 0 if all are null."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def has_variation(value: Column) -> Column:
    """Check whether the values differ. Unlike variance, this is immune to floating-point noise."""
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either side is constant."""
    x = F.when(F.col(y_col).isNotNull(), F.col(x_col))
    y = F.when(F.col(x_col).isNotNull(), F.col(y_col))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), clip(coefficient, -1.0, 1.0))


def collect_sorted(*fields: Column | str) -> Column:
    """Collect the group's rows into an array of structs, sorted by the first field.

    Use it only on groups of bounded size, such as the months of one series.
    """
    return F.sort_array(F.collect_list(F.struct(*fields)))
