"""Calendar arithmetic. A month is represented by the date of its first day, in a column ``ds``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of valid years in source data.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def sales_month_start() -> Column:
    """Return the first day of the month given by ``sales_year`` and ``sales_month``."""
    return F.make_date("sales_year", "sales_month", F.lit(1))


def month_number(date: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_number(end) - month_number(start)


def month_start_ahead(ds: Column | str, step: Column) -> Column:
    """Return the first day of the month ``step`` months after ``ds``."""
    return F.add_months(ds, step)


def month_end_ahead(ds: Column | str, step: Column) -> Column:
    """Return the ``step``-th month end after ``ds``; step 1 is the end of the same month."""
    return F.last_day(F.add_months(ds, step - 1))


def horizon_steps(horizon: int) -> Column:
    """Return the array 1, 2, ..., ``horizon``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return F.sequence(F.lit(1), F.lit(horizon))
