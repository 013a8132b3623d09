"""Strict string parsers that return null unless the input is in the exact, unpadded ASCII form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, StringType

from mikomi.functions.months import FIRST_YEAR, LAST_YEAR

_DIGITS = r"\A[0-9]++\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LOOSE_DATE = r"\A[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is an optionally signed integer of any length."""
    return text.rlike(_INTEGER)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(is_integer(text), text.try_cast("int"))


def parse_digits(text: Column, low: int, high: int) -> Column:
    """Parse an unsigned integer between ``low`` and ``high``, inclusive."""
    number = text.try_cast("int")
    return F.when(text.rlike(_DIGITS) & number.between(low, high), number)


def parse_double(text: Column) -> Column:
    """Parse a finite double; the sign, decimal point and exponent are optional."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-mm-dd format."""
    return F.when(text.rlike(_ISO_DATE), _parse_date_in_range(text))


def parse_loose_date(text: Column) -> Column:
    """Parse a valid date in y-m-d or y/m/d format, with one or two digits for month and day."""
    return F.when(
        text.rlike(_LOOSE_DATE),
        _parse_date_in_range(F.replace(text, F.lit("/"), F.lit("-"))),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; string columns are returned unchanged."""
    parsers = {
        IntegerType: parse_int,
        DoubleType: parse_double,
        DateType: parse_iso_date,
    }
    return text if isinstance(data_type, StringType) else parsers[type(data_type)](text)


def _parse_date_in_range(text: Column) -> Column:
    date = text.try_cast("date")
    return F.when(F.year(date).between(FIRST_YEAR, LAST_YEAR), date)
