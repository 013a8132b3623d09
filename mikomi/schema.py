"""Column names and schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mikomi.errors import MissingColumnsError

SHOP = "sakaya_dealer_cd"
WHOLESALER = "sakaya_cd"
CUISINE = "cuisine_cat_1"
CITY = "city"
CATEGORY = "category"
STATION = "nearest_station_info"
AMOUNT = "target_amount"

# Numeric listing features of a shop row, in model input order.
SHOP_FEATURES = (
    "avg_monthly_population",
    "rating_cnt",
    "rating_score",
    "num_seats",
    "max_num_people_for_reservation",
)
# Numeric features of a category row.
CATEGORY_FEATURES = (
    "avg_monthly_population",
    "rating_score",
    "rating_cnt",
    "num_seats",
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A wholesaler's monthly sales to a shop, joined to the shop's dining guide listing.
SHOP_SCHEMA = _build_schema(
    sales_year=_INT,
    sales_month=_INT,
    sakaya_cd=_TEXT,
    sakaya_dealer_cd=_TEXT,
    sakaya_dealer_nm=_TEXT,
    sakaya_match_flag=_TEXT,
    rn=_TEXT,
    rst_address=_TEXT,
    prefecture=_TEXT,
    city=_TEXT,
    district=_TEXT,
    nearest_station_info=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    mesh50mid=_TEXT,
    avg_monthly_population=_DOUBLE,
    rst_cat=_TEXT,
    cuisine_cat_1=_TEXT,
    cuisine_cat_2=_TEXT,
    cuisine_cat_3=_TEXT,
    rating_cnt=_DOUBLE,
    rating_score=_DOUBLE,
    dinner_info=_TEXT,
    lunch_info=_TEXT,
    home_page_url=_TEXT,
    rst_url=_TEXT,
    phone_num=_TEXT,
    business_hours_info=_TEXT,
    num_seats=_DOUBLE,
    max_num_people_for_reservation=_DOUBLE,
    reservation_possibility_info=_TEXT,
    holiday_info=_TEXT,
    opening_date=_TEXT,
    reservation_num=_TEXT,
    category=_TEXT,
    target_amount=_DOUBLE,
)

# Monthly sales of an anonymous outlet in a broad category.
CATEGORY_SCHEMA = _build_schema(
    sales_year=_INT,
    sales_month=_INT,
    category=_TEXT,
    avg_monthly_population=_DOUBLE,
    rating_score=_DOUBLE,
    rating_cnt=_INT,
    num_seats=_INT,
    nearest_station_info=_TEXT,
    target_amount=_DOUBLE,
    sales_date=DateType(),
)

# A shop's total amount for one month, superseding any earlier value.
SHOP_REPORT_SCHEMA = _build_schema(
    report_id=_LONG,
    received_at=TimestampNTZType(),
    sakaya_cd=_TEXT,
    sakaya_dealer_cd=_TEXT,
    sales_year=_INT,
    sales_month=_INT,
    target_amount=_DOUBLE,
)

# One row per raw CSV file.
RAW_FILE_SCHEMA = _build_schema(file_id=_LONG, csv_text=_TEXT)

# CSV headers are the column names in upper case, except for these.
_HEADER_OVERRIDES = {
    "sales_year": "YEAR",
    "sales_month": "MONTH",
    "sales_date": "DATE",
    "sakaya_cd": "sakaya_cd",
    "sakaya_dealer_cd": "sakaya_dealer_cd",
    "sakaya_dealer_nm": "sakaya_dealer_nm",
    "target_amount": "target_amount",
}


def header_name(column: str) -> str:
    """Return the header used for ``column`` in the source CSV files."""
    return _HEADER_OVERRIDES.get(column, column.upper())


def numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the numeric fields in ``schema``."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(missing)
