"""Readers for the input tables.

A data directory contains one ``<name>.parquet`` per table. The output directory of a load job can
also be used, in which case its loaded rows are read as ``shop_months`` and ``category_months``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from mikomi.errors import MissingInputError
from mikomi.schema import (
    CATEGORY_SCHEMA,
    RAW_FILE_SCHEMA,
    SHOP_REPORT_SCHEMA,
    SHOP_SCHEMA,
    require_columns,
)
from mikomi.sources import folders
from mikomi.sources.output import Output

_LOADED_TABLE_NAMES = {"shop_months": "shop_rows", "category_months": "category_rows"}
_LINEAGE_COLUMNS = ("file_id", "path", "record_no")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so operators only need to handle nulls."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if isinstance(field.dataType, DoubleType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, check it has the columns in ``schema``, and replace NaN with null."""
    if not folders.exists(spark, path):
        raise MissingInputError(
            path, "Check the path, or build the table first with `mikomi load`."
        )
    df = spark.read.parquet(path)
    require_columns(df, schema.names)
    return nan_as_null(df)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return :func:`table_path`, or the latest load output version if only that exists."""
    path = table_path(data_dir, name)
    store = Output(spark, data_dir)
    if (
        name in _LOADED_TABLE_NAMES
        and not folders.exists(spark, path)
        and store.has(_LOADED_TABLE_NAMES[name])
    ):
        return store.current(_LOADED_TABLE_NAMES[name])
    return path


def shop_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read booked amounts per shop and month, along with shop listing attributes."""
    path = resolve_table_path(spark, data_dir, "shop_months")
    return read_table(spark, path, SHOP_SCHEMA).drop(*_LINEAGE_COLUMNS)


def category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read monthly amounts for anonymous outlets by broad category."""
    path = resolve_table_path(spark, data_dir, "category_months")
    return read_table(spark, path, CATEGORY_SCHEMA).drop(*_LINEAGE_COLUMNS)


def shop_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shop reports of new and corrected monthly totals."""
    return read_table(spark, table_path(data_dir, "shop_reports"), SHOP_REPORT_SCHEMA)


def shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw shop CSV files, one row per file."""
    return read_table(spark, table_path(data_dir, "shop_files"), RAW_FILE_SCHEMA)


def category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw category CSV files, one row per file."""
    return read_table(spark, table_path(data_dir, "category_files"), RAW_FILE_SCHEMA)
