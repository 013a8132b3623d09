"""Validation and ingestion of the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mikomi.plans import loading
from mikomi.sources import screening, tables
from mikomi.sources.csv_records import record_chunks
from mikomi.sources.deliveries import unpack_archive
from mikomi.sources.output import Output


def load_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of all shop files as typed rows; reject or quarantine the rest."""
    input_dir = unpack_archive(tables.shop_files(spark, data_dir))
    return loading.load_shops(input_dir, Output.scratch(spark, "load-shops")).drop(
        "path", "record_no"
    )


def load_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all valid category files as typed rows, ready for exploration."""
    input_dir = unpack_archive(tables.category_files(spark, data_dir))
    return loading.load_categories(
        input_dir, Output.scratch(spark, "load-categories")
    ).drop("path")


def quarantined_shop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid records of accepted shop files with their position and error, for the sender."""
    validated_df = screening.screen_shop_records(
        record_chunks(tables.shop_files(spark, data_dir))
    )
    return screening.quarantined_shop_records(validated_df).drop("path")


def validate_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category file's validation status and, if rejected, its first error."""
    archive_df = tables.category_files(spark, data_dir)
    file_results = screening.file_verdicts(
        screening.screen_category_records(record_chunks(archive_df))
    )
    status = (
        F.when(F.col("problem").isNull(), "accepted")
        .otherwise("refused")
        .alias("status")
    )
    files = archive_df.join(file_results, "file_id", "left")
    return files.select("file_id", status, "record_no", "problem", "detail")


def validate_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header errors, invalid records by reason and any earlier duplicate per shop file."""
    archive_df = tables.shop_files(spark, data_dir)
    file_results = screening.shop_file_checks(record_chunks(archive_df))
    return file_results.join(screening.resent_files(archive_df), "file_id", "left")


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each shop file's column types from its values and identify the numeric features."""
    return screening.infer_column_types(
        record_chunks(tables.shop_files(spark, data_dir))
    )
