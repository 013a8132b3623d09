"""Jobs that load delivered CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.operators.lookup import Lookup
from mikomi.schema import CATEGORY_SCHEMA
from mikomi.session import cached, default_settings, run_concurrently
from mikomi.sources import screening
from mikomi.sources.deliveries import many_small_files, read_chunks
from mikomi.sources.output import Output


def load_shops(source: str, output: Output) -> DataFrame:
    """Load the shop files at ``source`` and return the loaded rows.

    Invalid records are quarantined individually so that they do not block a wholesaler's delivery.
    Publishes ``shop_rows``, ``shop_refused_files`` and ``shop_quarantine``.
    """
    chunks = read_chunks(output.spark, source)
    with _cache_records(screening.screen_shop_records(chunks)) as validated_df:
        loaded_df = output.write("shop_rows", screening.good_shop_rows(validated_df))
        rejected_files = screening.refused_shop_files(validated_df)
        quarantined_df = screening.quarantined_shop_records(validated_df)
        run_concurrently(
            output.spark,
            [
                lambda: output.write("shop_refused_files", rejected_files),
                lambda: output.write("shop_quarantine", quarantined_df),
            ],
        )
    return loaded_df


def load_categories(source: str, output: Output) -> DataFrame:
    """Load the category files at ``source`` and return the loaded rows.

    These files are machine-generated, so any validation error rejects the whole file. Publishes
    ``category_rows`` and ``category_refused_files``, the latter with each file's first error.
    """
    records = screening.screen_category_records(read_chunks(output.spark, source))
    with many_small_files(output.spark), cached(records) as validated_df:
        file_results = screening.file_verdicts(validated_df)
        is_valid = F.col("problem").isNull()
        output.write(
            "category_refused_files", file_results.filter(~is_valid).drop("n_records")
        )
        valid_files = file_results.filter(is_valid).select("file_id", "n_records")
        accepted_df = Lookup(valid_files, ["file_id"], "n_records").attach_to(
            validated_df
        )
        return output.write(
            "category_rows",
            accepted_df.select("file_id", "path", *CATEGORY_SCHEMA.names),
        )


@contextmanager
def _cache_records(records: DataFrame) -> Iterator[DataFrame]:
    """Cache the wide ``records`` DataFrame for reuse across actions.

    Codegen would cast all fields in one method, and the JVM's JIT skips methods over 8,000 bytes.
    """
    spark = records.sparkSession
    codegen_conf = {"spark.sql.codegen.hugeMethodLimit": "8000"}
    with many_small_files(spark), default_settings(spark, codegen_conf), cached(
        records
    ):
        yield records
