"""Column expressions and row filtering for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.operators.lookup import Lookup
from mikomi.operators.ranking import top_n_per_group


def text_or_empty() -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Return a 16-byte hash key of the id and text, since ids alone may be null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(doc_id, F.lit(":"), text_or_empty()))).alias(
        "row_key"
    )


def doc_order_key(*extra_fields: Column | str) -> Column:
    """Return a struct sort key that orders rows by ascending id, with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", "row_key", *extra_fields
    )


def id_hash_bucket(n_buckets: int) -> Column:
    """Return the CRC-32 of the id string modulo ``n_buckets``, independent of partitioning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_buckets


def filter_marked_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has a ``row_key`` and ``kept`` flag for each row.

    Retained rows are deduplicated by id and text, using the other columns as a tiebreaker.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    affected_keys = Lookup(
        flags_by_key.filter(~F.col("kept") | (F.col("rows") > 1)), ["row_key"], "rows"
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), row_key())
    flagged_docs = affected_keys.attach_to(keyed_docs, "left")
    retained_docs = flagged_docs.filter(F.isnull("kept")).select("document")
    if not affected_keys.table.filter("kept").isEmpty():
        deduplicated = top_n_per_group(
            flagged_docs.filter("kept"),
            ["row_key"],
            [F.col("document").cast("string")],
            1,
        )
        retained_docs = retained_docs.union(deduplicated.select("document"))
    return retained_docs.select("document.*")
