"""Exact deduplication using an extendible hash index persisted to shared storage.

Each text is keyed by a hash of its bytes. The leading bits of the key select a *directory* slot,
which points to a *bucket* covering a range of keys. When a bucket overflows, the directory doubles
and the bucket splits on its next bit. Each partition holds a contiguous range of buckets. Texts
that share a key are compared byte for byte and collisions are resolved by chaining, so hash
collisions never affect the result.

Only texts whose key occurs more than once are shuffled, since the rest cannot have duplicates.
The implementation uses only the DataFrame API.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.llm.documents import (
    filter_marked_documents,
    row_key,
    doc_order_key,
    text_or_empty,
)
from mikomi.operators.lookup import Lookup
from mikomi.session import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
    default_num_partitions,
    write_and_read,
)

# Estimated size of one index entry, excluding its text.
_ENTRY_BYTES = 128

# Keys with more rows than this are pre-aggregated before repartitioning to avoid skew.
_HOT_KEY_ROWS = 16

# Maximum directory slots per partition, so the partition count grows with the directory.
_SLOTS_PER_OWNER = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index settings: the bucket split threshold (``bucket_bytes``) and key width (``key_bits``)."""

    bucket_bytes: int = 32 * 2**20
    key_bits: int = 63


def normalized_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def drop_duplicates(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`mark_duplicates` unchanged."""
    return filter_marked_documents(docs, mark_duplicates(docs, settings))


def mark_duplicates(
    docs: DataFrame,
    settings: IndexSettings = IndexSettings(),
    index_path: str | None = None,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for each input row.

    Rows are duplicates if their :func:`normalized_text` is equal, so null and empty texts form one
    group. Exactly one row per group is kept, even among identical rows: the one with the smallest
    id, with nulls last. The index is written to ``directory`` and ``buckets`` under
    ``index_path``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    path = index_path or new_scratch_path(docs.sparkSession, "hash-index")
    hashed_docs = docs.select(
        "doc_id", row_key(), normalized_text().alias("text")
    ).withColumns(
        {
            "key": F.shiftrightunsigned(F.xxhash64("text"), 64 - settings.key_bits),
            "text_sha256": F.sha2("text", 256),
        }
    )
    key_stats = materialize_as_parquet(_aggregate_keys(hashed_docs), "hash-keys")
    duplicate_keys = Lookup(
        key_stats.filter("rows > 1").select("key", "rows"), ["key"], "rows"
    )
    # Once materialized, the serial is a stable id that distinguishes otherwise identical rows.
    with_ids = duplicate_keys.attach_to(hashed_docs).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    candidates = materialize_as_parquet(
        with_ids.select("key", "rows", "text", _member_struct()), "contested-texts"
    )

    directory, depth = _build_directory(key_stats, settings)
    slot_lookup = Lookup(write_and_read(directory, f"{path}/directory"), ["slot"])
    entries = _build_index_entries(key_stats, candidates).withColumn(
        "slot", _directory_slot(depth, settings)
    )
    buckets = write_and_read(
        _build_buckets(slot_lookup.attach_to(entries), depth), f"{path}/buckets"
    )
    return _probe_index(buckets, candidates)


def _member_struct() -> Column:
    return doc_order_key("serial", "text_sha256").alias("member")


def _directory_slot(depth: int, settings: IndexSettings) -> Column:
    return F.shiftright("key", settings.key_bits - depth).alias("slot")


def _aggregate_keys(hashed_docs: DataFrame) -> DataFrame:
    """Return the row count, maximum text size and first member in sort order for each key."""
    doc_sizes = hashed_docs.withColumn("serial", F.lit(0).cast("bigint")).select(
        "key", F.octet_length("text").alias("bytes"), _member_struct()
    )
    return doc_sizes.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.max("bytes").alias("bytes"),
        F.min("member").alias("member"),
    )


def _build_directory(
    key_stats: DataFrame, settings: IndexSettings
) -> tuple[DataFrame, int]:
    """Return the directory (slot, local_depth, bucket) and its global depth.

    A bucket's id is its first slot. Doubling starts at the minimum depth required by the total
    load, which keeps the number of passes low.
    """
    spark = key_stats.sparkSession
    row_count = F.col("rows")
    num_shuffled_texts = (
        F.when(row_count == 1, 0)
        .when(row_count > _HOT_KEY_ROWS, 1)
        .otherwise(row_count)
    )
    key_load = _ENTRY_BYTES + num_shuffled_texts * F.col("bytes")
    total_load = key_stats.agg(F.sum(key_load)).first()[0] or 0
    capacity = max(
        _ENTRY_BYTES,
        min(settings.bucket_bytes, total_load // default_num_partitions(spark)),
    )
    # A single key cannot be split, so cap its load to stop one huge text from forcing splits.
    capped_load = F.sum(F.least(key_load, F.lit(capacity // 4)))

    depth = min(max(total_load // capacity, 1).bit_length() - 1, settings.key_bits)
    directory = spark.range(2**depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while depth < settings.key_bits:
        slot_loads = key_stats.groupBy(_directory_slot(depth, settings)).agg(
            capped_load.alias("load")
        )
        overflowing_slots = materialize(slot_loads.filter(F.col("load") > capacity))
        if overflowing_slots.isEmpty():
            break
        child_slots = F.array(2 * F.col("slot"), 2 * F.col("slot") + 1)
        directory = directory.join(overflowing_slots, "slot", "left").select(
            F.explode(child_slots).alias("slot"),
            (F.col("local_depth") + F.isnotnull("load").cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    bucket = F.expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    return directory.withColumn("bucket", bucket), depth


def _build_index_entries(key_stats: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the index entries: key, text (null for unique keys), first member and group size."""
    unit_group_size = F.lit(1).cast("bigint").alias("group_size")
    is_hot_key = F.col("rows") > _HOT_KEY_ROWS
    unique_entries = key_stats.filter("rows = 1").select(
        "key", F.lit(None).alias("text"), "member", unit_group_size
    )
    regular_entries = candidates.filter(~is_hot_key).select(
        "key", "text", "member", unit_group_size
    )
    hot_key_entries = (
        candidates.filter(is_hot_key)
        .groupBy("key", "text")
        .agg(F.min("member").alias("member"), F.count("*").alias("group_size"))
    )
    return unique_entries.unionByName(regular_entries).unionByName(hot_key_entries)


def _build_buckets(entries: DataFrame, depth: int) -> DataFrame:
    """Return the bucket, row count and collision chain of distinct texts per key, sorted by key.

    Single-entry chains omit the text, since all rows with that key are already known to be equal.
    """
    num_partitions = max(
        default_num_partitions(entries.sparkSession), 2**depth // _SLOTS_PER_OWNER
    )
    partition_id = F.shiftright(F.col("bucket") * num_partitions, depth).cast("int")
    chains = (
        entries.withColumn("owner", partition_id)
        .repartitionById(num_partitions, "owner")
        .groupBy("key", "owner", "bucket", "text")
        .agg(F.min("member").alias("keeper"), F.sum("group_size").alias("group_size"))
        .groupBy("key", "owner", "bucket")
        .agg(
            F.sum("group_size").alias("rows"),
            F.sort_array(
                F.collect_list(F.struct("keeper", "group_size", "text"))
            ).alias("chain"),
        )
    )
    has_collision = F.size("chain") > 1
    chain = F.transform(
        "chain",
        lambda entry: entry.withField("text", F.when(has_collision, entry.text)),
    )
    return chains.select(
        "bucket", "key", "rows", chain.alias("chain")
    ).sortWithinPartitions("key")


def _probe_index(buckets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Read unique-key rows directly from the index and match candidates to their chain entry."""
    first_entry = F.col("chain")[0]
    unique_rows = buckets.filter("rows = 1").select(
        first_entry.keeper.alias("member"), first_entry.alias("link")
    )
    chain_lookup = Lookup(buckets.filter("rows > 1").drop("bucket"), ["key"], "rows")
    matches = F.filter(
        "chain", lambda entry: entry.text.isNull() | (entry.text == F.col("text"))
    )
    matched_rows = chain_lookup.attach_to(candidates.drop("rows")).select(
        "member", matches[0].alias("link")
    )
    return unique_rows.union(matched_rows).select(
        "member.doc_id",
        F.col("link.keeper.doc_id").alias("keep_id"),
        "link.group_size",
        (F.col("member.serial") == F.col("link.keeper.serial")).alias("kept"),
        "member.text_sha256",
        "member.row_key",
    )
