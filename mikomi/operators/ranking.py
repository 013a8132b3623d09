"""Ranking and sampling operators that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.operators.lookup import Lookup
from mikomi.session import materialize

SEED = 42
MAX_ROWS_TO_SORT = 1_000_000

# Number of leading row hash bits used for buckets, and for sub-buckets of oversized buckets.
_COARSE_BITS, _FINE_BITS = 14, 28


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "rank",
    within: str | None = None,
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, restarting for each value of ``within``.

    A ``row_number`` window would sort a whole group in one task. Instead, rows are range-partitioned
    and sorted, and partition-local positions are offset by the number of preceding rows. The
    sorted rows are checkpointed because range boundaries can change on recomputation.
    """
    group_key = F.struct(within or F.lit(0))
    sorted_df = materialize(
        df.orderBy(*([within] if within else []), *order_by).withColumns(
            {
                "_group": group_key,
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_group", "_partition").agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy("_group").orderBy("_partition")
    )
    offsets = partition_stats.select(
        "_group", "_partition", (cumulative_count - F.col("last")).alias("_shift")
    )
    row_number = (F.col("_position") + F.col("_shift")).cast("int")
    return sorted_df.join(offsets, ["_group", "_partition"]).select(
        *df.columns, row_number.alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group ordered by ``order_by``, with their ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    map-side, so only a few rows per group and task are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def sample_bucket(columns: Sequence[str], seed: int = SEED) -> Column:
    """Hash ``columns`` into the ``bucket`` that :func:`uniform_sample` counts rows by."""
    return F.shiftright(_row_hash(columns, seed), 64 - _COARSE_BITS).alias("bucket")


def uniform_sample(
    df: DataFrame,
    group_col: str,
    sample_size: int,
    seed: int = SEED,
    counts: DataFrame | None = None,
    max_rows_to_sort: int = MAX_ROWS_TO_SORT,
) -> DataFrame:
    """Sample up to ``sample_size`` of each group's ``n_candidates`` rows without replacement.

    Random positions index into the rows in hash order, so the sample is independent of input
    order and each duplicate row is a separate candidate. Row counts per hash bucket identify the
    buckets containing those positions, and only their rows are shuffled. Passing precomputed
    ``counts`` (``n_rows`` per group and :func:`sample_bucket`) saves one of the two scans.
    """
    detail_cols = [c for c in df.columns if c != group_col]
    row_hash = _row_hash(df.columns, seed)
    hashed_df = df.select(
        "*",
        sample_bucket(df.columns, seed),
        F.shiftright(row_hash, 64 - _FINE_BITS).alias("fine_bucket"),
        row_hash.alias("digest"),
    )
    n_rows = F.count("*").alias("n_rows")
    if counts is None:
        counts = materialize(hashed_df.groupBy(group_col, "bucket").agg(n_rows))
    group_sizes = counts.groupBy(group_col).agg(F.sum("n_rows").alias("n_candidates"))
    samples = group_sizes.withColumn(
        "position", F.explode(_sample_positions(group_col, sample_size, seed))
    )
    samples = materialize(
        _locate_sample_positions(samples, counts, [group_col], ["bucket"])
    )
    bucket_keys = [group_col, "bucket"]

    has_oversized_bucket = not samples.filter(
        F.col("n_rows") > max_rows_to_sort
    ).isEmpty()
    for sub_keys in [["fine_bucket"]] * has_oversized_bucket + [
        ["digest", *detail_cols]
    ]:
        target_buckets = Lookup(
            samples.select(*bucket_keys, "n_rows").distinct(), bucket_keys, "n_rows"
        )
        sub_counts = (
            target_buckets.attach_to(hashed_df)
            .groupBy(*bucket_keys, *sub_keys)
            .agg(n_rows)
        )
        samples = materialize(
            _locate_sample_positions(samples, sub_counts, bucket_keys, sub_keys)
        )
        bucket_keys = bucket_keys + sub_keys
    return samples.select(group_col, "n_candidates", *detail_cols)


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def _sample_positions(group_col: str, sample_size: int, seed: int) -> Column:
    """Sample up to ``sample_size`` distinct positions below ``n_candidates`` (Floyd's algorithm)."""

    def append_position(acc: Column, upper_bound: Column) -> Column:
        position = F.pmod(
            F.xxhash64(F.lit(seed), group_col, upper_bound), upper_bound + 1
        )
        is_duplicate = F.array_contains(acc, position)
        return F.array_append(
            acc, F.when(is_duplicate, upper_bound).otherwise(position)
        )

    n_candidates = F.col("n_candidates")
    upper_bounds = F.sequence(
        F.greatest(n_candidates - sample_size, F.lit(0)), n_candidates - 1
    )
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), append_position)


def _locate_sample_positions(
    samples: DataFrame,
    bucket_counts: DataFrame,
    parent_keys: list[str],
    order_by: list[str],
) -> DataFrame:
    """Find the bucket containing each sampled ``position`` and the offset within that bucket."""
    start_offset = F.sum("n_rows").over(
        Window.partitionBy(*parent_keys).orderBy(*order_by)
    ) - F.col("n_rows")
    bucket_starts = bucket_counts.withColumn("position", start_offset).select(
        *parent_keys,
        "position",
        F.struct("position", *order_by, "n_rows").alias("cell"),
    )
    forward_fill_window = Window.partitionBy(*parent_keys).orderBy(
        "position", F.isnull("cell")
    )
    return (
        samples.select(*parent_keys, "n_candidates", "position")
        .unionByName(bucket_starts, allowMissingColumns=True)
        .withColumn("cell", F.last("cell", ignorenulls=True).over(forward_fill_window))
        .filter(F.isnotnull("n_candidates"))
        .select(
            *parent_keys,
            "n_candidates",
            (F.col("position") - F.col("cell.position")).alias("position"),
            *(F.col("cell")[name].alias(name) for name in (*order_by, "n_rows")),
        )
    )
