"""Sources and query runners for the streaming jobs.

No job uses a watermark, because corrections can arrive years late and must still be applied. Each
job checkpoints its offsets and state in ``<output>/_streams/<name>``, and batch writes are
idempotent. Restarting a job with the same output therefore resumes it with exactly-once results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from mikomi.errors import MissingInputError
from mikomi.session import default_settings, new_scratch_path, default_num_partitions
from mikomi.sources import folders
from mikomi.sources.output import KeyedTable, Output
from mikomi.sources.tables import nan_as_null, read_table

FILES_PER_BATCH = 2_000
MIN_REPLAY_BATCHES = 3

# Default to RocksDB because state is never evicted and would outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These control the number of state partitions and of file listing tasks per batch.
_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream."""
    if not folders.exists(spark, input_dir):
        raise MissingInputError(
            input_dir, "Name the folder in which the Parquet files arrive."
        )
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return nan_as_null(
        spark.readStream.schema(schema).options(**options).parquet(input_dir)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    min_batches: int = MIN_REPLAY_BATCHES,
) -> DataFrame:
    """Stream the ``schema`` columns of the table at ``path`` to backfill a streaming job.

    A directory is streamed in place. The file source cannot split a file across batches, so a
    single-file table is first split into ``min_batches`` files.
    """
    df = read_table(spark, path, schema).select(schema.names)
    if folders.is_file(spark, path):
        path = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / min_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    n_files = folders.count_input_files(spark.read.schema(schema).parquet(path))
    reader = spark.readStream.option(
        "maxFilesPerTrigger", backfill_batch_size(n_files, min_batches)
    )
    return nan_as_null(reader.schema(schema).parquet(path))


def backfill_batch_size(n_files: int, min_batches: int = MIN_REPLAY_BATCHES) -> int:
    """Return files per batch, targeting ``min_batches`` and capped at ``FILES_PER_BATCH``."""
    return max(1, min(FILES_PER_BATCH, math.ceil(n_files / min_batches)))


def run_stream(
    writer: DataStreamWriter, output: Output, name: str, interval: str | None
) -> None:
    """Process available data and stop, or run indefinitely at an ``interval`` like '5 minutes'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{output.root}/_streams/{name}"
    )
    parallelism = dict.fromkeys(
        _PARALLELISM_SETTINGS, str(default_num_partitions(output.spark))
    )
    with default_settings(output.spark, _ROCKSDB_STATE_SETTINGS | parallelism):
        query = checkpointed_writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    agg_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output: Output,
    name: str,
    interval: str | None,
) -> None:
    """Run an aggregation with :func:`run_stream`, passing updated groups to ``process_batch``."""
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    run_stream(writer, output, name, interval)


def upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: Output,
    name: str,
    interval: str | None,
) -> DataFrame:
    """Upsert each batch of a streaming aggregation into table ``name`` and return the table."""
    table = KeyedTable(output, name, keys, agg_df.schema)
    run_foreach_batch(agg_df, table.upsert, output, name, interval)
    return table.read()
