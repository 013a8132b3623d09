"""Spark session helpers and shared checkpoint storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mikomi.errors import MikomiError

Result = TypeVar("Result")


def build_session(
    app_name: str = "mikomi", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI. Master, memory and parallelism come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording a call site for every column expression slows down building wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = settings.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise MikomiError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="mikomi-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/mikomi/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for compression and column pruning."""
    return write_and_read(frame, new_scratch_path(frame.sparkSession, prefix))


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to ``path``, which must not exist yet, and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions until exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def default_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution (AQE) cannot size.

    On a cluster, use at least ``spark.sql.shuffle.partitions``, as it may scale up mid-job.
    """
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return parallelism if _is_local(spark) else max(parallelism, shuffle_partitions)


def spread(frame: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition ``frame`` across all cores before a stage that is compute-heavy for its size.

    AQE coalesces partitions by size unless the count is explicit. The keys are rehashed because
    Spark optimizes away a repartition on keys that the data is already partitioned by.
    """
    return frame.repartition(
        max(min_tasks, default_num_partitions(frame.sparkSession)), F.xxhash64(*keys)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions, up to ``max_workers`` at a time, to avoid idle cores.

    Each action is wrapped separately so it gets its own copy of the caller's local properties.
    Spark stores the SQL execution ID there, and it must not be shared between threads.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
