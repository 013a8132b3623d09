"""Helpers for passing text and vectors to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

import mikomi

Value = TypeVar("Value")

# Python objects use several times the memory of Arrow data, so convert rows in small slices.
SLICE_ROWS = 256
SLICE_BYTES = 2 * 2**20

# The JVM and Python each hold several copies of a batch, which can be up to 64 MiB by default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(mikomi)


class BroadcastValue(Generic[Value]):
    """A broadcast model or plan of bounded size, deserialized once per Python worker.

    Spark's built-in broadcasts use plain pickle, which requires the value's class on the executors.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def make_batch_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF. ``func`` takes one list per column and returns one value per row."""
    _limit_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        results = [pa.array([], arrow_type)]
        for values in _iter_slices(columns):
            results.append(pa.array(list(func(*values)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type)


def map_batches(df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``mapInArrow`` with a limited batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema_ddl)


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields rows as tuples."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in func(iter_tuples(batches)):
            rows.append(row)
            n_bytes += sum(map(sys.getsizeof, row))
            if n_bytes >= SLICE_BYTES:
                yield to_record_batch(rows)
                rows, n_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return map_batches(df, map_partition, schema_ddl)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples."""
    for batch in batches:
        for values in _iter_slices(batch.columns):
            yield from zip(*values)


def _limit_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is explicitly configured.

    The setting must stay in effect because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    n_rows = len(columns[0])
    n_bytes = sum(column.nbytes for column in columns)
    step = max(1, min(SLICE_ROWS, n_rows * SLICE_BYTES // max(n_bytes, 1)))
    for start in range(0, n_rows, step):
        yield [column.slice(start, step).to_pylist() for column in columns]
