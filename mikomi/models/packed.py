"""Helpers for joining series packed into one row each and processing them in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import mikomi

# Fitted models can be much larger than their input series, so they are returned in small batches.
SERIES_PER_BATCH = 64

# Serialize the fitting code with each task so that executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(mikomi)


def map_series(
    packed: DataFrame,
    func: Callable[..., dict],
    arguments: Sequence[str],
    returns: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each packed series and return the ``keep`` columns plus its output.

    ``func`` receives the ``arguments`` columns, with arrays as NumPy arrays and structs as dicts.
    It returns a dict matching the DDL schema ``returns``; omitted columns are null.
    """

    def apply_per_row(rows: list[tuple]) -> list[dict]:
        return [func(*row) for row in rows]

    return map_series_batched(
        packed, apply_per_row, arguments, returns, keep, SERIES_PER_BATCH
    )


def map_series_batched(
    packed: DataFrame,
    func: Callable[[list[tuple]], list[dict]],
    arguments: Sequence[str],
    returns: str,
    keep: Sequence[str],
    at_once: int,
) -> DataFrame:
    """Like :func:`map_series`, but call ``func`` on batches of up to ``at_once`` rows."""
    input_df = packed.select(*dict.fromkeys([*keep, *arguments]))
    result_schema = StructType.fromDDL(returns)
    result_arrow_schema = to_arrow_schema(result_schema)
    keep, arguments = list(keep), list(arguments)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                chunk = batch.slice(start, at_once)
                rows = zip(*chunk.select(arguments).columns)
                results = func([tuple(map(_from_arrow_scalar, row)) for row in rows])
                result_batch = pa.RecordBatch.from_pylist(results, result_arrow_schema)
                columns = chunk.select(keep).columns + result_batch.columns
                yield pa.record_batch(columns, keep + result_batch.schema.names)

    passthrough_fields = [input_df.schema[column] for column in keep]
    return input_df.mapInArrow(
        process_batches, StructType(passthrough_fields + result_schema.fields)
    )


def join_series(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that have one row per series.

    Spark estimates an array column's size as if it had one element, so without the hint it would
    broadcast far too much data.
    """
    return left.join(right.hint("merge"), key, how)


def _from_arrow_scalar(value: pa.Scalar):
    if not value.is_valid:
        return None
    if isinstance(value, pa.ListScalar):
        return _from_arrow_array(value.values)
    if isinstance(value, pa.StructScalar):
        return {name: _from_arrow_scalar(field) for name, field in value.items()}
    return value.as_py()


def _from_arrow_array(values: pa.Array):
    """Convert to NumPy: structs become a dict of arrays, and equal-length lists become a matrix."""
    if pa.types.is_struct(values.type):
        return {
            field.name: _from_arrow_array(child)
            for field, child in zip(values.type, values.flatten())
        }
    if pa.types.is_list(values.type) and len(values):
        return _from_arrow_array(values.flatten()).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)
