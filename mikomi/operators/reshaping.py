"""Reshaping helpers that let a single narrow aggregation cover many columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Cast ``value_cols`` to double and unpivot to ``id_cols``, ``name_col`` and ``value``."""
    cast_df = df.select(
        *id_cols, *(F.col(c).cast("double").alias(c) for c in value_cols)
    )
    return cast_df.unpivot(list(id_cols), list(value_cols), name_col, "value")


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that empty input still produces its groups after unpivoting.

    Aggregate functions ignore the nulls.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    return df.unionByName(null_row, allowMissingColumns=True)
