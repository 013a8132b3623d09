"""Utilities for spans: half-open ranges of bytes or words within a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 2**32


def pack_span(start, end):
    """Pack each span into one long. Accepts columns or arrays.

    Offsets fit in 32 bits because Spark strings are under 2 GiB. The lower half stores the length
    rather than the end: the JVM hashes a long by XORing its halves, and start and end share most
    bits, so spans of equal length would collide in a hash set.
    """
    return start * _BASE + (end - start)


def merge_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each text's packed ``span`` values into ``spans``: sorted, maximal (start, end) ranges.

    With starts and ends sorted separately, the union has a gap exactly where a start exceeds the
    previous end. The set collected per text is bounded by its length, even with duplicate rows.
    """
    packed = df.groupBy(*keys).agg(F.collect_set("span").alias("packed"))
    starts = F.transform("packed", lambda span: F.shiftright(span, 32))
    ends = F.transform("packed", lambda span: F.shiftright(span, 32) + span % _BASE)
    bounds = packed.withColumns(
        {"starts": F.sort_array(starts), "ends": F.sort_array(ends)}
    )
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    spans = F.arrays_zip(merged_starts, merged_ends).cast(
        "array<struct<start:int,end:int>>"
    )
    return bounds.select(*keys, spans.alias("spans"))


def spans_or_empty() -> Column:
    """Return the ``spans`` column, replacing nulls from an outer join with an empty array."""
    return F.coalesce("spans", F.array()).alias("spans")


def covered(spans: Column | str) -> Column:
    """Return the total length of disjoint ``spans``."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def iter_gaps(spans: Sequence[dict]) -> Iterator[slice]:
    """Iterate over the slices before, between and after sorted ``spans``."""
    starts, ends = ([span[key] for span in spans] for key in ("start", "end"))
    return map(slice, [0, *ends], [*starts, None])
