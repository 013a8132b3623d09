"""Exact substring deduplication using a distributed suffix sort.

Tasks sort their suffixes into runs, range-partition the runs at sampled splitters and shuffle them
front-coded. Each range is merged with a loser tree (:mod:`mikomi.llm.suffix_runs`), which produces
its partition of the suffix array and the longest common prefix (LCP) lengths of adjacent suffixes.
Duplicates are detected from those lengths.

The suffix array is sparse, but no duplicate is missed. Every *window*, a substring of the minimum
match length, selects an anchor (a minimizer) based only on its own bytes, at least ``seed`` bytes
before its end. Equal windows select the same anchor, so the suffixes at their anchors share
``seed`` bytes and fall in one interval of the array. Adjacent windows usually share an anchor, so
few suffixes are needed. Each suffix record includes the bytes of all windows that selected it, and
these are compared exactly, without hashing.

An interval too large for one task, such as from a passage found in a third of all documents, is
never loaded whole. Its windows are sorted again with a longer seed, which splits the interval. In
the final pass the seed is the whole window, so all windows in an interval are duplicates and need
no further comparison.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.llm.batches import BroadcastValue, make_batch_udf, map_tuples
from mikomi.llm.documents import row_key, text_bytes
from mikomi.llm.spans import iter_gaps, merge_spans, pack_span, spans_or_empty
from mikomi.llm.suffix_runs import (
    MAX_DEPTH,
    Suffix,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from mikomi.operators.lookup import Lookup
from mikomi.session import materialize_as_parquet, default_num_partitions

_WINDOWS_PER_CHUNK = 2**15
_SAMPLES_PER_PART = 256

# Limits on the data collected and broadcast. They affect load balancing, never the result.
_MAX_RANGES = 512
_MAX_SEEDS = 2**15

# ``data`` is null for a repeated span and set for a deferred chunk. An encoded run has only ``data``.
_SPAN_RECORD_SCHEMA = "row_key binary, start long, end long, data binary"
SpanRecord = tuple[bytes | None, int | None, int | None, bytes | None]


@dataclass(frozen=True)
class SortLimits:
    """Per-task memory limits. They do not affect the result."""

    run_suffixes: int = 80_000
    merge_bytes: int = 48 * 2**20
    interval_suffixes: int = 2_048


@dataclass(frozen=True)
class _SortPass:
    """Configuration of one sort pass: window length, seed length and suffix partitioning."""

    window: int
    seed: int
    limits: SortLimits
    splitters: tuple[bytes, ...] = ()
    lanes: int = 1
    hot_seeds: frozenset[bytes] = frozenset()

    @property
    def parts(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def part_of(self, seed: bytes) -> int:
        """Return the partition of ``seed``: by range, then by hash if ranges are too large."""
        return (
            bisect_right(self.splitters, seed) * self.lanes
            + zlib.crc32(seed) % self.lanes
        )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Return doc_id, n_bytes, the removed byte ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it belongs to a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position in any document. All occurrences are removed, so duplicate rows are all
    emptied. Document IDs are ignored, and shorter documents are left unchanged. ``kept`` is binary
    because span boundaries may fall inside a character.
    """
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}")
    texts = docs.select("doc_id", row_key(), text_bytes().alias("data"))
    spans = Lookup(_find_repeated_spans(texts, min_bytes, limits), ["row_key"])
    with_spans = spans.attach_to(texts, "left").select(
        "doc_id", "data", spans_or_empty()
    )
    n_bytes = F.octet_length("data").cast("bigint")
    deduplicated = make_batch_udf(partial(map, _remove_byte_spans), "binary")(
        "data", "spans"
    )
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", deduplicated.alias("kept")
    )


def _remove_byte_spans(data: bytes, spans: list[dict]) -> bytes:
    return b"".join(data[gap] for gap in iter_gaps(spans))


def _find_repeated_spans(
    texts: DataFrame, window_size: int, limits: SortLimits
) -> DataFrame:
    eligible_texts = texts.filter(F.octet_length("data") >= window_size)
    chunks = eligible_texts.select("row_key", F.lit(0).alias("start"), "data")
    span_dfs = []
    for seed_size in sorted(
        {math.ceil(window_size * fraction) for fraction in (0.16, 0.92, 1)}
    ):
        records = _sort_suffixes(chunks, _SortPass(window_size, seed_size, limits))
        span_dfs.append(records.filter(F.isnull("data")))
        chunks = records.filter(F.isnotnull("data")).select("row_key", "start", "data")
        if chunks.isEmpty():
            break
    span = pack_span(F.col("start"), F.col("end"))
    return merge_spans(
        reduce(DataFrame.union, span_dfs).withColumn("span", span), ["row_key"]
    )


def _sort_suffixes(chunks: DataFrame, config: _SortPass) -> DataFrame:
    spark = chunks.sparkSession
    config = _choose_splitters(chunks, config)
    config_bc = BroadcastValue(spark, config)
    # Sort the input so that a retried task produces the same runs.
    chunks = chunks.sortWithinPartitions("row_key", "start")
    runs = map_tuples(
        chunks,
        lambda rows: _build_sorted_runs(rows, config_bc.value),
        f"part int, {_SPAN_RECORD_SCHEMA}",
    )
    shuffled = runs.repartitionById(
        min(config.parts, default_num_partitions(spark)), "part"
    )
    merged = map_tuples(
        shuffled.sortWithinPartitions("part"),
        lambda rows: _merge(rows, config_bc.value),
        _SPAN_RECORD_SCHEMA,
    )
    return materialize_as_parquet(merged, "suffix-findings")


def _choose_splitters(chunks: DataFrame, config: _SortPass) -> _SortPass:
    """Sample the chunks and return ``config`` with balanced ranges and the hot (skewed) seeds."""
    stats = chunks.agg(
        F.count("*"), F.sum(F.octet_length("data") - config.window)
    ).first()
    n_chunks, n_windows = (value or 0 for value in stats)
    estimated_suffixes = (
        1 + n_chunks + 2 * n_windows / (config.window - config.seed + 2)
    )
    estimated_bytes = n_windows + estimated_suffixes * config.window
    min_partitions = min(
        default_num_partitions(chunks.sparkSession), math.ceil(estimated_bytes / 2**20)
    )
    n_partitions = max(
        min_partitions, math.ceil(estimated_bytes / config.limits.merge_bytes)
    )

    def extract_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, _, data in _split_long_chunks(rows, config.window):
            yield from {
                (data[anchor : anchor + config.seed],)
                for _, anchor, _ in _select_anchors(data, config)
            }

    sample = chunks.sample(
        min(1.0, n_partitions * _SAMPLES_PER_PART / estimated_suffixes), seed=0
    )
    counts = materialize_as_parquet(
        map_tuples(sample, extract_seeds, "seed binary").groupBy("seed").count(),
        "seeds",
    )
    is_hot = F.col("count") > min(
        _SAMPLES_PER_PART // 4, config.limits.interval_suffixes
    )
    hot_rows = counts.filter(is_hot).orderBy(F.desc("count")).take(_MAX_SEEDS)
    regular_rows = counts.filter(~is_hot).orderBy(F.xxhash64("seed")).take(_MAX_SEEDS)
    sorted_seeds = sorted(bytes(row.seed) for row in regular_rows)
    n_ranges = max(1, min(n_partitions, _MAX_RANGES, len(sorted_seeds)))
    return replace(
        config,
        splitters=tuple(
            sorted_seeds[len(sorted_seeds) * i // n_ranges] for i in range(1, n_ranges)
        ),
        lanes=math.ceil(n_partitions / n_ranges),
        hot_seeds=frozenset(bytes(row.seed) for row in hot_rows),
    )


def _split_long_chunks(chunks: Iterable[tuple], window_size: int) -> Iterator[tuple]:
    """Split long chunks into overlapping ones so that each window falls in exactly one chunk."""
    for key, offset, data in chunks:
        for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
            yield key, offset + start, data[
                start : start + _WINDOWS_PER_CHUNK + window_size - 1
            ]


def _select_anchors(data: bytes, config: _SortPass) -> Iterator[tuple[int, int, int]]:
    """Return (start, anchor, end) for each group of consecutive windows with the same anchor.

    A window's anchor is the position of its n-gram with the smallest hash, the leftmost on ties.
    """
    n_positions = len(data) - config.seed + 1
    ngrams = np.ndarray(n_positions, "<u8", data + bytes(7), strides=(1,))
    if config.seed < 8:
        ngrams = ngrams & (256**config.seed - 1)
    ranks = ngrams * 0x9E3779B97F4A7C15 >> 24 << 24 | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    n_candidates = config.window - config.seed + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width += step
    starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
    ends = [next_start - 1 + config.window for next_start in (*starts[1:], len(ranks))]
    return zip(starts, (ranks[starts] % 2**24).tolist(), ends)


def _build_sorted_runs(chunks: Iterator[tuple], config: _SortPass) -> Iterator[tuple]:
    """Yield sorted suffix runs, known repeated spans and deferred chunks with their partition IDs."""
    chunks = _split_long_chunks(chunks, config.window)
    while True:
        suffixes, records = _deduplicate_suffixes(chunks, config)
        if not suffixes:
            return
        by_partition = defaultdict(list)
        for suffix in sorted(suffixes):
            seed = suffix[0][: config.seed]
            by_partition[
                None if seed in config.hot_seeds else config.part_of(seed)
            ].append(suffix)
        records += _defer_oversized_interval(by_partition.pop(None, []), config)
        for record in records:
            yield zlib.crc32(record[0]) % config.parts, *record
        for partition_id, run in by_partition.items():
            yield partition_id, None, None, None, encode_run(run)
        del suffixes, by_partition


def _deduplicate_suffixes(
    chunks: Iterator[tuple], config: _SortPass
) -> tuple[list[Suffix], list[SpanRecord]]:
    """Consume chunks until a run is full and return its distinct suffixes and repeated spans.

    Identical suffixes are already known to be repeats, so only one copy needs to be shuffled.
    """
    first_seen = {}
    duplicated_originals = set()
    repeated_spans = []
    for key, offset, data in chunks:
        duplicates = []
        for start, anchor, end in _select_anchors(data, config):
            suffix = (data[anchor:end], data[start:anchor], key, offset + anchor)
            original = first_seen.setdefault(suffix[:2], suffix)
            if original is not suffix:
                duplicated_originals.add(original)
                duplicates.append(suffix)
        repeated_spans += _merge_suffix_spans(duplicates)
        if len(first_seen) + len(repeated_spans) >= config.limits.run_suffixes:
            break
    return list(first_seen.values()), list(
        {*repeated_spans, *_merge_suffix_spans(duplicated_originals)}
    )


def _merge_suffix_spans(suffixes: Iterable[Suffix]) -> list[SpanRecord]:
    """Merge the byte ranges covered by ``suffixes`` into non-overlapping repeated spans."""
    spans = []
    byte_ranges = (
        (key, anchor - len(context), anchor + len(text))
        for text, context, key, anchor in suffixes
    )
    for key, start, end in sorted(byte_ranges):
        if spans and spans[-1][0] == key and spans[-1][2] >= start:
            _, start, previous_end, _ = spans.pop()
            end = max(end, previous_end)
        spans.append((key, start, end, None))
    return spans


def _defer_oversized_interval(
    suffixes: list[Suffix], config: _SortPass
) -> list[SpanRecord]:
    """Return the suffixes as chunks for the next pass, or as repeated spans in the final pass."""
    if config.seed == config.window:
        return _merge_suffix_spans(suffixes)
    return [
        (key, anchor - len(context), anchor + len(text), context + text)
        for text, context, key, anchor in suffixes
    ]


def _merge(rows: Iterator[tuple], config: _SortPass) -> Iterator[SpanRecord]:
    """Merge each partition's runs, then find the repeats in each seed interval or defer it."""
    for _, partition_rows in groupby(rows, itemgetter(0)):
        runs = []
        for _, key, start, end, data in partition_rows:
            if key is None:
                runs.append(decode_run(data))
            else:
                yield key, start, end, data
        for interval, is_complete in _iter_seed_intervals(merge_runs(runs), config):
            lcps, suffixes = zip(*interval)
            if is_complete:
                yield from _find_repeated_windows(lcps, suffixes, config.window)
            else:
                yield from _defer_oversized_interval(suffixes, config)


def _iter_seed_intervals(
    merged: Iterator[tuple[int, Suffix]], config: _SortPass
) -> Iterator[tuple[list, bool]]:
    """Yield (interval, is_complete) for each group of two or more suffixes with the same seed.

    Oversized intervals are yielded in batches, each marked as incomplete.
    """
    interval, is_complete = [], True
    for entry in merged:
        if entry[0] < config.seed:
            if len(interval) > 1 or not is_complete:
                yield interval, is_complete
            interval, is_complete = [], True
        elif len(interval) >= config.limits.interval_suffixes:
            yield interval, False
            interval, is_complete = [], False
        interval.append(entry)
    if len(interval) > 1 or not is_complete:
        yield interval, is_complete


def _find_repeated_windows(
    right_lcps: tuple[int, ...], suffixes: tuple[Suffix, ...], window_size: int
) -> list[SpanRecord]:
    """Find the repeated windows in one interval, given the LCP lengths of adjacent suffixes.

    Windows starting ``offset`` bytes before their anchors are equal if their suffixes share
    ``window_size - offset`` bytes and their reversed left contexts share ``offset`` bytes. Each
    condition splits a sorted order into equivalence classes. A window is repeated if another window
    belongs to the same two classes.
    """
    n_suffixes = len(suffixes)
    reversed_contexts = [suffix[1][::-1] for suffix in suffixes]
    order = sorted(range(n_suffixes), key=reversed_contexts.__getitem__)
    left_lcps = [
        -1,
        *(
            common_prefix(reversed_contexts[a], reversed_contexts[b])
            for a, b in pairwise(order)
        ),
    ]
    if max(left_lcps) + max(right_lcps) < window_size:
        return []
    if n_suffixes == 2:
        return [
            (key, anchor - left_lcps[1], anchor + right_lcps[1], None)
            for _, _, key, anchor in suffixes
        ]

    offset = np.arange(window_size - max(right_lcps), max(left_lcps) + 1)[:, None]
    class_ids = (
        offset * n_suffixes
        + np.cumsum(np.array(right_lcps) < window_size - offset, axis=1)
    ) * n_suffixes
    class_ids[:, order] += np.cumsum(np.array(left_lcps) < offset, axis=1)
    _, inverse, class_sizes = np.unique(
        class_ids, return_inverse=True, return_counts=True
    )
    is_repeated = class_sizes[inverse].reshape(class_ids.shape) > 1
    max_offsets = np.where(is_repeated, offset, -1).max(axis=0).tolist()
    min_offsets = np.where(is_repeated, offset, window_size).min(axis=0).tolist()
    return [
        (key, anchor - max_offset, anchor - min_offset + window_size, None)
        for (_, _, key, anchor), max_offset, min_offset in zip(
            suffixes, max_offsets, min_offsets
        )
        if max_offset >= 0
    ]
