"""Remove word windows that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted forward by the
same amount, less than the period, so that both fall on covered residues. Short word sequences, the
*anchors*, are therefore hashed only at covered positions: two equal windows always contain an equal
anchor at the same offset. Anchors shared by multiple documents are then extended in both directions
to the windows that contain them. Only these candidate windows are compared, by a 128-bit digest.

Occurrences are never compared pairwise. Each is checked against the smallest id with the same
digest. Duplicates within a batch are resolved map-side, so the digest of a passage that occurs in
most documents is shuffled only once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mikomi.llm.batches import make_batch_udf, map_batches, iter_tuples
from mikomi.llm.documents import text_bytes
from mikomi.llm.spans import iter_gaps, merge_spans, pack_span, spans_or_empty
from mikomi.operators.lookup import Lookup
from mikomi.session import default_settings

_DIGESTS_PER_BATCH = 2**18

# Each step ends in a checkpoint, so its shuffle files can be deleted to free disk for the next.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# The two halves of a digest, the key of its text and the associated span. A ``settled`` span was
# resolved within its batch and needs no further comparison; its digest is only a partitioning key.
_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, variant long, span long, settled boolean"
)


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose pairwise differences cover every value modulo ``period``.

    The default is a perfect difference set.
    """

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is not a difference cover modulo {self.period}"
            )

    def positions(self, count: int) -> np.ndarray:
        """Return the covered positions below ``count`` in ascending order."""
        residues = sorted({residue % self.period for residue in self.residues})
        covered = np.add.outer(np.arange(0, count, self.period), residues).ravel()
        return covered[covered < count]


def remove_duplicate_windows(
    docs: DataFrame, window_words: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Return doc_id, n_words, the removed word ``spans`` and the ``kept`` text for each row.

    Words are split on ASCII whitespace, and the remaining ones are joined by single spaces. A word
    is removed if it is part of ``window_words`` consecutive words that also occur in a document
    with a smaller id. Matches within a text or between rows with the same id are therefore ignored,
    and rows with a null id are excluded from matching.
    """
    if window_words < cover.period:
        raise ValueError("The period of the cover must not exceed window_words")
    # The variant hash distinguishes different texts that share an id.
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("data"))
    texts = texts.select("doc_id", F.xxhash64("data").alias("variant"), "data")
    texts_with_id = texts.filter(F.isnotnull("doc_id"))
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidate_lookup = Lookup(
            _find_candidate_spans(texts_with_id, window_words, cover), ["doc_id"]
        )
        duplicate_spans = _find_duplicate_spans(
            candidate_lookup.attach_to(texts_with_id), window_words
        )
        duplicate_lookup = Lookup(duplicate_spans, ["doc_id", "variant"])
    with_spans = duplicate_lookup.attach_to(texts, "left").select(
        "doc_id", "data", spans_or_empty()
    )
    remove_spans_udf = make_batch_udf(
        partial(map, _remove_word_spans), "struct<n_words: long, kept: binary>"
    )
    return with_spans.withColumn("result", remove_spans_udf("data", "spans")).select(
        "doc_id",
        "result.n_words",
        "spans",
        F.col("result.kept").cast("string").alias("kept"),
    )


def _find_candidate_spans(
    texts: DataFrame, window_words: int, cover: DifferenceCover
) -> DataFrame:
    """Return per-id ``spans`` of start positions for windows sharing an anchor with another id."""
    anchor_words = window_words - cover.period + 1

    def hash_anchors(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, variant, data in rows:
            words = _WordBuffer(data)
            if words.count >= window_words:
                starts = cover.positions(words.count - anchor_words + 1)
                digests = words.digests(starts, anchor_words, xxhash.xxh3_64_digest)
                yield doc_id, variant, digests, np.maximum(
                    starts - cover.period + 1, 0
                ), starts + 1

    occurrences = _build_occurrences(texts, hash_anchors, mark_earliest=True)
    by_digest = Window.partitionBy("high", "settled")
    is_shared = F.col("settled") | (
        F.min("doc_id").over(by_digest) < F.max("doc_id").over(by_digest)
    )
    return merge_spans(
        occurrences.withColumn("shared", is_shared).filter("shared"), ["doc_id"]
    )


def _find_duplicate_spans(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return per-text word ``spans`` of the candidate windows that also occur in a smaller id."""

    def hash_windows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, variant, data, spans in rows:
            words = _WordBuffer(data)
            starts = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            starts = starts[starts <= words.count - window_words]
            if len(starts):
                digests = words.digests(starts, window_words, xxhash.xxh3_128_digest)
                yield doc_id, variant, digests, starts, starts + window_words

    occurrences = _build_occurrences(candidates, hash_windows, mark_earliest=False)
    by_digest = Window.partitionBy("high", "low", "settled")
    is_duplicate = F.col("settled") | (
        F.min("doc_id").over(by_digest) < F.col("doc_id")
    )
    return merge_spans(
        occurrences.withColumn("seen", is_duplicate).filter("seen"),
        ["doc_id", "variant"],
    )


class _WordBuffer:
    """A contiguous buffer of a text's words, each followed by a space."""

    def __init__(self, data: bytes):
        self.line = b" ".join([*data.split(), b""])
        space_offsets = np.flatnonzero(np.frombuffer(self.line, np.uint8) == ord(" "))
        self.offsets = np.concatenate([[0], space_offsets + 1])
        self.count = len(space_offsets)

    def digests(self, starts: np.ndarray, width: int, hash_fn: Callable) -> np.ndarray:
        """Hash ``width`` words from each start position, returning one int64 row per digest."""
        slices = map(
            slice, self.offsets[starts].tolist(), self.offsets[starts + width].tolist()
        )
        digest_bytes = b"".join(map(hash_fn, map(self.line.__getitem__, slices)))
        return np.frombuffer(digest_bytes, np.int64).reshape(len(starts), -1)


def _build_occurrences(
    texts: DataFrame, hash_rows: Callable, mark_earliest: bool
) -> DataFrame:
    """Combine the (doc_id, variant, digests, starts, ends) tuples from ``hash_rows`` in batches.

    Texts are sorted by id within each partition, which also makes task retries deterministic.
    """

    def combine_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch, n_digests = {}, 0
        for hashed_row in hash_rows(iter_tuples(record_batches)):
            batch[hashed_row[:2]] = hashed_row
            n_digests += len(hashed_row[2])
            if n_digests >= _DIGESTS_PER_BATCH:
                yield from _combine_occurrences(batch, mark_earliest)
                batch, n_digests = {}, 0
        if batch:
            yield from _combine_occurrences(batch, mark_earliest)

    return map_batches(
        texts.sortWithinPartitions("doc_id", "variant"),
        combine_partition,
        _OCCURRENCE_SCHEMA,
    )


def _combine_occurrences(
    batch: dict[tuple, tuple], mark_earliest: bool
) -> Iterator[pa.RecordBatch]:
    """Emit each digest only for its smallest id in the batch; mark other ids' spans ``settled``.

    With ``mark_earliest``, the smallest id's spans are also emitted as ``settled`` if another id
    shares the digest.
    """
    doc_ids, variants, *arrays = zip(*batch.values())
    doc_ids, variants = np.array(doc_ids, np.int64), np.array(variants, np.int64)
    text_idx = np.repeat(np.arange(len(doc_ids)), list(map(len, arrays[0])))
    digests, starts, ends = map(np.concatenate, arrays)

    def build_span_batch(
        indices: np.ndarray, groups: np.ndarray, settled: bool
    ) -> pa.RecordBatch:
        """Batch occurrences at ``indices``, merging contiguous spans of the same text and group."""
        prev, curr = indices[:-1], indices[1:]
        is_boundary = (
            (groups[:-1] != groups[1:])
            | (text_idx[prev] != text_idx[curr])
            | (ends[prev] < starts[curr])
        )
        first = np.append(indices[:1], curr[is_boundary])
        last = np.append(prev[is_boundary], indices[-1:])
        text_order = np.argsort(first)
        first, last = first[text_order], last[text_order]
        doc_id = doc_ids[text_idx[first]]
        variant = variants[text_idx[first]]
        return pa.record_batch(
            {
                "high": doc_id ^ variant if settled else digests[first, 0],
                "low": digests[first, -1],
                "doc_id": doc_id,
                "variant": variant,
                "span": pack_span(starts[first], ends[last]),
                "settled": np.full(len(first), settled),
            }
        )

    digest_order = np.argsort(digests[:, 0], kind="stable")
    is_group_start = np.append(True, np.diff(digests[digest_order], axis=0).any(axis=1))
    group_ids = np.cumsum(is_group_start) - 1
    ordered_doc_ids = doc_ids[text_idx[digest_order]]
    is_duplicate = ordered_doc_ids > ordered_doc_ids[is_group_start][group_ids]
    yield build_span_batch(
        digest_order[~is_duplicate], group_ids[~is_duplicate], settled=False
    )
    settled_idx = np.sort(
        digest_order[
            (
                np.bincount(group_ids, is_duplicate)[group_ids] > 0
                if mark_earliest
                else is_duplicate
            )
        ]
    )
    yield build_span_batch(settled_idx, text_idx[settled_idx], settled=True)


def _remove_word_spans(data: bytes, spans: list[dict]) -> tuple[int, bytes]:
    words = data.split()
    return len(words), b" ".join(
        chain.from_iterable(words[gap] for gap in iter_gaps(spans))
    )
