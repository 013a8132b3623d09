"""Near-duplicate detection using SimHash with deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any two within Hamming distance ``k`` have a
segment that differs in at most one bit. A *signature* is a segment with one bit replaced by a
wildcard, so near-duplicates share at least one. An equi-join on signature produces candidate pairs,
which are then filtered by distance.

Fingerprints are deduplicated first. Skewed signatures, shared by many distinct fingerprints, bypass
the join to avoid enumerating all their pairs. Their fingerprints are compared in tiles of bounded
size, and each tile emits only the edges needed to preserve its connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.llm.batches import make_batch_udf, map_batches
from mikomi.llm.components import connected_components, union_components
from mikomi.llm.documents import (
    filter_marked_documents,
    row_key,
    doc_order_key,
    text_bytes,
)
from mikomi.operators.lookup import Lookup
from mikomi.session import spread, materialize_as_parquet

HASH_SEED = 42
_SHINGLES_PER_STEP = 2**16
_COMPARISONS_PER_STEP = 2**20


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Fingerprints use shingles of ``shingle_words`` words and match within Hamming distance
    ``max_distance``. The other settings only affect the query plan: when more than ``join_limit``
    fingerprints share a segment value, its signatures are compared in tiles of about ``tile_side``
    fingerprints per side.
    """

    shingle_words: int = 4
    max_distance: int = 4
    join_limit: int = 32
    tile_side: int = 16_384


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`group_near_duplicates` group."""
    return filter_marked_documents(docs, group_near_duplicates(docs, settings))


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return doc_id, fingerprint (a signed long), component_id, kept and row_key for each row.

    ``component_id`` is the smallest id in the connected component, null only if all its ids are
    null. ``kept`` marks that row and its exact duplicates. Texts without words have fingerprint 0
    and are matched like any other.
    """
    fingerprint = simhash_fingerprint(text_bytes(), settings.shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = materialize_as_parquet(
        docs.select("doc_id", row_key(), fingerprint), "fingerprints"
    )
    fingerprint_counts = doc_fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min(doc_order_key()).alias("first")
    )
    distinct = materialize_as_parquet(fingerprint_counts, "distinct-fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), settings)
    )
    members = (
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.isnotnull("root") | (F.col("rows") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    members = materialize_as_parquet(members, "group-members")
    components = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.count("*").alias("size")
    )
    with_canonical = Lookup(components, ["root"], "size").attach_to(members)
    canonical_lookup = Lookup(
        with_canonical.select("fingerprint", "rows", "keeper"), ["fingerprint"], "rows"
    )
    canonical_doc = F.coalesce("keeper", doc_order_key())
    return canonical_lookup.attach_to(doc_fingerprints, "left").select(
        "doc_id",
        "fingerprint",
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc.row_key == F.col("row_key")).alias("kept"),
        "row_key",
    )


def simhash_fingerprint(data: Column, shingle_words: int) -> Column:
    """Compute the SimHash of UTF-8 ``data``: bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count each
    time, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    return make_batch_udf(
        partial(map, partial(_compute_fingerprint, width=shingle_words)), "long"
    )(data)


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprints``.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    bounds = (
        np.linspace(0, 64, settings.max_distance // 2 + 2).round().astype(int).tolist()
    )
    segments = [range(start, end) for start, end in pairwise(bounds)]
    skewed_signatures = _find_skewed_signatures(fingerprints, segments, settings)
    skew_lookup = Lookup(skewed_signatures, ["signature"], "members")
    signatures = skew_lookup.attach_to(
        _explode_signatures(spread(fingerprints, "fingerprint"), segments), "left"
    )
    left = signatures.filter("on_left").withColumnRenamed("fingerprint", "a")
    right = signatures.filter("on_right").withColumnRenamed("fingerprint", "b")

    is_infrequent = F.isnull("members")
    hamming_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    join_edges = (
        left.filter(is_infrequent)
        .select("signature", "a")
        .join(
            right.filter(is_infrequent).select("signature", "b").hint("merge"),
            "signature",
        )
        .filter(hamming_distance.between(1, settings.max_distance))
        .select("a", "b")
    )
    if not skew_lookup.total_rows:
        return join_edges
    link_tiles = partial(_link_tiles, max_distance=settings.max_distance)
    tiles = _build_tiles(left.filter(~is_infrequent), right.filter(~is_infrequent))
    return join_edges.union(map_batches(tiles, link_tiles, "a long, b long"))


def _compute_fingerprint(data: bytes, width: int) -> int:
    words = data.lower().split()
    width = min(width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed long with only the given ``bits`` set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _explode_signatures(df: DataFrame, segments: list[range]) -> DataFrame:
    """Explode each row into 64 signatures, each with its segment index and join side flags.

    Segments that differ in the wildcard bit have it clear on the left and set on the right. Equal
    segments share all their signatures, but match only on the first, which is sent to both sides.
    """
    wildcards = ", ".join(
        f"({index}, {segment.start}, {bit}, {_bit_mask(set(segment) - {bit})}L)"
        for index, segment in enumerate(segments)
        for bit in segment
    )
    exploded = df.selectExpr(
        "*", f"inline(array({wildcards})) AS (segment, start, wildcard, mask)"
    )
    return exploded.selectExpr(
        *df.columns,
        "segment",
        "shiftleft(shiftrightunsigned(fingerprint & mask, start), 6) | wildcard AS signature",
        "wildcard = start OR getbit(fingerprint, wildcard) = 0 AS on_left",
        "wildcard = start OR getbit(fingerprint, wildcard) = 1 AS on_right",
    )


def _find_skewed_signatures(
    fingerprints: DataFrame, segments: list[range], settings: SimHashSettings
) -> DataFrame:
    """Return the signatures of frequent segment values, with the salt bucket count per side."""
    segment_values = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(segment)) for segment in segments)
    )
    frequent_segments = (
        fingerprints.select(
            F.posexplode(segment_values).alias("position", "fingerprint")
        )
        .groupBy("position", "fingerprint")
        .count()
        .filter(F.col("count") > settings.join_limit)
    )

    def count_buckets(side_col: str) -> Column:
        n_members = F.sum(F.when(F.col(side_col), F.col("count")))
        return F.coalesce(F.ceil(n_members / settings.tile_side), F.lit(1))

    return (
        _explode_signatures(frequent_segments, segments)
        .filter("segment = position")
        .groupBy("signature")
        .agg(
            F.sum("count").alias("members"),
            count_buckets("on_left").alias("left_strips"),
            count_buckets("on_right").alias("right_strips"),
        )
    )


def _build_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Collect fingerprints ``a`` and ``b`` into a tile per (signature, left salt, right salt)."""

    def salt_and_replicate(
        df: DataFrame, value_col: str, side: str, other_side: str
    ) -> DataFrame:
        return df.select(
            "signature",
            value_col,
            F.pmod(F.xxhash64(value_col), F.col(f"{side}_strips")).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_strips") - 1)).alias(
                other_side
            ),
        )

    salted = salt_and_replicate(left, "a", "left", "right").unionByName(
        salt_and_replicate(right, "b", "right", "left"), allowMissingColumns=True
    )
    tiles = salted.groupBy("signature", "left", "right").agg(
        F.collect_list("a").alias("a"), F.collect_list("b").alias("b")
    )
    return tiles.filter((F.size("a") > 0) & (F.size("b") > 0)).select("a", "b")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = ((cell.values.to_numpy() for cell in batch[side]) for side in "ab")
        edges = [_link_tile(left, right, max_distance) for left, right in zip(*sides)]
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _link_tile(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Return edges from each fingerprint in a tile to the smallest in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    chunk_size = max(1, _COMPARISONS_PER_STEP // len(right))
    for start in range(0, len(left), chunk_size):
        differing_bits = (left[start : start + chunk_size, None] ^ right).view(
            np.uint64
        )
        left_idx, right_idx = np.nonzero(
            np.bitwise_count(differing_bits) <= max_distance
        )
        roots = union_components(
            roots, node_indices[start + left_idx], node_indices[len(left) + right_idx]
        )
    edges = np.stack([nodes, nodes[roots]])
    return edges[:, edges[0] != edges[1]]
