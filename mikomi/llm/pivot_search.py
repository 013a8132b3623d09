"""Exact top-k inner product search over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and the index is sorted by
this key. A contiguous range of the index is therefore an *annulus* around a pivot. By the triangle
inequality, a query is at least ``gap`` away from every vector in it, where ``gap`` is how far the
query's own pivot distance falls outside the annulus. Scores in the annulus are thus at most
``(|query|^2 + max |vector|^2 - gap^2) / 2``.

This bound is used for pruning at two levels. Each query first searches its nearest *shard*, an
annulus sized for one task, and is then routed only to shards that could beat its k-th score. Within
a shard, smaller annuli are scanned in descending order of mean bound, skipping the queries that the
bound rules out. The choice of pivots affects only performance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.llm.batches import BroadcastValue, make_batch_udf
from mikomi.operators.lookup import Lookup
from mikomi.operators.ranking import top_n_per_group
from mikomi.session import materialize_as_parquet

_REFINEMENTS = 5

# Relative tolerance added to bounds, since distances have rounding error while scores are exact.
_SLACK = 1e-6


@dataclass(frozen=True)
class SearchSettings:
    """Components are quantized to ``floor(scale * x)``. Other settings do not affect the result.

    Up to ``max_pivots`` pivots are fitted on at most ``sample_rows`` vectors. Each task handles up
    to ``shard_rows`` vectors, in annuli of ``annulus_rows``, and about ``block_queries`` queries.
    """

    scale: int = 1024
    rows_per_pivot: int = 2_048
    max_pivots: int = 1_024
    sample_rows: int = 16_384
    shard_rows: int = 32_768
    annulus_rows: int = 512
    block_queries: int = 2_048


@dataclass(frozen=True)
class PivotIndex:
    """The pivots and the sorted ``vectors`` (pivot, shard, distance, vec_id, norm, vector)."""

    settings: SearchSettings
    pivots: np.ndarray
    vectors: DataFrame


def build_index(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> PivotIndex:
    """Build an index of ``embeddings`` (vec_id, embedding) and persist it to shared storage.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough for a score to overflow a 64-bit integer. Vectors with fewer dimensions are
    zero-padded.
    """
    vectors = _quantize(embeddings, settings.scale)
    num_vectors, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample_df = vectors.sample(
        min(1.0, settings.sample_rows / max(num_vectors, 1)), seed=0
    )
    sample = _to_padded_matrix(
        sample_df.limit(settings.sample_rows).toArrow()["vector"], dimension or 0
    )
    num_pivots = math.ceil(num_vectors / settings.rows_per_pivot)
    pivots = _fit_pivots(sample, min(num_pivots, settings.max_pivots))
    broadcast_pivots = BroadcastValue(embeddings.sparkSession, pivots)

    def find_nearest_pivots(batch: list) -> Iterator[tuple[int, float]]:
        distances = _pivot_distances(batch, broadcast_pivots.value)
        return zip(distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist())

    key = make_batch_udf(find_nearest_pivots, "struct<pivot: int, distance: double>")(
        "vector"
    )
    keyed = materialize_as_parquet(
        vectors.withColumn("key", key).select("key.*", *vectors.columns),
        "keyed-vectors",
    )
    ordered = keyed.orderBy("pivot", "distance", "vec_id")
    shard = F.expr(f"monotonically_increasing_id() DIV {settings.shard_rows}")
    return PivotIndex(
        settings,
        pivots,
        materialize_as_parquet(ordered.withColumn("shard", shard), "pivot-index"),
    )


def search(index: PivotIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hits (query_id, rank, vec_id, score) for each row of ``queries``.

    Queries use the same schema and validity rules as the indexed rows. Vectors with the query's own
    id are excluded. Ties go to the smaller id. Neither queries nor vectors are deduplicated.
    """
    broadcast_pivots = BroadcastValue(queries.sparkSession, index.pivots)
    distances_udf = make_batch_udf(
        lambda batch: _pivot_distances(batch, broadcast_pivots.value), "array<double>"
    )
    # Once materialized, the surrogate key is stable and distinguishes queries with the same id.
    keyed_queries = _quantize(queries, index.settings.scale).select(
        F.monotonically_increasing_id().alias("query"),
        F.col("vec_id").alias("query_id"),
        "norm",
        "vector",
        distances_udf("vector").alias("distances"),
    )
    queries = materialize_as_parquet(keyed_queries, "queries")
    shard_stats = index.vectors.groupBy("pivot", "shard").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("norm").alias("largest_norm"),
    )
    shard_lookup = Lookup(shard_stats, ["pivot"])

    nearest_pivots = queries.select(
        "query",
        (F.array_position("distances", F.array_min("distances")) - 1)
        .cast("int")
        .alias("pivot"),
        F.array_min("distances").alias("distance"),
    )
    nearest_shards = materialize_as_parquet(
        top_n_per_group(
            shard_lookup.attach_to(nearest_pivots),
            ["query"],
            [_annulus_distance(), "shard"],
            1,
        ),
        "homes",
    )
    initial_visits = nearest_shards.withColumn("floor", F.lit(-math.inf))
    initial_hits = materialize_as_parquet(
        _search_shards(index, queries, initial_visits, k), "near-hits"
    )

    thresholds = initial_hits.groupBy("query").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    query_pivot_pairs = (
        queries.drop("vector")
        .join(thresholds, "query", "left")
        .select(
            "query",
            "norm",
            F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf)).alias("floor"),
            F.posexplode("distances").alias("pivot", "distance"),
        )
    )
    upper_bound = _score_upper_bound(
        *map(F.col, ("norm", "largest_norm", "distance", "outer")), _annulus_distance()
    )
    candidate_shards = shard_lookup.attach_to(query_pivot_pairs).filter(
        upper_bound >= F.col("floor")
    )
    visits = materialize_as_parquet(
        candidate_shards.join(nearest_shards, ["query", "pivot", "shard"], "left_anti"),
        "visits",
    )
    hits = initial_hits.union(_search_shards(index, queries, visits, k))
    top_hits = top_n_per_group(hits, ["query"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return vec_id, the quantized vector and its squared L2 norm (``norm``) for valid rows."""
    components = F.col("embedding").cast("array<double>")
    vector = F.transform(
        components, lambda x: F.when(F.abs(x * scale) < 2**32, F.floor(x * scale))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    quantized = embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return quantized.withColumn("norm", squared_norm).filter(
        F.isnotnull("vec_id") & (F.col("norm") < 2.0**63 * (1 - _SLACK))
    )


def _annulus_distance() -> Column:
    return F.expr("greatest(0D, `inner` - distance, distance - `outer`)")


def _score_upper_bound(query_norm, max_norm, distance, outer_radius, gap):
    """Return an upper bound on scores in an annulus. Accepts all Columns or all NumPy arrays."""
    tolerance = _SLACK * (
        query_norm + max_norm + distance * distance + outer_radius * outer_radius
    )
    return (query_norm + max_norm - gap * gap) / 2 + tolerance


def _search_shards(
    index: PivotIndex, queries: DataFrame, visits: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` hits per (query, shard) pair in ``visits``, in bounded query blocks."""
    settings = index.settings
    shard_keys = ["pivot", "shard"]
    query_counts = visits.groupBy(*shard_keys).count()
    query_counts = query_counts.withColumn(
        "blocks", F.ceil(F.col("count") / settings.block_queries)
    )
    block_lookup = Lookup(query_counts, shard_keys, "count")
    routed_queries = (
        block_lookup.attach_to(visits.select("query", *shard_keys, "distance", "floor"))
        .join(queries.drop("distances").hint("merge"), "query")
        .withColumn("block", F.pmod(F.xxhash64("query"), "blocks"))
        .drop("count", "blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    replicated_vectors = block_lookup.attach_to(index.vectors).select(
        *index.vectors.columns, block_ids
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        # Queries are assigned to blocks by hash, so a block may be empty.
        if not query_block.num_rows:
            empty = pa.array([], pa.int64())
            return pa.table(
                dict.fromkeys(["query", "query_id", "vec_id", "score"], empty)
            )
        return _search_annuli(
            query_block, shard.sort_by("distance"), k, settings.annulus_rows
        )

    cogrouped = routed_queries.groupBy(*shard_keys, "block").cogroup(
        replicated_vectors.groupBy(*shard_keys, "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query long, query_id long, vec_id long, score long"
    )


def _search_annuli(
    query_block: pa.Table, shard: pa.Table, k: int, annulus_rows: int
) -> pa.Table:
    query_ids, query_norms, distances = (
        query_block[c].to_numpy() for c in ("query_id", "norm", "distance")
    )
    vector_ids, vector_norms, radii = (
        shard[c].to_numpy() for c in ("vec_id", "norm", "distance")
    )
    vectors = _to_padded_matrix(shard["vector"])
    queries = _to_padded_matrix(query_block["vector"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    # float64 matrix multiplication is much faster, but exact only while sums stay below 2 ** 53.
    if query_norms.max() * vector_norms.max() >= 2.0**104:
        vectors = vectors.astype(np.int64)
        queries = queries.astype(np.int64)

    starts = np.arange(0, len(vector_ids), annulus_rows)
    inner_radii = radii[starts][:, None]
    outer_radii = np.maximum.reduceat(radii, starts)[:, None]
    gaps = np.maximum(np.maximum(inner_radii - distances, distances - outer_radii), 0)
    max_norms = np.maximum.reduceat(vector_norms, starts)[:, None]
    upper_bounds = _score_upper_bound(
        query_norms, max_norms, distances, outer_radii, gaps
    )

    thresholds = query_block["floor"].to_numpy().copy()
    hits = np.empty((3, 0), np.int64)
    for annulus in np.argsort(-upper_bounds.mean(axis=1)):
        active_indices = np.flatnonzero(upper_bounds[annulus] >= thresholds)
        if not len(active_indices):
            continue
        annulus_slice = slice(starts[annulus], starts[annulus] + annulus_rows)
        scores = queries[active_indices] @ vectors[annulus_slice].T
        non_self_mask = query_ids[active_indices, None] != vector_ids[annulus_slice]
        rows, columns = _select_candidates(
            scores, non_self_mask, thresholds[active_indices], k
        )
        results = [
            active_indices[rows],
            vector_ids[annulus_slice][columns],
            scores[rows, columns].astype(np.int64),
        ]
        hits = _select_top_k(np.concatenate([hits, results], axis=1), thresholds, k)
    query_index, vec_id, score = hits
    results = query_block.select(["query", "query_id"]).take(query_index)
    return results.append_column("vec_id", [vec_id]).append_column("score", [score])


def _select_candidates(
    scores: np.ndarray, valid_mask: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple:
    """Return indices of valid scores that reach both their row's threshold and k-th best score."""
    candidates = np.where(valid_mask, scores, -np.inf)
    if scores.shape[1] > k:
        thresholds = np.maximum(thresholds, np.partition(candidates, -k, axis=1)[:, -k])
    return np.nonzero(valid_mask & (candidates >= thresholds[:, None]))


def _select_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` columns (query index, vector id, score) of ``hits`` for each query.

    Updates ``thresholds`` in place to the k-th best score for queries with at least ``k`` hits.
    """
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
    thresholds[hits[0, rank == k]] = hits[2, rank == k]
    return hits[:, rank <= k]


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert ``vectors`` to a zero-padded float64 matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    dot_products = vectors[:, : pivots.shape[1]] @ pivots.T
    squared_distances = (
        (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * dot_products
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _pivot_distances(vectors: list, pivots: np.ndarray) -> np.ndarray:
    column = pa.chunked_array([vectors], pa.list_(pa.int64()))
    return _pairwise_distances(_to_padded_matrix(column, pivots.shape[1]), pivots)


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with a few k-means iterations.

    Returns the origin as the only pivot if ``sample`` is empty.
    """
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.random.default_rng(0).permutation(sample)[:count]
    for _ in range(_REFINEMENTS):
        batches = np.array_split(sample, math.ceil(len(sample) / 1_024))
        assignments = np.concatenate(
            [_pairwise_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots.round()
