"""Distributed connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.session import materialize_as_parquet


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``node`` and ``root`` for every endpoint in ``edges`` (long columns ``a``, ``b``).

    Two nodes share a root if and only if they are connected. Each iteration runs union-find within
    each partition, assigns every node its lowest-ranked candidate root, and contracts the graph to
    the edges between distinct roots. Ranks are randomized in each iteration, so the graph shrinks
    geometrically even if it is one long path. Edges are partitioned round-robin rather than by
    node, so high-degree nodes do not cause skew.
    """
    edges = materialize_as_parquet(edges.select("a", "b"), "links")
    root_mappings = []
    while n_edges := edges.count():
        partitioned = edges.repartition(math.ceil(n_edges / links_per_task))
        propose_roots = partial(_propose_roots, seed=len(root_mappings))
        candidates = materialize_as_parquet(
            partitioned.mapInArrow(propose_roots, "node long, offer long, rank long"),
            "offers",
        )
        roots = materialize_as_parquet(
            candidates.groupBy("node").agg(F.min_by("offer", "rank").alias("root")),
            "roots",
        )
        root_mappings.append(roots)
        if n_edges <= links_per_task:
            break
        edges = materialize_as_parquet(_build_root_edges(roots, candidates), "links")

    result = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for roots in reversed(root_mappings):
        joined = roots.join(result.toDF("root", "final"), "root", "left")
        result = joined.select("node", F.coalesce("final", "root").alias("root"))
    return result


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return the smallest node in each node's component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _propose_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    ranks, first_index, inverse = np.unique(
        _hash_nodes(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_index]
    roots = union_components(np.arange(len(nodes)), *inverse.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "offer": nodes[roots], "rank": ranks[roots]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit node ids with a pseudorandom bijection that is deterministic across tasks."""
    hashes = nodes.view(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**64, size=3, dtype=np.uint64):
        hashes = (hashes ^ (hashes >> 32) ^ factor) * (factor | 1)
    return hashes.view(np.int64)


def _build_root_edges(roots: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the contracted graph's edges, linking each node's root to its candidates' roots."""
    candidate_pairs = candidates.join(roots, "node").select("offer", "root").distinct()
    root_pairs = candidate_pairs.join(roots.toDF("offer", "other"), "offer").filter(
        "root != other"
    )
    return root_pairs.select(
        F.least("root", "other").alias("a"), F.greatest("root", "other").alias("b")
    ).distinct()
