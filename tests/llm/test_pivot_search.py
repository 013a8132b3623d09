import math
from collections import Counter

import numpy as np
import pytest

from mikomi.llm import pivot_search
from mikomi.llm.pivot_search import SearchSettings, build_index, search
from tests.llm.corpus import row_multiset, table

SCHEMA = "vec_id long, embedding array<double>"
SMALL_PARTITION_SETTINGS = SearchSettings(
    rows_per_pivot=50, shard_rows=40, annulus_rows=7, block_queries=5
)


def brute_force_knn(rows, queries, k):
    def quantize_valid_vectors(vectors):
        for vec_id, vector in vectors:
            if None not in (vec_id, vector) and all(
                x is not None and abs(x) < 1e9 for x in vector
            ):
                yield vec_id, [math.floor(1024 * x) for x in vector]

    candidates = list(quantize_valid_vectors(rows))
    expected = Counter()
    for query_id, query in quantize_valid_vectors(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        expected.update(
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)
        )
    return expected


def result(spark, rows, queries, k=10, settings=SMALL_PARTITION_SETTINGS):
    index = build_index(table(spark, rows, SCHEMA), settings)
    return row_multiset(search(index, table(spark, queries, SCHEMA), k))


def make_clustered_vectors(count, cluster_std):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return [
        (i, (centroids[i % 12] + cluster_std * rng.normal(size=6)).tolist())
        for i in range(count)
    ]


@pytest.mark.parametrize("k", [1, 10, 70])
def test_vectors_with_widely_varying_norms_match_brute_force(spark, k):
    rows = [
        (i, [x * (1 + i % 5) ** 2 for x in vector])
        for i, vector in make_clustered_vectors(600, 0.4)
    ]
    assert result(spark, rows, rows[::20], k) == brute_force_knn(rows, rows[::20], k)


def test_prunes_most_shards_for_clustered_vectors(spark, monkeypatch):
    search_shards = pivot_search._search_shards
    scan_fractions = []

    def spy_search_shards(index, queries, visits, k):
        num_shards = index.vectors.select("pivot", "shard").distinct().count()
        scan_fractions.append(visits.count() / (num_shards * queries.count()))
        return search_shards(index, queries, visits, k)

    monkeypatch.setattr(pivot_search, "_search_shards", spy_search_shards)
    rows = make_clustered_vectors(1_500, 0.02)
    assert result(spark, rows, rows[::50], k=3) == brute_force_knn(rows, rows[::50], 3)
    assert sum(scan_fractions) < 0.25


def test_edge_case_rows_and_skewed_vectors_match_brute_force(spark, either_join):
    edge_case_rows = [
        (None, [1.0]),
        (-1, None),
        (-2, [1.0, None]),
        (-3, [math.nan, 1.0]),
        (-4, [math.inf]),
        (-5, [1e300]),
        (-6, []),
        (-7, [0.0] * 6),
        (-8, [3.0, -1.0]),
        (-8, [3.0, -1.0]),
        (-8, [0.5] * 9),
    ]
    rows = (
        edge_case_rows
        + make_clustered_vectors(200, 0.3)
        + [(1_000 - i, [0.9] * 6) for i in range(100)]
    )
    queries = edge_case_rows + rows[::30] + [(5_000, [1.0] * 12)]
    assert result(spark, rows, queries) == brute_force_knn(rows, queries, 10)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [1e6, (i * 7 % 30) / 1024]) for i in range(30)]
    assert result(spark, rows, rows[:5], k=3) == brute_force_knn(rows, rows[:5], 3)


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_than_k_rows(spark, count):
    rows = make_clustered_vectors(count, 0.1)
    assert result(spark, rows, rows, settings=SearchSettings()) == brute_force_knn(
        rows, rows, 10
    )
