import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from mikomi.llm import queries
from mikomi.llm.components import connected_components
from mikomi.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from mikomi.session import create_local_dataframe
from tests.llm.corpus import (
    row_multiset,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(2**bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_near_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def classes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = classes(distinct_fingerprints, find_near_pairs(distinct_fingerprints))
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, fp in doc_fingerprints
            if fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def make_near_duplicates():
    return make_edge_case_rows() + [
        (100 + i, f"{generate_text(i % 3, 150)} {generate_text(i, i % 7)}")
        for i in range(150)
    ]


def test_matches_brute_force(spark, either_join):
    groups = group_near_duplicates(table(spark, make_near_duplicates()))
    expected = Counter(
        (i, to_signed_int64(fp), min_id)
        for i, fp, min_id in brute_force_clusters(make_near_duplicates())
    )
    assert row_multiset(groups, "doc_id", "fingerprint", "component_id") == expected


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(read_table_rows(sample_dir, "doc_id", "text"))
    expected = Counter(
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected
    )
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(join_limit=10**6),
        SimHashSettings(join_limit=0),
        SimHashSettings(join_limit=2, tile_side=3),
        SimHashSettings(max_distance=1),
        SimHashSettings(max_distance=7, join_limit=3),
    ],
)
def test_joins_and_tiling_preserve_connected_components(spark, settings):
    rng, fingerprints = random.Random(0), set()
    for _ in range(80):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            bits_to_flip = rng.sample(
                range(64), settings.max_distance + rng.choice([-1, 0, 0, 1])
            )
            fingerprint ^= sum(2**bit for bit in bits_to_flip)
            fingerprints.add(to_signed_int64(fingerprint))
    edges = find_near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"), settings
    ).collect()
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_near_pairs(fingerprints, settings.max_distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = [sum(2**bit for bit in bits) for bits in combinations(range(63), 2)]
    edges = find_near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert len(set(classes(fingerprints, edges).values())) == 1
    assert len(edges) < 64 * len(fingerprints) < len(fingerprints) ** 2 / 20


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(range(400)),
        *((-1, -i) for i in range(2, 200)),
        (900, 901),
        (902, 902),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), 40
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in actual) == sorted(nodes)
    assert len({row.root for row in actual}) == 4
    assert classes(nodes, actual) == classes(nodes, edges)


def test_deduplication_keeps_one_original_row_per_cluster(spark):
    docs = table(spark, make_near_duplicates())
    deduplicated_df = drop_near_duplicates(docs)
    component_ids = {
        fp: min_id for _, fp, min_id in brute_force_clusters(make_near_duplicates())
    }
    clusters = set(classes(component_ids, find_near_pairs(component_ids)).values())
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (component_ids[min(cluster)],) for cluster in clusters
    )
    assert not row_multiset(deduplicated_df) - row_multiset(docs)


def test_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0
