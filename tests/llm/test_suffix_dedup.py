import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mikomi.llm import queries, suffix_runs
from mikomi.llm.suffix_dedup import SortLimits, remove_repeated_substrings
from tests.llm.corpus import (
    row_multiset,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
)

SMALL_SORT_LIMITS = SortLimits(run_suffixes=40, merge_bytes=2_000, interval_suffixes=3)


def brute_force_dedup(rows, length):
    """Yield the expected (doc_id, n_bytes, spans, kept) rows by counting every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def result(spark, rows, *options):
    actual = remove_repeated_substrings(table(spark, rows), *options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    )


def merge_encoded_runs(runs):
    blocks = [
        suffix_runs.encode_run((text, b"", bytes(16), 0) for text in sorted(r))
        for r in runs
    ]
    return suffix_runs.merge_runs(list(map(suffix_runs.decode_run, blocks)))


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_returns_sorted_suffixes_with_lcp_lengths(runs):
    texts = sorted(text for run in runs for text in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert [(length, suffix[0]) for length, suffix in merge_encoded_runs(runs)] == list(
        zip(lcp_lengths, texts)
    )


def test_merge_does_not_rescan_known_prefixes(monkeypatch):
    runs = [[b"p" * 300 + bytes([i, run]) for i in range(100)] for run in range(7)]
    merge_iter = merge_encoded_runs(runs)
    common_prefix = suffix_runs.common_prefix
    scanned_lengths = []

    def spy_common_prefix(a, b, known_length):
        scanned_lengths.append(common_prefix(a, b, known_length) - known_length)
        return known_length + scanned_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    total_lcp_length = sum(length for length, _ in merge_iter)
    assert sum(scanned_lengths) == total_lcp_length - 7 * 99 * 300


def test_edge_case_rows_match_brute_force(spark, either_join):
    assert result(spark, make_edge_case_rows()) == Counter(
        brute_force_dedup(make_edge_case_rows(), 400)
    )


def test_removes_only_duplicates_of_at_least_min_length(spark):
    passages = [random.Random(n).randbytes(n).hex()[:n] for n in (399, 400, 401)]
    rows = [
        (len(p), f"{padding * 30}{p}{padding * 300}")
        for p in passages
        for padding in "<>"
    ]
    spans = {row[0]: row[2] for row in result(spark, rows)}
    assert spans == {399: (), 400: ((30, 430),), 401: ((30, 431),)}


@pytest.mark.parametrize(
    "limits", [SortLimits(), SMALL_SORT_LIMITS], ids=["roomy", "cramped"]
)
@pytest.mark.parametrize("length", [1, 14, 60])
def test_overlapping_duplicates_match_brute_force(spark, length, limits):
    rng = random.Random(length)
    parts = ["".join(rng.choices("aé", k=rng.randint(1, length))) for _ in range(9)]
    rows = [
        (i, "".join(rng.choices([*parts, str(i)], k=rng.randint(0, 14))))
        for i in range(150)
    ]
    assert result(spark, rows, length, limits) == Counter(
        brute_force_dedup(rows, length)
    )


def test_passage_shared_by_all_documents_with_partially_matching_context(spark):
    shared_passage = generate_text("hot", 50)
    rows = [
        (
            i,
            f"{generate_text(i % 97, 20)} {shared_passage} {generate_text(-(i % 89), 25)} {i}",
        )
        for i in range(300)
    ]
    assert result(spark, rows) == Counter(brute_force_dedup(rows, 400))


def test_query_matches_brute_force(spark, tiny_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            read_table_rows(tiny_dir, "doc_id", "text"), 400
        )
    )
    assert row_multiset(queries.repeated_bytes(spark, tiny_dir)) == expected


def test_empty_input(spark):
    assert not result(spark, [])
