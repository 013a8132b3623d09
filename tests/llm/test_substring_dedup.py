import random
from collections import Counter

import pytest

from mikomi.llm.substring_dedup import DifferenceCover, remove_duplicate_windows
from tests.llm.corpus import row_multiset, make_edge_case_rows, generate_text, table


def brute_force_dedup(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def get_windows(doc_id, words):
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + width])) for start in starts]

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for _, window in get_windows(doc_id, words):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            start
            for start, window in get_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + i for start in duplicate_starts for i in range(width)
        }
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), deduplicated.decode()] += 1
    return expected


def result(spark, rows, *options, partitions=3):
    docs = table(spark, rows, partitions=partitions)
    return row_multiset(
        remove_duplicate_windows(docs, *options), "doc_id", "n_words", "kept"
    )


def test_edge_case_rows_match_brute_force(spark, either_join):
    assert result(spark, make_edge_case_rows()) == brute_force_dedup(
        make_edge_case_rows(), 50
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_detects_single_window_duplicate_at_every_offset_pair(spark, partitions):
    rows = []
    for pair_id in range(31 * 31):
        passage, (a, b) = generate_text(pair_id, 50), divmod(pair_id, 31)
        rows += [
            (2 * pair_id, f"{'a ' * a}{passage}"),
            (2 * pair_id + 1, f"{'b ' * b}{passage}"),
        ]
    rows.append((9_999, generate_text(0, 49) + " other words"))
    actual = result(spark, rows, partitions=partitions)
    assert actual == brute_force_dedup(rows, 50)
    assert (
        sum(set(deduplicated) <= set("b ") for _, _, deduplicated in actual) == 31 * 31
    )


def test_overlapping_duplicates_match_brute_force_with_custom_cover(spark):
    rng = random.Random(0)
    rows = [
        (i // 2, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(120)
    ]
    assert result(spark, rows, 11, DifferenceCover(7, (0, 1, 3))) == brute_force_dedup(
        rows, 11
    )


def test_rejects_invalid_or_incompatible_difference_covers(spark):
    with pytest.raises(ValueError, match="not a difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_duplicate_windows(table(spark, []), window_words=30)


def test_empty_input(spark):
    assert not result(spark, [])
