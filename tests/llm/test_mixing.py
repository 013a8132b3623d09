import math
from collections import Counter

import numpy as np
import pytest

from mikomi.llm.mixing import MixTarget, mix_sources
from tests.llm.corpus import row_multiset, make_edge_case_rows, table

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 16 + ["books"] * 3 + [None]
ROWS = [(i, "word " * (1 + i * 7 % 19), SOURCES[i % 20]) for i in range(3_000)]
TOKENS_BY_SOURCE = {
    s: sum(len(text.split()) for _, text, source in ROWS if source == s)
    for s in set(SOURCES)
}


def weights(exponent):
    total = sum(tokens**exponent for tokens in TOKENS_BY_SOURCE.values())
    return {
        source: tokens**exponent / total for source, tokens in TOKENS_BY_SOURCE.items()
    }


def entropy(exponent):
    return -sum(
        w * math.log(w, len(TOKENS_BY_SOURCE)) for w in weights(exponent).values()
    )


def expected_epochs(exponent, budget):
    return {
        s: w * budget * sum(TOKENS_BY_SOURCE.values()) / TOKENS_BY_SOURCE[s]
        for s, w in weights(exponent).items()
    }


@pytest.fixture(scope="module")
def target():
    return MixTarget(budget=1.0, entropy=0.9, max_epochs=9, block_tokens=100)


@pytest.fixture(scope="module")
def mix(spark, target):
    return mix_sources(table(spark, ROWS, SCHEMA), target)


def test_selects_largest_exponent_meeting_entropy_target(mix):
    assert entropy(mix.exponent) >= 0.9 > entropy(mix.exponent + 1e-6)
    actual = {row.source: row.weight for row in mix.sources.collect()}
    assert actual == pytest.approx(weights(mix.exponent))


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    capped_mix = mix_sources(
        table(spark, ROWS, SCHEMA), MixTarget(budget=1, entropy=1, max_epochs=2)
    )
    assert 2 - 1e-5 < max(expected_epochs(capped_mix.exponent, 1.0).values()) <= 2
    assert max(row_multiset(capped_mix.documents(), "doc_id").values()) == 2


def test_each_source_meets_token_quota_within_half_a_document(mix):
    sampled_tokens, doc_counts = Counter(), Counter()
    for row in mix.draws.collect():
        sampled_tokens[row.document.source] += row.n_tokens
        doc_counts[row.document.doc_id] += 1
    epochs = expected_epochs(mix.exponent, 1.0)
    assert sampled_tokens == pytest.approx(
        {s: epochs[s] * TOKENS_BY_SOURCE[s] for s in TOKENS_BY_SOURCE}, abs=19 / 2
    )
    assert all(
        doc_counts[doc_id] - int(epochs[source]) in (0, 1) for doc_id, _, source in ROWS
    )


def test_reshuffles_blocks_each_epoch_and_interleaves_sources(mix):
    samples = mix.draws.orderBy("position", "document.doc_id").collect()
    assert 0 <= samples[0].position and samples[-1].position <= 1
    first_epoch, second_epoch = (
        [
            row.document.doc_id
            for row in samples
            if row.document.source is None and row.epoch == epoch
        ]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    for segment in np.array_split([row.document.source == "web" for row in samples], 3):
        assert segment.mean() == pytest.approx(weights(mix.exponent)["web"], abs=0.1)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, either_join, mix, target
):
    docs = table(spark, ROWS[::-1], SCHEMA, partitions=5)
    assert row_multiset(mix_sources(docs, target).draws) == row_multiset(mix.draws)
    reseeded_mix = mix_sources(docs, MixTarget(**vars(target) | {"seed": 1}))
    assert row_multiset(reseeded_mix.documents()) != row_multiset(mix.documents())


def test_proportional_mix_samples_each_edge_case_row_once_per_epoch(spark):
    rows = [
        (*row, [None, "a"][i % 2]) for i, row in enumerate(make_edge_case_rows())
    ] + [(50, "", "silent")]
    docs = table(spark, rows, SCHEMA)
    proportional_mix = mix_sources(docs, MixTarget(budget=2.0, entropy=0.0))
    epoch_rows = row_multiset(docs.filter("source IS DISTINCT FROM 'silent'"))
    assert (
        proportional_mix.exponent == 1
        and row_multiset(proportional_mix.documents()) == epoch_rows + epoch_rows
    )


def test_uses_precomputed_token_counts(spark):
    rows = [(1, "", "a", 90), (2, "", "b", 10), (3, "", "c", None), (4, "", "c", -5)]
    docs = table(spark, rows, f"{SCHEMA}, size int")
    uniform_mix = mix_sources(
        docs, MixTarget(budget=1.8, entropy=1.0, max_epochs=10), tokens="size"
    )
    assert row_multiset(uniform_mix.documents(), "doc_id") == {(1,): 1, (2,): 9}


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=3, max_epochs=2)


def test_empty_input(spark):
    assert mix_sources(table(spark, [], SCHEMA)).documents().count() == 0
