import zlib

import pytest
from pyspark.sql import functions as F

from mikomi.llm import queries
from mikomi.llm.quality import fit_quality_model, filter_by_quality, score_quality
from mikomi.session import create_local_dataframe
from tests.llm.corpus import (
    row_multiset,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import index_by_key


def make_corrupted_text(seed, num_words):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, num_words).upper().replace(" ", "$$$ ")


def create_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, quality int")


EXAMPLES = [
    (100 + i, generate_text(i, 150) if i % 4 else make_corrupted_text(i, 150))
    for i in range(200)
]
LABELS = [(100 + i, int(i % 4 > 0)) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(table(spark, EXAMPLES), create_labels_df(spark, LABELS))


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    scores = index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = read_table_rows(sample_dir, "doc_id", "quality", name="labels")
    held_out = [
        (scores[doc_id], label)
        for doc_id, label in labels
        if scores[doc_id]["held_out"]
    ]
    assert all(row["predicted"] for row, label in held_out if label)
    assert sum(row["predicted"] == label for row, label in held_out) > 0.95 * len(
        held_out
    )
    assert sum((row["score"] - label) ** 2 for row, label in held_out) < 0.03 * len(
        held_out
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    docs = queries.read_documents(spark, tiny_dir)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    expected = row_multiset(queries.quality_scores(spark, tiny_dir))
    assert row_multiset(queries.quality_scores(spark, str(tmp_path))) == expected


def test_scoring_uses_full_text(spark, model):
    rows = [
        (1, generate_text(-1, 300) + make_corrupted_text(-2, 20_000)),
        (2, make_corrupted_text(-3, 300) + generate_text(-4, 20_000)),
    ]
    docs = table(spark, rows)
    assert row_multiset(filter_by_quality(docs, model)) == row_multiset(
        docs.filter("doc_id = 2")
    )


def test_scores_all_edge_case_rows(spark, model):
    scores = score_quality(table(spark, make_edge_case_rows()), model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, model):
    invalid_labels = [(None, 1), (1, None), (5, 0), (5, 1), (6, 7), (404, 0)]
    docs = table(spark, EXAMPLES + EXAMPLES[:30] + make_edge_case_rows())
    assert (
        fit_quality_model(
            docs, create_labels_df(spark, LABELS + LABELS[:9] + invalid_labels)
        )
        == model
    )


def test_training_sample_respects_size_limits(spark):
    docs = table(spark, EXAMPLES)
    labels = create_labels_df(spark, LABELS)
    for limit in ({"sample_rows": 4}, {"sample_bytes": 4_000}):
        small_model = fit_quality_model(docs, labels, **limit)
        assert 0 < len(small_model.good + small_model.bad) < 4_000


@pytest.mark.parametrize("label, predicted", [(None, 1), (0, 0), (1, 1)])
def test_single_class_or_null_labels_give_constant_prediction(spark, label, predicted):
    docs = table(spark, EXAMPLES)
    constant_model = fit_quality_model(
        docs, create_labels_df(spark, [(i, label) for i, _ in LABELS])
    )
    assert row_multiset(score_quality(docs, constant_model), "predicted") == {
        (predicted,): len(EXAMPLES)
    }


def test_empty_input(spark):
    docs = table(spark, [])
    assert (
        score_quality(
            docs, fit_quality_model(docs, create_labels_df(spark, []))
        ).count()
        == 0
    )
