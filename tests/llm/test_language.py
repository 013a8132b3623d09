import math
import re
import zlib
from collections import Counter

import pytest

from mikomi.errors import MikomiError
from mikomi.llm import queries
from mikomi.llm.language import NgramHashing, fit_language_model, identify_languages
from tests.llm.corpus import (
    row_multiset,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import index_by_key

SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (1, "The cat sat on the mat.", "en"),
    (1, "The cat sat on the mat.", "en"),
    (None, "Where is the other hat?", "en"),
    (3, "Die Katze saß auf der Matte.", "de"),
    (4, None, "de"),
    (5, "猫はマットの上に座った", "ja"),
    (6, "zzz zzz zzz", None),
]


def ngrams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\0-`{-\x7f]+", text.lower())
    )
    return Counter(
        padded[end - n : end] for end in range(4, len(padded) + 1) for n in (1, 2, 3, 4)
    )


def test_posteriors_match_naive_bayes_without_hashing(spark):
    model = fit_language_model(table(spark, EXAMPLES, SCHEMA), NgramHashing(bits=22))
    for text in ("mat", "THE Katze!", "at 42", "上に"):
        scores = {}
        for lang in ("de", "en", "ja"):
            texts = [example or "" for _, example, label in EXAMPLES if label == lang]
            counts = sum(map(ngrams, texts), Counter())
            frequencies = (
                counts[gram] / counts.total() for gram in ngrams(text).elements()
            )
            smoothed_probs = (
                0.99 * frequency + 0.01 / 2**22 for frequency in frequencies
            )
            scores[lang] = len(texts) * math.exp(sum(map(math.log, smoothed_probs)) / 4)
        best_lang = max(scores, key=scores.get)
        posterior = scores[best_lang] / sum(scores.values())
        assert model.predict([text]) == [(best_lang, pytest.approx(posterior, 1e-4))]


def test_chunking_long_text_preserves_all_ngrams():
    def count_buckets(text):
        chunks = NgramHashing().sparse_rows([text])
        return Counter(
            bucket for _, _, chunk in chunks for bucket in chunk.ravel().tolist()
        )

    passage = generate_text(0, 50) + " "
    initial = count_buckets(passage)
    per_repeat = count_buckets(passage * 2) - count_buckets(passage)
    assert count_buckets(passage * 2_001) == initial + Counter(
        {b: 2_000 * n for b, n in per_repeat.items()}
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = index_by_key(queries.document_languages(spark, sample_dir), "doc_id")
    is_correct = []
    for doc_id, lang in read_table_rows(sample_dir, "doc_id", "lang"):
        assert predictions[doc_id]["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        )
        if predictions[doc_id]["held_out"]:
            is_correct.append(predictions[doc_id]["lang_pred"] == lang)
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_edge_case_rows(spark):
    model = fit_language_model(table(spark, EXAMPLES, SCHEMA))
    predictions = identify_languages(table(spark, make_edge_case_rows()), model)
    assert predictions.filter("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    rows_without_letters = Counter((doc_id, 0.0) for doc_id in (1, 2, 3, None, 13))
    assert (
        row_multiset(predictions.filter("lang_pred = 'und'"), "doc_id", "score")
        == rows_without_letters
    )


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        table(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    assert model.predict(["same"]) == [("a", 0.5)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(MikomiError, match="Over 2 languages"):
        fit_language_model(table(spark, EXAMPLES, SCHEMA), max_model_bytes=2**20)


def test_empty_input(spark):
    model = fit_language_model(table(spark, [], SCHEMA))
    assert identify_languages(table(spark, []), model).count() == 0
    assert row_multiset(identify_languages(table(spark, [(1, "text")]), model)) == {
        (1, "und", 0.0): 1
    }
