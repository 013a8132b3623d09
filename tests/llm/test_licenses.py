import math
import random
import re
from collections import Counter

import pytest

from mikomi.llm import queries
from mikomi.llm.license_templates import Template
from mikomi.llm.licenses import build_index, scan_licenses
from tests.llm.corpus import row_multiset, make_edge_case_rows, read_table_rows, table

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")

# Synthetic license notices and their expected labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "Released under the MIT License.": "mit",
    "MIT License": "mit",
    "Distributed under the Apache License, Version 2.0": "apache-2.0",
    "Licensed under the Apache License, Version 1.1": "",
    "the GNU General Public License, version 3. ALL RIGHTS\nRESERVED": "gpl,gpl-3.0,reserved",
    "the GNU Lesser General Public License, version 3": "gpl,lgpl",
    "cc cc by by cc_by": "cc-by",
    "all rights reservedé écc by general public licence": "",
    "Er kam mit der License": "",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_base_matches(rows):
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        offset_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected[(doc_id, len(words), len(matches), *offset_range, labels)] += 1
    return expected


def test_query_on_sample_edge_case_and_synthetic_rows(spark, sample_dir, tmp_path):
    synthetic_rows = list(enumerate(NOTICES, -99))
    rows = (
        read_table_rows(sample_dir, "doc_id", "text")
        + make_edge_case_rows()
        + 5 * synthetic_rows
    )
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scan_df = queries.license_scan(spark, str(tmp_path))
    assert row_multiset(scan_df, *BASE_COLUMNS) == expected_base_matches(rows)
    rows_by_id = {row.doc_id: row for row in scan_df.collect()}
    assert {
        text: rows_by_id[doc_id].labels for doc_id, text in synthetic_rows
    } == NOTICES
    assert all(
        0.7 <= row.score <= 1 if row.labels else row.score == 0
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize("min_score", [0.4, 0.75])
def test_rare_word_index_matches_brute_force_sliding_window(
    spark, either_join, min_score
):
    rng = random.Random(0)
    texts = [
        rng.choices("abcde", [16, 8, 4, 2, 1], k=rng.randint(0, 12)) for _ in range(400)
    ]
    templates = [Template("free", "a b c d a"), Template("keyed", "e c [a b] d")]
    idf = {
        w: 1 + math.log(401 / (1 + sum(w in text for text in texts))) for w in "abcde"
    }
    expected = {}
    for doc_id, text in enumerate(texts):
        for label, words, required_positions in (
            ("free", "abcda", set()),
            ("keyed", "ecabd", {2, 3}),
        ):
            for start in range(-4, len(text)):
                words_by_position = dict(enumerate(text, -start))
                matched_positions = {
                    i
                    for i, word in enumerate(words)
                    if words_by_position.get(i) == word
                }
                score = sum(idf[words[i]] for i in matched_positions) / sum(
                    map(idf.get, words)
                )
                if required_positions <= matched_positions and score >= min_score:
                    expected[doc_id, start, label] = pytest.approx(score)

    docs = table(spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)])
    scan_rows = scan_licenses(docs, build_index(docs, templates, min_score)).collect()
    actual = [
        ((row.doc_id, m.start, m.label), m.score)
        for row in scan_rows
        for m in row.matches
    ]
    assert dict(actual) == expected and len(actual) == len(expected) > 0


def test_finds_all_notices_in_long_text(spark):
    docs = table(spark, [(1, "so all rights reserved, ok " * 20_000)])
    (row,) = scan_licenses(docs, build_index(docs)).collect()
    assert [match.start for match in row.matches] == list(range(1, 100_000, 5))


def test_empty_input(spark):
    docs = table(spark, [])
    assert scan_licenses(docs, build_index(docs)).count() == 0
