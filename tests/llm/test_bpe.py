import hashlib
import json
import os
import struct
from collections import Counter
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from mikomi.errors import MikomiError
from mikomi.llm import bpe, queries
from mikomi.llm.bpe import Tokenizer, decode_documents, encode_documents
from tests.llm.corpus import (
    row_multiset,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0'Σİß!1",
    "  ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "the",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=25).map(
    "".join
)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    """Load our tokenizer and the ``tokenizers`` reference implementation from the same file."""
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(text=TEXTS)
def test_arbitrary_text_matches_reference(pair, text):
    tokenizer, reference = pair
    ids, decoded = reference_round_trip(reference, text)
    assert (*tokenizer.encode([text]), tokenizer.decode(ids)) == (
        pack_token_ids(ids),
        decoded,
    )


@settings(deadline=None)
@given(word=st.text("aehnst", min_size=90, max_size=400))
def test_long_word_merges_match_reference(pair, word):
    tokenizer, reference = pair
    assert tokenizer.encode([word]) == [
        pack_token_ids(reference_round_trip(reference, word)[0])
    ]


def test_all_whitespace_characters_match_reference(pair):
    tokenizer, reference = pair
    text = "".join(
        f"a{c}b {c} c{c}{c}" for c in map(chr, range(0x3100)) if not c.isprintable()
    )
    assert tokenizer.encode([text]) == [
        pack_token_ids(reference_round_trip(reference, text)[0])
    ]


@pytest.mark.parametrize("as_bytes", [False, True])
def test_edge_case_rows_match_reference(spark, pair, as_bytes):
    tokenizer, reference = pair
    rows = make_edge_case_rows() + [(99, "there" * 40_000)]
    actual = decode_documents(
        encode_documents(table(spark, rows), tokenizer, as_bytes), tokenizer
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        ids, decoded = reference_round_trip(reference, row.text)
        assert row.ids == (pack_token_ids(ids) if as_bytes else ids)
        assert (row.n_tokens, row.decoded) == (len(ids), decoded)


def test_chunk_cache_eviction_does_not_affect_encoding(pair, monkeypatch):
    tokenizer, reference = pair
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 50)
    for seed in range(5):
        text = f"{generate_text(seed, 80, vocabulary=30)}<|endoftext|>{'long' * 20}"
        assert tokenizer.encode([text, text]) == 2 * [
            pack_token_ids(reference_round_trip(reference, text)[0])
        ]


def test_decode_skips_unknown_and_null_ids(pair):
    tokenizer, _ = pair
    assert tokenizer.decode([300, None, 10**6]) == tokenizer.decode([300])
    assert tokenizer.decode(None) == ""


def test_query_matches_reference(spark, sample_dir):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in read_table_rows(sample_dir, "doc_id", "text"):
        ids, decoded = reference_round_trip(reference, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), decoded.encode())
        )
        expected[(doc_id, len(ids), *digests)] += 1
    assert row_multiset(queries.token_digests(spark, sample_dir)) == expected


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["model"]["dropout"] = 0.1
    with pytest.raises(MikomiError, match="dropout"):
        Tokenizer(config)


def test_empty_input(spark, pair):
    assert (
        decode_documents(encode_documents(table(spark, []), pair[0]), pair[0]).collect()
        == []
    )
