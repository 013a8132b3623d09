"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each word is stored as contiguous arrays of its symbols and the merge rank of each adjacent pair.
A merge step scans for the lowest rank, merges that pair and recomputes the two adjacent ranks. The
step is vectorized across all words with the same symbol count. The rare word that is too long for
repeated scans uses a heap to apply the same merges. Each worker caches the encodings of frequent
*chunks* (whitespace-delimited spans), so they are merged only once.

Normalization and pre-tokenization are delegated to the ``tokenizers`` package, since they depend on
its Unicode tables. Its merging and decoding are not used.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.errors import MikomiError
from mikomi.llm.batches import BroadcastValue, make_batch_udf
from mikomi.llm.documents import text_or_empty

_NO_MERGE, _NO_PART = 2**31 - 1, -1
_SHORT_WORD_PARTS = 96
_REMEMBERED_CHUNKS = 250_000
_REMEMBERED_LENGTH = 32

# Exclusive upper bound on the code points of the byte-level alphabet.
_ALPHABET_END = 512

# Unicode whitespace. Words never cross the start of a whitespace run, so text can be split there.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]+[^{_SPACE}]*|[^{_SPACE}]+")


class Tokenizer:
    """A byte-level BPE tokenizer. Truncation, padding and post-processing are not applied."""

    def __init__(self, description: dict):
        _validate_tokenizer_config(description)
        self._encoder = _ChunkEncoder(description)
        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        self._decodes_bytes = description["decoder"] is not None
        self._known = {
            token: struct.pack("<I", token_id)
            for token, token_id in self._added.items()
        }

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Load a tokenizer from a file on the driver; executors do not need access to the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as little-endian 32-bit token ids. Added tokens map to their own ids."""
        cache = self._known
        chunks = list(map(self._chunks, texts))
        misses = list(
            dict.fromkeys(filterfalse(cache.__contains__, chain.from_iterable(chunks)))
        )
        cache.update(zip(misses, self._encoder.encode(misses)))
        encoded = [
            b"".join(map(cache.__getitem__, text_chunks)) for text_chunks in chunks
        ]
        # Frequent chunks tend to be cached early, so evict the newest entries.
        if len(cache) > _REMEMBERED_CHUNKS:
            while len(cache) > max(_REMEMBERED_CHUNKS // 2, len(self._added)):
                cache.popitem()
        for chunk in misses:
            if len(chunk) > _REMEMBERED_LENGTH:
                cache.pop(chunk, None)
        return encoded

    def decode(self, ids: Sequence[int | None] | bytes | None) -> str:
        """Decode ``ids`` to text, or to space-separated tokens if no decoder is configured.

        Added tokens are preserved. Unknown and null ids are skipped.
        """
        if isinstance(ids, bytes):
            ids = np.frombuffer(ids, "<u4").tolist()
        tokens = filter(None, map(self._tokens.get, ids or ()))
        return (
            (b"" if self._decodes_bytes else b" ").join(tokens).decode(errors="replace")
        )

    def _chunks(self, text: str) -> list[str]:
        chunks = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            chunks += [segment] if index % 2 else _CHUNK.findall(segment)
        return chunks

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        # Byte-level BPE maps visible Latin-1 bytes to themselves and the rest to code points 256+.
        remapped_bytes = [
            b for b in range(256) if b == ord(" ") or not chr(b).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))

        def decode_token(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        to_bytes = decode_token if self._decodes_bytes else str.encode
        vocab = {
            token_id: to_bytes(token) for token, token_id in self._encoder.ids.items()
        }
        return vocab | {
            token_id: token.encode() for token, token_id in self._added.items()
        }


class _ChunkEncoder:
    """Normalizes text chunks, pre-tokenizes them into words and applies BPE merges."""

    def __init__(self, description: dict):
        model = description["model"]
        self.ids = model["vocab"]
        self._inner_ids, self._final_ids = (
            np.array(
                [self.ids.get(chr(c) + suffix, _NO_PART) for c in range(_ALPHABET_END)],
                "<i4",
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ranks = {
            self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._merged = np.array([self.ids[a + b] for a, b in merges], "<i4")
        steps = {name: description[name] for name in ("normalizer", "pre_tokenizer")}
        self._preparation = json.dumps(
            steps | {"model": model | {"vocab": {}, "merges": []}}
        )

    def encode(self, chunks: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each chunk."""
        normalize, pre_tokenize = self._preparers
        words, chunk_offsets = [], [0]
        for pre_tokens in map(pre_tokenize, map(normalize, chunks)):
            words += [word for word, _ in pre_tokens]
            chunk_offsets.append(len(words))
        offsets = np.cumsum([0, *map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        symbols, offsets = _compact_parts(symbols, offsets)
        ids, offsets = _compact_parts(
            self._merge(symbols, offsets[:-1], np.diff(offsets)), offsets
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((4 * offsets[chunk_offsets]).tolist())
        ]

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each word, lowest rank first, then leftmost. Freed slots hold ``_NO_PART``."""
        merged = np.full_like(symbols, _NO_PART)
        is_long = lengths > _SHORT_WORD_PARTS
        for start, length in zip(starts[is_long], lengths[is_long]):
            word = self._merge_long(symbols[start : start + length].tolist())
            merged[start : start + len(word)] = word

        # Each row is a word padded with a sentinel at both ends.
        # ranks[:, i] is the merge rank of the pair (words[:, i], words[:, i + 1]).
        max_length = lengths[~is_long].max(initial=0)
        words = np.empty((0, max_length + 2), "<i4")
        ranks = np.empty((0, max_length + 1), "<i4")
        active_starts = starts[:0]
        for length in range(max_length, 0, -1):
            new_starts = starts[lengths == length]
            new_words = np.full((len(new_starts), length + 2), _NO_PART, "<i4")
            new_words[:, 1:-1] = symbols[new_starts[:, None] + np.arange(length)]
            active_starts = np.append(active_starts, new_starts)
            words = np.vstack([words, new_words])
            ranks = np.vstack(
                [ranks, self._rank_of(new_words[:, :-1], new_words[:, 1:])]
            )
            pos = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(pos)), pos] == _NO_MERGE
            merged[active_starts[is_done, None] + np.arange(length)] = words[
                is_done, 1:-1
            ]
            active_starts = active_starts[~is_done]
            words, ranks = self._delete_boundaries(
                words[~is_done], ranks[~is_done], pos[~is_done]
            )
        return merged

    def _delete_boundaries(
        self, words: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple:
        """Merge the pair at ``pos`` in each row and recompute the two adjacent ranks."""
        n_words, width = ranks.shape
        rows = np.arange(n_words)
        words[rows, pos + 1] = self._merged[ranks[rows, pos]]
        words = words[np.arange(width + 1) != pos[:, None]].reshape(n_words, width)
        ranks = ranks[np.arange(width) != pos[:, None]].reshape(n_words, width - 1)
        for adjacent in (pos - 1, pos):
            ranks[rows, adjacent] = self._rank_of(
                words[rows, adjacent], words[rows, adjacent + 1]
            )
        return words, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_index, ranks = self._rank_table
        pair_keys = left.astype(np.int64) << 32 | right
        return ranks[pair_index.get_indexer(pair_keys.ravel())].reshape(pair_keys.shape)

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge a long word using a heap and a doubly linked list.

        Removed symbols and both ends hold the ``_NO_PART`` sentinel, which never merges.
        """
        symbols = [_NO_PART, *word, _NO_PART]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def heap_entry(pos: int) -> tuple[int, int]:
            return (
                self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], _NO_MERGE),
                pos,
            )

        heap = sorted(map(heap_entry, range(len(word))))
        while (candidate := heapq.heappop(heap))[0] != _NO_MERGE:
            rank, pos = candidate
            if heap_entry(pos) == candidate:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), _NO_PART
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, heap_entry(prev_pos[pos]))
                heapq.heappush(heap, heap_entry(pos))
        return [symbol for symbol in symbols if symbol != _NO_PART]

    @cached_property
    def _rank_table(self) -> tuple[pd.Index, np.ndarray]:
        """The merge pair index and ranks. Unknown pairs map to the last entry, ``_NO_MERGE``."""
        ranks = np.array([*self._ranks.values(), _NO_MERGE], "<i4")
        return pd.Index(list(self._ranks), dtype=np.int64), ranks

    @cached_property
    def _preparers(self) -> tuple[Callable, Callable]:
        preprocessor = tokenizers.Tokenizer.from_str(self._preparation)
        normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        return normalize, preprocessor.pre_tokenizer.pre_tokenize_str


def _compact_parts(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``symbols`` without ``_NO_PART`` sentinels, and the adjusted word ``offsets``."""
    is_symbol = symbols != _NO_PART
    return symbols[is_symbol], np.append(0, np.cumsum(is_symbol))[offsets]


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize ``docs``, adding or replacing the columns ``ids`` and ``n_tokens``.

    The ids are an array of integers or, if ``packed``, little-endian 32-bit integers in one binary
    value. Null text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. ``decode`` also
    adds the column from :func:`decode_documents`, without a second round trip to Python.
    """
    broadcast = BroadcastValue(docs.sparkSession, tokenizer)
    fields = {"ids": "binary" if packed else "array<int>", "n_tokens": "long"}
    if decode:
        fields["decoded"] = "string"

    def encode_batch(texts: list[str]) -> Iterator[dict]:
        for ids in broadcast.value.encode(texts):
            yield {
                "ids": ids if packed else np.frombuffer(ids, "<i4"),
                "n_tokens": len(ids) // 4,
                "decoded": broadcast.value.decode(ids) if decode else None,
            }

    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    # Mark the UDF nondeterministic so it is not inlined into every expression that uses the ids.
    result = make_batch_udf(encode_batch, return_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty())
    )
    return docs.withColumn("ids", result).withColumns(
        {name: F.col("ids")[name] for name in fields}
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded`` by applying :meth:`Tokenizer.decode` to packed or unpacked ``ids``."""
    broadcast = BroadcastValue(encoded.sparkSession, tokenizer)
    decode_udf = make_batch_udf(
        lambda batch: map(broadcast.value.decode, batch), "string"
    )
    return encoded.withColumn("decoded", decode_udf("ids"))


def _validate_tokenizer_config(description: dict) -> None:
    """Reject configs with unsupported features, which would produce incorrect token ids."""
    model = description["model"]
    decoder = description["decoder"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    normalizer = description["normalizer"] or {}
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    steps = {
        step.get("type")
        for step in pre_tokenizers + normalizer.get("normalizers", [normalizer])
    }
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizer else []),
    )
    checks = {
        "a model other than byte-level BPE": model["type"] != "BPE"
        or "ByteLevel" not in steps,
        "steps that treat the ends of a text specially": steps
        & {"Prepend", "Strip", "Metaspace"}
        or any(step.get("add_prefix_space") for step in pre_tokenizers),
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        **{option: model.get(option) for option in model_options},
        **{
            o: any(token[o] for token in description["added_tokens"])
            for o in token_options
        },
    }
    if unsupported := [feature for feature, present in checks.items() if present]:
        raise MikomiError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
