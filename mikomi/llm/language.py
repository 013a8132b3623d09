"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-gram counts over all training texts are pre-aggregated within each task, then summed across the
cluster. The model is a matrix of log-probabilities with one row per language and one column per
hash bucket. Each batch of texts is scored from a sparse representation: the bucket index of every
n-gram, plus the offsets of each text's n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.errors import MikomiError
from mikomi.llm.batches import BroadcastValue, make_batch_udf, map_batches, iter_tuples
from mikomi.llm.documents import text_or_empty

_NO_PREDICTION = ("und", 0.0)

# Digits, ASCII punctuation and whitespace carry no language signal, so treat them as separators.
_SEPARATORS_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_CHARACTERS_PER_STEP = 2**16


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of n-grams of 1 to ``max_length`` characters into ``2 ** bits`` buckets."""

    max_length: int = 4
    bits: int = 17

    def sparse_rows(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Yield hashed n-grams in batches of bounded size, splitting long texts into chunks.

        Each batch contains the text index of each chunk, the column offset of each chunk, and a
        bucket matrix with one row per n-gram length and one column per n-gram end position.
        """
        overlap = self.max_length - 1
        text_indices, chunks, batch_chars = [], [], 0
        for text_index, text in enumerate(texts):
            words = text.lower().encode().translate(_SEPARATORS_AS_SPACE).split()
            padded_text = " " * overlap + b" ".join([*words, b""]).decode()
            for start in range(0, len(padded_text) - overlap, _CHARACTERS_PER_STEP):
                text_indices.append(text_index)
                chunks.append(
                    padded_text[start : start + overlap + _CHARACTERS_PER_STEP]
                )
                batch_chars += len(chunks[-1])
                if batch_chars >= _CHARACTERS_PER_STEP:
                    yield text_indices, *self._buckets(chunks)
                    text_indices, chunks, batch_chars = [], [], 0
        if chunks:
            yield text_indices, *self._buckets(chunks)

    def _buckets(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        overlap = self.max_length - 1
        offsets = np.cumsum([0, *(len(chunk) - overlap for chunk in chunks)])
        buckets = np.empty((self.max_length, offsets[-1]), np.intp)
        hashes = np.zeros(offsets[-1], np.uint32)
        for lag in range(self.max_length):
            shifted = "".join(
                chunk[overlap - lag : len(chunk) - lag] for chunk in chunks
            )
            code_points = np.frombuffer(shifted.encode("utf-32-le"), "<u4")
            hashes = (hashes ^ (hashes >> 15) ^ code_points) * 0x9E3779B1
            buckets[lag] = hashes >> (32 - self.bits)
        return offsets[:-1], buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages, their log-priors and per-bucket log-probabilities."""

    hashing: NgramHashing
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return [_NO_PREDICTION] * len(texts)
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for text_indices, offsets, buckets in self.hashing.sparse_rows(texts):
            for totals, weights in zip(log_likelihoods, self.log_probabilities):
                char_scores = weights.take(buckets).sum(axis=0)
                np.add.at(
                    totals,
                    text_indices,
                    np.add.reduceat(char_scores, offsets, dtype=float),
                )
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        logits = log_likelihoods.T / self.hashing.max_length + self.log_priors
        posteriors = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (
                (self.languages[best], posterior)
                if any(map(str.isalpha, text))
                else _NO_PREDICTION
            )
            for text, best, posterior in zip(
                texts, logits.argmax(axis=1), posteriors.tolist()
            )
        ]


def fit_language_model(
    docs: DataFrame,
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.01,
    max_model_bytes: int = 256 * 2**20,
) -> LanguageModel:
    """Train a model on the full text of every row in ``docs`` with a non-null ``lang``.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    buckets, so that unseen n-grams favour no language. Because the model is broadcast, this raises
    ``MikomiError`` if it would exceed ``max_model_bytes`` (512 languages by default).
    """
    labelled_docs = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), _valid_utf8_text()
    )
    num_buckets = 2**hashing.bits
    max_languages = max_model_bytes // (4 * num_buckets)
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise MikomiError(
            f"Over {max_languages} languages: use fewer bits or raise max_model_bytes."
        )

    count_ngrams = partial(_count_ngrams, hashing=hashing)
    partial_counts = map_batches(
        labelled_docs, count_ngrams, "lang string, bucket long, n long"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = list(doc_counts)
    language_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix = np.zeros((len(languages), num_buckets), np.float32)
    count_matrix[language_indices, ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "n"
    ].to_numpy()
    frequencies = count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    priors = np.array(list(doc_counts.values()), float)
    log_probabilities = np.log((1 - smoothing) * frequencies + smoothing / num_buckets)
    return LanguageModel(
        hashing, languages, np.log(priors / priors.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (the posterior probability) for each input row.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the first language in sort order.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    predict_udf = make_batch_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    predictions = docs.select(
        "doc_id", predict_udf(_valid_utf8_text()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hashing: NgramHashing
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and hash bucket."""
    counts = defaultdict(lambda: np.zeros(2**hashing.bits, np.int64))
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in iter_tuples([batch]):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for _, _, buckets in hashing.sparse_rows(texts):
                counts[language] += np.bincount(
                    buckets.ravel(), minlength=2**hashing.bits
                )
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": totals[nonzero],
            }
        )
