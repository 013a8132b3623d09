"""A quality classifier that compares a text's compressed size under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. Logistic regression maps the difference in
compressed size, normalised by text length, to a probability. Additional features account for short
and repetitive texts, where neither dictionary can save much. The regression is fitted on
out-of-fold features, computed with dictionaries that were not trained on the text.

Texts are compressed in small independent blocks. Otherwise back-references in a long text would
soon point to the text itself rather than the dictionary, and only its beginning would be scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mikomi.llm.batches import make_batch_udf
from mikomi.llm.documents import text_bytes
from mikomi.operators.ranking import top_n_per_group
from mikomi.session import materialize_as_parquet

DEFAULT_THRESHOLD = 0.3

_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3
_FOLDS = 4

# Below this size there is too little data to train on, so the raw text is used as the dictionary.
_MIN_TRAINING_BYTES = 16 * _BLOCK_BYTES
# The ratio recommended by zstandard; more training data does not improve the dictionary.
_TRAINING_PER_DICTIONARY_BYTE = 100

# Smoothing term: a text of this length carries as much weight as the class prior.
_PRIOR_BYTES = 128


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries and the logistic regression weights for :meth:`features`."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def score(self, data: Column) -> Column:
        """Return the probability that UTF-8 ``data`` is good. Empty texts score like short ones."""
        return make_batch_udf(self._probabilities, "double")(data)

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return per text: intercept, normalised size delta, inverse length, compression ratio."""
        good_sizes = _compressed_sizes(texts, self.good)
        bad_sizes = _compressed_sizes(texts, self.bad)
        smoothed_lengths = np.array([len(text) + _PRIOR_BYTES for text in texts], float)
        numerators = [
            smoothed_lengths,
            bad_sizes - good_sizes,
            np.full(len(texts), _PRIOR_BYTES),
            good_sizes + _PRIOR_BYTES / 2,
        ]
        return np.column_stack(numerators) / smoothed_lengths[:, None]

    def _probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _logistic((self.features(texts) * self.weights).sum(axis=1))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 48 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> QualityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, quality).

    Whole texts are sampled by id hash, up to ``sample_rows`` texts and ``sample_bytes`` in total.
    Null labels and ids with conflicting labels are ignored. If one class has no examples, scores
    are biased towards the other; with no examples at all, every text scores 0.5.
    """
    sample = _sample_training_texts(docs, labels, sample_rows, sample_bytes)
    features = np.empty((len(sample), 4))
    for fold in range(_FOLDS):
        train_rows = [row for i, row in enumerate(sample) if i % _FOLDS != fold]
        held_out = [row.data for row in sample[fold::_FOLDS]]
        features[fold::_FOLDS] = _train_dictionaries(
            train_rows, dictionary_bytes
        ).features(held_out)
    weights = _calibrate(features, np.array([row.quality == 1 for row in sample], bool))
    return replace(_train_dictionaries(sample, dictionary_bytes), weights=weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return doc_id, score and ``predicted`` (1 if score >= ``threshold``, else 0) for each row."""
    scored = docs.select("doc_id", model.score(text_bytes()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(model.score(text_bytes()) >= threshold)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect a sample of labelled training texts in deterministic order.

    The byte limit is applied using text sizes only, so no task holds all the candidate texts. The
    selected texts are fetched one partition at a time.
    """
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .filter("quality = best")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        consistent_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    texts = docs.select("doc_id", text_bytes().alias("data")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.filter(F.octet_length("data") <= max_bytes).withColumn(
        "digest", F.xxhash64("data")
    )
    # Deduplicate by id to bound the row count, then by text to prevent leakage across folds.
    deduplicated = (
        top_n_per_group(texts, ["doc_id"], ["digest"], 1)
        .groupBy("digest", "quality")
        .agg(F.first("data").alias("data"))
    )
    candidates = materialize_as_parquet(
        deduplicated.withColumn("bytes", F.octet_length("data")), "quality-sample"
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("digest", "quality"))
    within_limit = candidates.select(
        "quality", "digest", (cumulative_bytes <= max_bytes).alias("fits")
    ).filter("fits")
    sample = candidates.join(
        F.broadcast(within_limit), ["quality", "digest"], "left_semi"
    )
    return sorted(sample.select("quality", "digest", "data").toLocalIterator())


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionaries(examples: Sequence[Row], dictionary_bytes: int) -> QualityModel:
    """Train an uncalibrated model, excluding lines that occur in both classes.

    Such boilerplate would end up in one of the dictionaries by chance, and then dominate the score
    of every short text that contains it.
    """
    good_texts, bad_texts = (
        [row.data for row in examples if row.quality == label] for label in (1, 0)
    )
    split_lines = partial(bytes.splitlines, keepends=True)
    bad_lines = set(chain.from_iterable(map(split_lines, bad_texts)))
    shared_lines = bad_lines.intersection(
        chain.from_iterable(map(split_lines, good_texts))
    )
    max_blocks = _TRAINING_PER_DICTIONARY_BYTE * dictionary_bytes // _BLOCK_BYTES

    def train(texts: list[bytes]) -> bytes:
        filtered_texts = (
            b"".join(line for line in split_lines(text) if line not in shared_lines)
            for text in texts
        )
        blocks = list(
            islice(chain.from_iterable(map(_split_blocks, filtered_texts)), max_blocks)
        )
        total_bytes = sum(map(len, blocks))
        if total_bytes < _MIN_TRAINING_BYTES:
            return b"".join(blocks)
        target_bytes = min(dictionary_bytes, total_bytes // 2)
        return zstandard.train_dictionary(
            target_bytes, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()

    return QualityModel(train(good_texts), train(bad_texts))


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_blocks(text)))) for text in texts], float
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling weights. Label smoothing keeps them finite even for separable classes."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    target = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    ridge = np.array([1e-4, 1e-4, 3e-3, 3e-3])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + ridge @ weights**2 / 2

    weights, step = np.zeros_like(ridge), np.ones_like(ridge)
    while np.abs(step).max() > 1e-8:
        probs = _logistic(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(ridge)
        step = np.linalg.solve(hessian, features.T @ (target - probs) - ridge * weights)
        while loss(weights + step) >= loss(weights) and np.abs(step).max() > 1e-8:
            step /= 2
        weights += step
    return tuple(weights.tolist())
