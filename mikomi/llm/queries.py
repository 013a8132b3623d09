"""The corpus operators with their standard settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mikomi.errors import MikomiError
from mikomi.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    mixing,
    pivot_search,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from mikomi.llm.documents import id_hash_bucket
from mikomi.llm.spans import covered
from mikomi.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by temperature sampling and return each sample with its training position."""
    samples = mixing.mix_sources(read_documents(spark, data_dir)).draws
    return samples.select(
        "document.doc_id", "document.source", "n_tokens", "epoch", "position"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and best match score."""
    docs = read_documents(spark, data_dir)
    base_matches = F.filter("matches", lambda match: match.is_base)

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")

    return licenses.scan_licenses(docs, licenses.build_index(docs)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start).cast("bigint").alias("first_word"),
        F.array_max(base_matches.start).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal statistics per document."""
    return suffix_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        covered("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag whether each one is kept."""
    return exact_dedup.mark_duplicates(read_documents(spark, data_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Edges connect fingerprints with a Hamming distance of at most four.
    """
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents and return statistics per document."""
    return substring_dedup.remove_duplicate_windows(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        covered("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    scores = quality.score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scores.select("doc_id", _is_held_out(5, 0), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(id_hash_bucket(3) != 1))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", _is_held_out(3, 1), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten embeddings by inner product for each id divisible by 100."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return pivot_search.search(pivot_search.build_index(embeddings), queries, k=10)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode_documents(
        docs, load_standard_tokenizer(), packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out fifth."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        id_hash_bucket(5) != 0
    )
    return quality.fit_quality_model(read_documents(spark, data_dir), labels)


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the standard tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MikomiError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return bpe.Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def _is_held_out(modulus: int, remainder: int) -> Column:
    return id_hash_bucket(modulus).eqNullSafe(remainder).alias("held_out")
