"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory described in
:mod:`mikomi.llm.queries`. All stages but the last return unmodified rows of ``docs`` and preserve
its schema. Null text is treated as empty, ids may be null or duplicated, and empty input produces
empty output.

Usage: ``spark-submit corpus_pipeline.py --data <folder> --output <new folder>``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mikomi.errors import MikomiError
from mikomi.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from mikomi.session import build_session, new_scratch_path, write_and_read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping one row with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster (four-word shingles, Hamming distance at most 4)."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mixture. Each document may appear zero or more times."""
    return mixing.mix_sources(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, source, token ids, token count and SHA-256 of the decoded text."""
    encoded = bpe.encode_documents(docs, queries.load_standard_tokenizer(), decode=True)
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "source", "ids", "n_tokens", digest)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back for the next stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode documents."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for one table per stage"
    )
    arguments = parser.parse_args(argv)
    try:
        # Fail fast on a missing vocabulary, which is otherwise not loaded until the last stage.
        queries.load_standard_tokenizer()
        spark = build_session("mikomi-corpus")
        run_pipeline(spark, arguments.data, arguments.output)
    except MikomiError as error:
        parser.error(str(error))
    for name, _ in STAGES:
        row_count = spark.read.parquet(f"{arguments.output}/{name}").count()
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
