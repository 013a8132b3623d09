from itertools import pairwise

import pytest

import corpus_pipeline
from mikomi.llm import queries
from tests.llm.corpus import row_multiset, make_edge_case_rows, table
from tests.support import assert_same_rows, losing_executors

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    encoded_df = corpus_pipeline.run_pipeline(spark, sample_dir, str(tmp_path))
    docs = queries.read_documents(spark, sample_dir)
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for input_df, output_df in pairwise([docs, *stage_dfs]):
        assert output_df.dtypes == docs.dtypes
        assert set(row_multiset(output_df)) < set(row_multiset(input_df))
        assert output_df.count() > 0.7 * input_df.count()
    filtered_df, deduplicated_df, _, mixed_df = stage_dfs
    accepted_df = queries.quality_scores(spark, sample_dir).filter("predicted = 1")
    assert row_multiset(filtered_df, "doc_id") == row_multiset(accepted_df, "doc_id")
    assert max(row_multiset(deduplicated_df, "text").values()) == 1
    assert row_multiset(encoded_df, "doc_id", "source") == row_multiset(
        mixed_df, "doc_id", "source"
    )
    digest_cols = ("doc_id", "n_tokens", "decoded_sha256")
    all_digests_df = queries.token_digests(spark, sample_dir)
    assert set(row_multiset(encoded_df, *digest_cols)) < set(
        row_multiset(all_digests_df, *digest_cols)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir, name, stage):
    docs = table(
        spark,
        [(*row, [None, "a"][i % 2]) for i, row in enumerate(make_edge_case_rows())],
        SCHEMA,
    )
    result = stage(spark, docs, tiny_dir)
    if name == "bpe_encoding":
        assert row_multiset(result, "doc_id", "source") == row_multiset(
            docs, "doc_id", "source"
        )
    else:
        assert set() < set(row_multiset(result)) <= set(row_multiset(docs))
    empty_result = stage(spark, table(spark, [], SCHEMA), tiny_dir)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_cli_job_recovers_from_executor_loss(spark, tiny_dir, tmp_path, capsys):
    with losing_executors(spark):
        corpus_pipeline.main(["--data", tiny_dir, "--output", str(tmp_path)])
    expected = corpus_pipeline.run_pipeline(spark, tiny_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bpe_encoding"), expected)
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == f"bpe_encoding: {expected.count()} rows"
    )


def test_job_fails_fast_without_tokenizer_dir(tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", tiny_dir, "--output", str(tmp_path)])
    assert "TOKENIZER_DIR" in capsys.readouterr().err and not list(tmp_path.iterdir())
