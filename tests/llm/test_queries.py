import re

import pytest

from mikomi.llm import queries, queries_sql
from tests.support import assert_same_rows, losing_executors, get_physical_plan, sql


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "repeated_passages", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = sql(
        sample_dir, getattr(queries_sql, name.upper()), ["documents", "embeddings"]
    )
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.mark.parametrize("name", ["source_mix", "license_scan", "exact_duplicates"])
def test_query_plan_has_no_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(getattr(queries, name)(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.repeated_bytes,
        queries.repeated_passages,
        queries.document_languages,
        queries.nearest_embeddings,
    ],
)
def test_standalone_operators_recover_from_executor_loss(spark, tiny_dir, query):
    with losing_executors(spark):
        actual = query(spark, tiny_dir).toArrow()
    assert_same_rows(actual, query(spark, tiny_dir))
