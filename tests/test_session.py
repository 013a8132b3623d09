from functools import partial
from threading import Barrier

from mikomi.session import (
    create_local_dataframe,
    run_concurrently,
    materialize_as_parquet,
)
from tests.support import get_physical_plan


def test_concurrent_actions_have_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(6, timeout=30)

    def inner(name):
        inherited = context.getLocalProperty("owner")
        context.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, context.getLocalProperty("owner")

    def outer(name):
        context.setLocalProperty("owner", name)
        inner_results = run_concurrently(
            spark, [partial(inner, name + suffix) for suffix in "12"]
        )
        return inner_results, context.getLocalProperty("owner")

    actual = run_concurrently(spark, [partial(outer, name) for name in "abc"])
    assert actual == [
        ([(name, name + "1"), (name, name + "2")], name) for name in "abc"
    ]
    assert context.getLocalProperty("owner") is None


def test_materialized_dataframes_are_read_from_parquet_even_when_empty(spark):
    for rows in ([], [(1, "a"), (None, None)]):
        materialized_df = materialize_as_parquet(
            create_local_dataframe(spark, rows, "number int, word string").coalesce(1),
            "test",
        )
        assert list(map(tuple, materialized_df.collect())) == rows
        assert "FileScan parquet" in get_physical_plan(materialized_df)
