"""Test helpers for comparing Spark results with independently computed reference results."""

import csv
import io
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext

TABLES = (
    "shop_months",
    "category_months",
    "shop_files",
    "category_files",
    "shop_reports",
)


def sql(data_dir, statement, tables=TABLES):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_records(table):
    """Convert a Spark or pandas DataFrame or an Arrow table to dicts. Return lists unchanged."""
    if isinstance(table, list):
        return table
    if hasattr(table, "to_dict"):
        return table.to_dict("records")
    return (table.toArrow() if hasattr(table, "toArrow") else table).to_pylist()


def to_sorted_pandas(df, *sort_cols):
    """Convert a Spark DataFrame to pandas, sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def index_by_key(df, key):
    """Return a dict of DataFrame rows indexed by the ``key`` column, which must be unique."""
    rows = to_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_pandas_groups(df, key, *sort_cols):
    """Split a Spark DataFrame into one pandas DataFrame per key, each sorted by ``sort_cols``."""
    return dict(list(to_sorted_pandas(df, key, *sort_cols).groupby(key)))


def read_csv_files(output_store, table_name):
    """Return the rows of each CSV file in a published table, including headers."""
    part_files = Path(output_store.current(table_name)).rglob("part-*")
    paths = sorted(path for path in part_files if path.suffix != ".parquet")
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in paths
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if actual_row[name] != value:
                assert isinstance(value, (float, list)), (
                    name,
                    actual_row,
                    expected_row,
                )
                assert actual_row[name] == pytest.approx(value, tolerance, tolerance), (
                    name,
                    actual_row,
                    expected_row,
                )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def rows_scanned(spark, folder):
    """Yield a list, filled on exit with the row count of each scan of ``folder`` in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield row_counts
    for execution_id in get_execution_ids() - previous_ids:
        metrics = status_store.executionMetrics(execution_id).mkString(";")
        metric_values = dict(re.findall(r"(\d+) -> ([\d,]+)", metrics))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and folder in node.desc():
                rows_metric = {m.name(): m for m in as_java(node.metrics())}[
                    "number of output rows"
                ]
                row_counts.append(
                    int(
                        metric_values.get(
                            str(rows_metric.accumulatorId()), "0"
                        ).replace(",", "")
                    )
                )


@contextmanager
def losing_executors(spark, pause=0.2):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks.

    Running stages hit fetch failures, forcing Spark to recompute their input. The interval
    starts at ``pause`` seconds and backs off exponentially so that every job can finish.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss(pause):
        while not stop_event.wait(pause):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            pause *= 1.05

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss, pause)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def count_started_tasks(spark):
    """Return the number of tasks the session has started."""
    probe_rdd = spark.sparkContext.parallelize([0], 1)
    return probe_rdd.map(lambda _: TaskContext.get().taskAttemptId()).first()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        float(f"{value:.8g}") for value in row.values() if isinstance(value, float)
    ]
