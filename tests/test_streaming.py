"""Test that each streaming job recovers from a mid-batch failure and processes new input."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mikomi.operators.series import monthly_totals
from mikomi.queries import updates_sql
from mikomi.schema import AMOUNT, SHOP, SHOP_REPORT_SCHEMA, SHOP_SCHEMA
from mikomi.sources import tables
from mikomi.sources.output import KeyedTable
from mikomi.streaming import reports, rows
from mikomi.streaming.runner import (
    FILES_PER_BATCH,
    backfill_batch_size,
    replay_as_stream,
    read_parquet_stream,
)
from tests import awkward_data, brute_force
from tests.support import assert_same_rows, configured, rows_scanned, sql

JOBS = [
    (
        rows.keep_monthly_totals,
        "shop_months",
        updates_sql.STREAM_CATEGORY_MONTHLY_TOTALS,
    ),
    (
        rows.keep_category_profile,
        "category_months",
        updates_sql.STREAM_CATEGORY_PROFILE,
    ),
    (
        reports.keep_latest_reports,
        "shop_reports",
        updates_sql.STREAM_LATEST_SHOP_REPORTS,
    ),
    (reports.keep_report_arrivals, "shop_reports", updates_sql.STREAM_REPORT_ARRIVALS),
    (
        reports.keep_next_month_forecast,
        "shop_reports",
        updates_sql.STREAM_NEXT_MONTH_FORECAST,
    ),
    (
        reports.keep_forecast_accuracy,
        "shop_reports",
        updates_sql.STREAM_FORECAST_ACCURACY,
    ),
]
JOBS_REQUIRING_HISTORY = (
    reports.keep_next_month_forecast,
    reports.keep_forecast_accuracy,
)


@pytest.mark.parametrize(
    ("job", "table", "statement"), JOBS, ids=[j[0].__name__ for j in JOBS]
)
def test_restarted_stream_matches_batch_query(
    spark, awkward_dir, output, tmp_path, job, table, statement
):
    source_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
    input_dir = tmp_path / "inbox"
    history_df = monthly_totals(tables.shop_months(spark, awkward_dir), SHOP)
    input_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            source_table.take(np.arange(part, len(source_table), 4)),
            input_dir / f"{part}.parquet",
        )

    def run_job():
        stream_df = read_parquet_stream(
            spark, str(input_dir), awkward_data.SCHEMAS[table], files_per_batch=1
        )
        return (
            job(stream_df, history_df, output)
            if job in JOBS_REQUIRING_HISTORY
            else job(stream_df, output)
        )

    def upsert_and_fail(keyed_table, changes, upsert=KeyedTable.upsert):
        upsert(keyed_table, changes)
        raise OSError("stopped before the batch was committed")

    write_input_file(0)
    run_job()
    write_input_file(1)
    write_input_file(2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        run_job()
    write_input_file(3)
    assert_same_rows(run_job(), sql(awkward_dir, statement))


def expected_intake(csv_texts):
    loaded_pdf = pd.DataFrame(brute_force.expected_shop_rows(csv_texts))
    ds = pd.to_datetime(
        {"year": loaded_pdf.sales_year, "month": loaded_pdf.sales_month, "day": 1}
    )
    return (
        loaded_pdf.groupby(ds.dt.date.rename("ds"))
        .agg(
            n_rows=("file_id", "size"),
            n_files=("file_id", "nunique"),
            n_shops=(SHOP, "nunique"),
            total=(AMOUNT, "sum"),
        )
        .reset_index()
    )


def test_replay_produces_multiple_micro_batches(spark, tiny_dir, output):
    stream_df = replay_as_stream(
        spark, f"{tiny_dir}/shop_months.parquet", SHOP_SCHEMA, min_batches=4
    )
    rows.keep_monthly_totals(stream_df, output)
    assert len(list(output.versions("monthly_totals"))) == 4


def test_directory_is_replayed_in_place_with_bounded_batch_size(
    spark, tiny_dir, output, tmp_path
):
    partitioned_dir = str(tmp_path / "by-year")
    tables.shop_months(spark, tiny_dir).write.partitionBy("sales_year").parquet(
        partitioned_dir
    )
    stream_df = replay_as_stream(spark, partitioned_dir, SHOP_SCHEMA)
    assert partitioned_dir in stream_df._jdf.queryExecution().analyzed().toString()
    totals_df = rows.keep_monthly_totals(stream_df, output)
    assert_same_rows(
        totals_df, sql(tiny_dir, updates_sql.STREAM_CATEGORY_MONTHLY_TOTALS)
    )
    assert backfill_batch_size(10**9) == FILES_PER_BATCH


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (reports.keep_next_month_forecast, "next_month_forecast"),
        (reports.keep_forecast_accuracy, "standing_forecasts"),
    ],
)
def test_small_batch_avoids_full_table_scan(spark, output, tmp_path, job, stored):
    history_df = spark.range(48 * 2_000).selectExpr(
        f"string(id DIV 48) AS {SHOP}",
        "add_months('2019-01-01', id % 48) AS ds",
        "1D AS y",
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    report = awkward_data.to_arrow_table(
        [awkward_data.make_report(1, 1, "7", 48, 2.0)], SHOP_REPORT_SCHEMA
    )
    pq.write_table(report, input_dir / "report.parquet")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), rows_scanned(
        spark, f"/{stored}/"
    ) as scan_row_counts:
        job(
            read_parquet_stream(spark, str(input_dir), SHOP_REPORT_SCHEMA),
            history_df,
            output,
        )
    first_version_df = spark.read.parquet(list(output.versions(stored))[-1])
    assert 0 < sum(scan_row_counts) < first_version_df.count() / 4
