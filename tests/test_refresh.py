import pytest

from mikomi.operators.series import monthly_totals, with_lags
from mikomi.plans import refresh
from mikomi.schema import SHOP
from mikomi.sources import tables
from mikomi.sources.output import Output
from tests.support import assert_same_rows, index_by_key, to_records, sql


@pytest.fixture
def reports(spark, awkward_dir):
    return tables.shop_reports(spark, awkward_dir)


@pytest.fixture
def stored(spark, awkward_dir, output):
    refresh.init_series_table(
        monthly_totals(tables.shop_months(spark, awkward_dir), SHOP), output
    )
    return output


def get_actions(result):
    return {row["action"] for row in to_records(result)}


def test_merge_reports_is_idempotent(reports, stored):
    first = refresh.merge_reports(reports, stored)
    second = refresh.merge_reports(reports, stored)
    assert get_actions(first) == {"kept", "inserted", "updated", "confirmed"}
    assert get_actions(second) == {"kept", "confirmed"}
    assert_same_rows(second.drop("action"), first.drop("action"))
    assert index_by_key(stored.read("reports_set_aside"), "report_id").keys() == {
        6,
        15,
        16,
    }


def test_late_arriving_report_does_not_overwrite_newer_report(reports, stored):
    refresh.merge_reports(reports.filter("report_id = 3"), stored)
    merged = refresh.merge_reports(reports.filter("report_id = 7"), stored).dropna()
    assert [(row.report_id, row.y, row.action) for row in merged.collect()] == [
        (3, 160000, "kept")
    ]


def test_refreshed_tables_match_a_full_rebuild(spark, reports, stored, tmp_path):
    for batch_filter in ("report_id > 4", "report_id <= 4", "report_id = 7"):
        refresh.refresh_all(reports.filter(batch_filter), stored)
    merged = refresh.series_table(stored).read().select(SHOP, "ds", "y")
    rebuilt = Output(spark, str(tmp_path / "rebuilt"))
    refresh.init_series_table(merged, rebuilt)
    refresh.init_forecast_table(rebuilt)
    assert_same_rows(
        refresh.lag_table(stored).read(), with_lags(merged, SHOP), tolerance=1e-7
    )
    assert_same_rows(
        refresh.forecast_table(stored).read(), refresh.forecast_table(rebuilt).read()
    )


def test_repeated_refresh_does_not_refit_models(reports, stored):
    refresh.init_forecast_table(stored)
    first = refresh.refresh_forecasts(reports, stored)
    second = refresh.refresh_forecasts(reports, stored)
    assert get_actions(first) == {"kept", "added", "refitted"} and get_actions(
        second
    ) == {"kept"}
    assert_same_rows(second.select(SHOP, "forecasts"), first.select(SHOP, "forecasts"))
