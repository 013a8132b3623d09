"""Check series, baselines and quality metrics for synthetic shops against hand-computed values."""

from datetime import date

import pytest

from mikomi.queries import baselines, preparation, series
from mikomi.schema import SHOP
from mikomi.sources.output import Output
from tests.awkward_data import make_shop_row, write_tables
from tests.brute_force import get_forecast_values
from tests.support import index_by_key, read_csv_files, to_records

# Months 2, 5, 6, 10 and 11 are missing. Month 1 has two rows, month 3 a null amount and month 4 a
# duplicate row. The monthly totals are 10, 20, 0, 40, -10, 0, 60 and, a year after the first, 30.
BOOKINGS = [
    *[(0, 10.0), (1, 5.0), (1, 15.0), (3, None), (4, 20.0), (4, 20.0)],
    *[(7, -10.0), (8, 0.0), (9, 60.0), (12, 30.0)],
]


@pytest.fixture(scope="module")
def one_shop(tmp_path_factory):
    rows = [make_shop_row("a", month, amount) for month, amount in BOOKINGS] + [
        make_shop_row(None, 0, 9.0)
    ]
    return write_tables(tmp_path_factory.mktemp("one-shop"), {"shop_months": rows})


@pytest.fixture
def published(output, monkeypatch):
    """Redirect query output to the test's output store and return that store."""
    monkeypatch.setattr(Output, "scratch", lambda spark, purpose: output)
    return output


def lags(row):
    return [row[f"lag_{lag}"] for lag in range(1, 7)]


def test_lags_skip_missing_months(spark, one_shop):
    rows_by_month = index_by_key(series.shop_lag_features(spark, one_shop), "ds")
    assert [rows_by_month[ds]["y"] for ds in sorted(rows_by_month)] == [
        10,
        20,
        0,
        40,
        -10,
        0,
        60,
        30,
    ]
    assert lags(rows_by_month[date(2019, 8, 1)]) == [40, 0, 20, 10, None, None]
    assert lags(rows_by_month[date(2020, 1, 1)]) == [60, 0, -10, 40, 0, 20]


def test_calendar_lags_are_null_for_missing_months(spark, one_shop):
    rows_by_month = index_by_key(series.shop_calendar_lags(spark, one_shop), "ds")
    assert [
        ds.month for ds in sorted(rows_by_month) if not rows_by_month[ds]["is_present"]
    ] == [3, 6, 7, 11, 12]
    assert lags(rows_by_month[date(2019, 8, 1)]) == [None, None, 40, 0, None, 20]


def test_series_quality(spark, one_shop):
    assert to_records(preparation.shop_series_quality(spark, one_shop)) == [
        {
            SHOP: "a",
            "first_ds": date(2019, 1, 1),
            "last_ds": date(2020, 1, 1),
            "n_months": 8,
            "n_absent": 5,
            "longest_gap": 2,
            "n_rows": 10,
            "n_repeated_rows": 1,
            "n_multi_row_months": 2,
            "n_no_amount_months": 1,
            "n_zero_rows": 1,
            "n_negative_rows": 1,
        }
    ]


def test_recursive_baseline_uses_previous_forecasts_as_lags(spark, one_shop):
    steps = index_by_key(baselines.shop_recursive_baseline(spark, one_shop), "step")
    assert (steps[1]["ds"], steps[12]["ds"]) == (date(2020, 2, 1), date(2021, 1, 1))
    # The initial lags sum to 120. The first forecast (20) replaces 0, and the second (140/6) replaces 40.
    expected = [120 / 6, 140 / 6, (100 + 140 / 6) / 6]
    assert [steps[step]["yhat"] for step in (1, 2, 3)] == pytest.approx(expected)


def test_baseline_accuracy(spark, one_shop):
    scores = index_by_key(baselines.shop_baseline_accuracy(spark, one_shop), "baseline")
    metrics = {name: list(row.values())[2:] for name, row in scores.items()}
    # The last-value baseline has absolute errors of 10, 20, 40, 50, 10, 60 and 30; the actuals average 20.
    mape = 100 * (10 / 20 + 40 / 40 + 50 / 10 + 60 / 60 + 30 / 30) / 5
    expected = [7, 2, 220 / 7, (9200 / 7) ** 0.5, 1 - 9200 / 3800, mape]
    assert metrics["last_value"] == pytest.approx(expected)
    # The lag-mean baseline predicts 10 and 110/6 for actuals of 60 and 30.
    assert metrics["lag_mean"][:3] == pytest.approx([2, 0, (50 + 70 / 6) / 2])
    assert metrics["last_year"] == pytest.approx([1, 0, 20, 20, 0, 100 * 20 / 30])


def test_seasonal_baseline_values_and_published_csv(spark, one_shop, published):
    (row,) = to_records(baselines.shop_seasonal_baseline_table(spark, one_shop))
    assert get_forecast_values(row) == [20, 30, 0, 40, 30, 30, -10, 0, 60, 30, 30, 30]
    assert [row["n_scored"], row["mae"], row["rmse"]] == pytest.approx(
        [7, 30, (8700 / 7) ** 0.5]
    )
    (csv_rows,) = (
        file for file in read_csv_files(published, "baseline_performance") if file[1:]
    )
    assert csv_rows == [list(row), list(map(str, row.values()))]


def test_training_rows_assign_splits_and_folds_and_report_skipped_shops(
    spark, tmp_path, published
):
    rows = [
        *(make_shop_row("long", month, float(month)) for month in range(23)),
        *(make_shop_row("short", month, 1.0) for month in range(15)),
        *(
            make_shop_row("unrated", month, 1.0, rating_score=None)
            for month in range(20)
        ),
    ]
    training_df = series.shop_training_rows(
        spark, write_tables(tmp_path, {"shop_months": rows})
    )
    records = to_records(training_df.orderBy("ds"))
    # The first 13 of the 17 usable months form the training split.
    assert [row["y"] for row in records] == list(range(6, 23))
    assert [row["split"] for row in records] == ["train"] * 13 + ["test"] * 4
    assert [row["fold"] for row in records] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
        *[None] * 4,
    ]
    skipped = [
        ",".join(line)
        for file in read_csv_files(published, "skipped")
        for line in file[1:]
    ]
    assert sorted(skipped) == ["short,15,9,too_short", "unrated,20,0,missing_features"]
