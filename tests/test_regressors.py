"""Tests for per-shop models with regressors, mostly on synthetic data with a known signal."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from mikomi.functions.months import month_start_ahead
from mikomi.models import trend_fit, trend_season
from mikomi.models.trend_fit import Equations, fit_trend
from mikomi.operators.features import (
    NUMERIC_REGRESSORS,
    prepare_features,
    prepare_regressors,
)
from mikomi.plans import trend_jobs
from mikomi.queries import trends
from mikomi.schema import AMOUNT, SHOP
from mikomi.sources import tables
from tests.awkward_data import seasonal_amount, make_shop_row, shop_rows, write_tables
from tests.brute_force import is_mean_close, is_majority, table
from tests.support import index_by_key, configured, to_pandas_groups, to_sorted_pandas
from tests.trend_model import to_epoch_days


def write_and_load_shop_months(spark, directory, rows):
    return tables.shop_months(spark, write_tables(directory, {"shop_months": rows}))


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize("trend_first", [False, True])
def test_fit_from_sufficient_statistics_matches_row_level_fit(
    spark, tmp_path, trend_first
):
    rows_with_nulls = [
        row if i % 9 else row | {AMOUNT: None} for i, row in enumerate(shop_rows())
    ]
    prepared = prepare_features(
        write_and_load_shop_months(spark, tmp_path, rows_with_nulls)
    )
    settings = trend_season.SMOOTH_SETTINGS._replace(trend_first=trend_first)
    models = index_by_key(trend_jobs.fit_shop_models(prepared, settings), SHOP)
    for shop in ("chain", "gaps", "fades"):
        pdf, model = to_pandas_groups(prepared, SHOP, "ds")[shop], models[shop]
        indicators = [
            pd.get_dummies(pdf[f"{prefix}_indicator"]) for prefix in ("city", "cuisine")
        ]
        x = pd.concat([pdf[list(NUMERIC_REGRESSORS)], *indicators], axis=1).astype(
            float
        )
        regressors = pd.DataFrame(model["regressors"]).set_index("regressor")
        assert dict(regressors["mean"]) == pytest.approx(dict(x.mean()))

        observed = pdf.dropna(subset=AMOUNT)
        x = (x - x.mean()).fillna(0).loc[observed.index]
        x = x.loc[:, x.std() > 1e-9]
        y = observed[AMOUNT].to_numpy()
        days = observed.ds.to_numpy("datetime64[D]")
        equations = Equations(
            days, y**0, y, (x / x.std()).to_numpy(), len(y), 0, np.abs(y).max()
        )
        expected = fit_trend(equations, settings)
        non_constant = regressors[regressors["std"] > 0]
        assert dict(non_constant["std"]) == pytest.approx(dict(x.std()))
        assert list(non_constant.effect_per_std) == pytest.approx(
            expected["effects"], abs=1e-5
        )
        for name in ("m", "k", "betas", "sigma", "fit_rmse", "objective"):
            assert model[name] == pytest.approx(expected[name], abs=1e-5)


def test_step_change_in_seats_is_attributed_to_seats_regressor(spark, tmp_path):
    noise = np.random.default_rng(0).normal(1, 0.03, 60)
    seats = np.repeat([20.0, 40.0], 30)
    amounts = [
        seasonal_amount(m) * (1 + 0.02 * (seats[m] - 30)) * noise[m] for m in range(60)
    ]
    write_and_load_shop_months(
        spark,
        tmp_path,
        [make_shop_row("a", m, amounts[m], num_seats=seats[m]) for m in range(60)],
    )
    effects = index_by_key(
        trends.shop_regressor_effects(spark, str(tmp_path)), "regressor"
    )
    assert effects["num_seats"]["effect_per_unit"] == pytest.approx(0.02, rel=0.2)


@pytest.mark.parametrize("length", [12, 24, 60])
def test_prediction_intervals_reflect_noise_and_cover_80_percent_of_holdout(
    spark, tmp_path, length
):
    signal = np.array([seasonal_amount(month) for month in range(length + 12)])
    amounts = signal + np.random.default_rng(length).normal(0, 2e4, (100, length + 12))
    rows = [
        make_shop_row(f"{i:03d}", m, amounts[i, m])
        for i in range(100)
        for m in range(length)
    ]
    prepared = prepare_regressors(
        write_and_load_shop_months(spark, tmp_path, rows), ["avg_monthly_population"]
    )
    forecast_df = trend_season.forecast(
        trend_jobs.fit_shop_models(prepared), 12, month_start_ahead
    )
    predictions = to_sorted_pandas(
        forecast_df.select(SHOP, "step", *trend_season.PREDICTION_COLUMNS), SHOP, "step"
    )
    covered = pd.Series(amounts[:, length:].ravel()).between(
        predictions.yhat_lower, predictions.yhat_upper
    )
    assert 0.7 < covered.mean() < 0.9
    first_margin = (predictions.yhat_upper - predictions.yhat)[
        predictions.step == 1
    ].median()
    assert 1 < first_margin / (1.28 * 2e4) < 1.6


def test_selected_regressors_are_fitted_jointly_with_trend(spark, data_dir):
    results = index_by_key(trends.shop_chosen_regressor_forecast(spark, data_dir), SHOP)
    names = list(trends.SITE_REGRESSORS[:3])
    is_good_fit = []
    is_optimal = []
    for shop, pdf in table(data_dir).groupby(SHOP):
        observed = pdf.dropna(subset=AMOUNT)
        assert (shop in results) == (observed.ds.nunique() >= 2)
        if shop not in results:
            continue
        row = results[shop]
        means = pdf[names].mean().fillna(0)
        y = observed[AMOUNT].to_numpy()
        assert row["regressors"] == names and row["means"] == pytest.approx(list(means))
        x = (observed[names] - means).fillna(0).to_numpy()
        assert not np.array(row["effects"])[np.ptp(x, axis=0) == 0].any()
        month_index = np.unique(observed.ds, return_inverse=True)[1]
        trend = np.take(row["trend"], month_index)
        factor = 1 + np.take(row["yearly"], month_index) + x @ row["effects"]
        residuals = y - trend * factor
        assert row["rmse"] == pytest.approx(
            rmse(residuals), rel=1e-6, abs=1e-7 * np.abs(y).max()
        )
        if row["n_months"] >= 36:
            linear_basis = np.column_stack([y**0, to_epoch_days(observed.ds) / 1e4])
            beats_baseline = row["rmse"] < rmse(
                y - linear_basis @ np.linalg.lstsq(linear_basis, y)[0]
            )
            is_good_fit.append(
                beats_baseline and is_mean_close(row["forecasts"], y, 0.5)
            )
            jacobian = np.hstack(
                [linear_basis * factor[:, None], x * trend[:, None] / 1e5]
            )
            best_rmse = rmse(
                residuals - jacobian @ np.linalg.lstsq(jacobian, residuals)[0]
            )
            is_optimal.append(best_rmse >= 0.99 * row["rmse"] - 1)
    assert is_majority(is_good_fit) and np.mean(is_optimal) >= 0.95


def test_unselected_features_are_not_required(spark, awkward_dir):
    df = tables.shop_months(spark, awkward_dir)
    subset_df = prepare_regressors(
        df.drop("city", "num_seats"), ["num_seats", "latitude", "rn"]
    )
    assert subset_df.columns == [SHOP, "ds", AMOUNT, "latitude"]
    derived_df = prepare_regressors(df, ["city", "max_party"])
    assert derived_df.columns[3:] == ["city_indicator", "max_party"]


def test_city_effects_are_recovered_for_chain_in_hundreds_of_cities(spark):
    prepared = spark.range(300 * 24).selectExpr(
        f"'chain' AS {SHOP}",
        "add_months('2020-01-01', id DIV 300) AS ds",
        f"(1000 + id DIV 300) * (1 + id % 300 / 300D) AS {AMOUNT}",
        "nullif(format_string('CITY_%03d', id % 300), 'CITY_000') AS city_indicator",
    )
    (model,) = trend_jobs.fit_shop_models(prepared).collect()
    effects = [entry.effect_per_std / entry.std for entry in model.regressors]
    assert effects == pytest.approx(np.arange(1, 300) / (300 + 299 / 2), abs=1e-4)


def test_unconverged_fits_are_reported(spark, awkward_dir, output, monkeypatch):
    def run_and_read_unconverged():
        trend_jobs.forecast_shops(
            prepare_features(tables.shop_months(spark, awkward_dir)), output
        )
        return index_by_key(output.read_csv("shop_unconverged", "key string"), "key")

    assert not run_and_read_unconverged()
    monkeypatch.setattr(trend_fit, "_MAX_STEPS", 1)
    assert {"steady", "constant"} & run_and_read_unconverged().keys() == {"steady"}


def test_forecast_files_are_range_partitioned_by_shop(spark, sample_dir, output):
    prepared = prepare_features(tables.shop_months(spark, sample_dir))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        trend_jobs.publish_shop_forecasts(prepared, output)
    files = sorted(Path(output.current("shop_intervals")).glob("part-*"))
    ranges = [
        pq.read_metadata(file).row_group(0).column(0).statistics for file in files
    ]
    assert len(ranges) > 4 and all(a.max < b.min for a, b in zip(ranges, ranges[1:]))
