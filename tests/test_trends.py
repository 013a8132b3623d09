from datetime import date

import numpy as np
import pytest

from mikomi.models import trend_season
from mikomi.operators.features import prepare_features
from mikomi.plans import trend_jobs
from mikomi.plans.layout import BY_CUISINE
from mikomi.queries import trends
from mikomi.schema import AMOUNT, CATEGORY, CATEGORY_SCHEMA, CUISINE, SHOP
from mikomi.sources import tables
from tests import awkward_data, trend_model
from tests.brute_force import (
    assert_accuracy,
    is_mean_close,
    mae,
    month_ends,
    month_starts,
    is_majority,
    series,
    table,
    get_forecast_values,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    read_csv_files,
    to_pandas_groups,
    to_sorted_pandas,
    to_records,
)


def load_long_series(data_dir, key, min_months=2):
    return {
        name: history
        for name, history in series(data_dir, key).items()
        if len(history) >= min_months
    }


def load_observed_shops(data_dir):
    """Return rows with a non-null amount by shop, for shops with amounts in at least two months."""
    rows = table(data_dir).dropna(subset=[SHOP, AMOUNT])
    return {
        name: group for name, group in rows.groupby(SHOP) if group.ds.nunique() >= 2
    }


def assert_valid_interval(points, column="yhat"):
    lower, value, upper = (
        points[[f"{column}_lower", column, f"{column}_upper"]].to_numpy(float).T
    )
    assert (
        np.isfinite([lower, upper]).all()
        and (lower <= value).all()
        and (value <= upper).all()
    )


def test_cuisine_parameters_have_converged(spark, data_dir):
    models = index_by_key(
        trends.category_trend_season_parameters(spark, data_dir), CUISINE
    )
    assert models.keys() == load_long_series(data_dir, CUISINE).keys()
    for name, history in load_long_series(data_dir, CUISINE).items():
        model = models[name]
        days = trend_model.to_epoch_days(history.ds)
        max_index = len(history) * 4 // 5 - 1
        changepoint_indices = [
            round(j * max_index / min(25, max_index))
            for j in range(1, min(25, max_index) + 1)
        ]
        assert (model["first_ds"], model["last_ds"]) == (
            history.ds.min(),
            history.ds.max(),
        )
        assert model["y_scale"] == pytest.approx(history.y.abs().max() or 1)
        assert model["changepoints"] == pytest.approx(
            (days[changepoint_indices] - days[0]) / np.ptp(days)
        )
        assert len(model["betas"]) == 20
        trend_model.assert_converged(model, history.ds, history.y)


def test_cuisine_forecasts_match_reference_model(spark, data_dir):
    models = index_by_key(
        trends.category_trend_season_parameters(spark, data_dir), CUISINE
    )
    results = index_by_key(
        trends.category_trend_season_forecast(spark, data_dir), CUISINE
    )
    assert results.keys() == models.keys()
    for name, history in load_long_series(data_dir, CUISINE).items():
        row = results[name]
        future_dates = month_ends(history.ds.max(), 12)
        assert (row["n_months"], row["last_ds"]) == (len(history), history.ds.max())
        fitted = trend_model.predict(models[name], history.ds)
        assert row["fitted"] == pytest.approx(
            fitted, 1e-9, 1e-12 * models[name]["y_scale"]
        )
        expected = np.rint(trend_model.predict(models[name], future_dates))
        assert get_forecast_values(row) == pytest.approx(expected)
        assert_accuracy(row, history.y, row["fitted"])

    mean_checks = []
    for name, history in load_long_series(data_dir, CUISINE, 36).items():
        days = trend_model.to_epoch_days(history.ds)
        linear_fit = np.polynomial.Polynomial.fit(days, history.y, 1)(days)
        assert results[name]["rmse"] <= 1 + np.sqrt(
            ((history.y - linear_fit) ** 2).mean()
        )
        mean_checks.append(
            is_mean_close(get_forecast_values(results[name]), history.y[-12:], 0.3)
        )
    assert is_majority(mean_checks)


def test_forecast_is_product_of_components(spark, data_dir):
    results = to_pandas_groups(
        trends.category_forecast_components(spark, data_dir), CUISINE, "ds"
    )
    assert results.keys() == load_long_series(data_dir, CUISINE).keys()
    for name, history in load_long_series(data_dir, CUISINE).items():
        points = results[name]
        past = points[~points.is_future]
        future = points[points.is_future]
        assert list(past.ds) == list(history.ds) and list(past.y) == pytest.approx(
            list(history.y)
        )
        assert (
            list(future.ds) == month_ends(history.ds.max(), 12)
            and future.y.isna().all()
        )
        assert list(points.yhat) == pytest.approx(
            list(points.trend * (1 + points.yearly))
        )
        assert past.trend_lower.equals(past.trend) and past.trend_upper.equals(
            past.trend
        )
        assert (future.trend_upper - future.trend).round(3).is_monotonic_increasing
        slopes = np.diff(future.trend) / np.diff(trend_model.to_epoch_days(future.ds))
        assert slopes == pytest.approx(slopes[0], rel=1e-6, abs=1e-6)
        assert_valid_interval(points)
        assert_valid_interval(points, "trend")


def test_shop_components_match_shop_forecasts(spark, awkward_dir):
    results = index_by_key(trends.shop_trend_season_forecast(spark, awkward_dir), SHOP)
    components = to_pandas_groups(
        trends.shop_forecast_components(spark, awkward_dir), SHOP, "ds"
    )
    assert components.keys() == results.keys()
    for name, rows in load_observed_shops(awkward_dir).items():
        points = components[name]
        observed = points.dropna()
        future = points[points.is_future]
        assert list(observed.y) == pytest.approx(
            list(rows.groupby("ds")[AMOUNT].mean())
        )
        assert list(observed.trend * (1 + observed.yearly)) == results[name]["fitted"]
        assert list(future.yhat.round()) == get_forecast_values(results[name])


def test_cuisine_interval_coverage_is_about_80_percent(spark, sample_dir):
    points = to_sorted_pandas(
        trends.category_forecast_components(spark, sample_dir), "ds"
    ).dropna()
    points = points[points[CUISINE].isin(load_long_series(sample_dir, CUISINE, 36))]
    assert 0.75 < points.y.between(points.yhat_lower, points.yhat_upper).mean() < 0.9
    assert ((points.y - points.yhat) ** 2).sum() < (
        (points.y - points.trend) ** 2
    ).sum()


def test_forecast_files_round_trip(spark, awkward_dir, output):
    shop_months_df = tables.shop_months(spark, awkward_dir)
    published_df = trend_jobs.publish_cuisine_forecasts(shop_months_df, output)
    models_df = trend_season.filter_fitted_series(
        trend_jobs.fit_cuisine_models(shop_months_df)
    )
    assert_same_rows(
        published_df, trend_season.interval_forecast(models_df, CUISINE, 12)
    )
    assert_same_rows(trends.category_forecast_files(spark, awkward_dir), published_df)
    assert (
        to_pandas_groups(published_df, CUISINE).keys()
        == load_long_series(awkward_dir, CUISINE).keys()
    )
    files = read_csv_files(output, "cat_forecast")
    assert len(files) == len(load_long_series(awkward_dir, CUISINE))
    for header, *lines in files:
        assert header == ["日付", "予測売上", "予測下限", "予測上限"]
        assert len(lines) == 12 and lines == sorted(lines)

    trend_jobs.publish_cuisine_forecasts(
        shop_months_df.where("cuisine_cat_1 = 'flat'"), output
    )
    assert len(read_csv_files(output, "cat_forecast")) == 1


def test_trend_jobs_save_models_and_report_short_series(spark, awkward_dir, output):
    shop_months_df = tables.shop_months(spark, awkward_dir)
    jobs = {
        "cat": (
            CUISINE,
            trend_jobs.forecast_totals(shop_months_df, BY_CUISINE, output, 3),
            {"new"},
        ),
        "shop": (
            SHOP,
            trend_jobs.forecast_shops(prepare_features(shop_months_df), output, 3),
            {"one month", "no amounts", "signed zero"},
        ),
    }
    for prefix, (key, results_df, expected_skipped) in jobs.items():
        forecast_df = trend_season.interval_forecast(
            output.read(f"{prefix}_models"), key, 3
        )
        forecasts = {
            name: list(steps.yhat)
            for name, steps in to_pandas_groups(forecast_df, key, "step").items()
        }
        assert forecasts == {
            name: row["forecasts"]
            for name, row in index_by_key(results_df, key).items()
        }
        assert (
            index_by_key(
                output.read_csv(f"{prefix}_skipped", "key string"), "key"
            ).keys()
            == expected_skipped
        )
        assert output.read_csv(f"{prefix}_performance", "key string").count() == len(
            forecasts
        )
    assert output.has("cat_components")


def test_shop_metrics_use_individual_observations(spark, data_dir):
    results = index_by_key(trends.shop_trend_season_forecast(spark, data_dir), SHOP)
    intervals = to_pandas_groups(
        trends.shop_forecast_intervals(spark, data_dir), SHOP, "step"
    )
    assert results.keys() == intervals.keys() == load_observed_shops(data_dir).keys()
    quality_checks = []
    for name, rows in load_observed_shops(data_dir).items():
        row = results[name]
        steps = intervals[name]
        last_ds = series(data_dir, SHOP)[name].ds.max()
        fitted = dict(zip(sorted(set(rows.ds)), row["fitted"], strict=True))
        assert (row["n_obs"], row["n_months"], row["last_ds"]) == (
            len(rows),
            len(fitted),
            last_ds,
        )
        assert_accuracy(row, rows[AMOUNT], rows.ds.map(fitted).to_numpy())
        assert list(steps.ds) == month_ends(last_ds, 12) and list(
            steps.yhat
        ) == get_forecast_values(row)
        assert_valid_interval(steps)
        if len(fitted) >= 36:
            has_positive_width = (steps.yhat_lower < steps.yhat_upper).all()
            quality_checks.append(
                row["r2"] > 0
                and has_positive_width
                and is_mean_close(steps.yhat, rows[AMOUNT], 0.5)
            )
    assert is_majority(quality_checks)


def test_regressor_effects_identify_strongest_predictor(spark, awkward_dir):
    effects = to_pandas_groups(
        trends.shop_regressor_effects(spark, awkward_dir), SHOP, "rank"
    )
    strongest = effects["chain"].iloc[0]
    assert strongest.regressor == "num_seats"
    effect_per_seat = 900 / (4e4 + 900 * strongest["mean"])
    assert strongest.effect_per_unit == pytest.approx(effect_per_seat, rel=0.1)
    assert set(effects["steady"].regressor) == {
        "avg_monthly_population",
        "rating_cnt",
        "age_years",
    }
    assert not effects["constant"].effect_per_std.any()


def test_shop_forecasts_do_not_depend_on_partitioning(spark, sample_dir):
    expected = to_records(trends.shop_forecast_intervals(spark, sample_dir))
    with configured(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert_same_rows(trends.shop_forecast_intervals(spark, sample_dir), expected)


def test_short_forecast_predicts_individual_outlets(spark, data_dir):
    results = to_pandas_groups(
        trends.category_short_forecast(spark, data_dir), CATEGORY, "ds"
    )
    for name, rows in table(data_dir, "category_months").groupby(CATEGORY):
        observed = rows.dropna(subset=[AMOUNT])
        assert (name in results) == (observed.ds.nunique() >= 2)
        if name in results:
            points = results[name]
            assert list(points.ds) == [
                *sorted(set(rows.ds)),
                *month_ends(rows.ds.max(), 6),
            ]
            assert list(points.is_future) == [False] * rows.ds.nunique() + [True] * 6
            assert_valid_interval(points)
        if len(observed) >= 500:
            joined = observed.merge(results[name], on="ds")
            y = joined[AMOUNT]
            assert y.between(joined.yhat_lower, joined.yhat_upper).mean() >= 0.7
            assert (joined.yhat_upper - joined.yhat_lower).mean() <= 3 * y.std()
            assert ((y - joined.yhat) ** 2).mean() < y.var(ddof=0)


def test_category_file_forecast_supports_irregular_dates(spark, tmp_path):
    def make_row(category, sales_date, amount):
        return awkward_data.make_category_row(
            category, 0, amount, sales_date=sales_date
        )

    dates = [date(2024, 1, 15), date(2024, 1, 16), date(2024, 2, 29)]
    rows = [
        make_row("a", dates[0], 1.0),
        make_row("a", dates[0], 3.0),
        make_row("a", dates[1], 4.0),
    ]
    rows += [
        make_row("a", dates[2], None),
        make_row("a", None, 9.0),
        make_row(None, dates[0], 9.0),
    ]
    rows += [
        make_row("b", dates[0], 1.0),
        make_row("b", dates[1], 1.0),
        make_row("once", dates[0], 1.0),
    ]
    files = [
        {"file_id": 1, "csv_text": awkward_data.csv_text(rows, CATEGORY_SCHEMA.names)}
    ]
    data_dir = awkward_data.write_tables(tmp_path, {"category_files": files})
    results = to_pandas_groups(
        trends.category_files_to_forecast(spark, data_dir), CATEGORY, "ds"
    )
    assert results.keys() == {"a", "b"}
    assert list(results["a"].ds) == dates + month_ends(date(2024, 3, 1), 6)
    assert list(results["b"].ds) == dates[:2] + month_ends(date(2024, 1, 1), 6)
    assert list(results["a"].is_future) == [False] * 3 + [True] * 6
    assert list(results["a"].n_obs) == [2, 1, *[0] * 7] and list(
        results["a"].y.dropna()
    ) == [2, 4]
    assert_valid_interval(results["a"])


def test_saved_models_reproduce_original_forecasts(spark, data_dir):
    results = to_pandas_groups(
        trends.shop_saved_model_scoring(spark, data_dir), SHOP, "step"
    )
    assert results.keys() == load_long_series(data_dir, SHOP).keys()
    for name, history in load_long_series(data_dir, SHOP).items():
        steps = results[name]
        assert list(steps.ds) == month_starts(history.ds.max(), 24)
        assert np.isfinite(steps.yhat).all() and list(steps.yhat) == list(
            steps.yhat_unsaved
        )
        assert list(steps.yhat) == list(steps.trend * (1 + steps.yearly))
    assert is_majority(
        results[name].yearly.nunique() > 1
        and is_mean_close(results[name].yhat[:12], history.y[-12:], 0.3)
        for name, history in load_long_series(data_dir, SHOP, 36).items()
    )


def test_holdout_predictions_outperform_training_mean(spark, data_dir):
    results = to_pandas_groups(
        trends.shop_trend_season_holdout(spark, data_dir), SHOP, "ds"
    )
    assert results.keys() == load_long_series(data_dir, SHOP, 36).keys()
    for name, history in load_long_series(data_dir, SHOP, 36).items():
        points = results[name]
        train = history[:-12]
        test = history[-12:]
        assert list(points.ds) == list(test.ds) and list(points.y) == pytest.approx(
            list(test.y)
        )
        assert set(points.n_train) == {len(train)}
        assert points.train_mean.to_numpy() == pytest.approx(train.y.mean())
        assert list(points.covered) == list(
            points.y.between(points.yhat_lower, points.yhat_upper)
        )
        assert_valid_interval(points)
    assert is_majority(
        mae(p.y, p.yhat) < mae(p.y, p.train_mean) for p in results.values()
    )


def test_holdout_amounts_do_not_leak_into_predictions(spark, tmp_path):
    def predict_holdout(holdout_scale):
        amounts = [
            awkward_data.seasonal_amount(m) * (holdout_scale if m >= 28 else 1)
            for m in range(40)
        ]
        rows = [
            awkward_data.make_shop_row("a", month, y) for month, y in enumerate(amounts)
        ]
        data_dir = awkward_data.write_tables(tmp_path, {"shop_months": rows})
        return to_records(
            trends.shop_trend_season_holdout(spark, data_dir).drop("y", "covered")
        )

    assert_same_rows(predict_holdout(1), predict_holdout(50), tolerance=0)


def test_bottom_up_forecast_sums_active_shops(spark, data_dir):
    result = to_sorted_pandas(
        trends.shop_versus_category_forecast(spark, data_dir), SHOP, "ds"
    )
    cuisine_models = index_by_key(
        trends.category_trend_season_parameters(spark, data_dir), CUISINE
    )
    rows = table(data_dir)
    shops = load_long_series(data_dir, SHOP, 24)
    latest_cuisines = (
        rows[rows.ds == rows.ds.max()]
        .dropna(subset=[CUISINE])
        .groupby(SHOP)[CUISINE]
        .min()
    )
    assert dict(zip(result[SHOP], result[CUISINE])) == dict(
        latest_cuisines[latest_cuisines.index.isin(shops)]
    )
    assert list(result.ds) == month_starts(rows.ds.max(), 12) * result[SHOP].nunique()
    grouped_forecasts = result.groupby([CUISINE, "ds"]).shop_yhat
    assert list(result.n_shops) == list(grouped_forecasts.transform("size"))
    assert list(result.bottom_up) == pytest.approx(
        list(grouped_forecasts.transform("sum"))
    )
    assert list(result.gap) == pytest.approx(
        list(result.category_yhat - result.bottom_up)
    )
    for name, group in result.groupby(CUISINE):
        expected = trend_model.predict(cuisine_models[name], group.ds)
        assert list(group.category_yhat) == pytest.approx(expected)
    assert is_majority(
        is_mean_close(group.shop_yhat, shops[name].y[-12:], 0.3)
        for name, group in result.groupby(SHOP)
    )
