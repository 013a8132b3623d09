from itertools import product

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel

from mikomi.models import forest
from mikomi.models.trees import ForestParams, grow_forest
from mikomi.operators.training import DEFAULT_TRAINING_CONFIG
from mikomi.plans import forest_jobs
from mikomi.plans.layout import BY_CUISINE, BY_SHOP, Grain
from mikomi.schema import SHOP, SHOP_FEATURES
from mikomi.sources import tables
from tests.brute_force import (
    INPUT_COLUMNS,
    assert_accuracy,
    mae,
    series,
    splits,
    table,
)
from tests.support import (
    index_by_key,
    read_csv_files,
    to_pandas_groups,
    to_sorted_pandas,
)


def fit_reference_forest(train, params):
    """Fit a forest on one series outside Spark and return a predict function for unscaled inputs."""
    x = train[INPUT_COLUMNS].to_numpy()
    center = x.mean(axis=0)
    scale = np.where(x.std(axis=0) > 1e-9 * np.abs(center), x.std(axis=0), 1)
    model = grow_forest((x - center) / scale, train.y.to_numpy(), params, forest.SEED)
    return lambda inputs: model.predict((np.asarray(inputs, float) - center) / scale)


def forecast_recursively(predict, origin_row, horizon=12):
    """Forecast from a month with complete inputs, feeding each prediction back as a lag."""
    lags = [origin_row.y, *origin_row[INPUT_COLUMNS[:5]]]
    for _ in range(horizon):
        lags.insert(0, predict([[*lags[:6], *origin_row[list(SHOP_FEATURES)]]])[0])
    return lags[:horizon][::-1]


def beats_mean_baseline(train, test, predictions):
    return mae(test.y, predictions) < mae(test.y, train.y.mean())


def is_within_training_range(train, predictions):
    return train.y.min() <= np.min(predictions) and np.max(predictions) <= train.y.max()


def test_grid_scores_with_shared_trees_match_independent_forests(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(33, 4))
    fold = np.arange(33) * 3 // 33
    y = np.exp(2 * x[:, 0]) + rng.normal(size=33)
    grid = [
        ForestParams(*values)
        for values in product((1, 3, None), (1, 2, 4), (2, 5, 10), (4, 15))
    ]
    training_df = spark.createDataFrame(
        [("a", x.tolist(), y.tolist(), fold.tolist())],
        "key string, x array<array<double>>, y array<double>, fold array<int>",
    )
    scores = to_sorted_pandas(forest.score_grid(training_df, "key", grid), "setting_id")
    for params, fold_mses in zip(grid, scores.fold_mse, strict=True):
        for fold_id, mse in enumerate(fold_mses):
            model = grow_forest(
                x[fold != fold_id], y[fold != fold_id], params, forest.SEED
            )
            residuals = model.predict(x[fold == fold_id]) - y[fold == fold_id]
            assert mse == pytest.approx((residuals**2).mean())


def test_forests_run_on_any_table_with_dates_amounts_and_some_features(
    spark, awkward_dir, output
):
    df = tables.category_months(spark, awkward_dir).drop("sales_year", "sales_month")
    df = df.withColumn("num_seats", df.num_seats.cast("string"))
    grain = Grain("category", "outlets", file_per_series=False)
    forest_jobs.forecast_with_forests(
        df, grain, output, DEFAULT_TRAINING_CONFIG, grid=[ForestParams()]
    )
    model = index_by_key(output.read("rf_outlets_models"), "category")["Grill"]
    grill = table(awkward_dir, "category_months").query("category == 'Grill'")
    n_usable = len(grill.groupby("ds")[INPUT_COLUMNS[6:9]].mean()[6:].dropna())
    assert model["features"] == INPUT_COLUMNS[:9]
    assert (model["n_train"], model["n_train"] + model["n_test"]) == (
        n_usable * 4 // 5,
        n_usable,
    )


@pytest.mark.parametrize("grain", [BY_CUISINE, BY_SHOP], ids=lambda grain: grain.name)
def test_forest_job_publishes_models_and_files(spark, awkward_dir, output, grain):
    df = tables.shop_months(spark, awkward_dir)
    key = grain.key
    prefix = f"rf_{grain.name}"
    grid = [ForestParams(n_trees=5), ForestParams(min_leaf=4, n_trees=5)]
    results = forest_jobs.forecast_with_forests(
        df, grain, output, DEFAULT_TRAINING_CONFIG, 4, grid
    )
    modelled_keys = splits(awkward_dir, key).keys()

    models_df = output.read(f"{prefix}_models").select(key, *forest.MODEL_COLUMNS)
    recomputed = index_by_key(forest.forecast_stored(models_df, key, 4), key)
    for name, row in index_by_key(results, key).items():
        assert row["forecasts"] == [
            int(value) for value in recomputed[name]["forecasts"]
        ]

    if grain.file_per_series:
        forecast_df = output.read_csv_per_key(
            f"{prefix}_forecast", "ds date, yhat bigint"
        )
        files = read_csv_files(output, f"{prefix}_feature_importance")
        assert len(files) == len(modelled_keys)
        for header, *lines in files:
            importances = [float(importance) for _, importance in lines]
            assert header == ["特徴量", "重要度"] and importances == sorted(
                importances, reverse=True
            )
    else:
        forecast_df = output.read_csv(
            f"{prefix}_forecast", f"{key} string, ds date, yhat bigint"
        )
    written = to_pandas_groups(forecast_df, key, "ds")
    assert written.keys() == modelled_keys
    for name, steps in written.items():
        assert list(steps.yhat) == [
            round(value) for value in recomputed[name]["forecasts"]
        ]

    assert (
        index_by_key(
            output.read_csv(f"{prefix}_performance", f"{key} string"), key
        ).keys()
        == modelled_keys
    )
    skipped = index_by_key(output.read_csv(f"{prefix}_skipped", f"{key} string"), key)
    assert skipped.keys() == series(awkward_dir, key).keys() - modelled_keys


def test_pooled_forest_forecasts_match_saved_model(spark, data_dir, output):
    df = tables.shop_months(spark, data_dir)
    results = index_by_key(
        forest_jobs.forecast_with_pooled_forest(df, output, DEFAULT_TRAINING_CONFIG),
        SHOP,
    )
    expected = splits(data_dir, SHOP)
    levels = index_by_key(output.read("pooled_levels"), SHOP)
    assert results.keys() == expected.keys()
    for name, (train, test) in expected.items():
        row = results[name]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert (
            row["level"]
            == levels[name]["level"]
            == pytest.approx(train.y.abs().mean() or 1)
        )
        assert (
            row["last_ds"] == test.ds.max()
            and np.isfinite(row["forecasts"]).sum() == 12
        )
        assert_accuracy(row, test.y, row["test_predictions"], ["mae"])
    beats_baseline = [
        beats_mean_baseline(*expected[name], row["test_predictions"])
        for name, row in results.items()
    ]
    assert np.mean(beats_baseline) >= 0.6

    model, name = RandomForestRegressionModel.load(output.current("pooled_model")), max(
        results
    )
    level = results[name]["level"]
    divisors = np.array([level] * 6 + [1] * 5)

    def predict(inputs):
        return [
            level * model.predict(Vectors.dense(row / divisors))
            for row in np.asarray(inputs)
        ]

    test = expected[name][1]
    assert results[name]["test_predictions"] == pytest.approx(
        predict(test[INPUT_COLUMNS])
    )
    assert results[name]["forecasts"] == pytest.approx(
        forecast_recursively(predict, test.iloc[-1])
    )

    written = output.read_csv(
        "pooled_forecast", f"{SHOP} string, ds date, yhat bigint, step int"
    )
    published = {
        name: list(steps.yhat)
        for name, steps in to_pandas_groups(written, SHOP, "step").items()
    }
    assert published == {
        name: list(np.rint(row["forecasts"])) for name, row in results.items()
    }
    importances = output.read_csv(
        "pooled_feature_importance", "feature string, share double"
    ).collect()
    assert dict(importances) == dict(
        zip(INPUT_COLUMNS, model.featureImportances.toArray())
    )
