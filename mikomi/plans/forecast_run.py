"""Main forecast job: runs both model families for every cuisine and every shop.

=========  =====================  =======  ==========
mode       model                  series   evaluation
=========  =====================  =======  ==========
rf_cat     random forest          cuisine  holdout
rf_shop    random forest          shop     holdout
cat        trend and seasonality  cuisine  in_sample
shop       trend and seasonality  shop     in_sample
=========  =====================  =======  ==========
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.errors import MikomiError, MissingInputError
from mikomi.functions.accuracy import METRIC_NAMES
from mikomi.functions.numbers import rounded
from mikomi.models import forest, trend_season
from mikomi.models.trees import ForestParams
from mikomi.operators.features import prepare_regressors
from mikomi.operators.relations import correlation_importance
from mikomi.operators.series import HORIZON, N_LAGS
from mikomi.operators.training import TrainingConfig
from mikomi.plans import forest_jobs, trend_jobs
from mikomi.plans.layout import BY_CUISINE, BY_SHOP, CORRELATION_HEADERS
from mikomi.plans.loading import load_shops
from mikomi.schema import CUISINE, SHOP_FEATURES
from mikomi.session import materialize, run_concurrently
from mikomi.sources.deliveries import delivery_order
from mikomi.sources.output import Output

MODE_GRAINS = {
    "rf_cat": BY_CUISINE,
    "rf_shop": BY_SHOP,
    "cat": BY_CUISINE,
    "shop": BY_SHOP,
}
# A trial run is limited to this many series in these modes; other modes process all series.
TRIAL_SERIES_LIMIT = 3
TRIAL_MODES = ("rf_cat", "rf_shop", "cat")


@dataclass(frozen=True)
class RunOptions:
    """Options for a forecast run.

    ``trial`` limits the ``TRIAL_MODES`` to the first few series in the source files, to smoke-test
    new data. ``analyze_features`` also ranks each cuisine's features by correlation.

    ``features`` overrides the default features of the forests, which ignore names that are not
    numeric columns, and the regressors of mode 'shop' (see ``prepare_regressors``). For
    ``trend_first``, see :class:`~mikomi.models.trend_fit.TrendSettings`.
    """

    horizon: int = HORIZON
    n_lags: int = N_LAGS
    trial: bool = False
    analyze_features: bool = False
    grid: Sequence[ForestParams] = forest.GRID
    modes: Sequence[str] = tuple(MODE_GRAINS)
    features: Sequence[str] | None = None
    trend_first: bool = False

    def __post_init__(self):
        if not self.modes or not set(self.modes) <= set(MODE_GRAINS):
            raise MikomiError(
                f"Choose one or more of the modes {', '.join(MODE_GRAINS)}."
            )


def forecast_from_files(source: str, output: Output, options: RunOptions) -> DataFrame:
    """Load the shop files at ``source`` once and run :func:`forecast_from_rows` on them."""
    return forecast_from_rows(load_shops(source, output), output, options)


def forecast_from_rows(
    rows: DataFrame, output: Output, options: RunOptions
) -> DataFrame:
    """Run the selected modes concurrently on loaded shop rows; each publishes under its own prefix.

    Returns ``results``, one row per mode and fitted series. Existing results and tables for other
    modes are preserved. A trial run returns ``trial_results`` instead, one row per mode and
    selected series, including series that could not be fitted.
    """
    modes = [mode for mode in MODE_GRAINS if mode in options.modes]
    trial_key_cols = {
        mode: MODE_GRAINS[mode].key
        for mode in modes
        if options.trial and mode in TRIAL_MODES
    }
    first_keys = {
        key: get_first_keys(rows, key, TRIAL_SERIES_LIMIT)
        for key in set(trial_key_cols.values())
    }
    trial_keys = {mode: first_keys[key] for mode, key in trial_key_cols.items()}

    def get_mode_input(mode: str) -> DataFrame:
        return (
            rows.filter(F.col(trial_key_cols[mode]).isin(trial_keys[mode]))
            if mode in trial_key_cols
            else rows
        )

    tasks = (
        partial(_run_mode, mode, get_mode_input(mode), output, options)
        for mode in modes
    )
    result_dfs = run_concurrently(output.spark, tasks)
    if options.analyze_features:
        publish_correlation_importance(get_mode_input("cat"), output)
    if output.has("results"):
        result_dfs.append(output.read("results").filter(~F.col("mode").isin(modes)))
    results = output.write("results", reduce(DataFrame.unionByName, result_dfs))
    if not options.trial:
        return results
    return output.write(
        "trial_results", _build_trial_results(rows, modes, trial_keys, results)
    )


def forecast_from_models(output: Output, horizon: int) -> DataFrame:
    """Forecast any horizon from the models saved in ``output``, without reading historical data.

    Writes and returns ``outlook``: one row per saved mode, series and step. Forests do not produce
    prediction intervals.
    """
    forecast_dfs = []
    for mode in list_saved_modes(output):
        models = output.read(f"{mode}_models")
        key = MODE_GRAINS[mode].key
        if "trees" in models.columns:
            forecasts = forest.explode_forecasts(
                forest.forecast_stored(models, key, horizon), key
            )
            forecasts = forecasts.withColumn("yhat", rounded("yhat"))
        else:
            forecasts = trend_season.interval_forecast(models, key, horizon)
        renamed_df = forecasts.withColumnRenamed(key, "series_key")
        forecast_dfs.append(renamed_df.select(F.lit(mode).alias("mode"), "*"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return output.write("outlook", reduce(union_by_name, forecast_dfs))


def list_saved_modes(output: Output) -> list[str]:
    """Return the modes with models saved in ``output``; raise ``MissingInputError`` if none."""
    if modes := [mode for mode in MODE_GRAINS if output.has(f"{mode}_models")]:
        return modes
    raise MissingInputError(
        f"{output.root}/<mode>_models", "Run `mikomi forecast` first."
    )


def read_model_features(output: Output) -> DataFrame:
    """Return each saved model's input ``features``, by ``mode`` and ``series_key``."""

    def read_mode_features(mode: str) -> DataFrame:
        feature_exprs = {
            "cat": F.array().cast("array<string>"),
            "shop": F.col("regressors.regressor"),
        }
        return output.read(f"{mode}_models").select(
            F.lit(mode).alias("mode"),
            F.col(MODE_GRAINS[mode].key).alias("series_key"),
            feature_exprs.get(mode, F.col("features")).alias("features"),
        )

    return reduce(
        DataFrame.unionByName, map(read_mode_features, list_saved_modes(output))
    )


def get_first_keys(rows: DataFrame, key: str, limit: int) -> list[str]:
    """Return the first ``limit`` distinct keys, ordered by source file and position in the file."""
    first_position = F.min(delivery_order()).alias("place")
    first_occurrences = (
        rows.filter(F.col(key).isNotNull()).groupBy(key).agg(first_position)
    )
    return [row[key] for row in first_occurrences.orderBy("place").take(limit)]


def publish_correlation_importance(rows: DataFrame, output: Output) -> DataFrame:
    """Rank each cuisine's features by correlation; write and return ``cat_feature_importance``."""
    ranked_df = materialize(correlation_importance(rows, CUISINE, SHOP_FEATURES))
    BY_CUISINE.publish(
        output, "cat_feature_importance", ranked_df, "rank", CORRELATION_HEADERS
    )
    return ranked_df


def _run_mode(
    mode: str, rows: DataFrame, output: Output, options: RunOptions
) -> DataFrame:
    if mode == "cat":
        results = trend_jobs.forecast_totals(rows, BY_CUISINE, output, options.horizon)
        evaluation = "in_sample"
        n_scored_col = "n_months"
        predictions_col = "fitted"
    elif mode == "shop":
        prepared = prepare_regressors(rows, options.features)
        settings = trend_season.SMOOTH_SETTINGS._replace(
            trend_first=options.trend_first
        )
        results = trend_jobs.forecast_shops(prepared, output, options.horizon, settings)
        evaluation = "in_sample"
        n_scored_col = "n_obs"
        predictions_col = "fitted"
    else:
        features = (
            SHOP_FEATURES if options.features is None else tuple(options.features)
        )
        config = TrainingConfig(features, options.n_lags)
        results = forest_jobs.forecast_with_forests(
            rows, MODE_GRAINS[mode], output, config, options.horizon, options.grid
        )
        evaluation = "holdout"
        n_scored_col = "n_test"
        predictions_col = "test_predictions"
    return results.select(
        F.lit(mode).alias("mode"),
        F.col(MODE_GRAINS[mode].key).alias("series_key"),
        F.lit(evaluation).alias("evaluation"),
        F.col(n_scored_col).cast("bigint").alias("n_scored"),
        "last_ds",
        F.col(predictions_col).alias("predictions"),
        *METRIC_NAMES,
        "forecasts",
    )


def _build_trial_results(
    rows: DataFrame,
    modes: Sequence[str],
    trial_keys: dict[str, list[str]],
    results: DataFrame,
) -> DataFrame:
    def get_expected_series(mode: str) -> DataFrame:
        key = F.col(MODE_GRAINS[mode].key).alias("series_key")
        if mode in trial_keys:
            exploded_keys = F.posexplode(F.lit(trial_keys[mode]).cast("array<string>"))
            keys = rows.sparkSession.range(1).select(
                exploded_keys.alias("place", "series_key")
            )
        else:
            keys = (
                rows.select(key)
                .dropna()
                .distinct()
                .withColumn("place", F.lit(None).cast("int"))
            )
        appearance_order = (F.col("place") + 1).alias("appearance")
        return keys.select(F.lit(mode).alias("mode"), "series_key", appearance_order)

    status = F.when(F.col("forecasts").isNotNull(), "ok").otherwise("too_short")
    return (
        reduce(DataFrame.unionByName, map(get_expected_series, modes))
        .join(results, ["mode", "series_key"], "left")
        .select("mode", "series_key", "appearance", status.alias("status"), "forecasts")
    )
