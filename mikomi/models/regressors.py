"""Trend and seasonality models with regressors, where every row of a series is an observation.

The data can be heavily skewed, as a chain may record a large share of all rows under one code, so
raw rows are never passed to the fit. Least squares needs only sums of cross products, which Spark
aggregates on the map side:

* Every month has *levels*, the maximum value of each regressor. Most months have a single row,
  which the levels describe completely.
* In a multi-row month, each row has *terms*: a constant, its deviations from the levels, a flag
  for each missing value, and its indicators. Cross products of the nonzero terms are summed.

One-hot columns thus stay sparse up to the normal equations, and the fit is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.functions.accuracy import accuracy_metrics
from mikomi.functions.aggregates import collect_sorted
from mikomi.models import trend_season
from mikomi.models.packed import join_series, map_series
from mikomi.models.trend_fit import (
    Equations,
    RegressorScatter,
    TrendSettings,
    fit_trend,
)
from mikomi.operators.lookup import Lookup
from mikomi.schema import AMOUNT
from mikomi.session import materialize, spread

# A regressor whose std is below this fraction of its mean is treated as constant and has no effect.
_CONSTANT_STD_THRESHOLD = 1e-6
_REGRESSORS_SCHEMA = "array<struct<regressor: string, mean: double, std: double, effect_per_std: double>>"

# Term IDs. Numeric regressors follow the amount, a missing-value flag uses its regressor's negated
# ID, and an indicator uses a hash of its name.
_WITHOUT_AMOUNT, _CONSTANT, _AMOUNT = -1, 0, 1


def fit_observations(
    prepared_df: DataFrame,
    key: str,
    numeric: Sequence[str],
    indicators: Sequence[str],
    settings: TrendSettings = trend_season.SMOOTH_SETTINGS,
) -> DataFrame:
    """Fit each series and return the model table with a ``regressors`` array, ``numeric`` first.

    ``indicators`` are columns that name a row's one-hot regressors. Each regressor is centred on
    its mean over all rows of the series, and missing values are imputed with that mean. A regressor
    that is constant over the observations has ``std`` 0 and no effect.
    """
    rows_df = prepared_df.filter(F.col(key).isNotNull()).select(
        key,
        "ds",
        F.array(*(F.col(name).cast("double") for name in (AMOUNT, *numeric))).alias(
            "values"
        ),
        F.array(*indicators).cast("array<string>").alias("names"),
    )
    months = materialize(
        _aggregate_months(rows_df, key, 1 + len(numeric), len(indicators))
    )
    single_row_names = (
        F.when(F.col("n_rows") == 1, F.get("names", i)) for i in range(len(indicators))
    )
    single_row_terms = (
        F.array(*map(F.xxhash64, single_row_names)).cast("array<long>").alias("terms")
    )
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_list("names"))))
    packed_df = months.groupBy(key).agg(
        *trend_season.coverage_aggregates(),
        F.max("peak").alias("peak"),
        collect_sorted("ds", "n_rows", "levels", single_row_terms).alias("months"),
        F.transform(names, _vocabulary_entry).alias("vocabulary"),
    )
    return map_series(
        spread(
            join_series(
                packed_df, _aggregate_cross_products(rows_df, months, key), key, "left"
            ),
            key,
        ),
        partial(_fit_series, numeric=list(numeric), settings=settings),
        arguments=["history", "peak", "months", "products", "vocabulary"],
        returns=f"{trend_season.FIT_SCHEMA}, regressors {_REGRESSORS_SCHEMA}",
        keep=[key, *trend_season.COVERAGE_COLUMNS],
    )


def observation_accuracy(
    fitted_df: DataFrame, prepared_df: DataFrame, key: str
) -> DataFrame:
    """Compute per-series accuracy of the fitted monthly values against individual observations."""
    months = fitted_df.select(key, F.inline(F.arrays_zip("history", "fitted")))
    months = months.select(key, "history.ds", "history.n_obs", "fitted")
    predictions = Lookup(months, [key, "ds"], "n_obs")
    joined_df = predictions.attach_to(prepared_df.select(key, "ds", AMOUNT).dropna())
    return joined_df.groupBy(key).agg(*accuracy_metrics(F.col(AMOUNT), F.col("fitted")))


def regressor_effects(models_df: DataFrame, key: str) -> DataFrame:
    """Return one row per series and non-constant regressor, ranked by absolute effect.

    ``effect_per_std`` and ``effect_per_unit`` are the fractions of the trend added by one more
    standard deviation or unit; ``yen_per_std`` is the former times the last observed month's trend.
    """
    level = trend_season.trend(F.col("last_ds")).alias("level")
    effect = F.col("effect_per_std")
    rank_window = Window.partitionBy(key).orderBy(F.abs(effect).desc(), "regressor")
    effects_df = models_df.select(key, "n_obs", "n_months", level, "regressors")
    return (
        effects_df.select(key, "n_obs", "n_months", "level", F.inline("regressors"))
        .filter(F.col("std") > 0)
        .withColumns(
            {
                "effect_per_unit": effect / F.col("std"),
                "yen_per_std": effect * F.col("level"),
                "rank": F.row_number().over(rank_window),
            }
        )
        .drop("level")
    )


def _aggregate_months(
    rows_df: DataFrame, key: str, n_values: int, n_names: int
) -> DataFrame:
    amount = F.col("values")[0]
    names = F.array(*(F.collect_set(F.col("names")[i]) for i in range(n_names)))
    return rows_df.groupBy(key, "ds").agg(
        F.count("*").alias("n_rows"),
        F.count(amount).alias("n_obs"),
        F.avg(amount).alias("y"),
        F.max(F.abs(amount)).alias("peak"),
        F.array(*(F.max(F.col("values")[i]) for i in range(n_values))).alias("levels"),
        F.flatten(names.cast("array<array<string>>")).alias("names"),
    )


def _vocabulary_entry(name: Column) -> Column:
    return F.struct(name.alias("name"), F.xxhash64(name).alias("term"))


def _nonzero_terms() -> Column:
    """Build a row's nonzero terms. The first is either the constant or a missing-amount flag."""

    def make_term(term_id: Column, value: Column | float) -> Column:
        return F.struct(
            term_id.cast("bigint").alias("term"), F.lit(value).alias("value")
        )

    def make_numeric_term(value: Column, index: Column) -> Column:
        level = F.get("levels", index)
        term_id = _AMOUNT + index
        deviation = F.when(value.isNotNull(), make_term(term_id, value - level))
        return deviation.when(
            level.isNotNull() & (term_id > _AMOUNT), make_term(-term_id, 1.0)
        )

    first_term_id = F.when(F.col("values")[0].isNull(), _WITHOUT_AMOUNT).otherwise(
        _CONSTANT
    )
    indicators = F.transform(
        F.array_compact("names"), lambda name: make_term(F.xxhash64(name), 1.0)
    )
    terms = F.concat(
        F.array(make_term(first_term_id, 1.0)),
        F.transform("values", make_numeric_term),
        indicators,
    )
    return F.filter(terms, lambda entry: entry["value"] != 0)


def _aggregate_cross_products(
    rows_df: DataFrame, months: DataFrame, key: str
) -> DataFrame:
    """Sum the cross products of terms by month into one ``products`` struct per series.

    The struct holds the arrays ``a``, ``b`` and ``total``, with ``size`` entries per ``ds``.
    Rows without an amount count only towards the means, so just their first term is multiplied.
    """
    multi_row_months_df = months.filter("n_rows > 1").select(
        key, "ds", "n_rows", "levels"
    )
    terms_df = (
        Lookup(multi_row_months_df, [key, "ds"], "n_rows")
        .attach_to(rows_df)
        .withColumn("terms", _nonzero_terms())
    )
    sums_df = (
        terms_df.select(key, "ds", "terms", F.posexplode("terms").alias("place", "a"))
        .filter((F.col("place") == 0) | (F.col("terms")[0]["term"] == _CONSTANT))
        .withColumn(
            "b", F.explode(F.slice("terms", F.col("place") + 1, F.size("terms")))
        )
        .groupBy(
            key, "ds", F.col("a.term").alias("first"), F.col("b.term").alias("second")
        )
        .agg(F.sum(F.col("a.value") * F.col("b.value")).alias("total"))
        .withColumnsRenamed({"first": "a", "second": "b"})
    )
    entry_columns = ("a", "b", "total")
    monthly_df = sums_df.groupBy(key, "ds").agg(
        *(F.collect_list(name).alias(name) for name in entry_columns)
    )
    products = F.struct(
        F.collect_list("ds").alias("ds"),
        F.collect_list(F.size("total")).alias("size"),
        *(F.flatten(F.collect_list(name)).alias(name) for name in entry_columns),
    )
    return monthly_df.groupBy(key).agg(products.alias("products"))


def _fit_series(
    history, peak, months, products, vocabulary, numeric, settings: TrendSettings
) -> dict:
    if np.count_nonzero(history["n_obs"]) < trend_season.MIN_MONTHS:
        return {}
    equations, mean, std = _build_equations(
        history, peak, _SufficientStats(months, products, vocabulary["term"])
    )
    model = fit_trend(equations, settings)
    effects = np.zeros(len(std))
    effects[std > 0] = model["effects"]
    regressor_stats = np.column_stack([mean, std, effects])[_AMOUNT + 1 :].tolist()
    names = [*numeric, *vocabulary["name"]]
    return model | {
        "regressors": [(name, *values) for name, values in zip(names, regressor_stats)]
    }


def _build_equations(
    history: dict, peak: float, stats: _SufficientStats
) -> tuple[Equations, np.ndarray, np.ndarray]:
    """Return one equation per observed month, plus each column's mean and std (0 if unused)."""
    is_observed = history["n_obs"] > 0
    mean = stats.fill_with_means()
    n = history["n_obs"].sum()
    weight = np.sqrt(history["n_obs"][is_observed])

    shift = stats.table(stats.a == _CONSTANT)[is_observed] / weight[:, None]
    design = weight[:, None] * (stats.levels[is_observed] - mean) + shift
    ss_within = np.maximum(
        stats.table(stats.a == stats.b)[is_observed] - shift**2, 0
    ).sum(axis=0)
    ss_between = ((design - np.outer(weight, weight @ design / n)) ** 2).sum(axis=0)
    std = np.sqrt((ss_between + ss_within) / (n - 1))
    is_used = (std > _CONSTANT_STD_THRESHOLD * np.abs(mean)) & (
        np.arange(len(std)) > _AMOUNT
    )

    scatter = None
    if ss_within[is_used].any():
        amount_products = (
            stats.table(stats.a == _AMOUNT)[is_observed] - shift[:, [_AMOUNT]] * shift
        )
        standardized = (
            table[:, is_used] / std[is_used] for table in (amount_products, shift)
        )
        scatter = RegressorScatter(
            *standardized, *stats.entries_among(is_used, is_observed, std)
        )
    y = weight * history["y"][is_observed]
    x = design[:, is_used] / std[is_used]
    equations = Equations(
        history["ds"][is_observed], weight, y, x, n, ss_within[_AMOUNT], peak, scatter
    )
    return equations, mean, std * is_used


class _SufficientStats:
    """Levels and cross-product sums by column: constant, amount, numeric regressors, indicators."""

    def __init__(self, months: dict, products: dict | None, indicator_ids: np.ndarray):
        one_hot = (months["terms"][:, :, None] == indicator_ids).any(axis=1)
        self.levels = np.column_stack(
            [np.zeros(len(one_hot)), months["levels"], one_hot]
        )
        products = products or dict.fromkeys(
            ("ds", "size", "a", "b", "total"), np.empty(0, int)
        )
        month_idx = np.searchsorted(
            months["ds"].astype(int), products["ds"].astype(int)
        )
        entries = (
            month_idx.repeat(products["size"]),
            products["a"],
            products["b"],
            products["total"],
        )
        # A fixed order makes rounding independent of how the rows were partitioned.
        order = np.lexsort(entries[:3])
        self.month, a, b, self.total = (values[order] for values in entries)

        n_numeric = self.levels.shape[1] - len(indicator_ids)
        indicator_order = np.argsort(indicator_ids)

        def decode_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            column = np.abs(terms)
            is_numeric = (-n_numeric < terms) & (terms < n_numeric)
            indicator_idx = indicator_order[
                np.searchsorted(indicator_ids[indicator_order], terms[~is_numeric])
            ]
            column[~is_numeric] = n_numeric + indicator_idx
            return column, is_numeric & (terms < 0)

        (self.a, self._a_marks), (self.b, self._b_marks) = decode_terms(
            a
        ), decode_terms(b)

    def table(self, mask: np.ndarray) -> np.ndarray:
        """Sum the entries selected by ``mask``, grouped by month and column ``b``."""
        flat_idx = self.month[mask] * self.levels.shape[1] + self.b[mask]
        totals = np.bincount(flat_idx, self.total[mask], self.levels.size)
        return totals.reshape(self.levels.shape)

    def fill_with_means(self) -> np.ndarray:
        """Impute missing values in place with the column means over all rows, and return the means.

        Rows without an amount count towards the means and are then excluded from the sums.
        """
        lacks_amount = (self.a == _AMOUNT) & self._a_marks
        is_sum = lacks_amount | (self.a == _CONSTANT)
        is_missing = np.isnan(self.levels)
        n_rows = np.maximum(
            self.table(is_sum & (self.a == self.b)).sum(axis=1, keepdims=True), 1
        )
        n_non_null = np.where(
            is_missing, 0, n_rows - self.table(is_sum & self._b_marks)
        )
        totals = n_non_null * np.nan_to_num(self.levels) + self.table(
            is_sum & ~self._b_marks
        )
        mean = totals.sum(axis=0) / np.maximum(n_non_null.sum(axis=0), 1)

        self.levels = np.where(is_missing, mean, self.levels)
        self.total = np.where(lacks_amount, 0.0, self.total)
        for column, missing_mask in ((self.a, self._a_marks), (self.b, self._b_marks)):
            self.total[missing_mask] *= (mean - self.levels)[
                self.month[missing_mask], column[missing_mask]
            ]
        return mean

    def entries_among(
        self, is_used: np.ndarray, is_observed: np.ndarray, std: np.ndarray
    ) -> tuple:
        """Return the standardised cross products in the format of :class:`RegressorScatter`.

        Entries are restricted to, and indexed within, the used columns and observed months.
        """
        mask = is_used[self.a] & is_used[self.b]
        a, b = self.a[mask], self.b[mask]
        total = self.total[mask] / (std[a] * std[b] * (1 + (a == b)))
        equation_idx, column_idx = (
            np.cumsum(flags, dtype=np.int32) - 1 for flags in (is_observed, is_used)
        )
        return equation_idx[self.month[mask]], column_idx[a], column_idx[b], total
