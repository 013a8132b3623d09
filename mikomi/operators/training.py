"""Prepare training data from monthly series: filtering, time-based splits, CV folds and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.operators.series import N_LAGS, series_window, lag_column_names, with_lags
from mikomi.schema import AMOUNT, SHOP_FEATURES, numeric_columns

# A stddev up to this fraction of the mean is treated as floating-point noise in a constant column.
_CONSTANT_STDDEV_THRESHOLD = 1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for converting a series into a supervised learning dataset.

    A month is usable if it has ``n_lags`` earlier months and a non-null mean for all ``features``.
    A series needs ``min_months`` usable months; the first ``train_share`` form the training set.
    """

    features: tuple[str, ...] = SHOP_FEATURES
    n_lags: int = N_LAGS
    min_months: int = 10
    train_share: float = 0.8
    n_folds: int = 5

    def __post_init__(self):
        if self.n_lags < 1:
            raise ValueError("n_lags must be at least 1")
        if (
            not 2
            <= self.n_folds
            <= int(self.min_months * self.train_share)
            < self.min_months
        ):
            raise ValueError(
                "the shortest series must fill every fold and leave a test month"
            )

    def restricted_to(self, df: DataFrame) -> TrainingConfig:
        """Return a copy with only the features that are numeric columns in ``df``.

        The amount is excluded because its monthly mean would leak the target.
        """
        numeric_cols = set(numeric_columns(df.schema)) - {AMOUNT}
        valid_features = dict.fromkeys(
            name for name in self.features if name in numeric_cols
        )
        return replace(self, features=tuple(valid_features))

    @property
    def lags(self) -> list[str]:
        """Names of the lag columns, most recent first."""
        return lag_column_names(self.n_lags)

    @property
    def inputs(self) -> list[str]:
        """Names of the model's input columns, in order."""
        return [*self.lags, *self.features]

    @property
    def next_inputs(self) -> list[str]:
        """Names of the columns that become the next month's ``inputs``."""
        return ["y", *self.lags[:-1], *self.features]


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def filter_usable_months(
    series: DataFrame, key: str, config: TrainingConfig
) -> DataFrame:
    """Add lag columns and drop months with a null lag or feature mean."""
    return with_lags(series, key, config.n_lags).dropna(subset=config.inputs)


def check_eligibility(series: DataFrame, key: str, config: TrainingConfig) -> DataFrame:
    """Return each series' eligibility ``status``: 'ok', 'too_short' or 'missing_features'."""
    is_usable = F.forall(F.array(*config.inputs), lambda value: value.isNotNull())
    counts = (
        with_lags(series, key, config.n_lags)
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.count_if(is_usable).cast("int").alias("n_usable"),
        )
    )
    status = (
        F.when(F.col("n_usable") >= config.min_months, "ok")
        .when(F.col("n_months") < config.n_lags + config.min_months, "too_short")
        .otherwise("missing_features")
    )
    return counts.withColumn("status", status)


def get_skipped_series(
    series: DataFrame, key: str, config: TrainingConfig
) -> DataFrame:
    """Return the series excluded by :func:`split_train_test`, with month counts and the reason."""
    return check_eligibility(series, key, config).filter(F.col("status") != "ok")


def split_train_test(series: DataFrame, key: str, config: TrainingConfig) -> DataFrame:
    """Split the usable months of each eligible series chronologically into train and test sets.

    ``is_train`` marks the earlier months. ``fold`` assigns them to contiguous, zero-indexed
    cross-validation folds, larger folds first, and is null for test months.
    """
    full_window = series_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = filter_usable_months(series, key, config).withColumns(
        {
            "n_usable": F.count("*").over(full_window),
            "place": F.row_number().over(series_window(key)),
        }
    )
    is_train = F.col("place") <= F.floor(F.col("n_usable") * config.train_share)
    fold_number = F.ntile(config.n_folds).over(
        Window.partitionBy(key, "is_train").orderBy("ds")
    )
    return (
        numbered_df.filter(F.col("n_usable") >= config.min_months)
        .select(key, "ds", "y", *config.inputs, is_train.alias("is_train"))
        .withColumn("fold", F.when(F.col("is_train"), fold_number - 1))
    )


def scaler_aggregates(
    columns: Sequence[str], damp_constants: bool = False
) -> list[Column]:
    """Return aggregate expressions for a series' ``center`` and ``scale`` arrays over ``columns``.

    These are the mean and population standard deviation of the training months. A constant column
    has scale 1, or ``max(abs(mean), 1)`` with ``damp_constants``, which keeps the rounding error of
    large constants negligible.
    """
    train_exprs = [f"if(is_train, `{column}`, NULL)" for column in columns]
    center = F.array(*(F.expr(f"avg({expr})") for expr in train_exprs))
    stddevs = F.array(*(F.expr(f"stddev_pop({expr})") for expr in train_exprs))

    def compute_scale(mean: Column, stddev: Column) -> Column:
        fallback = F.greatest(F.abs(mean), F.lit(1.0)) if damp_constants else 1.0
        return F.when(
            stddev > _CONSTANT_STDDEV_THRESHOLD * F.abs(mean), stddev
        ).otherwise(fallback)

    return [
        center.alias("center"),
        F.zip_with(center, stddevs, compute_scale).alias("scale"),
    ]


def standardized(inputs: Column) -> Column:
    """Standardize the ``inputs`` array using the row's :func:`scaler_aggregates` columns."""
    return F.transform(
        inputs, lambda value, i: (value - F.get("center", i)) / F.get("scale", i)
    )


def build_forecast_inputs(
    series: DataFrame, key: str, config: TrainingConfig
) -> DataFrame:
    """Build the model inputs for ``next_ds``, the month after each series' last usable month."""
    shifted_cols = (
        F.col(old).alias(new) for old, new in zip(config.next_inputs, config.inputs)
    )
    latest_df = (
        filter_usable_months(series, key, config)
        .groupBy(key)
        .agg(
            F.max("ds").alias("last_ds"),
            F.max_by(F.struct(*shifted_cols), "ds").alias("inputs"),
        )
    )
    return latest_df.select(
        key, "last_ds", F.add_months("last_ds", 1).alias("next_ds"), "inputs.*"
    )
