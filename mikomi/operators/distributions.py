"""Summary statistics and box plot statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.operators import quantiles
from mikomi.operators.quantiles import QUARTILES
from mikomi.operators.reshaping import unpivot_numeric, append_null_row
from mikomi.session import materialize

# Features shown as box plots in the exploratory analysis.
BOX_FEATURES = ("avg_monthly_population", "rating_score", "num_seats")

_SUMMARY_COLUMNS = (
    "column_name",
    "n",
    "mean",
    "std",
    "min_value",
    *QUARTILES,
    "max_value",
)


def exact_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    long_df = unpivot_numeric(df, [], columns, "column_name").dropna()
    quartiles = quantiles.exact_quantiles(long_df, ["column_name"]).drop("n")
    return (
        _compute_moments(df, columns)
        .join(quartiles, "column_name", "left")
        .select(*_SUMMARY_COLUMNS)
    )


def approximate_summary(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Like :func:`exact_summary`, but computed in a single scan with approximate quartiles."""
    return _compute_moments(df, columns, rank_error).select(*_SUMMARY_COLUMNS)


def box_statistics(
    df: DataFrame, group_col: str, features: Sequence[str] = BOX_FEATURES
) -> DataFrame:
    """Compute exact box plot statistics per non-null group and ``feature``."""
    keys = [group_col, "feature"]
    long_df = unpivot_numeric(df, [group_col], features, "feature").dropna()
    return quantiles.compute_box_plot_stats(
        long_df, quantiles.exact_quantiles(long_df, keys), keys
    )


def summary_and_boxes(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    features: Sequence[str] = BOX_FEATURES,
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`exact_summary` and :func:`box_statistics` together, sharing their scans."""
    keys = [group_col, "feature"]
    # Box plots exclude the null group, so a null key can be used for the overall summary.
    struct_exprs = [
        f"(string(NULL), '{name}', double(`{name}`))" for name in columns
    ] + [
        f"(`{group_col}`, '{name}', nvl2(`{group_col}`, double(`{name}`), NULL))"
        for name in features
    ]
    entries = F.array(
        *(
            F.expr(e).cast("struct<g: string, f: string, v: double>")
            for e in struct_exprs
        )
    )
    long_df = df.select(F.inline(entries)).toDF(*keys, "value").dropna(subset="value")
    quartiles = quantiles.exact_quantiles(long_df, keys)
    stats = materialize(
        quantiles.compute_box_plot_stats(
            long_df, quartiles, keys, *_summary_aggregates()
        )
    )

    names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    summary = names_df.join(
        stats.filter(F.isnull(group_col)), F.expr("column_name = feature"), "left"
    )
    box_stats = stats.filter(F.isnotnull(group_col)).drop(
        "mean", "std", "min_value", "max_value"
    )
    return summary.fillna({"n": 0}).select(*_SUMMARY_COLUMNS), box_stats


def box_outliers(
    df: DataFrame,
    group_col: str,
    details: Sequence[str],
    features: Sequence[str] = BOX_FEATURES,
) -> DataFrame:
    """Return one row per feature value outside the exact IQR fences, with its ``details`` columns."""
    keys = [group_col, "feature"]
    long_df = unpivot_numeric(df, [group_col, *details], features, "feature").dropna(
        subset=[group_col, "value"]
    )
    outliers = quantiles.find_outliers(
        long_df, quantiles.exact_quantiles(long_df, keys), keys
    )
    return outliers.select(
        *keys, *details, "side", F.col("value").alias("feature_value"), "fence"
    )


def approximate_box_statistics(
    df: DataFrame, group_cols: Sequence[str], column: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute box plot statistics for ``column``, approximating only the underlying quartiles."""
    values_df = df.select(*group_cols, F.col(column).alias("value")).dropna()
    quartiles = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        *quantiles.approximate_quartiles(F.col("value"), rank_error),
    )
    return quantiles.compute_box_plot_stats(values_df, quartiles, group_cols)


def _compute_moments(
    df: DataFrame, columns: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    value = F.col("value")
    quartile_aggs = (
        quantiles.approximate_quartiles(value, rank_error) if rank_error else []
    )
    return (
        unpivot_numeric(
            append_null_row(df.select(*columns)), [], columns, "column_name"
        )
        .groupBy("column_name")
        .agg(F.count(value).alias("n"), *_summary_aggregates(), *quartile_aggs)
    )


def _summary_aggregates() -> list[Column]:
    agg_funcs = {
        "mean": F.avg,
        "std": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]
