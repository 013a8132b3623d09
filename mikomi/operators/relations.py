"""Feature relationships with the sales amount: correlations, flag effects and scatter plot data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.functions.aggregates import correlation
from mikomi.operators.ranking import sample_bucket, uniform_sample
from mikomi.operators.reshaping import append_null_row
from mikomi.schema import AMOUNT, CATEGORY, CATEGORY_FEATURES

# Scatter plot bin widths for each feature (x axis) and for the amount (y axis).
X_BIN_WIDTHS = {
    "avg_monthly_population": 5000,
    "rating_score": 0.25,
    "num_seats": 10,
    "rating_cnt": 10,
}
Y_BIN_WIDTH = 100_000
# Features plotted as a single series rather than one series per category.
UNGROUPED_FEATURES = ("rating_cnt",)

# Grouping keys for counting the rows of :func:`with_scatter_bins`, per plot and for sampling.
SCATTER_GRID_KEYS = {
    feature: (
        *([] if feature in UNGROUPED_FEATURES else [CATEGORY]),
        f"{feature}_cell",
        "y_cell",
    )
    for feature in X_BIN_WIDTHS
}
SAMPLE_BUCKET_KEYS = (CATEGORY, "bucket")

_SAMPLE_COLUMNS = (CATEGORY, "sales_date", *CATEGORY_FEATURES, AMOUNT)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each ordered pair of ``columns`` in one scan."""
    pairs = list(combinations_with_replacement(columns, 2))
    upper_triangle = _pairwise_correlations(
        append_null_row(df.select(*columns)), [], pairs
    )
    symmetric_pairs = F.array_distinct(F.array("pair", F.reverse("pair")))
    return upper_triangle.withColumn("pair", F.explode(symmetric_pairs)).select(
        F.col("pair")[0].alias("column_a"),
        F.col("pair")[1].alias("column_b"),
        "n_pairs",
        "correlation",
    )


def amount_correlations(matrix: DataFrame) -> DataFrame:
    """Return the correlations with the amount under the topic 'correlation', labeled by feature."""
    return matrix.filter(
        (F.col("column_a") == AMOUNT) & (F.col("column_b") != AMOUNT)
    ).select(
        F.lit("correlation").alias("topic"),
        F.col("column_b").alias("label"),
        F.col("n_pairs").alias("n"),
        F.col("correlation").alias("figure"),
    )


def correlation_importance(
    df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Rank each key's features by absolute correlation with the amount, compared to 6 decimals."""
    pairs = [(feature, AMOUNT) for feature in features]
    importance_df = _pairwise_correlations(
        df.filter(F.col(key).isNotNull()), [key], pairs
    ).select(
        key,
        F.col("pair")[0].alias("feature"),
        "n_pairs",
        F.abs("correlation").alias("importance"),
    )
    window = Window.partitionBy(key).orderBy(
        F.round("importance", 6).desc_nulls_last(), "feature"
    )
    return importance_df.withColumn("rank", F.row_number().over(window))


def flag_effects(df: DataFrame, key: str, flags: Mapping[str, Column]) -> DataFrame:
    """Compute on/off amount counts and means, and the ratio of the means, per key and ``flag``."""
    flag_totals = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key, *(flag.alias(name) for name, flag in flags.items()))
        .agg(F.count(AMOUNT).alias("n"), F.sum(AMOUNT).alias("total"))
    )
    states = {"on": F.col("is_on"), "off": ~F.col("is_on")}
    counts = {
        s: F.sum(F.when(cond, F.col("n")).otherwise(0)) for s, cond in states.items()
    }
    totals = {
        state: F.sum(F.when(cond, F.col("total"))) for state, cond in states.items()
    }
    return (
        flag_totals.unpivot([key, "n", "total"], list(flags), "flag", "is_on")
        .groupBy(key, "flag")
        .agg(
            *(counts[state].alias(f"n_{state}") for state in states),
            *(F.try_divide(totals[s], counts[s]).alias(f"mean_{s}") for s in states),
        )
        .withColumn("ratio", F.try_divide("mean_on", "mean_off"))
    )


def with_scatter_bins(df: DataFrame) -> DataFrame:
    """Add scatter plot bin indices and, for rows with a non-null amount, a sampling ``bucket``."""
    bins = {
        f"{name}_cell": F.floor(F.col(name) / width)
        for name, width in X_BIN_WIDTHS.items()
    }
    bins["y_cell"] = F.floor(F.col(AMOUNT) / Y_BIN_WIDTH)
    bins["bucket"] = F.when(F.isnotnull(AMOUNT), sample_bucket(_SAMPLE_COLUMNS))
    return df.withColumns(bins)


def scatter_density(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Return point counts per feature, series and bin, from ``n_rows`` by ``SCATTER_GRID_KEYS``."""

    def get_feature_density(feature: str) -> DataFrame:
        return counts[feature].select(
            F.lit(feature).alias("feature"),
            (F.lit("all") if feature in UNGROUPED_FEATURES else F.col(CATEGORY)).alias(
                "series"
            ),
            F.col(f"{feature}_cell").alias("x_cell"),
            "y_cell",
            F.col("n_rows").alias("n_points"),
        )

    return reduce(
        DataFrame.unionByName, map(get_feature_density, SCATTER_GRID_KEYS)
    ).dropna()


def scatter_sample(
    df: DataFrame, size: int = 500, counts: DataFrame | None = None
) -> DataFrame:
    """Deterministically sample rows with a non-null amount per category, adding ``n_candidates``.

    ``counts`` optionally provides precomputed ``n_rows`` grouped by ``SAMPLE_BUCKET_KEYS``.
    """
    candidates = df.dropna(subset=[CATEGORY, AMOUNT]).select(*_SAMPLE_COLUMNS)
    bucket_counts = (
        None if counts is None else counts.dropna(subset=list(SAMPLE_BUCKET_KEYS))
    )
    return uniform_sample(candidates, CATEGORY, size, counts=bucket_counts)


def _pairwise_correlations(
    df: DataFrame, group_cols: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per group and ``pair`` of column names.

    Unpivoting the pairs keeps the aggregation narrow enough for whole-stage code generation.
    """
    structs = (f"({i}, double(`{x}`), double(`{y}`))" for i, (x, y) in enumerate(pairs))
    return (
        df.select(
            *group_cols, F.expr(f"inline(array({', '.join(structs)})) AS (place, x, y)")
        )
        .groupBy(*group_cols, "place")
        .agg(
            F.regr_count("x", "y").alias("n_pairs"),
            correlation("x", "y").alias("correlation"),
        )
        .withColumn("pair", F.get(F.lit([list(pair) for pair in pairs]), "place"))
    )
