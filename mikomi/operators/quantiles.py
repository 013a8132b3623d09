"""Exact and approximate quartiles and box plot statistics per group.

All operators take a long-format DataFrame with group ``keys`` and a non-null double ``value``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mikomi.operators.lookup import Lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
MAX_VALUES_TO_SORT = 4_000_000

# Histogram bins per power of two, coarse then fine. Doubles span about 2^12 power-of-two ranges
# with 2^52 values each, so no histogram or final sort has more than a few million rows per
# bin.
_HISTOGRAM_RESOLUTIONS = (2.0**8, 2.0**30)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    max_values_to_sort: int = MAX_VALUES_TO_SORT,
) -> DataFrame:
    """Compute each group's count ``n`` and quantiles, linearly interpolated at p * (n - 1).

    Spark's ``percentile`` collects a group's distinct values in one task. This builds a histogram
    instead and searches only the bins that contain the target positions. A bin with one distinct
    value is already resolved, and a bin too large to sort is split by a finer histogram. This takes
    two or three scans and shuffles only counts and the few remaining values.
    """
    probabilities = list(quantiles.values())
    has_multiple_values = F.col("least") < F.col("greatest")
    candidates = df.select(*keys, "value", F.lit(0).cast("bigint").alias("before"))
    resolved_bins = []
    for resolution in _HISTOGRAM_RESOLUTIONS:
        binned_df = candidates.withColumn(
            "cell", _histogram_bin(F.col("value"), resolution)
        )
        target_bins = Lookup(
            _find_quantile_bins(binned_df, keys, probabilities), [*keys, "cell"], "rows"
        )
        resolved_bins.append(
            target_bins.table.filter(~has_multiple_values).drop("cell")
        )
        candidates = target_bins.attach_to(
            binned_df.select(*keys, "value", "cell")
        ).filter(has_multiple_values)
        if target_bins.table.filter(
            has_multiple_values & (F.col("rows") > max_values_to_sort)
        ).isEmpty():
            break
    binned_by_value = candidates.withColumn("cell", F.col("value"))
    resolved_bins.append(
        _find_quantile_bins(binned_by_value, keys, probabilities).drop("cell")
    )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("n") - 1)
        low = F.max(F.when(_bin_contains(F.floor(position)), F.col("least")))
        high = F.max(F.when(_bin_contains(F.ceil(position)), F.col("least")))
        return low + (high - low) * (position - F.floor(position))

    grouped = reduce(DataFrame.unionByName, resolved_bins).groupBy(*keys, "n")
    return grouped.agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def approximate_quartiles(value: Column, rank_error: float) -> list[Column]:
    """Return quartile aggregates with a relative rank error of at most ``rank_error``."""
    percentiles = F.percentile_approx(
        value, list(QUARTILES.values()), round(2 / rank_error)
    )
    return [
        F.get(percentiles, index).alias(name) for index, name in enumerate(QUARTILES)
    ]


def with_fences(df: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to its group's ``n``, quartiles, ``fence_low`` and ``fence_high``."""
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = quartiles.withColumns(
        {
            "fence_low": F.col("q1") - fence_offset,
            "fence_high": F.col("q3") + fence_offset,
        }
    )
    return Lookup(fences, keys, "n").attach_to(df)


def compute_box_plot_stats(
    df: DataFrame, quartiles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the quartiles, whiskers, outlier count and any ``extra_aggs`` per group.

    Each whisker ends at the most extreme value within the fences, but never inside the box.
    """
    is_inlier = F.col("value").between(F.col("fence_low"), F.col("fence_high"))
    inlier = F.when(is_inlier, F.col("value"))
    return (
        with_fences(df, quartiles, keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.least(F.min(inlier), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier), "q3").alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
            *extra_aggs,
        )
    )


def find_outliers(
    df: DataFrame, quartiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows outside their group's fences, with the ``side`` and ``fence`` exceeded."""
    is_low = F.col("value") < F.col("fence_low")
    is_high = F.col("value") > F.col("fence_high")
    return (
        with_fences(df, quartiles, keys)
        .filter(is_low | is_high)
        .select(
            *df.columns,
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("fence_low"))
            .otherwise(F.col("fence_high"))
            .alias("fence"),
        )
    )


def _histogram_bin(value: Column, resolution: float) -> Column:
    """Return a non-decreasing log-scale bin index. The smallest positive double is 2^-1074."""
    magnitude = F.ceil((F.log2(F.abs(value)) + 1075) * resolution)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _find_quantile_bins(
    binned_df: DataFrame, keys: Sequence[str], probabilities: list[float]
) -> DataFrame:
    """Return the bins containing a quantile position, with size ``rows`` and offset ``before``."""
    parent_keys = [
        column for column in (*keys, "before", "n") if column in binned_df.columns
    ]
    parent_window = Window.partitionBy(*parent_keys)
    bins = binned_df.groupBy(*parent_keys, "cell").agg(
        F.count("*").alias("rows"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    if "n" not in parent_keys:
        bins = bins.withColumn("n", F.sum("rows").over(parent_window))
    bin_offset = F.sum("rows").over(parent_window.orderBy("cell")) - F.col("rows")
    positions = [probability * (F.col("n") - 1) for probability in probabilities]
    target_ranks = F.array(*map(F.floor, positions), *map(F.ceil, positions))
    return bins.withColumn("before", F.col("before") + bin_offset).filter(
        F.exists(target_ranks, _bin_contains)
    )


def _bin_contains(position: Column) -> Column:
    return (F.col("before") <= position) & (position < F.col("before") + F.col("rows"))
