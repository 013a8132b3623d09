"""Exploratory analysis job: builds all chart tables for the category dataset."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.operators import distributions, profile, relations
from mikomi.schema import (
    AMOUNT,
    CATEGORY,
    CATEGORY_FEATURES,
    CATEGORY_SCHEMA,
    STATION,
    numeric_columns,
)
from mikomi.session import materialize, run_concurrently
from mikomi.sources.output import Output

_GROUPINGS = {
    "calendar": profile.CALENDAR_COLUMNS,
    "station": (STATION,),
    "sample": relations.SAMPLE_BUCKET_KEYS,
    **relations.SCATTER_GRID_KEYS,
}


def explore(df: DataFrame, output: Output) -> DataFrame:
    """Publish the chart tables for ``df`` and return ``exploration``, the ranked statistics.

    These are the mean amounts by category, month, year and station, and each feature's correlation
    with the amount. ``exploration`` is written last, so it serves as the job's completion marker.

    The input is scanned six times: once each for counts and totals, sampling and correlations,
    twice for quartiles, and once for whiskers and moments.
    """
    df = df.select(CATEGORY_SCHEMA.names)

    def count_and_sample() -> dict[str, DataFrame]:
        counts = profile.grouping_set_totals(
            relations.with_scatter_bins(df), _GROUPINGS
        )
        output.write(
            "scatter_sample", relations.scatter_sample(df, counts=counts["sample"])
        )
        return counts

    correlations = relations.correlation_matrix(df, [AMOUNT, *CATEGORY_FEATURES])
    grouped_totals, matrix, (summary, box_stats) = run_concurrently(
        output.spark,
        [
            count_and_sample,
            lambda: output.write("correlation_matrix", correlations),
            lambda: distributions.summary_and_boxes(
                df, numeric_columns(CATEGORY_SCHEMA), CATEGORY
            ),
        ],
    )
    totals = grouped_totals["calendar"]
    stats_dfs = [
        profile.dimension_means(totals, profile.CALENDAR_DIMENSIONS),
        profile.dimension_means(grouped_totals["station"], {"station": STATION}),
        relations.amount_correlations(matrix),
    ]
    ranked_df = materialize(
        profile.rank_dimension_labels(reduce(DataFrame.unionByName, stats_dfs))
    )

    def filter_by_topic(name: str) -> DataFrame:
        return ranked_df.filter(F.col("topic") == name).drop("topic")

    table_builders: dict[str, Callable[[], DataFrame]] = {
        "box_statistics": lambda: box_stats,
        "numeric_summary": lambda: summary,
        "seasonal_strength": lambda: profile.seasonal_strength(totals),
        "scatter_density": lambda: relations.scatter_density(grouped_totals),
        "overview": lambda: profile.overview(totals, len(df.columns)),
        "category_counts": lambda: profile.category_counts(totals).dropna(
            subset=[CATEGORY]
        ),
        "trend_lines": lambda: profile.trend_lines(totals),
        "correlation_ranking": partial(filter_by_topic, "correlation"),
    }
    for name in (*profile.CALENDAR_DIMENSIONS, "station"):
        table_builders[f"mean_by_{name}"] = partial(filter_by_topic, name)

    def publish(name: str) -> None:
        output.write(name, table_builders[name]())

    crosstab_task = partial(
        publish_cross_table, profile.seasonal_profiles(totals), output
    )
    run_concurrently(
        output.spark,
        [crosstab_task, *(partial(publish, name) for name in table_builders)],
    )
    return output.write("exploration", ranked_df)


def publish_cross_table(profiles: DataFrame, output: Output) -> None:
    """Write ``month_by_category`` as CSV: a row per calendar month and a column per category."""
    lines = (
        profile.crosstab_csv_lines(profiles)
        .repartition(1)
        .sortWithinPartitions("line_no")
    )
    with output.new_version("month_by_category") as path:
        lines.select("line").write.text(path)
