from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mikomi.errors import MissingColumnsError
from mikomi.functions.numbers import rounded, truncated
from mikomi.operators import profile
from mikomi.operators.features import prepare_features
from mikomi.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from mikomi.operators.quantiles import QUARTILES, exact_quantiles
from mikomi.operators.ranking import with_row_number, uniform_sample
from mikomi.operators.series import monthly_totals
from mikomi.operators.training import TrainingConfig
from mikomi.plans.exploration import explore, publish_cross_table
from mikomi.plans.preparation import publish_prepared_features
from mikomi.queries import baselines, exploration
from mikomi.schema import AMOUNT, CATEGORY, CITY, CUISINE, SHOP, SHOP_FEATURES
from mikomi.sources import tables
from tests.awkward_data import make_category_row, make_shop_row, write_tables
from tests.brute_force import series, table
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    read_csv_files,
    to_pandas_groups,
    to_sorted_pandas,
    get_physical_plan,
    to_records,
    rows_scanned,
)

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_quartiles_within(row, values, rank_error):
    for name, p in QUARTILES.items():
        assert (values < row[name]).mean() <= p + rank_error
        assert (values <= row[name]).mean() >= p - rank_error


@pytest.mark.parametrize("budget", [10**9, 2000, 1])
def test_lookup_join_result_is_independent_of_broadcast_threshold(spark, budget):
    key = F.when(F.col("id") < 3000, "hot").when(
        F.col("id") > 3010, F.hex(F.col("id") % 997)
    )
    facts = spark.range(9000).withColumn("key", key)
    key_counts = Counter(row["key"] for row in to_records(facts))
    settings = {
        BROADCAST_BYTES_SETTING: str(budget),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        joined = Lookup(facts.groupBy("key").count(), ["key"], "count").attach_to(facts)
        assert ("SortMergeJoin" in get_physical_plan(joined)) == (budget < 10**9)
        assert_same_rows(
            joined,
            [row | {"count": key_counts[row["key"]]} for row in to_records(facts)],
        )
        partial_lookup_df = facts.groupBy("key").count().where("count <> 6")
        for count_col in ("count", None):
            left_joined = (
                Lookup(partial_lookup_df, ["key"], count_col)
                .attach_to(facts, "left")
                .fillna({"count": 6})
            )
            assert_same_rows(left_joined, joined)


def test_lookup_size_estimate_includes_array_elements(spark):
    nested = spark.range(10).selectExpr(
        "id", "array_repeat(struct(repeat('x', 100)), 50) AS items"
    )
    assert 50_000 < Lookup(nested, ["id"]).total_bytes < 70_000


@pytest.mark.parametrize("within", [None, "group"])
def test_rows_are_numbered_across_partitions(spark, within):
    df = spark.range(5000).selectExpr("id % 7 % 3 AS `group`", "xxhash64(id) AS x")
    with configured(spark, MANY_PARTITIONS):
        numbered = to_sorted_pandas(
            with_row_number(df, [F.desc("x")], within=within), "x"
        )
    expected = (numbered.groupby(within) if within else numbered).x.rank(
        ascending=False
    )
    assert list(numbered["rank"]) == list(expected)


@pytest.mark.parametrize("max_values_to_sort", [10**6, 1])
def test_exact_quantiles_match_numpy(spark, max_values_to_sort):
    rng = np.random.default_rng(0)
    samples = {
        "normal": rng.normal(size=1001),
        "crowded": 1e9 + rng.random(500) * 1e-3,
        "copies": np.repeat([-0.0, 0.0, 3.0, 4.0], [300, 30, 333, 1]),
        "extreme": np.array([-1e300, -5e-324, 0, 5e-324, 1e-300, 1, 1e300]),
        "single": np.array([-2.5]),
    }
    probabilities = {"least": 0.0, **QUARTILES, "tail": 0.999, "most": 1.0}
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": x}) for name, x in samples.items()
    )
    actual = index_by_key(
        exact_quantiles(
            spark.createDataFrame(pdf), ["name"], probabilities, max_values_to_sort
        ),
        "name",
    )
    for name, values in samples.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert actual[name]["n"] == len(values)
        assert [actual[name][q] for q in probabilities] == pytest.approx(
            expected, rel=1e-14, abs=5e-324
        )


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    # Half of the rows are duplicates of a single row.
    df = spark.range(20000).selectExpr("'a' AS `group`", "greatest(id, 10000) AS x")
    sample = to_sorted_pandas(uniform_sample(df, "group", 500), "x")
    assert len(sample) == 500 and sample.x[sample.x > 10000].is_unique
    assert (sample.x == 10000).mean() == pytest.approx(0.5, abs=0.07)
    assert sample.equals(
        to_sorted_pandas(uniform_sample(df.orderBy(F.desc("x")), "group", 500), "x")
    )
    assert sample.equals(
        to_sorted_pandas(uniform_sample(df, "group", 500, max_rows_to_sort=1), "x")
    )


def test_scatter_sample_represents_each_category(spark, data_dir):
    samples = to_pandas_groups(
        exploration.feature_scatter_sample(spark, data_dir), CATEGORY
    )
    with_amount = table(data_dir, "category_months").dropna(subset=AMOUNT)
    candidates = dict(list(with_amount.groupby(CATEGORY)))
    assert samples.keys() == candidates.keys()
    for name, population in candidates.items():
        sample = samples[name]
        assert len(sample) == min(500, len(population)) and set(
            sample.n_candidates
        ) == {len(population)}
        columns = list(sample.columns[2:])
        sample_counts, population_counts = (
            Counter(f[columns].fillna(-1).itertuples(False))
            for f in (sample, population)
        )
        assert sample_counts <= population_counts
        for column in (AMOUNT, "sales_date"):
            points = np.sort(population[column])
            ecdfs = [
                np.sort(f[column]).searchsorted(points, "right") / len(f)
                for f in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12


def test_approximate_summary_is_within_error_bound(spark, data_dir):
    summary = index_by_key(
        exploration.approx_numeric_summary(spark, data_dir), "column_name"
    )
    assert summary.keys() == {AMOUNT, *SHOP_FEATURES}
    for column, row in summary.items():
        values = table(data_dir)[column].dropna()
        stats = [row[name] for name in ("n", "mean", "std", "min_value", "max_value")]
        assert stats == pytest.approx(
            list(values.agg(["size", "mean", "std", "min", "max"]))
        )
        assert_quartiles_within(row, values, 0.001)


def test_approximate_box_statistics_are_within_error_bound(spark, data_dir):
    actual = to_records(exploration.approx_box_statistics(spark, data_dir))
    boxes = {(row[CITY], row[CUISINE]): row for row in actual}
    expected = dict(
        list(table(data_dir).dropna(subset=AMOUNT).groupby([CITY, CUISINE])[AMOUNT])
    )
    assert boxes.keys() == expected.keys()
    for key, values in expected.items():
        box = boxes[key]
        fence_offset = 1.5 * (box["q3"] - box["q1"])
        inliers = values[
            values.between(box["q1"] - fence_offset, box["q3"] + fence_offset)
        ]
        assert (box["whisker_low"], box["whisker_high"]) == (
            inliers.min(),
            inliers.max(),
        )
        assert (box["n"], box["n_outliers"]) == (
            len(values),
            len(values) - len(inliers),
        )
        assert_quartiles_within(box, values, 0.01)


def test_distinct_shop_counts_are_exact_at_low_cardinality(spark, data_dir):
    pdf = table(data_dir).dropna(subset=[CUISINE, SHOP])
    months = pdf.ds.astype(str).str[:7]
    periods = pd.concat(
        pdf.assign(period=period) for period in (months, months.str[:4], "all")
    )
    expected = periods.groupby([CUISINE, "period"])[SHOP].agg(
        n_rows="size", n_shops="nunique"
    )
    assert_same_rows(
        exploration.approx_distinct_shops(spark, data_dir), expected.reset_index()
    )


def test_high_cardinality_shop_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(240_000).select(
        F.lit("a").alias("group"),
        F.hex(F.floor(F.col("id") / 4)).alias(SHOP),
        F.lit(2020).alias("sales_year"),
        (F.col("id") % 12 + 1).alias("sales_month"),
    )
    estimates = to_sorted_pandas(
        profile.estimate_distinct_shops(df, "group"), "period"
    ).n_shops
    assert list(estimates) == pytest.approx([60_000, *[20_000] * 12, 60_000], rel=0.05)
    for duplicated_df in (df.union(df).repartition(5), df.union(df).coalesce(1)):
        assert to_sorted_pandas(
            profile.estimate_distinct_shops(duplicated_df, "group"), "period"
        ).n_shops.equals(estimates)


def test_harmonic_fit_is_the_least_squares_solution(spark, data_dir):
    expected = []
    for name, months in series(data_dir, SHOP).items():
        month_index = np.array([ds.year * 12 + ds.month - 1 for ds in months.ds])
        if len(set(month_index % 12)) == 12:
            angle = 2 * np.pi * (month_index % 12) / 12
            design_matrix = np.column_stack(
                [
                    month_index**0,
                    month_index - month_index[0],
                    np.sin(angle),
                    np.cos(angle),
                ]
            )
            coefs = np.linalg.lstsq(design_matrix, months.y)[0]
            rmse = np.sqrt(((months.y - design_matrix @ coefs) ** 2).mean())
            stats = np.array([*coefs, np.hypot(*coefs[2:]), rmse])
            stats[np.abs(stats) < 1e-7 * months.y.abs().max()] = 0
            names = ("intercept", "slope", "sin_coef", "cos_coef", "amplitude", "rmse")
            expected.append(
                {SHOP: name, "n_months": len(months), **dict(zip(names, stats))}
            )
    assert_same_rows(
        baselines.shop_harmonic_fit(spark, data_dir), expected, tolerance=1e-8
    )


def test_whole_yen_round_half_to_even_and_never_overflow(spark):
    values = [0.5, 1.5, 2.5, -2.5, -1.9, 2.0**63, -(2.0**63), -1e19, None]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    actual = df.select(rounded("x"), truncated(F.col("x"))).collect()
    assert [row[0] for row in actual] == [0, 2, 2, -2, -2, None, -(2**63), None, None]
    assert [row[1] for row in actual] == [0, 1, 2, -2, -1, None, -(2**63), None, None]


def test_prepared_table_has_a_column_per_indicator(spark, awkward_dir, output):
    sparse = publish_prepared_features(
        tables.shop_months(spark, awkward_dir), output
    ).toPandas()
    dense = output.read("prepared").toArrow().to_pandas()
    expected = pd.concat(
        [sparse.city_indicator, sparse.cuisine_indicator]
    ).value_counts()
    indicator_counts = dense.drop(columns=sparse.columns[:-2]).sum()
    assert {"CITY_AOBA", "2_CITY_Aoba", "CITY_Aoba.1"} < set(indicator_counts.index)
    assert {
        name.removeprefix("2_"): count for name, count in indicator_counts.items()
    } == dict(expected)


def test_high_cardinality_indicators_are_written_as_columns(spark, output, tmp_path):
    rows = [make_shop_row("a", 0, float(i), city=f"{i:04d}") for i in range(5_002)]
    data_dir = write_tables(tmp_path, {"shop_months": rows})
    publish_prepared_features(tables.shop_months(spark, data_dir), output)
    dense = pq.read_table(output.current("prepared")).to_pandas().sort_values(AMOUNT)
    assert np.array_equal(
        dense.filter(like="CITY_"), np.eye(5_002, dtype=np.int8)[:, 1:]
    )


def test_sparse_option_writes_sparse_format(spark, awkward_dir, output):
    prepared = publish_prepared_features(
        tables.shop_months(spark, awkward_dir), output, sparse=True
    )
    assert_same_rows(output.read("prepared"), prepared)


def test_prepare_features_reports_missing_columns(spark, awkward_dir):
    with pytest.raises(MissingColumnsError, match="city, opening_date"):
        prepare_features(
            tables.shop_months(spark, awkward_dir).drop("opening_date", "city")
        )


def test_monthly_totals_fall_back_to_sales_date_and_reject_invalid_dates(spark):
    def collect_totals(*dates):
        schema = f"{SHOP} string, sales_date string, {AMOUNT} double"
        df = spark.createDataFrame([("a", day, 1.0) for day in dates], schema)
        return [(str(row.ds), row.y) for row in monthly_totals(df, SHOP).collect()]

    assert collect_totals("2024-02-01", "2024-02-29") == [("2024-02-01", 2.0)]
    with pytest.raises(PySparkException, match="sales_date is not a date: 2023-02-29"):
        collect_totals("2023-02-29")


@pytest.mark.parametrize(
    "changes", [{"n_lags": 0}, {"min_months": 5}, {"train_share": 1.0}]
)
def test_invalid_training_configs_are_rejected(changes):
    with pytest.raises(ValueError):
        TrainingConfig(**changes)


def test_crosstab_is_transpose_of_category_pivot(spark, awkward_dir, output):
    pivot_df = exploration.month_category_pivot(spark, awkward_dir)
    publish_cross_table(pivot_df, output)
    ((header, *lines),) = read_csv_files(output, "month_by_category")
    assert [line[0] for line in lines] == [str(month) for month in range(1, 13)]
    written = [
        {CATEGORY: name}
        | {f"month_{line[0]}": float(line[i]) if line[i] else None for line in lines}
        for i, name in enumerate(header[1:], start=1)
    ]
    assert_same_rows(written, pivot_df, tolerance=0)


def test_high_cardinality_crosstab_is_written_to_one_file(spark, output, tmp_path):
    rows = [make_category_row(f"{i:04d}", 2, float(i)) for i in range(1_001)]
    data_dir = write_tables(tmp_path, {"category_months": rows})
    publish_cross_table(exploration.month_category_pivot(spark, data_dir), output)
    ((header, *lines),) = read_csv_files(output, "month_by_category")
    assert header == ["MONTH", *(row[CATEGORY] for row in rows)] and len(lines) == 12
    assert list(map(float, lines[2])) == [3, *range(1_001)]


def test_exploration_scans_input_at_most_six_times(spark, tiny_dir, output):
    df = tables.category_months(spark, tiny_dir)
    with rows_scanned(spark, "category_months") as scans:
        explore(df, output)
    assert 0 < sum(scans) <= 6 * df.count()


def test_exploration_publishes_every_chart_table(spark, tiny_dir, output):
    explore(tables.category_months(spark, tiny_dir), output)
    for name, query in {
        "overview": exploration.category_table_overview,
        "numeric_summary": exploration.numeric_summary,
        "trend_lines": exploration.category_trend_lines,
        "scatter_sample": exploration.feature_scatter_sample,
        "scatter_density": exploration.feature_scatter_density,
        "box_statistics": exploration.box_statistics,
        "correlation_matrix": exploration.correlation_matrix,
        "seasonal_strength": exploration.seasonal_strength,
    }.items():
        assert_same_rows(output.read(name), query(spark, tiny_dir))
    expected_counts = {"mean_by_month": 12, "mean_by_year": 6, "correlation_ranking": 4}
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts
    other_tables = (
        "mean_by_category",
        "mean_by_station",
        "category_counts",
        "month_by_category",
    )
    assert all(map(output.has, other_tables))
