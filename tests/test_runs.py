from dataclasses import replace
from pathlib import Path

import pytest

from mikomi.errors import StageFailedError
from mikomi.models.trees import ForestParams
from mikomi.plans import exploration, full_run
from mikomi.plans.forecast_run import MODE_GRAINS, RunOptions
from mikomi.queries import runs
from mikomi.queries.exploration_sql import EXPLORATION_REPORT
from mikomi.schema import SHOP_SCHEMA
from tests import awkward_data, brute_force
from tests.support import assert_same_rows, index_by_key, to_records, sql

FAST_RUN_OPTIONS = RunOptions(horizon=2, grid=[ForestParams(n_trees=5)])


@pytest.fixture(scope="module")
def loaded_dir(awkward_dir, tmp_path_factory):
    """Write the valid records from the input files as tables and return their directory."""
    loaded = {
        "shop_months": brute_force.expected_shop_rows(
            brute_force.read_archive(awkward_dir, "shop_files")
        ),
        "category_months": brute_force.expected_category_rows(
            brute_force.read_archive(awkward_dir, "category_files")
        ),
    }
    return awkward_data.write_tables(tmp_path_factory.mktemp("loaded"), loaded)


@pytest.fixture
def sources(tiny_dir):
    return f"{tiny_dir}/shop_files.parquet", f"{tiny_dir}/category_files.parquet"


def test_trial_run_models_first_three_series_in_file_order(spark, tmp_path):
    def make_rows(shop, cuisine, months):
        return [
            awkward_data.make_shop_row(shop, m, 5.0, cuisine_cat_1=cuisine)
            for m in months
        ]

    files = {
        20: make_rows("a", "A", range(20))
        + make_rows("z", "Z", range(1, 20))
        + make_rows("b", "B", [0]),
        3: make_rows(None, None, [0])
        + make_rows("z", "Z", [0])
        + make_rows("y", "Y", [0, 1])
        + make_rows("x", "Z", [0]),
    }
    archive = [
        {"file_id": file_id, "csv_text": awkward_data.csv_text(rows, SHOP_SCHEMA.names)}
        for file_id, rows in files.items()
    ]
    data_dir = awkward_data.write_tables(tmp_path, {"shop_files": archive})
    result = runs.forecast_trial_run(spark, data_dir)
    selected_keys = {"rf_cat": "ZYA", "cat": "ZYA", "rf_shop": "zyx", "shop": "abxyz"}
    modelled_keys = {"rf_cat": "ZA", "cat": "ZYA", "rf_shop": "z", "shop": "ayz"}
    expected = [
        {
            "mode": mode,
            "series_key": key,
            "appearance": None if mode == "shop" else position,
            "status": "ok" if key in modelled_keys[mode] else "too_short",
            "forecasts": [5] * 12 if key in modelled_keys[mode] else None,
        }
        for mode, keys in selected_keys.items()
        for position, key in enumerate(keys, start=1)
    ]
    # Cuisine Z has two shops in its first month, so it is the only non-constant forecast.
    constant_df = result.filter("series_key <> 'Z'")
    assert_same_rows(constant_df, [row for row in expected if row["series_key"] != "Z"])
    assert (
        result.filter(
            "series_key = 'Z' AND appearance = 1 AND size(forecasts) = 12"
        ).count()
        == 2
    )


def test_restart_reruns_only_incomplete_and_downstream_stages(output, sources):
    def count_versions():
        return [
            len(list(output.versions(n)))
            for n in ("shop_rows", "exploration", "cat_forecast")
        ]

    first = index_by_key(
        full_run.run_all(*sources, output, FAST_RUN_OPTIONS), "output_name"
    )
    assert (
        index_by_key(
            full_run.run_all(*sources, output, FAST_RUN_OPTIONS), "output_name"
        )
        == first
    )
    assert count_versions() == [1, 1, 1]
    Path(output.current("exploration"), "_SUCCESS").unlink()
    assert full_run.find_missing_outputs("explore", output) == ["exploration"]
    assert (
        index_by_key(
            full_run.run_all(*sources, output, FAST_RUN_OPTIONS), "output_name"
        )
        == first
    )
    assert count_versions() == [1, 1, 2]


def test_restart_detects_changed_options_and_new_files(output, sources, tmp_path):
    def write_shop_csv(shop):
        rows = [awkward_data.make_shop_row(shop, month, 5.0) for month in range(3)]
        (tmp_path / "inbox").mkdir(exist_ok=True)
        text = awkward_data.csv_text(rows, SHOP_SCHEMA.names)
        (tmp_path / "inbox" / f"{shop}.csv").write_bytes(text.encode())

    def run(horizon):
        options = replace(FAST_RUN_OPTIONS, horizon=horizon, modes=["shop"])
        counts = full_run.run_all(str(tmp_path / "inbox"), sources[1], output, options)
        n_forecasts = index_by_key(counts, "output_name")["shop_forecast"]["n_rows"]
        return n_forecasts, len(list(output.versions("shop_rows")))

    write_shop_csv("a")
    assert [run(2), run(24)] == [(2, 1), (24, 1)]
    write_shop_csv("b")
    assert run(24) == (48, 2)


def test_failed_stage_is_reported_and_aborts_run(output, sources, tmp_path):
    with pytest.raises(StageFailedError, match="Stage 'load' failed: Nothing found"):
        full_run.run_all(
            sources[0], str(tmp_path / "nowhere"), output, FAST_RUN_OPTIONS
        )
    assert not output.has("exploration") and not output.has("results")


def test_stage_fails_when_output_is_missing(output, sources, monkeypatch):
    monkeypatch.setattr(exploration, "explore", lambda rows, output: None)
    with pytest.raises(
        StageFailedError, match="Stage 'explore' failed: it did not write exploration"
    ):
        full_run.run_all(*sources, output, FAST_RUN_OPTIONS)
