"""Resumable end-to-end pipeline: load, explore and forecast."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mikomi.errors import StageFailedError
from mikomi.plans import exploration, forecast_run, loading
from mikomi.plans.forecast_run import MODE_GRAINS, RunOptions
from mikomi.session import run_concurrently
from mikomi.sources.deliveries import listing_digest
from mikomi.sources.output import Output

STAGES = ("load", "explore", "forecast")

log = logging.getLogger(__name__)


def run_all(
    shop_source: str,
    category_source: str,
    output: Output,
    options: RunOptions,
    stop_after: str | None = None,
) -> DataFrame:
    """Run any incomplete stages and return the row count of every completed output.

    On completion, a stage records its outputs in ``<stage>_manifest`` with a fingerprint of its
    dependencies: the source files, the options and the upstream stage. On restart, it is skipped
    only if all of these are unchanged. A failure raises :class:`~mikomi.errors.StageFailedError`,
    and downstream stages do not run.
    """
    load_tasks = [
        lambda: loading.load_shops(shop_source, output),
        lambda: loading.load_categories(category_source, output),
    ]
    stage_runners = {
        "load": lambda: run_concurrently(output.spark, load_tasks),
        "explore": lambda: exploration.explore(output.read("category_rows"), output),
        "forecast": lambda: forecast_run.forecast_from_rows(
            output.read("shop_rows"), output, options
        ),
    }
    sources = (shop_source, category_source)
    stage_inputs = {
        "load": lambda: [
            (source, listing_digest(output.spark, source)) for source in sources
        ],
        "explore": lambda: None,
        "forecast": lambda: asdict(options),
    }
    manifests, upstream_version = [], None
    for stage in STAGES:
        manifest = f"{stage}_manifest"
        expected_outputs = get_expected_outputs(stage, options)
        try:
            fingerprint = json.dumps(
                {"after": upstream_version, "inputs": stage_inputs[stage]()}
            )
            is_complete = _is_stage_complete(
                manifest, expected_outputs, output, fingerprint
            )
            log.info(
                "Stage '%s' %s.",
                stage,
                "is complete already" if is_complete else "starts",
            )
            if not is_complete:
                stage_runners[stage]()
        except Exception as error:
            raise StageFailedError(stage, str(error)) from error
        if missing := find_missing_outputs(stage, output, options):
            raise StageFailedError(stage, f"it did not write {', '.join(missing)}")
        if not is_complete:
            counts = _count_output_rows(stage, expected_outputs, output)
            output.write(manifest, counts.withColumn("based_on", F.lit(fingerprint)))
        manifests.append(output.read(manifest))
        if stage == stop_after:
            break
        upstream_version = _get_current_version(manifest, output)
    return reduce(DataFrame.unionByName, manifests).drop("version", "based_on")


def get_expected_outputs(stage: str, options: RunOptions) -> list[str]:
    """Return the names of the outputs that the stage must write."""
    modes = [mode for mode in MODE_GRAINS if mode in options.modes]
    return {
        "load": ["shop_rows", "category_rows"],
        "explore": ["exploration"],
        "forecast": [
            f"{mode}_{suffix}"
            for suffix in ("performance", "forecast")
            for mode in modes
        ],
    }[stage]


def find_missing_outputs(
    stage: str, output: Output, options: RunOptions = RunOptions()
) -> list[str]:
    """Return the stage's expected outputs that are missing or partially written."""
    return [
        name for name in get_expected_outputs(stage, options) if not output.has(name)
    ]


def _get_current_version(name: str, output: Output) -> str:
    return output.current(name).removeprefix(output.root)


def _is_stage_complete(
    manifest: str, expected_outputs: list[str], output: Output, fingerprint: str
) -> bool:
    """Check that the manifest matches ``fingerprint`` and exactly the current output versions."""
    if not all(map(output.has, [manifest, *expected_outputs])):
        return False
    entries = output.read(manifest).select("version", "based_on").collect()
    return set(map(tuple, entries)) == {
        (_get_current_version(name, output), fingerprint) for name in expected_outputs
    }


def _count_output_rows(stage: str, names: list[str], output: Output) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        df = (
            output.read_csv(name, "first string")
            if stage == "forecast"
            else output.read(name)
        )
        return df.agg(
            F.lit(name).alias("output_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.lit(_get_current_version(name, output)).alias("version"),
        )

    return reduce(DataFrame.unionByName, map(count_rows, names))
