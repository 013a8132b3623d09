"""Load, explore and forecast monthly restaurant sales."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mikomi.errors import MikomiError
from mikomi.operators.series import HORIZON, N_LAGS, monthly_totals
from mikomi.plans import exploration, forecast_run, full_run, loading, refresh
from mikomi.queries.catalog import all_queries
from mikomi.schema import CATEGORY_SCHEMA, SHOP, SHOP_REPORT_SCHEMA, SHOP_SCHEMA
from mikomi.session import build_session
from mikomi.sources.output import Output
from mikomi.sources.tables import read_table
from mikomi.streaming import ingest, reports, rows
from mikomi.streaming.runner import FILES_PER_BATCH, read_parquet_stream

# Streaming jobs on Parquet files, with the schema that they read.
_STREAMS = {
    "monthly-totals": (rows.keep_monthly_totals, SHOP_SCHEMA),
    "category-profile": (rows.keep_category_profile, CATEGORY_SCHEMA),
    "latest-reports": (reports.keep_latest_reports, SHOP_REPORT_SCHEMA),
    "report-arrivals": (reports.keep_report_arrivals, SHOP_REPORT_SCHEMA),
}
# Streaming jobs on reports that start from the booked history.
_STREAMS_WITH_HISTORY = {
    "next-month-forecast": reports.keep_next_month_forecast,
    "forecast-accuracy": reports.keep_forecast_accuracy,
}
_INPUT_PATH_HELP = "a CSV file, a folder of them, or a .parquet archive of them"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mikomi").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MikomiError as error:
        print(f"mikomi: {error}", file=sys.stderr)
        return 1
    return 0


def _load(arguments: argparse.Namespace) -> None:
    """Load delivered CSV files into a typed table, setting faulty ones aside."""
    load = loading.load_shops if arguments.kind == "shops" else loading.load_categories
    print(f"Loaded {load(arguments.input, _create_output(arguments)).count()} rows.")


def _explore(arguments: argparse.Namespace) -> None:
    """Load category files and publish the tables behind the exploration charts."""
    output = _create_output(arguments)
    ranked = exploration.explore(
        loading.load_categories(arguments.input, output), output
    )
    ranked.filter("rank <= 5").orderBy("topic", "rank").show(25, truncate=40)


def _forecast(arguments: argparse.Namespace) -> None:
    """Load shop files and forecast every cuisine and shop with both model families."""
    output = _create_output(arguments)
    options = _build_run_options(arguments)
    results = forecast_run.forecast_from_files(arguments.input, output, options)
    results.dropna(subset=["forecasts"]).groupBy("mode").count().orderBy("mode").show()


def _predict(arguments: argparse.Namespace) -> None:
    """Forecast another horizon from whichever models earlier runs left, without fitting again."""
    outlook = forecast_run.forecast_from_models(
        _create_output(arguments), arguments.horizon
    )
    print(f"Published {outlook.count()} forecasts.")


def _run(arguments: argparse.Namespace) -> None:
    """Load, explore and forecast; on the same output again, resume where the run stopped."""
    sources = (arguments.shops, arguments.categories)
    options = _build_run_options(arguments)
    counts = full_run.run_all(
        *sources, _create_output(arguments), options, arguments.stop_after
    )
    counts.show(truncate=False)


def _refresh(arguments: argparse.Namespace) -> None:
    """Apply reports to the stored series, lags and forecasts, building them first if need be."""
    output = _create_output(arguments)
    new_reports = read_table(output.spark, arguments.reports, SHOP_REPORT_SCHEMA)
    if not refresh.series_table(output).exists():
        refresh.init_series_table(_read_history(output.spark, arguments), output)
    refresh.refresh_all(new_reports, output).groupBy("action").count().orderBy(
        "action"
    ).show()


def _watch(arguments: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    output = _create_output(arguments)
    job = arguments.job
    every = arguments.every
    spark = output.spark
    folder = arguments.input
    batch = arguments.files_per_batch
    if job in _STREAMS:
        keep, schema = _STREAMS[job]
        keep(read_parquet_stream(spark, folder, schema, batch), output, every)
    elif job in _STREAMS_WITH_HISTORY:
        stream = read_parquet_stream(spark, folder, SHOP_REPORT_SCHEMA, batch)
        _STREAMS_WITH_HISTORY[job](
            stream, _read_history(spark, arguments), output, every
        )
    else:
        ingest.ingest_shop_files(folder, output, every, batch)


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of stored tables."""
    spark = build_session()
    result = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result = Output(spark, arguments.output).write(arguments.name, result)
    result.show()


def _list(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query)}")


def _create_output(arguments: argparse.Namespace) -> Output:
    return Output(build_session(), arguments.output)


def _read_history(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if not arguments.history:
        raise MikomiError(
            "This job starts from booked shop rows. Name their table with --history."
        )
    return monthly_totals(read_table(spark, arguments.history, SHOP_SCHEMA), SHOP)


def _build_run_options(arguments: argparse.Namespace) -> forecast_run.RunOptions:
    return forecast_run.RunOptions(
        horizon=arguments.horizon,
        n_lags=arguments.lags,
        trial=arguments.trial,
        analyze_features=arguments.analyze_features,
        modes=arguments.modes,
        features=arguments.features,
        trend_first=arguments.trend_first,
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    publishing = argparse.ArgumentParser(add_help=False)
    publishing.add_argument(
        "--output", required=True, help="folder in which to publish the tables"
    )
    history = argparse.ArgumentParser(add_help=False)
    history.add_argument(
        "--history", help="Parquet table of booked shop rows to start from"
    )
    models = argparse.ArgumentParser(add_help=False)
    models.add_argument(
        "--horizon", type=_positive, default=HORIZON, help="months to forecast"
    )
    models.add_argument(
        "--lags", type=_positive, default=N_LAGS, help="lags that the forests get"
    )
    models.add_argument(
        "--trial",
        action="store_true",
        help="limit all modes but 'shop' to the first three series",
    )
    models.add_argument(
        "--analyze-features",
        action="store_true",
        help="also rank features by correlation",
    )
    modes = list(forecast_run.MODE_GRAINS)
    models.add_argument(
        "--modes", nargs="+", choices=modes, default=modes, help="what to run"
    )
    models.add_argument(
        "--features",
        nargs="*",
        metavar="NAME",
        help="forests' inputs and shops' regressors",
    )
    models.add_argument(
        "--trend-first",
        action="store_true",
        help="fit shops' trends before their regressors",
    )

    parser = argparse.ArgumentParser(prog="mikomi", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=command)
        return added

    load = add(_load, publishing)
    load.add_argument("kind", choices=["shops", "categories"])
    for command in (
        load,
        add(_explore, publishing),
        add(_forecast, publishing, models),
    ):
        command.add_argument("--input", required=True, help=_INPUT_PATH_HELP)

    predict = add(_predict, publishing)
    predict.add_argument(
        "--horizon", type=_positive, required=True, help="months to forecast"
    )

    run = add(_run, publishing, models)
    run.add_argument("--shops", required=True, help=_INPUT_PATH_HELP)
    run.add_argument("--categories", required=True, help=_INPUT_PATH_HELP)
    run.add_argument("--stop-after", choices=full_run.STAGES)

    update = add(_refresh, publishing, history)
    update.add_argument(
        "--reports", required=True, help="Parquet table of shop reports"
    )

    watch = add(_watch, publishing, history)
    watch.add_argument("job", choices=["shop-files", *_STREAMS, *_STREAMS_WITH_HISTORY])
    watch.add_argument(
        "--input", required=True, help="folder in which the files arrive"
    )
    watch.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )
    watch.add_argument("--files-per-batch", type=_positive, default=FILES_PER_BATCH)

    query = add(_query)
    query.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder of stored tables, or a load's output"
    )
    query.add_argument("--output", help="folder in which to publish the result")

    add(_list)
    return parser
