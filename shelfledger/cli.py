"""The command line: crawl the shop, load the warehouse, follow the landing folder, and run jobs by name."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfledger.catalog import JOBS
from shelfledger.plans.crawl import Crawler
from shelfledger.plans.crawled_load import crawl_and_load
from shelfledger.plans.daily import run_daily, summarise_runs
from shelfledger.plans.database_loads import run_daily_into
from shelfledger.plans.setup import open_warehouse
from shelfledger.schemas import LISTING_FEED, WAREHOUSE_TABLES
from shelfledger.session import create_small_dataframe, start_session
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.shop import HttpClient, Pace
from shelfledger.storage.database import Database
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import temporary_steps
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming.alerts import PriceDropAlerts
from shelfledger.streaming.live_ratings import ProductRatings
from shelfledger.streaming.loads import ProductLoad, ReviewLoad, WarehouseLoad
from shelfledger.streaming.monitors import FetchHealth, OverdueDetails

STREAMS = {
    job.name: job
    for job in (
        ProductLoad,
        ReviewLoad,
        ProductRatings,
        PriceDropAlerts,
        FetchHealth,
        OverdueDetails,
    )
}

TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES}

Command = Callable[[SparkSession, argparse.Namespace], None]

_COMMON_OPTIONS = {
    "table": {"choices": TABLES},
    "--data": {"required": True, "help": "folder of the raw responses or tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--first-run": {
        "type": dt.date.fromisoformat,
        "default": dt.date.min,
        "help": "earliest run date to load",
    },
    "--last-run": {
        "type": dt.date.fromisoformat,
        "default": dt.date.max,
        "help": "latest run date to load",
    },
    "--sample": {
        "type": int,
        "help": "take only this many of each run's listed products",
    },
    "--reload": {
        "action": "store_true",
        "help": "load finished runs again, for late responses",
    },
    "--output": {"help": "new Parquet folder for the result"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.handle(
        SparkSession.getActiveSession() or start_session(options.master), options
    )


def crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch listings, details and review pages, and load them if given a warehouse. It asks only for what it lacks."""
    pace = Pace(
        batch_size=options.batch_size, pause_seconds=options.pause, lanes=options.lanes
    )
    run_date = options.run_date or dt.datetime.now(dt.UTC).date()
    rows = [(run_date, listing_id) for listing_id in options.listings]
    listings = create_small_dataframe(spark, rows, "run_date date, listing_id bigint")
    crawler = Crawler(HttpClient(**options.shop), Dataset(spark, options.data), pace)
    if options.warehouse:
        crawl_and_load(
            crawler,
            listings,
            open_warehouse(crawler.landing, options.warehouse),
            options.sample,
        )
    else:
        crawler.crawl(listings, options.sample)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the runs that a warehouse on files lacks, and show how each table grew."""
    data = Dataset(spark, options.data)
    warehouse = open_warehouse(data, options.warehouse)
    runs = run_daily(
        data,
        warehouse,
        _select_run_dates(data, options),
        sample_size=options.sample,
        reload=options.reload,
    )
    summary = summarise_runs(warehouse, runs)
    summary.show(summary.count(), truncate=False)


def load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the runs that a relational database lacks."""
    data = Dataset(spark, options.data)
    database = Database(spark, **options.database)
    run_daily_into(
        data,
        database,
        _select_run_dates(data, options),
        sample_size=options.sample,
        reload=options.reload,
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the responses that have landed since it last ran."""
    data = Dataset(spark, options.data)
    kind = STREAMS[options.stream]
    if issubclass(kind, WarehouseLoad):
        job = kind(data, open_warehouse(data, options.output))
    else:
        job = kind(data, Location(spark, options.output))
    job.start(options.files_per_batch, options.every).awaitTermination()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite each keyed table of a warehouse as one folder, and name the folders that no version needs."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in warehouse.tables:
        if isinstance(table, KeyedTable) and table.version().changes:
            table.compact()
    for folder in warehouse.leftovers():
        print(folder)


def versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the versions of a warehouse table with the loads that published them."""
    table = Warehouse(spark, options.warehouse).table(TABLES[options.table])
    for version in map(table.version, table.version_numbers()):
        print(f"{version.number}: {version.label}")


def restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish an earlier version of a warehouse table again as its newest."""
    Warehouse(spark, options.warehouse).table(TABLES[options.table]).restore(
        options.version
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job by name, and write its result or show the first rows."""
    with temporary_steps(spark):
        _write_or_show(
            JOBS[options.job](spark, options.data, **dict(options.set)), options.output
        )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the six tables, and write its result or show the first rows."""
    Dataset(spark, options.data).create_views()
    _write_or_show(spark.sql(options.query), options.output)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfledger", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that can be run by name.")

    def add(handle: Command, *shared: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handle.__name__.replace("_", "-"), help=_get_docstring_summary(handle)
        )
        command.set_defaults(handle=handle)
        for name in shared:
            command.add_argument(name, **_COMMON_OPTIONS[name])
        return command

    command = add(crawl, "--data", "--sample")
    command.add_argument(
        "listings", nargs="+", type=int, help="ids of the listings to walk"
    )
    command.add_argument(
        "--shop",
        type=_json_file,
        required=True,
        help="JSON file with urls and optional headers",
    )
    command.add_argument(
        "--run-date", type=dt.date.fromisoformat, help="default: today in UTC"
    )
    command.add_argument(
        "--warehouse", help="folder of a warehouse to load the run into"
    )
    command.add_argument(
        "--lanes", type=int, default=Pace.lanes, help="tasks that share each batch"
    )
    command.add_argument(
        "--batch-size",
        type=int,
        default=Pace.batch_size,
        help="requests of all lanes per pause",
    )
    command.add_argument(
        "--pause",
        type=float,
        default=Pace.pause_seconds,
        help="seconds that a lane pauses",
    )

    add(
        load,
        "--data",
        "--warehouse",
        "--first-run",
        "--last-run",
        "--sample",
        "--reload",
    )

    command = add(
        load_database, "--data", "--first-run", "--last-run", "--sample", "--reload"
    )
    command.add_argument(
        "--database",
        type=_json_file,
        required=True,
        help="JSON file with url and properties",
    )

    command = add(follow, "--data")
    command.add_argument("stream", choices=STREAMS)
    command.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    command.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )

    command = add(run, "--data", "--output")
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        help="a job's parameter, as name=value",
    )

    command = add(restore, "table", "--warehouse")
    command.add_argument("version", type=int)

    add(versions, "table", "--warehouse")
    add(compact, "--warehouse")
    add(sql, "--data", "--output").add_argument("query")
    return parser


def _select_run_dates(data: Dataset, options: argparse.Namespace) -> list[dt.date]:
    return [
        run_date
        for run_date in data.run_dates(LISTING_FEED)
        if options.first_run <= run_date <= options.last_run
    ]


def _json_file(path: str) -> dict:
    """Settings that may hold secrets come from a file, so that they do not show in the process list."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _setting(assignment: str) -> tuple[str, object]:
    """A parameter's name and its value: a number, a date or else text."""
    name, value = assignment.split("=", 1)
    for convert in (int, float, dt.date.fromisoformat):
        with suppress(ValueError):
            return name, convert(value)
    return name, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
