"""CLI with one subcommand per job. Set the master and resources through ``spark-submit``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import create_views
from stallbook.operators.merge import OnMatch
from stallbook.plans.daily import run_daily_cycle
from stallbook.plans.scheduled import Reports, load_and_refresh
from stallbook.reports.customer import CustomerReport
from stallbook.reports.incremental import IncrementalReport
from stallbook.reports.sales import CraftsmanReport, refresh_marketplace_report
from stallbook.session import build_session, release_scratch
from stallbook.sources.deliveries import DAILY_FEEDS
from stallbook.sources.feeds import FEEDS
from stallbook.sources.store import Store
from stallbook.streaming.intake import start_external_intake, start_two_table_intake
from stallbook.streaming.runner import Pace
from stallbook.streaming.totals import start_daily_sales, start_order_tracking
from stallbook.streaming.warehouse import (
    start_customer_report,
    start_sources_to_report,
    start_warehouse_load,
)
from stallbook.warehouse.load import Warehouse, load_sources
from stallbook.warehouse.repair import merge_duplicate_customers
from stallbook.warehouse.star import Star

REPORTS = {"customer": CustomerReport, "craftsman": CraftsmanReport}
STREAMS = {
    "warehouse": start_warehouse_load,
    "customer-report": start_customer_report,
    "external-intake": start_external_intake,
    "two-table-intake": start_two_table_intake,
    "order-status": start_order_tracking,
    "daily-sales": start_daily_sales,
}


def adopt(spark: SparkSession, data: str, warehouse: str) -> None:
    """Initialise a warehouse from a copy of existing star schema tables."""
    Warehouse.adopt(spark, warehouse, data).compact()


def load(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    run_time: datetime,
    on_match: OnMatch,
    feeds: Sequence[str],
) -> None:
    """Merge the sources into the warehouse."""
    selected_feeds = [feed for feed in FEEDS if feed.name in feeds]
    loaded = load_sources(spark, sources, warehouse, run_time, on_match, selected_feeds)
    loaded.load_log().filter(F.col("version") == loaded.store.version).show()


def refresh(
    spark: SparkSession,
    by: str,
    warehouse: str,
    report: str,
    as_of: datetime | None,
    rebuild: bool,
) -> None:
    """Refresh the customer or craftsman report."""
    stored_report = REPORTS[by].open(spark, report)
    _show_last_run(stored_report.refresh(Star.read(spark, warehouse), as_of, rebuild))


def marketplace(spark: SparkSession, warehouse: str, report: str) -> None:
    """Overwrite the marketplace-wide sales report."""
    refresh_marketplace_report(Star.read(spark, warehouse), report)


def run(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    report: str,
    craftsman_report: str | None,
    marketplace_report: str | None,
    run_time: datetime,
    on_match: OnMatch,
) -> None:
    """Load the sources, then refresh the reports."""
    reports = Reports(report, craftsman_report, marketplace_report)
    _show_last_run(
        load_and_refresh(spark, sources, warehouse, reports, run_time, on_match)
    )


def daily(spark: SparkSession, sources: str, warehouse: str, reports: str) -> None:
    """Load pending daily deliveries, refreshing all three reports after each one."""
    for day in run_daily_cycle(
        Warehouse.open(spark, warehouse), sources, Reports.below(reports)
    ):
        print(f"{day} loaded and reported")


def intake(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    report: str,
    daily_tables: bool,
    every: str | None,
) -> None:
    """Stream orders into the warehouse and refresh the customer report after each micro-batch."""
    feeds = DAILY_FEEDS if daily_tables else FEEDS
    stream_query = start_sources_to_report(
        spark, sources, warehouse, report, Pace(every), feeds
    )
    stream_query.awaitTermination()


def stream(
    spark: SparkSession, job: str, sources: str, location: str, every: str | None
) -> None:
    """Run a streaming job that ingests files as they arrive."""
    STREAMS[job](spark, sources, location, Pace(every)).awaitTermination()


def repair(spark: SparkSession, warehouse: str, run_time: datetime) -> None:
    """Merge duplicate customer records."""
    merged_df = merge_duplicate_customers(Warehouse.open(spark, warehouse), run_time)
    print(f"{merged_df.count()} duplicate customers removed")


def compact(spark: SparkSession, kind: str, location: str) -> None:
    """Compact the small data files of a warehouse or report."""
    {"warehouse": Warehouse, **REPORTS}[kind].open(spark, location).compact()


def unused(spark: SparkSession, location: str, keep_versions: int) -> None:
    """List folders that recent versions no longer reference. Nothing is deleted."""
    print(*Store(spark, location).unused_folders(keep_versions), sep="\n")


def query(
    spark: SparkSession, name: str, data: str, using: Sequence[str], output: str | None
) -> None:
    """Run an audit, an analysis or a model."""
    query_fn = pkgutil.resolve_name(f"stallbook.{name}")
    _write_or_show(
        query_fn(spark, data, **parse_keyword_arguments(query_fn, using)), output
    )


def sql(
    spark: SparkSession, locations: Sequence[str], statement: str, output: str | None
) -> None:
    """Run Spark SQL over stored tables, for instance to export one as plain Parquet."""
    for location in locations:
        create_views(spark, location)
    _write_or_show(spark.sql(statement), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)


def _show_last_run(report: IncrementalReport) -> None:
    report.log().filter(F.col("id") == report.store.version).show(
        truncate=False, vertical=True
    )


def moment(text: str) -> datetime:
    """Parse an ISO timestamp or ``now`` into a naive UTC datetime."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def parse_keyword_arguments(func: Callable, raw_args: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments using the type hints of ``func``."""
    parsers = {int: int, float: float, date: date.fromisoformat, datetime: moment}
    parameters = inspect.signature(func).parameters
    kwargs = {}
    for raw_arg in raw_args:
        name, _, raw_value = raw_arg.partition("=")
        if name not in parameters:
            raise ValueError(f"{func.__name__} has no parameter {name!r}")
        kwargs[name] = parsers.get(parameters[name].annotation, str)(raw_value)
    return kwargs


COMMANDS = (
    adopt,
    load,
    refresh,
    marketplace,
    run,
    daily,
    intake,
    stream,
    repair,
    compact,
    unused,
    query,
    sql,
)

# Each command parameter maps to a CLI option. Options without a default are required.
OPTIONS = {
    "data": {"help": "folder of Parquet tables, or a stored warehouse"},
    "sources": {"help": "folder of the source tables"},
    "warehouse": {"help": "location of the warehouse"},
    "report": {"help": "location of the report"},
    "craftsman_report": {
        "default": None,
        "help": "location of the craftsman report, if any",
    },
    "marketplace_report": {
        "default": None,
        "help": "location of the marketplace report, if any",
    },
    "reports": {"help": "folder below which the three reports lie"},
    "daily_tables": {
        "action": "store_true",
        "default": False,
        "help": "read the _daily tables",
    },
    "location": {"help": "location of the stored result"},
    "run_time": {
        "type": moment,
        "default": "now",
        "help": "stamp of written rows (default: now)",
    },
    "on_match": {
        "type": OnMatch,
        "choices": list(OnMatch),
        "default": OnMatch.CHANGES_ONLY,
    },
    "feeds": {
        "nargs": "+",
        "choices": [f.name for f in FEEDS],
        "default": [f.name for f in FEEDS],
    },
    "by": {"choices": list(REPORTS), "default": "customer"},
    "as_of": {"type": moment, "default": None, "help": "leave out rows stamped later"},
    "rebuild": {
        "action": "store_true",
        "default": False,
        "help": "compute everything anew",
    },
    "job": {"choices": list(STREAMS)},
    "every": {
        "default": None,
        "help": "keep running, e.g. '5 minutes'; else stop when drained",
    },
    "kind": {"choices": ["warehouse", *REPORTS]},
    "keep_versions": {"type": int, "default": 10},
    "name": {
        "help": "function below the package, e.g. analytics.loyalty.loyalty_tiers"
    },
    "using": {
        "nargs": "+",
        "default": [],
        "help": "parameters of the function, e.g. year=2023",
    },
    "locations": {
        "nargs": "+",
        "help": "locations whose tables the statement may name",
    },
    "statement": {"help": "e.g. 'describe customer_report'"},
    "output": {
        "default": None,
        "help": "new folder for the result; else the first rows are shown",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in :data:`COMMANDS`."""
    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        help="key=value, in place of a recommended setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            flag = f"--{name.replace('_', '-')}"
            settings = OPTIONS[name]
            subparser.add_argument(flag, required="default" not in settings, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(f"stallbook {command.__name__}", spark_conf)
    try:
        command(spark, **options)
    finally:
        release_scratch(spark)
