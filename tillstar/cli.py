"""The command line: the daily run, the dashboard's requests and the ready-made queries."""

from __future__ import annotations

import dataclasses
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import NoDataAvailableError
from tillstar.jobs.daily import DailyRun
from tillstar.jobs.serving import SalesSource, open_source
from tillstar.queries import get_all_queries
from tillstar.queries.inputs import stored
from tillstar.session import build_session
from tillstar.sources.database import Database
from tillstar.sources.files import exists
from tillstar.warehouse.changes import restore
from tillstar.warehouse.relational import DatabaseWarehouse
from tillstar.warehouse.specs import OPERATIONAL_TABLES
from tillstar.warehouse.store import Warehouse

EXIT_OK, EXIT_RUN_FAILED, EXIT_BAD_REQUEST, EXIT_NO_DATA = range(4)

Handler = Callable[[SparkSession, Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        return arguments.handler(spark or build_session(), arguments)
    except (ValueError, NoDataAvailableError) as error:
        print(error, file=sys.stderr)
        return (
            EXIT_NO_DATA
            if isinstance(error, NoDataAvailableError)
            else EXIT_BAD_REQUEST
        )


def _handle_daily(spark: SparkSession, arguments: Namespace) -> int:
    run = DailyRun(
        arguments.input,
        arguments.processed,
        _open_warehouse(spark, arguments.warehouse),
        retry_delay_seconds=arguments.retry_delay,
    )
    report = run.run()
    error = report.error and f"{type(report.error).__name__}: {report.error}"
    print(json.dumps(dataclasses.asdict(dataclasses.replace(report, error=error))))
    return EXIT_RUN_FAILED if report.error else EXIT_OK


def _handle_restore(spark: SparkSession, arguments: Namespace) -> int:
    warehouse = Warehouse(spark, arguments.warehouse)
    if warehouse.table_names():
        raise ValueError(f"there is a warehouse at {arguments.warehouse} already")
    restore(
        warehouse,
        {spec: stored(spark, arguments.data, spec) for spec in OPERATIONAL_TABLES},
    )
    return _print_rows(warehouse.create().describe())


def _handle_query(spark: SparkSession, arguments: Namespace) -> int:
    if exists(spark, arguments.output):
        raise ValueError(f"{arguments.output} exists already")
    get_all_queries()[arguments.name](spark, arguments.data).write.parquet(
        arguments.output
    )
    return EXIT_OK


def _make_request_handler(
    query_fn: Callable[[SalesSource, Namespace], DataFrame],
) -> Handler:
    def handle(spark: SparkSession, arguments: Namespace) -> int:
        warehouse = (
            _open_warehouse(spark, arguments.warehouse) if arguments.warehouse else None
        )
        return _print_rows(
            query_fn(open_source(spark, warehouse, arguments.processed), arguments)
        )

    return handle


def _print_rows(limited_df: DataFrame) -> int:
    for row in limited_df.collect():
        print(json.dumps(row.asDict(), default=str))
    return EXIT_OK


def _open_warehouse(
    spark: SparkSession, location: str
) -> Warehouse | DatabaseWarehouse:
    if location.startswith("jdbc:"):
        return DatabaseWarehouse(Database(spark, location))
    return Warehouse(spark, location)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str, handler: Handler) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        return subparser

    _add_job_commands(add_command)
    _add_request_commands(add_command)
    return parser


def _add_job_commands(
    add_command: Callable[[str, str, Handler], ArgumentParser],
) -> None:
    daily_parser = add_command(
        "daily", "take a delivery into the warehouse, or resume doing so", _handle_daily
    )
    daily_parser.add_argument(
        "--input", required=True, help="folder of the three CSV inputs"
    )
    daily_parser.add_argument(
        "--processed", required=True, help="folder for the processed datasets"
    )
    daily_parser.add_argument(
        "--warehouse", required=True, help="a folder, or a JDBC URL"
    )
    daily_parser.add_argument(
        "--retry-delay", type=float, default=60, help="seconds between attempts"
    )

    restore_parser = add_command(
        "restore",
        "start a warehouse from an exported operational store",
        _handle_restore,
    )
    restore_parser.add_argument(
        "--data", required=True, help="folder of the three oltp_ Parquet tables"
    )
    restore_parser.add_argument(
        "--warehouse", required=True, help="folder for the new warehouse"
    )

    query_parser = add_command(
        "query", "run a ready-made query and store its result", _handle_query
    )
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the Parquet tables"
    )
    query_parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )


def _add_request_commands(
    add_command: Callable[[str, str, Handler], ArgumentParser],
) -> None:
    def add_request_command(
        name: str,
        help_text: str,
        query_fn: Callable[[SalesSource, Namespace], DataFrame],
    ) -> ArgumentParser:
        subparser = add_command(name, help_text, _make_request_handler(query_fn))
        subparser.add_argument("--warehouse", help="a folder, or a JDBC URL")
        subparser.add_argument(
            "--processed", required=True, help="folder of datasets to fall back on"
        )
        return subparser

    sales_parser = add_request_command(
        "sales",
        "revenue, transactions and active users on a date",
        lambda source, arguments: source.sales_on_date(arguments.date),
    )
    dashboard_parser = add_request_command(
        "dashboard",
        "a date's totals beside the five best sellers",
        lambda source, arguments: source.dashboard(arguments.date),
    )
    trend_parser = add_request_command(
        "trend",
        "the totals of the latest sales days up to a date",
        lambda source, arguments: source.sales_trend(arguments.date, arguments.limit),
    )
    top_books_parser = add_request_command(
        "top-books",
        "the books with the highest revenue",
        lambda source, arguments: source.top_books(arguments.limit),
    )
    purchases_parser = add_request_command(
        "purchases",
        "a user's latest purchases",
        lambda source, arguments: source.purchases(
            arguments.user_id, arguments.limit
        ).orderBy("rank"),
    )
    purchases_parser.add_argument("user_id", type=int)
    for subparser in (sales_parser, dashboard_parser, trend_parser):
        subparser.add_argument("date", help="written yyyy-mm-dd")
    for parser_with_limit, default_limit in (
        (trend_parser, 365),
        (top_books_parser, 5),
        (purchases_parser, 100),
    ):
        parser_with_limit.add_argument("--limit", type=int, default=default_limit)
