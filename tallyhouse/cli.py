"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import adhoc
from tallyhouse.catalog import jobs
from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.plans import standing_reports
from tallyhouse.scratch import workspace
from tallyhouse.session import build_session
from tallyhouse.sources import layouts
from tallyhouse.sources.warehouse import Warehouse

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
    str | None: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if "as_of" in options and options["as_of"] is None:
        if options["store"]:
            parser.error(
                "--store needs --as-of, as a store remembers what each day has done"
            )
        del options["as_of"]
    run(**options)


def run(job: Callable[..., DataFrame], output: str | None, **options: object) -> None:
    """Run a job and write Parquet to a new ``output`` directory, or show a preview if unset."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {job.__name__}")
    with workspace(spark):
        result_df = job(spark, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*jobs().values(), publish_reports, sql, compact):
        add_command(subparsers, job)
    return parser


def publish_reports(
    spark: SparkSession, source: str, store: str | None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish all standing reports as views and return their row counts and control totals."""
    warehouse = Warehouse(spark, source, store)
    standing_reports.publish(warehouse, as_of)
    return standing_reports.control_totals(warehouse)


def sql(
    spark: SparkSession,
    source: str,
    store: str | None,
    query: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a Spark SQL query against the input tables, stored tables and published views."""
    return adhoc.run_query(Warehouse(spark, source, store), query, as_of)


def compact(
    spark: SparkSession,
    source: str,
    store: str | None,
    table: str,
    day_of: str | None = None,
) -> DataFrame:
    """Compact a table's files, optionally partitioning by the date of a column."""
    warehouse = Warehouse(spark, source, store)
    layouts.compact(warehouse, table, day_of)
    return warehouse.read(table)


def add_command(subparsers, job: Callable[..., DataFrame]) -> None:
    """Register a function that takes ``(spark, source, ...)`` as a subcommand."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0]
    command = subparsers.add_parser(job.__name__, help=summary, description=description)
    command.set_defaults(job=job)
    command.add_argument("--source", required=True, help="folder of input tables")
    command.add_argument(
        "--output", help="new folder for the returned rows; else some are shown"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.name == "store":
            command.add_argument(
                flag, help="folder of results; without it, nothing is kept"
            )
        elif parameter.name == "as_of":
            command.add_argument(
                flag, type=_PARSERS[datetime], help="business time, in ISO 8601"
            )
        elif parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            command.add_argument(
                flag, type=_PARSERS[parameter.annotation], required=True
            )
        elif parameter.annotation in _PARSERS:
            parse = _PARSERS[parameter.annotation]
            default = parameter.default
            command.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )
