"""Starflow CLI. Run with ``python -m starflow`` or ``spark-submit starflow/__main__.py``."""

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.times import DAY_FIRST_PATTERNS, DECLARED_PATTERNS
from starflow.model.feeds import CleaningRules
from starflow.plans.ingest import land_delivery, read_ticket_files
from starflow.plans.integrity import find_constraint_violations
from starflow.plans.loads import load_files
from starflow.plans.publishing import publish_star
from starflow.plans.reports import report_suite
from starflow.plans.schedule import load_new_deliveries, withdraw_deliveries
from starflow.session import build_session
from starflow.sources.datasets import read_feeds
from starflow.sources.jdbc import Database
from starflow.sources.table import Table
from starflow.warehouse.database import DatabaseWarehouse
from starflow.warehouse.deliveries import Period
from starflow.warehouse.load import new_load_id
from starflow.warehouse.store import open_star


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starflow").setLevel(logging.INFO)
    return args.command(spark or build_session(args.master), args) or 0


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = (args.flights, args.bookings, args.warehouse)
    load = load_files(
        spark,
        *paths,
        load_id=args.load_id,
        rules=_build_rules(args),
        strict=args.strict,
    )
    _show(load.report(), args)


def _cmd_load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    properties = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    warehouse = DatabaseWarehouse(
        Database(spark, properties.pop("url"), properties)
    ).create()
    tickets = read_ticket_files(spark, args.flights, args.bookings)
    warehouse.load(tickets, Table(spark, args.quarantine), _build_rules(args))


def _cmd_load_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = read_feeds(spark, args.data)
    period = Period(args.first, args.last)
    for load in load_new_deliveries(*feeds, args.warehouse, period, _build_rules(args)):
        _show(load.report(), args)


def _cmd_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    withdraw_deliveries(spark, args.warehouse, args.days)


def _cmd_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_star(spark, args.warehouse, args.place)


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> None:
    land_delivery(spark, args.flights, args.bookings, args.data, args.day)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(report_suite(spark, args.warehouse, args.output), args)


def _cmd_check(spark: SparkSession, args: argparse.Namespace) -> int:
    exit_code = 0
    for constraint, violations in find_constraint_violations(
        spark, args.warehouse
    ).items():
        if violations.isEmpty():
            print(f"{constraint}: sound")
        else:
            print(f"{constraint}: broken")
            _show(violations, args)
            exit_code = 1
    return exit_code


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    open_star(spark, args.warehouse).register_views()
    _show(spark.sql(args.query), args)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"output": args.output} if args.output else {}
    if args.first or args.last:
        options["period"] = Period(args.first, args.last)
    _show(args.job(spark, args.data, **options), args)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)


def _build_rules(args: argparse.Namespace) -> CleaningRules:
    patterns = DAY_FIRST_PATTERNS if args.day_first else DECLARED_PATTERNS
    return CleaningRules((*patterns, *args.time_pattern), args.guess_times)


def _resolve_job(name: str):
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"starflow.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no job {name!r}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starflow", description="Airline ticket warehouse jobs."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit was given one"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, **positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for arg_name, help_text in positional.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    feed_args = {
        "flights": "comma-separated flight file, or folder of them",
        "bookings": "semicolon-separated booking file, or folder of them",
    }
    load = add_command(
        "load",
        _cmd_load,
        "load CSV feeds into a warehouse",
        **feed_args,
        warehouse="its folder",
    )
    load.add_argument(
        "--load-id", default=new_load_id(), help="a retry does only what is left"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail if any ticket is invalid"
    )
    load_database = add_command(
        "load-database",
        _cmd_load_database,
        "load CSV feeds into a relational database",
        **feed_args,
        connection="JSON file with the JDBC url and properties such as user and password",
        quarantine="folder for invalid tickets",
    )
    load_landed = add_command(
        "load-landed",
        _cmd_load_landed,
        "load the landed deliveries that a warehouse lacks",
        data="data folder",
        warehouse="its folder",
    )
    for loader in (load, load_database, load_landed):
        loader.add_argument(
            "--day-first", action="store_true", help="for all ambiguous dates"
        )
        loader.add_argument(
            "--guess-times", action="store_true", help="if no pattern fits"
        )
        loader.add_argument(
            "--time-pattern", action="append", default=[], help="a further layout"
        )

    land = add_command(
        "land",
        _cmd_land,
        "add CSV feeds to the landed feeds",
        **feed_args,
        data="data folder",
    )
    land.add_argument("day", type=date.fromisoformat, help="day of the delivery")

    withdraw = add_command(
        "withdraw", _cmd_withdraw, "undo the load of deliveries", warehouse="its folder"
    )
    withdraw.add_argument("days", nargs="+", type=date.fromisoformat, help="their days")

    warehouse_args = {"warehouse": "warehouse or snapshot folder"}
    add_command(
        "report",
        _cmd_report,
        "publish the fifteen reports",
        **warehouse_args,
        output="their folder",
    )
    add_command(
        "check",
        _cmd_check,
        "check the model's constraints; exit 1 if broken",
        **warehouse_args,
    )
    add_command(
        "publish",
        _cmd_publish,
        "write the tables as plain Parquet",
        **warehouse_args,
        place="their folder",
    )
    add_command(
        "sql", _cmd_sql, "query the model tables", **warehouse_args, query="Spark SQL"
    )

    run = add_command("run", _cmd_run, "run any job on a data folder")
    run.add_argument(
        "job", type=_resolve_job, help="such as plans.traffic.airport_hub_rank"
    )
    run.add_argument("data", help="folder with the job's input tables")
    run.add_argument(
        "--output", help="folder for what the job writes, if it writes anything"
    )
    for period_parser in (load_landed, run):
        period_parser.add_argument(
            "--first", type=date.fromisoformat, help="first delivery day to take"
        )
        period_parser.add_argument(
            "--last", type=date.fromisoformat, help="last delivery day to take"
        )
    return parser
