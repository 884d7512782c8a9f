"""Jobs that read and audit the delivered CSV files and join them by row position."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.numbers import number, whole
from starflow.functions.text import if_present
from starflow.model.feeds import BOOKINGS, FEEDS, FIELDS, FLIGHTS, Feed
from starflow.operators.grouping import union_all
from starflow.session import run_concurrently
from starflow.sources.datasets import landing_table, read_archived_lines
from starflow.sources.delimited import (
    CsvFiles,
    extract_archive_lines,
    read_folder_lines,
    restore_files,
)
from starflow.sources.scratch import create_scratch_folder
from starflow.warehouse.tickets import pair

log = logging.getLogger(__name__)

# Declared schemas: a parser for each non-string field.
FLIGHT_TYPES = {
    "record_id": partial(whole, integer_type="BIGINT"),
    "duration_min": number,
    "delay_min": number,
}
BOOKING_TYPES = {
    "passenger_age": number,
    "ticket_price_usd_est": number,
    "bags_total": number,
    "bags_checked": number,
}

_POSITIONS_PER_DAY = 10**12


def open_files(spark: SparkSession, path: str, feed: Feed) -> CsvFiles:
    """Open a feed's CSV file or folder of CSV files."""
    return CsvFiles(read_folder_lines(spark, path), feed.separator, feed.field_names)


def open_archive(spark: SparkSession, data_dir: str, feed: Feed) -> CsvFiles:
    """Open a feed's CSV files directly from the table of archived lines."""
    lines = extract_archive_lines(read_archived_lines(spark, data_dir, feed))
    return CsvFiles(lines, feed.separator, feed.field_names)


def restore_archive(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Restore a feed's archived lines to files in a scratch folder and return its path."""
    folder = create_scratch_folder(spark, feed.name)
    restore_files(read_archived_lines(spark, data_dir, feed), folder)
    return folder


def read_typed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    parsers: Mapping[str, Callable[[str], str]],
) -> DataFrame:
    """Read a feed with a declared schema. Missing-value tokens and invalid numbers become null."""
    fields = (
        f"{parsers.get(name, if_present)(name)} AS {name}" for name in feed.field_names
    )
    return (
        open_files(spark, path, feed).rows().selectExpr("file_name", "row_no", *fields)
    )


def pair_csv_rows(flights: CsvFiles, bookings: CsvFiles) -> DataFrame:
    """Join flight and booking rows by position into raw tickets, and log both row counts."""
    feed_dfs = run_concurrently(flights.spark, [flights.rows, bookings.rows])
    count_diff = flights.row_count - bookings.row_count
    log.log(
        logging.WARNING if count_diff else logging.INFO,
        "pairing %d flight rows with %d booking rows; %d have no partner",
        flights.row_count,
        bookings.row_count,
        abs(count_diff),
    )
    return pair(*(df.drop("file_name", "row_no") for df in feed_dfs))


def read_ticket_files(
    spark: SparkSession, flights_folder: str, bookings_folder: str
) -> DataFrame:
    """Read raw tickets from the flight and booking CSV folders."""
    folders = {FLIGHTS: flights_folder, BOOKINGS: bookings_folder}
    open_tasks = [
        partial(open_files, spark, folder, feed) for feed, folder in folders.items()
    ]
    return pair_csv_rows(*run_concurrently(spark, open_tasks))


def land_delivery(
    spark: SparkSession,
    flights_folder: str,
    bookings_folder: str,
    data_dir: str,
    day: date,
) -> None:
    """Append one day's raw CSV rows to the landing tables that downstream jobs read.

    Each day has its own range of row positions, so a feed with missing rows cannot misalign other
    deliveries. The load is idempotent: rerunning a day only appends a feed that is still missing.
    """
    offset = day.toordinal() * _POSITIONS_PER_DAY
    metadata_exprs = (f"row_pos + {offset} AS row_pos", f"DATE '{day}' AS delivered_on")
    for feed, folder in {FLIGHTS: flights_folder, BOOKINGS: bookings_folder}.items():
        df = (
            open_files(spark, folder, feed)
            .rows()
            .selectExpr(*metadata_exprs, *feed.field_names)
        )
        landing_table(spark, data_dir, feed).append(df, f"delivery-{day}")


def flights_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-separated flight files, mapping columns by each file's own header."""
    return read_typed(
        spark, restore_archive(spark, data_dir, FLIGHTS), FLIGHTS, FLIGHT_TYPES
    )


def bookings_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-separated booking files, preserving decimal commas in prices."""
    return read_typed(
        spark, restore_archive(spark, data_dir, BOOKINGS), BOOKINGS, BOOKING_TYPES
    )


def csv_pair_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two feeds by row position and return their 26 string fields.

    The feeds share no join key. Past the end of the shorter feed, its fields are null.
    """
    feeds = run_concurrently(
        spark, [partial(open_archive, spark, data_dir, feed) for feed in FEEDS]
    )
    fields = (f"{if_present(name)} AS {name}" for name in FIELDS)
    return pair_csv_rows(*feeds).selectExpr("row_pos", *fields)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row count, blank lines, malformed rows, header errors and first position."""

    def audit_feed(feed: Feed) -> DataFrame:
        return (
            open_archive(spark, data_dir, feed)
            .audit()
            .selectExpr(f"'{feed.name}' AS feed", "*")
        )

    return union_all(
        run_concurrently(spark, [partial(audit_feed, feed) for feed in FEEDS])
    )
