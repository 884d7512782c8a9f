"""Replay landed data through the streaming jobs, for backfills or testing.

All rows are copied unchanged to a landing folder in two batches. After each batch, the job starts
from its checkpoint, processes the available data as one micro-batch and stops. Each function
returns the job's final table and requires an ``output`` folder that no previous replay has used.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from starflow.model.feeds import BOOKINGS, FLIGHTS, Feed
from starflow.sources import files
from starflow.sources.datasets import read_archived_lines, read_feed, read_feeds
from starflow.sources.delimited import restore_files
from starflow.sources.scratch import temporary_folder
from starflow.sources.table import resolve_output_folder
from starflow.streaming import sinks
from starflow.warehouse.store import Warehouse
from starflow.warehouse.tickets import clean, pair


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each flight file exactly once as it lands, and return the cleaned rows."""
    target = _new_target_path(spark, output, "staged_flights")
    lines = read_archived_lines(spark, data_dir, FLIGHTS)
    with temporary_folder(spark, "landing") as landing_dir:
        for predicate in _build_split_predicates(
            lines.select("file_name").distinct(), "hash(file_name)"
        ):
            restore_files(lines.filter(predicate), landing_dir)
            table = sinks.ingest_flight_files(
                spark, landing_dir, target, in_parts=True
            ).catch_up()
    return table.read()


def stream_pair_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the tickets with both a flight row and a booking row, regardless of arrival order."""
    target = _new_target_path(spark, output, "paired_tickets")
    route_fields = ["origin_airport", "destination_airport"]
    flight_fields = ["record_id", "airline_code", *route_fields, "departure_datetime"]
    booking_fields = ["passenger_id", "ticket_price", "currency"]
    for flights, bookings in zip(
        _replay_shuffled(spark, data_dir, FLIGHTS, flight_fields),
        _replay_shuffled(spark, data_dir, BOOKINGS, booking_fields),
        strict=True,
    ):
        cleaned_streams = clean(flights, flight_fields), clean(bookings, booking_fields)
        table = sinks.pair_feeds(*cleaned_streams, target).catch_up()
    return table.read()


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a warehouse in ordered batches and return its facts with their dimension attributes."""
    target = _new_target_path(spark, output, "warehouse")
    flights, bookings = read_feeds(spark, data_dir)
    predicates = _build_split_predicates(flights, "row_pos")
    for tickets in _replay_batches(
        [pair(flights.filter(p), bookings.filter(p)) for p in predicates]
    ):
        sinks.load_warehouse(tickets, target).catch_up()
    warehouse = Warehouse(spark, target)
    trip_cols = ("airline_name", "origin", "destination", "departure_date")
    passenger_cols = ("passenger_id", "gender")
    facts = warehouse.label(
        warehouse.facts(), *trip_cols, *passenger_cols, "status", how="left"
    )
    return facts.select(
        "fact_key",
        "record_id",
        *trip_cols,
        "passenger_key",
        *passenger_cols,
        "status",
        "price_usd",
    )


def stream_latest_ticket(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each ticket's latest state after replaying duplicates and corrections out of order."""
    target = _new_target_path(spark, output, "current_tickets")
    for flights in _replay_shuffled(
        spark, data_dir, FLIGHTS, sinks.LATEST_TICKET_FIELDS
    ):
        table = sinks.keep_latest_tickets(flights, target).catch_up()
    return table.read()


def stream_airline_daily_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return delays and cancellations per airline and day, updated for late-arriving rows."""
    target = _new_target_path(spark, output, "daily_status")
    for flights in _replay_shuffled(
        spark, data_dir, FLIGHTS, sinks.DAILY_STATUS_FIELDS
    ):
        table = sinks.maintain_daily_status(flights, target).catch_up()
    return table.read()


def stream_revenue_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return revenue per currency over seven-day sliding windows of booking time.

    A new window starts every day at midnight.
    """
    target = _new_target_path(spark, output, "revenue_windows")
    for bookings in _replay_shuffled(
        spark, data_dir, BOOKINGS, sinks.REVENUE_WINDOW_FIELDS
    ):
        table = sinks.maintain_revenue_windows(bookings, target).catch_up()
    return table.read()


def _new_target_path(spark: SparkSession, output: str | None, name: str) -> str:
    path = f"{resolve_output_folder(spark, output, name)}/{name}"
    if files.exists(spark, path):
        raise FileExistsError(
            f"a replay into {path} would count its rows a second time"
        )
    return path


def _build_split_predicates(df: DataFrame, split_expr: str) -> list[str]:
    """Return two predicates that split all rows at the approximate median of ``split_expr``."""
    median = df.selectExpr(f"percentile_approx({split_expr}, 0.5, 100)").first()[0] or 0
    return [f"{split_expr} <= {median}", f"{split_expr} > {median}"]


def _replay_shuffled(
    spark: SparkSession, data_dir: str, feed: Feed, fields: Sequence[str]
) -> Iterator[DataFrame]:
    """Replay a feed's ``fields`` in an order independent of row position and of the other feed."""
    df = read_feed(spark, data_dir, feed).select("row_pos", "delivered_on", *fields)
    in_first_batch = f"hash(row_pos, '{feed.name}') < 0"
    return _replay_batches(
        [df.filter(in_first_batch), df.filter(f"NOT {in_first_batch}")]
    )


def _replay_batches(batches: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Append each batch to a landing folder, yielding a stream over the folder after each write."""
    spark = batches[0].sparkSession
    with temporary_folder(spark, "landing") as landing_dir:
        for batch in batches:
            batch.write.mode("append").parquet(landing_dir)
            yield spark.readStream.schema(batch.schema).parquet(landing_dir)
