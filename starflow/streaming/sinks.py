"""Streaming jobs. Each takes input streams and a target folder and returns an unstarted job.

Each micro-batch is written as a commit labelled with its batch id, so replaying a batch after a
failure is idempotent. The checkpoint is stored inside the target to keep the two in sync. No job
uses a watermark: feed rows arrive months out of order, and late data must not be dropped.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from starflow.functions.sums import rounded_total, total
from starflow.model.feeds import FLIGHTS, LATE_AFTER_DAYS
from starflow.model.star import FACT
from starflow.operators.grouping import aggregate
from starflow.operators.joins import merge_join, required_task_count
from starflow.sources.delimited import CsvFiles, scan_text
from starflow.sources.scratch import materialize, temporary_folder
from starflow.sources.table import Table
from starflow.warehouse.load import Load, compact_if_fragmented
from starflow.warehouse.store import Warehouse
from starflow.warehouse.tickets import clean

# The raw feed fields that these jobs read.
LATEST_TICKET_FIELDS = ("record_id", "status", "departure_datetime", "delay_min")
DAILY_STATUS_FIELDS = ("airline_code", "departure_datetime", "status", "delay_min")
REVENUE_WINDOW_FIELDS = ("currency", "booking_datetime", "ticket_price")

# Maximum number of row_pos ranges that a batch scans for unpaired rows.
_POSITION_RANGES = 32


class StreamingJob(NamedTuple):
    """A stream ``writer`` that can be started with any trigger, and its output ``table``."""

    writer: DataStreamWriter
    table: Table

    def catch_up(self) -> Table:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.table


def ingest_flight_files(
    spark: SparkSession, landing_folder: str, target: str, in_parts: bool = False
) -> StreamingJob:
    """Clean incoming flight files and append their rows to a table. Files must land complete."""
    fields = [StructField(field.name, field.type) for field in FLIGHTS.fields]
    staging = Table(
        spark, target, StructType([StructField("file_name", StringType()), *fields])
    )

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_folder(spark, "ingest") as scratch:
            files = CsvFiles(batch_df, FLIGHTS.separator, FLIGHTS.field_names, scratch)
            staging.append(
                clean(files.rows(), FLIGHTS.field_names, keep=["file_name"]), label
            )

    lines = scan_text(spark.readStream, landing_folder, in_parts)
    return StreamingJob(_build_stream_writer(lines, target, ingest_batch), staging)


def pair_feeds(flights: DataFrame, bookings: DataFrame, target: str) -> StreamingJob:
    """Join the feeds on ``row_pos`` and append each ticket as soon as both sides have arrived.

    Without a watermark, a stream-stream join would keep every row in state indefinitely. This job
    stores only unpaired rows (see :func:`read_unpaired_rows`). Each batch reads those within its
    own ``row_pos`` ranges, and writes only new unpaired rows and tombstones for matched ones. The
    task count scales with batch size, so task size stays bounded.
    """

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr("row_pos", f"struct(* EXCEPT (row_pos)) AS {name}")

    stream_df = nest_columns(flights, "flight").unionByName(
        nest_columns(bookings, "booking"), True
    )
    tickets = Table(stream_df.sparkSession, target)
    unpaired = _get_unpaired_table(stream_df.sparkSession, target, stream_df.schema)

    def pair_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_folder(tickets.spark, "pairing") as scratch:
            incoming = materialize(batch_df, scratch)
            candidates = materialize(
                _drop_tombstones(unpaired).filter(_build_position_filter(incoming)),
                scratch,
            )
            combined = incoming.unionByName(candidates)
            flight_rows = combined.filter("flight IS NOT NULL").drop("booking")
            booking_rows = combined.filter("booking IS NOT NULL").drop("flight")
            join = partial(
                merge_join, key="row_pos", tasks=required_task_count(combined)
            )
            pairs = join(flight_rows, booking_rows, how="inner")
            # Commit tickets first so a replay between the commits still sees the old unpaired rows.
            paired = tickets.append(
                pairs.select("row_pos", "flight.*", "booking.*"), label
            )
            unmatched = join(incoming, paired.select("row_pos"), how="anti")
            tombstones = join(
                candidates.select("row_pos"), paired.select("row_pos"), how="semi"
            )
            changes = unmatched.unionByName(tombstones, allowMissingColumns=True)
            unpaired.append(changes.sortWithinPartitions("row_pos"), label)
        if unpaired.is_fragmented():
            unpaired.replace(_drop_tombstones(unpaired).orderBy("row_pos"))

    return StreamingJob(_build_stream_writer(stream_df, target, pair_batch), tickets)


def read_unpaired_rows(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows that :func:`pair_feeds` buffers for a target until their match arrives."""
    return _drop_tombstones(_get_unpaired_table(spark, target))


def load_warehouse(tickets: DataFrame, target: str) -> StreamingJob:
    """Load each batch of raw tickets into a warehouse: quarantine, new members, then facts.

    Dimensions are compacted into hash buckets, so a small batch reads only the buckets it needs.
    """
    warehouse = Warehouse(tickets.sparkSession, target).create()

    def load_batch(batch_df: DataFrame, label: str) -> None:
        Load(warehouse, label).run(batch_df)
        compact_if_fragmented(warehouse)

    return StreamingJob(
        _build_stream_writer(tickets, target, load_batch), warehouse.table(FACT.table)
    )


def keep_latest_tickets(flights: DataFrame, target: str) -> StreamingJob:
    """Maintain each ticket's latest version (by ``row_pos``, not arrival) and occurrence count.

    Versions are merged in Spark's keyed state, so a batch updates only the tickets it contains
    and never reads the table. Use the RocksDB state store, as ``build_session`` does.
    """
    cleaned = clean(flights, LATEST_TICKET_FIELDS, keep=["row_pos", "delivered_on"])
    version = "struct(row_pos AS last_pos, upper(status) AS status, departure_datetime, delay_min)"
    merged = aggregate(
        cleaned.filter("record_id IS NOT NULL"),
        ["record_id"],
        f"max_by({version}, row_pos) AS last",
        "count(*) AS times_seen",
        "min(delivered_on) AS first_delivered_on",
    )
    latest = merged.select("record_id", "last.*", "times_seen", "first_delivered_on")
    return _upsert_aggregates(latest, target, key=["record_id"])


def maintain_daily_status(flights: DataFrame, target: str) -> StreamingJob:
    """Maintain delay, cancellation and late-row metrics per airline and departure date."""
    cleaned = clean(flights, DAILY_STATUS_FIELDS, keep=["delivered_on"])
    with_date = cleaned.selectExpr("*", "date(departure_datetime) AS departure_date")
    daily_status = aggregate(
        with_date.dropna(subset=["airline_code", "departure_date"]),
        ["upper(airline_code) AS airline_code", "departure_date"],
        "count(*) AS tickets",
        "count_if(upper(status) = 'DELAYED') AS delayed",
        "count_if(upper(status) = 'CANCELLED') AS cancelled",
        "avg(if(delay_min > 0, delay_min, NULL)) AS avg_delay_min",
        f"count_if(datediff(delivered_on, departure_date) > {LATE_AFTER_DAYS}) AS late_rows",
    )
    return _upsert_aggregates(
        daily_status, target, key=["airline_code", "departure_date"]
    )


def maintain_revenue_windows(bookings: DataFrame, target: str) -> StreamingJob:
    """Maintain ticket counts and revenue per currency and 7-day sliding window of booking time."""
    cleaned = clean(bookings, REVENUE_WINDOW_FIELDS, keep=())
    windows = aggregate(
        cleaned.dropna(subset=["currency", "booking_datetime"]),
        [
            "upper(currency) AS currency",
            "window(booking_datetime, '7 days', '1 day') AS week",
        ],
        "count(*) AS tickets",
        f"{rounded_total(total('ticket_price'))} AS revenue",
    )
    revenue = windows.selectExpr(
        "currency", "date(week.start) AS window_start", "tickets", "revenue"
    )
    return _upsert_aggregates(revenue, target, key=["currency", "window_start"])


def _get_unpaired_table(
    spark: SparkSession, target: str, schema: StructType | None = None
) -> Table:
    return Table(spark, f"{target}/_unpaired", schema, key=["row_pos"])


def _drop_tombstones(unpaired: Table) -> DataFrame:
    """Read the table without tombstones, which overwrite matched rows with both sides null."""
    return unpaired.read().filter("flight IS NOT NULL OR booking IS NOT NULL")


def _build_position_filter(df: DataFrame) -> str:
    """Build a range predicate covering every ``row_pos`` in ``df``, for Parquet data skipping."""
    min_pos, max_pos = df.selectExpr("min(row_pos)", "max(row_pos)").first()
    if min_pos is None:
        return "FALSE"
    shift_bits = ((max_pos - min_pos) // _POSITION_RANGES).bit_length()
    ranges = aggregate(
        df, [f"shiftright(row_pos, {shift_bits})"], "min(row_pos)", "max(row_pos)"
    )
    return " OR ".join(
        f"row_pos BETWEEN {start} AND {end}" for _, start, end in ranges.collect()
    )


def _upsert_aggregates(
    aggregated: DataFrame, target: str, key: list[str]
) -> StreamingJob:
    """Upsert the rows of a streaming aggregation that each batch changed."""
    table = Table(aggregated.sparkSession, target, aggregated.schema, key)

    def upsert(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # A replayed batch must still be computed, or its state would not be saved.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, label)
        if table.is_fragmented():
            table.compact()

    return StreamingJob(
        _build_stream_writer(aggregated, target, upsert).outputMode("update"), table
    )


def _build_stream_writer(
    stream_df: DataFrame, target: str, write_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.option("checkpointLocation", f"{target}/_checkpoint")
    return writer.foreachBatch(write_batch)
