"""Tests for streaming sinks: batch replay after a crash, long-running streams and large state."""

from datetime import date
from pathlib import Path

import pytest

from starflow.model.feeds import BOOKINGS, FLIGHTS
from starflow.operators.joins import BROADCAST_BYTES, TASK_ROWS
from starflow.sources import table
from starflow.sources.datasets import landed_schema
from starflow.streaming import sinks
from starflow.warehouse.store import Warehouse
from starflow.warehouse.tickets import pair
from tests.comparing import counting_rows, create_df, collect_tuples
from tests.samples import feed_row


def process_and_drop_last_commit(writer, target: str) -> None:
    """Process available data, then delete the last checkpoint commit so a restart replays it."""
    writer.trigger(availableNow=True).start().awaitTermination()
    commits_dir = Path(target, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def land(spark, tmp_path):
    """Append rows to a feed's landing folder, and return the folder as a stream."""

    def append(feed, *rows: dict):
        folder = str(tmp_path / feed.name)
        create_df(spark, landed_schema(feed), rows).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
        return spark.readStream.schema(landed_schema(feed)).parquet(folder)

    return append


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_ingests_each_file_once_using_its_own_header(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in [
        ("b.csv", "record_id,seat\n1,1A\n1,1A\n"),
        ("a.csv", "\nseat,record_id\n2B,2\n"),
    ]:
        (landing_dir / name).write_text(text)
        job = sinks.ingest_flight_files(spark, str(landing_dir), target)
        process_and_drop_last_commit(job.writer, target)
    staged = sorted(
        collect_tuples(job.table.read().select("file_name", "record_id", "seat"))
    )
    assert staged == [("a.csv", 2, "2B"), ("b.csv", 1, "1A"), ("b.csv", 1, "1A")]


def test_buffers_rows_only_until_matched(spark, land, target):
    for flight_positions, booking_positions in [((1, 2), (2, 3)), ((3, 4), (1,))]:
        flights = land(FLIGHTS, *(feed_row(n, seat=f"{n}A") for n in flight_positions))
        bookings = land(BOOKINGS, *map(feed_row, booking_positions))
        streams = flights.select("row_pos", "seat"), bookings.select(
            "row_pos", "currency"
        )
        job = sinks.pair_feeds(*streams, target)
        process_and_drop_last_commit(job.writer, target)
    assert sorted(collect_tuples(job.table.read())) == [
        (n, f"{n}A", None) for n in (1, 2, 3)
    ]
    assert collect_tuples(
        sinks.read_unpaired_rows(spark, target).select("row_pos")
    ) == [(4,)]


def test_large_batch_join_respects_task_row_limit(spark, land, target, settings):
    flights = land(FLIGHTS, *map(feed_row, range(1000))).select("row_pos", "seat")
    bookings = land(BOOKINGS, *map(feed_row, range(1, 1001))).select(
        "row_pos", "currency"
    )
    with settings({TASK_ROWS[0]: "100"}):
        tickets = sinks.pair_feeds(flights, bookings, target).catch_up().read()
    assert sorted(collect_tuples(tickets)) == [(n, None, None) for n in range(1, 1000)]
    assert (
        max(
            n for _, n in collect_tuples(tickets.groupBy("_metadata.file_name").count())
        )
        <= 100
    )
    assert sorted(
        collect_tuples(sinks.read_unpaired_rows(spark, target).select("row_pos"))
    ) == [(0,), (1000,)]


def test_warehouse_load_is_idempotent_on_replay(spark, tmp_path, target):
    tickets = pair(
        create_df(
            spark, landed_schema(FLIGHTS), [feed_row(0, record_id="1"), feed_row(1)]
        ),
        create_df(spark, landed_schema(BOOKINGS), [feed_row(0, passenger_id="P1")]),
    )
    tickets.write.parquet(str(tmp_path / "landing"))
    stream = spark.readStream.schema(tickets.schema).parquet(str(tmp_path / "landing"))
    for _ in range(2):
        process_and_drop_last_commit(
            sinks.load_warehouse(stream, target).writer, target
        )
    warehouse = Warehouse(spark, target)
    tables = (
        warehouse.facts(),
        warehouse.read("dim_passenger"),
        warehouse.quarantine.read(),
    )
    assert [df.count() for df in tables] == [1, 1, 1]


def test_late_arriving_older_version_does_not_overwrite_latest(land, target):
    newer = feed_row(9, date(2024, 3, 18), record_id="1", status="delayed")
    older = feed_row(
        2, date(2024, 3, 11), record_id="1.0", status="ON_TIME", delay_min="0"
    )
    for row in (newer, older):
        job = sinks.keep_latest_tickets(land(FLIGHTS, row), target)
        process_and_drop_last_commit(job.writer, target)
    assert collect_tuples(job.table.read()) == [
        (1, 9, "DELAYED", None, None, 2, date(2024, 3, 11))
    ]


def test_updates_daily_status_after_each_batch(land, target):
    flight = {
        "airline_code": "n1",
        "departure_datetime": "1/3/2024 9:00",
        "status": "DELAYED",
    }
    for batch, (delay, mean) in enumerate([("10", 10.0), ("30", 20.0)], 1):
        job = sinks.maintain_daily_status(
            land(FLIGHTS, feed_row(batch, delay_min=delay, **flight)), target
        )
        process_and_drop_last_commit(job.writer, target)
        assert collect_tuples(job.table.read()) == [
            ("N1", date(2024, 3, 1), batch, batch, 0, mean, batch)
        ]


def test_replayed_bookings_are_not_double_counted(land, target):
    sale = {
        "currency": "usd",
        "booking_datetime": "8/3/2024 9:00",
        "ticket_price": "0,10",
    }
    for batch in (1, 2, 3):
        job = sinks.maintain_revenue_windows(
            land(BOOKINGS, feed_row(batch, **sale)), target
        )
        process_and_drop_last_commit(job.writer, target)
    expected = [("USD", date(2024, 3, day), 3, 0.3) for day in range(2, 9)]
    assert sorted(collect_tuples(job.table.read())) == expected


def paired_rows(stream, target):
    """Build a job that joins the stream to itself, using record_id as the booking's row_pos."""
    bookings = stream.selectExpr("bigint(record_id) AS row_pos", "passenger_id")
    return sinks.pair_feeds(stream.select("row_pos", "seat"), bookings, target)


@pytest.fixture
def land_tickets(spark, tmp_path):
    """Land raw tickets from lists of (position, record ID), one file and micro-batch per list."""
    empty_df = pair(
        *(create_df(spark, landed_schema(feed), []) for feed in (FLIGHTS, BOOKINGS))
    )
    folder = tmp_path / "tickets"
    schema = ", ".join(map(" ".join, empty_df.dtypes))
    match_flags = {"has_flight": True, "has_booking": True}

    def append(*batches):
        for batch in batches:
            rows = [
                feed_row(pos, record_id=str(n), passenger_id=f"P{n}", **match_flags)
                for pos, n in batch
            ]
            create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                str(folder)
            )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    return append


@pytest.mark.parametrize(
    ("start", "record_at", "columns", "expected"),
    [
        (
            sinks.keep_latest_tickets,
            lambda pos: pos % 17,
            ["last_pos", "times_seen"],
            lambda n: (n + 17, 2),
        ),
        (
            paired_rows,
            lambda pos: 50 - pos,
            ["row_pos", "passenger_id"],
            lambda n: (n + 17, f"P{n + 17}"),
        ),
    ],
)
def test_state_survives_compaction_and_restart(
    land_tickets, target, settings, start, record_at, columns, expected
):
    with settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    ):
        for positions in (range(33), [33]):
            job = start(
                land_tickets(*([(pos, record_at(pos))] for pos in positions)), target
            )
            process_and_drop_last_commit(job.writer, target)
    assert sorted(collect_tuples(job.table.read().select(columns))) == list(
        map(expected, range(17))
    )
    assert len(list(Path(target).rglob("commit=*.replace.*"))) == 1


def test_compacts_warehouse_between_batches(spark, land_tickets, target, monkeypatch):
    monkeypatch.setattr(table, "_COMMITS_PER_LOOK", 2)
    for positions in (range(3), [3, 4]):
        job = sinks.load_warehouse(
            land_tickets(*([(pos, pos % 4)] for pos in positions)), target
        )
        process_and_drop_last_commit(job.writer, target)
    warehouse = Warehouse(spark, target)
    facts = warehouse.traced_facts.read().select(
        "fact_key", "passenger_key", "delivered_on"
    )
    assert sorted(collect_tuples(facts)) == [
        (pos + 1, pos % 4 + 1, date(2024, 3, 11)) for pos in range(5)
    ]
    output_tables = (job.table, warehouse.quarantine, warehouse.table("dim_passenger"))
    assert [len(output_table.current_commits()) for output_table in output_tables] == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("start", "record_id", "column", "found"),
    [
        (sinks.keep_latest_tickets, -7, "times_seen", 2),
        (paired_rows, 7, "row_pos", 7),
        (sinks.load_warehouse, -7, "passenger_key", 3),
    ],
)
def test_small_batch_avoids_full_state_scan_and_rewrite(
    spark, land_tickets, target, settings, monkeypatch, start, record_id, column, found
):
    monkeypatch.setattr(table, "_COMMITS_PER_LOOK", 2)
    seed_batches = [
        [(pos, -pos) for pos in range(first_pos, 6000, 3)] for first_pos in (1, 2, 3)
    ]
    small_page_conf = {
        "parquet.page.row.count.limit": "50",
        BROADCAST_BYTES[0]: "30000",
    }
    with settings(small_page_conf):
        start(land_tickets(*seed_batches), target).catch_up()
        job = start(land_tickets([(70_000, record_id)]), target)
        with counting_rows(spark) as metrics:
            job.catch_up()
    assert 0 < metrics["read"] < 300 and 0 < metrics["wrote"] < 100
    assert collect_tuples(
        job.table.read_commits(job.table.commits()[-1:]).select(column)
    ) == [(found,)]
