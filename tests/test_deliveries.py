"""Tests that incremental jobs process each ticket exactly once across reruns on growing feeds."""

import logging
from datetime import date

import pytest

from starflow.cli import main
from starflow.plans import ingest, maintenance
from starflow.plans.schedule import load_new_deliveries, withdraw_deliveries
from starflow.sources.datasets import read_feeds
from starflow.sources.table import Table
from starflow.warehouse.load import Load
from starflow.warehouse.store import Warehouse
from starflow.warehouse.tickets import pair
from tests.comparing import collect_tuples
from tests.samples import feed_row, write_data

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (4, 11, 18))


@pytest.fixture
def landed(tmp_path):
    """Return a feed writer for (delivery date, record ID) pairs; use None for an invalid ID."""

    def write_feeds(*tickets: tuple[date, str | None]) -> str:
        flight = {
            "airline_code": "N1",
            "airline_name": "N",
            "departure_datetime": "1/3/2024 9:00",
        }
        indexed_tickets = list(enumerate(tickets))
        return write_data(
            tmp_path / "data",
            flight_feed=[
                feed_row(pos, day, record_id=record_id, **flight)
                for pos, (day, record_id) in indexed_tickets
            ],
            booking_feed=[
                feed_row(pos, day, passenger_id=f"P{record_id}")
                for pos, (day, record_id) in indexed_tickets
            ],
        )

    return write_feeds


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


def collect_fact_ids(warehouse: Warehouse) -> list[tuple]:
    return sorted(collect_tuples(warehouse.facts().select("fact_key", "record_id")))


@pytest.mark.parametrize(
    ("job", "counted"),
    [
        (maintenance.monthly_summary_refresh, "sum(new_tickets)"),
    ],
)
def test_rerun_loads_new_delivery_and_retry_is_idempotent(
    spark, landed, warehouse, job, counted
):
    def run_job(*tickets) -> int:
        return (
            job(spark, landed(*tickets), warehouse.location)
            .selectExpr(counted)
            .first()[0]
        )

    all_tickets = (FIRST, "1"), (SECOND, "2")
    assert [run_job(all_tickets[0]), run_job(*all_tickets), run_job(*all_tickets)] == [
        1,
        2,
        2,
    ]
    with pytest.raises(ValueError, match="2024-03-11.* changed"):
        run_job(*all_tickets, (SECOND, "3"))


def test_rejects_load_id_reuse_with_different_tickets(spark, landed, warehouse):
    load = Load(warehouse.create(), "week-1")
    load.run(pair(*read_feeds(spark, landed((FIRST, "1")))))
    for start_load in (load.run, load.submit):
        with pytest.raises(ValueError, match="other tickets"):
            start_load(pair(*read_feeds(spark, landed((FIRST, "2")))))
    assert collect_fact_ids(warehouse) == [(1, 1)]


def test_interrupted_load_resumes_before_newer_deliveries(
    spark, landed, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Load, "_reconcile", lambda *_: 1 / 0)
        load_new_deliveries(
            *read_feeds(spark, landed((FIRST, "1"))), warehouse.location
        )
    with pytest.raises(ValueError, match="finish load"):
        withdraw_deliveries(spark, warehouse.location, [FIRST])
    load_new_deliveries(
        *read_feeds(spark, landed((FIRST, "1"), (SECOND, "2"))), warehouse.location
    )
    assert (
        collect_fact_ids(warehouse) == [(1, 1), (2, 2)]
        and warehouse.read("dim_passenger").count() == 2
    )


def test_withdrawn_delivery_can_be_reloaded(spark, landed, warehouse):
    data_dir = landed((FIRST, "1"), (SECOND, "2"), (SECOND, None), (THIRD, "3"))
    main(["load-landed", data_dir, warehouse.location, "--first", str(SECOND)], spark)
    maintenance.fact_deduplicate(spark, data_dir, warehouse.location)
    for _ in range(2):
        main(["withdraw", warehouse.location, str(FIRST), str(SECOND)], spark)
    withdrawn_df = Table(spark, warehouse.path("withdrawn_facts")).read()
    assert (
        collect_fact_ids(warehouse) == [(2, 3)]
        and warehouse.quarantine.read().isEmpty()
    )
    assert collect_tuples(withdrawn_df.select("record_id", "delivered_on")) == [
        (2, SECOND)
    ]

    corrected_dir = landed((FIRST, "1"), (SECOND, "20"), (SECOND, None), (THIRD, "3"))
    main(["load-landed", corrected_dir, warehouse.location], spark)
    assert collect_fact_ids(warehouse) == [(2, 3), (3, 1), (4, 20)]
    assert warehouse.quarantine.read().count() == 1


def test_positional_join_logs_both_row_counts(spark, odd_data, caplog):
    with caplog.at_level(logging.WARNING):
        ingest.csv_pair_by_position(spark, odd_data)
    assert "105 flight rows with 96 booking rows; 9 have no partner" in caplog.text
