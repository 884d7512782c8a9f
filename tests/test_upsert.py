"""Tests for upserting tickets into a fact table where most rows are unaffected."""

import random

from starflow.operators import sieve
from starflow.plans.maintenance import fact_upsert_by_record
from starflow.warehouse.store import Snapshot, Warehouse
from tests.comparing import counting_rows, collect_tuples
from tests.samples import feed_row, write_data


def test_preserves_unchanged_facts_without_shuffling_them(spark, tmp_path, as_if_large):
    # Use long, incompressible seat values so that shuffling them would show up in the metrics.
    seats = {n: random.Random(n).randbytes(2000).hex() for n in range(1, 501)}
    existing_rows = [
        {"fact_key": n, "record_id": n, "seat": seat} for n, seat in seats.items()
    ]
    incoming_rows = [
        feed_row(pos, record_id=n, seat=f"{pos}A")
        for pos, n in enumerate(["7", "900", "7"])
    ]
    data = write_data(
        tmp_path / "data", fact_flight=existing_rows, flight_feed=incoming_rows
    )
    seat_bytes = (
        Snapshot(spark, data).facts().selectExpr("sum(length(seat))").first()[0]
    )
    with counting_rows(spark) as metrics:
        fact_upsert_by_record(spark, data, str(tmp_path / "output"))
    assert 0 < metrics["shuffled_bytes"] < seat_bytes / 4
    facts = (
        Warehouse(spark, str(tmp_path / "output")).facts().select("fact_key", "seat")
    )
    assert sorted(collect_tuples(facts)) == sorted(
        (seats | {7: "2A", 501: "1A"}).items()
    )


def test_handles_false_positives_from_saturated_bloom_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    existing_rows = [
        {"fact_key": n, "record_id": n or None} for n in [*range(200), 0, 150]
    ]
    records = enumerate([*range(100, 300), *range(150, 200)])
    incoming_rows = [
        feed_row(pos, record_id=str(n), delay_min=str(pos)) for pos, n in records
    ]
    data = write_data(tmp_path, fact_flight=existing_rows, flight_feed=incoming_rows)
    merged_df = fact_upsert_by_record(spark, data)
    assert sorted(
        collect_tuples(
            merged_df.select("fact_key", "record_id", "delay_min", "merge_action")
        )
    ) == [
        *((n, n or None, None, "kept") for n in range(100)),
        *((n, n, n - 100, "updated") for n in range(100, 150)),
        *((n, n, n + 50, "updated") for n in range(150, 200)),
        *((n, n, n - 100, "inserted") for n in range(200, 300)),
    ]
