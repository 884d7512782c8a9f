"""Test dimension member resolution on code paths specific to large loads or large dimensions."""

import re

from starflow.model.star import AIRPORT, PASSENGER
from starflow.operators.joins import BROADCAST_BYTES, fits_broadcast
from starflow.operators.ordering import BLOCK_ROWS
from starflow.warehouse.members import resolve_members, read_stored_members
from starflow.warehouse.store import Snapshot
from tests.comparing import create_df, collect_tuples
from tests.samples import write_data


def test_large_load_assigns_surrogate_keys_by_role_then_position(
    spark, tmp_path, either_size
):
    row_count = BLOCK_ROWS + 100
    snapshot = Snapshot(spark, write_data(tmp_path, dim_airport=[(7, "OLD")]))
    tickets_df = spark.range(row_count).selectExpr(
        "id * 5 AS row_pos",
        "'O' || id AS origin_airport",
        "'D' || id AS destination_airport",
    )
    members = resolve_members(
        tickets_df, snapshot, [AIRPORT], str(tmp_path / "scratch")
    )
    codes = [f"{role}{n}" for role in "OD" for n in range(row_count)]
    assert sorted(collect_tuples(members.new_rows(AIRPORT))) == list(
        enumerate(codes, 8)
    )


def test_small_load_resolves_keys_against_large_dimension(spark, tmp_path, settings):
    existing_rows = [
        {"passenger_key": n, "passenger_id": f"P{n % 4000}"} for n in range(5000)
    ]
    snapshot = Snapshot(spark, write_data(tmp_path, dim_passenger=existing_rows))
    tickets_df = create_df(
        spark,
        "row_pos BIGINT, passenger_id STRING, passenger_gender STRING, passenger_age INT, "
        "passenger_nationality STRING",
        [{"row_pos": 0, "passenger_id": "p7"}, {"row_pos": 1, "passenger_id": "new"}],
    )
    with settings({BROADCAST_BYTES[0]: "2000"}):
        assert fits_broadcast(tickets_df) and not fits_broadcast(
            read_stored_members(snapshot, [PASSENGER])
        )
        members = resolve_members(
            tickets_df, snapshot, [PASSENGER], str(tmp_path / "scratch")
        )
    assert dict(collect_tuples(members.key_map())) == {
        "passenger:P7": 7,
        "passenger:NEW": 5000,
    }
