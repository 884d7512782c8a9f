"""Derive physical flights, journeys, rebookings and travel companion groups from tickets.

These plans read the landed feeds because they need the time of day, which the warehouse drops.
"""

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.text import normalize_key
from starflow.functions.times import epoch_seconds
from starflow.model.feeds import FLIGHTS
from starflow.operators.graphs import connected_components
from starflow.operators.grouping import aggregate, last_per_key
from starflow.operators.joins import lookup_join
from starflow.operators.ordering import Order
from starflow.operators.sequences import forward_asof_join, summarize_runs
from starflow.sources.datasets import read_feed, read_feeds
from starflow.sources.scratch import materialize
from starflow.warehouse.tickets import get_all_tickets, clean

MAX_CONNECTION_HOURS = 24
MAX_REBOOKING_HOURS = 168

_ROUTE_COLUMNS = ["origin_airport", "destination_airport"]
_PASSENGER_ID_EXPR = "upper(passenger_id) AS passenger_id"


def physical_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest ticket versions per physical flight, counting double-booked seats."""
    flight_key = ["airline_code", "flight_number", "departure_datetime"]
    fields = ["record_id", *flight_key, "status", "delay_min", "seat"]
    tickets = clean(read_feed(spark, data_dir, FLIGHTS), fields).filter(
        "record_id IS NOT NULL"
    )
    latest_tickets = last_per_key(tickets, ["record_id"], "row_pos").dropna(
        subset=flight_key
    )
    seats = aggregate(
        latest_tickets,
        [
            f"{normalize_key(name)} AS {name}"
            for name in ("airline_code", "flight_number", "seat")
        ]
        + ["departure_datetime"],
        "count(*) AS tickets",
        "max(if(status IS NULL, NULL, struct(row_pos, status))) AS latest",
        "max(delay_min) AS delay_min",
    )
    return aggregate(
        seats,
        flight_key,
        "sum(tickets) AS tickets",
        "upper(max(latest).status) AS status",
        "max(delay_min) AS max_delay_min",
        "count_if(seat IS NOT NULL AND tickets > 1) AS seats_sold_twice",
    )


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each passenger's connecting flights into journeys.

    A leg connects if it departs from the previous leg's destination within 24 hours of its arrival.
    """
    leg_columns = ["departure_datetime", "arrival_datetime", *_ROUTE_COLUMNS]
    tickets = get_all_tickets(
        *read_feeds(spark, data_dir), ["passenger_id", *leg_columns]
    )
    legs = materialize(
        tickets.selectExpr(_PASSENGER_ID_EXPR, *leg_columns).dropna().distinct()
    )
    departure = epoch_seconds("departure_datetime")
    time_buckets = (f"floor({departure} / 86400)", f"floor({departure} / 60)")
    is_connection = (
        "origin_airport = previous.destination_airport "
        "AND departure_datetime - previous.arrival_datetime "
        f"BETWEEN INTERVAL 0 HOUR AND INTERVAL {MAX_CONNECTION_HOURS} HOUR"
    )
    leg_struct = f"struct({', '.join(leg_columns)})"
    journeys = summarize_runs(
        legs,
        "passenger_id",
        Order(", ".join(leg_columns), time_buckets),
        is_connection,
        f"min({leg_struct}) AS first_leg",
        f"max({leg_struct}) AS last_leg",
        "count(*) AS legs",
    )
    return journeys.selectExpr(
        "passenger_id",
        "run_no AS journey_no",
        "first_leg.origin_airport AS origin",
        "last_leg.destination_airport AS destination",
        "first_leg.departure_datetime AS starts_at",
        "last_leg.arrival_datetime AS ends_at",
        "legs",
    )


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled ticket to the passenger's next flight on the route within seven days."""
    fields = ["passenger_id", *_ROUTE_COLUMNS, "departure_datetime", "status"]
    trips = materialize(
        get_all_tickets(*read_feeds(spark, data_dir), fields)
        .dropna(subset=fields)
        .selectExpr(
            "row_pos",
            _PASSENGER_ID_EXPR,
            *_ROUTE_COLUMNS,
            f"{epoch_seconds('departure_datetime')} AS departs",
            "upper(status) = 'CANCELLED' AS is_cancelled",
        )
    )
    rebooked = forward_asof_join(
        trips.filter("is_cancelled"),
        trips.filter("NOT is_cancelled"),
        keys=["passenger_id", *_ROUTE_COLUMNS],
        time="departs",
        identity="row_pos",
        horizon=MAX_REBOOKING_HOURS * 3600,
    )
    return rebooked.selectExpr(
        "row_pos",
        "passenger_id",
        "following.row_pos AS rebooked_pos",
        "(following.departs - departs) DIV 60 AS wait_minutes",
    )


def travel_companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers who are linked, directly or transitively, by a shared booking.

    A shared booking has the same flight number, departure time and booking time. Its passengers are
    linked to the lowest id among them rather than pairwise, so the edge count stays linear.
    """
    booking_key = ["flight_number", "departure_datetime", "booking_datetime"]
    tickets = materialize(
        get_all_tickets(*read_feeds(spark, data_dir), ["passenger_id", *booking_key])
        .filter("passenger_id IS NOT NULL")
        .selectExpr(
            "row_pos",
            _PASSENGER_ID_EXPR,
            f"{normalize_key('flight_number')} AS flight_number",
            *booking_key[1:],
        )
    )
    complete_tickets = tickets.dropna()
    leaders = aggregate(
        complete_tickets,
        booking_key,
        "min(passenger_id) AS leader",
        "max(passenger_id) AS last",
    )
    leaders = materialize(leaders.filter("leader <> last").drop("last"))
    edges = (
        lookup_join(complete_tickets, leaders, booking_key, "row_pos", "inner")
        .filter("passenger_id <> leader")
        .selectExpr("leader AS src", "passenger_id AS dst")
        .distinct()
    )
    components = connected_components(edges)
    groups = aggregate(
        components, ["component"], "min(node) AS group_id", "count(*) AS group_size"
    )
    memberships = lookup_join(components, groups, "component", spread_by="node")
    return (
        tickets.select("passenger_id")
        .distinct()
        .join(
            memberships.withColumnRenamed("node", "passenger_id"),
            "passenger_id",
            "left",
        )
        .selectExpr(
            "passenger_id",
            "coalesce(group_id, passenger_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
