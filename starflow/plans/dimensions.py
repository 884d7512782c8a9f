"""Jobs that load individual dimensions and compare the feeds with existing dimension members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starflow.model.feeds import FEEDS, Feed
from starflow.model.star import (
    AIRLINE,
    AIRPORT,
    DATE,
    DIMENSION_GROUPS,
    DIMENSIONS,
    FACT,
    LOOKUPS,
    PASSENGER,
    ROLES,
    Dimension,
)
from starflow.operators.grouping import aggregate, literal_rows, union_all
from starflow.sources.datasets import read_feed, read_feeds
from starflow.sources.scratch import temporary_folder
from starflow.warehouse.facts import resolve_keys
from starflow.warehouse.load import extend_dimensions, new_load_id
from starflow.warehouse.members import (
    key_map,
    source_fields,
    read_stored_members,
    ticket_match,
)
from starflow.warehouse.store import open_star, open_output_warehouse
from starflow.warehouse.tickets import select_cleaned_columns, pair, get_valid_tickets


def dim_airline_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new airline codes, each with its first-seen name, and return the dimension."""
    return _load_dimensions(spark, data_dir, output, [AIRLINE])[AIRLINE]


def dim_airport_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new origin airports, then new destinations, and return the dimension."""
    return _load_dimensions(spark, data_dir, output, [AIRPORT])[AIRPORT]


def dim_date_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new departure, arrival and booking dates, in that order, and return the dimension."""
    return _load_dimensions(spark, data_dir, output, [DATE])[DATE]


def dim_passenger_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new passenger IDs with their first ticket's attributes and return the dimension."""
    return _load_dimensions(spark, data_dir, output, [PASSENGER])[PASSENGER]


def dim_lookup_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new values, as first spelled, into the six lookup dimensions and return their union."""
    loaded = _load_dimensions(spark, data_dir, output, LOOKUPS)
    return union_all(
        df.selectExpr(f"'{d.name}' AS dim_name", "*") for d, df in loaded.items()
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each ticket's thirteen foreign keys in the existing dimensions.

    ``unresolved`` counts the ticket's non-null values that have no matching dimension member.
    """
    star = open_star(spark, data_dir)
    key_maps = {
        group: key_map(read_stored_members(star, group)) for group in DIMENSION_GROUPS
    }

    # Resolve keys before joining the feeds, so the join shuffles keys instead of strings.
    def resolve_feed_keys(feed: Feed) -> DataFrame:
        fields = [role.field for role in ROLES if role.field in feed.field_names]
        non_null_count = " + ".join(f"int({field} IS NOT NULL)" for field in fields)
        df = select_cleaned_columns(read_feed(spark, data_dir, feed), fields)
        return resolve_keys(
            df, key_maps, keep=[f"{non_null_count} AS named_by_{feed.name}"]
        )

    non_null_count = " + ".join(f"coalesce(named_by_{feed.name}, 0)" for feed in FEEDS)
    resolved_count = " + ".join(f"int({role.key} IS NOT NULL)" for role in ROLES)
    return pair(*map(resolve_feed_keys, FEEDS)).selectExpr(
        "row_pos",
        *(role.key for role in ROLES),
        f"{non_null_count} - ({resolved_count}) AS unresolved",
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return seen, reused and added counts per table. Nothing is written."""
    tickets = get_valid_tickets(
        *read_feeds(spark, data_dir), [role.field for role in ROLES]
    )
    # Give every ticket a sentinel match key so that fact rows are counted in the same pass.
    match_exprs = ", ".join([f"'{FACT.table}'", *map(ticket_match, ROLES)])
    incoming = tickets.selectExpr(f"explode(array({match_exprs})) AS match").filter(
        "match IS NOT NULL"
    )
    existing = key_map(read_stored_members(open_star(spark, data_dir), DIMENSIONS))
    is_fact = f"match = '{FACT.table}'"
    match_counts = (
        aggregate(incoming, ["match"], "count(*) AS tickets")
        .join(existing, "match", "left")
        .selectExpr(
            f"if({is_fact}, match, 'dim_' || substring_index(match, ':', 1)) AS table_name",
            f"if({is_fact}, tickets, 1) AS seen",
            "int(member_key IS NOT NULL) AS reused",
        )
    )
    zero_counts = [(f"'{model.table}'", "0", "0") for model in (*DIMENSIONS, FACT)]
    return aggregate(
        match_counts.union(
            literal_rows(spark, "table_name, seen, reused", zero_counts)
        ),
        ["table_name"],
        "sum(seen) AS seen",
        "sum(reused) AS reused",
        "sum(seen - reused) AS added",
    )


def _load_dimensions(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    dimensions: Sequence[Dimension],
) -> dict[Dimension, DataFrame]:
    """Insert new members into a copy of the warehouse and return each dimension with ``is_new``."""
    warehouse = open_output_warehouse(spark, output, copy_of=data_dir)
    snapshots = {dimension: warehouse.read(dimension.table) for dimension in dimensions}
    tickets = get_valid_tickets(*read_feeds(spark, data_dir), source_fields(dimensions))
    load_id = new_load_id()
    with temporary_folder(spark, "members") as scratch:
        extend_dimensions(warehouse, tickets, dimensions, load_id, scratch)

    def flag_new_members(dimension: Dimension) -> DataFrame:
        inserted = warehouse.table(dimension.table).read_labelled(load_id)
        existing = snapshots[dimension].selectExpr("*", "FALSE AS is_new")
        return existing.unionByName(inserted.selectExpr("*", "TRUE AS is_new"))

    return {dimension: flag_new_members(dimension) for dimension in dimensions}
