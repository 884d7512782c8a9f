"""Jobs that clean the landed feeds, stage tickets and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from starflow.functions import free_form
from starflow.functions.text import is_present
from starflow.functions.times import (
    DAY_FIRST_PATTERNS,
    matching_pattern_number,
    parse_time,
)
from starflow.model.feeds import BOOKINGS, FEEDS, FIELDS, FLIGHTS, TIME_FIELDS
from starflow.operators.grouping import union_all
from starflow.operators.ordering import Order, number_rows
from starflow.operators.projection import prevent_filter_pushdown
from starflow.sources.datasets import read_feed, read_feeds
from starflow.sources.table import publish_table
from starflow.warehouse.tickets import select_cleaned_columns, pair, stage, with_faults


def flights_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flight rows: normalize case and padding, parse timestamps and leniently parse numbers."""
    return select_cleaned_columns(
        read_feed(spark, data_dir, FLIGHTS), FLIGHTS.field_names
    )


def bookings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean booking rows: map genders to codes, fix decimal commas, parse timestamps and counts."""
    return select_cleaned_columns(
        read_feed(spark, data_dir, BOOKINGS), BOOKINGS.field_names
    )


def tickets_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``tickets`` table with all cleaned tickets, numbered from 0, and return it."""
    flights, bookings = read_feeds(spark, data_dir)
    positions = flights.select("row_pos").union(bookings.select("row_pos")).distinct()
    order = Order.of_position("row_pos")
    staged = stage(pair(flights, bookings))
    numbered = number_rows(staged, "ticket_no", order, start=0, order_source=positions)
    flags = ("has_flight", "has_booking", "is_valid")
    tickets = numbered.selectExpr(
        "row_pos", "ticket_no", "delivered_on", *flags, *FIELDS
    )
    return publish_table(tickets, output, "tickets")


def tickets_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write tickets to ``outcome=valid`` or ``outcome=quarantine`` and return validation errors.

    Both partitions of ``checked_tickets`` are written in one commit, so every ticket appears in
    exactly one. The result has one row per ticket and invalid field.
    """
    validated = with_faults(stage(pair(*read_feeds(spark, data_dir))))
    classified = validated.selectExpr(
        "*", "if(is_valid, 'valid', 'quarantine') AS outcome"
    )
    published = publish_table(
        classified, output, "checked_tickets", partition_by=["outcome"]
    )
    return published.filter("outcome = 'quarantine'").selectExpr(
        "row_pos", "inline(faults)"
    )


def timestamps_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all timestamps in the compatibility mode that treats ambiguous dates as day-first.

    ``pattern_no`` identifies the matching pattern in ``DAY_FIRST_PATTERNS``.
    """
    return _unpivot_timestamp_fields(spark, data_dir).selectExpr(
        "row_pos",
        "time_role",
        f"{parse_time('raw_text', DAY_FIRST_PATTERNS)} AS parsed",
        f"{matching_pattern_number('raw_text', DAY_FIRST_PATTERNS)} AS pattern_no",
    )


def timestamps_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply best-effort parsing to non-missing timestamps that match no declared pattern.

    ``reading`` is the inferred date component order, and ``has_clock`` indicates whether the text
    included a time of day. Both are null, along with ``parsed``, if parsing fails.
    """
    unparsed = _unpivot_timestamp_fields(spark, data_dir).filter(
        f"{parse_time('raw_text')} IS NULL"
    )
    with_parts = prevent_filter_pushdown(
        unparsed.selectExpr(
            "*", f"{free_form.extract_datetime_parts('raw_text')} AS parts"
        )
    )
    candidates = free_form.candidate_timestamps("parts")
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in candidates
    )
    with_candidates = with_parts.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in candidates.items())
    )
    return with_candidates.selectExpr(
        "row_pos",
        "time_role",
        "raw_text",
        f"coalesce({', '.join(candidates)}) AS parsed",
        f"CASE {when_clauses} END AS reading",
        f"if(parsed IS NULL, NULL, {free_form.has_clock('parts')}) AS has_clock",
    )


def _unpivot_timestamp_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed row and non-missing timestamp field."""
    raw_timestamps = union_all(
        df.selectExpr("row_pos", f"'{role}' AS time_role", f"{field} AS raw_text")
        for feed, df in zip(FEEDS, read_feeds(spark, data_dir), strict=True)
        for role, field in TIME_FIELDS.items()
        if field in feed.field_names
    )
    return raw_timestamps.filter(is_present("raw_text"))
