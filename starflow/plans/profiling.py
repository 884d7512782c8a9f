"""Data profiling and consistency checks for the landed feeds.

All rows are included, even duplicate and invalid ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starflow.functions.numbers import number
from starflow.functions.text import normalize_key, if_present, matches, recode
from starflow.functions.times import DAY_FIRST_PATTERNS, parse_time
from starflow.model.feeds import (
    BOOKINGS,
    FEEDS,
    FIELDS,
    FLIGHTS,
    GENDER_CODES,
    LATE_AFTER_DAYS,
)
from starflow.operators.grouping import aggregate, literal_rows, stack, union_all
from starflow.operators.projection import prevent_filter_pushdown
from starflow.sources.datasets import read_feed, read_feeds
from starflow.warehouse.tickets import get_all_tickets, clean

# Fields profiled for distinct counts, null counts and category frequencies, respectively.
DISTINCT_FIELDS = ("airline_name", "origin_airport", "destination_airport")
NULL_FIELDS = {
    FLIGHTS: (
        "departure_datetime",
        "arrival_datetime",
        "duration_min",
        "delay_min",
        "seat",
    ),
    BOOKINGS: (
        "passenger_age",
        "passenger_nationality",
        "booking_datetime",
        "sales_channel",
        "ticket_price",
    ),
}
CATEGORY_FIELDS = (
    *DISTINCT_FIELDS,
    "status",
    "aircraft_type",
    "cabin_class",
    "passenger_gender",
    "passenger_nationality",
    "sales_channel",
    "payment_method",
    "currency",
)

# Fields that should be populated only for flown tickets.
FLOWN_FIELDS = ("arrival_datetime", "duration_min", "delay_min", "seat")

CONSISTENCY_RULES = {
    "cancelled_but_flown": "upper(status) = 'CANCELLED' AND flown_fields > 0",
    "flown_but_incomplete": f"upper(status) <> 'CANCELLED' AND flown_fields < {len(FLOWN_FIELDS)}",
    "arrival_before_departure": "arrival_datetime < departure_datetime",
    "booked_after_departure": "booking_datetime > departure_datetime",
    "checked_exceeds_total": "bags_checked > bags_total",
}


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for the cleaned feeds as (metric, subject, amount) rows.

    The metrics are ``rows``, ``columns``, ``distinct``, ``nulls`` and ``gender``.
    """
    flights, bookings = read_feeds(spark, data_dir)
    metric_dfs = []
    for feed, df in ((FLIGHTS, flights), (BOOKINGS, bookings)):
        metrics = {
            ("rows", feed.name): "count(*)",
            ("columns", feed.name): len(feed.fields),
        }
        metrics |= {
            ("nulls", name): f"count_if({name} IS NULL)" for name in NULL_FIELDS[feed]
        }
        metric_dfs.append(
            _aggregate_metrics(clean(df, NULL_FIELDS[feed], keep=()), metrics)
        )

    # Count distinct positions with 64-bit masks, so only one row per 64 tickets is shuffled.
    positions = flights.select("row_pos").union(bookings.select("row_pos"))
    mask_expr = "bit_or(shiftleft(1L, int(row_pos & 63))) AS mask"
    masks = aggregate(positions, ["shiftright(row_pos, 6)"], mask_expr)
    metrics = {
        ("rows", "tickets"): "sum(bit_count(mask))",
        ("columns", "tickets"): len(FIELDS),
    }
    metric_dfs.append(_aggregate_metrics(masks, metrics))

    combinations = clean(flights, DISTINCT_FIELDS, keep=()).distinct()
    metrics = {
        ("distinct", name): f"count(DISTINCT {name})" for name in DISTINCT_FIELDS
    }
    metric_dfs.append(_aggregate_metrics(combinations, metrics))

    genders = clean(bookings, ["passenger_gender"], keep=()).dropna()
    group_keys = ["'gender' AS metric", "passenger_gender AS subject"]
    return union_all(
        [*metric_dfs, aggregate(genders, group_keys, "count(*) AS amount")]
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, distinct and numeric values of each raw field, and infer its type."""
    classified = _value_counts(spark, data_dir, list(FIELDS)).selectExpr(
        "*",
        f"{number('value')} IS NOT NULL AS is_number",
        f"{matches('value', '[+-]?[0-9]{1,18}')} AS is_integer",
    )
    placeholders = [
        (f"'{feed.name}'", f"'{name}'", "NULL", "0", "FALSE", "NULL")
        for feed in FEEDS
        for name in feed.field_names
    ]
    return aggregate(
        classified.union(
            literal_rows(spark, ", ".join(classified.columns), placeholders)
        ),
        ["feed", "field_name"],
        "sum(if(value IS NULL, frequency, 0)) AS missing_rows",
        "count(value) AS distinct_values",
        "sum(if(is_number, frequency, 0)) AS numeric_rows",
        "max(length(value)) AS longest",
        """CASE count(value)
             WHEN 0 THEN NULL
             WHEN count_if(is_integer) THEN 'bigint'
             WHEN count_if(is_number) THEN 'double'
             ELSE 'string'
           END AS inferred_type""",
    )


def profile_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized category's frequency, raw spelling count and most common spelling."""
    spellings = _value_counts(spark, data_dir, CATEGORY_FIELDS).filter(
        "value IS NOT NULL"
    )
    normalized = normalize_key("value")
    category = f"if(field_name = 'passenger_gender', {recode(normalized, GENDER_CODES)}, {normalized})"
    return aggregate(
        spellings,
        ["field_name", f"{category} AS category"],
        "sum(frequency) AS frequency",
        "count(*) AS spellings",
        "min(struct(-frequency, value)).value AS top_spelling",
    ).orderBy("field_name", desc("frequency"), "category")


def date_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how monthly departures change when ambiguous dashed dates are parsed day-first."""
    months = read_feed(spark, data_dir, FLIGHTS).selectExpr(
        f"trunc({parse_time('departure_datetime')}, 'MONTH') AS declared",
        f"trunc({parse_time('departure_datetime', DAY_FIRST_PATTERNS)}, 'MONTH') AS day_first",
    )
    month_pair_counts = aggregate(
        prevent_filter_pushdown(months),
        ["declared", "day_first"],
        "count(*) AS departures",
    )
    unpivoted = month_pair_counts.filter("declared IS NOT NULL").selectExpr(
        "departures",
        "declared <> day_first AS moved",
        "stack(2, declared, TRUE, day_first, FALSE) AS (month_start, as_declared)",
    )
    return aggregate(
        unpivoted,
        ["month_start"],
        "sum(if(as_declared, departures, 0)) AS declared_rows",
        "sum(if(NOT as_declared, departures, 0)) AS day_first_rows",
        "sum(if(moved AND as_declared, departures, 0)) AS moved_out",
        "sum(if(moved AND NOT as_declared, departures, 0)) AS moved_in",
    )


def ticket_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticket and violated rule in ``CONSISTENCY_RULES``."""
    rule_fields = (
        "status",
        "departure_datetime",
        "booking_datetime",
        "bags_total",
        "bags_checked",
    )
    tickets = get_all_tickets(
        *read_feeds(spark, data_dir), ["record_id", *rule_fields, *FLOWN_FIELDS]
    )
    flown_field_count = " + ".join(f"int({name} IS NOT NULL)" for name in FLOWN_FIELDS)
    return (
        tickets.selectExpr("*", f"{flown_field_count} AS flown_fields")
        .selectExpr(
            "row_pos", "record_id", stack(CONSISTENCY_RULES, "rule_name, is_broken")
        )
        .filter("is_broken")
        .select("row_pos", "rule_name", "record_id")
    )


def feed_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paired and unpaired rows, late tickets and post-departure bookings per delivery."""
    tickets = get_all_tickets(
        *read_feeds(spark, data_dir), ["departure_datetime", "booking_datetime"]
    )
    days_to_delivery = "datediff(delivered_on, date(departure_datetime))"
    return aggregate(
        tickets,
        ["delivered_on"],
        "count_if(has_flight AND has_booking) AS paired",
        "count_if(NOT has_booking) AS flights_only",
        "count_if(NOT has_flight) AS bookings_only",
        f"count_if({CONSISTENCY_RULES['booked_after_departure']}) AS booked_after_departure",
        f"count_if({days_to_delivery} > {LATE_AFTER_DAYS}) AS late_tickets",
    )


def _aggregate_metrics(
    df: DataFrame, metrics: dict[tuple[str, str], str | int]
) -> DataFrame:
    """Compute global aggregates in a single pass, as (metric, subject, amount) rows."""
    entries = ", ".join(
        f"('{metric}', '{subject}', bigint(coalesce({amount}, 0)))"
        for (metric, subject), amount in metrics.items()
    )
    aggregated = df.selectExpr(f"array({entries}) AS figures")
    return aggregated.selectExpr("inline(figures) AS (metric, subject, amount)")


def _value_counts(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each raw value in ``fields``, returning missing values as null.

    Aggregating first lets downstream rules run once per distinct value instead of once per row.
    """

    def count_feed_values(feed) -> DataFrame:
        names = [name for name in fields if name in feed.field_names]
        raw_values = read_feed(spark, data_dir, feed).selectExpr(
            f"posexplode(array({', '.join(names)})) AS (field_no, text)"
        )
        name_literals = ", ".join(f"'{name}'" for name in names)
        return aggregate(
            raw_values, ["field_no", "text"], "count(*) AS frequency"
        ).selectExpr(
            f"'{feed.name}' AS feed",
            f"array({name_literals})[field_no] AS field_name",
            f"{if_present('text')} AS value",
            "frequency",
        )

    return prevent_filter_pushdown(union_all(map(count_feed_values, FEEDS)))
