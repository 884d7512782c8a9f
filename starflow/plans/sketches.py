"""Single-pass estimates from mergeable sketches, whose shuffle size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.text import normalize_key, if_present
from starflow.model.feeds import FEEDS, Feed, Field
from starflow.operators.grouping import aggregate, stack, union_all
from starflow.operators.projection import prevent_filter_pushdown, project_wide
from starflow.sources.datasets import read_feed
from starflow.sources.table import publish_table
from starflow.warehouse.store import open_star
from starflow.warehouse.tickets import clean

# 2**14 HyperLogLog registers: a standard error under 1%, in at most 16 kB.
_HLL_BITS = 14

# A percentile's relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000

KEY_FIELDS = (
    "passenger_id",
    "flight_number",
    "airline_code",
    "origin_airport",
    "destination_airport",
)

# A value is frequent if it occurs in at least 1% of its field's rows. Tracking 10,000 values bounds
# the count error at 0.05% of the rows, so the threshold is that much lower to avoid missing any.
_MIN_FREQUENT_SHARE = 0.0095
_MAX_TRACKED_VALUES = 10_000


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count and approximate distinct count of each field after cleaning."""

    def build_hash_expr(field: Field) -> str:
        value = normalize_key(field.name) if field.is_text else field.name
        return f"if({field.name} IS NULL, NULL, xxhash64({value}))"

    def estimate_cardinality(feed: Feed) -> DataFrame:
        cleaned = clean(read_feed(spark, data_dir, feed), feed.field_names, keep=())
        hashes = project_wide(
            cleaned, (), {field.name: build_hash_expr(field) for field in feed.fields}
        )
        stats = hashes.selectExpr(
            *(
                f"struct(count({name}) AS filled,"
                f" hll_sketch_estimate(hll_sketch_agg({name}, {_HLL_BITS})) AS different) AS {name}"
                for name in feed.field_names
            )
        )
        field_exprs = {
            name: f"{name}.filled, {name}.different" for name in feed.field_names
        }
        columns = "field_name, filled_rows, approx_distinct"
        return stats.selectExpr(f"'{feed.name}' AS feed", stack(field_exprs, columns))

    return union_all(map(estimate_cardinality, FEEDS))


def approx_passenger_reach(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct passengers per airline name by month, by year and overall.

    The facts are scanned once to build ``passenger_sketches``; all periods derive from that table.
    """
    star = open_star(spark, location)
    facts = star.facts().filter("passenger_key IS NOT NULL")
    monthly_sketches = aggregate(
        star.label(facts, "airline_name", "departure_date"),
        ["airline_name", "trunc(departure_date, 'MONTH') AS month_start"],
        f"hll_sketch_agg(passenger_key, {_HLL_BITS}) AS sketch",
    )
    return estimate_reach_from_sketches(
        publish_table(monthly_sketches, output, "passenger_sketches")
    )


def estimate_reach_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct passenger estimates by month, by year and overall."""
    periods = {
        "month": "month_start",
        "year": "trunc(month_start, 'YEAR')",
        "all": "NULL",
    }
    return aggregate(
        monthly_sketches.selectExpr(
            "airline_name", "sketch", stack(periods, "grain, period_start")
        ),
        ["airline_name", "grain", "period_start"],
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_passengers",
    )


def approx_delay_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive delays per airline name and origin."""
    star = open_star(spark, location)
    labels = ["airline_name", "origin"]
    delays = aggregate(
        star.label(star.facts().filter("delay_min > 0"), *labels),
        labels,
        "count(*) AS delayed_tickets",
        f"percentile_approx(delay_min, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY}) AS p",
    )
    return delays.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized keys in at least 1% of a field's rows, such as hubs and group accounts."""
    top_k = int(1 / _MIN_FREQUENT_SHARE) * 2

    def estimate_top_keys(feed: Feed) -> DataFrame:
        key_fields = [name for name in KEY_FIELDS if name in feed.field_names]
        df = read_feed(spark, data_dir, feed)
        keys = prevent_filter_pushdown(
            df.selectExpr(
                *(f"{if_present(n, normalize_key(n))} AS {n}" for n in key_fields)
            )
        )
        sketches = keys.selectExpr(
            *(f"count({name}) AS {name}_rows" for name in key_fields),
            *(
                f"approx_top_k({name}, {top_k}, {_MAX_TRACKED_VALUES}) AS {name}"
                for name in key_fields
            ),
        )
        field_exprs = {name: f"{name}_rows, {name}" for name in key_fields}
        return sketches.selectExpr(stack(field_exprs, "field_name, field_rows, top"))

    return (
        union_all(map(estimate_top_keys, FEEDS))
        .selectExpr(
            "field_name", "inline(top) AS (key_value, approx_rows)", "field_rows"
        )
        .filter(
            f"key_value IS NOT NULL AND approx_rows >= {_MIN_FREQUENT_SHARE} * field_rows"
        )
    )
