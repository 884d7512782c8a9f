"""The fifteen standard reports, and the job that publishes them together.

``location`` is a warehouse or a snapshot folder. All fact rows are counted, including duplicates
and cancelled tickets, except those whose foreign key is null or matches no dimension member.
Dimension attributes are grouped exactly as stored, without normalization.

Facts are pre-aggregated by foreign key before being joined to a dimension. Each join therefore
sees one row per key, so hot keys such as hubs and group accounts cannot cause skew.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from starflow.functions.sums import (
    merge_totals,
    has_large_amounts,
    rounded_total,
    rounded_mean,
    total,
)
from starflow.functions.text import normalize_key
from starflow.model.star import LABELS
from starflow.operators.grouping import aggregate, union_all
from starflow.session import run_concurrently
from starflow.sources.table import resolve_output_folder, publish_table
from starflow.warehouse.store import Star, open_star

TOP_N = 5


def flights_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Count tickets per airline name, combining airline codes that share a name."""
    return _count_tickets_by(open_star(spark, location), "flights", "airline_name")


def top_destinations(spark: SparkSession, location: str) -> DataFrame:
    """Return the five most frequent destinations."""
    return _count_tickets_by(
        open_star(spark, location), "flights", "destination"
    ).limit(TOP_N)


def passengers_by_gender(spark: SparkSession, location: str) -> DataFrame:
    """Count tickets (not distinct passengers) per gender; unknown gender is its own group."""
    return _count_tickets_by(open_star(spark, location), "passengers", "gender")


def flights_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Count tickets per flight status."""
    return _count_tickets_by(open_star(spark, location), "flights", "status")


def avg_delay_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean positive delay per airline name, regardless of flight status."""
    star = open_star(spark, location)
    delayed = star.facts().filter("delay_min > 0")
    return _average_measure_by(
        star, delayed, "delay_min", "avg_delay_min", "airline_name"
    )


def revenue_by_currency(spark: SparkSession, location: str) -> DataFrame:
    """Return unconverted revenue and ticket count per currency, counting unpriced tickets too."""
    star = open_star(spark, location)
    has_large_values = has_large_amounts(star.facts(), "ticket_price")
    agg_exprs = (
        f"{total('ticket_price', has_large_values)} AS amount",
        "count(*) AS tickets",
    )
    per_member = star.summarize(star.facts(), ["currency"], *agg_exprs)
    revenue_expr = f"{rounded_total(merge_totals('amount', huge=has_large_values), has_large_values)} AS revenue"
    return _sort_report(
        aggregate(per_member, ["currency"], revenue_expr, "sum(tickets) AS tickets")
    )


def payment_method_usage(spark: SparkSession, location: str) -> DataFrame:
    """Rank all payment methods by usage."""
    return _count_tickets_by(open_star(spark, location), "uses", "payment_method")


def top_routes(spark: SparkSession, location: str) -> DataFrame:
    """Return the five most frequent directed routes."""
    return _count_tickets_by(
        open_star(spark, location), "flights", "origin", "destination"
    ).limit(TOP_N)


def flights_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Count tickets per departure year and month, in chronological order."""
    return _count_tickets_by(
        open_star(spark, location), "flights", "cal_year", "cal_month"
    )


def bookings_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Rank all sales channels by booking count."""
    return _count_tickets_by(open_star(spark, location), "bookings", "sales_channel")


def avg_price_by_cabin(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean USD price per cabin class."""
    star = open_star(spark, location)
    return _average_measure_by(
        star, star.facts(), "price_usd", "avg_price_usd", "cabin_class"
    )


def passengers_by_nationality(spark: SparkSession, location: str) -> DataFrame:
    """Count tickets per passenger nationality, excluding null nationalities."""
    counts = _count_tickets_by(open_star(spark, location), "passengers", "nationality")
    return counts.filter("nationality IS NOT NULL")


def avg_bags_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean number of bags per sales channel."""
    star = open_star(spark, location)
    return _average_measure_by(
        star, star.facts(), "bags_total", "avg_bags", "sales_channel"
    )


def cancellations_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Count cancelled tickets per airline name, matching on the normalized status."""
    star = open_star(spark, location)
    per_status = star.summarize(
        star.facts(), ["airline_name", "status"], "count(*) AS tickets"
    )
    cancelled = per_status.filter(f"{normalize_key('status')} = 'CANCELLED'")
    return _sort_report(
        aggregate(cancelled, ["airline_name"], "sum(tickets) AS cancellations")
    )


def flights_by_aircraft(spark: SparkSession, location: str) -> DataFrame:
    """Rank all aircraft types by ticket count."""
    return _count_tickets_by(open_star(spark, location), "flights", "aircraft_type")


REPORTS = (
    flights_by_airline,
    top_destinations,
    passengers_by_gender,
    flights_by_status,
    avg_delay_by_airline,
    revenue_by_currency,
    payment_method_usage,
    top_routes,
    flights_by_month,
    bookings_by_channel,
    avg_price_by_cabin,
    passengers_by_nationality,
    avg_bags_by_channel,
    cancellations_by_airline,
    flights_by_aircraft,
)


def report_suite(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish every report as a table in ``output`` and return their union in a common schema.

    Reports run concurrently, and each scans only the fact columns it needs. The model tables are
    left registered as views for ad hoc SQL.
    """
    output = resolve_output_folder(spark, output, "reports")

    def publish(report) -> DataFrame:
        published = publish_table(report(spark, location), output, report.__name__)
        return _to_common_schema(report.__name__, published)

    open_star(spark, location).register_views()
    return union_all(
        run_concurrently(spark, [partial(publish, report) for report in REPORTS])
    )


def _count_tickets_by(star: Star, alias: str, *labels: str) -> DataFrame:
    per_member = star.summarize(star.facts(), labels, "count(*) AS tickets")
    return _sort_report(aggregate(per_member, labels, f"sum(tickets) AS {alias}"))


def _average_measure_by(
    star: Star, facts: DataFrame, measure: str, alias: str, label: str
) -> DataFrame:
    has_large_values = has_large_amounts(facts, measure)
    agg_exprs = (
        f"{total(f'double({measure})', has_large_values)} AS amount",
        f"count({measure}) AS amounts",
    )
    mean_expr = rounded_mean(
        merge_totals("amount", huge=has_large_values), "sum(amounts)", has_large_values
    )
    per_member = star.summarize(facts, [label], *agg_exprs)
    return _sort_report(aggregate(per_member, [label], f"{mean_expr} AS {alias}"))


def _split_columns(report: DataFrame) -> tuple[list[str], list[str]]:
    """Split a report's columns into grouping columns and measures."""
    labels = [name for name in report.columns if name in LABELS]
    return labels, report.columns[len(labels) :]


def _get_sort_columns(report: DataFrame) -> list[Column]:
    """Return sort keys: chronological if monthly, else first measure descending, then labels."""
    labels, measures = _split_columns(report)
    label_order = [asc_nulls_last(label) for label in labels]
    return (
        label_order
        if "cal_month" in labels
        else [desc_nulls_last(measures[0]), *label_order]
    )


def _sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy(*_get_sort_columns(report))


def _to_common_schema(report_name: str, report: DataFrame) -> DataFrame:
    labels, measures = ([*names, "NULL"] for names in _split_columns(report))
    named_report = report.selectExpr(f"'{report_name}' AS report_name", "*")
    row_number = F.row_number().over(
        Window.partitionBy("report_name").orderBy(*_get_sort_columns(report))
    )
    return named_report.withColumn("place", row_number).selectExpr(
        "report_name",
        "place",
        f"string({labels[0]}) AS label_1",
        f"string({labels[1]}) AS label_2",
        f"double({measures[0]}) AS value_1",
        f"double({measures[1]}) AS value_2",
    )
