"""Operations analytics: punctuality, routes, airport traffic and the route network.

``location`` is a warehouse or a snapshot folder. Facts are aggregated first, so window functions
and graph algorithms run on data whose size depends on the dimensions, not on the ticket count.
"""

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.sums import merge_totals, rounded_total, total
from starflow.functions.text import normalize_key
from starflow.operators.graphs import page_rank, shortest_paths
from starflow.operators.grouping import aggregate
from starflow.warehouse.store import Star, open_star

TOP_ROUTES = 5


def airline_punctuality_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return punctuality metrics per airline name and month, ranked by on-time ticket share."""
    star = open_star(spark, location)
    daily_stats = star.summarize(
        star.facts(),
        ["airline_name", "departure_date", "status"],
        "count(*) AS tickets",
        "count_if(delay_min > 0) AS delays",
        "sum(if(delay_min > 0, delay_min, NULL)) AS delay_min",
    )

    def build_share_expr(status: str) -> str:
        return f"sum(if({normalize_key('status')} = '{status}', tickets, 0)) / sum(tickets)"

    monthly_stats = aggregate(
        daily_stats,
        ["airline_name", "trunc(departure_date, 'MONTH') AS month_start"],
        "sum(tickets) AS tickets",
        f"{build_share_expr('ON_TIME')} AS on_time_share",
        f"{build_share_expr('CANCELLED')} AS cancelled_share",
        "try_divide(sum(delay_min), sum(delays)) AS avg_delay_min",
    )
    previous_month_window = (
        "PARTITION BY airline_name ORDER BY year(month_start) * 12 + month(month_start) "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return monthly_stats.selectExpr(
        "*",
        "rank() OVER (PARTITION BY month_start ORDER BY on_time_share DESC) AS month_rank",
        f"max(on_time_share) OVER ({previous_month_window}) AS previous_share",
    )


def top_routes_per_airline(spark: SparkSession, location: str) -> DataFrame:
    """Return the five busiest routes per airline name, with their revenue and ticket share."""
    star = open_star(spark, location)
    group_cols = ["airline_name", "origin", "destination"]
    measures = ("count(*) AS tickets", f"{total('price_usd')} AS revenue")
    routes = aggregate(
        star.summarize(star.facts(), group_cols, *measures),
        group_cols,
        "sum(tickets) AS tickets",
        f"{rounded_total(merge_totals('revenue'))} AS revenue_usd",
    )
    by_airline = "PARTITION BY airline_name"
    return routes.selectExpr(
        "airline_name",
        f"row_number() OVER ({by_airline} ORDER BY tickets DESC, origin, destination) AS place",
        "origin",
        "destination",
        "tickets",
        f"tickets / sum(tickets) OVER ({by_airline}) AS ticket_share",
        "revenue_usd",
    ).filter(f"place <= {TOP_ROUTES}")


def airport_daily_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Count departing and arriving tickets per airport and day, with a rolling seven-day total."""
    star = open_star(spark, location)
    outbound = star.summarize(
        star.facts(), ["origin", "departure_date"], "count(*) AS tickets"
    )
    inbound = star.summarize(
        star.facts(), ["destination", "arrival_date"], "count(*) AS tickets"
    )
    movements = (
        outbound.selectExpr("origin", "departure_date", "tickets", "0")
        .union(inbound.selectExpr("destination", "arrival_date", "0", "tickets"))
        .toDF("airport_code", "calendar_date", "departures", "arrivals")
    )
    daily_traffic = aggregate(
        movements,
        ["airport_code", "calendar_date"],
        "sum(departures) AS departures",
        "sum(arrivals) AS arrivals",
    )
    window = (
        "PARTITION BY airport_code ORDER BY unix_date(calendar_date) RANGE 6 PRECEDING"
    )
    return daily_traffic.selectExpr(
        "*", f"sum(departures + arrivals) OVER ({window}) AS traffic_7d"
    )


def route_fewest_legs(spark: SparkSession, location: str) -> DataFrame:
    """Return the minimum number of legs and the first stop for each connected airport pair."""
    paths = shortest_paths(_build_route_edges(open_star(spark, location)))
    return paths.toDF("origin", "destination", "legs", "first_stop")


def airport_hub_rank(spark: SparkSession, location: str) -> DataFrame:
    """Return each airport's PageRank in the route network, weighted by ticket count."""
    return page_rank(_build_route_edges(open_star(spark, location))).toDF(
        "airport_code", "score"
    )


def _build_route_edges(star: Star) -> DataFrame:
    """Build edges between airport codes, weighted by ticket count and excluding self-loops."""
    routes = star.summarize(
        star.facts(), ["origin", "destination"], "count(*) AS tickets"
    )
    edges = routes.filter("origin <> destination")
    return aggregate(
        edges, ["origin AS src", "destination AS dst"], "sum(tickets) AS weight"
    )
