"""Sales analytics: revenue rollups, sales mix, booking curve, lifetime value and price outliers.

``location`` is a warehouse or a snapshot folder. All fact rows are counted, including duplicates
and cancelled tickets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starflow.functions.sums import merge_totals, rounded_total, total
from starflow.model.feeds import BOOKINGS
from starflow.model.star import PASSENGER
from starflow.operators.grouping import aggregate, literal_rows
from starflow.operators.joins import lookup_join
from starflow.operators.medians import exact_medians
from starflow.operators.ordering import Order, with_preceding_sum
from starflow.sources.datasets import read_feed
from starflow.sources.scratch import materialize
from starflow.warehouse.store import Star, open_star
from starflow.warehouse.tickets import clean

# Ordered from finest to coarsest to match the rollup levels.
_GRAINS = ("day", "month", "quarter", "year", "total")

# A price is an outlier if its implied exchange rate is off the median by more than this factor.
OUTLIER_FACTOR = 2


def revenue_calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up tickets, distinct passengers and revenue by departure date.

    The grains are day, month, quarter, year and grand total.
    """
    star = open_star(spark, location)
    sales = star.summarize(
        star.facts(),
        ["departure_date"],
        "count(*) AS tickets",
        f"{total('price_usd')} AS revenue",
    )
    # A placeholder row with a null date guarantees a grand total even if there are no facts.
    daily = sales.unionByName(
        _count_first_departures(star), allowMissingColumns=True
    ).unionByName(literal_rows(spark, "tickets", [["0L"]]), allowMissingColumns=True)
    date_parts = [
        f"{grain}(departure_date) AS cal_{grain}" for grain in reversed(_GRAINS[:-1])
    ]
    with_date_parts = daily.selectExpr(*date_parts, "*")
    calendar_columns = with_date_parts.columns[: len(date_parts)]
    level_expr = "bit_count(grouping_id())"
    grain_names = ", ".join(f"'{grain}'" for grain in _GRAINS)
    passenger_sums = ", ".join(f"sum(first_in_{grain})" for grain in _GRAINS)
    periods = with_date_parts.rollup(*calendar_columns).agg(
        expr(f"array({grain_names})[{level_expr}] AS grain"),
        expr("sum(tickets) AS tickets"),
        expr(f"coalesce(array({passenger_sums})[{level_expr}], 0) AS passengers"),
        expr(f"{rounded_total(merge_totals('revenue'))} AS revenue_usd"),
    )
    return periods.filter("tickets > 0 OR grain = 'total'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def sales_mix_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a sales cube over channel, payment method, cabin and gender, with subtotals.

    ``summed_over`` is the grouping ID: bits 8, 4, 2 and 1 mark which of the four columns a row
    aggregates over. It distinguishes subtotal nulls from the nulls of unknown dimension members.
    """
    star = open_star(spark, location)
    cube_columns = ("sales_channel", "payment_method", "cabin_class", "gender")
    # Pre-aggregate so the cube's sixteen grouping sets expand the base cells, not every fact row.
    base_cells = aggregate(
        star.label(star.facts(), *reversed(cube_columns), how="left"),
        cube_columns,
        "count(*) AS tickets",
        f"{total('price_usd')} AS revenue",
        "sum(bags_total) AS bags",
    )
    cube = base_cells.cube(*cube_columns).agg(
        expr("int(grouping_id()) AS summed_over"),
        expr("sum(tickets) AS tickets"),
        expr(f"{rounded_total(merge_totals('revenue'))} AS revenue_usd"),
        expr("sum(bags) AS bags"),
    )
    return cube.selectExpr("summed_over", "* EXCEPT (summed_over)")


def booking_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Compute the booking curve by cabin and lead time in whole weeks.

    Each row has the ticket count, median price and cumulative share sold.
    """
    star = open_star(spark, location)
    facts = star.label(star.facts(), "cabin_class", "booking_date", "departure_date")
    group_keys = ["cabin_class", "weeks_ahead"]
    weeks_ahead_expr = (
        "int(datediff(departure_date, booking_date) DIV 7) AS weeks_ahead"
    )
    bookings = facts.filter("booking_date <= departure_date").selectExpr(
        "*", weeks_ahead_expr
    )
    price_counts = materialize(
        aggregate(bookings, [*group_keys, "price_usd"], "count(*) AS tickets")
    )
    window = "PARTITION BY cabin_class"
    share_expr = f"sum(tickets) OVER ({window} ORDER BY weeks_ahead DESC) / sum(tickets) OVER ({window})"
    return (
        aggregate(price_counts, group_keys, "sum(tickets) AS tickets")
        .join(
            exact_medians(price_counts, group_keys, "price_usd", weight="tickets"),
            group_keys,
            "left",
        )
        .selectExpr(
            *group_keys,
            "tickets",
            "median AS median_price_usd",
            f"{share_expr} AS share_sold",
        )
    )


def open_bookings_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and value of tickets sold but not yet departed, per airline name and day.

    Each ticket produces an open and a close event instead of one row per day. The running balance
    is computed only on event dates and forward-filled until the next event.
    """
    star = open_star(spark, location)
    facts = star.label(star.facts(), "airline_name", "booking_date", "departure_date")
    events = facts.filter("booking_date < departure_date").selectExpr(
        "airline_name",
        "coalesce(price_usd, 0) AS price",
        "stack(2, booking_date, 1, departure_date, -1) AS (since, change)",
    )
    daily_deltas = aggregate(
        events,
        ["airline_name", "since"],
        "sum(change) AS tickets",
        f"{total('(change * price)')} AS value",
    )
    window = "PARTITION BY airline_name ORDER BY since"
    balances = daily_deltas.selectExpr(
        "*",
        f"lead(since) OVER ({window}) AS next_change",
        f"sum(tickets) OVER ({window}) AS open_tickets",
        f"{rounded_total(merge_totals('value', window))} AS open_value_usd",
    )
    return balances.filter("open_tickets > 0").selectExpr(
        "airline_name",
        "explode(sequence(since, next_change - 1)) AS calendar_date",
        "open_tickets",
        "open_value_usd",
    )


def passenger_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """Return each passenger's tickets, revenue, travel span, favourite airline and revenue rank."""
    star = open_star(spark, location)
    facts = star.label(star.facts(), "airline_name", "departure_date", how="left")
    per_passenger = aggregate(
        facts,
        ["passenger_key"],
        "count(*) AS tickets",
        f"{rounded_total(total('price_usd'))} AS revenue_usd",
        "min(departure_date) AS first_departure",
        "max(departure_date) AS last_departure",
    )
    per_airline = aggregate(
        facts.filter("airline_name IS NOT NULL"),
        ["passenger_key", "airline_name"],
        "count(*) AS trips",
    )
    favourite_expr = (
        "min(struct(-trips, airline_name)).airline_name AS favourite_airline"
    )
    passengers = materialize(
        star.read(PASSENGER.table)
        .select("passenger_key")
        .join(per_passenger, "passenger_key", "left")
        .join(
            aggregate(per_airline, ["passenger_key"], favourite_expr),
            "passenger_key",
            "left",
        )
        .fillna(0, ["tickets", "revenue_usd"])
    )
    revenue_counts = aggregate(passengers, ["revenue_usd"], "count(*) AS members")
    cumulative_counts = with_preceding_sum(
        revenue_counts, "richer", "members", Order.of_number("-revenue_usd")
    )
    ranks = cumulative_counts.selectExpr("revenue_usd", "richer + 1 AS value_rank")
    ranked = lookup_join(
        passengers, materialize(ranks), "revenue_usd", spread_by="passenger_key"
    )
    return ranked.select(*passengers.columns, "value_rank")


def price_estimate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose price disagrees with their USD estimate, e.g. from a misparsed comma.

    A booking's implied exchange rate is compared with the median for its currency and month.
    """
    fields = ["currency", "booking_datetime", "ticket_price", "ticket_price_usd_est"]
    bookings = clean(read_feed(spark, data_dir, BOOKINGS), fields).dropna()
    rates = materialize(
        bookings.filter("ticket_price > 0 AND ticket_price_usd_est > 0").selectExpr(
            "row_pos",
            "upper(currency) AS currency",
            "trunc(booking_datetime, 'MONTH') AS month_start",
            "ticket_price / ticket_price_usd_est AS implied_rate",
        )
    )
    group_keys = ["currency", "month_start"]
    medians = materialize(exact_medians(rates, group_keys, "implied_rate"))
    return (
        lookup_join(rates, medians, group_keys, spread_by="row_pos")
        .filter(
            f"implied_rate NOT BETWEEN median / {OUTLIER_FACTOR} AND median * {OUTLIER_FACTOR}"
        )
        .selectExpr(*rates.columns, "median AS median_rate")
    )


def _count_first_departures(star: Star) -> DataFrame:
    """Count, per date and grain, the passengers departing for the first time in that period.

    Unlike distinct counts these are additive, so one pass covers all grains. Rows are deduplicated
    by passenger and date before the window is applied.
    """
    facts = star.label(
        star.facts().filter("passenger_key IS NOT NULL"), "departure_date"
    )
    previous_date_expr = (
        "lag(departure_date) OVER (PARTITION BY passenger_key ORDER BY departure_date)"
    )
    departures = facts.select("passenger_key", "departure_date").distinct()
    return aggregate(
        departures.selectExpr("departure_date", f"{previous_date_expr} AS earlier"),
        ["departure_date"],
        "count(*) AS first_in_day",
        *(
            f"count_if(earlier IS NULL OR earlier < trunc(departure_date, '{grain}'))"
            f" AS first_in_{grain}"
            for grain in _GRAINS[1:-1]
        ),
        "count_if(earlier IS NULL) AS first_in_total",
    )
