"""Scheduled incremental loads of landed deliveries, and withdrawal of faulty deliveries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starflow.model.feeds import DEFAULT_RULES, CleaningRules
from starflow.model.star import FACT
from starflow.operators.grouping import union_all
from starflow.sources.datasets import read_feeds
from starflow.sources.table import Table
from starflow.warehouse.deliveries import ALL_DAYS, Period
from starflow.warehouse.load import Load
from starflow.warehouse.store import Warehouse, open_output_warehouse
from starflow.warehouse.tickets import pair

_SECOND_QUARTER = Period(date(2024, 4, 1), date(2024, 6, 30))


def load_new_deliveries(
    flights: DataFrame,
    bookings: DataFrame,
    location: str,
    period: Period = ALL_DAYS,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Load]:
    """Load all pending landed deliveries in ``period`` as one batch, regardless of their age.

    An interrupted load is resumed first. Returns the loads that had work to do. Raises if a
    delivery's row count has changed since it was loaded; withdraw that delivery and rerun.
    """
    warehouse = Warehouse(flights.sparkSession, location).create()
    batches = warehouse.ledger.due((flights, bookings), period, lambda day: "scheduled")
    return [
        Load(warehouse, batch.load_id, rules).run(batch.tickets()) for batch in batches
    ]


def withdraw_deliveries(
    spark: SparkSession, location: str, days: Collection[date]
) -> None:
    """Remove the facts and quarantined tickets of the given deliveries so they can be reloaded.

    The facts are archived in ``withdrawn_facts``. Dimension members and all other keys are
    unchanged. Deliveries that are not loaded are ignored, and an interrupted run is safe to retry.
    """
    warehouse, requested_days, loaded_days = (
        Warehouse(spark, location),
        set(map(str, days)),
        set(),
    )
    for load_id, deliveries in warehouse.ledger.loads().items():
        matching_days = requested_days & {delivery.day for delivery in deliveries}
        if matching_days and not warehouse.is_loaded(load_id):
            raise ValueError(f"finish load {load_id} before withdrawing its deliveries")
        loaded_days |= matching_days
    if not loaded_days:
        return

    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(loaded_days))
    is_withdrawn = f"(delivered_on IN ({date_literals})) IS TRUE"
    facts = warehouse.traced_facts.read()
    archive_table = Table(spark, warehouse.path("withdrawn_facts"))
    if not facts.filter(is_withdrawn).isEmpty():
        archive_table.append(
            facts.filter(is_withdrawn), warehouse.traced_facts.state_label()
        )
        warehouse.traced_facts.replace(facts.filter(f"NOT ({is_withdrawn})"))
    warehouse.quarantine.replace(
        warehouse.quarantine.read().filter(f"NOT ({is_withdrawn})")
    )
    warehouse.ledger.withdraw(loaded_days)


def warehouse_scheduled_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = _SECOND_QUARTER,
) -> DataFrame:
    """Run three scheduled loads on a copy of the stored warehouse; return the facts each appended.

    Run 1 loads ``period``, before any later delivery has landed. Run 2 loads the remaining
    deliveries, and run 3 is a no-op.
    """
    warehouse = open_output_warehouse(spark, output, copy_of=data_dir)
    feeds = read_feeds(spark, data_dir)
    landed_positions = Period(last=period.last).of(pair(*feeds)).select("row_pos")
    early_feeds = [feed.join(landed_positions, "row_pos", "semi") for feed in feeds]
    runs = [(early_feeds, period), (feeds, ALL_DAYS), (feeds, ALL_DAYS)]
    appended_facts = [warehouse.facts().limit(0).selectExpr("*", "0 AS run_no")]
    for run_no, (run_feeds, run_period) in enumerate(runs, 1):
        for load in load_new_deliveries(*run_feeds, warehouse.location, run_period):
            appended_facts.append(load.facts().selectExpr("*", f"{run_no} AS run_no"))
    return union_all(appended_facts).select(FACT.key, "run_no", *FACT.column_names[1:])


def delivery_withdraw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a copy of the stored warehouse, then withdraw the deliveries with an unpaired row.

    Returns the remaining facts with their delivery date, which is null for pre-existing facts.
    """
    warehouse = open_output_warehouse(spark, output, copy_of=data_dir)
    tickets = pair(*read_feeds(spark, data_dir))
    Load(warehouse).run(tickets)
    unpaired_days = tickets.filter("has_flight <> has_booking").selectExpr(
        "string(delivered_on)"
    )
    withdraw_deliveries(
        spark,
        warehouse.location,
        [day for (day,) in unpaired_days.distinct().collect()],
    )
    columns = ("fact_key", "record_id", "passenger_key", "price_usd", "delivered_on")
    return warehouse.traced_facts.read().select(*columns).distinct()
