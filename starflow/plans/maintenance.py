"""Maintenance of the fact table and its derived tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.sums import merge_totals, rounded_total, total
from starflow.functions.text import normalize_key
from starflow.model.feeds import FIELDS
from starflow.model.star import DIMENSION_GROUPS, FACT, LABELS, MEASURES, ROLES, STATUS
from starflow.operators.duplicates import drop_exact_duplicates, split_by_key_uniqueness
from starflow.operators.grouping import aggregate, first_per_key, last_per_key, stack
from starflow.operators.joins import broadcast_if_small, lookup_join
from starflow.operators.ordering import number_rows_by_position
from starflow.operators.projection import prevent_filter_pushdown
from starflow.operators.sieve import BloomFilter
from starflow.session import run_concurrently
from starflow.sources.datasets import read_feeds
from starflow.sources.scratch import materialize, temporary_folder
from starflow.sources.table import Table, resolve_output_folder, publish_table
from starflow.warehouse.deliveries import (
    ALL_DAYS,
    LoadLedger,
    Period,
    summarize_deliveries,
)
from starflow.warehouse.facts import unnumbered_facts
from starflow.warehouse.load import extend_dimensions, build_key_maps, new_load_id
from starflow.warehouse.store import Star, open_star, open_output_warehouse
from starflow.warehouse.tickets import stage, get_valid_tickets

_SUMMARY_KEY = ("month_start", "airline_code")
_EXPORT_PARTITION_COLUMNS = ("cal_year", "cal_month")


def fact_upsert_by_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feeds by ``record_id`` into a copy of the stored warehouse.

    A ticket's latest valid version overwrites all matching facts, preserving only their keys, or is
    inserted if there is no match. Returns each fact's status, main measures and ``merge_action``.
    """
    warehouse = open_output_warehouse(spark, output, copy_of=data_dir)
    existing_statuses = warehouse.read(STATUS.table).selectExpr(
        "member_key", "TRUE AS was_stored"
    )
    tickets = get_valid_tickets(*read_feeds(spark, data_dir), list(FIELDS))
    load_id = new_load_id()
    with temporary_folder(spark, "upsert") as scratch:
        latest_tickets = _get_latest_tickets(materialize(tickets, scratch), scratch)
        extend = partial(
            extend_dimensions,
            warehouse,
            latest_tickets,
            load_id=load_id,
            scratch=scratch,
        )
        groups = run_concurrently(
            spark, [partial(extend, group) for group in DIMENSION_GROUPS]
        )
        incoming = materialize(
            unnumbered_facts(latest_tickets, build_key_maps(groups)), scratch
        )
        fact_table = warehouse.traced_facts
        upserted = _merge(
            fact_table.read(), incoming, warehouse.highest_fact_key(), scratch
        )
        merged = fact_table.replace(upserted, load_id)

    statuses = (
        warehouse.read(STATUS.table)
        .join(existing_statuses, "member_key", "left")
        .selectExpr(
            "member_key AS status_key",
            f"{normalize_key('member_value')} AS status",
            "was_stored",
        )
    )
    # A new dimension member's surrogate key may collide with an orphan key in an unchanged fact.
    status_expr = "if(was_stored OR merge_action <> 'kept', status, NULL) AS status"
    columns = (
        "fact_key",
        "record_id",
        status_expr,
        "delay_min",
        "ticket_price",
        "price_usd",
    )
    with_status = lookup_join(
        merged, materialize(statuses.distinct()), "status_key", FACT.key
    )
    result = with_status.selectExpr(*columns, "merge_action")
    # Only pre-existing facts can have duplicates.
    is_new = "merge_action = 'inserted'"
    return (
        result.filter(f"NOT ({is_new})").distinct().unionByName(result.filter(is_new))
    )


def fact_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate facts in a copy of the stored warehouse, keeping the lowest key per ticket.

    Facts without a ``record_id`` are duplicates only if they share a key. Each distinct removed row
    is written to the ``removed_facts`` table with its removal count. Returns the retained facts
    with ``copies``, the number of stored rows that each represents.
    """
    warehouse = open_output_warehouse(spark, output, copy_of=data_dir)
    ticket_key = ["ticket_id", "by_record"]
    fact_table = warehouse.traced_facts
    facts = fact_table.read().selectExpr(
        "*",
        "coalesce(record_id, fact_key) AS ticket_id",
        "record_id IS NOT NULL AS by_record",
    )
    unique, duplicates = split_by_key_uniqueness(facts, ticket_key)
    with temporary_folder(spark, "deduplicate") as scratch:
        retained = materialize(
            first_per_key(duplicates, ticket_key, FACT.key, "count(*) AS copies"),
            scratch,
        )
        count_deltas = duplicates.selectExpr("*", "1 AS change").unionByName(
            retained.selectExpr("* EXCEPT (copies)", "-1 AS change")
        )
        removed = aggregate(
            count_deltas, FACT.column_names, "sum(change) AS copies"
        ).filter("copies > 0")
        Table(spark, warehouse.path("removed_facts")).append(
            removed, fact_table.state_label()
        )
        deduplicated = unique.selectExpr("*", "1L AS copies").unionByName(retained)
        return fact_table.replace(deduplicated.drop(*ticket_key)).drop("delivered_on")


def fact_orphan_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Set the fact table's orphan foreign keys to null in a copy of the stored warehouse.

    Otherwise a later load could assign those keys to new dimension members. The cleared values are
    written to the ``cleared_keys`` table. Returns each fact's keys and how many were cleared.
    """
    warehouse = open_output_warehouse(spark, output, copy_of=data_dir)
    fact_table = warehouse.traced_facts
    facts = flagged = fact_table.read()
    for role in ROLES:
        members = warehouse.read(role.dimension.table)
        dimension_keys = members.selectExpr(
            f"{role.dimension.key} AS {role.key}", f"TRUE AS {role.key}_known"
        )
        flagged = lookup_join(
            flagged, dimension_keys, role.key, FACT.key, key_source=facts
        )

    keys = [role.key for role in ROLES]
    orphan_exprs = {key: f"if({key}_known, NULL, {key})" for key in keys}
    cleared = flagged.selectExpr(
        FACT.key, stack(orphan_exprs, "key_column, orphan_key")
    ).dropna()
    Table(spark, warehouse.path("cleared_keys")).append(
        cleared.distinct(), fact_table.state_label()
    )
    repaired = flagged.selectExpr(
        *(
            f"if({c}_known, {c}, NULL) AS {c}" if c in keys else c
            for c in facts.columns
        ),
        f"array_size(array_compact(array({', '.join(orphan_exprs.values())}))) AS keys_cleared",
    )
    return (
        fact_table.replace(repaired).select(FACT.key, *keys, "keys_cleared").distinct()
    )


def monthly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Summarize the stored facts by month and airline, then merge in the landed feeds.

    The refresh is incremental: the ``monthly_summary`` table tracks its processed deliveries, and
    only new ones are merged. Raises if a processed delivery has since changed.
    """
    path = f"{resolve_output_folder(spark, output, 'summary')}/monthly_summary"
    summary = Table(spark, path, key=_SUMMARY_KEY)
    summary.append(build_monthly_summary(open_star(spark, data_dir)), "stored-facts")
    ledger = LoadLedger(spark, f"{path}/_deliveries", summary.has)
    for batch in ledger.due(read_feeds(spark, data_dir), period, lambda day: "refresh"):
        ledger.record(batch.load_id, summarize_deliveries(batch.tickets()))
        fields = (
            "is_valid",
            "departure_datetime",
            "airline_code",
            "ticket_price_usd_est",
        )
        tickets = prevent_filter_pushdown(stage(batch.tickets()).select(*fields))
        merge_into_summary(summary, tickets.filter("is_valid"), batch.load_id)
    return summary.read().selectExpr(
        "* EXCEPT (revenue)", f"{rounded_total('revenue')} AS revenue_usd"
    )


def build_monthly_summary(star: Star) -> DataFrame:
    """Aggregate stored facts by month and airline. Revenue stays unrounded for later merges."""
    facts = star.label(
        star.label(star.facts(), "departure_date"), "airline_code", how="left"
    )
    return aggregate(
        facts,
        [
            "trunc(departure_date, 'MONTH') AS month_start",
            f"{normalize_key('airline_code')} AS airline_code",
        ],
        "count(*) AS stored_tickets",
        "0L AS new_tickets",
        f"{total('price_usd')} AS revenue",
    )


def merge_into_summary(summary: Table, tickets: DataFrame, load_id: str) -> None:
    """Upsert the summary rows affected by cleaned tickets; facts and other rows are unchanged."""
    increments = aggregate(
        tickets.filter("departure_datetime IS NOT NULL"),
        [
            "trunc(departure_datetime, 'MONTH') AS month_start",
            "upper(airline_code) AS airline_code",
        ],
        "0L AS stored_tickets",
        "count(*) AS new_tickets",
        f"{total('ticket_price_usd_est')} AS revenue",
        "TRUE AS is_touched",
    )
    merged = aggregate(
        summary.read().unionByName(increments, allowMissingColumns=True),
        _SUMMARY_KEY,
        "sum(stored_tickets) AS stored_tickets",
        "sum(new_tickets) AS new_tickets",
        f"{merge_totals('revenue')} AS revenue",
        "bool_or(is_touched) AS is_touched",
    )
    summary.append(merged.filter("is_touched").drop("is_touched"), load_id)


def star_flat_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``flat_tickets`` table with deduplicated, denormalized facts.

    It is partitioned by departure year and month. Unknown dates go to Spark's default partition.
    """
    star = open_star(spark, location)
    labelled = star.label(
        drop_exact_duplicates(star.facts(), FACT.key), *LABELS, how="left"
    )
    fact_columns = ("fact_key", "record_id", "flight_number", "seat")
    denormalized = labelled.selectExpr(
        *fact_columns, *LABELS, *(measure.name for measure in MEASURES)
    )
    # Rebalance to write few files per month while still splitting oversized months.
    rebalanced = denormalized.hint("rebalance", *_EXPORT_PARTITION_COLUMNS)
    return publish_table(
        rebalanced, output, "flat_tickets", _EXPORT_PARTITION_COLUMNS
    ).drop(*_EXPORT_PARTITION_COLUMNS)


def _get_latest_tickets(tickets: DataFrame, scratch: str) -> DataFrame:
    """Return the latest ticket per ``record_id``. Rows known to be unique shuffle only their id."""
    version_counts = aggregate(tickets, ["record_id"], "count(*) AS versions")
    unique, possible_duplicates = BloomFilter(
        version_counts.filter("versions > 1"), "record_id", scratch
    ).split(tickets)
    return unique.unionByName(
        materialize(
            last_per_key(possible_duplicates, ["record_id"], "row_pos"), scratch
        )
    )


def _merge(
    existing: DataFrame, incoming: DataFrame, max_key: int, scratch: str
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and return all facts with their ``merge_action``.

    Incoming facts have no surrogate key yet and must be unique by ``record_id``. A semi join on the
    ids finds the matches first. Full rows are joined only where an id may be on both sides; all
    others pass through without a shuffle.
    """
    incoming_ids = incoming.select("record_id")
    matches = lookup_join(
        existing.select(FACT.key, "record_id"),
        incoming_ids,
        "record_id",
        FACT.key,
        "semi",
    )
    matched_ids = materialize(matches.select("record_id").distinct(), scratch)
    bloom_filter = BloomFilter(matched_ids, "record_id", scratch)
    unaffected, possibly_affected = bloom_filter.split(existing)
    definitely_new, candidates = bloom_filter.split(incoming)
    candidates = materialize(candidates, scratch)
    unmatched = definitely_new.unionByName(
        candidates.join(broadcast_if_small(matched_ids), "record_id", "anti")
    )
    positions = materialize(unmatched.select("row_pos"), scratch)
    numbered = number_rows_by_position(
        unmatched, FACT.key, "row_pos", max_key + 1, positions, scratch
    )

    update_columns = [
        name for name in FACT.column_names if name not in (FACT.key, "record_id")
    ]
    updates = candidates.selectExpr(
        "record_id", f"struct({', '.join(update_columns)}) AS new"
    )
    merged = lookup_join(possibly_affected, updates, "record_id", FACT.key).selectExpr(
        *(
            f"if(new IS NULL, {c}, new.{c}) AS {c}" if c in update_columns else c
            for c in existing.columns
        ),
        "if(new IS NULL, 'kept', 'updated') AS merge_action",
    )
    inserted = numbered.selectExpr(*FACT.column_names, "'inserted' AS merge_action")
    unchanged = unaffected.selectExpr("*", "'kept' AS merge_action")
    return merged.unionByName(unchanged).unionByName(inserted, allowMissingColumns=True)
