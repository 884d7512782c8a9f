"""Test recovery from failed or interrupted loads, and idempotency of job reruns."""

import hashlib
from pathlib import Path

import pytest

from starflow.expected_sql import expected_sql
from starflow.model.star import ROLE_BY_KEY
from starflow.plans import dimensions, maintenance
from starflow.plans.integrity import check_foreign_keys
from starflow.sources.table import Table
from starflow.warehouse.store import Snapshot, Warehouse
from starflow.warehouse.tickets import pair
from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples


def fingerprint(data_dir: str) -> dict[str, str]:
    return {
        path.name: hashlib.sha256(path.read_bytes()).hexdigest()
        for path in Path(data_dir).iterdir()
    }


def test_create_leaves_existing_warehouse_unchanged(spark, odd_data, tmp_path):
    Warehouse(spark, str(tmp_path)).create()
    assert Warehouse(spark, str(tmp_path)).create(copy_of=odd_data).facts().isEmpty()


def test_dimension_load_is_idempotent(spark, odd_data, tmp_path):
    first_df, second_df = (
        dimensions.dim_passenger_load(spark, odd_data, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        collect_tuples(second_df),
        [(*row[:-1], False) for row in collect_tuples(first_df)],
    )


def test_fact_upsert_is_idempotent(spark, odd_data, tmp_path):
    facts_per_run = []
    for _ in range(2):
        maintenance.fact_upsert_by_record(spark, odd_data, str(tmp_path))
        facts_per_run.append(collect_tuples(Warehouse(spark, str(tmp_path)).facts()))
    assert_same_rows(*facts_per_run)


def test_summary_refresh_is_idempotent_and_writes_only_changed_rows(
    spark, odd_data, tmp_path
):
    job = maintenance.monthly_summary_refresh
    job(spark, odd_data, str(tmp_path))
    assert_matches_sql(job(spark, odd_data, str(tmp_path)), odd_data, expected_sql(job))
    summary_table = Table(spark, str(tmp_path / "monthly_summary"))
    _, refresh_commit = summary_table.commits()
    assert (
        summary_table.read_commits([refresh_commit]).filter("new_tickets = 0").isEmpty()
    )


def test_deduplication_reconciles_with_source_and_is_idempotent(
    spark, odd_data, tmp_path
):
    deduplicated_df = maintenance.fact_deduplicate(spark, odd_data, str(tmp_path))
    assert (
        maintenance.fact_deduplicate(spark, odd_data, str(tmp_path))
        .filter("copies > 1")
        .isEmpty()
    )
    removed_rows = collect_tuples(Table(spark, str(tmp_path / "removed_facts")).read())
    all_rows = [
        row[:-1] for row in removed_rows for _ in range(row[-1])
    ] + collect_tuples(deduplicated_df.drop("copies"))
    assert_same_rows(all_rows, collect_tuples(Snapshot(spark, odd_data).facts()))


def test_orphan_repair_records_cleared_keys_and_is_idempotent(
    spark, odd_data, tmp_path
):
    results = [
        maintenance.fact_orphan_repair(spark, odd_data, str(tmp_path)) for _ in range(2)
    ]
    cleared_df = Table(spark, str(tmp_path / "cleared_keys")).read()
    assert [df.selectExpr("sum(keys_cleared)").first()[0] for df in results] == [
        cleared_df.count(),
        0,
    ]
    orphans_df = check_foreign_keys(spark, odd_data).select("key_column", "orphan_key")
    assert set(collect_tuples(cleared_df.drop("fact_key"))) == set(
        collect_tuples(orphans_df)
    )
    assert check_foreign_keys(spark, str(tmp_path)).isEmpty()
    stores = Warehouse(spark, str(tmp_path)), Snapshot(spark, odd_data)
    assert_same_rows(
        *(collect_tuples(store.facts().drop(*ROLE_BY_KEY)) for store in stores)
    )
