"""Test the physical plan properties that job performance depends on."""

import re

from starflow.model.feeds import FLIGHTS
from starflow.plans import (
    cleaning,
    dimensions,
    ingest,
    integrity,
    profiling,
    reports,
    sales,
)
from starflow.sources.datasets import read_feed, read_feeds
from starflow.warehouse.members import key_map
from starflow.warehouse.tickets import clean, pair, stage
from tests.comparing import physical_plan

JIT_LIMIT_BYTES = 8000


def scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", "".join(inputs)))


def test_csv_read_does_not_shuffle_raw_text(spark, small_data):
    shuffled = shuffled_columns(
        physical_plan(ingest.flights_csv_read(spark, small_data))
    )
    assert "filled_lines" in shuffled and not shuffled & {"line_text", "value"}


def test_cleaned_feed_supports_predicate_pushdown_and_column_pruning(spark, small_data):
    df = (
        cleaning.flights_clean(spark, small_data)
        .filter("row_pos < 10")
        .select("row_pos", "seat")
    )
    plan = physical_plan(df)
    assert "LessThan(row_pos,10)" in plan and scanned_columns(plan) == [
        {"row_pos", "seat"}
    ]


def test_report_pushes_down_filter_and_prunes_fact_columns(spark, small_data):
    plan = physical_plan(reports.avg_delay_by_airline(spark, small_data))
    assert "GreaterThan(delay_min,0.0)" in plan
    assert {"airline_key", "delay_min"} in scanned_columns(plan)


def test_valid_foreign_keys_are_filtered_out_before_shuffle(spark, small_data):
    plan = physical_plan(integrity.check_foreign_keys(spark, small_data))
    operators = re.findall(r"^\(\d+\) (\w+Join|Exchange)", plan, re.MULTILINE)
    assert operators == ["BroadcastHashJoin", "Exchange"] * 2


def test_feed_job_prunes_unused_columns(spark, small_data):
    scans = scanned_columns(
        physical_plan(profiling.feed_pairing_audit(spark, small_data))
    )
    assert [scan - {"row_pos", "delivered_on"} for scan in scans] == [
        {"departure_datetime"},
        {"booking_datetime"},
    ]


def test_salted_lookup_join_preserves_column_pruning(spark, small_data, as_if_large):
    plan = physical_plan(sales.sales_mix_cube(spark, small_data))
    assert "_salt" in plan
    assert not any("seat" in scan for scan in scanned_columns(plan))


def test_filter_does_not_duplicate_cleaning_expression(spark, small_data):
    cleaned_df = clean(read_feed(spark, small_data, FLIGHTS), ["delay_min"])
    filtered_df = cleaned_df.filter("delay_min > 0")
    assert (
        physical_plan(filtered_df).count("RLIKE")
        == physical_plan(cleaned_df).count("RLIKE")
        > 0
    )


def test_twelve_code_lookups_reuse_one_broadcast(spark, small_data, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(dimensions.fact_key_lookup(spark, small_data))
    assert len(re.findall(r"\) BroadcastExchange", plan)) == 2


def test_staging_codegen_methods_stay_under_jit_limit(spark, small_data, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        plan = (
            stage(pair(*read_feeds(spark, small_data)))
            ._jdf.queryExecution()
            .executedPlan()
        )
        stages = (
            spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
                plan
            )
        )
    method_sizes = [
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    ]
    assert max(method_sizes) < JIT_LIMIT_BYTES
