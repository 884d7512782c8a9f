"""Test sketch-based approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starflow.expected_sql import build_statement
from starflow.plans import sketches
from tests.comparing import run_sql, collect_tuples


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_key(rows: list[tuple], num_key_columns: int) -> dict[tuple, tuple]:
    values_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_feed_cardinality(spark, data):
    exact = collect_by_key(
        run_sql(data, build_statement("exact_feed_cardinality"))[1], 2
    )
    estimated = collect_by_key(
        collect_tuples(sketches.approx_feed_cardinality(spark, data)), 2
    )
    assert estimated.keys() == exact.keys() and len(exact) == 26
    for field, (non_null, distinct) in estimated.items():
        assert non_null == exact[field][0] and is_within_tolerance(
            distinct, exact[field][1]
        ), field


def test_passenger_reach(spark, data):
    exact = collect_by_key(
        run_sql(data, build_statement("exact_passenger_reach"))[1], 3
    )
    estimated = collect_by_key(
        collect_tuples(sketches.approx_passenger_reach(spark, data)), 3
    )
    assert estimated.keys() == exact.keys()
    assert all(
        is_within_tolerance(*estimated[period], *exact[period]) for period in exact
    )


def test_delay_percentiles(spark, data):
    exact = collect_by_key(run_sql(data, build_statement("positive_delays"))[1], 2)
    estimated = collect_by_key(
        collect_tuples(sketches.approx_delay_percentiles(spark, data)), 2
    )
    assert estimated.keys() == exact.keys()
    for group, (count, *percentiles) in estimated.items():
        (delays,) = exact[group]
        assert count == len(delays)
        for quantile, delay in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert delay in delays
            assert bisect_left(delays, delay) <= (quantile + 0.005) * count
            assert bisect_right(delays, delay) >= (quantile - 0.005) * count


def test_frequent_keys(spark, data):
    exact = collect_by_key(
        run_sql(data, build_statement("exact_key_frequencies"))[1], 2
    )
    estimated = collect_by_key(
        collect_tuples(sketches.approx_frequent_keys(spark, data)), 2
    )
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, field_rows) in estimated.items():
        count, total = exact[key]
        assert (
            field_rows == total
            and count >= 0.009 * total
            and abs(estimate - count) <= 0.001 * total
        )
