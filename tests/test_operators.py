"""Test the operators against brute-force Python on both the small- and large-data code paths."""

import itertools
import random
import statistics
from collections import Counter

import pytest

from starflow.operators.duplicates import drop_exact_duplicates
from starflow.operators.grouping import first_per_key, last_per_key
from starflow.operators.joins import find_hot_keys, lookup_join, with_salt_counts
from starflow.operators.medians import exact_medians
from starflow.operators.ordering import (
    Order,
    number_rows_by_position,
    number_rows,
    with_preceding_sum,
)
from starflow.operators.sequences import forward_asof_join, summarize_runs
from tests.comparing import create_df, physical_plan, collect_tuples


def make_sparse_positions(rng: random.Random) -> list[int]:
    sparse = (rng.getrandbits(64) - 2**63 for _ in range(60))
    return sorted(
        {-(2**63), 2**63 - 1, *range(-30, 30), *range(16_350, 16_420), *sparse}
    )


def test_number_rows_is_contiguous_for_sparse_positions(spark, either_size):
    rng = random.Random(1)
    positions = make_sparse_positions(rng)
    df = create_df(
        spark, "position BIGINT", [(p,) for p in rng.sample(positions, len(positions))]
    )
    numbered_df = number_rows(
        df.repartition(5), "n", Order.of_position("position"), start=10
    )
    assert dict(collect_tuples(numbered_df)) == {
        position: n for n, position in enumerate(positions, 10)
    }


def test_number_rows_distributes_global_sequence_across_partitions(spark, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(600_000), "n", Order.of_position("id"), start=0
        )
        partition_ids_df = numbered_df.filter("n = id").selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = dict(
            collect_tuples(partition_ids_df.groupBy("task").count())
        ).values()
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 200_000


def test_preceding_sum_orders_doubles_of_any_magnitude(spark, either_size):
    numbers = [-1e300, -5.5, -1e-9, 0.0, 1e-300, 0.01, 0.0100001, 7.0, 1e18]
    df = create_df(spark, "x DOUBLE, amount INT", [(x, 2) for x in numbers])
    summed_df = with_preceding_sum(df, "before", "amount", Order.of_number("x"))
    assert sorted(collect_tuples(summed_df)) == [
        (x, 2, 2 * i) for i, x in enumerate(numbers)
    ]


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_df(
        spark, "k INT, v STRING, at INT", [(1, "b", 2), (1, None, 1), (None, "c", 3)]
    )
    assert set(collect_tuples(first_per_key(df, ["k"], "at"))) == {
        (1, None, 1),
        (None, "c", 3),
    }
    last_df = last_per_key(df, ["k"], "at", "count(*) AS n")
    assert set(collect_tuples(last_df)) == {(1, "b", 2, 2), (None, "c", 3, 1)}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, either_size, how):
    keys = [1] * 40 + [2] * 3 + [None] * 20 + [9] * 15
    df = create_df(spark, "id INT, k INT", list(enumerate(keys)))
    lookup_df = create_df(
        spark, "k INT, v STRING", [(1, "hot"), (2, None), (3, "unused"), (None, "null")]
    )
    expected = Counter(collect_tuples(df.join(lookup_df, "k", how)))
    assert (
        Counter(collect_tuples(lookup_join(df, lookup_df, "k", "id", how))) == expected
    )


@pytest.mark.parametrize(
    "spread_by", ["id", "k"], ids=["different rows", "exact copies"]
)
def test_lookup_join_salts_hot_key_without_broadcast(
    spark, as_if_large, settings, spread_by
):
    df = spark.range(3000, numPartitions=48).selectExpr(
        "id", "if(id < 2000, 0, id) AS k"
    )
    lookup_df = spark.range(3000).selectExpr("id AS k", "-id AS v")
    with settings({"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df, "k", spread_by).selectExpr(
            "v", "spark_partition_id()"
        )
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert (
            max(
                Counter(
                    partition for _, partition in collect_tuples(joined_df)
                ).values()
            )
            < 1000
        )


def test_salting_handles_many_hot_keys(spark, as_if_large):
    df = spark.range(40_000).selectExpr("id", "if(id < 30000, id % 3000, id) AS k")
    salted_df = with_salt_counts(df, ["k"], find_hot_keys(df, ["k"])).filter(
        "_salts > 1"
    )
    salted_keys = {row.k for row in salted_df.collect()}
    assert salted_keys >= set(range(3000)) and len(salted_keys) < 3010
    lookup_df = spark.range(40_000).selectExpr("int(id) AS k")
    assert lookup_join(df, lookup_df, "k", "id", "inner").count() == 40_000


def test_number_rows_by_position_matches_sort_order(spark, either_size, tmp_path):
    positions = make_sparse_positions(random.Random(4))
    df = create_df(spark, "position BIGINT", [(position,) for position in positions])
    numbered_df = number_rows_by_position(df, "n", "position", 7, df, str(tmp_path))
    assert sorted(collect_tuples(numbered_df)) == [
        (pos, n) for n, pos in enumerate(sorted(positions), 7)
    ]


def test_drop_exact_duplicates(spark, either_size):
    df = create_df(
        spark, "k INT, v STRING", [(1, None)] * 9 + [(2, "a"), (3, "b"), (3, "b")]
    )
    assert sorted(collect_tuples(drop_exact_duplicates(df, "k"))) == [
        (1, None),
        (2, "a"),
        (3, "b"),
    ]


def test_summarize_runs_across_block_boundaries(spark, either_size):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 20 + list("abcdefgh")),
            position,
            rng.choice(["x", "x", "x", None]),
        )
        for position in make_sparse_positions(rng)
    ]
    expected = set()
    for key, key_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        for run_no, (_, run) in enumerate(
            itertools.groupby(key_rows, lambda row: row[2]), 1
        ):
            positions = [row[1] for row in run]
            expected.add((key, run_no, positions[0], len(positions)))
    runs_df = summarize_runs(
        create_df(spark, "k STRING, position BIGINT, v STRING", rows),
        "k",
        Order.of_position("position"),
        "v <=> previous.v",
        "min(position) AS first",
        "count(*) AS size",
    )
    assert sorted(collect_tuples(runs_df)) == sorted(expected)


def test_forward_asof_join_matches_next_candidate_within_horizon(spark, either_size):
    rng = random.Random(3)
    rows = [(n, rng.choice("aab"), rng.randint(-150, 150)) for n in range(300)]
    events, candidates = rows[:220], rows[220:]

    def find_next_candidate(key: str, time: int):
        matches = [
            (ts, n) for n, k, ts in candidates if k == key and time < ts <= time + 7
        ]
        return min(matches, default=None)

    dfs = (
        create_df(spark, "n INT, k STRING, at BIGINT", side)
        for side in (events, candidates)
    )
    matched_df = forward_asof_join(*dfs, keys=["k"], time="at", identity="n", horizon=7)
    assert sorted(collect_tuples(matched_df.select("n", "following"))) == [
        (n, find_next_candidate(key, time)) for n, key, time in events
    ]


def test_exact_medians(spark, either_size):
    rng = random.Random(4)
    groups = {
        "single": [(-2.5, 1)],
        "far apart": [(-1e200, 2), (3.0, 2)],
        "spread": [(rng.uniform(-1e3, 1e3), rng.randint(1, 4)) for _ in range(200)],
        # These exceed the row limit for one bin, so they need two refinement passes.
        "tight": [(1 + n * 1e-11, 500) for n in range(200)],
        "two crowds": [(1.0, 20_000), (1.0001, 1), (50.0, 1), (50.0001, 20_000)],
    }
    rows = [(name, *entry) for name, entries in groups.items() for entry in entries]
    rows += [("single", None, 5), ("only nulls", None, 1)]
    medians_df = exact_medians(
        create_df(spark, "k STRING, x DOUBLE, w INT", rows), ["k"], "x", "w"
    )
    assert dict(collect_tuples(medians_df)) == {
        name: statistics.median(x for x, weight in entries for _ in range(weight))
        for name, entries in groups.items()
    }
