"""Skew-tolerant aggregation of consecutive rows (gaps and islands) and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starflow.operators.grouping import aggregate
from starflow.operators.joins import find_hot_keys, lookup_join, with_salt_counts
from starflow.operators.ordering import Order, with_preceding_max, with_preceding_sum
from starflow.sources.scratch import materialize


def summarize_runs(
    df: DataFrame, key: str, order: Order, run_condition: str, *agg_exprs: str
) -> DataFrame:
    """Split each key's ordered rows into consecutive runs and aggregate each run.

    A row continues the previous row's run when the SQL predicate ``run_condition`` is true. The
    predicate and ``agg_exprs`` can reference the previous row as ``previous.<column>``. The result
    has ``key``, ``run_no`` (starting at 1) and the aggregates.

    ``df`` is scanned more than once. Its columns must be a non-null ``key``, then the sort columns,
    then any others. Non-hot keys need one shuffle; only hot keys are split into blocks.
    """
    row_struct = f"struct({', '.join(name for name in df.columns if name != key)})"

    def aggregate_runs(subset: DataFrame, subset_order: Order) -> DataFrame:
        flagged = with_preceding_max(
            subset, "previous", row_struct, subset_order, [key]
        ).selectExpr(
            "*", f"if(previous IS NOT NULL AND ({run_condition}), 0, 1) AS _starts"
        )
        counted = with_preceding_sum(
            flagged, "_earlier", "_starts", subset_order, [key]
        )
        return aggregate(counted, [key, "_earlier + _starts AS run_no"], *agg_exprs)

    hot_keys = materialize(find_hot_keys(df, [key]))
    if hot_keys.isEmpty():
        return aggregate_runs(df, order.unblocked())
    with_salts = with_salt_counts(df, [key], hot_keys)
    non_hot_runs = aggregate_runs(
        with_salts.filter("_salts = 1").drop("_salts"), order.unblocked()
    )
    return non_hot_runs.unionByName(
        aggregate_runs(with_salts.filter("_salts > 1").drop("_salts"), order)
    )


def forward_asof_join(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time: str,
    identity: str,
    horizon: int,
) -> DataFrame:
    """Join each event to the first strictly later candidate with the same keys.

    ``time`` is an integer column, and a match is at most ``horizon`` later; ties are broken by the
    lowest ``identity``. Adds the struct ``following`` with the match's time and identity, or null.

    Rows are first deduplicated by keys and time, then bucketed into intervals of one horizon, so
    a window holds at most ``2 * horizon`` rows. Event-candidate pairs are never enumerated.
    """
    join_keys = [*keys, time]
    combined = events.selectExpr(*join_keys, f"NULL AS {identity}").unionByName(
        candidates.select(*join_keys, identity)
    )
    deduped = aggregate(
        combined,
        join_keys,
        f"min({identity}) AS {identity}",
        f"bool_or({identity} IS NULL) AS _asked",
    )
    bucket = f"floor({time} / {horizon})"
    target_buckets = (
        f"if({identity} IS NULL, array({bucket}), array({bucket}, {bucket} - 1))"
    )
    time_desc = Order(f"{time} DESC")
    candidate_struct = (
        f"if({identity} IS NULL, NULL, struct(-{time} AS negated, {identity}))"
    )
    bucketed = deduped.selectExpr("*", f"explode({target_buckets}) AS _span")
    nearest = with_preceding_max(
        bucketed, "_next", candidate_struct, time_desc, [*keys, "_span"]
    )
    matched = nearest.filter(
        f"_asked AND _span = {bucket} AND -_next.negated - {time} <= {horizon}"
    ).selectExpr(
        *join_keys, f"struct(-_next.negated AS {time}, _next.{identity}) AS following"
    )
    return lookup_join(events, materialize(matched), join_keys, spread_by=identity)
