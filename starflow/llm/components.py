"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps need only each node's minimum neighbour. They use an aggregation and a salted join, so
the edges of a high-degree node never end up in a single task. Every step is materialized in the
shared scratch folder.
"""

from pyspark.sql import DataFrame

from starflow.operators.grouping import aggregate
from starflow.operators.joins import lookup_join
from starflow.sources.scratch import materialize


def star_components(input_edges: DataFrame, scratch: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the minimum reachable id) for each linked document.

    ``input_edges`` has two id columns, in either order. Duplicate edges and self-loops are ignored.
    """
    endpoint_exprs = ("greatest(one, other) AS high", "least(one, other) AS low")
    edges = (
        input_edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr(*endpoint_exprs)
    )
    edges = materialize(edges.distinct(), scratch)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), scratch)), scratch
        )
    roots = edges.selectExpr("low AS high", "low").distinct()
    return edges.union(roots).toDF("doc_id", "component_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), "low", spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "high", spread_by="low")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        aggregate(endpoints, ["node"], "any(is_high) AND count(*) > 1 AS busy")
        .filter("busy")
        .isEmpty()
    )
