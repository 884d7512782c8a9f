"""Iterative graph algorithms over edge DataFrames with ``src`` and ``dst`` columns.

Node IDs must not be null. Each iteration is materialized to the shared scratch folder, which
truncates lineage and limits recomputation after an executor loss to one iteration.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from starflow.operators.grouping import aggregate
from starflow.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    with_salt_counts,
)
from starflow.sources.scratch import materialize, create_scratch_folder

_HOPS_PER_PASS = 7
_STEPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the first
    of itself and its neighbours in a random order, so even a long chain converges in O(log n)
    iterations. Nodes of much higher degree sort first, so a hub's neighbours merge into it in a
    single iteration.
    """
    scratch = create_scratch_folder(edges.sparkSession, "components")
    edges = materialize(edges, scratch)
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_pick_representatives(edges, seed=len(mappings)), scratch)
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), scratch)

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), "component", "node"
        )
        resolved = joined.selectExpr("node", "coalesce(final, component) AS component")
        components = materialize(resolved, scratch)
    return components


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    undirected = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
    log_degrees = aggregate(undirected, ["neighbour"], "floor(log2(count(*))) AS size")
    candidates = lookup_join(
        undirected, log_degrees, "neighbour", spread_by="node"
    ).unionByName(log_degrees.selectExpr("*", "neighbour AS node"))
    representative = (
        f"min(struct(-size, xxhash64(neighbour, {seed}), neighbour)).neighbour"
    )
    return aggregate(candidates, ["node"], f"{representative} AS component")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = lookup_join(edges, mapping.toDF("src", "one"), "src", spread_by="dst")
    mapped = lookup_join(
        mapped, mapping.toDF("dst", "other"), "dst", spread_by="src", key_source=edges
    )
    endpoints = ("least(one, other) AS src", "greatest(one, other) AS dst")
    return mapped.filter("one <> other").selectExpr(*endpoints).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst``, ``hops`` and ``first_hop`` per reachable pair of distinct nodes.

    ``first_hop`` is the lowest node that can follow ``src`` on a shortest path. Runs a
    breadth-first search from all nodes at once. Paths are partitioned by source node, so if the
    edges can be broadcast, each iteration advances several hops without a shuffle.
    """
    scratch = create_scratch_folder(edges.sparkSession, "paths")
    edges = materialize(
        edges.filter("src <> dst").select("src", "dst").distinct(), scratch
    )
    # Zero-length self-loops preserve previously found paths through each join.
    self_loops = edges.selectExpr("dst AS via", "dst", "0 AS length").distinct()
    join_edges = _make_edge_joiner(
        edges.selectExpr("src AS via", "dst", "1 AS length").union(self_loops), scratch
    )
    paths = edges.selectExpr("src", "dst", "struct(1 AS hops, dst AS first_hop) AS way")
    for depth in count(1, _HOPS_PER_PASS):
        paths = _repartition_by_source(paths)
        for hops in range(depth, depth + _HOPS_PER_PASS):
            extended = join_edges(paths.toDF("src", "via", "way"))
            paths = aggregate(
                extended.filter(f"(length = 0 OR way.hops = {hops}) AND src <> dst"),
                ["src", "dst"],
                "min(struct(way.hops + length AS hops, way.first_hop)) AS way",
            )
        paths = materialize(paths, scratch)
        if paths.filter(f"way.hops = {depth + _HOPS_PER_PASS}").isEmpty():
            return paths.select("src", "dst", "way.*")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score``.

    ``edges`` must also have a positive ``weight`` column. Dangling nodes always teleport.
    Teleportation adds the same amount to every node, and that amount does not affect the
    normalized scores, so it is a scalar set once per multi-step iteration. Iteration stops when
    the change in scores bounds their L1 error by ``tolerance``.
    """
    scratch = create_scratch_folder(edges.sparkSession, "rank")
    edges = materialize(edges, scratch)
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (src, weight)")
    nodes = materialize(
        aggregate(endpoints, ["src"], "sum(weight) AS outflow"), scratch
    )
    edge_probs = lookup_join(edges, nodes, "src", spread_by="dst").selectExpr(
        "src AS via",
        "dst",
        f"{damping}D * weight / outflow AS chance",
        "FALSE AS stays",
    )
    # Zero-probability self-loops retain every node and its score from the start of the iteration.
    transitions = edge_probs.union(nodes.selectExpr("src", "src", "0D", "TRUE"))
    join_edges = _make_edge_joiner(materialize(transitions, scratch), scratch)

    scores = nodes.selectExpr("src AS via", "1D AS score")
    teleport = 1 - damping
    contraction = damping**_STEPS_PER_PASS
    while True:
        scores = scores.selectExpr("via", "score", "score AS before")
        for _ in range(_STEPS_PER_PASS):
            scores = aggregate(
                join_edges(scores),
                ["dst AS via"],
                f"{teleport}D + sum(score * chance) AS score",
                "max(if(stays, before, NULL)) AS before",
                "max(if(stays, score, NULL)) AS previous",
            )
        scores = materialize(scores, scratch)
        metrics = ("sum(score)", "sum(abs(score - before))", "avg(score - previous)")
        total, l1_delta, mean_step_delta = scores.selectExpr(*metrics).first()
        if not total or 2 * l1_delta * contraction <= tolerance * total * (
            1 - contraction
        ):
            return scores.select("via", col("score") / lit(total)).toDF("node", "score")
        teleport -= mean_step_delta


def _make_edge_joiner(
    edges: DataFrame, scratch: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to ``edges`` on ``via``.

    The edges are broadcast if small enough; otherwise hot keys are salted.
    """
    if fits_broadcast(edges):
        return lambda df: df.join(broadcast(edges), "via")
    hot_keys = materialize(find_hot_keys(edges, ["via"]), scratch)

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        return with_salt_counts(df, ["via"], hot_keys).selectExpr(
            "* EXCEPT (_salts)", f"{salt} AS _salt"
        )

    salted_edges = materialize(add_salt(edges, "pmod(hash(dst), _salts)"), scratch)
    all_salts = "explode(sequence(0, _salts - 1))"
    return lambda df: add_salt(df, all_salts).join(salted_edges, ["via", "_salt"])


def _repartition_by_source(df: DataFrame) -> DataFrame:
    """Repartition by ``src`` before a fan-out so Spark does not coalesce the small partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "src")
