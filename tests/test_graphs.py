"""Test the graph operators and their jobs against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from starflow.expected_sql import build_statement
from starflow.operators import graphs
from starflow.plans.itineraries import travel_companion_groups
from starflow.plans.traffic import airport_hub_rank, route_fewest_legs
from tests.comparing import create_df, run_sql, collect_tuples


def merge_overlapping_groups(groups: list[list]) -> set[frozenset]:
    components = set()
    for group in map(frozenset, groups):
        overlapping = {component for component in components if component & group}
        components = components - overlapping | {group.union(*overlapping)}
    return components


def reference_shortest_paths(edges: list[tuple]) -> list[tuple]:
    shortest = {(src, dst): (1, dst) for src, dst, *_ in edges if src != dst}
    while True:
        candidates = defaultdict(list)
        for (origin, via), (hops, first_hop) in shortest.items():
            for src, dst, *_ in edges:
                if src == via and dst != origin and (origin, dst) not in shortest:
                    candidates[origin, dst].append((hops + 1, first_hop))
        if not candidates:
            return sorted((*pair, *path) for pair, path in shortest.items())
        shortest |= {pair: min(paths) for pair, paths in candidates.items()}


def reference_pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition, 1024)[0], strict=True))


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = list(range(120))
    random.Random(1).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 540)),
        (900, 900),
        (501, 500),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        graphs.connected_components(create_df(spark, "src INT, dst INT", edges))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_groups(
        edges
    )


def test_shortest_paths_break_ties_by_lowest_first_hop(spark, either_size):
    edges = [*pairwise("azdefga"), *pairwise("abd"), ("a", "a"), ("a", "b"), ("x", "y")]
    edges += [("d", spoke) for spoke in "klmnopqrstu"]
    paths_df = graphs.shortest_paths(create_df(spark, "src STRING, dst STRING", edges))
    assert sorted(collect_tuples(paths_df)) == reference_shortest_paths(edges)


def test_page_rank_with_over_1000_nodes(spark):
    rng = random.Random(2)
    pairs = {(rng.randrange(1100), rng.randrange(1200)) for _ in range(6000)}
    edges = [(*pair, rng.randint(1, 9)) for pair in pairs]
    scores = dict(
        collect_tuples(
            graphs.page_rank(create_df(spark, "src INT, dst INT, weight INT", edges))
        )
    )
    assert len(scores) > 1000 and scores == pytest.approx(
        reference_pagerank(edges), abs=1e-12
    )


def test_page_rank_with_salted_hub(spark, as_if_large):
    edges = [("a", "b", 3), ("b", "a", 1), ("c", "a", 1), ("c", "dead end", 5)]
    edges += [("b", f"spoke {i}", 1) for i in range(20)]
    edges_df = create_df(spark, "src STRING, dst STRING, weight INT", edges)
    scores = dict(
        collect_tuples(graphs.page_rank(edges_df, damping=0.5, tolerance=1e-4))
    )
    assert scores == pytest.approx(reference_pagerank(edges, damping=0.5), abs=1e-4)


def test_route_fewest_legs(spark, odd_data):
    _, routes = run_sql(odd_data, build_statement("route_tickets"))
    assert sorted(
        collect_tuples(route_fewest_legs(spark, odd_data))
    ) == reference_shortest_paths(routes)


def test_airport_hub_rank(spark, small_data):
    _, routes = run_sql(small_data, build_statement("route_tickets"))
    scores = dict(collect_tuples(airport_hub_rank(spark, small_data)))
    assert scores == pytest.approx(reference_pagerank(routes), abs=1e-10)


def test_travel_companion_groups(spark, odd_data, either_size):
    _, parties = run_sql(odd_data, build_statement("booking_parties"))
    groups = merge_overlapping_groups([passengers for (passengers,) in parties])
    expected = [
        (passenger, min(group), len(group)) for group in groups for passenger in group
    ]
    assert sorted(collect_tuples(travel_companion_groups(spark, odd_data))) == sorted(
        expected
    )
