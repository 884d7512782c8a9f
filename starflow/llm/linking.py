"""Find connected components of similar members within groups, without materialising pairs.

A small group fits in one block, where a single task links each member to its component's root. A
large group is hash-partitioned into blocks, with a few members replicated to every block. Members
linked to the most common root form the core and need not be compared with each other. A second
pass compares the rest with all other members, one pair of blocks at a time. This bounds task size
without missing any connection.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starflow.llm.tasks import map_groups
from starflow.operators.grouping import aggregate
from starflow.operators.joins import broadcast_if_small, lookup_join
from starflow.sources.scratch import materialize

BLOCK_BYTES = 2**21

# The minimum weight per member also bounds the number of members in a block.
_WEIGHT = "greatest(length(content), 4096) AS weight"
_REPLICATE_ONE_IN = 16

# Takes a block's contents and returns a similarity predicate: (index, candidate indices) -> mask.
type Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def spanning_links(
    docs: DataFrame, comparer: Comparer, scratch: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connectivity as similar in-group pairs.

    ``docs`` needs ``doc_id``, a binary ``content`` and a ``groups`` array. It is scanned repeatedly.
    """
    members = docs.selectExpr(
        "doc_id", "content", _WEIGHT, "explode(groups) AS group_id"
    )
    group_sizes = aggregate(
        members,
        ["group_id"],
        f"ceil(sum(weight) / {block_bytes}) AS blocks",
        "count(*) AS members",
    )
    large_groups = materialize(group_sizes.filter("blocks > 1"), scratch)

    def find_roots(tiles: DataFrame) -> DataFrame:
        schema = "group_id long, doc_id long, weight int, root long"
        tile_roots = map_groups(
            tiles,
            ["group_id", "tile"],
            partial(_find_component_roots, comparer),
            schema,
        )
        return materialize(tile_roots, scratch)

    roots = find_roots(_tile_with_replicas(members, large_groups))
    if not large_groups.isEmpty():
        core_flags = materialize(_flag_core_members(roots, large_groups), scratch)
        roots = roots.union(
            find_roots(_build_block_pairs(members, core_flags, block_bytes))
        )
    return roots.select("doc_id", "root")


def _tile_with_replicas(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    with_sizes = lookup_join(
        members, large_groups, "group_id", spread_by="doc_id", key_rows="members"
    )
    is_replicated = f"pmod(xxhash64(doc_id), blocks * {_REPLICATE_ONE_IN}) <=> 0"
    block_expr = "coalesce(pmod(xxhash64(doc_id), blocks), 0)"
    return with_sizes.selectExpr(
        *members.columns,
        f"{is_replicated} AS is_guest",
        f"explode(if({is_replicated}, sequence(0, blocks - 1), array({block_expr}))) AS tile",
    )


def _flag_core_members(roots: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Return large-group members, with ``is_core`` set if linked to the most common root."""
    roots = lookup_join(
        roots, large_groups, "group_id", "doc_id", "semi", key_rows="members"
    )
    root_counts = aggregate(roots, ["group_id", "root"], "count(*) AS votes")
    cores = aggregate(
        root_counts,
        ["group_id"],
        "max(struct(votes, root)).root AS core",
        "sum(votes) AS members",
    )
    with_core = lookup_join(
        roots, cores, "group_id", spread_by="doc_id", key_rows="members"
    )
    return aggregate(
        with_core, ["group_id", "doc_id", "weight"], "any(root = core) AS is_core"
    )


def _build_block_pairs(
    members: DataFrame, core_flags: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign non-core members to the first blocks and pair each of those with every later block."""
    block_counts = aggregate(
        core_flags,
        ["group_id"],
        f"ceil(sum(if(is_core, 0, weight)) / {block_bytes}) AS loose",
        f"ceil(sum(if(is_core, weight, 0)) / {block_bytes}) AS settled",
        "count(*) AS members",
    ).filter("loose > 0")
    block_expr = "if(is_core, loose + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), loose))"
    partners_expr = "sequence(0, if(is_core, loose, loose + settled) - 1)"
    with_counts = lookup_join(
        core_flags, block_counts, "group_id", "doc_id", "inner", key_rows="members"
    )
    return (
        members.join(broadcast_if_small(with_counts), ["group_id", "doc_id", "weight"])
        .selectExpr("*", f"{block_expr} AS own", f"explode({partners_expr}) AS partner")
        .filter("own <> partner")
        .selectExpr(
            *members.columns,
            "false AS is_guest",
            "shiftleft(least(own, partner), 32) + greatest(own, partner) AS tile",
        )
    )


def _find_component_roots(comparer: Comparer, tile: pa.Table):
    """Find each member's root by graph traversal, comparing only against unvisited members."""
    tile = tile.sort_by([("is_guest", "descending"), ("doc_id", "ascending")])
    is_similar = comparer(tile["content"].combine_chunks())
    roots = np.arange(len(tile))
    unvisited = np.arange(len(tile))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            matches = is_similar(stack.pop(), unvisited)
            roots[unvisited[matches]] = root
            stack.extend(unvisited[matches])
            unvisited = unvisited[~matches]
    group_ids, doc_ids, weights = (
        tile[name].to_numpy() for name in ("group_id", "doc_id", "weight")
    )
    return group_ids, doc_ids, weights, doc_ids[roots]
