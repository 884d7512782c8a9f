"""Look up dimension members by natural key and assign surrogate keys to new members.

Several dimensions are processed in one pass by projecting their members to a common schema. The
join key, ``match``, combines the dimension name and the normalized natural key, so lookups ignore
case and surrounding whitespace. Dimensions are insert-only (SCD Type 0): each member keeps its
original spelling and attributes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starflow.functions.text import normalize_key
from starflow.model.star import DATE, ROLES, Column, Dimension, Role
from starflow.operators.grouping import aggregate, first_per_key, union_all
from starflow.operators.joins import broadcast_if_small, fits_broadcast
from starflow.operators.ordering import BLOCK_ROWS, Order, number_rows
from starflow.sources.scratch import materialize
from starflow.warehouse.store import Star, TableCounts

_BUCKETS = 4096

# A dimension's match keys share a prefix, which makes them slow to sort, so sort by a hash first.
_MATCH_HASH = "hash(match) AS match_hash"
_MATCH_JOIN_KEYS = ["match_hash", "match"]


@dataclass(frozen=True)
class DimensionMembers:
    """The dimension members referenced by a set of tickets, with their surrogate keys."""

    dimensions: Sequence[Dimension]
    rows: DataFrame
    counts: dict[Dimension, TableCounts]

    def key_map(self, *extra_columns: str) -> DataFrame:
        return self.rows.select("match", "member_key", *extra_columns)

    def grown_dimensions(self) -> list[Dimension]:
        return [
            dimension for dimension in self.dimensions if self.counts[dimension].added
        ]

    def new_rows(self, dimension: Dimension) -> DataFrame:
        """Return the members to insert into a dimension, projected to its schema."""
        natural_key = dimension.natural_key
        return self.rows.filter(f"is_new AND dim_name = '{dimension.name}'").selectExpr(
            f"member_key AS {dimension.key}",
            f"cast(spelling AS {natural_key.type.simpleString()}) AS {natural_key.name}",
            *(f"{c.formula or c.name} AS {c.name}" for c in dimension.attributes),
        )


def source_fields(dimensions: Sequence[Dimension]) -> list[str]:
    """Return the feed fields that the given dimensions are loaded from."""
    keys = [role.field for role in ROLES if role.dimension in dimensions]
    return [*keys, *(column.field for column in _loaded_attributes(dimensions))]


def ticket_match(role: Role) -> str:
    """Build the SQL expression for a cleaned ticket's ``match`` key in the given role."""
    return f"'{role.dimension.name}:' || upper({_natural_key_expr(role)})"


def read_stored_members(star: Star, dimensions: Sequence[Dimension]) -> DataFrame:
    """Read ``dim_name``, ``member_key`` and ``match`` for every stored member."""
    return _union_dimensions(star.read, dimensions)


def bucket_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Cluster members by a hash ``bucket`` of the match key, so small loads can skip most data."""
    match = f"'{dimension.name}:' || {normalize_key(f'string({dimension.natural_key.name})')}"
    bucketed = members.selectExpr("*", f"{_bucket_expr(match)} AS bucket")
    return bucketed.repartitionByRange("bucket").sortWithinPartitions("bucket")


def key_map(stored: DataFrame) -> DataFrame:
    """Return one ``member_key`` per ``match``, using the lowest for duplicate natural keys."""
    return aggregate(stored, ["match"], "min(member_key) AS member_key")


def get_first_occurrences(
    tickets: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return each member's first occurrence in the cleaned tickets, by role and then position.

    The ``sightings`` column holds the member's total occurrence count.
    """
    attributes = _loaded_attributes(dimensions)
    roles = [role for role in ROLES if role.dimension in dimensions]
    stack_args = []
    for role_no, role in enumerate(roles):
        role_attributes = role.dimension.attributes
        key_exprs = (
            ("NULL", f"date({role.field})")
            if role.dimension is DATE
            else (role.field, "NULL")
        )
        stack_args += [str(role_no), f"string({key_exprs[0]})", f"date({key_exprs[1]})"]
        stack_args += [
            column.field if column in role_attributes else "NULL"
            for column in attributes
        ]
    columns = ["role_no", "spelling", "day", *(column.name for column in attributes)]
    occurrences = tickets.selectExpr(
        "row_pos",
        f"stack({len(roles)}, {', '.join(stack_args)}) AS ({', '.join(columns)})",
    ).filter("spelling IS NOT NULL OR day IS NOT NULL")

    # Selecting a whole row per key requires a sort, so deduplicate with a hash aggregate first.
    variants = aggregate(
        occurrences, columns, "min(row_pos) AS row_pos", "count(*) AS times"
    )
    with_spelling = variants.withColumn(
        "spelling", expr("coalesce(spelling, string(day))")
    ).drop("day")
    names = ", ".join(f"'{role.dimension.name}'" for role in roles)
    with_match = with_spelling.selectExpr(
        "*",
        f"array({names})[role_no] AS dim_name",
        "dim_name || ':' || upper(spelling) AS match",
    ).selectExpr("*", _MATCH_HASH)
    first_rows = first_per_key(
        with_match,
        _MATCH_JOIN_KEYS,
        "struct(role_no, row_pos)",
        "sum(times) AS sightings",
    )
    return first_rows.drop("times")


def resolve_members(
    tickets: DataFrame, star: Star, dimensions: Sequence[Dimension], scratch: str
) -> DimensionMembers:
    """Look up or assign a surrogate key for each member referenced by the tickets.

    New keys continue from the dimension's maximum without gaps, in order of first occurrence.
    The tickets are read once, and the result is materialized in the ``scratch`` folder.
    """
    stored = read_stored_members(star, dimensions)
    incoming, candidates = get_first_occurrences(tickets, dimensions), stored
    if fits_broadcast(tickets) and not fits_broadcast(stored):
        # For a small load, prune buckets and semi-join to avoid shuffling a large dimension.
        incoming = materialize(incoming, scratch)
        buckets = [
            bucket
            for (bucket,) in incoming.selectExpr(_bucket_expr("match"))
            .distinct()
            .collect()
        ]
        pruned = _union_dimensions(
            partial(star.read_buckets, buckets=buckets), dimensions
        )
        candidates = pruned.join(
            broadcast_if_small(incoming.select("match")), "match", "semi"
        )
    stored_keys = aggregate(
        candidates, [_MATCH_HASH, "match"], "min(member_key) AS member_key"
    )
    members = incoming.join(stored_keys, _MATCH_JOIN_KEYS, "left").drop("match_hash")
    members = materialize(
        members.selectExpr("*", "member_key IS NULL AS is_new"), scratch
    )
    counts = _count_members(members, dimensions)
    max_added = max(count.added for count in counts.values())
    if not max_added:
        return DimensionMembers(dimensions, members, counts)

    coarse, fine = Order.of_position("row_pos").blocks
    order = Order("role_no, row_pos", (f"struct(role_no, {coarse})", fine))
    if max_added <= BLOCK_ROWS:
        order = order.unblocked()
    new_members = members.filter("is_new").drop("member_key")
    latest_members = _union_dimensions(
        star.read_newest, [d for d in dimensions if counts[d].added]
    )
    max_keys = aggregate(latest_members, ["dim_name"], "max(member_key) AS highest")
    new_with_keys = (
        number_rows(new_members, "place", order, within=["dim_name"])
        .join(broadcast(max_keys), "dim_name", "left")
        .selectExpr(
            "* EXCEPT (place, highest)", "coalesce(highest, 0) + place AS member_key"
        )
    )
    resolved = members.filter("NOT is_new").unionByName(new_with_keys)
    return DimensionMembers(dimensions, materialize(resolved, scratch), counts)


def _bucket_expr(match: str) -> str:
    return f"pmod(hash({match}), {_BUCKETS})"


def _union_dimensions(
    read_fn: Callable[[str], DataFrame], dimensions: Sequence[Dimension]
) -> DataFrame:
    members = union_all(
        read_fn(dimension.table).selectExpr(
            f"'{dimension.name}' AS dim_name",
            f"{dimension.key} AS member_key",
            f"string({dimension.natural_key.name}) AS spelling",
        )
        for dimension in dimensions
    )
    return members.selectExpr(
        "dim_name",
        "member_key",
        f"dim_name || ':' || {normalize_key('spelling')} AS match",
    )


def _count_members(
    members: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, TableCounts]:
    per_dimension = aggregate(
        members, ["dim_name"], "count(*)", "count_if(is_new)"
    ).collect()
    counts_by_name = {name: counts for name, *counts in per_dimension}
    return {
        d: TableCounts(d.table, *counts_by_name.get(d.name, (0, 0))) for d in dimensions
    }


def _loaded_attributes(dimensions: Sequence[Dimension]) -> list[Column]:
    return [
        column
        for dimension in dimensions
        for column in dimension.attributes
        if column.field
    ]


def _natural_key_expr(role: Role) -> str:
    return f"string(date({role.field}))" if role.dimension is DATE else role.field
