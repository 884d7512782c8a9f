"""Row numbers, running totals and lag values over window partitions of any size.

A window function sends all rows of a partition to one task. These operators instead split the
partition into blocks, apply the window within each block, and recurse on the per-block aggregates.
Blocks are derived from the sort key, so nothing is sampled or collected and results are
deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starflow.operators.grouping import aggregate
from starflow.operators.joins import broadcast_if_small, fits_broadcast
from starflow.sources.scratch import materialize

_BLOCK_BITS = 14
BLOCK_ROWS = 2**_BLOCK_BITS

# Broadcast threshold multiplier for position bitmaps: each row avoids shuffling up to 64 wide rows.
_SUMMARY_ALLOWANCE = 3


def magnitude_bin(value: str, bits: int) -> str:
    """Build SQL for a monotonic log-scale bin of a finite double, with 2**bits bins per factor e."""
    return f"floor(signum({value}) * log1p(abs({value})) * {2**bits})"


@dataclass(frozen=True)
class Order:
    """An ``ORDER BY`` list without ties, plus expressions that range-partition it into blocks.

    Block expressions go from coarse to fine and are never null. Sorting by all of them is
    consistent with the ordering.
    """

    by: str
    blocks: tuple[str, ...] = ()

    @classmethod
    def of_position(cls, position: str) -> "Order":
        """Order by a unique 64-bit integer. No window exceeds 2**25 rows, for any distribution."""
        shifts = (_BLOCK_BITS + 25, _BLOCK_BITS)
        return cls(
            position, tuple(f"shiftright({position}, {bits})" for bits in shifts)
        )

    @classmethod
    def of_number(cls, value: str) -> "Order":
        """Order by a unique double, using log-scale blocks."""
        return cls(value, (magnitude_bin(value, 4), magnitude_bin(value, 20)))

    def unblocked(self) -> "Order":
        """Return this ordering without blocks, for groups known to fit in a single window."""
        return Order(self.by)

    def for_summary(self, summary: DataFrame) -> "Order":
        """Return this ordering, dropping its blocks if ``summary`` is small enough to broadcast."""
        return self.unblocked() if fits_broadcast(summary) else self


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Order,
    within: Sequence[str] = (),
    start: int | str = 1,
    order_source: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each ``within`` group consecutively from ``start``.

    ``df`` is scanned twice. If given, ``order_source`` replaces the second scan; it has the same
    sort and group values and is cheaper to read. Group columns must not be null.
    """
    counted = _aggregate_preceding_rows(df, "sum", "1", order, within, order_source)
    return counted.selectExpr(
        "* EXCEPT (_before)", f"coalesce(_before, 0) + {start} AS {output_col}"
    )


def number_rows_by_position(
    df: DataFrame,
    output_col: str,
    position: str,
    start: int,
    order_source: DataFrame,
    scratch: str,
) -> DataFrame:
    """Number wide rows from ``start``, ordered by the unique integer ``position``.

    Positions are read from ``order_source``, which is cheaper to scan, and encoded as a bitmap.
    ``df`` is not shuffled as long as the bitmap can be broadcast, which holds for tens of millions
    of consecutive positions.
    """
    word_index = f"shiftright({position}, 6) AS _word"
    bit_mask = f"shiftleft(1L, int({position} & 63))"
    bitmap = aggregate(order_source, [word_index], f"bit_or({bit_mask}) AS _bits")
    order = Order.of_position("_word").for_summary(bitmap)
    bitmap = with_preceding_sum(bitmap, "_earlier", "bit_count(_bits)", order)
    if not fits_broadcast(bitmap):
        bitmap = materialize(bitmap, scratch)
    lower_mask = f"~shiftleft(-1L, int({position} & 63))"
    return (
        df.selectExpr("*", word_index)
        .join(broadcast_if_small(bitmap, _SUMMARY_ALLOWANCE), "_word")
        .selectExpr(
            *df.columns,
            f"{start} + _earlier + bit_count(_bits & {lower_mask}) AS {output_col}",
        )
    )


def with_preceding_sum(
    df: DataFrame, output_col: str, value: str, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group; 0 for the first row."""
    summed = _aggregate_preceding_rows(df, "sum", value, order, within)
    return summed.selectExpr(
        "* EXCEPT (_before)", f"coalesce(_before, 0) AS {output_col}"
    )


def with_preceding_max(
    df: DataFrame, output_col: str, value: str, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group; null for the first row.

    For a struct that begins with the sort columns, this is equivalent to ``lag``.
    """
    return _aggregate_preceding_rows(df, "max", value, order, within).withColumnRenamed(
        "_before", output_col
    )


# Expressions that combine the within-block aggregate with that of all preceding blocks.
_COMBINE_EXPRS = {
    "sum": "coalesce(_before, 0) + coalesce(_carried, 0)",
    "max": "greatest(_before, _carried)",
}


def _aggregate_preceding_rows(
    df: DataFrame,
    agg_func: str,
    value: str,
    order: Order,
    within: Sequence[str],
    order_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``_before``, the aggregate of ``value`` over the preceding rows in each group."""
    block_cols = [
        f"_block_{len(order.blocks)}_{level}" for level in range(len(order.blocks))
    ]
    block_exprs = [
        f"{block} AS {name}"
        for block, name in zip(order.blocks, block_cols, strict=True)
    ]
    keys = [*within, *block_cols]
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"{partition} ORDER BY {order.by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_expr = f"{agg_func}({value}) OVER ({window}) AS _before"
    if not block_cols:
        return df.selectExpr("*", window_expr)

    summaries = aggregate(
        df if order_source is None else order_source,
        [*within, *block_exprs],
        f"{agg_func}({value}) AS _summary",
    )
    block_order = Order(", ".join(block_cols), tuple(block_cols[:-1])).for_summary(
        summaries
    )
    prefix_aggs = _aggregate_preceding_rows(
        summaries, agg_func, "_summary", block_order, within
    )
    return (
        df.selectExpr("*", *block_exprs)
        .selectExpr("*", window_expr)
        .join(prefix_aggs.selectExpr(*keys, "_before AS _carried"), keys, "left")
        .selectExpr(
            f"* EXCEPT (_before, _carried, {', '.join(block_cols)})",
            f"{_COMBINE_EXPRS[agg_func]} AS _before",
        )
    )
