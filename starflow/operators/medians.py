"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task. This module uses iterative
histogram refinement instead: find the bins that contain a group's middle rows, then subdivide only
those bins. Each iteration uses partial aggregation before its shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starflow.operators.grouping import aggregate
from starflow.operators.joins import lookup_join
from starflow.operators.ordering import BLOCK_ROWS, magnitude_bin
from starflow.sources.scratch import materialize

# Bins per unit of log magnitude, as powers of two. Each iteration splits a bin about a million ways.
_BIN_BITS = (10, 30)


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return ``keys`` and the exact ``median`` for each group that has a non-null value.

    For an even count, the median is the mean of the two middle values. Each row is counted
    ``weight`` times. Keys must not be null, and ``df`` is scanned up to three times.
    """
    non_null = df.filter(f"{value} IS NOT NULL").selectExpr(
        *keys, f"{value} AS _value", f"{weight} AS _weight"
    )
    candidates = non_null.selectExpr("*", "0L AS _below", "bigint(NULL) AS _size")
    for bits in _BIN_BITS:
        bin_expr = magnitude_bin("_value", bits)
        bins = materialize(_find_median_bins(candidates, keys, bin_expr))
        binned = non_null.selectExpr("*", f"{bin_expr} AS _bin")
        candidates = lookup_join(
            binned, bins.drop("_rows"), [*keys, "_bin"], "_value", "inner"
        )
        if bins.filter(f"_rows > {BLOCK_ROWS}").isEmpty():
            break
    median_bins = _find_median_bins(candidates, keys, "_value")
    return aggregate(median_bins, keys, "min(_bin) / 2 + max(_bin) / 2 AS median")


def _find_median_bins(
    candidates: DataFrame, keys: Sequence[str], bin_expr: str
) -> DataFrame:
    """Return the one or two bins containing each group's middle rows, with the count below each."""
    histogram = aggregate(
        candidates,
        [*keys, "_below", "_size", f"{bin_expr} AS _bin"],
        "sum(_weight) AS _rows",
    )
    parent_window = f"PARTITION BY {', '.join(keys)}, _below"
    bin_offsets = histogram.selectExpr(
        "*",
        f"_below + sum(_rows) OVER ({parent_window} ORDER BY _bin) - _rows AS _start",
        f"coalesce(_size, sum(_rows) OVER ({parent_window})) AS _total",
    )
    median_bins = bin_offsets.filter(
        "_start <= _total DIV 2 AND _start + _rows > (_total - 1) DIV 2"
    )
    return median_bins.selectExpr(
        *keys, "_bin", "_rows", "_start AS _below", "_total AS _size"
    )
