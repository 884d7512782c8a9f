"""Helpers for projections with many expensive expressions, such as cleaning a whole feed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def project_wide(
    df: DataFrame, keep_cols: Iterable[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` and the named expressions, keeping the generated code JIT-compilable.

    Spark generates one method for a whole projection, and the JVM does not JIT-compile methods
    over 8 kB. Subexpression elimination moves a repeated expression into its own method, evaluated
    once per row. Each expression is therefore wrapped as ``greatest(x, x)``, which equals ``x``
    and runs nearly twice as fast.
    """
    columns = (f"greatest({expr}, {expr}) AS {name}" for name, expr in exprs.items())
    return df.selectExpr(*keep_cols, *columns)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so downstream filters do not re-evaluate computed columns.

    The optimizer would otherwise inline a column's expression into each filter on it, for a
    pushdown that no scan can use. This also blocks column pruning, so select the needed columns
    first.
    """
    return df.selectExpr("inline(array(struct(*)))")
