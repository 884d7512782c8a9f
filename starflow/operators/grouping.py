"""Helpers for aggregating with SQL expressions and deduplicating by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with SQL expression strings, like ``selectExpr``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def stack(values: Mapping[str, str], columns: str) -> str:
    """Build SQL that unpivots each row into one row per entry, with its name and values."""
    entries = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return f"stack({len(values)}, {entries}) AS ({columns})"


def literal_rows(
    spark: SparkSession, columns: str, rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, e.g. labels a report must always include."""
    values = ", ".join(f"({', '.join(row)})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS literals({columns})")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key, plus any aggregates.

    The whole row is kept, including nulls. Partial aggregation runs before the shuffle, so hot
    keys do not cause skew.
    """
    return _pick_per_key("min_by", df, keys, order_by, agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key; see :func:`first_per_key`."""
    return _pick_per_key("max_by", df, keys, order_by, agg_exprs)


def _pick_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_exprs: Sequence[str],
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    deduped = aggregate(
        df, keys, f"{agg_func}(struct({value_cols}), {order_by}) AS _row", *agg_exprs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduped.selectExpr(*columns, *deduped.columns[len(keys) + 1 :])
