"""Deduplication that shuffles only the keys when duplicates are rare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starflow.operators.grouping import aggregate
from starflow.operators.joins import fits_broadcast
from starflow.sources.scratch import materialize


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key and rows that may be duplicates.

    If there are too many duplicate keys to broadcast, all rows are treated as possible duplicates.
    Keys must not be null, and ``df`` is scanned three times.
    """
    counts = aggregate(df, keys, "count(*) AS _copies")
    duplicate_keys = materialize(counts.filter("_copies > 1").drop("_copies"))
    if not fits_broadcast(duplicate_keys):
        return df.limit(0), df
    duplicate_keys = broadcast(duplicate_keys)
    return df.join(duplicate_keys, list(keys), "anti"), df.join(
        duplicate_keys, list(keys), "semi"
    )


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming rows that share a key are identical."""
    unique_df, duplicates_df = split_by_key_uniqueness(df, [key])
    return unique_df.unionByName(duplicates_df.distinct())
