"""Lookup joins that broadcast tables within a size threshold and salt hot keys otherwise."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starflow.operators.grouping import aggregate

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.starflow.broadcastBytes", 10 * 1024 * 1024)
HOT_KEY_ROWS = ("spark.starflow.hotKeyRows", 20_000)
TASK_ROWS = ("spark.starflow.taskRows", 500_000)

# Maximum number of ways to split a task in order to use idle cores.
_SPLITS_PER_TASK = 16

# Hot keys are bucketed into slots by hash prefix, so the summary is always small enough to broadcast.
_SLOT_BITS = 18
_SLOT = f"shiftright(_hash, {64 - _SLOT_BITS})"

# More salts per shuffle partition than this would not distribute a key any more evenly.
_SALTS_PER_PARTITION = 8


def _get_int_conf(df: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(df.sparkSession.conf.get(name, str(default)))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the underlying file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size is within ``multiplier`` times the broadcast threshold."""
    return estimate_size_in_bytes(df) <= multiplier * _get_int_conf(df, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame, multiplier: int = 1) -> DataFrame:
    return broadcast(df) if fits_broadcast(df, multiplier) else df


def required_task_count(df: DataFrame) -> int:
    """Return a task count that respects the per-task row limit. ``df`` should be cheap to count."""
    min_tasks = df.count() / _get_int_conf(df, TASK_ROWS)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return ceil(max(1, min_tasks, min(cores, min_tasks * _SPLITS_PER_TASK)))


def merge_join(
    left: DataFrame, right: DataFrame, key: str, how: str, tasks: int
) -> DataFrame:
    """Sort-merge join two growing tables on an evenly distributed key, in ``tasks`` partitions.

    Neither side is broadcast. The optimizer would base that decision on a fraction of the
    compressed file size, and the in-memory hash table can be dozens of times larger.
    """
    left, right = (side.repartition(tasks, key) for side in (left, right))
    return left.join(right.hint("merge"), key, how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], key_rows: str | None = None
) -> DataFrame:
    """Return a bounded-size summary of keys too large for one task, for :func:`with_salt_counts`.

    If ``df`` is already aggregated to one row per key, ``key_rows`` names its row count column.
    """
    threshold = _get_int_conf(df, HOT_KEY_ROWS)
    counts = df if key_rows else aggregate(df, keys, "count(*) AS _rows")
    hashed_counts = counts.selectExpr(
        _key_hash(keys), f"{key_rows or '_rows'} AS _rows"
    )
    return aggregate(
        hashed_counts.filter(f"_rows > {threshold}"),
        [f"{_SLOT} AS _slot"],
        "min(_hash) AS _lowest",
        "max(_hash) AS _highest",
        f"int(least(ceil(max(_rows) / {threshold}), {_max_salts(df)})) AS _salts",
    )


def with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_salts``, the number of salt buckets for each row's key, which exceeds 1 for hot keys.

    A few false positives also exceed 1: keys whose hash lies between those of two hot keys in the
    same slot.
    """
    join_condition = expr(f"{_SLOT} = _slot AND _hash BETWEEN _lowest AND _highest")
    return (
        df.selectExpr("*", _key_hash(keys))
        .join(broadcast(hot_keys), join_condition, "left")
        .drop("_hash", "_slot", "_lowest", "_highest")
        .withColumn("_salts", expr("coalesce(_salts, 1)"))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "left",
    key_source: DataFrame | None = None,
    key_rows: str | None = None,
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table that has one row per key.

    A small lookup table is broadcast. Otherwise hot and null keys are salted, and only the lookup
    rows for hot keys are replicated. The salt is a hash of ``spread_by``, an expression that
    distinguishes rows, and the partition ID, which also distributes exact duplicates. Neither
    depends on row order, so salts are deterministic across task retries.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``key_source`` has the same keys as
    ``df`` and is cheaper to scan; pass it when chaining lookups. ``key_rows`` names a column of
    ``lookup_df`` with each key's precomputed row count, which avoids an aggregation.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    count_source = lookup_df if key_rows else df if key_source is None else key_source
    hot_keys = find_hot_keys(count_source, keys, key_rows)
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_count = f"if({has_null}, {_max_salts(df)}, _salts)"
    salt = f"int(pmod(xxhash64({spread_by}, spark_partition_id()), {salt_count}))"
    salted = with_salt_counts(df, keys, hot_keys).selectExpr(
        "* EXCEPT (_salts)", f"{salt} AS _salt"
    )
    replicated = with_salt_counts(lookup_df, keys, hot_keys).selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    if any((keys[0], "string") not in side.dtypes for side in (df, lookup_df)):
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
    # Sorting is only fast when keys differ in their 8-byte prefix, and strings often share one.
    # XOR the salt with the key's hash and use that as the leading join key.
    hashed_salt = expr(f"_salt ^ hash({keys[0]})")
    salted, replicated = (
        side.withColumn("_salt", hashed_salt) for side in (salted, replicated)
    )
    return salted.join(replicated, ["_salt", *keys], how).drop("_salt")


def _key_hash(keys: Sequence[str]) -> str:
    """Build SQL that hashes keys as strings, so integers of different widths hash equally."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _hash"


def _max_salts(df: DataFrame) -> int:
    return _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
