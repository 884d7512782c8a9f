"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starflow.llm.arrays import lengths_to_offsets, run_offsets
from starflow.sources.scratch import create_scratch_folder
from starflow.sources.shipping import ship_package

# A task's working memory is a small multiple of this, or of its longest text if that is larger.
SLICE_BYTES = 2**21

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Columns = Iterable[np.ndarray | pa.Array | list]


def write(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory with shuffle file cleanup enabled, and read them back.

    Without cleanup, shuffle files stay on the executors until garbage collection happens to run.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Truncate lineage by calling :func:`write` under a scratch directory (a new one by default)."""
    return write(
        rows,
        f"{scratch or create_scratch_folder(rows.sparkSession, 'rows')}/{uuid.uuid4().hex}",
    )


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_size`` bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_size).tolist())
    ]


def batch_by_size[T](
    items: Iterable[T], target_size: int, size_of: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Batch consecutive items until they reach ``target_size``; the last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in slices sized by the first column."""
    _configure_arrow_batch_size(spark)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        chunks = slice_by_size(arrays[0])
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return arrow_udf(apply_in_slices, return_type)(*columns)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    _configure_arrow_batch_size(rows.sparkSession)
    build_batch = _make_batch_builder(schema)
    return rows.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices sized by the ``text`` column; it may return any number of rows."""
    return map_partitions(
        rows, lambda batches: map(func, iter_text_slices(batches)), schema
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in slice_by_size(batch["text"]))


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` per group. The caller must ensure each group fits in task memory."""
    _configure_arrow_batch_size(rows.sparkSession)
    build_batch = _make_batch_builder(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped on ``keys``."""
    _configure_arrow_batch_size(left.sparkSession)
    build_batch = _make_batch_builder(schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            build_batch(func(left_group, right_group))
        ),
        schema,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans two batches.

    This handles many small groups in one call, whereas :func:`map_groups` makes one call per group.
    """
    pending = []
    for batch in batches:
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already sets a limit.

    Spark's default is 16 times larger, and batches are held both off-heap and in each Python worker.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(columns), names=arrow_schema.names
    ).cast(arrow_schema)
