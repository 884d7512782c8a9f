"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects them
from executor loss, and gives the optimizer accurate size statistics. Cleanup only ever deletes the
randomly named scratch folders that this module creates.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starflow.sources.files import resolve_path


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = f"{_get_checkpoint_dir(spark)}/starflow-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a scratch folder (a new one by default) and read it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
