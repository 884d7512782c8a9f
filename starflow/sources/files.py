"""File and folder utilities for any Hadoop-compatible file system available to Spark."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which resolves to the same location in any process."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def has_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in the folder matches a glob pattern."""
    file_system, glob_path = resolve_path(spark, f"{folder}/{pattern}")
    return bool(file_system.globStatus(glob_path))


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the folder is missing."""
    file_system, glob_path = resolve_path(spark, f"{folder}/{prefix}*")
    statuses = file_system.globStatus(glob_path)
    if not statuses:
        return []
    # Fetch all paths from the JVM as one string to avoid three Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0"))


def new_staging_path(folder: str) -> str:
    """Return a unique staging path in ``folder`` that is hidden from Spark's readers."""
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or folder to ``target``, which must not already exist."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = new_staging_path(path.rpartition("/")[0])
    file_system, hadoop_path = resolve_path(spark, staging_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
