"""Distribute this package to the executors, for the few jobs that run Python in their tasks."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from starflow.sources.files import resolve_path
from starflow.sources.scratch import create_scratch_folder

_contexts_with_package = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make Starflow importable on the executors, even if it is not installed there."""
    with _shipping_lock:
        if spark.sparkContext not in _contexts_with_package:
            zip_path = f"{create_scratch_folder(spark, 'code')}/starflow-tasks.zip"
            file_system, hadoop_path = resolve_path(spark, zip_path)
            with closing(file_system.create(hadoop_path)) as stream:
                stream.write(_zip_modules())
            spark.sparkContext.addPyFile(
                file_system.makeQualified(hadoop_path).toString()
            )
            _contexts_with_package.add(spark.sparkContext)


def _zip_modules() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()
