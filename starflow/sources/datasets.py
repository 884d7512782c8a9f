"""Access to the Parquet tables in a data folder, each at ``<folder>/<table>.parquet``.

Schemas are explicit, so opening a table does not trigger a Spark job for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starflow.model.feeds import BOOKINGS, FLIGHTS, Feed
from starflow.sources import files
from starflow.sources.table import Table


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def landed_schema(feed: Feed) -> str:
    """Return a feed's landing schema as DDL: row position, delivery date and raw string fields."""
    fields_ddl = ", ".join(f"{name} STRING" for name in feed.field_names)
    return f"row_pos BIGINT, delivered_on DATE, {fields_ddl}"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's landed rows from either plain Parquet or a :func:`landing_table`."""
    return read_table(spark, data_dir, feed.landed_table, landed_schema(feed)).drop(
        "commit"
    )


def landing_table(spark: SparkSession, data_dir: str, feed: Feed) -> Table:
    """Return the landing table that a feed's deliveries are appended to."""
    table = Table(spark, f"{data_dir}/{feed.landed_table}.parquet")
    if files.has_entry(spark, table.path, "*.parquet"):
        raise ValueError(
            f"{table.path} holds plain Parquet files, which commits would hide"
        )
    return table


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landed flight rows and booking rows."""
    return read_feed(spark, data_dir, FLIGHTS), read_feed(spark, data_dir, BOOKINGS)


def read_archived_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's CSV archive, one row per line; ``line_id`` orders the lines within a file."""
    schema = "line_id BIGINT, file_name STRING, line_text STRING"
    return read_table(spark, data_dir, feed.lines_table, schema)
