"""Publish the star schema as plain Parquet directories that can be read without Starflow."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starflow.functions.text import literal
from starflow.model.star import FACT, MODEL_TABLES, ROLES
from starflow.operators.grouping import aggregate, literal_rows, union_all
from starflow.plans.maintenance import fact_deduplicate
from starflow.plans.passengers import passenger_member_merge
from starflow.session import run_concurrently
from starflow.sources import files
from starflow.sources.scratch import materialize
from starflow.sources.table import resolve_output_folder
from starflow.warehouse.store import open_star, open_output_warehouse

DDL_FILE_NAME = "starflow_tables.sql"

_PUBLISH_MARKER = "_published_by_starflow"


def publish_star(spark: SparkSession, location: str, publish_dir: str) -> None:
    """Write the current rows of each of the eleven model tables to ``publish_dir/<table>``.

    Running ``spark-sql -i starflow_tables.sql`` in ``publish_dir`` registers them as views. All
    tables are staged before any is replaced, so a failure leaves the previous publication intact.
    On success, the previous tables are moved to hidden sibling directories. Raises
    ``FileExistsError`` if a table's directory exists but was not published by Starflow.
    """
    for name in MODEL_TABLES:
        table_dir = f"{publish_dir}/{name}"
        if files.exists(spark, table_dir) and not files.exists(
            spark, f"{table_dir}/{_PUBLISH_MARKER}"
        ):
            raise FileExistsError(f"{table_dir} is not an earlier publication")
    star = open_star(spark, location)
    staging_dir = files.new_staging_path(publish_dir)

    def stage_table(name: str) -> None:
        star.read(name).write.parquet(f"{staging_dir}/{name}")
        files.write_text(spark, f"{staging_dir}/{name}/{_PUBLISH_MARKER}", "")

    run_concurrently(spark, [partial(stage_table, name) for name in MODEL_TABLES])
    files.write_text(
        spark,
        f"{staging_dir}/{DDL_FILE_NAME}",
        _build_view_ddl(files.qualify_path(spark, publish_dir)),
    )
    _replace_with_rollback(
        spark, staging_dir, publish_dir, [*MODEL_TABLES, DDL_FILE_NAME]
    )


def warehouse_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a copy of the stored warehouse, repair the copy, and republish it to the same path.

    The repairs deduplicate facts and merge duplicate passengers. Returns per-table statistics read
    directly from the Parquet files after each publication.
    """
    output = resolve_output_folder(spark, output, "publication")
    warehouse_dir = open_output_warehouse(
        spark, f"{output}/warehouse", copy_of=data_dir
    ).location

    def publish_and_summarize(publication_no: int) -> DataFrame:
        publish_star(spark, warehouse_dir, f"{output}/published")
        stats = _summarize_published_tables(spark, f"{output}/published")
        return materialize(stats.selectExpr(f"{publication_no} AS publication_no", "*"))

    initial_stats = publish_and_summarize(1)
    fact_deduplicate(spark, data_dir, warehouse_dir)
    passenger_member_merge(spark, data_dir, warehouse_dir)
    return initial_stats.union(publish_and_summarize(2))


def _build_view_ddl(publish_dir: str) -> str:
    return "".join(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} ({model.schema.toDDL()})\n"
        f"USING parquet OPTIONS (path {literal(f'{publish_dir}/{name}')});\n"
        for name, model in MODEL_TABLES.items()
    )


def _replace_with_rollback(
    spark: SparkSession, staging_dir: str, publish_dir: str, names: list[str]
) -> None:
    """Replace the published entries with the staged ones, rolling back on error."""
    backup_prefix = f"{publish_dir}/_superseded-{uuid.uuid4().hex}-"
    completed_moves = []
    moves = [
        (f"{publish_dir}/{n}", backup_prefix + n)
        for n in names
        if files.exists(spark, f"{publish_dir}/{n}")
    ]
    moves += [(f"{staging_dir}/{name}", f"{publish_dir}/{name}") for name in names]
    try:
        for source, target in moves:
            files.publish(spark, source, target)
            completed_moves.append((source, target))
    except Exception:
        for source, target in reversed(completed_moves):
            files.publish(spark, target, source)
        raise


def _summarize_published_tables(spark: SparkSession, publish_dir: str) -> DataFrame:
    tables = {
        name: spark.read.parquet(f"{publish_dir}/{name}") for name in MODEL_TABLES
    }
    primary_key_dfs = [
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{model.key} AS key", "1 AS own", "0 AS uses"
        )
        for name, model in MODEL_TABLES.items()
    ]
    stack_args = ", ".join(
        f"'{role.dimension.table}', {role.key}, 0, 1" for role in ROLES
    )
    columns = "table_name, key, own, uses"
    foreign_keys = tables[FACT.table].selectExpr(
        f"stack({len(ROLES)}, {stack_args}) AS ({columns})"
    )
    placeholders = literal_rows(
        spark, columns, [(f"'{name}'", "NULL", "0", "0") for name in MODEL_TABLES]
    )
    keys = union_all([*primary_key_dfs, foreign_keys, placeholders])
    key_counts = aggregate(
        keys, ["table_name", "key"], "sum(own) AS own", "sum(uses) AS uses"
    )
    is_member = "own > 0 AND key IS NOT NULL"
    return aggregate(
        key_counts,
        ["table_name"],
        "sum(own) AS total_rows",
        f"count_if({is_member}) AS distinct_keys",
        f"max(if({is_member}, key, NULL)) AS max_key",
        f"if(table_name = '{FACT.table}', NULL, sum(if({is_member}, uses, 0))) AS fact_references",
    )
