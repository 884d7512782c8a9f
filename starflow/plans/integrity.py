"""Validate the model's constraints, which Parquet files do not enforce.

``location`` is a warehouse or a snapshot directory. Each check unions the columns it needs from
the tables into a narrow DataFrame and aggregates them together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starflow.functions.text import normalize_key
from starflow.model.star import (
    DIMENSION_GROUPS,
    FACT,
    MODEL_TABLES,
    ROLES,
    Column,
    Dimension,
)
from starflow.operators.grouping import aggregate, literal_rows, union_all
from starflow.operators.joins import fits_broadcast
from starflow.warehouse.store import Star, open_star


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate surrogate keys per table.

    Also counts the natural keys that map to more than one surrogate key.
    """
    star = open_star(spark, location)
    keys = union_all(
        star.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{model.key} AS key",
            f"string({model.natural_key.name}) AS natural_key",
        )
        for name, model in MODEL_TABLES.items()
    )
    surrogate_key_stats = aggregate(
        aggregate(keys, ["table_name", "key"], "count(*) AS copies"),
        ["table_name"],
        "sum(copies) AS total_rows",
        "sum(if(key IS NULL, copies, 0)) AS null_keys",
        "count_if(key IS NOT NULL AND copies > 1) AS repeated_keys",
        "sum(if(key IS NULL, 0, copies - 1)) AS surplus_rows",
    )
    per_natural_key = aggregate(
        keys.filter("natural_key IS NOT NULL"),
        ["table_name", normalize_key("natural_key")],
        "min(key) < max(key) AS is_repeated",
    )
    duplicate_count_expr = "count_if(is_repeated) AS repeated_natural_keys"
    return (
        literal_rows(spark, "table_name", [[f"'{name}'"] for name in MODEL_TABLES])
        .join(surrogate_key_stats, "table_name", "left")
        .join(
            aggregate(per_natural_key, ["table_name"], duplicate_count_expr),
            "table_name",
            "left",
        )
        .fillna(0)
        .selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passed")
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact table's orphan foreign keys. The result is empty for a valid warehouse."""
    star = open_star(spark, location)
    return union_all(_find_orphan_keys(star, group) for group in DIMENSION_GROUPS)


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Return the null count and the lowest offending key for each required column."""
    values = _unpivot_column_checks(
        spark, location, lambda column: column.required, "{} IS NULL"
    )
    return aggregate(
        values,
        ["table_name", "column_name"],
        "count(finding) AS total_rows",
        "count_if(finding) AS null_rows",
        "min(if(finding, key, NULL)) AS first_key",
    )


def check_max_length(spark: SparkSession, location: str) -> DataFrame:
    """Return each text column's count of over-length rows and maximum length in code points."""
    values = _unpivot_column_checks(
        spark, location, lambda column: column.width is not None, "length({})"
    )
    return aggregate(
        values,
        ["table_name", "column_name", "max_width"],
        "count_if(finding > max_width) AS too_long_rows",
        "max(finding) AS longest",
    )


def find_constraint_violations(
    spark: SparkSession, location: str
) -> dict[str, DataFrame]:
    """Return the failing rows of all four checks, keyed by constraint type."""
    return {
        "primary keys": check_primary_keys(spark, location).filter("NOT passed"),
        "foreign keys": check_foreign_keys(spark, location),
        "required columns": check_not_null(spark, location).filter("null_rows > 0"),
        "widths": check_max_length(spark, location).filter("too_long_rows > 0"),
    }


def _find_orphan_keys(star: Star, dimensions: Sequence[Dimension]) -> DataFrame:
    """Count the fact rows for each foreign key that has no match in ``dimensions``.

    If the dimension keys can be broadcast, the anti join runs first so only orphans are aggregated.
    Otherwise the facts are aggregated to one row per key before the join.
    """
    roles = [role for role in ROLES if role.dimension in dimensions]
    keys_expr = f"posexplode(array({', '.join(role.key for role in roles)})) AS (role_no, member_key)"
    dim_indices = ", ".join(str(dimensions.index(role.dimension)) for role in roles)
    foreign_keys = (
        star.facts().selectExpr(FACT.key, keys_expr).filter("member_key IS NOT NULL")
    )
    foreign_keys = foreign_keys.selectExpr(
        "*", f"array({dim_indices})[role_no] AS dim_no"
    )
    members = union_all(
        star.read(dimension.table).selectExpr(
            f"{n} AS dim_no", f"{dimension.key} AS member_key"
        )
        for n, dimension in enumerate(dimensions)
    )

    def count_by_key(df: DataFrame) -> DataFrame:
        measures = ("count(*) AS fact_rows", f"min({FACT.key}) AS first_fact_key")
        return aggregate(df, ["role_no", *members.columns], *measures)

    if fits_broadcast(members):
        orphans = count_by_key(
            foreign_keys.join(broadcast(members), members.columns, "anti")
        )
    else:
        orphans = count_by_key(foreign_keys).join(members, members.columns, "anti")
    columns = ", ".join(f"'{role.key}'" for role in roles)
    return orphans.selectExpr(
        f"array({columns})[role_no] AS key_column",
        "member_key AS orphan_key",
        "fact_rows",
        "first_fact_key",
    )


def _unpivot_column_checks(
    spark: SparkSession,
    location: str,
    should_check: Callable[[Column], bool],
    expr_template: str,
) -> DataFrame:
    """Evaluate ``expr_template`` as ``finding`` for each row and checked column.

    A null placeholder row is added per column so that empty tables still appear in the result.
    """
    star = open_star(spark, location)
    dfs, placeholders = [], []
    for name, model in MODEL_TABLES.items():
        for column in filter(should_check, model.columns):
            metadata = (f"'{name}'", f"'{column.name}'", str(column.width or 0))
            dfs.append(
                star.read(name).selectExpr(
                    *metadata, model.key, expr_template.format(column.name)
                )
            )
            placeholders.append((*metadata, "NULL", "NULL"))
    placeholder_df = literal_rows(
        spark, "table_name, column_name, max_width, key, finding", placeholders
    )
    return union_all(
        [placeholder_df, *(df.toDF(*placeholder_df.columns) for df in dfs)]
    )
