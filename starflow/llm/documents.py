"""Document table readers and helpers shared by all operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    inline,
    max_by,
    when,
    xxhash64,
)

from starflow.operators.joins import broadcast_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_column() -> Column:
    return col("text").cast("string")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("long"), text_column())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in a deterministic fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def join_doc_details(docs: DataFrame, details: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a table of ``doc_id`` and one value column, giving that column an unused name.

    Returns the joined DataFrame and the column name. Rows with a null id use a hash of their text
    as the join key to avoid skew.
    """
    name = "details"
    while any(existing.lower().startswith(name) for existing in docs.columns):
        name += "_"
    details = broadcast_if_small(details.toDF(f"{name}_id", name))
    join_key = coalesce(col("doc_id").cast("long"), xxhash64(text_column()))
    join_condition = (join_key == col(f"{name}_id")) & col("doc_id").isNotNull()
    return docs.join(details, join_condition, "left").drop(f"{name}_id"), name


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct into columns, replacing any existing columns listed in ``field_names``.

    Uses the ``inline`` generator so the struct is evaluated once, regardless of downstream filters.
    """
    replaced_names = set(field_names)
    passthrough_cols = [
        column(name) for name in docs.columns if name.lower() not in replaced_names
    ]
    return docs.select(*passthrough_cols, inline(array(struct)))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Rows with a null id are deduplicated by text. If all ids are unique, only the ids are shuffled.
    """
    if (
        docs.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return docs
    row_struct = F.struct(*map(column, docs.columns))
    dedup_key = F.struct("doc_id", when(col("doc_id").isNull(), text_column()))
    max_row = max_by(row_struct, F.struct(text_column(), row_struct.cast("string")))
    return docs.groupBy(dedup_key).agg(max_row.alias("row")).select("row.*")


def let_sql(body: str, /, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let bindings, each evaluated once and visible to later bindings.

    Without this, an expression used inside a lambda would be re-evaluated for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def words_sql(text_expr: str) -> str:
    """Return SQL that splits text into words on Java whitespace (space and U+0009 to U+000D)."""
    return rf"regexp_extract_all({text_expr}, r'\S+', 0)"
