"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.samples import arrow_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a data directory and return its Spark dtypes and its rows."""
    with duckdb.connect() as connection:
        # DuckDB's built-in upper() does not follow Unicode's rule that a sharp s becomes SS.
        connection.sql("CREATE MACRO upper(text) AS ucase(replace(text, 'ß', 'SS'))")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(arrow_table(to_arrow_schema(schema), rows), schema)


def physical_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for a block: ``read`` and ``wrote`` row counts, ``shuffled_bytes``."""
    context, metrics = spark._jsc.sc(), Counter()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    baseline_stage_id = iter_stages_newest_first().next().stageId()
    yield metrics
    stages = iter_stages_newest_first()
    while stages.hasNext() and (stage := stages.next()).stageId() > baseline_stage_id:
        metrics.update(read=stage.inputRecords(), wrote=stage.outputRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, allowing only for floating-point rounding error."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_tuples(result_df), expected_rows, ordered)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12)
    return actual == wanted


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
