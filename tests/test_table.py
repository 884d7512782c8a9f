"""Tests for atomic table commits and scratch folders in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from starflow.sources.scratch import create_scratch_folder, temporary_folder
from starflow.sources.table import Table
from tests.comparing import create_df, collect_tuples

SCHEMA = "k INT, v STRING"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "t"), StructType.fromDDL(SCHEMA))


def test_append_is_idempotent_per_label(spark, table):
    assert table.read().isEmpty()
    for value, label in [("a", "first"), ("retried", "first"), ("b", "second")]:
        table.append(create_df(spark, SCHEMA, [(1, value)]), label)
    assert sorted(collect_tuples(table.read())) == [(1, "a"), (1, "b")]
    assert spark.read.parquet(table.path).count() == 2


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS k", "if(id = 7, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "broken")
    assert not table.has("broken")
    assert collect_tuples(table.read()) == [(1, "a")]


def test_replace_supersedes_base_and_keeps_old_snapshot_readable(spark, table):
    table.base = create_df(spark, SCHEMA, [(0, "base")])
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 1").selectExpr("k", "upper(v) AS v"))
    assert collect_tuples(table.read()) == [(1, "A")]
    assert sorted(collect_tuples(snapshot_df)) == [(0, "base"), (1, "a")]


def test_keyed_table_upserts_and_compacts(spark, table):
    table.key = ["k"]
    table.append(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "c")]), "first")
    table.append(create_df(spark, SCHEMA, [(1, None), (None, "d")]))
    expected = {(1, None), (2, "b"), (None, "d")}
    assert set(collect_tuples(table.read())) == expected
    table.compact()
    assert len(table.current_commits()) == 1 and table.has("first")
    assert set(collect_tuples(table.read())) == expected


def test_rejects_schema_mismatches_and_invalid_labels(spark, table):
    table.create()
    table.create()
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, table.path, StructType.fromDDL("k BIGINT")).create()
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(), "../elsewhere")


def test_temporary_folder_cleanup_preserves_other_folders(spark):
    scratch_dir = Path(create_scratch_folder(spark, "lasting"))
    with temporary_folder(spark, "brief") as temp_dir:
        assert Path(temp_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_dir.exists() and not Path(temp_dir).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
