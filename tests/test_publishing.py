"""Test the output that path-based readers see after a job succeeds, fails or is rerun."""

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException

from starflow.model.star import MODEL_TABLES
from starflow.plans import cleaning, maintenance, reports
from starflow.plans.publishing import DDL_FILE_NAME, publish_star
from starflow.sources import files
from starflow.sources.table import publish_table
from starflow.warehouse.store import Snapshot
from tests.comparing import assert_same_rows, collect_tuples


@pytest.mark.parametrize("job", [cleaning.tickets_stage, maintenance.star_flat_export])
def test_rerun_overwrites_table(spark, odd_data, tmp_path, job):
    first_run_rows = collect_tuples(job(spark, odd_data, str(tmp_path)))
    columns = job(spark, odd_data, str(tmp_path)).columns
    (table_dir,) = tmp_path.iterdir()
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(table_dir)).select(columns)),
        first_run_rows,
    )


def test_report_suite_rerun_does_not_duplicate_rows(spark, odd_data, tmp_path):
    for _ in range(2):
        reports_df = reports.report_suite(spark, odd_data, str(tmp_path))
    for name, count in reports_df.groupBy("report_name").count().collect():
        assert spark.read.parquet(str(tmp_path / name)).count() == count


def test_failed_write_preserves_previous_output(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path), "t")
    with pytest.raises(PySparkException):
        publish_table(spark.range(8).filter("1 / (id - 7) < 0"), str(tmp_path), "t")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_flat_export_is_partitioned_by_month(spark, odd_data, tmp_path):
    maintenance.star_flat_export(spark, odd_data, str(tmp_path))
    months = {}
    for partition_dir in tmp_path.glob("flat_tickets/*/cal_year=*/cal_month=*"):
        df = spark.read.parquet(str(partition_dir)).selectExpr(
            "date_format(departure_date, 'y/M')"
        )
        (months[f"{partition_dir.parent.name[9:]}/{partition_dir.name[10:]}"],) = {
            row[0] for row in df.collect()
        }
    null_partition = "/".join(["__HIVE_DEFAULT_PARTITION__"] * 2)
    assert months == {null_partition: None} | {
        month: month for month in ("2023/12", "2024/1", "2024/2")
    }


def test_tickets_are_partitioned_by_validation_outcome(spark, odd_data, tmp_path):
    cleaning.tickets_quarantine(spark, odd_data, str(tmp_path))
    staged_df = cleaning.tickets_stage(spark, odd_data).drop("ticket_no")
    for outcome, condition in {
        "valid": "is_valid",
        "quarantine": "NOT is_valid",
    }.items():
        partition_df = spark.read.parquet(
            f"{tmp_path}/checked_tickets/commit=*/outcome={outcome}"
        )
        assert_same_rows(
            collect_tuples(partition_df.select(staged_df.columns)),
            collect_tuples(staged_df.filter(condition)),
        )


def test_publish_star_is_externally_readable_and_rolls_back_on_failure(
    spark, odd_data, empty_data, tmp_path, monkeypatch
):
    def get_row_counts() -> list[int]:
        queries = (
            f"SELECT count(*) FROM '{tmp_path}/{name}/**/*.parquet'"
            for name in MODEL_TABLES
        )
        return [duckdb.sql(query).fetchall()[0][0] for query in queries]

    (tmp_path / "notes.txt").write_text("mine")
    publish_star(spark, odd_data, str(tmp_path))
    session = spark.newSession()
    snapshot = Snapshot(spark, odd_data)
    for ddl_statement in Path(tmp_path, DDL_FILE_NAME).read_text().split(";\n")[:-1]:
        session.sql(ddl_statement)
    for name in MODEL_TABLES:
        assert_same_rows(
            collect_tuples(session.table(name)), collect_tuples(snapshot.read(name))
        )

    counts_before = get_row_counts()
    original_publish = files.publish

    def failing_publish(spark, source, target):
        if "_draft" in source and target.endswith("/fact_flight"):
            raise ConnectionError(target)
        original_publish(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish", failing_publish)
        publish_star(spark, empty_data, str(tmp_path))
    assert get_row_counts() == counts_before
    publish_star(spark, empty_data, str(tmp_path))
    assert (
        get_row_counts() == [0] * 11 and (tmp_path / "notes.txt").read_text() == "mine"
    )


def test_publish_star_does_not_overwrite_unmanaged_directory(spark, odd_data, tmp_path):
    (tmp_path / "dim_date").mkdir()
    with pytest.raises(FileExistsError):
        publish_star(spark, odd_data, str(tmp_path))
