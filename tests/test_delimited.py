"""Tests for order-preserving CSV reads. The edge-case field values are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.errors import PySparkException

from starflow.sources.delimited import CsvFiles, read_folder_lines, restore_files
from tests.comparing import create_df, collect_tuples


def read(spark, path, separator=",", fields=("a", "b")) -> list[tuple]:
    return sorted(
        collect_tuples(
            CsvFiles(read_folder_lines(spark, str(path)), separator, fields).rows()
        )
    )


def test_positions_follow_file_name_and_line_order_across_splits(
    spark, tmp_path, settings
):
    expected = []
    for name, row_count in [
        ("a+b c.csv", 40),
        ("b.csv", 900),
        ("c.csv", 0),
        ("d.csv", 300),
    ]:
        positions = range(len(expected), len(expected) + row_count)
        (tmp_path / name).write_text(
            "\n" * 1500 + "b,a\n" + "".join(f"x,{n}\n\n" for n in positions)
        )
        expected += [
            (name, row_no, n, str(n), "x") for row_no, n in enumerate(positions, 1)
        ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(small_split_conf):
        assert read_folder_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
        assert read(spark, tmp_path) == expected


def test_values_round_trip_through_csv_module(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices("a;,\"' \\#\té", k=rng.randint(1, 5))) for _ in "ab"]
        for _ in range(3000)
    ]
    with open(tmp_path / "f.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, delimiter=";").writerows([["a", "b"], *rows])
    assert [list(row[3:]) for row in read(spark, tmp_path / "f.csv", ";")] == rows
    audit_df = CsvFiles(
        read_folder_lines(spark, str(tmp_path)), ";", ["a", "b"]
    ).audit()
    assert collect_tuples(audit_df) == [("f.csv", 3000, 0, 0, 0, 0, 0, 0)]


def test_malformed_row_keeps_its_position(spark, tmp_path):
    with gzip.open(tmp_path / "f.csv.gz", "wt") as file:
        file.write('a,b\n"never closed,1\n2\n3,4,5\n')
    rows = read(spark, tmp_path)
    assert [row[2:] for row in rows[1:]] == [(1, "2", None), (2, "3", "4")]


def test_restore_preserves_line_order_across_part_files(spark, tmp_path, settings):
    lines = [(-1, "f.csv", "a")] + [(n * 7, "f.csv", str(n)) for n in range(500)]
    random.Random(2).shuffle(lines)
    archived_df = create_df(
        spark, "line_id BIGINT, file_name STRING, line_text STRING", lines
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        restore_files(archived_df, str(tmp_path))
    assert len(list(tmp_path.glob("*/part-*"))) > 1
    assert read(spark, tmp_path) == [
        ("f.csv", n + 1, n, str(n), None) for n in range(500)
    ]


def test_rejects_file_that_spark_would_skip(spark, tmp_path):
    (tmp_path / "_late.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="_late.csv"):
        read(spark, tmp_path)


def test_raises_when_input_splits_change_between_passes(spark, tmp_path, settings):
    (tmp_path / "f.csv").write_text("a\n" * 2000)
    files = CsvFiles(read_folder_lines(spark, str(tmp_path)), ",", ["a"])
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(PySparkException, match="changed while being read"):
            files.rows().collect()
