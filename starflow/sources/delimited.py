"""Order-preserving reader for a folder of CSV files that each have their own header.

Spark's CSV source applies the first header it reads to all files and does not expose row
positions. This module scans the files as splittable text and parses each line with Spark's CSV
parser. The first pass summarizes each block of lines. The second uses those summaries to resolve
each row's header and position, so even a single large file is read in parallel.

Lines are a DataFrame of ``file_name`` and ``line_text``, ordered within a file by ``section`` and
``block``. In a file scan, a block is an input split, whose lines are read in order and never
shuffled. Archived lines are ordered within a block by ``line_id``. Multiline records are not
supported.
"""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starflow.functions.text import literal
from starflow.operators.grouping import aggregate
from starflow.operators.joins import fits_broadcast, lookup_join
from starflow.operators.ordering import Order, with_preceding_sum
from starflow.sources import files
from starflow.sources.scratch import materialize

_BLOCK_KEY = ["file_name", "section", "block"]
_IS_BLANK = "(trim(line_text) = '')"
_BYTE_ORDER_MARK = "\ufeff"

# Broadcast threshold multiplier for the block summary. The summary has one row per split, and the
# driver already lists every split. Broadcasting it avoids shuffling all the text.
_BLOCKS_ALLOWANCE = 20


def restore_files(archived_lines: DataFrame, folder: str) -> None:
    """Write archived lines (``file_name``, ``line_id``, ``line_text``) back out as text files.

    Each file becomes a ``file_name=<name>`` partition of consecutive part files, so large files
    are written in parallel.
    """
    sort_cols = ("file_name", "line_id")
    sorted_lines = archived_lines.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    writer = sorted_lines.select("file_name", "line_text").write.partitionBy(
        "file_name"
    )
    writer.mode("append").option("maxRecordsPerFile", 0).text(folder)


def scan_text(
    reader: DataFrameReader | DataStreamReader, folder: str, in_parts: bool
) -> DataFrame:
    """Read plain or multipart text files, tagging each line with its input split."""
    if in_parts:
        reader = reader.schema("value STRING, file_name STRING")
        file_name_expr = "coalesce(file_name, '')"
        section_expr = "bigint(split_part(_metadata.file_name, '-', 2))"
    else:
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        section_expr = "0L"
    return reader.text(folder).selectExpr(
        f"{file_name_expr} AS file_name",
        f"{section_expr} AS section",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a single UTF-8 file, or of all files in a folder."""
    if hidden_files := files.list_names(spark, folder, "_*.[cC][sS][vV]"):
        raise ValueError(
            f"Spark would skip {hidden_files} and so shift all later rows; rename them"
        )
    return scan_text(
        spark.read, folder, in_parts=files.has_entry(spark, folder, "file_name=*")
    )


def extract_archive_lines(archived_lines: DataFrame) -> DataFrame:
    """Add ``section`` and ``block`` columns to archived lines. ``line_id`` must be unique."""
    section_expr, block_expr = Order.of_position("line_id").blocks
    return archived_lines.selectExpr(
        "*", f"{section_expr} AS section", f"{block_expr} AS block"
    )


class CsvFiles:
    """Reader for the CSV files of one feed, in file name order.

    Blank lines are skipped. A file's first non-blank line is its header, and every later one is a
    data row, even if truncated or malformed. Columns are matched by name. Missing columns are
    null; unknown columns, repeated occurrences of a column name and extra fields are ignored.
    """

    def __init__(
        self,
        lines: DataFrame,
        separator: str,
        fields: Sequence[str],
        scratch: str | None = None,
    ):
        self.spark = lines.sparkSession
        self._lines = lines
        self._separator = separator
        self._fields = fields
        self._is_scan = "line_id" not in lines.columns
        self._filled = lines.filter(f"NOT {_IS_BLANK}")
        if self._is_scan:
            _pin_split_config(self.spark)
            self._filled = self._filled.selectExpr(
                "*", "monotonically_increasing_id() AS line_id"
            )
        block_summaries = aggregate(
            self._filled,
            _BLOCK_KEY,
            "count(*) AS filled_lines",
            "min(line_id) AS first_id",
            "min_by(line_text, line_id) AS first_line",
        )
        self._blocks = materialize(block_summaries, scratch)

    @property
    def row_count(self) -> int:
        return self._extent.row_count

    def rows(self) -> DataFrame:
        """Return ``file_name``, ``row_no``, ``row_pos`` and the parsed fields of each data row.

        ``row_no`` is 1-based within a file; ``row_pos`` is 0-based across all files.
        """
        order = Order("section, block", ("section",)).for_summary(self._blocks)
        blocks = with_preceding_sum(
            self._blocks, "lines_before", "filled_lines", order, ["file_name"]
        )
        indices = ", ".join(
            f"int(array_position(header, {literal(f)})) - 1" for f in self._fields
        )
        column_mappings = self._headers().selectExpr(
            "file_name", "first_pos", f"array({indices}) AS places"
        )
        blocks = lookup_join(
            blocks.drop("first_line"), column_mappings, "file_name", "block"
        )
        if fits_broadcast(self._blocks, _BLOCKS_ALLOWANCE):
            blocks = broadcast(blocks)
        return (
            self._with_line_numbers(blocks)
            .selectExpr("*", "coalesce(lines_before, 0) + line_no - 1 AS row_no")
            .filter("row_no > 0")
            .selectExpr("*", f"{self._values('line_text')} AS texts")
            .selectExpr(
                "file_name",
                "row_no",
                "first_pos + row_no - 1 AS row_pos",
                *(
                    f"get(texts, places[{i}]) AS {name}"
                    for i, name in enumerate(self._fields)
                ),
            )
        )

    def audit(self) -> DataFrame:
        """Count data rows, blank lines, malformed rows and header mismatches per file."""
        width_counts = aggregate(
            self._lines.filter(f"NOT {_IS_BLANK}"),
            ["file_name", f"{self._field_count('line_text')} AS row_width"],
            "count(*) AS line_count",
        )
        malformed_counts = aggregate(
            width_counts.join(self._files().select("file_name", "width"), "file_name"),
            ["file_name"],
            "sum(if(row_width < width, line_count, 0)) AS short_rows",
            "sum(if(row_width > width, line_count, 0)) AS long_rows",
        )
        known_cols = f"array({', '.join(map(literal, self._fields))})"
        unknown_cols = f"filter(header, name -> name IS NULL OR NOT array_contains({known_cols}, name))"
        return (
            aggregate(
                self._lines, ["file_name"], f"count_if({_IS_BLANK}) AS blank_lines"
            )
            .join(self._headers(), "file_name", "left")
            .join(malformed_counts, "file_name", "left")
            .withColumn("header", expr("coalesce(header, array())"))
            .selectExpr(
                "file_name",
                "coalesce(data_rows, 0) AS data_rows",
                "blank_lines",
                "coalesce(short_rows, 0) AS short_rows",
                "coalesce(long_rows, 0) AS long_rows",
                f"size(array_except({known_cols}, header)) AS absent_columns",
                f"size({unknown_cols}) AS unknown_columns",
                "if(data_rows > 0, first_pos, NULL) AS first_pos",
            )
        )

    def _with_line_numbers(self, blocks: DataFrame) -> DataFrame:
        """Join non-blank lines to their block summary and add ``line_no`` (1-based per block)."""
        if not self._is_scan:
            line_no = f"row_number() OVER (PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY line_id)"
            numbered_lines = self._filled.selectExpr("*", f"{line_no} AS line_no")
            return numbered_lines.join(blocks, _BLOCK_KEY, "left")
        # If the IDs shifted between the two passes, each affected block has lines out of range.
        line_no = "line_id - first_id + 1"
        error_expr = "raise_error('the files or their splits changed while being read')"
        checked_expr = f"if({line_no} BETWEEN 1 AND filled_lines, {line_no}, {error_expr}) AS line_no"
        return self._filled.join(blocks, _BLOCK_KEY, "left").selectExpr(
            "*", checked_expr
        )

    def _files(self) -> DataFrame:
        header_expr = "min_by(first_line, struct(section, block))"
        file_summaries = aggregate(
            self._blocks,
            ["file_name"],
            "sum(filled_lines) - 1 AS data_rows",
            f"regexp_replace({header_expr}, '^{_BYTE_ORDER_MARK}', '') AS header_line",
        )
        return file_summaries.selectExpr(
            "*", f"coalesce({self._field_count('header_line')}, 0) AS width"
        )

    def _headers(self) -> DataFrame:
        """Return one row per file, with its parsed header and the position of its first row."""
        offsets = with_preceding_sum(
            self._files(), "first_pos", "data_rows", Order("file_name")
        )
        return offsets.selectExpr(
            "*", f"slice({self._values('header_line')}, 1, width) AS header"
        )

    @cached_property
    def _extent(self) -> Row:
        agg_exprs = (
            "coalesce(sum(data_rows), 0) AS row_count",
            "greatest(max(width), 1) AS width",
        )
        return self._files().selectExpr(*agg_exprs).first()

    def _values(self, line_col: str) -> str:
        """Return SQL for a line's unquoted fields, as an array sized to the widest header."""
        col_names = [f"c{i}" for i in range(self._extent.width)]
        schema = literal(", ".join(f"{name} STRING" for name in col_names))
        options = f"""map('sep', {literal(self._separator)}, 'escape', '"')"""
        record_expr = f"from_csv({line_col}, {schema}, {options})"
        field_refs = ", ".join(f"record.{name}" for name in col_names)
        return f"transform(array({record_expr}), record -> array({field_refs}))[0]"

    def _field_count(self, line_col: str) -> str:
        """Return SQL that counts the fields in a line, ignoring separators inside quotes."""
        separator = re.escape(self._separator)
        field_pattern = f'(?:"[^"]*+")++[^{separator}]*+|[^{separator}]++'
        return f"length(regexp_replace({line_col}, {literal(field_pattern)}, '')) + 1"


def _pin_split_config(spark: SparkSession) -> None:
    """Pin the minimum partition count so input splits do not vary with the number of executors."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
