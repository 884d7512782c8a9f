"""Parquet tables with atomic, idempotent writes.

A plain append leaves partial output when a job fails and duplicates rows when it is retried; a
failed overwrite loses the table. Here each write goes to a hidden staging folder, which is then
renamed to ``commit=<number>.<mode>.<label>``. Nothing is ever deleted: replaced rows stay in their
old commit folders. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starflow.operators.grouping import last_per_key
from starflow.operators.joins import estimate_size_in_bytes
from starflow.sources import files
from starflow.sources.scratch import create_scratch_folder

_COMMIT_PREFIX = "commit="

_COMMITS_PER_LOOK = 32

# Opening a commit costs about as much as reading this many bytes.
_COMMIT_COST_BYTES = 4 * 1024 * 1024


class Commit(NamedTuple):
    number: int
    mode: str
    label: str

    @property
    def folder(self) -> str:
        return f"{_COMMIT_PREFIX}{self.number:09d}.{self.mode}.{self.label}"


@dataclass
class Table:
    """A Parquet table stored as a sequence of commits under ``path``.

    If ``schema`` is omitted, it is inferred from the files. With a ``key``, appends are upserts:
    reads return each key's row from the latest commit that contains it. With a ``base``, the
    table is a shallow clone that shares the base's files and stores only its own changes.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    base: DataFrame | None = None

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist; otherwise validate that its schema matches."""
        schema_path = f"{self.path}/_schema"
        schema_string = self.schema.simpleString()
        if not files.exists(self.spark, schema_path):
            files.write_text(self.spark, schema_path, schema_string)
        elif files.read_text(self.spark, schema_path) != schema_string:
            raise ValueError(
                f"{self.path} exists with other columns than {schema_string}"
            )

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        names = files.list_names(self.spark, self.path, _COMMIT_PREFIX)
        parts = (name.removeprefix(_COMMIT_PREFIX).split(".", 2) for name in names)
        return [Commit(int(number), mode, label) for number, mode, label in parts]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def state_label(self) -> str:
        """Return a label for this table version, used as an idempotency key for related writes."""
        return f"after-commit-{len(self.commits())}"

    def current_commits(self) -> list[Commit]:
        """List the commits from the latest ``replace`` commit onward."""
        commits = self.commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        return commits[start:]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame."""
        commits = self.current_commits()
        if not commits:
            return self._no_rows() if self.base is None else self.base
        if self.key and len(commits) > 1:
            return last_per_key(self.read_history(), self.key, "commit").drop("commit")
        rows = self.read_commits(commits)
        if self.base is None or commits[0].mode == "replace":
            return rows
        return self.base.unionByName(rows)

    def read_commits(self, commits: Sequence[Commit], **options: str) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits:
            return self._no_rows()
        commit_paths = [f"{self.path}/{commit.folder}" for commit in commits]
        return self.spark.read.load(commit_paths, "parquet", self.schema, **options)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the commit with this label, or return an empty DataFrame if there is none."""
        return self.read_commits(
            [commit for commit in self.commits() if commit.label == label]
        )

    def read_history(self) -> DataFrame:
        """Read the current commits, with a ``commit`` column that sorts chronologically."""
        commits = self.current_commits()
        rows = self.read_commits(commits, basePath=self.path)
        return rows if commits else rows.selectExpr("*", "string(NULL) AS commit")

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows unless a commit with this label exists, and return that commit's rows."""
        return self._commit(rows, "append", label, ())

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table's contents. Labels and the return value work as in :meth:`append`."""
        return self._commit(rows, "replace", label, partition_by)

    def compact(self) -> None:
        """Rewrite the table as a single commit."""
        if len(self.current_commits()) > 1:
            self.replace(self.read())

    def is_fragmented(self) -> bool:
        """Return whether the appended commits cost at least as much to read as the first commit.

        Compacting only at that point keeps write amplification bounded, regardless of table
        size. Sizes are checked every 32 commits.
        """
        commits = self.current_commits()
        if len(commits) == 1 or len(commits) % _COMMITS_PER_LOOK != 1:
            return False
        first_commit_bytes, appended_bytes = (
            estimate_size_in_bytes(self.read_commits(group))
            for group in (commits[:1], commits[1:])
        )
        return appended_bytes + len(commits) * _COMMIT_COST_BYTES >= first_commit_bytes

    def hide_superseded(self) -> None:
        """Rename superseded commits so Parquet readers skip them.

        Their labels are no longer tracked, so they no longer prevent duplicate writes.
        """
        for commit in self.commits()[: -len(self.current_commits())]:
            hidden_name = commit.folder.replace(_COMMIT_PREFIX, "_superseded-")
            files.publish(
                self.spark, f"{self.path}/{commit.folder}", f"{self.path}/{hidden_name}"
            )

    def _commit(
        self, rows: DataFrame, mode: str, label: str | None, partition_by: Sequence[str]
    ) -> DataFrame:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a commit label has only letters, digits and _.-, not {label!r}"
            )
        self._check_columns(rows)
        commits = self.commits()
        commit = next((commit for commit in commits if commit.label == label), None)
        if commit is None:
            commit = Commit(commits[-1].number + 1 if commits else 1, mode, label)
            staging_path = files.new_staging_path(self.path)
            rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)
            files.publish(self.spark, staging_path, f"{self.path}/{commit.folder}")
        return self.spark.read.schema(rows.schema).parquet(
            f"{self.path}/{commit.folder}"
        )

    def _check_columns(self, rows: DataFrame) -> None:
        """Validate that ``rows`` has every column in the schema, with the declared type.

        Extra columns are stored, but ``read`` omits them.
        """
        expected_cols = {
            (field.name, field.dataType.simpleString()) for field in self.schema or ()
        }
        missing_cols = expected_cols - set(rows.dtypes)
        if missing_cols:
            raise ValueError(
                f"rows for {self.path} lack the columns {sorted(missing_cols)}"
            )

    def _no_rows(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        columns = (
            f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, label)


def publish_table(
    rows: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table ``name`` in the output folder with ``rows`` and read them back.

    Superseded commits are hidden so that other tools can read the table's folder as plain
    Parquet. This happens only after the new commit is complete.
    """
    spark = rows.sparkSession
    table = Table(spark, f"{resolve_output_folder(spark, output, name)}/{name}")
    committed_rows = table.replace(rows, partition_by=partition_by)
    table.hide_superseded()
    return committed_rows
