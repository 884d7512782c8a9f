"""Star schema storage: the writable warehouse and read-only snapshots."""

import json
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from starflow.model.star import (
    FACT,
    LABELS,
    LOOKUPS,
    MODEL_TABLES,
    ROLE_BY_KEY,
    ModelTable,
)
from starflow.operators.grouping import aggregate
from starflow.operators.joins import broadcast_if_small, lookup_join
from starflow.session import run_concurrently
from starflow.sources import files
from starflow.sources.datasets import read_table
from starflow.sources.table import Commit, Table, resolve_output_folder
from starflow.warehouse.deliveries import LoadLedger

_HIGHEST_KEY = ".highest_"


class Star(ABC):
    """Base class for reading the eleven model tables by name."""

    @abstractmethod
    def read(self, table_name: str) -> DataFrame:
        """Read the current rows of a model table."""

    def facts(self) -> DataFrame:
        return self.read(FACT.table)

    def read_newest(self, table_name: str) -> DataFrame:
        """Read a subset of a dimension that includes the member with the maximum key."""
        return self.read(table_name)

    def read_buckets(self, table_name: str, buckets: Sequence[int]) -> DataFrame:
        """Read a dimension, pruning members outside ``buckets`` where possible."""
        return self.read(table_name)

    def label(self, facts: DataFrame, *labels: str, how: str = "inner") -> DataFrame:
        """Enrich facts with dimension attributes, named as in ``LABELS``.

        Facts with a null or unmatched foreign key are dropped, or get nulls with ``how="left"``.
        """
        enriched = facts
        for key, members in self._members(labels):
            enriched = lookup_join(
                enriched, members, key, FACT.key, how, key_source=facts
            )
        return enriched

    def summarize(
        self, facts: DataFrame, labels: Sequence[str], *measures: str
    ) -> DataFrame:
        """Aggregate facts by the foreign keys for ``labels``, then join the dimensions.

        Pre-aggregating avoids hot keys in the joins. Members can share a label, so the caller must
        aggregate the result again.
        """
        members_by_key = dict(self._members(labels))
        summary = aggregate(facts, members_by_key, *measures)
        for key, members in members_by_key.items():
            summary = summary.join(broadcast_if_small(members), key)
        return summary

    def register_views(self) -> None:
        """Expose the model tables to ``spark.sql`` as temporary views under their names."""
        for name in MODEL_TABLES:
            self.read(name).createOrReplaceTempView(name)

    def _members(self, labels: Sequence[str]) -> Iterator[tuple[str, DataFrame]]:
        """Yield each foreign key for ``labels`` and its dimension, aliased for joining to facts."""
        columns_by_key = defaultdict(list)
        for label in labels:
            key, column = LABELS[label]
            columns_by_key[key].append(f"{column} AS {label}")
        for key, columns in columns_by_key.items():
            dimension = ROLE_BY_KEY[key].dimension
            yield key, self.read(dimension.table).selectExpr(
                f"{dimension.key} AS {key}", *columns
            )


class Snapshot(Star):
    """A read-only star schema stored as plain Parquet tables in a data folder.

    Its six single-column dimensions share ``dim_lookup``, with ``dim_name`` as the discriminator.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._opened: dict[str, DataFrame] = {}

    def read(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = self._open(MODEL_TABLES[table_name])
        return self._opened[table_name]

    def _open(self, model: ModelTable) -> DataFrame:
        if model in LOOKUPS:
            return self._lookups.filter(f"dim_name = '{model.name}'").drop("dim_name")
        return read_table(self.spark, self.location, model.table, model.schema)

    @cached_property
    def _lookups(self) -> DataFrame:
        schema = "member_key BIGINT, dim_name STRING, member_value STRING"
        return read_table(self.spark, self.location, "dim_lookup", schema)


class TableCounts(NamedTuple):
    """Load metrics for one table: the number of members or rows ``seen`` and ``added``."""

    table_name: str
    seen: int
    added: int


class Warehouse(Star):
    """A writable star schema in a folder, with a quarantine table and a load log."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def create(self, copy_of: str | None = None) -> "Warehouse":
        """Create any missing model tables, leaving existing ones unchanged.

        With ``copy_of``, a new warehouse starts as a shallow clone of that snapshot folder. It
        references the snapshot's files and never modifies them, so no data is copied.
        """
        if (
            copy_of
            and self._origin is None
            and not is_warehouse(self.spark, self.location)
        ):
            self._record_origin(copy_of)
        tables = [
            Table(self.spark, self.path(n), m.schema) for n, m in MODEL_TABLES.items()
        ]
        run_concurrently(self.spark, [table.create for table in tables])
        return self

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, table_name: str, *extra_fields: StructField) -> Table:
        """Return a model table with optional extra columns, which are null where not stored."""
        schema = StructType([*MODEL_TABLES[table_name].schema, *extra_fields])
        base = self._origin.read(table_name) if self._origin else None
        if base is not None and extra_fields:
            base = base.to(schema)
        return Table(self.spark, self.path(table_name), schema, base=base)

    def read(self, table_name: str) -> DataFrame:
        return self.table(table_name).read()

    def read_newest(self, table_name: str) -> DataFrame:
        table = self.table(table_name)
        commits = table.commits()
        return self._upper_rows(table_name, commits[-1]) if commits else table.read()

    def compact(self, table_name: str, df: DataFrame) -> None:
        """Rewrite a table from its current rows, ``df``, and label the commit with the max key."""
        key = MODEL_TABLES[table_name].key
        max_key_df = self.read_newest(table_name).selectExpr(f"max({key})")
        max_key = (
            self.highest_fact_key()
            if table_name == FACT.table
            else max_key_df.first()[0]
        )
        self.table(table_name).replace(df, f"{uuid.uuid4().hex}{_HIGHEST_KEY}{max_key}")

    def read_buckets(self, table_name: str, buckets: Sequence[int]) -> DataFrame:
        bucket_list = ", ".join(map(str, [-1, *buckets]))
        df = self.table(table_name, StructField("bucket", IntegerType())).read()
        return df.filter(f"bucket IS NULL OR bucket IN ({bucket_list})").drop("bucket")

    @property
    def traced_facts(self) -> Table:
        """The fact table with ``delivered_on``, the date of each fact's source delivery, if any."""
        return self.table(FACT.table, StructField("delivered_on", DateType()))

    @property
    def ledger(self) -> LoadLedger:
        return LoadLedger(self.spark, self.path("deliveries"), self.is_loaded)

    @property
    def quarantine(self) -> Table:
        """The table of invalid tickets, with their raw fields and validation faults."""
        return Table(self.spark, self.path("quarantine"))

    def highest_fact_key(self) -> int:
        """Return the maximum stored ``fact_key``, or 0 if there are no facts.

        Keys increase monotonically, so commits older than the latest non-empty one are not read.
        """
        facts = self.table(FACT.table)
        for commit in [*reversed(facts.current_commits()), None]:
            df = facts.base if commit is None else self._upper_rows(FACT.table, commit)
            max_key = (
                None if df is None else df.selectExpr(f"max({FACT.key})").first()[0]
            )
            if max_key is not None:
                return max_key
        return 0

    def log_step(self, load_id: str, step: str, counts: Iterable[TableCounts]) -> None:
        """Record a completed load step and its per-table counts."""
        lines = (
            json.dumps({"load_id": load_id, **row._asdict()}) + "\n" for row in counts
        )
        files.write_text(self.spark, self._log_entry(load_id, step), "".join(lines))

    def has_logged(self, load_id: str, step: str) -> bool:
        return files.exists(self.spark, self._log_entry(load_id, step))

    def is_loaded(self, load_id: str) -> bool:
        return self.has_logged(load_id, "facts")

    def load_log(self) -> DataFrame:
        """Return the counts of members or rows seen and added, per load and table."""
        schema = "load_id STRING, table_name STRING, seen BIGINT, added BIGINT"
        return self.spark.read.schema(schema).json(self.path("load_log"))

    def _upper_rows(self, table_name: str, commit: Commit) -> DataFrame:
        """Read a commit's rows, filtered to the maximum key if its label records one."""
        df = self.table(table_name).read_commits([commit])
        max_key = commit.label.partition(_HIGHEST_KEY)[2]
        return (
            df.filter(f"{MODEL_TABLES[table_name].key} = {max_key}") if max_key else df
        )

    def _log_entry(self, load_id: str, step: str) -> str:
        return self.path(f"load_log/{load_id}.{step}.json")

    def _record_origin(self, snapshot_path: str) -> None:
        snapshot_path = files.qualify_path(self.spark, snapshot_path)
        files.write_text(self.spark, self.path("_copy_of"), snapshot_path)
        self._origin = Snapshot(self.spark, snapshot_path)

    @cached_property
    def _origin(self) -> Snapshot | None:
        marker = self.path("_copy_of")
        if not files.exists(self.spark, marker):
            return None
        return Snapshot(self.spark, files.read_text(self.spark, marker))


def is_warehouse(spark: SparkSession, location: str) -> bool:
    return Table(spark, f"{location}/{FACT.table}").exists()


def open_star(spark: SparkSession, location: str) -> Star:
    """Open a folder as a warehouse or a snapshot, depending on its contents."""
    return (Warehouse if is_warehouse(spark, location) else Snapshot)(spark, location)


def open_output_warehouse(
    spark: SparkSession, output: str | None, copy_of: str | None = None
) -> Warehouse:
    """Open a job's target warehouse in ``output``, creating it if it does not exist."""
    return Warehouse(spark, resolve_output_folder(spark, output, "warehouse")).create(
        copy_of
    )
