"""Warehouse load: quarantine invalid tickets, extend the dimensions, then append the facts.

Every write is a commit labelled with the load id, and all dimensions are committed before any
facts, so an interrupted load leaves no orphan keys. Rerunning the same id performs only the
remaining steps, and raises if the tickets differ. Loading the same tickets under a new id appends
duplicate facts.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame

from starflow.model.feeds import DEFAULT_RULES, CleaningRules
from starflow.model.star import DIMENSION_GROUPS, DIMENSIONS, FACT, Dimension
from starflow.session import run_concurrently
from starflow.sources.scratch import materialize, temporary_folder
from starflow.sources.table import Commit, Table
from starflow.warehouse.deliveries import summarize_deliveries
from starflow.warehouse.facts import KeyMaps, build_facts
from starflow.warehouse.members import DimensionMembers, bucket_members, resolve_members
from starflow.warehouse.store import TableCounts, Warehouse
from starflow.warehouse.tickets import count_faults, get_rejected_tickets, stage

log = logging.getLogger(__name__)


def new_load_id() -> str:
    return uuid.uuid4().hex


def extend_dimensions(
    warehouse: Warehouse,
    tickets: DataFrame,
    dimensions: Sequence[Dimension],
    load_id: str,
    scratch: str,
) -> DimensionMembers:
    """Insert the members referenced by valid tickets that are missing from the dimensions."""
    members = resolve_members(tickets, warehouse, dimensions, scratch)

    def append(dimension: Dimension) -> None:
        warehouse.table(dimension.table).append(members.new_rows(dimension), load_id)

    changed_dims = members.grown_dimensions()
    if any(warehouse.table(dimension.table).has(load_id) for dimension in changed_dims):
        raise ValueError(f"load {load_id} was started with other tickets")
    run_concurrently(
        warehouse.spark, [partial(append, dimension) for dimension in changed_dims]
    )
    return members


def compact_if_fragmented(warehouse: Warehouse) -> None:
    """Compact the tables that have accumulated many small commits."""
    for dimension in DIMENSIONS:
        table = warehouse.table(dimension.table)
        if table.is_fragmented():
            warehouse.compact(dimension.table, bucket_members(table.read(), dimension))
    if warehouse.traced_facts.is_fragmented():
        warehouse.compact(FACT.table, warehouse.traced_facts.read())
    if warehouse.quarantine.is_fragmented():
        warehouse.quarantine.compact()


def build_key_maps(groups: Sequence[DimensionMembers]) -> KeyMaps:
    return {members.dimensions: members.key_map("sightings") for members in groups}


@dataclass(frozen=True)
class Load:
    """A resumable load whose progress is stored entirely in the warehouse.

    A ``strict`` load raises before writing if any ticket is invalid, instead of quarantining it.
    """

    warehouse: Warehouse
    load_id: str = field(default_factory=new_load_id)
    rules: CleaningRules = DEFAULT_RULES
    strict: bool = False

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.load_id):
            raise ValueError(
                f"a load id has only letters, digits, _ and -, not {self.load_id!r}"
            )

    @property
    def is_complete(self) -> bool:
        return self.warehouse.is_loaded(self.load_id)

    def run(self, raw_tickets: DataFrame, fact_commits: int = 1) -> "Load":
        """Clean, validate and load raw tickets."""
        staged = stage(raw_tickets, self.rules)
        if self.is_complete:
            return self.run_staged(staged)
        with temporary_folder(self.warehouse.spark, "tickets") as scratch:
            return self.run_staged(materialize(staged, scratch), fact_commits)

    def run_staged(
        self, staged: DataFrame, fact_commits: int = 1, max_steps: int | None = None
    ) -> "Load":
        """Load tickets that are already staged and materialized.

        Facts are split across ``fact_commits`` commits to limit the work lost on failure.
        ``max_steps`` ends the run early, e.g. when a maintenance window closes. All dimensions
        together count as one step, and each fact commit counts as another.
        """
        with closing(self._steps(staged, fact_commits)) as steps:
            for step in islice(steps, max_steps):
                log.info("load %s committed %s", self.load_id, step)
        return self

    def submit(self, raw_tickets: DataFrame) -> None:
        """Stage raw tickets in the warehouse so any process can load them with :meth:`resume`."""
        staged = stage(raw_tickets, self.rules)
        staging_table = self._submitted()
        was_submitted = staging_table.has(self.load_id)
        self._take_in(staging_table.append(staged, self.load_id))
        if was_submitted:
            self._take_in(staged)

    def resume(self, fact_commits: int = 1, max_steps: int | None = None) -> "Load":
        """Start or continue loading the tickets that were submitted under this load's id."""
        return self.run_staged(self._submitted().read(), fact_commits, max_steps)

    def facts(self) -> DataFrame:
        """Return the facts committed by this load."""
        return self.warehouse.table(FACT.table).read_commits(self._fact_commits())

    def traced_facts(self) -> DataFrame:
        """Return this load's facts with the ``delivered_on`` lineage column."""
        return self.warehouse.traced_facts.read_commits(self._fact_commits())

    def report(self) -> DataFrame:
        """Return per-table counts of the members or rows seen and added by this load."""
        return (
            self.warehouse.load_log()
            .filter(f"load_id = '{self.load_id}'")
            .drop("load_id")
        )

    def _submitted(self) -> Table:
        return Table(
            self.warehouse.spark, self.warehouse.path(f"submitted/{self.load_id}")
        )

    def _steps(self, staged: DataFrame, fact_commits: int) -> Iterator[str]:
        """Run the remaining steps, yielding each step's name after it commits."""
        if self.strict:
            self._require_valid(staged)
        valid_count, invalid_count = self._take_in(staged)
        if self.is_complete:
            return
        with temporary_folder(self.warehouse.spark, "members") as scratch:
            groups = self._commit_dimensions(staged, scratch)
            if not self.warehouse.has_logged(self.load_id, "dimensions"):
                counts = [count for group in groups for count in group.counts.values()]
                self._log(
                    "dimensions",
                    [self._with_earlier_sittings(count) for count in counts],
                )
                yield "dimensions"
            for label, tickets in self._remaining_parts(
                staged.filter("is_valid"), fact_commits
            ):
                max_fact_key = self.warehouse.highest_fact_key()
                facts = build_facts(
                    tickets, build_key_maps(groups), max_fact_key, scratch
                )
                self.warehouse.table(FACT.table).append(facts, label)
                yield label
        self._reconcile(valid_count, invalid_count)

    def _take_in(self, staged: DataFrame) -> tuple[int, int]:
        """Record or verify the ledger entry, and return the valid and invalid ticket counts."""
        measures = ("count_if(is_valid)", "count_if(NOT is_valid)", "bit_xor(checksum)")
        deliveries = summarize_deliveries(staged, *measures)
        valid_count, invalid_count, checksum = map(
            sum, zip((0, 0, 0), *deliveries.values(), strict=True)
        )
        self.warehouse.ledger.record(self.load_id, deliveries, checksum)
        return valid_count, invalid_count

    def _require_valid(self, staged: DataFrame) -> None:
        faults = sorted(map(tuple, count_faults(staged, rules=self.rules).collect()))
        if faults:
            raise ValueError(
                f"load {self.load_id} has faults (field, fault, tickets): {faults}"
            )

    def _commit_dimensions(
        self, staged: DataFrame, scratch: str
    ) -> list[DimensionMembers]:
        def write_quarantine() -> None:
            self.warehouse.quarantine.append(
                get_rejected_tickets(staged, self.rules), self.load_id
            )

        valid_df = staged.filter("is_valid")
        dimension_jobs = [
            partial(
                extend_dimensions,
                self.warehouse,
                valid_df,
                group,
                self.load_id,
                scratch,
            )
            for group in DIMENSION_GROUPS
        ]
        *groups, _ = run_concurrently(
            self.warehouse.spark, [*dimension_jobs, write_quarantine]
        )
        return groups

    def _with_earlier_sittings(self, counts: TableCounts) -> TableCounts:
        """Include members committed by earlier attempts of this load in the ``added`` count."""
        table = self.warehouse.table(counts.table_name)
        if counts.added or not table.has(self.load_id):
            return counts
        return counts._replace(added=table.read_labelled(self.load_id).count())

    def _fact_commits(self) -> list[Commit]:
        commits = self.warehouse.table(FACT.table).commits()
        return [
            commit
            for commit in commits
            if commit.label.startswith(f"{self.load_id}.to_")
        ]

    def _remaining_parts(
        self, valid_df: DataFrame, num_parts: int
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield each unloaded ticket range with a commit label ending in its last ``row_pos``."""
        committed_bounds = [
            commit.label.partition(".to_")[2] for commit in self._fact_commits()
        ]
        if "end" in committed_bounds:
            return
        if committed_bounds:
            valid_df = valid_df.filter(f"row_pos > {committed_bounds[-1]}")
        for split_point in _compute_split_points(
            valid_df, num_parts - len(committed_bounds)
        ):
            yield f"{self.load_id}.to_{split_point}", valid_df.filter(
                f"row_pos <= {split_point}"
            )
            valid_df = valid_df.filter(f"row_pos > {split_point}")
        yield f"{self.load_id}.to_end", valid_df

    def _reconcile(self, valid_count: int, invalid_count: int) -> None:
        """Check that the fact count equals the valid ticket count, and log the load as complete."""
        fact_count = self.facts().count()
        if fact_count != valid_count:
            raise ValueError(
                f"load {self.load_id} has {fact_count} facts for {valid_count} valid tickets"
            )
        quarantine_counts = TableCounts("quarantine", invalid_count, invalid_count)
        self._log(
            "facts",
            [TableCounts(FACT.table, valid_count, fact_count), quarantine_counts],
        )

    def _log(self, step: str, counts: Sequence[TableCounts]) -> None:
        self.warehouse.log_step(self.load_id, step, counts)
        for count in counts:
            log.info("load %s: %s saw %d, added %d", self.load_id, *count)


def _compute_split_points(tickets: DataFrame, num_parts: int) -> list[int]:
    """Return the ``row_pos`` values that split the tickets into roughly equal parts."""
    if num_parts <= 1:
        return []
    quantiles = ", ".join(f"{part / num_parts}D" for part in range(1, num_parts))
    bounds = tickets.selectExpr(
        f"percentile_approx(row_pos, array({quantiles}), 1000)"
    ).first()[0]
    return sorted(set(bounds or ()))
