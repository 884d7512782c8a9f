"""Track the deliveries in each load, so that every delivery is loaded exactly once.

A *delivery* is the set of tickets with the same ``delivered_on``. There is at most one per day, so
their statistics are small enough to collect to the driver and store in small files.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starflow.operators.grouping import aggregate
from starflow.sources import files
from starflow.warehouse.tickets import pair


class Delivery(NamedTuple):
    """Delivery statistics. ``day`` is an ISO date, or None for tickets read directly from files."""

    day: str | None
    flight_rows: int
    booking_rows: int
    first_pos: int
    last_pos: int


class Period(NamedTuple):
    """An inclusive range of delivery dates. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    def of(self, tickets: DataFrame) -> DataFrame:
        predicates = [
            f"delivered_on {op} DATE '{day}'"
            for op, day in zip((">=", "<="), self)
            if day
        ]
        return tickets.filter(" AND ".join(predicates)) if predicates else tickets


ALL_DAYS = Period()


def summarize_deliveries(tickets: DataFrame, *measures: str) -> dict[Delivery, tuple]:
    """Map each delivery in the paired tickets to its aggregated ``measures``, oldest first."""
    stat_exprs = (
        "count_if(has_flight)",
        "count_if(has_booking)",
        "min(row_pos)",
        "max(row_pos)",
    )
    daily_stats = aggregate(tickets, ["delivered_on"], *stat_exprs, *measures)
    rows = daily_stats.selectExpr(
        "string(delivered_on)", "* EXCEPT (delivered_on)"
    ).collect()
    size = len(Delivery._fields)
    return {
        Delivery(*row[:size]): row[size:]
        for row in sorted(rows, key=lambda row: row[0] or "")
    }


@dataclass(frozen=True)
class Batch:
    """A group of deliveries from the two landed feeds that are loaded together."""

    load_id: str
    deliveries: Sequence[Delivery]
    feeds: tuple[DataFrame, DataFrame]

    def tickets(self) -> DataFrame:
        """Return the batch's raw tickets, reading only its ``row_pos`` range from the feeds."""
        return self._on_days(pair(*map(self._in_range, self.feeds)))

    def among(self, tickets: DataFrame) -> DataFrame:
        """Filter already paired tickets to those in this batch."""
        return self._on_days(self._in_range(tickets))

    def _in_range(self, df: DataFrame) -> DataFrame:
        min_pos = min(delivery.first_pos for delivery in self.deliveries)
        max_pos = max(delivery.last_pos for delivery in self.deliveries)
        return df.filter(f"row_pos BETWEEN {min_pos} AND {max_pos}")

    def _on_days(self, tickets: DataFrame) -> DataFrame:
        date_literals = ", ".join(
            f"DATE '{delivery.day}'" for delivery in self.deliveries
        )
        return tickets.filter(f"delivered_on IN ({date_literals})")


@dataclass(frozen=True)
class LoadLedger:
    """A write-ahead log folder with one entry per load, recorded before the load's other writes."""

    spark: SparkSession
    folder: str
    is_complete: Callable[[str], bool]

    def record(
        self, load_id: str, deliveries: Collection[Delivery], checksum: int = 0
    ) -> None:
        """Record a load's deliveries. Raise if its id is already recorded with different input."""
        path = f"{self.folder}/load.{load_id}.json"
        records = [delivery._asdict() for delivery in deliveries]
        entry = {"deliveries": records, "checksum": checksum}
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, json.dumps(entry))
        elif json.loads(files.read_text(self.spark, path)) != entry:
            raise ValueError(
                f"load {load_id} was started with other tickets; use a new id"
            )

    def loads(self) -> dict[str, list[Delivery]]:
        """Map each recorded load id to its deliveries, excluding withdrawn ones."""
        withdrawn = {
            tuple(item)
            for entry in self._entries("withdrawal").values()
            for item in entry
        }
        return {
            load_id: [
                Delivery(**d)
                for d in entry["deliveries"]
                if (load_id, d["day"]) not in withdrawn
            ]
            for load_id, entry in self._entries("load").items()
        }

    def withdraw(self, days: Collection[str]) -> None:
        """Mark the deliveries for the given days as not loaded."""
        withdrawn = [
            (load_id, d.day)
            for load_id, deliveries in self.loads().items()
            for d in deliveries
            if d.day in days
        ]
        path = f"{self.folder}/withdrawal.{uuid.uuid4().hex}.json"
        files.write_text(self.spark, path, json.dumps(withdrawn))

    def due(
        self,
        feeds: tuple[DataFrame, DataFrame],
        period: Period,
        name_fn: Callable[[str], str],
    ) -> Iterator[Batch]:
        """Yield pending batches: incomplete loads first, then the period's new deliveries.

        ``name_fn`` maps a day to its load name. The caller must load each batch before requesting
        the next. Raises ``ValueError`` if a delivery has changed since it was loaded.
        """
        loads = self.loads()
        for load_id, deliveries in loads.items():
            if (
                deliveries
                and all(d.day for d in deliveries)
                and not self.is_complete(load_id)
            ):
                yield Batch(load_id, deliveries, feeds)

        loaded = {delivery for deliveries in loads.values() for delivery in deliveries}
        pending = [
            d for d in summarize_deliveries(period.of(pair(*feeds))) if d not in loaded
        ]
        changed = {delivery.day for delivery in pending} & {
            delivery.day for delivery in loaded
        }
        if changed:
            raise ValueError(
                f"the deliveries of {sorted(changed)} have changed since their load"
            )
        groups = groupby(pending, lambda delivery: name_fn(delivery.day))
        for load_number, (name, group) in enumerate(groups, len(loads) + 1):
            yield Batch(f"{name}-{load_number}", list(group), feeds)

    def _entries(self, kind: str) -> dict:
        return {
            name.split(".")[1]: json.loads(
                files.read_text(self.spark, f"{self.folder}/{name}")
            )
            for name in files.list_names(self.spark, self.folder, f"{kind}.")
        }
