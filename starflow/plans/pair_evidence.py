"""Score flight-booking pairs to align a chunk of one delivery's flights with their bookings."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starflow.operators.alignment import Run, find_best_runs

CHUNK_SLOTS = 1024

RUNS_SCHEMA = (
    "delivered_on date, first_slot long, last_slot long, shift long, evidence double"
)
SHIFTS_SCHEMA = "delivered_on date, chunk long, shift long"
RUN_TRIMS_SCHEMA = "delivered_on date, last_slot long, ceded long"

# Minimum log-likelihood ratio to accept a run; a ratio of x occurs by chance about once in e**x
# trials. The threshold is lower for a zero shift and for the shift implied by the row counts.
MIN_EVIDENCE_EXPECTED_SHIFT = 11
MIN_EVIDENCE_UNEXPECTED_SHIFT = 14

# A gap is unexplained if the log-likelihood ratio that its rows are unrelated exceeds this.
_UNEXPLAINED_GAP_THRESHOLD = 20

# Radii of a chunk's local shift search. Shifts beyond them must be supplied as candidates.
_SEARCH_RADII = (4, 32, 256, CHUNK_SLOTS)

# Fraction of true pairs with an outlier fare, which limits the influence of any single pair.
_FARE_OUTLIER_RATE = 0.05
_BOOKED_AFTER_DEPARTURE_PENALTY = 3


@dataclass(frozen=True)
class PairScorer:
    """Log-likelihood ratio scorer for flight-booking pairs.

    ``mean`` and ``variance`` are computed over all log fares, so they model an unrelated booking.
    """

    mean: float
    variance: float

    def runs(self, flights: pa.Table, bookings: pa.Table) -> pa.Table:
        """Return runs of flights sharing a shift, as ``RUNS_SCHEMA`` rows.

        Tries the chunk's ``candidates`` and the shifts near 0 and near the delivery's surplus.
        The search radius grows, up to the chunk length, while any gap is unexplained. Gaps that
        stay unexplained are returned with a null shift.
        """
        runs = self._runs(flights, bookings) if len(flights) and len(bookings) else []
        field_types = {
            "first_slot": pa.int64(),
            "last_slot": pa.int64(),
            "shift": pa.int64(),
        }
        schema = pa.schema(
            {"delivered_on": pa.date32(), **field_types, "evidence": pa.float64()}
        )
        rows = ((flights["delivered_on"][0], *run) for run in runs)
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )

    def candidates(self, flights: pa.Table, bookings: pa.Table) -> pa.Table:
        """Try every possible shift and return those of the best runs as ``SHIFTS_SCHEMA`` rows."""
        schema = pa.schema(
            {"delivered_on": pa.date32(), "chunk": pa.int64(), "shift": pa.int64()}
        )
        if not (
            len(flights["expected"].drop_null())
            and len(bookings["log_fare"].drop_null())
        ):
            return schema.empty_table()
        flights, bookings = flights.sort_by("slot"), bookings.sort_by("partner")
        slots = flights["slot"].to_numpy()
        partner_slots = bookings["partner"].to_numpy()
        shifts = np.arange(
            slots[0] - partner_slots[-1], slots[-1] - partner_slots[0] + 1
        )
        scores = self._scores(flights, bookings, slots[:, None] - shifts)
        runs = find_best_runs(
            scores, _compute_shift_penalties(shifts, flights["surplus"][0].as_py())
        )
        chunk_key = {name: flights[name][0] for name in ("delivered_on", "chunk")}
        return pa.Table.from_pylist(
            [chunk_key | {"shift": shifts[run.column]} for run in runs], schema
        )

    def ceded(self, flights: pa.Table, bookings: pa.Table) -> pa.Table:
        """Count the bookings to trim from the earlier of two overlapping runs.

        Uses the highest-scoring split point. The result follows ``RUN_TRIMS_SCHEMA``.
        """
        run_key = flights.select(["delivered_on", "last_slot"])[:1]
        if not (len(flights) and len(bookings)):
            return run_key.append_column(
                "ceded", pa.array([0] * len(run_key), pa.int64())
            )
        partner_slots = flights["partner"].to_numpy()
        scores = self._scores(
            flights, bookings.sort_by("partner"), partner_slots[:, None]
        )[:, 0]
        signs = np.where(flights["is_earlier"].to_numpy(), 1, -1)
        score_diffs = np.bincount(partner_slots - partner_slots.min(), signs * scores)
        trim_count = pa.array(
            [len(score_diffs) - np.append(0, np.cumsum(score_diffs)).argmax()],
            pa.int64(),
        )
        return run_key.append_column("ceded", trim_count)

    def _runs(self, flights: pa.Table, bookings: pa.Table) -> list[tuple]:
        flights = flights.sort_by("slot")
        bookings = bookings.sort_by("partner")
        slots = flights["slot"].to_numpy()
        surplus = flights["surplus"][0].as_py()
        candidates = np.array(flights["candidates"][0].as_py(), np.int64)
        for radius in _SEARCH_RADII:
            nearby_shifts = np.add.outer([0, surplus], np.arange(-radius, radius + 1))
            shifts = np.union1d(nearby_shifts, candidates)
            scores = self._scores(flights, bookings, slots[:, None] - shifts)
            runs = _resolve_run_overlaps(
                scores,
                shifts,
                find_best_runs(scores, _compute_shift_penalties(shifts, surplus)),
            )
            gaps = _find_unexplained_gaps(scores, shifts, runs)
            if not gaps:
                break
        aligned_runs = [(run, shifts[run.column]) for run in runs]
        return [
            (slots[run.start], slots[run.end - 1], shift, run.evidence)
            for run, shift in [*aligned_runs, *((run, None) for run in gaps)]
        ]

    def _scores(
        self, flights: pa.Table, bookings: pa.Table, partner_slots: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio that each flight matches each partner slot's booking."""
        booking_slots = bookings["partner"].to_numpy()
        indices = np.searchsorted(booking_slots[:-1], partner_slots)
        log_fare, booked_at = (
            bookings[name].to_numpy()[indices] for name in ("log_fare", "booked")
        )
        expected, variance, departs_at = (
            flights[name].to_numpy()[:, None]
            for name in ("expected", "variance", "departs")
        )
        unrelated_log_density = _log_density(log_fare, self.mean, self.variance)
        log_ratio = _log_density(log_fare, expected, variance) - unrelated_log_density
        fare_scores = np.log(
            _FARE_OUTLIER_RATE
            + (1 - _FARE_OUTLIER_RATE) * np.exp(np.minimum(log_ratio, 10))
        )
        scores = np.nan_to_num(fare_scores) - _BOOKED_AFTER_DEPARTURE_PENALTY * (
            booked_at > departs_at
        )
        return np.where(booking_slots[indices] == partner_slots, scores, 0)


def _log_density(values, mean, variance) -> np.ndarray:
    return -((values - mean) ** 2 / variance + np.log(variance)) / 2


def _compute_shift_penalties(shifts: np.ndarray, surplus: int) -> np.ndarray:
    """Return the minimum evidence required for each shift.

    Distant shifts need more, because there are more of them that could match by chance.
    """
    distance = np.minimum(abs(shifts), abs(shifts - surplus))
    return np.where(
        distance == 0,
        MIN_EVIDENCE_EXPECTED_SHIFT,
        MIN_EVIDENCE_UNEXPECTED_SHIFT + np.log1p(distance),
    )


def _resolve_run_overlaps(
    scores: np.ndarray, shifts: np.ndarray, runs: list[Run]
) -> list[Run]:
    """Trim runs that share bookings at the split point that maximizes total evidence."""
    resolved = runs[:1]
    for next_run in runs[1:]:
        prev_run = resolved[-1]
        shift_delta = shifts[next_run.column] - shifts[prev_run.column]
        overlap = np.arange(next_run.start - shift_delta, prev_run.end)
        if (
            len(overlap)
            and prev_run.start < overlap[0]
            and prev_run.end + shift_delta < next_run.end
        ):
            score_diffs = (
                scores[overlap, prev_run.column]
                - scores[overlap + shift_delta, next_run.column]
            )
            split = overlap[0] + np.append(0, np.cumsum(score_diffs)).argmax()
            resolved[-1], next_run = prev_run._replace(end=split), next_run._replace(
                start=split + shift_delta
            )
        resolved.append(next_run)
    return resolved


def _find_unexplained_gaps(
    scores: np.ndarray, shifts: np.ndarray, runs: list[Run]
) -> list[Run]:
    """Find gaps that fit neither adjacent run's shift and are not due to missing bookings."""
    zero_shift_column = int(np.searchsorted(shifts, 0))
    end_sentinel = Run(
        len(scores), len(scores), runs[-1].column if runs else zero_shift_column, 0
    )
    gaps = []
    for prev_run, next_run in pairwise(
        [Run(0, 0, zero_shift_column, 0), *runs, end_sentinel]
    ):
        end = max(
            prev_run.end,
            next_run.start - max(shifts[next_run.column] - shifts[prev_run.column], 0),
        )
        score_sums = scores[prev_run.end : end].sum(axis=0)
        evidence = max(score_sums[prev_run.column], score_sums[next_run.column])
        if (
            evidence < -_UNEXPLAINED_GAP_THRESHOLD
            and score_sums.max() < MIN_EVIDENCE_EXPECTED_SHIFT / 2
        ):
            gaps.append(Run(prev_run.end, end, prev_run.column, evidence))
    return gaps
