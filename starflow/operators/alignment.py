"""Sequence segmentation: find the best-scoring runs under several competing hypotheses."""

from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """The half-open row range ``[start, end)`` and its total score in one column."""

    start: int
    end: int
    column: int
    evidence: float


def find_best_runs(scores: np.ndarray, costs: np.ndarray) -> list[Run]:
    """Return the ordered, disjoint runs that maximize total score minus each run's column cost.

    ``scores`` has one column per hypothesis, and costs must be positive. Each dynamic programming
    pass allows one more run, until the objective stops improving.
    """
    prefix_sums = np.vstack([np.zeros(len(costs)), np.cumsum(scores, axis=0)])
    best = np.zeros(len(prefix_sums))
    while True:
        end_scores = (
            prefix_sums + np.maximum.accumulate(best[:, None] - prefix_sums) - costs
        )
        prev_best = best
        best = np.maximum.accumulate(np.maximum(best, end_scores.max(axis=1)))
        if np.array_equal(prev_best, best):
            break

    runs, end = [], len(scores)
    while end := int(np.searchsorted(best, best[end])):
        column = int(end_scores[end].argmax())
        start = int((best[:end] - prefix_sums[:end, column]).argmax())
        runs.append(
            Run(
                start,
                end,
                column,
                float(prefix_sums[end, column] - prefix_sums[start, column]),
            )
        )
        end = start
    return runs[::-1]
