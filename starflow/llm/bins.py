"""Bin packing with best-fit decreasing, followed by a local search over moves and swaps.

The search (based on Loh, Golden and Wasil, 2008) increases the sum of squared bin loads. This
concentrates the free space of many underfull bins into a few, until those become empty.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

type Lot = tuple[int, ...]

# Maps a bin's outgoing item count to the allowed incoming counts: a move, a one-for-one swap, or
# a two-for-one swap in either direction.
_ALLOWED_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the fullest bin that can hold it."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(residuals, length)
        if idx < len(residuals):
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(target_bin)
    return bins


def improve_packing(bins: Iterable[Iterable[int]], capacity: int) -> list[list[int]]:
    """Swap items between underfull bins until no swap increases the sum of squared loads.

    Returns the remaining non-empty bins.
    """
    search = _SwapSearch([list(items) for items in bins], capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _SwapSearch:
    """Local search whose swap candidates are the one- and two-item subsets of underfull bins.

    Candidates are indexed by item count and total length to avoid scanning bins for a partner.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins, self._capacity = bins, capacity
        self._fills = [sum(items) for items in bins]
        self._versions = [0] * len(bins)
        self._offers: dict[tuple[int, int], list] = defaultdict(list)
        for bin_idx in self._underfull():
            self._offer(bin_idx)

    def sweep(self) -> bool:
        """Try one swap per underfull bin, fullest first. Return whether any bin changed."""
        changed, unimprovable = False, set()
        for bin_idx in sorted(
            self._underfull(), key=self._fills.__getitem__, reverse=True
        ):
            items = tuple(sorted(self.bins[bin_idx]))
            if not items or items in unimprovable:
                continue
            if self._top_up(bin_idx):
                changed = True
            else:
                unimprovable.add(items)
        return changed

    def _underfull(self) -> list[int]:
        return [
            bin_idx
            for bin_idx, load in enumerate(self._fills)
            if 0 < load < self._capacity
        ]

    def _lots(self, bin_idx: int) -> list[Lot]:
        counts = Counter(self.bins[bin_idx])
        equal_pairs = [
            (length, length) for length, count in counts.items() if count > 1
        ]
        return [*combinations(counts, 1), *combinations(counts, 2), *equal_pairs]

    def _offer(self, bin_idx: int) -> None:
        for subset in self._lots(bin_idx):
            candidate = (self._fills[bin_idx], bin_idx, self._versions[bin_idx], subset)
            heapq.heappush(self._offers[len(subset), sum(subset)], candidate)

    def _top_up(self, bin_idx: int) -> bool:
        """Apply the swap that adds the most load to this bin, preferring the emptiest partner.

        The sum of squared loads increases if and only if the bin's new load exceeds the partner's
        previous load. Returns whether a swap was applied.
        """
        load = self._fills[bin_idx]
        swap_options = [
            (subset, sum(subset), n)
            for subset in [(), *self._lots(bin_idx)]
            for n in _ALLOWED_SWAP_SIZES[len(subset)]
        ]
        for gain in range(self._capacity - load, 0, -1):
            improving_swaps = [
                (candidate, outgoing)
                for outgoing, length, count in swap_options
                if (heap := self._offers.get((count, length + gain)))
                and (candidate := self._emptiest(heap, bin_idx))
                and candidate[0] < load + gain
            ]
            if improving_swaps:
                (_, partner_idx, _, incoming), outgoing = min(improving_swaps)
                self._change(bin_idx, outgoing, incoming)
                self._change(partner_idx, incoming, outgoing)
                return True
        return False

    def _emptiest(self, heap: list, excluded_idx: int) -> tuple | None:
        """Return the candidate from the emptiest other bin, lazily deleting stale heap entries."""
        skipped, best = [], None
        while heap and not best:
            _, bin_idx, version, _ = heap[0]
            if version != self._versions[bin_idx]:
                heapq.heappop(heap)
            elif bin_idx == excluded_idx:
                skipped.append(heapq.heappop(heap))
            else:
                best = heap[0]
        for candidate in skipped:
            heapq.heappush(heap, candidate)
        return best

    def _change(self, bin_idx: int, outgoing: Lot, incoming: Lot) -> None:
        for length in outgoing:
            self.bins[bin_idx].remove(length)
        self.bins[bin_idx].extend(incoming)
        self._fills[bin_idx] += sum(incoming) - sum(outgoing)
        self._versions[bin_idx] += 1
        if self._fills[bin_idx] < self._capacity:
            self._offer(bin_idx)
