"""Shingle sets, MinHash signatures, and similarity predicates for both."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

from starflow.llm.arrays import (
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    run_indices,
    sorted_distinct,
)
from starflow.llm.words import Words, window_hashes

SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A signature has ``bands * band_rows`` min-hashes. For a pair exactly at the threshold, banding
    and signature verification each have a false negative probability of at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_rows: int = 4
    miss_chance: float = 2e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.sure_bands < 1:
            raise ValueError(
                "these bands cannot find pairs at this threshold reliably enough"
            )

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    @property
    def sure_bands(self) -> int:
        """A lower bound on the bands that similar texts share, at confidence ``1 - miss_chance``."""
        return self._sure_successes(self.bands, self.threshold**self.band_rows)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = Words(texts, lower_ascii=True)
        hashes, width = words.hashes(), self.shingle_words
        windows = window_hashes(hashes, width)
        return [
            (
                sorted_distinct(windows[start : start + count - width + 1])
                if count >= width
                else window_hashes(hashes[start : start + count], count) + count
            )
            for start, count in zip(
                words.offsets.tolist(), words.counts.tolist(), strict=False
            )
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature: a 16-bit min-hash per function ``(a * x + b) mod 2**32``."""
        offsets = lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = offsets[non_empty]
        coefficients = mix64(np.arange(2 * self.size)).astype(np.uint32).reshape(-1, 2)
        hashed = np.empty_like(shingles)
        min_hashes = np.zeros((self.size, len(sets)), np.uint32)
        for row, (multiplier, increment) in zip(min_hashes, coefficients, strict=True):
            np.multiply(shingles, multiplier | 1, out=hashed)
            hashed += increment
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return mix64(min_hashes.T).astype(SIGNATURE_TYPE)

    def compare_signatures(
        self, contents: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate accepting pairs with enough matching min-hashes to be candidates."""
        signatures = (
            to_byte_buffers(contents)[0].view(SIGNATURE_TYPE).reshape(-1, self.size)
        )
        min_matches = self._sure_successes(self.size, self.threshold)
        return (
            lambda index, candidates: (signatures[candidates] == signatures[index]).sum(
                axis=1
            )
            >= min_matches
        )

    def compare_sets(
        self, contents: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact Jaccard predicate, using bitsets with one bit per shared shingle."""
        data, offsets = to_byte_buffers(contents)
        sizes = np.diff(offsets) // 8
        _, shingles, doc_freqs = np.unique(
            data.view("<u8"), return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freqs[shingles] > 1)
        bits = np.cumsum(doc_freqs > 1, dtype=np.uint64)[shingles[shared]]
        masks = np.zeros((len(sizes), int(bits.max(initial=0)) // 64 + 1), np.uint64)
        np.add.at(
            masks, (run_indices(sizes)[shared], bits // 64), np.uint64(1) << bits % 64
        )
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()
        )

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(masks[candidates] & masks[index]).sum(
                axis=1, dtype=np.int64
            )
            return denominator * overlap >= numerator * (
                sizes[candidates] + sizes[index] - overlap
            )

        return is_similar

    def _sure_successes(self, trials: int, success_prob: float) -> int:
        return _binomial_quantile(trials, success_prob, self.miss_chance)


@cache
def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest ``k`` such that ``P(successes < k) <= tail_prob``."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(pmf))
