"""Word-level sparse suffix arrays: suffix sampling, neighbour comparison and match extension."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starflow.llm.arrays import (
    binary_array,
    to_byte_buffers,
    run_start_mask,
    run_indices,
    concat_ranges,
)
from starflow.llm.words import Words, window_hashes

_CODE_TYPE = np.dtype("<u4")
_CONTEXTS_AT_ONCE = 2**14


@dataclass(frozen=True)
class SparseSuffixes:
    """Samples one suffix, the minimiser, from every window of ``min_words`` words.

    A suffix's seed is its first ``seed_words`` words, and the minimiser has the lowest-hashing seed
    contained in the window. Identical windows therefore select the same offset, so no repeat of
    ``min_words`` words can be missed. The defaults sample about one suffix in 21.
    """

    min_words: int = 50
    seed_words: int = 10

    def __post_init__(self):
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("a seed has at least one word, and fewer than a repeat")

    @property
    def reach(self) -> int:
        """The maximum offset of a minimiser within its window, in words."""
        return self.min_words - self.seed_words

    def retained(self, docs: pa.RecordBatch):
        """Return the ``seed``, ``doc_id`` and word ``position`` of each sampled suffix."""
        words = Words(docs["text"])
        seeds = window_hashes(words.hashes(), self.seed_words)
        doc_idx, _, minimisers = self._windows(words, seeds)
        is_run_start = run_start_mask(minimisers)
        return _build_position_columns(
            docs, words, seeds, doc_idx[is_run_start], minimisers[is_run_start]
        )

    def contexts(self, docs: pa.RecordBatch):
        """Yield batches of the suffixes at ``positions`` with context ``ahead`` and ``behind``.

        Words are 32-bit codes, zero-padded beyond the text. ``behind`` is ordered nearest first.
        """
        words = Words(docs["text"])
        hashes = words.hashes()
        codes = np.maximum(hashes.astype(_CODE_TYPE), 1)
        doc_idx, word_idx = _flatten_positions(docs["positions"], words)
        position_columns = _build_position_columns(
            docs, words, window_hashes(hashes, self.seed_words), doc_idx, word_idx
        )

        def gather_context(offsets: np.ndarray, chunk: slice) -> pa.Array:
            context_idx = word_idx[chunk, None] + offsets
            chunk_doc_idx = doc_idx[chunk, None]
            in_bounds = (context_idx >= words.offsets[chunk_doc_idx]) & (
                context_idx < words.offsets[chunk_doc_idx + 1]
            )
            return binary_array(
                codes.take(context_idx, mode="clip") * in_bounds,
                np.arange(len(chunk_doc_idx) + 1),
            )

        context_offsets = np.arange(self.min_words), -1 - np.arange(self.reach)
        for start in range(0, len(word_idx), _CONTEXTS_AT_ONCE):
            chunk = slice(start, start + _CONTEXTS_AT_ONCE)
            yield *(column[chunk] for column in position_columns), *(
                gather_context(offsets, chunk) for offsets in context_offsets
            )

    def whole_windows(self, docs: pa.RecordBatch):
        """Return the hash, ``doc_id`` and start of each window with a minimiser in ``positions``."""
        words = Words(docs["text"])
        hashes = words.hashes()
        doc_idx, starts, minimisers = self._windows(
            words, window_hashes(hashes, self.seed_words)
        )
        is_selected = np.isin(
            minimisers, _flatten_positions(docs["positions"], words)[1], kind="table"
        )
        keys = window_hashes(hashes, self.min_words)
        return _build_position_columns(
            docs, words, keys, doc_idx[is_selected], starts[is_selected]
        )

    def matches(self, suffixes: pa.RecordBatch):
        """Return ``doc_id``, ``start`` and ``end`` of previously seen spans around the suffixes.

        The input must be sorted by ``seed`` and ``ahead``, so suffixes that share a right context
        form a contiguous run; a second sort does the same for the left context. The window then
        slides left one word at a time, requiring one word less on the right. Suffixes that share
        both runs lie in identical windows, and all but the earliest are duplicates.
        """
        doc_ids = suffixes["doc_id"].to_numpy()
        positions = suffixes["position"].to_numpy()
        right_context, left_context = (
            to_byte_buffers(suffixes[name])[0]
            .view(_CODE_TYPE)
            .reshape(len(doc_ids), -1)
            for name in ("ahead", "behind")
        )
        left_order = pc.sort_indices(
            suffixes, [("seed", "ascending"), ("behind", "ascending")]
        )
        left_order = left_order.to_numpy()
        right_lcp = _common_prefix_lengths(right_context)
        left_lcp = _common_prefix_lengths(left_context[left_order])

        corpus_order = np.lexsort((positions, doc_ids))
        left_ranks = np.argsort(left_order)[corpus_order]
        right_lengths, left_lengths = (
            np.count_nonzero(context, axis=1)[corpus_order]
            for context in (right_context, left_context)
        )
        left_extent, right_extent = np.zeros((2, len(doc_ids)), np.int32)
        for num_left in range(self.reach + 1):
            num_right = self.min_words - num_left
            candidates = np.flatnonzero(
                (left_lengths >= num_left) & (right_lengths >= num_right)
            )
            right_runs = np.cumsum(right_lcp < num_right)[corpus_order[candidates]]
            left_runs = np.cumsum(left_lcp < num_left)[left_ranks[candidates]]
            duplicates = corpus_order[
                candidates[pd.Index(right_runs << 32 | left_runs).duplicated()]
            ]
            left_extent[duplicates], right_extent[duplicates] = num_left, np.maximum(
                right_extent[duplicates], num_right
            )
        has_match = right_extent > 0
        return (
            doc_ids[has_match],
            (positions - left_extent)[has_match],
            (positions + right_extent)[has_match],
        )

    def _windows(self, words: Words, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each window's document index, start index and minimiser (leftmost on ties)."""
        rolling_min = (seeds >> 32 << 31).view(np.int64) | np.arange(len(seeds))
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_counts = np.maximum(words.counts - self.min_words + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        return run_indices(window_counts), starts, rolling_min[starts] & (2**31 - 1)


def _flatten_positions(
    positions: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-document position lists into document indices and batch-wide word indices."""
    doc_idx = run_indices(positions.value_lengths().to_numpy())
    return doc_idx, positions.flatten().to_numpy() + words.offsets[doc_idx]


def _build_position_columns(
    docs: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    doc_idx: np.ndarray,
    word_idx: np.ndarray,
):
    return (
        keys[word_idx].view(np.int64),
        docs["doc_id"].take(doc_idx),
        word_idx - words.offsets[doc_idx],
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    mismatch_mask = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatch_mask[1:, :-1] = rows[1:] != rows[:-1]
    return mismatch_mask.argmax(axis=1)
