"""Subword segmentation lattices and the forward-backward algorithm."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from starflow.llm.arrays import to_byte_buffers, run_offsets, run_sums
from starflow.llm.words import add_prefix


class PieceTrie:
    """A trie of UTF-8 encoded pieces, plus all single bytes so that any text can be segmented.

    A leading space marks the start of a word. Pieces with a space elsewhere are excluded.
    """

    def __init__(self, pieces: Iterable[str]):
        encoded = {piece.encode() for piece in pieces if " " not in piece[1:]}
        self.pieces = sorted(encoded | {bytes([byte]) for byte in range(256)})
        # A node's id is the index of its incoming edge plus one.
        edges: dict[int, int] = {}
        terminal_edges = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_edges.append(node - 1)
        self._edges = pd.Index(list(edges))
        self._piece_of_edge = np.full(len(edges), -1, np.int32)
        self._piece_of_edge[terminal_edges] = np.arange(len(self.pieces))

    def matches(self, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the (start offsets, piece ids) of matches for each byte length, starting at 1."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        padded = np.append(data, np.uint8(ord(" ")))
        matches_by_length = []
        while len(starts) or not matches_by_length:
            edges = self._edges.get_indexer(
                nodes << 8 | padded[starts + len(matches_by_length)]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            pieces = self._piece_of_edge[edges]
            nodes = edges + 1
            matches_by_length.append((starts[pieces >= 0], pieces[pieces >= 0]))
        return matches_by_length


class Lattice:
    """A segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces.

    The lattice splits into independent segments at boundaries that no piece crosses. Traversal is
    vectorised across segments, so the step count is bounded by the length of the longest one.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, word_offsets = to_byte_buffers(add_prefix(" ", words))
        matches = trie.matches(data)
        starts, pieces = (
            np.concatenate(column) for column in zip(*matches, strict=True)
        )
        lengths = np.repeat(
            np.arange(1, len(matches) + 1), [len(offsets) for offsets, _ in matches]
        )

        positions = np.arange(len(data) + 1)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, starts + lengths)
        is_boundary = np.maximum.accumulate(max_ends) <= positions
        boundaries = np.flatnonzero(is_boundary)
        segment_ids = np.cumsum(is_boundary, dtype=np.int32) - 1
        depths = positions - boundaries[segment_ids]
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(depths, kind="stable")

        # Adjacent segments do not share a node, so a node's id is its position plus its segment id.
        self._stretches = segment_ids[starts[order]]
        self._pieces = pieces[order]
        self._tails = starts[order] + self._stretches
        self._heads = self._tails + lengths[order]
        self._steps = [
            slice(*bounds) for bounds in pairwise(run_offsets(depths[order]))
        ]
        segments = np.arange(len(boundaries) - 1)
        self._firsts = boundaries[:-1] + segments
        self._lasts = boundaries[1:] + segments
        self._nodes = len(data) + len(segments)
        self._word_offsets = np.searchsorted(boundaries, word_offsets)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods marginalised over segmentations, with shape (words, models).

        ``log_probs`` has shape (pieces, models).
        """
        return run_sums(self._forward(log_probs)[self._lasts], self._word_offsets)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model using the forward-backward algorithm."""
        forward = self._forward(log_probs)
        backward = np.full(self._nodes, -np.inf)
        backward[self._lasts] = -forward[self._lasts]
        for step in reversed(self._steps):
            outgoing = log_probs[self._pieces[step]] + backward[self._heads[step]]
            np.logaddexp.at(backward, self._tails[step], outgoing)
        posteriors = np.exp(
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        weights = np.repeat(word_counts, np.diff(self._word_offsets))[self._stretches]
        return np.bincount(self._pieces, posteriors * weights, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._nodes, *log_probs.shape[1:]), -np.inf)
        forward[self._firsts] = 0
        for step in self._steps:
            heads = self._heads[step]
            incoming = forward.take(self._tails[step], 0) + log_probs.take(
                self._pieces[step], 0
            )
            forward[heads] = np.logaddexp(forward.take(heads, 0), incoming)
        return forward
