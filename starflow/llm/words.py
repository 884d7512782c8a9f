"""Vectorized word splitting and hashing for batches of texts, without a Python object per word.

A word is a maximal sequence of characters other than the space and U+0009 to U+000D.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starflow.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def add_prefix(prefix: str, texts: pa.Array) -> pa.Array:
    """Prepend ``prefix`` to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), ""
    )


class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` maps texts to words."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        prefixed = add_prefix(" ", texts)
        self.data, byte_offsets = to_byte_buffers(
            pc.ascii_lower(prefixed) if lower_ascii else prefixed
        )
        self.text_starts = byte_offsets[:-1] + 1
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self._in_word, append=False)) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        words = binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.view(pa.string()).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_sizes = np.minimum(
            np.repeat(lengths[long_indices], tail_counts) - tail_offsets, 8
        )
        tail_blocks = (
            blocks[np.repeat(self.starts[long_indices], tail_counts) + tail_offsets]
            & _LOW_BYTE_MASKS[tail_sizes]
        )
        hashes[long_indices] += run_sums(
            mix64(tail_blocks ^ mix64(tail_offsets)), lengths_to_offsets(tail_counts)
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes
