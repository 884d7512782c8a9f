"""Tokenize documents into bounded-size blocks and extract each block's n-grams.

Tokens are ASCII-lowercased words plus an end-of-document token. Words and n-grams are identified by
64-bit hashes. Histories are padded at the start of a document and never cross document boundaries.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starflow.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    sorted_distinct,
)
from starflow.llm.documents import select_texts
from starflow.llm.shards import (
    compress_array,
    compress_keys,
    decompress_array,
    decompress_keys,
)
from starflow.llm.tasks import batch_by_size, map_partitions, slice_by_size, store
from starflow.llm.words import Words

_BLOCK_SCHEMA = "block long, n_tokens long, doc_ids array<long>, lengths binary, words binary, tokens binary"
_START, _END = np.uint64(0), np.uint64(1)


class TokenBlocks:
    """Blocks of whole documents, about ``block_tokens`` tokens each, materialised as ``rows``."""

    def __init__(self, docs: DataFrame, block_tokens: int, scratch: str):
        blocks = map_partitions(
            select_texts(docs), partial(_blocks, block_tokens), _BLOCK_SCHEMA
        )
        self.rows = store(blocks, scratch)
        totals = self.rows.selectExpr("count(*)", "coalesce(sum(n_tokens), 0)")
        self._count, self.tokens = totals.first()
        self.full_blocks = self.tokens / block_tokens

    def in_turns(self, num_splits: int) -> list[DataFrame]:
        """Split the blocks round-robin into at most ``num_splits`` DataFrames."""
        num_splits = max(1, min(num_splits, self._count))
        split_expr = (
            f"pmod(shiftright(block, 32) + (block & {2**32 - 1}), {num_splits})"
        )
        return [
            self.rows.filter(f"{split_expr} = {split}") for split in range(num_splits)
        ]


class KeyIndex(NamedTuple):
    """A dictionary encoding: sorted distinct keys and each token's index into them."""

    keys: np.ndarray
    indices: np.ndarray


class Block:
    """One row of :class:`TokenBlocks`."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = row["doc_ids"]
        self.lengths = decompress_array(row["lengths"], np.int64)
        self._grams = {
            1: KeyIndex(
                decompress_keys(row["words"]), decompress_array(row["tokens"], np.int32)
            )
        }

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def grams(self, order: int) -> KeyIndex:
        """Return the key index of the n-grams ending at each token."""
        if order not in self._grams:
            self._grams[order] = _build_key_index(self._hashes(order))
        return self._grams[order]

    def gram_keys(self, order: int) -> np.ndarray:
        """Return ``grams(order).keys``, skipping the slower sort needed to build the indices."""
        if order in self._grams:
            return self._grams[order].keys
        return sorted_distinct(self._hashes(order))

    def histories(self, order: int) -> KeyIndex:
        """Return each n-gram's history (all but its last token). Some keys may be unreferenced."""
        lower_order = self.grams(order - 1)
        indices = np.roll(lower_order.indices, 1) + 1
        indices[self.offsets[:-1]] = 0
        return KeyIndex(np.append(_START, lower_order.keys), indices)

    def _hashes(self, order: int) -> np.ndarray:
        histories = self.histories(order)
        words = self.grams(1)
        return mix64(
            mix64(histories.keys)[histories.indices] * GOLDEN_GAMMA
            + words.keys[words.indices]
        )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block(batch[i : i + 1].to_pylist()[0])
        for batch in batches
        for i in range(len(batch))
    )


def _build_key_index(hashes: np.ndarray) -> KeyIndex:
    keys, indices = np.unique(hashes, return_inverse=True)
    return KeyIndex(keys, indices.astype(np.int32))


def _blocks(block_tokens: int, batches: Iterator[pa.RecordBatch]):
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(batch["text"], block_tokens)
    )
    chunk_groups = batch_by_size(
        map(_tokenize, chunks), block_tokens, size_of=lambda chunk: len(chunk[-1])
    )
    for block_id, group in enumerate(
        chunk_groups, TaskContext.get().partitionId() << 32
    ):
        ids, lengths, tokens = zip(*group, strict=True)
        doc_ids = pa.concat_arrays(ids)
        words = _build_key_index(np.concatenate(tokens))
        compressed = (
            compress_array(np.concatenate(lengths)),
            compress_keys(words.keys),
            compress_array(words.indices),
        )
        doc_id_list = list_array(doc_ids, np.array([0, len(doc_ids)]))
        yield [block_id], [len(words.indices)], doc_id_list, *(
            [value] for value in compressed
        )


def _tokenize(docs: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = Words(docs["text"], lower_ascii=True)
    return (
        docs["doc_id"],
        words.counts + 1,
        np.insert(words.hashes(), words.offsets[1:], _END),
    )
