"""Pack tokenized documents into as few training sequences as possible, avoiding needless splits.

Pieces are hash-partitioned into pools of bounded size, so each pool has the length distribution of
the corpus regardless of input order. Each pool is bin-packed with :mod:`starflow.llm.bins`.
"""

from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starflow.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)
from starflow.llm.bins import best_fit_decreasing, improve_packing
from starflow.llm.byte_tokens import shared_tokenizer
from starflow.llm.documents import deduplicate_documents, select_texts
from starflow.llm.tasks import map_groups, map_texts
from starflow.llm.vocabulary import BYTE_TOKENIZER, get_tokenizer_path
from starflow.operators.grouping import aggregate

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Per-piece overhead on top of its token ids, in equivalent bytes of text. Used to size pools.
_PIECE_OVERHEAD = 200

_POOLS_PER_TASK = 4


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
    pool_bytes: int = 2**24,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized in full and terminated with ``eos_id``. Only documents longer than
    ``capacity`` are split; the first piece may be shorter and the rest are full. ``piece`` is
    zero-based, ``start`` is the piece's token offset in the document, and ``ids`` holds its
    ``length`` token ids as little-endian uint32. ``tokenizer_path`` points to a byte-level BPE
    definition. A task holds at most one pool in memory, covering about ``pool_bytes`` of text.

    Null text is treated as empty and yields only the EOS token. Rows are deduplicated by
    ``doc_id``, keeping the maximum text; rows with a null id are deduplicated by text. Pieces of
    equal length are placed in id order, regardless of partitioning. Other columns are ignored,
    and empty input produces empty output.
    """
    tokenizer_definition = Path(
        tokenizer_path or get_tokenizer_path(BYTE_TOKENIZER)
    ).read_text(encoding="utf-8")
    deduped_docs = deduplicate_documents(select_texts(docs))
    total_bytes_df = deduped_docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_PIECE_OVERHEAD})"
    )
    num_pools = (total_bytes_df.first()[0] or 0) // pool_bytes + 1
    pieces = map_texts(
        deduped_docs,
        partial(_cut, tokenizer_definition, capacity, eos_id),
        _PIECE_SCHEMA,
    )
    pooled_pieces = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "piece", "ids"), lit(num_pools))
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    return map_groups(
        _repartition_pools(pooled_pieces, num_pools),
        ["pool"],
        partial(_pack_pool, capacity),
        schema,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts_sql = "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    return aggregate(pieces, ["sequence_id"], parts_sql).selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
    )


def _repartition_pools(pooled_pieces: DataFrame, num_pools: int) -> DataFrame:
    """Repartition by pool, bounding partition size because a task sorts all its pools first."""
    shuffle_partitions = int(
        pooled_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return pooled_pieces.repartition(
        max(num_pools // _POOLS_PER_TASK, min(num_pools, shuffle_partitions)), "pool"
    )


def _cut(tokenizer_definition: str, capacity: int, eos_id: int, docs: pa.RecordBatch):
    token_ids, offsets = shared_tokenizer(tokenizer_definition).encode(docs["text"])
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = run_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    piece_tokens = binary_array(
        np.insert(token_ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
    )
    return (
        docs["doc_id"].take(doc_idx),
        piece_idx,
        ends - lengths,
        lengths,
        piece_tokens,
    )


def _pack_pool(capacity: int, pool: pa.Table):
    """Bin-pack the piece lengths, then assign pieces in sorted order to slots of equal length."""
    bins = improve_packing(
        best_fit_decreasing(pool["length"].to_numpy().tolist(), capacity), capacity
    )
    slot_counts = np.array([len(items) for items in bins])
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_bins = run_indices(slot_counts)
    starts = lengths_to_offsets(slot_lengths)
    slot_offsets = starts[:-1] - starts[lengths_to_offsets(slot_counts)][slot_bins]

    sort_keys = [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
    slots = np.empty(len(pool), np.int64)
    slots[pc.sort_indices(pool, sort_keys).to_numpy()] = np.argsort(
        slot_lengths, kind="stable"
    )
    piece_columns = (
        column.combine_chunks() for column in pool.drop_columns("pool").columns
    )
    return (
        *piece_columns,
        pool["pool"][0].as_py() << 32 | slot_bins[slots],
        slot_offsets[slots],
    )
