"""SentencePiece encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

Text is first split into characters. A priority queue holds every adjacent pair that forms a piece,
ordered by highest score, then leftmost position. A candidate is dropped if the hash of the row key,
its position and its two pieces falls below the dropout rate; otherwise it is merged and the new
adjacent pairs are enqueued. Segmentations depend on the seed, but not on partitioning or retries.

Text is not normalised, and out-of-vocabulary characters fall back to byte pieces. This includes
the word boundary marker U+2581 itself, so every text round-trips exactly.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, struct, xxhash64

from starflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from starflow.llm.documents import text_column, with_struct_fields
from starflow.llm.tasks import apply_arrow_udf, slice_by_size
from starflow.llm.vocabulary import Pieces
from starflow.llm.words import add_prefix

_NO_SYMBOL = -1
_NO_CANDIDATE = np.iinfo(np.int64).max
_POSITION_BITS = 32

# Words up to this length use vectorised merging; each longer word uses its own heap.
_SHORT_WORD = 48
# Merging does random access into several per-character arrays, which should fit in the CPU cache.
_MERGE_BYTES = 2**17


class PieceCodec:
    """An encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str | None = None):
        pieces = Pieces.load(path)
        ids = pieces.ids
        if len(pieces.byte_ids) != 256 or any(
            " " in piece.lstrip(" ") for piece in ids
        ):
            raise ValueError(
                "the model needs byte fallback, and no piece may span two words"
            )
        self.space = ids[" "]
        self._byte_ids = np.array(pieces.byte_ids)
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, _NO_SYMBOL, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        merges = {
            self.pair(ids[piece[:split]], ids[piece[split:]]): piece
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs = pd.Index(list(merges))
        self.pair_hashes = mix64(self.pairs.to_numpy())
        self.results = np.array([ids[piece] for piece in merges.values()])
        scores = [-pieces.scores[piece] for piece in merges.values()]
        self.ranks = np.unique(scores, return_inverse=True)[1]

        bytes_by_id = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(pieces.byte_ids)
        }
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(pieces.size)]
        )

    @staticmethod
    def pair(left, right):
        """Pack two piece ids (or id arrays) into one key; negative if either is ``_NO_SYMBOL``."""
        return left << 32 | right

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        chunks = slice_by_size(texts, _MERGE_BYTES)
        return pa.concat_arrays(
            [self._encode(texts[chunk], keys[chunk], dropout) for chunk in chunks]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, or to null if it contains an invalid id."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        piece_bytes = self._spellings.take(pc.if_else(is_valid, flat_ids, None))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            list_array(piece_bytes, offsets, mask=ids.is_null()), b""
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )

    def _encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        symbols, offsets = self._characters(texts)
        lengths = np.diff(offsets)
        salts = mix64(
            np.repeat(mix64(keys), lengths) + concat_ranges(0, lengths).view(np.uint64)
        )
        _MergeQueue(self, symbols, salts, dropout).run()
        remaining = np.flatnonzero(symbols != _NO_SYMBOL)
        ids = symbols[remaining].astype(np.int32)
        return list_array(
            ids, np.searchsorted(remaining, offsets), mask=texts.is_null()
        )

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and per-text offsets.

        Each text becomes a separator, a leading space (unless it is empty) and its characters.
        """
        data, offsets = to_byte_buffers(add_prefix("  ", texts))
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        is_char_start = data & 0xC0 != 0x80
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        symbols = np.where(char_ids == _NO_SYMBOL, self._byte_ids[data], char_ids)
        symbols[offsets[:-1]] = _NO_SYMBOL
        symbols[offsets[:-1][np.diff(offsets) == 2] + 1] = _NO_SYMBOL
        positions = np.flatnonzero(is_char_start | (char_ids == _NO_SYMBOL))
        return np.append(symbols[positions], _NO_SYMBOL), np.searchsorted(
            positions, offsets
        )


class _MergeQueue:
    """A queue of merge candidates over a linked list of symbols, mutated in place by :meth:`run`.

    Candidates are indexed by their left symbol's position and prioritised by rank, then position.
    """

    def __init__(
        self, codec: PieceCodec, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ):
        self._codec = codec
        self._symbols = symbols
        self._salts = salts
        self._threshold = round(dropout * 2**32)
        positions = np.arange(len(symbols))
        self._next = positions + 1
        self._previous = positions - 1
        self._merges = np.empty(len(symbols), np.int64)
        self._priorities = np.full(len(symbols), _NO_CANDIDATE)
        self._propose(positions[:-1])

    def run(self) -> None:
        is_space = self._symbols == self._codec.space
        starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        words = np.column_stack([starts, np.append(starts, len(is_space) - 1)[1:]])
        is_short = words[:, 1] - words[:, 0] <= _SHORT_WORD
        self._run_side_by_side(words[is_short])
        for start, end in words[~is_short]:
            self._run_alone(start, end)

    def _run_side_by_side(self, words: np.ndarray) -> None:
        while len(words):
            best = np.minimum.reduceat(self._priorities, words.ravel())[::2]
            active = np.flatnonzero(best != _NO_CANDIDATE)
            words = words.take(active, 0)
            left = best[active] & (2**_POSITION_BITS - 1)
            self._merge(left)
            self._propose(np.concatenate([self._previous[left], left]))

    def _run_alone(self, start: int, end: int) -> None:
        heap = sorted(self._priorities[start:end].tolist())
        while heap and (best := heapq.heappop(heap)) != _NO_CANDIDATE:
            left = best & (2**_POSITION_BITS - 1)
            if self._priorities[left] == best:
                self._merge(left)
                for position in (int(self._previous[left]), left):
                    heapq.heappush(heap, self._propose_one(position))

    def _merge(self, left: np.ndarray | int) -> None:
        right = self._next[left]
        successor = self._next[right]
        self._symbols[left] = self._codec.results[self._merges[left]]
        self._symbols[right], self._priorities[right] = _NO_SYMBOL, _NO_CANDIDATE
        self._next[left], self._previous[successor] = successor, left

    def _propose(self, left: np.ndarray) -> None:
        codec = self._codec
        pairs = codec.pair(self._symbols[left], self._symbols[self._next[left]])
        self._merges[left] = merges = codec.pairs.get_indexer(pairs)
        is_candidate = (merges >= 0) & self._survives(
            self._salts[left] ^ codec.pair_hashes[merges]
        )
        priorities = codec.ranks[merges] << _POSITION_BITS | left
        self._priorities[left] = np.where(is_candidate, priorities, _NO_CANDIDATE)

    def _propose_one(self, left: int) -> int:
        codec, priority = self._codec, _NO_CANDIDATE
        pair = codec.pair(
            int(self._symbols[left]), int(self._symbols[self._next[left]])
        )
        if pair in codec.pairs:
            self._merges[left] = merge = codec.pairs.get_loc(pair)
            if self._survives(int(self._salts[left] ^ codec.pair_hashes[merge])):
                priority = int(codec.ranks[merge]) << _POSITION_BITS | left
        self._priorities[left] = priority
        return priority

    def _survives(self, key: np.ndarray | int):
        return (key * GOLDEN_GAMMA >> 32) & (2**32 - 1) >= self._threshold


def encode_pieces(
    docs: DataFrame,
    codec: PieceCodec | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add ``ids``, the piece ids of each full text. Zero dropout gives the standard encoding.

    Dropout is keyed on ``seed`` and ``doc_id``, which may be null: the same text is segmented
    differently under different ids, while duplicate rows are segmented identically. Null text gives
    null ids, and empty text gives an empty array. An existing ``ids`` column is replaced and other
    columns pass through. Empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a share from 0 to 1")
    codec = codec or PieceCodec()
    ids = apply_arrow_udf(
        docs.sparkSession,
        lambda texts, keys: codec.encode(texts, keys.to_numpy(), dropout),
        "array<int>",
        text_column(),
        xxhash64(lit(seed).cast("long"), col("doc_id").cast("long")),
    )
    return with_struct_fields(docs, struct(ids.alias("ids")), ["ids"])


def decode_pieces(rows: DataFrame, codec: PieceCodec | None = None) -> DataFrame:
    """Add or replace ``decoded``, the text of ``ids``; null if ``ids`` is null or any id is invalid.

    Control pieces decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    raw_bytes = apply_arrow_udf(
        rows.sparkSession, (codec or PieceCodec()).decode, "binary", col("ids")
    )
    decoded = make_valid_utf8(raw_bytes.cast("string"))
    return with_struct_fields(rows, struct(decoded.alias("decoded")), ["decoded"])
