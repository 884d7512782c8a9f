"""Sharded sums and lookups by 64-bit hash, for key sets too large to shuffle as one row per key.

Tables are range-partitioned by hash. Each Spark row holds the sorted keys of one range and their
values as compressed arrays, which takes a third of the space of one row per key.

To avoid tiny rows, a block of keys fans out to at most a few hundred ranges. With more shards, the
shuffle takes several hops: rows from a subset of blocks are grouped by coarse range and salt (the
``lane`` column), merged, and split again. No task receives every block, even for a hot key.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starflow.llm.arrays import run_offsets, sorted_distinct
from starflow.llm.tasks import Columns, map_cogroups, map_groups

# ``part`` identifies the logical table within a DataFrame; ``numbers`` has one value row per key.
REQUEST_SCHEMA = "block long, part string, shard int, keys binary"
ENTRY_SCHEMA = f"{REQUEST_SCHEMA}, numbers binary"
_RESPONSE_SCHEMA = "block long, part string, shard int, numbers binary"

_SALTED_SHARD_KEYS = ["part", "shard", "lane"]
_MOST_CUTS = 256


@dataclass(frozen=True)
class Hop:
    """One stage of a shuffle into ``shards`` shards; ranges span ``cuts ** later_hops`` shards."""

    shards: int
    cuts: int
    later_hops: int

    @classmethod
    def first(cls, num_shards: int) -> "Hop":
        num_hops = next(n for n in count(1) if _MOST_CUTS**n >= num_shards)
        return cls(num_shards, math.ceil(num_shards ** (1 / num_hops)), num_hops - 1)

    def entries(
        self, block_id: int, part: str, keys: np.ndarray, values: np.ndarray
    ) -> Columns:
        """Build ``ENTRY_SCHEMA`` columns from a block's sorted keys and their values."""
        values = values.astype(np.float64)
        ranges = self._cut(keys)
        return _rows_to_columns(
            (
                block_id,
                part,
                shard,
                compress_keys(keys[span]),
                compress_array(values[span]),
            )
            for shard, span in ranges
        )

    def requests(self, block_id: int, part: str, keys: np.ndarray) -> Columns:
        """Build ``REQUEST_SCHEMA`` columns to look up the values of a block's sorted keys."""
        return _rows_to_columns(
            (block_id, part, shard, compress_keys(keys[span]))
            for shard, span in self._cut(keys)
        )

    def summed(self, entries: DataFrame, columns: int) -> DataFrame:
        """Sum entries by key into one row per shard. Expects about as many blocks as shards."""
        next_hop = self._next() if self.later_hops else self
        sum_group = partial(_sum_salted_group, next_hop, columns, np.asarray)
        sums = map_groups(
            _salt_by_block(entries, self._width),
            _SALTED_SHARD_KEYS,
            sum_group,
            ENTRY_SCHEMA,
        )
        return next_hop.summed(sums, columns) if self.later_hops else sums

    def combined(
        self, partial_sums: DataFrame, columns: int, finalize: Callable
    ) -> DataFrame:
        """Merge a few partial results from :meth:`summed` and apply ``finalize`` to the totals."""
        sum_group = partial(
            _sum_salted_group, Hop(self.shards, self.cuts, 0), columns, finalize
        )
        return map_groups(
            _salt_by_block(partial_sums, 1), _SALTED_SHARD_KEYS, sum_group, ENTRY_SCHEMA
        )

    def answered(
        self,
        requests: DataFrame,
        num_blocks: float,
        table: DataFrame,
        columns: Mapping[str, int],
    ) -> DataFrame:
        """Look up the keys requested by ``num_blocks`` full blocks; missing keys return zeros."""
        num_salts = max(math.ceil(num_blocks * self._width / self.shards), 1)
        requests = _salt_by_block(requests, num_salts)
        if self.later_hops:
            merged_requests = map_groups(
                requests,
                _SALTED_SHARD_KEYS,
                partial(_merge_requests, self._next()),
                REQUEST_SCHEMA,
            )
            lookup_df = self._next().answered(
                merged_requests, num_blocks, table, columns
            )
            routing_exprs = (
                f"int(shard DIV {self.cuts}) AS shard",
                "block AS lane",
                "shard AS turn",
            )
            lookup_df = lookup_df.selectExpr("part", *routing_exprs, "numbers")
        else:
            explode_salts_sql = f"explode(sequence(0L, {num_salts - 1})) AS lane"
            lookup_df = table.selectExpr("*", explode_salts_sql, "0 AS turn")
        return map_cogroups(
            requests,
            lookup_df,
            _SALTED_SHARD_KEYS,
            partial(_resolve_requests, columns),
            _RESPONSE_SCHEMA,
        )

    @property
    def _width(self) -> int:
        return self.cuts**self.later_hops

    def _next(self) -> "Hop":
        return Hop(self.shards, self.cuts, self.later_hops - 1)

    def _cut(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        range_ids = ((keys >> 32) * self.shards >> 32) // self._width
        return (
            (int(range_ids[start]), slice(start, end))
            for start, end in pairwise(run_offsets(range_ids))
        )


def merge_responses_by_part(
    responses: pa.Table, columns: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Concatenate one block's lookup responses for each part, in request key order."""
    values_by_part = {}
    for response in responses.sort_by("shard").to_pylist():
        values = decompress_array(
            response["numbers"], np.float64, columns[response["part"]]
        )
        values_by_part.setdefault(response["part"], []).append(values)
    return {part: np.concatenate(values) for part, values in values_by_part.items()}


def compress_array(array: np.ndarray) -> bytes:
    """Compress an array one byte plane at a time, so that small values compress well."""
    row_bytes = array.itemsize * int(np.prod(array.shape[1:]))
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), row_bytes).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(array.nbytes)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def decompress_array(
    compressed: bytes, dtype: type, columns: int | None = None
) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    planes = planes.reshape(np.dtype(dtype).itemsize * (columns or 1), -1)
    array = np.stack(planes, axis=1).view(dtype)
    return array if columns else array[:, 0]


def compress_keys(keys: np.ndarray) -> bytes:
    return compress_array(np.diff(keys, prepend=np.uint64(0)))


def decompress_keys(compressed: bytes) -> np.ndarray:
    return np.cumsum(decompress_array(compressed, np.uint64))


def _salt_by_block(rows: DataFrame, num_salts: int) -> DataFrame:
    return rows.selectExpr("*", f"pmod(xxhash64(block), {num_salts}) AS lane")


def _rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return map(list, zip(*rows, strict=True))


def _decode_keys(rows: pa.Table) -> list[np.ndarray]:
    return [decompress_keys(compressed.as_py()) for compressed in rows["keys"]]


def _decode_values(rows: pa.Table, columns: int) -> np.ndarray:
    return np.vstack(
        [
            decompress_array(compressed.as_py(), np.float64, columns)
            for compressed in rows["numbers"]
        ]
    )


def _sum_salted_group(
    next_hop: Hop, columns: int, finalize: Callable, rows: pa.Table
) -> Columns:
    keys = np.concatenate(_decode_keys(rows))
    order = np.argsort(keys, kind="stable")
    group_starts = run_offsets(keys[order])[:-1]
    sums = finalize(
        np.add.reduceat(_decode_values(rows, columns).take(order, 0), group_starts)
    )
    salt = rows["lane"][0].as_py()
    part = rows["part"][0].as_py()
    return next_hop.entries(salt, part, keys[order[group_starts]], sums)


def _merge_requests(next_hop: Hop, requests: pa.Table) -> Columns:
    keys = sorted_distinct(np.concatenate(_decode_keys(requests)))
    return next_hop.requests(
        requests["lane"][0].as_py(), requests["part"][0].as_py(), keys
    )


def _resolve_requests(
    columns: Mapping[str, int], requests: pa.Table, lookup: pa.Table
) -> Columns:
    """Resolve requests from ``lookup``: the shard's row, if any, or the next hop's responses."""
    keys_per_request = _decode_keys(requests)
    responses = []
    if keys_per_request:
        num_columns = columns[requests["part"][0].as_py()]
        keys = np.zeros(1, np.uint64)
        values = np.zeros((1, num_columns))
        if len(lookup):
            has_keys = "keys" in lookup.column_names
            keys = (
                _decode_keys(lookup)[0]
                if has_keys
                else sorted_distinct(np.concatenate(keys_per_request))
            )
            values = _decode_values(lookup.sort_by("turn"), num_columns)
        for request_keys in keys_per_request:
            idx = np.searchsorted(keys[:-1], request_keys)
            responses.append(
                compress_array(
                    np.where(
                        (keys[idx] == request_keys)[:, None], values.take(idx, 0), 0
                    )
                )
            )
    return (
        *(requests[name].combine_chunks() for name in ("block", "part", "shard")),
        responses,
    )
