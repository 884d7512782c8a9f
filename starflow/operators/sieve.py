"""Bloom filtering to avoid shuffling wide rows whose keys cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starflow.operators.grouping import aggregate
from starflow.sources.scratch import materialize

_WORD_BITS = 20


class BloomFilter:
    """A single-hash Bloom filter stored as at most 2**20 rows of 64-bit words.

    Its size is bounded, so it can be broadcast for any number of keys. It has no false negatives,
    and a false positive rate of about 1.5% per million keys.
    """

    def __init__(self, keys: DataFrame, key: str, scratch: str):
        key_hash = f"xxhash64(string({key}))"
        word_index = f"shiftrightunsigned({key_hash}, {64 - _WORD_BITS})"
        bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
        bitmap = aggregate(
            keys, [f"{word_index} AS _word"], f"bit_or({bit_mask}) AS _bits"
        )
        self._words = broadcast(materialize(bitmap, scratch))
        self._holds = expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by key membership into (definitely absent, possibly present)."""
        return tuple(
            rows.join(self._words, self._holds, how) for how in ("anti", "semi")
        )
