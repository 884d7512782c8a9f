"""Document fingerprinting with one-permutation MinHash, using only built-in Spark functions.

Each shingle is hashed once. The high bits select its bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in a per-bin probe
sequence that is the same for all documents (optimal densification; Shrivastava, 2017). Only the low
bits of each bin are stored, and the similarity estimate is corrected for random collisions (b-bit
MinHash; Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from starflow.llm.documents import let_sql, with_struct_fields, words_sql

_DIRECT_PROBES = 12
_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values, ``bits`` bits each, from lowercased word shingles."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < _PACK_BITS
            or self.bins.bit_count() > 1
        ):
            raise ValueError(
                "bins must be a power of two from 32 on, and bits one up to 16"
            )

    def add(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a hexadecimal fingerprint of each document's full text, without a shuffle.

        Identical texts, including duplicate rows, get identical fingerprints. A text shorter than
        a shingle is treated as one shingle. Null, empty and blank texts share one fingerprint.
        Other columns may be null and are preserved, except that an existing ``output_col`` is
        replaced. Empty input produces empty output.
        """
        fingerprint = let_sql(
            self._packed(),
            words=words_sql(f"lower(coalesce(string({text_col}), ''))"),
            hashes=f"sort_array({self._shingle_hashes()})",
            minima=f"filter(hashes, (value, i) -> {self._bins_since('hashes')} > 0)",
            binned=self._binned(),
            dense=self._densified(),
        )
        return with_struct_fields(
            docs, struct(expr(fingerprint).alias(output_col)), [output_col.lower()]
        )

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        chunks = [
            f"bigint(conv(substr(pair[{side}], {_PACK_DIGITS} * i + 1, {_PACK_DIGITS}), 16, 10))"
            for side in (0, 1)
        ]
        any_bit_differs = " | ".join(
            f"shiftright(unequal, {bit})" for bit in range(self.bits)
        )
        low_bit_mask = sum(1 << bit for bit in range(0, _PACK_BITS, self.bits))
        mismatch_count = let_sql(
            f"aggregate(packs, 0, (n, unequal) -> n + bit_count(({any_bit_differs}) & {low_bit_mask}L))",
            pair=f"array({left_col}, {right_col})",
            packs=f"transform({self._pack_numbers()}, i -> {' ^ '.join(chunks)})",
        )
        similarity = f"1D - {mismatch_count} / {self.bins * (1 - 2**-self.bits)}D"
        return expr(let_sql("if(estimate < 0, 0D, estimate)", estimate=similarity))

    def _shingle_hashes(self) -> str:
        words = ", ".join(
            f"get(words, i + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        return f"transform({starts}, i -> xxhash64({words}))"

    def _bin(self, hash_expr: str) -> str:
        return f"int(shiftright({hash_expr}, {65 - self.bins.bit_length()}) + {self.bins // 2})"

    def _bins_since(self, sorted_hashes: str) -> str:
        """Return SQL for the bin distance between ``value`` (at index ``i``) and the previous hash."""
        return f"{self._bin('value')} - if(i = 0, -1, {self._bin(f'get({sorted_hashes}, i - 1)')})"

    def _binned(self) -> str:
        """Return SQL for the array of minimum hashes indexed by bin, with nulls for empty bins."""
        padding = f"array_repeat(bigint(NULL), {self._bins_since('minima')} - 1)"
        return (
            f"flatten(transform(minima, (value, i) -> concat({padding}, array(value))))"
        )

    def _densified(self) -> str:
        """Return SQL for the densified signature, which has a value in every bin.

        After a fixed number of direct probes, all bins are visited in hash order, so probing always
        terminates. A copied value is rehashed with the destination bin's index; otherwise a random
        collision in its low bits would repeat in every bin that copies it.
        """
        probes = [
            f"get(binned, hash(bin, {attempt}) & {self.bins - 1})"
            for attempt in range(_DIRECT_PROBES)
        ]
        fallbacks = f"transform(minima, value -> array(xxhash64(bin, {self._bin('value')}), value))"
        fill_value = (
            f"xxhash64(bin, coalesce({', '.join(probes)}, array_min({fallbacks})[1]))"
        )
        value = f"coalesce(get(binned, bin), {fill_value})"
        return f"transform(sequence(0, {self.bins - 1}), bin -> {value})"

    def _packed(self) -> str:
        bins_per_chunk = _PACK_BITS // self.bits
        mask = 2**self.bits - 1
        chunk = " | ".join(
            f"shiftleft(dense[{bins_per_chunk} * i + {slot}] & {mask}, {_PACK_BITS - self.bits * (slot + 1)})"
            for slot in range(bins_per_chunk)
        )
        hex_chunks = f"transform({self._pack_numbers()}, i -> lpad(hex({chunk}), {_PACK_DIGITS}, '0'))"
        return f"lower(array_join({hex_chunks}, ''))"

    def _pack_numbers(self) -> str:
        return f"sequence(0, {self.bins * self.bits // _PACK_BITS - 1})"
