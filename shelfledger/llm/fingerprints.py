"""Compact document fingerprints using one-permutation MinHash, built from native Spark expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin stores its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first non-empty bin
in its own random probe sequence. Only a few low-order bits of each bin are stored, and the estimate is corrected for
random collisions (Li and König, 2010). Fingerprints are computed per row, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.functions.reuse import evaluate_once
from shelfledger.llm.corpus import split_words

_DIRECT_PROBES = 16


@dataclass(frozen=True)
class MinHasher:
    """Compute fingerprints of ``bins`` values with ``bits`` bits each. Comparisons require identical settings."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "shingle_words must be positive, and bits a power of two up to 32"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, packed into an array of 64-bit integers.

        Texts with the same shingle set have the same fingerprint. A text with fewer than ``shingle_words`` words is a
        single shingle, so null, empty and blank texts match each other but no other text.
        """
        hashes = sort_array(evaluate_once(split_words(text), self._shingle_hashes))
        min_hashes = evaluate_once(hashes, self._smallest_per_bin)
        return evaluate_once(evaluate_once(min_hashes, self._densified), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = lit(
            int.from_bytes(((2**64 - 1) // (2**self.bits - 1)).to_bytes(8), signed=True)
        )

        def count_mismatches(diff: Column) -> Column:
            any_bit = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(diff, bit) for bit in range(self.bits)),
            )
            return bit_count(any_bit.bitwiseAND(low_bit_mask))

        diffs = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatch_count = aggregate(
            diffs, lit(0), lambda acc, diff: acc + count_mismatches(diff)
        )
        corrected = 1 - mismatch_count / (self.bins * (1 - 0.5**self.bits))
        return evaluate_once(
            corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        width = self.shingle_words
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts,
            lambda start: shiftrightunsigned(xxhash64(F.slice(words, start, width)), 1),
        )

    def _bin_of(self, shingle_hash: Column) -> Column:
        return shiftright(shingle_hash, 64 - self.bins.bit_length()).cast("int")

    def _bins_skipped(
        self, hashes: Column, shingle_hash: Column, index: Column
    ) -> Column:
        """Count the empty bins between a hash and its predecessor in sorted order. Return -1 if they share a bin."""
        return (
            self._bin_of(shingle_hash)
            - coalesce(self._bin_of(get(hashes, index - 1)), lit(-1))
            - 1
        )

    def _smallest_per_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda value, index: self._bins_skipped(hashes, value, index) >= 0
        )

    def _densified(self, min_hashes: Column) -> Column:
        def pad_empty_bins(value: Column, index: Column) -> Column:
            padding = array_repeat(
                lit(None).cast("bigint"), self._bins_skipped(min_hashes, value, index)
            )
            return concat(padding, array(value))

        def fill_bin(bin_values: Column, bin_index: Column) -> Column:
            probes = (
                pmod(F.hash(bin_index, lit(attempt)), lit(self.bins))
                for attempt in range(_DIRECT_PROBES)
            )
            # The remaining probes visit the bins in random order, which is equivalent to ranking the non-empty bins
            # by hash and taking the first.
            ranked = transform(
                min_hashes,
                lambda value: array(xxhash64(bin_index, self._bin_of(value)), value),
            )
            return coalesce(
                *(get(bin_values, i) for i in (bin_index, *probes)),
                array_min(ranked)[1],
            )

        return evaluate_once(
            flatten(transform(min_hashes, pad_empty_bins)),
            lambda bin_values: transform(
                sequence(lit(0), lit(self.bins - 1)), lambda i: fill_bin(bin_values, i)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def extract_low_bits(bin_index: Column) -> Column:
            # Salt the hash with the bin index so collisions are independent across bins densified from the same value.
            return xxhash64(bin_index, get(values, bin_index)).bitwiseAND(
                2**self.bits - 1
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)),
            lambda start: aggregate(
                sequence(start, start + bins_per_long - 1),
                lit(0).cast("bigint"),
                lambda acc, bin_index: shiftleft(acc, self.bits).bitwiseOR(
                    extract_low_bits(bin_index)
                ),
            ),
        )


def with_fingerprints(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(
            transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )
