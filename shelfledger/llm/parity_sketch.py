"""Parity sketches for sets of 64-bit tokens, sized for a given Jaccard threshold.

Each token flips one bit of its set's sketch. Shared tokens cancel out, so the Hamming distance between two sketches
is a lower bound on the size of the sets' symmetric difference. Similar sets have a small symmetric difference, so if
their sketches are partitioned into more blocks than that, some blocks must match exactly. The required block count
depends on the set sizes, so sizes are bucketed into bands and each pair is compared in the band of the larger set.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np

from shelfledger.llm.arrays import splitmix64

BAND_MASK = 0x3F

_BAND_GROWTH = 1.5
_MAX_SET_SIZE = 2**31
# Using more blocks than the pigeonhole principle requires lets each set skip its most frequent block keys.
_EXTRA_BLOCK_RATIO = 0.25


class SketchLayout:
    """Defines the set-size bands and the number of sketch blocks in each band."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._shared, self._union = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.largest_sizes = [1]
        while self.largest_sizes[-1] < _MAX_SET_SIZE:
            self.largest_sizes.append(math.ceil(self.largest_sizes[-1] * _BAND_GROWTH))
        max_differences = (
            self.allowed_difference(2 * size) for size in self.largest_sizes
        )
        self.block_counts = [
            math.ceil(difference * (1 + _EXTRA_BLOCK_RATIO)) + 1
            for difference in max_differences
        ]

    def allowed_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets of this combined size meet the threshold."""
        return total_size * (self._union - self._shared) // (self._union + self._shared)

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can match a similar set. An empty set has none."""
        if not size:
            return range(0)
        return range(
            bisect_left(self.largest_sizes, size),
            bisect_left(self.largest_sizes, self._partner(size)) + 1,
        )

    def quorum(self, size: int, band: int) -> int:
        """Return the minimum number of blocks a set shares with any similar set in ``band`` (always at least one)."""
        max_match_size = min(self._partner(size), self.largest_sizes[band])
        return self.block_counts[band] - self.allowed_difference(size + max_match_size)

    def block_keys(self, tokens: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each block, with the band encoded in the ``BAND_MASK`` bits.

        Narrow blocks would cause more and more collisions between unrelated sets as the corpus grows. For the join,
        each block therefore has one logical bit per possible token and is hashed by XORing the indices of its set bits.
        """
        blocks = self._xor_by_block(tokens, band, tokens)
        keys = splitmix64(blocks + np.arange(1, len(blocks) + 1, dtype=np.uint64)).view(
            np.int64
        )
        return keys & ~BAND_MASK | band

    def folded(self, tokens: np.ndarray, band: int) -> np.ndarray:
        """Return the sketch with each block XOR-folded to 64 bits, for fast Hamming distance checks."""
        return self._xor_by_block(tokens, band, np.uint64(1) << (tokens & 63))

    def _xor_by_block(
        self, tokens: np.ndarray, band: int, xor_masks: np.ndarray
    ) -> np.ndarray:
        blocks = np.zeros(self.block_counts[band], np.uint64)
        np.bitwise_xor.at(
            blocks, ((tokens >> 32) * len(blocks) >> 32).view(np.int64), xor_masks
        )
        return blocks

    def _partner(self, size: int) -> int:
        """Return the size of the largest set that can be similar to a set of ``size`` tokens."""
        return min(size * self._union // self._shared, _MAX_SET_SIZE)
