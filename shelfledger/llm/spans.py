"""Merge, store and remove half-open text ranges for the deduplication operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.arrays import to_binary_array, lengths_to_offsets

SPANS_TYPE = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Ranges ``[start, end)`` within a batch of texts. ``owners`` holds the text index of each range."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, span_lists: pa.Array) -> Spans:
        """Build spans from one list of ``(start, end)`` structs per text. Null lists are treated as empty."""
        flat = span_lists.flatten()
        text_indices = np.repeat(
            np.arange(len(span_lists)),
            pc.list_value_length(span_lists).fill_null(0).to_numpy(),
        )
        return cls(
            text_indices,
            *(
                flat.field(name).to_numpy().astype(np.int64)
                for name in ("start", "end")
            ),
        )

    def as_lists(self, n_texts: int) -> pa.Array:
        """Convert to one list of structs per text, the inverse of ``of``. Spans must be sorted by text index."""
        bounds = [pa.array(self.starts, pa.int32()), pa.array(self.ends, pa.int32())]
        offsets = np.searchsorted(self.owners, np.arange(n_texts + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )

    def merged(self, without: Spans | None = None) -> Spans:
        """Merge overlapping or adjacent spans, subtract the ranges in ``without``, and return the sorted result."""
        included = self._sorted_bounds()
        excluded = without._sorted_bounds() if without else included[:, :0]
        bounds = np.sort(np.concatenate([included.ravel(), excluded.ravel()]))

        def is_covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.searchsorted(starts, bounds, "right") > np.searchsorted(
                ends, bounds, "right"
            )

        endpoints = bounds[
            np.diff(is_covered(*included) & ~is_covered(*excluded), prepend=False)
        ]
        return Spans(
            endpoints[::2] >> 32,
            endpoints[::2] & 0xFFFFFFFF,
            endpoints[1::2] & 0xFFFFFFFF,
        )

    def lengthened(self, extra_length: int) -> Spans:
        return self._replace(ends=self.ends + extra_length)

    def within(self, lengths: np.ndarray) -> Spans:
        """Return only the spans that fit within texts of the given lengths."""
        in_bounds = self.ends <= lengths[self.owners]
        return Spans(*(column[in_bounds] for column in self))

    def covered(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.owners, self.ends - self.starts, n_texts).astype(
            np.int64
        )

    def cut_from(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each text's bytes with these spans removed. The spans must already be merged."""
        bounds = np.column_stack([self.starts, self.ends]) + offsets[self.owners, None]
        segment_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return to_binary_array(
            data[keep_mask],
            offsets - lengths_to_offsets(self.covered(len(offsets) - 1)),
        )

    def _sorted_bounds(self) -> np.ndarray:
        return np.sort(np.stack([self.starts, self.ends]) + (self.owners << 32))
