"""Prefilter a corpus to the small subset that may contain duplicates, using a single shuffle of compact rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, count, struct

from shelfledger.llm.arrays import (
    chunk_slices,
    run_offsets,
    splitmix64,
    rolling_hashes,
    rolling_min,
)
from shelfledger.llm.execution import map_chunks

SymbolExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_PREAGGREGATE_CHUNK_BYTES = 2**24
_MERGED_WINDOWS = 512


class MinimiserRuns(NamedTuple):
    """Runs of windows that share a minimiser key, as start positions ``[start, end)``. ``owners`` are text indices."""

    owners: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_periodic: np.ndarray
    """Whether the run contains multiple consecutive occurrences of the same minimiser."""


def find_duplicate_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Return the rows from ``extract_keys`` whose ``key`` occurs more than once in the corpus.

    The rows must also have a ``doc_id``. Keys that repeat within a 16 MB chunk of text are detected locally. Two rows
    per key stay unsalted to match rows from other tasks and the rest are salted, which avoids skew even when a key
    appears in every document.
    """

    def extract_salted_keys(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        chunks = [extract_keys(batch[rows]) for rows in chunk_slices(batch["text"])]
        columns = {
            name: np.concatenate([chunk.pop(name) for chunk in chunks])
            for name in list(chunks[0])
        }
        order = np.argsort(columns["key"])
        sorted_keys = columns["key"][order]
        rows_to_salt = order[1:-1][sorted_keys[:-2] == sorted_keys[2:]]
        salts = np.zeros(len(order), np.int32)
        salts[rows_to_salt] = (
            splitmix64(columns["doc_id"][rows_to_salt].view(np.uint64)) >> 44 | 1
        )
        return columns | {"salt": salts}

    return (
        map_chunks(
            texts, extract_salted_keys, f"{schema}, salt int", _PREAGGREGATE_CHUNK_BYTES
        )
        .withColumn("copies", count("*").over(Window.partitionBy("key", "salt")))
        .filter("copies > 1 OR salt != 0")
        .drop("salt", "copies")
    )


def find_candidate_windows(
    texts: DataFrame, extract_symbols: SymbolExtractor, window: int, anchor: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``runs`` ``(key, start, end)`` of positions where a duplicate window may start.

    Each window of ``window`` symbols is keyed by its minimiser, the substring of ``anchor`` symbols with the smallest
    hash (Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share a minimiser, so only one row per run
    is shuffled. Identical windows have identical keys, so a window whose key occurs once must be unique, and the runs
    cover every occurrence of a duplicate window, including the first. Hash collisions only add false positives.
    """

    def extract_keys(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        runs = compute_minimiser_runs(*extract_symbols(batch["text"]), window, anchor)
        doc_ids = batch["doc_id"].to_numpy()[runs.owners]
        columns = {
            "key": runs.keys,
            "doc_id": doc_ids,
            "start": runs.starts,
            "end": runs.ends,
        }
        # Emit periodic runs twice so that their keys are detected as duplicates.
        return {
            name: np.repeat(column, 1 + runs.is_periodic)
            for name, column in columns.items()
        }

    runs = find_duplicate_keys(
        texts, extract_keys, "key bigint, doc_id bigint, start int, end int"
    )
    return runs.groupBy("doc_id").agg(
        collect_set(struct("key", "start", "end")).alias("runs")
    )


def compute_minimiser_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> MinimiserRuns:
    """Group each text's sliding windows into consecutive runs that share a minimiser."""
    hashes = rolling_hashes(symbols, anchor)
    packed_hash_positions = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimiser_positions = rolling_min(
        packed_hash_positions, window - anchor + 1
    ).astype(np.uint32)

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[run_offsets(minimiser_positions)] = is_boundary[offsets] = is_boundary[
        start_limits
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_indices]
    text_indices, starts, ends = (
        text_indices[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
    )
    keys = hashes[minimiser_positions[starts]].view(np.int64)
    starts, ends = (
        (bound - offsets[text_indices]).astype(np.int32) for bound in (starts, ends)
    )

    merged_offsets = run_offsets(text_indices, keys, starts // _MERGED_WINDOWS)
    first = merged_offsets[:-1]
    last = merged_offsets[1:] - 1
    return MinimiserRuns(
        text_indices[first], keys[first], starts[first], ends[last], first != last
    )
