"""Deduplicate byte substrings using longest-previous-factor arrays (Crochemore and Ilie, 2008).

The longest previous factor (LPF) at a position is the longest substring starting there that also starts earlier. In
suffix array order, it is the common prefix with the nearest preceding or following suffix that has a smaller text
position, so it can be computed with two nearest-smaller-value scans.

The suffix array of a corpus does not fit on one machine, so it is built in buckets, to a depth of ``min_bytes``:

1. Suffixes that match to that depth have the same minimiser, which is used as the bucket key. Buckets with a single
   occurrence cannot contain a duplicate and are skipped.
2. Adjacent suffixes in a bucket are shuffled as one text segment. Identical segments are deduplicated before sorting,
   since every suffix of a later copy has a previous factor of full depth. This collapses groups of exact duplicates.
3. Buckets that are still oversized, such as for a common phrase in many contexts, are split using progressively
   longer minimisers, up to the full suffix depth.
4. Each task sorts its buckets and emits the first occurrence of each suffix. All other candidates are duplicates.

The result is exact because it compares bytes rather than hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    length,
    struct,
    substring,
    transform,
)

from shelfledger.functions.reuse import evaluate_once
from shelfledger.llm.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from shelfledger.llm.corpus import select_valid_texts, join_on_doc_id
from shelfledger.llm.execution import (
    ColumnBatch,
    run_with_shuffle_cleanup,
    map_chunks,
    map_partitions,
    with_computed_columns,
)
from shelfledger.llm.recurrence import find_candidate_windows, compute_minimiser_runs
from shelfledger.llm.spans import SPANS_TYPE, Spans
from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import union_all
from shelfledger.session import full_parallelism
from shelfledger.storage.scratch import materialize

_SUFFIXES_PER_SORT = 2**14
_BYTES_PER_SPLIT = 2**17
_INITIAL_ANCHOR_BYTES = 32


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Substrings may
    overlap, never cross document boundaries, and are matched against the original input. ``bucket_bytes`` limits
    per-task memory and does not affect the result.

    Adds ``kept_bytes`` (the remaining UTF-8, which may be split mid-character), ``n_bytes``, ``n_removed`` and
    ``removed_spans``, replacing any existing columns with those names. Null text is treated as empty. Rows with a null
    ``doc_id`` are excluded from matching and keep their text. Duplicate rows are treated as one document and get the
    same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spans = run_with_shuffle_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(select_valid_texts(docs), min_bytes, bucket_bytes),
    )
    docs_with_spans = join_on_doc_id(docs.drop("removed_spans"), spans, "left")
    schema = f"kept_bytes binary, n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    return with_computed_columns(
        docs_with_spans, _remove_byte_spans, schema, "removed_spans"
    )


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each row of a byte matrix shares with any earlier row."""
    n_suffixes, depth = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    sorted_suffixes = suffixes[suffix_array]
    is_mismatch = np.ones((n_suffixes - 1, depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=is_mismatch[:, :depth])
    adjacent_lcp = is_mismatch.argmax(axis=1)

    prev_lcp = _lcp_with_previous_smaller(suffix_array, adjacent_lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], adjacent_lcp[::-1])[::-1]
    factors = np.empty(n_suffixes, np.int64)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the nearest preceding one at a smaller position.

    The search is vectorized across all suffixes using pointer jumping. A suffix stops early once its LCP reaches zero.
    """
    lcp = np.concatenate([[0], adjacent_lcp])
    predecessors = np.arange(len(positions)) - 1
    active = np.flatnonzero(lcp)
    while len(active := active[positions[predecessors[active]] > positions[active]]):
        skipped = predecessors[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        predecessors[active] = predecessors[skipped]
        active = active[lcp[active] > 0]
    return lcp


def _find_repeated_spans(texts: DataFrame, depth: int, bucket_bytes: int) -> DataFrame:
    anchor = min(_INITIAL_ANCHOR_BYTES, (depth + 1) // 2)
    candidates = materialize(find_candidate_windows(texts, byte_view, depth, anchor))
    segments = materialize(
        _deduplicate_segments(
            _extract_segments(join_on_doc_id(texts, candidates, "inner"), depth)
        )
    )
    buckets = union_all(_split_oversized_buckets(segments, depth, anchor, bucket_bytes))
    sorted_buckets = buckets.repartition(
        full_parallelism(texts.sparkSession), "key"
    ).sortWithinPartitions("key")
    first_occurrences = map_partitions(
        sorted_buckets,
        partial(_find_first_occurrence_runs, depth=depth),
        "doc_id bigint, start int, end int",
    )
    first_occurrences = first_occurrences.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("new")
    )

    def compute_removed_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        for batch in batches:
            duplicate_runs = Spans.of(batch["runs"]).merged(
                without=Spans.of(batch["new"])
            )
            removed = duplicate_runs.lengthened(depth - 1).merged()
            yield {
                "doc_id": batch["doc_id"],
                "removed_spans": removed.as_lists(len(batch)),
            }

    return map_partitions(
        candidates.join(first_occurrences, "doc_id", "left"),
        compute_removed_spans,
        f"doc_id bigint, removed_spans {SPANS_TYPE}",
    )


def _extract_segments(candidates: DataFrame, depth: int) -> DataFrame:
    """Return one row per run, with the ``bytes`` needed to compare its suffixes up to ``depth``."""

    def slice_segments(data: Column) -> Column:
        return transform(
            "runs",
            lambda run: struct(
                run.key.alias("key"),
                run.start.alias("start"),
                substring(data, run.start + 1, run.end - run.start + depth - 1).alias(
                    "bytes"
                ),
            ),
        )

    return candidates.select(
        "doc_id", inline(evaluate_once(col("text").cast("binary"), slice_segments))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct("doc_id", "start")).alias("first")
    return (
        segments.groupBy("key", "bytes")
        .agg(first_occurrence)
        .select("key", "bytes", "first.*")
    )


def _split_oversized_buckets(
    segments: DataFrame, depth: int, anchor: int, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield segments from buckets within the size limit, and repeatedly rekey the rest with a longer anchor."""
    while anchor < depth:
        bucket_sizes = segments.groupBy("key").agg(F.sum(length("bytes")).alias("size"))
        oversized_keys = materialize(
            bucket_sizes.filter(col("size") > bucket_bytes).select("key")
        )
        if oversized_keys.isEmpty():
            break
        yield lookup(segments, oversized_keys, "key", "left_anti")
        anchor = depth - (depth - anchor) // 4
        segments_to_split = lookup(
            segments, oversized_keys, "key", "left_semi"
        ).withColumnRenamed("bytes", "text")
        split = partial(_split_segments, depth=depth, anchor=anchor)
        segments = materialize(
            _deduplicate_segments(
                map_chunks(
                    segments_to_split, split, segments.schema.toDDL(), _BYTES_PER_SPLIT
                )
            )
        )
    yield segments


def _split_segments(batch: pa.RecordBatch, depth: int, anchor: int) -> ColumnBatch:
    data, offsets = byte_view(batch["text"])
    runs = compute_minimiser_runs(data, offsets, depth, anchor)
    lengths = runs.ends - runs.starts + depth - 1
    return {
        "key": runs.keys,
        "bytes": to_binary_array(
            data[concat_ranges(offsets[runs.owners] + runs.starts, lengths)],
            lengths_to_offsets(lengths),
        ),
        "doc_id": batch["doc_id"].take(runs.owners),
        "start": batch["start"].to_numpy()[runs.owners] + runs.starts,
    }


def _find_first_occurrence_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[ColumnBatch]:
    """Yield the runs of positions whose longest previous factor is shorter than ``depth``."""
    for buckets in _rebatch_by_bucket(batches, depth):
        segments = buckets.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = byte_view(segments["bytes"])
        counts = np.diff(offsets) - depth + 1
        is_first = (
            longest_previous_factors(
                sliding_window_view(data, depth)[concat_ranges(offsets[:-1], counts)]
            )
            < depth
        )
        doc_ids = np.repeat(segments["doc_id"].to_numpy(), counts)[is_first]
        positions = concat_ranges(segments["start"].to_numpy(), counts)[is_first]
        runs = run_offsets(doc_ids, positions - np.arange(len(positions)))
        yield {
            "doc_id": doc_ids[runs[:-1]],
            "start": positions[runs[:-1]],
            "end": positions[runs[1:] - 1] + 1,
        }


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted segments into small batches without splitting a bucket across batches."""
    pending: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        bucket_offsets = run_offsets(batch["key"].to_numpy())
        suffix_offsets = lengths_to_offsets(
            pc.binary_length(batch["bytes"]).to_numpy() - depth + 1
        )[bucket_offsets[:-1]]
        split_points = bucket_offsets[
            run_offsets(suffix_offsets // _SUFFIXES_PER_SORT)
        ].tolist()
        chunks = [batch[start:end] for start, end in pairwise(split_points)]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> ColumnBatch:
    data, offsets = byte_view(texts)
    spans = Spans.of(removed).within(np.diff(offsets))
    return {
        "kept_bytes": spans.cut_from(data, offsets),
        "n_bytes": np.diff(offsets),
        "n_removed": spans.covered(len(texts)),
        "removed_spans": spans.as_lists(len(texts)),
    }
