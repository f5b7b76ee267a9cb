"""Deduplicate passages across documents by compacting a word-level de Bruijn graph.

Each window of ``window`` words is an edge from its prefix to its suffix of ``window - 1`` words, so a document is a
walk through the graph. The graph is compacted by finding its junctions (Minkin, Pham and Medvedev, 2017), which
takes a fixed number of joins regardless of path length:

1. Use minimisers to select passages that may contain a duplicate edge. The rest of the corpus is left out of the graph.
2. Find the junctions: nodes with more than one distinct predecessor or successor, counting walk starts and ends.
3. Join the walks with the junctions to split them into nonbranching paths. A walk that includes one edge of such a
   path includes the whole path, so a duplicate passage of any length becomes a single row.
4. Read back the words at each traversal's position and hash them with SHA-256. A traversal counts as a duplicate
   only if its words match those of its source, the first traversal in the corpus.

Every aggregation uses map-side combining and every join can be split, so a passage may occur in any number of
documents.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, sort_array, struct

from shelfledger.llm.arrays import (
    Words,
    byte_view,
    lengths_to_offsets,
    offsets_to_text_indices,
    concat_ranges,
    splitmix64,
    rolling_hashes,
)
from shelfledger.llm.corpus import select_valid_texts, join_on_doc_id
from shelfledger.llm.execution import (
    ColumnBatch,
    run_with_shuffle_cleanup,
    map_chunks,
    with_computed_columns,
)
from shelfledger.llm.recurrence import find_candidate_windows
from shelfledger.llm.spans import SPANS_TYPE, Spans
from shelfledger.operators.joins import lookup
from shelfledger.session import full_parallelism
from shelfledger.storage.scratch import materialize


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a single document are kept. Each word is removed
    with its trailing whitespace; the rest of ``text`` is unchanged. Adds ``n_words`` (before removal), ``n_removed``
    and ``removed_spans`` (word offsets), replacing any existing columns with those names.

    Null text stays null and has zero words. Rows with a null ``doc_id`` are excluded from matching and keep their text.
    Duplicate rows are treated as one document and get the same result.
    """
    spans = collect_list(struct("start", "end")).alias("removed_spans")
    duplicate_spans = find_repeated_passages(docs, window).groupBy("doc_id").agg(spans)
    docs_with_spans = join_on_doc_id(
        docs.drop("removed_spans"), duplicate_spans, "left"
    )
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    return with_computed_columns(
        docs_with_spans, _remove_word_spans, schema, "removed_spans"
    )


def find_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return each traversal of a nonbranching path that also occurs in a document with a smaller id.

    Words ``[start, end)`` of ``doc_id`` match those starting at ``source_start`` in ``source_doc_id``. Consecutive
    paths overlap by ``window - 1`` words.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    return run_with_shuffle_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_paths(select_valid_texts(docs), window),
    )


def _find_duplicate_paths(texts: DataFrame, window: int) -> DataFrame:
    candidates = materialize(
        find_candidate_windows(texts, _hash_words, window, anchor=(window + 1) // 2)
    )
    candidate_texts = join_on_doc_id(texts, candidates, "inner")
    walks = map_chunks(
        candidate_texts,
        partial(_build_walks, window=window),
        "doc_id bigint, start int, text string",
    )
    walks = materialize(
        walks.repartition(full_parallelism(texts.sparkSession), "doc_id", "start")
    )

    extract_visits = partial(_extract_node_visits, width=window - 1)
    junctions = materialize(
        map_chunks(walks, extract_visits, "node bigint, way bigint")
        .groupBy("node")
        .agg((F.min("way") != F.max("way")).alias("branches"))
        .filter("branches")
        .select("node")
    )
    node_visits = map_chunks(
        walks,
        extract_visits,
        "node bigint, doc_id bigint, start int, step int, is_end boolean",
    )
    split_points = (
        lookup(node_visits.filter("NOT is_end"), junctions, "node", "left_semi")
        .groupBy("doc_id", "start")
        .agg(sort_array(collect_set("step")).alias("cuts"))
    )
    paths = materialize(
        map_chunks(
            walks.join(split_points, ["doc_id", "start"], "left"),
            partial(_split_walks_at_junctions, window=window),
            "spelling binary, doc_id bigint, start int, end int",
        )
    )

    sources = (
        paths.groupBy("spelling")
        .agg(
            F.min(struct("doc_id", "start")).alias("source"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .filter("last_doc_id > source.doc_id")
        .selectExpr(
            "spelling", "source.doc_id AS source_doc_id", "source.start AS source_start"
        )
    )
    return (
        lookup(paths, sources, "spelling", "inner")
        .filter("doc_id > source_doc_id")
        .drop("spelling")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return words.hashes(), words.offsets


def _build_walks(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    """Build one walk per run of consecutive candidate edges, with its words joined by single spaces."""
    words = Words.of(batch["text"])
    text_indices, starts, ends = (
        Spans.of(batch["runs"])
        .merged()
        .lengthened(window - 1)
        .within(np.diff(words.offsets))
    )
    walk_words = words.spellings.take(
        concat_ranges(words.offsets[text_indices] + starts, ends - starts)
    )
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(ends - starts), walk_words
    )
    text = pc.binary_join(word_lists, pa.scalar(b" ", walk_words.type))
    return {"doc_id": batch["doc_id"].take(text_indices), "start": starts, "text": text}


def _extract_node_visits(walks: pa.RecordBatch, width: int) -> ColumnBatch:
    """Return one row per node visit in each walk. ``way`` is a hash of the preceding and following words."""
    hashes, offsets = _hash_words(walks["text"])
    counts = np.diff(offsets) - width + 1
    walk_indices = offsets_to_text_indices(lengths_to_offsets(counts))
    positions = concat_ranges(offsets[:-1], counts)
    is_first = positions == offsets[walk_indices]
    is_last = positions + width == offsets[walk_indices + 1]
    prev_hashes = np.where(is_first, 0, hashes[positions - 1])
    next_hashes = np.where(is_last, 0, hashes.take(positions + width, mode="clip"))
    return {
        "node": rolling_hashes(hashes, width)[positions].view(np.int64),
        "way": (splitmix64(prev_hashes) + next_hashes).view(np.int64),
        "doc_id": walks["doc_id"].take(walk_indices),
        "start": walks["start"].take(walk_indices),
        "step": positions - offsets[walk_indices],
        "is_end": is_first | is_last,
    }


def _split_walks_at_junctions(walks: pa.RecordBatch, window: int) -> ColumnBatch:
    """Split walks at their junctions and return each path's position and the SHA-256 digest of its words."""
    paths = {"spelling": [], "doc_id": [], "start": [], "end": []}
    for walk in walks.to_pylist():
        words = walk["text"].encode().split(b" ")
        for first_node, last_node in pairwise(
            [0, *(walk["cuts"] or ()), len(words) - window + 1]
        ):
            end = last_node + window - 1
            paths["spelling"].append(
                hashlib.sha256(b" ".join(words[first_node:end])).digest()
            )
            paths["doc_id"].append(walk["doc_id"])
            paths["start"].append(walk["start"] + first_node)
            paths["end"].append(walk["start"] + end)
    return paths


def _remove_word_spans(texts: pa.Array, removed: pa.Array) -> ColumnBatch:
    words, (data, offsets) = Words.of(texts), byte_view(texts)
    spans = Spans.of(removed).within(np.diff(words.offsets)).merged()
    word_starts = np.append(words.starts, len(data))

    def to_byte_offsets(word_indices: np.ndarray) -> np.ndarray:
        positions = word_starts[words.offsets[spans.owners] + word_indices]
        return np.minimum(positions, offsets[spans.owners + 1]) - offsets[spans.owners]

    remaining = Spans(
        spans.owners, to_byte_offsets(spans.starts), to_byte_offsets(spans.ends)
    ).cut_from(data, offsets)
    return {
        "text": pc.if_else(texts.is_valid(), remaining, None),
        "n_words": np.diff(words.offsets),
        "n_removed": spans.covered(len(texts)),
        "removed_spans": spans.as_lists(len(texts)),
    }
