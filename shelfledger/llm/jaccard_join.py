"""Near-duplicate grouping using an exact Jaccard join on word shingles, with parity sketches for blocking.

1. Group documents with identical shingle sets into equivalence classes and keep the first as the representative.
2. Join on sketch blocks to find candidates, since similar sets match on a quorum of blocks (see ``parity_sketch``).
   Each set can safely skip ``quorum - 1`` blocks and skips its most frequent ones, so boilerplate does not produce
   candidates from unrelated documents.
3. For each block, choose the set with the highest total block frequency as the pivot. Blocks with the same pivot form
   a neighbourhood, so any two similar sets share a neighbourhood and each set belongs to only a few.
4. Compare each member with its pivot. This connects a group of near duplicates of any size in linear time.
5. Compare members outside the largest connected component of their neighbourhood with all other members, tile by
   tile, so no edge is missed.

Each comparison uses the Hamming distance as a lower bound on the symmetric difference before computing it exactly.
Tasks emit only edges that merge components, never all pairs. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    to_json,
    try_element_at,
)

from shelfledger.llm.arrays import Words, rolling_hashes
from shelfledger.llm.corpus import join_on_doc_id, null_to_empty
from shelfledger.llm.execution import (
    ColumnBatch,
    run_with_shuffle_cleanup,
    map_chunks,
    map_groups,
)
from shelfledger.llm.parity_sketch import BAND_MASK, SketchLayout
from shelfledger.llm.recurrence import find_duplicate_keys
from shelfledger.operators.graphs import connected_components
from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.operators.keyed import first_per_key, union_all
from shelfledger.storage.scratch import materialize, materialize_result

_NEIGHBOURHOOD_KEY = ["pivot", "band"]
_TILE_PAIR_KEY = [*_NEIGHBOURHOOD_KEY, "low", "high"]
_SHINGLES_PER_TILE = 2**20
_CANDIDATES_PER_PROBE = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 256,
    passes: int = 1,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have no
    shingles and never match. Rows with a null ``doc_id`` never match and get a null component. Duplicate rows count
    as one document and get the same result. Other columns are ignored.

    Two tuning parameters do not affect the result. ``tile_documents`` bounds memory per task. ``passes`` splits the
    size bands across multiple passes, which reduces the largest shuffle at the cost of rescanning the texts.
    """
    if min(shingle_words, tile_documents, passes) < 1:
        raise ValueError("shingle_words, tile_documents and passes must be positive")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )
    join = _JaccardJoin(
        texts, shingle_words, SketchLayout(threshold), tile_documents, passes
    )
    return run_with_shuffle_cleanup(docs.sparkSession, join.groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, passes: int = 1
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each group from ``find_near_duplicate_groups``.

    Ties between rows with the same id and text are broken by JSON sort order. Rows with a null ``doc_id`` are all kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, threshold, passes=passes
    ).dropna()
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(expr("any(doc_id = component_id) AS is_first"), count("*").alias("copies"))
        .filter("NOT is_first OR copies > 1")
    )
    unique_docs = join_on_doc_id(docs, duplicate_ids.select("doc_id"), "left_anti")
    # Materialize the ids so Spark knows how small this side of the join is before shuffling any text.
    duplicate_docs = docs.join(
        materialize(duplicate_ids.filter("is_first").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row_structs = duplicate_docs.select("doc_id", "text", struct("*").alias("row"))
    return unique_docs.union(
        first_per_key(row_structs, ["doc_id", "text"], [to_json("row")]).select("row.*")
    )


class _JaccardJoin:
    def __init__(
        self,
        texts: DataFrame,
        width: int,
        layout: SketchLayout,
        tile_documents: int,
        passes: int,
    ) -> None:
        self._texts = texts
        self._width = width
        self._turns = [
            range(start, len(layout.largest_sizes), passes) for start in range(passes)
        ]
        self._layout = layout
        self._tile_sizes = [
            max(1, min(tile_documents, _SHINGLES_PER_TILE // size))
            for size in layout.largest_sizes
        ]

    def groups(self) -> DataFrame:
        classes = materialize(self._classes())
        members = materialize_result(
            classes.sparkSession,
            lambda: _build_neighbourhoods(self._rare_blocks(classes)),
        )
        candidates = join_on_doc_id(
            self._texts, members.select("doc_id").distinct(), "left_semi"
        )
        shingle_sets = materialize(
            map_chunks(
                candidates,
                partial(_serialize_shingle_sets, width=self._width),
                "doc_id bigint, tokens binary",
            )
        )

        pivot_edges = materialize(
            self._links(
                members.withColumn("probes", col("doc_id") == col("pivot")),
                shingle_sets,
            )
        )
        member_edges = self._links(
            materialize(
                _flag_probe_members(members.filter("doc_id != pivot"), pivot_edges)
            ),
            shingle_sets,
        )
        components = connected_components(pivot_edges.union(member_edges)).toDF(
            "first_copy", "component"
        )
        return lookup(classes, components, "first_copy").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "first_copy").alias("component_id"),
        )

    def _classes(self) -> DataFrame:
        """Assign each document a ``first_copy``: the smallest id with the same non-empty shingle set."""
        summarise = partial(
            _summarise_shingle_sets, width=self._width, layout=self._layout
        )
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, quorums map<int, int>"
        )
        summaries = materialize(map_chunks(self._texts, summarise, schema))
        classes = with_group_aggregates(
            summaries, ["digest"], F.min("doc_id").alias("first_copy")
        ).drop("digest")
        return classes.withColumn(
            "first_copy",
            expr("if(n_shingles = 0 OR doc_id IS NULL, doc_id, first_copy)"),
        )

    def _recurring_blocks(self, classes: DataFrame, bands: range) -> DataFrame:
        """Return the class representatives' blocks that occur more than once, with their sketch's ``quorum``."""
        compute_blocks = partial(
            _compute_sketch_blocks, width=self._width, layout=self._layout, bands=bands
        )
        band = col("key").bitwiseAND(BAND_MASK).cast("int")
        return materialize(
            find_duplicate_keys(
                self._texts.dropna(), compute_blocks, "key bigint, doc_id bigint"
            )
            .join(classes.filter("doc_id = first_copy"), "doc_id")
            .select(
                "doc_id",
                "key",
                band.alias("band"),
                try_element_at("quorums", band).alias("quorum"),
            )
            .distinct()
        )

    def _rare_blocks(self, classes: DataFrame) -> DataFrame:
        """Select the blocks to use as join keys. ``typical`` is the total frequency of a sketch's shared blocks."""
        blocks = union_all(
            self._recurring_blocks(classes, bands) for bands in self._turns
        )
        shared_key_counts = blocks.groupBy("key").count().filter("count > 1")
        sketch_window = Window.partitionBy("doc_id", "band")
        return materialize(
            lookup(blocks, shared_key_counts, "key", "inner")
            .withColumn(
                "rank", row_number().over(sketch_window.orderBy(desc("count"), "key"))
            )
            .withColumn("typical", F.sum("count").over(sketch_window))
            .filter("rank >= quorum")
            .select("key", "band", "doc_id", "typical")
        )

    def _links(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` that connect each probe member to all similar members of its neighbourhood."""
        tiled_members = _assign_tiles(members, lit(self._tile_sizes)[col("band")]).join(
            shingle_sets, "doc_id"
        )
        tile_pairs = _explode_tile_pairs(tiled_members).select(
            *_TILE_PAIR_KEY, "tile", "doc_id", "tokens"
        )
        return map_groups(
            tile_pairs,
            _TILE_PAIR_KEY,
            partial(_compare_tiles, layout=self._layout),
            "a bigint, b bigint",
        )


def _assign_tiles(members: DataFrame, tile_size: Column) -> DataFrame:
    """Assign each member a ``tile`` within its neighbourhood, with probe tiles first and non-probe tiles after.

    A small probe side is cheap to replicate across tasks, so in that case the non-probe side uses smaller tiles.
    """
    probe_count = col("probing")
    non_probe_count = col("others")
    tile_counts = (
        members.groupBy(_NEIGHBOURHOOD_KEY)
        .agg(
            count_if("probes").alias("probing"),
            count_if(~col("probes")).alias("others"),
        )
        .filter((probe_count > 0) & (probe_count + non_probe_count > 1))
        .withColumn("probing_tiles", ceil(probe_count / tile_size))
        .withColumn(
            "other_tiles",
            ceil(
                non_probe_count / least(tile_size, probe_count * _CANDIDATES_PER_PROBE)
            ),
        )
    )
    tile_expr = "if(probes, pmod(xxhash64(doc_id), probing_tiles), probing_tiles + pmod(xxhash64(doc_id), other_tiles))"
    return lookup(members, tile_counts, _NEIGHBOURHOOD_KEY, "inner").withColumn(
        "tile", expr(tile_expr)
    )


def _explode_tile_pairs(tiled_members: DataFrame) -> DataFrame:
    """Replicate each member once per tile it is compared with. Skip the self-pair if there is only one probe member."""
    start = expr("if(probes AND probing = 1, 1, 0)")
    end = expr("probing_tiles + if(probes, other_tiles, 0)")
    tile_pairs = tiled_members.withColumn("facing", explode(sequence(start, end - 1)))
    return tile_pairs.withColumns(
        {"low": least("tile", "facing"), "high": greatest("tile", "facing")}
    )


def _build_neighbourhoods(blocks: DataFrame) -> DataFrame:
    pivots = (
        blocks.groupBy("key")
        .agg(
            max_by("doc_id", struct("typical", "doc_id")).alias("pivot"),
            count("*").alias("sets"),
        )
        .filter("sets > 1")
    )
    return (
        lookup(blocks, pivots, "key", "inner")
        .select(*_NEIGHBOURHOOD_KEY, "doc_id")
        .distinct()
    )


def _flag_probe_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Flag members as probes unless they are in their neighbourhood's largest star (a pivot and its matches)."""
    largest_star = (
        with_group_aggregates(pivot_edges, ["a"], count("*").alias("rays"))
        .groupBy(col("b").alias("doc_id"))
        .agg(max_by("a", struct("rays", "a")).alias("star"))
    )
    members = members.join(largest_star, "doc_id", "left").withColumn(
        "star", coalesce("star", "doc_id")
    )
    main_stars = (
        members.groupBy(*_NEIGHBOURHOOD_KEY, "star")
        .count()
        .groupBy(_NEIGHBOURHOOD_KEY)
        .agg(max_by("star", struct("count", "star")).alias("main_star"))
    )
    with_main_star = lookup(members, main_stars, _NEIGHBOURHOOD_KEY, "inner")
    return with_main_star.selectExpr(
        *_NEIGHBOURHOOD_KEY, "doc_id", "star != main_star AS probes"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            shingle_sets.append(rolling_hashes(hashes[start:end], end - start))
        else:
            tokens = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                tokens[np.concatenate([[True], tokens[1:] != tokens[:-1]])]
            )
    return shingle_sets


def _summarise_shingle_sets(
    batch: pa.RecordBatch, width: int, layout: SketchLayout
) -> ColumnBatch:
    shingle_sets = _build_shingle_sets(batch["text"], width)
    sizes = [len(tokens) for tokens in shingle_sets]
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets],
        "quorums": [
            [(band, layout.quorum(size, band)) for band in layout.bands(size)]
            for size in sizes
        ],
    }


def _serialize_shingle_sets(batch: pa.RecordBatch, width: int) -> ColumnBatch:
    return {
        "doc_id": batch["doc_id"],
        "tokens": [
            tokens.tobytes() for tokens in _build_shingle_sets(batch["text"], width)
        ],
    }


def _compute_sketch_blocks(
    batch: pa.RecordBatch, width: int, layout: SketchLayout, bands: range
) -> dict[str, np.ndarray]:
    doc_ids, keys = [], []
    for doc_id, tokens in zip(
        batch["doc_id"].to_pylist(),
        _build_shingle_sets(batch["text"], width),
        strict=True,
    ):
        for band in layout.bands(len(tokens)):
            if band in bands:
                doc_ids.append(doc_id)
                keys.append(layout.block_keys(tokens, band))
    return {
        "key": np.concatenate([np.empty(0, np.int64), *keys]),
        "doc_id": np.repeat(
            np.array(doc_ids, np.int64), [len(blocks) for blocks in keys]
        ),
    }


def _compare_tiles(members: pa.Table, layout: SketchLayout) -> ColumnBatch:
    """Return a spanning forest of the matches between tiles ``low`` and ``high``, which may be the same tile."""
    band, low, high = (members[name][0].as_py() for name in ("band", "low", "high"))
    doc_ids = members["doc_id"].to_pylist()
    tiles = members["tile"].to_numpy()
    shingle_sets = [
        np.frombuffer(tokens, np.uint64) for tokens in members["tokens"].to_pylist()
    ]
    sizes = np.array([len(tokens) for tokens in shingle_sets])
    sketches = np.stack([layout.folded(tokens, band) for tokens in shingle_sets])

    edges = {"a": [], "b": []}
    components = np.arange(len(shingle_sets))
    is_pending = tiles == high
    for i in np.flatnonzero(tiles == low):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (components != components[i]))
        max_diffs = layout.allowed_difference(sizes + sizes[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[distances <= max_diffs[candidates]]:
            if (
                components[j] != components[i]
                and len(np.setxor1d(shingle_sets[i], shingle_sets[j], True))
                <= max_diffs[j]
            ):
                components[components == components[j]] = components[i]
                edges["a"].append(doc_ids[i])
                edges["b"].append(doc_ids[j])
    return edges
