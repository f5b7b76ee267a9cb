"""Exact top-k set overlap search that avoids shuffling all pairs.

Sets are rows of ``(owner, element)``. They are hash-partitioned into blocks of bounded size. One task counts the
overlaps between two blocks and returns only each set's top partners. A row is replicated only to blocks that contain
a matching element, so the shuffle never exceeds the number of pairs, nor the rows times the number of blocks. The few
sets that are too large for a block fall back to a join.

The most frequent elements are also encoded as a bitmask per set. This allows pruning a set at elements where it cannot
be a top partner of any other, so an element that occurs in every set does not cause a pair explosion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import top_n_per_key
from shelfledger.operators.overlap import salted_join_on_element, filter_shared_elements
from shelfledger.session import full_parallelism, add_library_to_worker_path
from shelfledger.storage.scratch import materialize

MEMBERS_PER_BLOCK = 2**18

_MASK_BITS = 63
_MAX_PAIRS_PER_BATCH = 2**20


def top_overlaps(members: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Return the top ``count`` sets by overlap with each ``owner``, as ``partner``, ``shared`` and ``rank``.

    ``members`` must contain distinct rows of integers. Partners share at least ``min_shared`` elements, and ties are
    broken by the lowest partner ID.
    """
    bigint_members = members.selectExpr(
        "bigint(owner) AS owner", "bigint(element) AS element"
    )
    members = _with_masks(
        materialize(filter_shared_elements(bigint_members)), count, min_shared
    )
    members = materialize(
        members.withColumn("is_large", col("size") > MEMBERS_PER_BLOCK // 4)
    )
    small = members.filter("NOT is_large")
    large = members.filter("is_large")
    overlaps = (
        _top_overlaps_per_block(small, count, min_shared)
        .union(_count_overlaps_by_join(members, large))
        .union(_count_overlaps_by_join(large, small))
    )
    return top_n_per_key(
        overlaps.filter(col("shared") >= min_shared),
        ["owner"],
        [desc("shared"), "partner"],
        count,
    )


def _with_masks(members: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Add each set's ``size``, ``mask`` and ``hidden`` (pruned) mask, and flag candidate rows with ``is_offered``.

    A suffix is an element plus all more frequent elements of its set. A pair only needs to match on its rarest shared
    element, where the partner's suffix contains their whole intersection. A set is therefore pruned as a candidate
    where its suffix is shorter than ``min_shared``, or where more than ``count`` sets with lower IDs share that suffix.
    """
    frequency_order = [desc("frequency"), desc("element")]
    element_bits = (
        members.select("element", "frequency")
        .distinct()
        .orderBy(*frequency_order)
        .limit(_MASK_BITS)
        .withColumn("place", row_number().over(Window.orderBy(*frequency_order)))
        .selectExpr("element", "shiftleft(1L, place - 1) AS bit")
    )
    members = members.join(
        broadcast(materialize(element_bits)), "element", "left"
    ).fillna({"bit": 0})
    sets = materialize(
        members.groupBy("owner").agg(
            F.count("*").alias("size"), bit_or("bit").alias("mask")
        )
    )
    suffixes = (
        sets.filter(bit_count("mask") >= min_shared)
        .selectExpr(
            "*",
            f"explode(transform(sequence(0, {_MASK_BITS - 1}), place -> shiftleft(1L, place))) AS bit",
        )
        .filter("mask & bit != 0")
        .withColumn("suffix", expr("mask & (bit | (bit - 1))"))
        .filter(bit_count("suffix") >= min_shared)
    )
    required_bits = top_n_per_key(suffixes, ["suffix"], ["owner"], count + 1)
    required_bits = required_bits.groupBy("owner").agg(bit_or("bit").alias("needed"))
    sets = sets.join(required_bits, "owner", "left").selectExpr(
        "owner", "size", "mask", "mask ^ zeroifnull(needed) AS hidden"
    )
    return (
        lookup(members, sets, "owner", "inner")
        .withColumn("is_offered", expr("bit & hidden = 0"))
        .drop("bit")
    )


def _count_overlaps_by_join(owners: DataFrame, partners: DataFrame) -> DataFrame:
    candidates = partners.filter("is_offered").withColumnRenamed(
        "hidden", "partner_hidden"
    )
    return (
        salted_join_on_element(
            lookup(owners, candidates.select("element"), "element", "left_semi"),
            candidates,
            "partner_hidden",
        )
        .filter("owner != partner")
        .groupBy("owner", "partner")
        .agg(expr("count(*) + max(bit_count(mask & partner_hidden)) AS shared"))
    )


def _top_overlaps_per_block(
    members: DataFrame, count: int, min_shared: int
) -> DataFrame:
    spark = members.sparkSession
    add_library_to_worker_path(spark)
    members = members.withColumn(
        "block", pmod(xxhash64("owner"), lit(members.count() // MEMBERS_PER_BLOCK + 1))
    )
    candidates = members.filter("is_offered")

    def replicate_to_matching_blocks(
        rows: DataFrame, other_rows: DataFrame
    ) -> DataFrame:
        return lookup(
            rows,
            other_rows.selectExpr("element", "block AS other_block").distinct(),
            "element",
            "inner",
        )

    owners = replicate_to_matching_blocks(members, candidates).selectExpr(
        "block AS owner_block",
        "other_block AS partner_block",
        "false AS is_partner",
        "owner",
        "element",
        "mask",
    )
    partners = replicate_to_matching_blocks(candidates, members).selectExpr(
        "other_block AS owner_block",
        "block AS partner_block",
        "true AS is_partner",
        "owner",
        "element",
        "hidden",
    )

    def compute_top_overlaps(table: pa.Table) -> pa.Table:
        overlaps = np.concatenate(
            [np.empty((3, 0), np.int64), *_iter_top_overlaps(table, count, min_shared)],
            axis=1,
        )
        return pa.table(list(overlaps), ["owner", "partner", "shared"])

    block_key = ["owner_block", "partner_block"]
    combined = owners.union(partners).repartition(full_parallelism(spark), *block_key)
    return combined.groupBy(block_key).applyInArrow(
        compute_top_overlaps, "owner bigint, partner bigint, shared bigint"
    )


def _iter_top_overlaps(
    table: pa.Table, count: int, min_shared: int
) -> Iterator[np.ndarray]:
    """Yield owners, top partners and overlap sizes for two blocks, processing candidate pairs in bounded batches."""
    is_partner, ids, elements, masks = (
        table[name].to_numpy() for name in ("is_partner", "owner", "element", "mask")
    )
    owner_rows, partner_rows = np.flatnonzero(~is_partner), np.flatnonzero(is_partner)
    owner_rows, partner_rows = (
        owner_rows[np.argsort(ids[owner_rows])],
        partner_rows[np.argsort(elements[partner_rows])],
    )
    ids, set_indices = np.unique(ids, return_inverse=True)
    owner_masks, pruned_masks = np.zeros((2, len(ids)), np.int64)
    owner_masks[set_indices[owner_rows]], pruned_masks[set_indices[partner_rows]] = (
        masks[owner_rows],
        masks[partner_rows],
    )

    match_starts, match_ends = (
        np.searchsorted(elements[partner_rows], elements[owner_rows], side)
        for side in ("left", "right")
    )
    owner_sets = set_indices[owner_rows]
    partner_sets = set_indices[partner_rows]
    match_counts = match_ends - match_starts
    offsets = np.cumsum(match_counts) - match_counts
    batch_ids = offsets[np.searchsorted(owner_sets, owner_sets)] // _MAX_PAIRS_PER_BATCH
    for start, end in pairwise(
        np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    ):
        repeats = match_counts[start:end]
        match_indices = np.arange(repeats.sum()) + np.repeat(
            match_starts[start:end] - offsets[start:end] + offsets[start], repeats
        )
        pairs, pair_counts = np.unique(
            np.repeat(owner_sets[start:end], repeats) * len(ids)
            + partner_sets[match_indices],
            return_counts=True,
        )
        owners, partners = np.divmod(pairs, len(ids))
        overlap_sizes = pair_counts + np.bitwise_count(
            owner_masks[owners] & pruned_masks[partners]
        )
        eligible = np.flatnonzero((overlap_sizes >= min_shared) & (owners != partners))
        ranked = eligible[np.lexsort((-overlap_sizes[eligible], owners[eligible]))]
        top_indices = ranked[
            np.arange(len(ranked)) - np.searchsorted(owners[ranked], owners[ranked])
            < count
        ]
        yield np.stack(
            [
                ids[owners[top_indices]],
                ids[partners[top_indices]],
                overlap_sizes[top_indices],
            ]
        )
