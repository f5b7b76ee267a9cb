"""Exact set overlap and similarity joins that avoid generating all pairs for frequent elements.

Sets are rows of ``(owner, element)``. The joins order elements by ascending frequency and generate candidate pairs
only from rare elements (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). Frequent elements, which would produce
close to a cross join, are looked up only for existing candidates. Matches are never capped or sampled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shelfledger.functions.reuse import evaluate_once
from shelfledger.operators.joins import (
    SALT_COLUMN,
    salt_bucket_count,
    replicate_across_salts,
    in_one_block,
    lookup,
    with_group_aggregates,
)
from shelfledger.operators.keyed import top_n_per_key
from shelfledger.session import full_parallelism
from shelfledger.storage.scratch import materialize

# Target number of owners per salt bucket when joining on an element.
OWNERS_PER_BLOCK = 512

# Sets with up to this many shared elements are joined on element combinations: at most 120 triples per set.
MAX_SMALL_SET_SIZE = 10

_FLOAT_TOLERANCE = 1e-9


def pairs_sharing_kinds(members: DataFrame, min_kinds: int) -> DataFrame:
    """Return the unique ``(owner, partner)`` pairs whose shared elements span at least ``min_kinds`` distinct kinds.

    ``members`` has distinct rows of ``owner``, ``element`` and the element's ``kind``. Small sets are joined on
    combinations of ``min_kinds`` elements, so every match is a qualifying pair. Large sets would produce too many
    combinations and are joined on individual rare elements instead.
    """
    with_size = with_group_aggregates(
        materialize(filter_shared_elements(members)),
        ["owner"],
        count("*").alias("size"),
    )
    members = materialize(
        with_size.withColumn("is_large", col("size") > MAX_SMALL_SET_SIZE)
    )
    small_set_pairs = _find_small_set_pairs(members.filter("NOT is_large"), min_kinds)
    return small_set_pairs.union(_find_large_set_pairs(members, min_kinds))


def _find_small_set_pairs(members: DataFrame, min_kinds: int) -> DataFrame:
    index_sets = [
        list(indices) for indices in combinations(range(MAX_SMALL_SET_SIZE), min_kinds)
    ]
    in_bounds_sql = f"filter(from_json('{index_sets}', 'array<array<int>>'), pick -> pick[{min_kinds - 1}] < size(own))"
    signatures = (
        members.groupBy("owner")
        .agg(sort_array(collect_list(struct("element", "kind"))).alias("own"))
        .selectExpr(
            "owner",
            f"explode(transform({in_bounds_sql}, pick -> transform(pick, index -> own[index]))) AS picked",
        )
        .filter(f"size(array_distinct(picked.kind)) = {min_kinds}")
        .selectExpr("owner", "picked.element")
    )
    shared = materialize(filter_shared_elements(materialize(signatures)))
    return (
        salted_join_on_element(shared, shared)
        .filter("owner < partner")
        .select("owner", "partner")
        .distinct()
    )


def _find_large_set_pairs(members: DataFrame, min_kinds: int) -> DataFrame:
    """Find qualifying pairs that include a large set, using prefix filtering.

    A set's ``cutoff`` is the most frequent element that starts a suffix with ``min_kinds`` kinds. A qualifying pair's
    rarest shared element is therefore in both prefixes. Shared elements beyond the lower cutoff are then looked up.
    """
    sort_key = struct("frequency", "element")
    kinds = members.groupBy("owner", "kind").agg(F.max(sort_key).alias("cutoff"))
    cutoffs = top_n_per_key(kinds, ["owner"], [desc("cutoff")], min_kinds).filter(
        col("rank") == min_kinds
    )
    members = materialize(
        lookup(members, cutoffs.select("owner", "cutoff"), "owner", "inner")
    )

    prefixes = members.filter(sort_key <= col("cutoff"))
    large_prefixes = prefixes.filter("is_large").withColumnRenamed(
        "cutoff", "partner_cutoff"
    )
    ordered_pair_sql = "if((cutoff, owner) < (partner_cutoff, partner), array(owner, partner), array(partner, owner)) AS pair"
    prefix_matches = (
        salted_join_on_element(prefixes, large_prefixes, "partner_cutoff")
        .filter("NOT is_large OR owner < partner")
        .selectExpr(ordered_pair_sql, "kind")
    )
    prefix_matches = materialize(
        prefix_matches.selectExpr("pair[0] AS owner", "pair[1] AS partner", "kind")
    )
    suffixes = members.filter(sort_key > col("cutoff")).select(
        "owner", "element", "kind"
    )
    partner_elements = members.selectExpr("owner AS partner", "element")
    suffix_matches = (
        lookup(
            prefix_matches.select("owner", "partner").distinct(),
            suffixes,
            "owner",
            "inner",
        )
        .transform(lookup, partner_elements, ["partner", "element"], "left_semi")
        .drop("element")
    )
    shared = (
        prefix_matches.unionByName(suffix_matches)
        .groupBy("owner", "partner")
        .agg(count_distinct("kind").alias("kinds"))
    )
    return shared.filter(col("kinds") >= min_kinds).drop("kinds")


def similar_sets(
    members: DataFrame,
    threshold: float,
    labels: DataFrame | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return the pairs ``owner < partner`` whose weighted Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has distinct rows of ``owner``, ``element`` and the element's positive ``weight``. Sets are assumed to
    be small, such as the tokens of a name. Candidates are matched on their two rarest shared elements, or their only
    one. The overlap is bounded by the first element's weight plus the suffix weight from the second onwards, which
    prunes most combinations. Similarity is computed within the join task, so only similar pairs are shuffled.

    ``labels`` provides blocking keys: one row per ``owner`` with the arrays ``sought`` and ``offered``. Two sets are
    then compared only if one's ``sought`` intersects the other's ``offered``. ``keep`` is an additional symmetric
    predicate evaluated in the same task. It can reference ``similarity`` and the other ``labels`` columns, prefixed
    with ``partner_`` for the partner. Any pair it accepts must also be accepted at a higher similarity, because it is
    first applied to an upper bound.
    """
    with_frequency = with_group_aggregates(
        members, ["element"], count("*").alias("frequency")
    )
    owner_window = Window.partitionBy("owner")
    weights = {
        "total": F.sum("weight").over(owner_window),
        "rest": F.sum("weight").over(
            owner_window.orderBy(desc("frequency"), desc("element"))
        ),
    }
    members = materialize(with_frequency.withColumns(weights).filter("frequency > 1"))
    min_similarity = threshold - _FLOAT_TOLERANCE
    signatures = materialize(
        members.join(
            members.selectExpr("owner", "element AS second", "rest AS second_rest"),
            "owner",
        )
        .filter("second_rest <= rest")
        .withColumn("at_most", expr("weight + if(element = second, 0, second_rest)"))
        .filter(col("at_most") >= min_similarity * col("total"))
        .select(
            "owner", array("element", "second").alias("element"), "total", "at_most"
        )
    )
    shared = filter_shared_elements(signatures).withColumns(
        {"seeks": lit(True), "offers": lit(True)}
    )
    sets = members.groupBy("owner").agg(
        sort_array(collect_list(struct("element", "weight"))).alias("own")
    )
    if labels is not None:
        shared = _apply_blocking_keys(shared, labels)
        sets = sets.join(labels.drop("sought", "offered"), "owner")
    shared = materialize(shared.join(sets, "owner"))
    attributes = sets.drop("owner", "own").columns
    partner_columns = {
        f"partner_{name}": col(name)
        for name in ("total", "at_most", "seeks", *attributes)
    }
    partner_columns["partner_elements"] = col("own.element")
    intersection = F.filter(
        "own", lambda member: array_contains("partner_elements", member["element"])
    )
    overlap = aggregate(
        intersection, lit(0.0), lambda acc, member: acc + member["weight"]
    )
    total_weight = col("total") + col("partner_total")
    max_overlap = least("at_most", "partner_at_most")
    return (
        salted_join_on_element(
            shared.filter("seeks"),
            shared.filter("offers").withColumns(partner_columns),
            *partner_columns,
        )
        .filter("owner < partner OR NOT (offers AND partner_seeks)")
        .filter((1 + min_similarity) * max_overlap >= min_similarity * total_weight)
        .withColumn(
            "similarity", max_overlap / (total_weight - max_overlap) + _FLOAT_TOLERANCE
        )
        .filter(lit(True) if keep is None else keep)
        .withColumn(
            "similarity", evaluate_once(overlap, lambda x: x / (total_weight - x))
        )
        .filter(col("similarity") >= min_similarity)
        .filter(lit(True) if keep is None else keep)
        .groupBy(
            least("owner", "partner").alias("owner"),
            greatest("owner", "partner").alias("partner"),
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def _apply_blocking_keys(signatures: DataFrame, labels: DataFrame) -> DataFrame:
    """Emit each signature once per matchable blocking key. Hash collisions cannot cause missed matches."""
    blocking_keys = labels.withColumn(
        "label", explode(array_union("sought", "offered"))
    ).selectExpr(
        "owner",
        "label",
        "array_contains(sought, label) AS seeks",
        "array_contains(offered, label) AS offers",
    )
    labelled = signatures.select("owner", "element", "total", "at_most").join(
        _filter_matchable_keys(blocking_keys, "label"), "owner"
    )
    return _filter_matchable_keys(
        labelled.withColumn("element", xxhash64("element", "label")).drop("label"),
        "element",
    )


def _filter_matchable_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key one set ``seeks`` and another ``offers``, with the ``seeks`` count as ``frequency``."""
    df = materialize(df.drop("frequency"))
    is_matchable = expr("count(*) > 1 AND bool_or(seeks) AND bool_or(offers) AS is_met")
    key_stats = df.groupBy(key).agg(count_if("seeks").alias("frequency"), is_matchable)
    return lookup(df, key_stats.filter("is_met").drop("is_met"), key, "inner")


def compute_jaccard_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute ``similarity`` for overlapping pairs. Each member needs a ``weight`` and its set's ``total`` weight."""
    partner_members = members.selectExpr(
        "owner AS partner", "element", "total AS partner_total"
    )
    return (
        lookup(pairs.select("owner", "partner"), members, "owner", "inner")
        .transform(lookup, partner_members, ["partner", "element"], "inner")
        .groupBy("owner", "partner")
        .agg(
            expr(
                "sum(weight) / (max(total) + max(partner_total) - sum(weight)) AS similarity"
            )
        )
    )


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Map each ``owner`` to the minimum (``representative``) and count (``copies``) of owners with an identical set.

    Sets are compared by size and a 128-bit XOR fingerprint, which is aggregated without collecting their elements.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "element")) for seed in (1, 2)]
    fingerprints = members.groupBy("owner").agg(
        array(count("*"), *hashes).alias("fingerprint")
    )
    aggregates = F.min("owner").alias("representative"), count("*").alias("copies")
    return with_group_aggregates(fingerprints, ["fingerprint"], *aggregates).drop(
        "fingerprint"
    )


def filter_shared_elements(members: DataFrame) -> DataFrame:
    """Keep members whose element occurs in more than one set, adding the set count as ``frequency``."""
    return with_group_aggregates(
        members, ["element"], count("*").alias("frequency")
    ).filter("frequency > 1")


def salted_join_on_element(
    left: DataFrame, right: DataFrame, *right_columns: str
) -> DataFrame:
    """Join on ``element``, salting frequent elements. The right side's ``owner`` is returned as ``partner``."""
    num_buckets = salt_bucket_count(col("frequency"), OWNERS_PER_BLOCK)
    replicated = replicate_across_salts(right, num_buckets).selectExpr(
        "element", SALT_COLUMN, "owner AS partner", *right_columns
    )
    salted = in_one_block(left, num_buckets, "owner")
    repartitioned = salted.repartition(
        full_parallelism(left.sparkSession), "element", SALT_COLUMN
    )
    return repartitioned.join(replicated, ["element", SALT_COLUMN]).drop(SALT_COLUMN)
