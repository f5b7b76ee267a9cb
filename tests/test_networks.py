"""Test set overlap and graph algorithms against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise, permutations

import pytest

from shelfledger.operators import overlap, top_overlap
from shelfledger.operators.graphs import connected_components
from shelfledger.reports.networks import find_rings, product_influence_rank
from shelfledger.session import create_small_dataframe
from tests.support import read_rows, collect_records, tuples, measure_stage_metrics


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(overlap, "OWNERS_PER_BLOCK", 16)


@pytest.fixture
def sets() -> dict[int, set[int]]:
    """Generate sets of varying size, skewed so that the first few elements appear in most sets."""
    rng = random.Random(11)
    return {
        owner: {
            element
            for element in range(45)
            if rng.random() < density / (1 + element / 3)
        }
        for owner in range(-5, 115)
        for density in [rng.choice([0.2, 0.9, 0.9, 2.5])]
    }


@pytest.mark.parametrize(("members_per_block", "mask_bits"), [(2**18, 63), (48, 5)])
def test_top_overlaps_match_brute_force(
    spark, sets, monkeypatch, members_per_block, mask_bits
):
    monkeypatch.setattr(top_overlap, "MEMBERS_PER_BLOCK", members_per_block)
    monkeypatch.setattr(top_overlap, "_MASK_BITS", mask_bits)
    members = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    partners = defaultdict(list)
    for owner, partner in permutations(sets, 2):
        if (shared_count := len(sets[owner] & sets[partner])) >= 2:
            partners[owner].append((-shared_count, partner))
    expected = [
        (owner, partner, -negated_count, rank)
        for owner, candidates in partners.items()
        for rank, (negated_count, partner) in enumerate(sorted(candidates)[:3], start=1)
    ]
    result = top_overlap.top_overlaps(
        create_small_dataframe(spark, members, "owner int, element int"),
        count=3,
        min_shared=2,
    )
    assert tuples(result.select("owner", "partner", "shared", "rank")) == sorted(
        expected
    )


def test_pairs_sharing_kinds_match_brute_force(spark, sets):
    members = [
        (owner, element, element % 7)
        for owner, elements in sets.items()
        for element in elements
    ]
    expected = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len({element % 7 for element in sets[a] & sets[b]}) >= 3
    ]
    result = overlap.pairs_sharing_kinds(
        create_small_dataframe(spark, members, "owner int, element int, kind int"), 3
    )
    assert sorted(tuple(sorted(pair)) for pair in tuples(result)) == expected


def test_similar_sets_match_brute_force_weighted_jaccard(spark, sets):
    def sum_weights(elements: set[int]) -> int:
        return sum(1 + element // 4 for element in elements)

    members = [
        (owner, element, sum_weights({element}))
        for owner, elements in sets.items()
        for element in elements
    ]
    pairs = [(a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b]]
    similarities = {
        (a, b): sum_weights(sets[a] & sets[b]) / sum_weights(sets[a] | sets[b])
        for a, b in pairs
    }
    result = overlap.similar_sets(
        create_small_dataframe(spark, members, "owner int, element int, weight double"),
        0.5,
    )
    actual = {
        (owner, partner): similarity for owner, partner, similarity in tuples(result)
    }
    assert actual and actual == pytest.approx(
        {pair: value for pair, value in similarities.items() if value >= 0.5}
    )


def test_similar_sets_require_matching_sought_and_offered_labels(spark, sets):
    rng = random.Random(3)
    sought, offered = (
        {owner: rng.sample(range(6), size) for owner in sets} for size in (1, 2)
    )
    labels = [(owner, sought[owner], offered[owner]) for owner in sets]
    members = [
        (owner, element, 1.0)
        for owner, elements in sets.items()
        for element in elements
    ]
    candidates = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sought[a][0] in offered[b] or sought[b][0] in offered[a]
    ]
    expected = [
        (a, b)
        for a, b in candidates
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]) > 0
    ]
    result = overlap.similar_sets(
        create_small_dataframe(spark, members, "owner int, element int, weight double"),
        0.5,
        create_small_dataframe(
            spark, labels, "owner int, sought array<int>, offered array<int>"
        ),
    )
    assert expected and tuples(result.select("owner", "partner")) == expected


def test_elements_shared_by_all_sets_do_not_cause_pair_explosion(spark, monkeypatch):
    monkeypatch.undo()
    members_df = spark.range(3 * 40_000).selectExpr(
        "id div 3 AS owner", "id % 3 AS element"
    )
    result = top_overlap.top_overlaps(members_df, count=2, min_shared=2)
    assert tuples(result.groupBy("partner", "shared").count()) == [
        (0, 3, 39_999),
        (1, 3, 39_999),
        (2, 3, 2),
    ]


@pytest.mark.parametrize(
    ("search", "size", "universe"),
    [
        (partial(top_overlap.top_overlaps, count=5, min_shared=2), 10, 30),
        (partial(overlap.pairs_sharing_kinds, min_kinds=3), 3, 60),
        (partial(overlap.similar_sets, threshold=0.45), 6, 200),
    ],
    ids=["top overlaps", "shared kinds", "similar sets"],
)
def test_shuffle_scales_near_linearly_with_low_cardinality_elements(
    spark, monkeypatch, search, size, universe
):
    monkeypatch.undo()

    def measure_shuffle(num_owners: int) -> int:
        rng = random.Random(num_owners)
        rows = [
            (owner, element, element, 1.0)
            for owner in range(num_owners)
            for element in rng.sample(range(universe), size)
        ]
        members_df = create_small_dataframe(
            spark, rows, "owner int, element int, kind int, weight double"
        )
        return measure_stage_metrics(spark, lambda: search(members_df).count())[
            "shuffled"
        ]

    assert measure_shuffle(8000) < 1.5 * 4 * measure_shuffle(2000)


def test_find_rings_counts_identical_accounts_without_pair_explosion(spark):
    reviews_df = spark.range(3 * 40_000).selectExpr(
        "id div 3 AS customer_id", "id % 3 AS product_id", "1L AS date_id"
    )
    rings_df = find_rings(reviews_df).groupBy("ring_id", "ring_size", "links").count()
    assert tuples(rings_df) == [(0, 40_000, 39_999, 40_000)]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 200)),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    expected = (
        dict.fromkeys(chain, 1000)
        | dict.fromkeys(range(10, 200), 10)
        | {-1: -2, -2: -2, 7: 7}
    )
    result = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert tuples(result) == sorted(expected.items())


def test_influence_rank_matches_reference_pagerank(spark, awkward_dir):
    sort_columns = ("customer_id", "date_id", "review_id", "product_id")
    reviews = [
        tuple(row[name] for name in sort_columns)
        for row in read_rows(awkward_dir, "stored_reviews")
    ]
    reviews = sorted(review for review in reviews if None not in review)
    transitions = Counter(
        (a[3], b[3]) for a, b in pairwise(reviews) if a[0] == b[0] and a[3] != b[3]
    )
    out_weights, in_weights = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (0, 1)
    )
    products = {review[3] for review in reviews}
    assert products - set(out_weights)

    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contributions = dict.fromkeys(
            products,
            sum(scores[id_] for id_ in products - set(out_weights)) / len(products),
        )
        for (source, target), weight in transitions.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            id_: 0.15 / len(products) + 0.85 * contributions[id_] for id_ in products
        }

    result = collect_records(product_influence_rank(spark, awkward_dir))
    assert {row["product_id"]: row["score"] for row in result} == pytest.approx(
        scores, rel=1e-9
    )
    assert all(row["in_weight"] == in_weights[row["product_id"]] for row in result)
    assert all(row["out_weight"] == out_weights[row["product_id"]] for row in result)
