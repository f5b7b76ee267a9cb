from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfledger.llm.parity_sketch import SketchLayout
from shelfledger.llm.queries import near_duplicate_report
from shelfledger.session import create_small_dataframe
from tests.llm.support import (
    mutate_text,
    sort_rows,
    random_text,
    generate_edge_case_corpus,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, tuples


def shingles(text, width):
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {
            b" ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force(rows, width, percent):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (doc_id, len(shingles(text, width)), min(groups.get(doc_id, [None])))
        for doc_id, text in rows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from([0.5, 0.8, 0.85, 1]),
    st.integers(1, 400),
    st.integers(0, 40),
    st.integers(0, 40),
)
def test_sketches_lower_bound_symmetric_difference_and_similar_sets_meet_quorum(
    threshold, overlap, left_only, right_only
):
    tokens = np.random.default_rng(overlap).integers(
        0, 2**64, overlap + left_only + right_only, np.uint64
    )
    left = tokens[: overlap + left_only]
    right = tokens[left_only:]
    layout = SketchLayout(threshold)
    band = layout.bands(max(len(left), len(right)))[0]
    assert (
        np.bitwise_count(layout.folded(left, band) ^ layout.folded(right, band)).sum()
        <= left_only + right_only
    )

    is_similar = 100 * overlap >= round(100 * threshold) * len(tokens)
    assert is_similar == (
        left_only + right_only <= layout.allowed_difference(len(left) + len(right))
    )
    if is_similar:
        matching_blocks = (
            layout.block_keys(left, band) == layout.block_keys(right, band)
        ).sum()
        for size in (len(left), len(right)):
            assert (
                band in layout.bands(size)
                and matching_blocks >= layout.quorum(size, band) >= 1
            )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_edge_cases_match_brute_force(spark, width, percent):
    rows = generate_edge_case_corpus(seed=percent)
    docs = with_conflicting_columns(
        create_texts_df(spark, rows), "key", "band", "pivot", "component_id"
    )
    groups_df = find_near_duplicate_groups(docs, width, percent / 100)
    assert sort_rows(tuples(groups_df)) == sort_rows(brute_force(rows, width, percent))


def test_finds_all_links_in_chains_and_large_groups_near_threshold(spark):
    rng = random.Random(5)
    original = random_text(rng, 120)
    chain = [random_text(rng, 120)]
    for _ in range(60):
        chain.append(mutate_text(rng, chain[-1], 2))
    rows = list(
        enumerate(
            [
                *chain,
                *(mutate_text(rng, original, rng.randint(2, 4)) for _ in range(300)),
            ]
        )
    )
    expected = brute_force(rows, 5, 80)
    assert 10 < len({component for *_, component in expected}) < 290
    assert (
        tuples(
            find_near_duplicate_groups(
                create_texts_df(spark, rows), tile_documents=40, passes=2
            )
        )
        == expected
    )


def test_threshold_is_inclusive_and_first_row_per_group_is_kept_with_all_columns(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (3, "p q r s"),
        (4, "p q r"),
        (5, ""),
        (6, ""),
        (None, "a b c d e"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_texts_df(spark, rows), "component_id"),
        shingle_words=1,
    )
    assert tuples(deduplicated_df) == [
        (*row, "mine", "mine") for row in rows if row[0] != 2
    ]


def test_deduplicates_rows_but_keeps_distinct_texts_with_same_id(spark):
    rows = [
        (1, "a b", 2),
        (1, "a b", 1),
        (1, "a b", 1),
        (1, "x y", 3),
        (2, "A B", 4),
        (2, "A B", 4),
    ]
    rows += [
        (3, None, 5),
        (3, None, 5),
        (4, "p q", 6),
        (None, "a b", 7),
        (None, "a b", 7),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, rank int")
    )
    assert sorted(row["rank"] for row in deduplicated_df.collect()) == [
        1,
        3,
        5,
        6,
        7,
        7,
    ]


def test_report_matches_brute_force_on_realistic_documents(spark, shop_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(shop_dir, "documents")]
    assert tuples(near_duplicate_report(spark, shop_dir)) == sorted(
        brute_force(rows, 4, 85)
    )
