from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from shelfledger.llm.mixing import apply_mix, plan_mix
from shelfledger.llm.queries import source_mix, plan_default_mix
from shelfledger.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, words
from tests.support import read_rows, collect_records, tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(sizes):
    """Allocate the budget by weight, iteratively capping sources at twice their size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_realistic_sources_are_sampled_within_one_document_of_target(spark, shop_dir):
    docs = {row["doc_id"]: row for row in read_rows(shop_dir, "documents")}
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(words(doc["text"]))
    targets = expected_targets(sizes)
    plan = collect_records(source_mix(spark, shop_dir))
    assert sorted(row["doc_id"] for row in plan) == sorted(docs)
    for row in plan:
        source, size = docs[row["doc_id"]]["source"], len(
            words(docs[row["doc_id"]]["text"])
        )
        assert (row["size"], row["source_size"], row["target"]) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source] += row["taken"]
    assert max(abs(sampled_sizes[source] - targets[source]) for source in sizes) <= max(
        row["size"] for row in plan
    )


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + [None, None, None, "", "Z", "Z", "￿", "🙂", "🙂"]
    rows = [
        (doc_id, "word " * rng.randint(1, 5), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [*rows[:5], (None, "a b", "Z"), (None, "c", None), (1000, None, "wordless")]
    rows += [
        (doc_id, text, "hot")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1], start=2000)
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS_SCHEMA),
        "size",
        "weight",
        "position",
        "positions",
    )
    sizes = {
        source: sum(len(words(row[1])) for row in rows if row[2] == source)
        for source in {*sources, "wordless"}
    }

    plan = plan_default_mix(docs)
    assert tuples(plan) == tuples(plan_default_mix(docs.repartition(7)))
    assert {
        row["source"]: row["target"] for row in collect_records(plan)
    } == pytest.approx(expected_targets(sizes))
    mixed = collect_records(apply_mix(docs, plan))
    for source, target in expected_targets(sizes).items():
        assert sum(
            len(words(row["text"])) for row in mixed if row["source"] == source
        ) == pytest.approx(target, abs=10)
    assert all(words(row["text"]) and row["positions"] == "mine" for row in mixed)


def test_every_prefix_is_proportional_and_sources_with_zero_or_missing_weight_are_excluded(
    spark,
):
    rows = [
        (doc_id, "a b", ("often", "rarely", "never", "unknown")[doc_id % 4])
        for doc_id in range(400)
    ]
    rows.append((400, "long " * 200_000, "never"))
    weights = create_small_dataframe(
        spark, [("often", 3), ("rarely", 1), ("never", 0)], "source string, weight int"
    )
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA)
    mixed = collect_records(
        apply_mix(docs, plan_mix(docs, weights, budget_share=240 / 200_800)).orderBy(
            "position"
        )
    )
    assert [row["position"] for row in mixed] == list(range(0, 240, 2))
    assert Counter(row["source"] for row in mixed) == {"often": 90, "rarely": 30}
    for prefix_length, rare_count in enumerate(
        accumulate(row["source"] == "rarely" for row in mixed), start=1
    ):
        assert abs(rare_count - prefix_length / 4) <= 1
    doc_ids = [row["doc_id"] for row in mixed if row["source"] == "often"]
    assert doc_ids != sorted(doc_ids)


def test_document_exceeding_source_target_does_not_oversample_other_sources(spark):
    rows = [
        (0, "long " * 1000, "books"),
        *((doc_id, "word", "web") for doc_id in range(1, 1001)),
    ]
    weights = create_small_dataframe(
        spark, [("books", 1), ("web", 1)], "source string, weight int"
    )
    plan = plan_mix(
        create_small_dataframe(spark, rows, DOCS_SCHEMA), weights, budget_share=0.25
    )
    assert tuples(plan.groupBy("source", "target").sum("taken")) == [
        ("books", 250.0, 0),
        ("web", 250.0, 250),
    ]
