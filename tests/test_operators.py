"""Test keyed, ordered and sampling operators against plain Python on skewed data (one key has about half the rows)."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count

from shelfledger.operators.joins import as_of_lookup, lookup, with_group_aggregates
from shelfledger.operators.keyed import KeyViolation, validate_primary_key, upsert
from shelfledger.operators.sampling import sample_per_group
from shelfledger.operators.sequences import (
    exact_median,
    explode_range,
    with_previous_row,
    with_running_total,
)
from shelfledger.plans.collection import sample_listed_products
from shelfledger.session import create_small_dataframe, temporary_settings
from tests.support import expected_result, collect_records, tuples

SCHEMA = "id int, key int, value int"


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(3)
    return [
        (id_, rng.choice([1, 1, 1, 2, None, rng.randrange(40)]), rng.randrange(-9, 60))
        for id_ in range(400)
    ]


@pytest.fixture
def groups(rows) -> dict[int | None, list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[1]].append(row)
    return rows_by_key


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that large groups span multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_previous_row_is_correct_across_partitions(spark, many_slices, rows, groups):
    result = with_previous_row(
        create_small_dataframe(spark, rows, SCHEMA), ["key"], ["id"], ["value"]
    )
    expected = {}
    for group in groups.values():
        expected |= {
            row[0]: previous
            for row, previous in zip(
                group, [None, *(row[2] for row in group)], strict=False
            )
        }
    assert dict(tuples(result.select("id", "previous.value"))) == expected


def test_running_totals_are_correct_across_partitions(spark, many_slices, rows, groups):
    result = with_running_total(
        create_small_dataframe(spark, rows, SCHEMA), ["key"], ["id"], col("value")
    )
    expected = []
    for group in groups.values():
        totals = list(accumulate(row[2] for row in group))
        expected += [
            (row[0], total, totals[-1])
            for row, total in zip(group, totals, strict=True)
        ]
    assert tuples(result.select("id", "running_total", "group_total")) == sorted(
        expected
    )


def test_medians_are_exact(spark, many_slices, rows, groups):
    result = exact_median(
        create_small_dataframe(spark, [*rows, (-1, 1, None), (-2, 99, None)], SCHEMA),
        ["key"],
        "value",
    )
    assert dict(tuples(result)) == {
        key: statistics.median(row[2] for row in group) for key, group in groups.items()
    }


def test_group_aggregates_treat_null_key_as_a_group(spark, rows, groups):
    result = with_group_aggregates(
        create_small_dataframe(spark, rows, SCHEMA), ["key"], count("*").alias("size")
    )
    assert dict(tuples(result.select("id", "size"))) == {
        row[0]: len(groups[row[1]]) for row in rows
    }


def test_lookup_matches_null_join_keys_only_when_enabled(spark):
    left_df = create_small_dataframe(
        spark, [(1, 1), (2, None), (3, 0)], "id int, key int"
    )
    right_df = create_small_dataframe(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert dict(tuples(lookup(left_df, right_df, "key").drop("key"))) == {
        1: "one",
        2: None,
        3: None,
    }
    assert dict(
        tuples(lookup(left_df, right_df, "key", match_nulls=True).drop("key"))
    ) == {1: "one", 2: "none", 3: None}


def test_as_of_lookup_ignores_future_records(spark, rows):
    history = [
        (key, day, f"{key} on {day}") for key in (1, 2, None) for day in (0, 7, 8, 40)
    ]
    history_df = create_small_dataframe(
        spark, history, "key int, value int, note string"
    )
    result = as_of_lookup(
        create_small_dataframe(spark, rows, SCHEMA), history_df, "key", "value"
    )

    def get_note_as_of(key: int | None, day: int) -> str | None:
        notes = [
            note
            for row_key, row_day, note in history
            if key is not None and row_key == key and row_day <= day
        ]
        return notes[-1] if notes else None

    assert dict(tuples(result.select("id", "note"))) == {
        id_: get_note_as_of(key, day) for id_, key, day in rows
    }


def test_explode_range_handles_large_and_empty_ranges(spark):
    ranges_df = create_small_dataframe(
        spark,
        [(1, 1, 10_000), (2, 5, 5), (3, 5, 4), (4, 1, None)],
        "id int, low int, high int",
    )
    exploded_df = explode_range(ranges_df, "number", col("low"), col("high"))
    assert tuples(exploded_df.select("id", "number")) == [
        *((1, number) for number in range(1, 10_001)),
        (2, 5),
    ]


def test_upsert_keeps_latest_record_per_key(spark):
    schema = "key int, seen int, name string"
    target_df = create_small_dataframe(
        spark, [(1, 5, "kept"), (2, 5, "newer"), (3, None, "undated")], schema
    )
    batch_df = create_small_dataframe(
        spark, [(2, 4, "late"), (3, 1, None), (4, 1, "first"), (4, 2, "second")], schema
    )
    merged_df = upsert(target_df, batch_df, ["key"], ["seen"])
    assert tuples(merged_df.drop("seen"), by_first=True) == [
        (1, "kept"),
        (2, "newer"),
        (3, None),
        (4, "second"),
    ]


@pytest.mark.parametrize("keys, offender", [([1, 2, 2], "2"), ([1, None], "None")])
def test_primary_key_validation_reports_null_and_duplicate_keys(spark, keys, offender):
    with pytest.raises(KeyViolation, match=f"'id': {offender}"):
        validate_primary_key(
            create_small_dataframe(spark, [(key,) for key in keys], "id int"),
            ["id"],
            "things",
        )


def test_sampling_is_uniform_reproducible_and_independent_across_groups(spark):
    members_df = spark.range(20 * 1000).selectExpr(
        "id % 20 AS member", "id div 20 AS lottery"
    )
    sampled = tuples(sample_per_group(members_df, "member", ["lottery"], 5, seed=1))
    selection_counts = Counter(member for member, _, _ in sampled)
    assert len(sampled) == 5 * 1000
    assert all(200 < selection_counts[member] < 300 for member in range(20))
    assert (
        tuples(
            sample_per_group(
                members_df.repartition(7), "member", ["lottery"], 5, seed=1
            )
        )
        == sampled
    )
    assert (
        tuples(sample_per_group(members_df, "member", ["lottery"], 5, seed=2))
        != sampled
    )


def test_samples_are_distinct_members_of_their_listing(spark, awkward_dir):
    populations = defaultdict(set)
    samples = defaultdict(dict)
    for entry in expected_result("good_entries", awkward_dir).to_pylist():
        populations[entry["run_date"], entry["listing_id"]].add(entry["product_id"])
    for row in collect_records(sample_listed_products(spark, awkward_dir, size=5)):
        assert row["population"] == len(populations[row["run_date"], row["listing_id"]])
        samples[row["run_date"], row["listing_id"]][row["slot"]] = row["product_id"]
    for listing, products in populations.items():
        size = min(5, len(products))
        assert sorted(samples[listing]) == list(range(1, size + 1))
        assert len(products & set(samples[listing].values())) == size
