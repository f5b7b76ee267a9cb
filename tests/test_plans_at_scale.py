"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from shelfledger import session
from shelfledger.catalog import JOBS
from shelfledger.models import recommendations
from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.operators.keyed import latest_per_key, deduplicate_by_key
from shelfledger.operators.sequences import with_previous_row
from shelfledger.schemas import FEEDS
from shelfledger.session import run_concurrently, temporary_settings
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import parse_valid_records
from tests.support import DAY, assert_results_equal, expected_result, final_plan, tuples


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and lowering AQE partition thresholds to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one key has a third of the rows."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS load"
    )


def test_group_aggregates_use_skew_join_for_hot_key(as_if_large, lopsided):
    assert "skew=true" in final_plan(
        with_group_aggregates(lopsided, ["key"], count("*"))
    )


def test_lookup_uses_skew_join_when_followed_by_aggregation_on_join_key(
    spark, as_if_large, lopsided
):
    joined_df = lookup(
        lopsided, spark.range(5000).selectExpr("id AS key", "id % 7 AS weight"), "key"
    )
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(expr("max(load % (1 + weight))"))
    )


def test_hot_key_sort_is_distributed_across_tasks(as_if_large, lopsided):
    ordered_df = with_previous_row(lopsided, ["key"], ["id"], ["load"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(
            row_count
            for _, row_count in tuples(
                ordered_df.groupBy("task").agg(count("previous"))
            )
        )
        < 90_000 / 6
    )


def test_deduplication_applies_partial_window_limit_before_shuffle(lopsided):
    for df in (
        latest_per_key(lopsided, ["key"], ["id"]),
        deduplicate_by_key(lopsided, ["key"]),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", final_plan(df)
        )


def test_candidate_pruning_parallelism_scales_with_candidate_count(spark, monkeypatch):
    columns = (
        "if(id < 60, 0, id % 40) AS customer_id",
        "pmod(hash(id), 150) AS product_id",
    )
    history_df = (
        spark.range(400)
        .selectExpr(*columns)
        .distinct()
        .withColumn("category_id", col("product_id") % 4)
    )
    baseline_df = recommendations.score_candidates(history_df, 3)
    assert baseline_df.count() <= 40 * 2 * 3

    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(recommendations, "REVIEWS_PER_BLOCK", 20)
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 2)
    partitioned_df = recommendations.score_candidates(history_df, 3)
    assert partitioned_df.rdd.getNumPartitions() > 8
    for sort_column in ("score", "popularity"):
        assert_results_equal(
            recommendations.select_top_products(partitioned_df, sort_column, 3),
            recommendations.select_top_products(baseline_df, sort_column, 3),
        )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_parsing_is_single_pass_in_jvm_with_run_date_pushdown(spark, awkward_dir, feed):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            parse_valid_records(
                Dataset(spark, awkward_dir).responses(feed, [DAY]), feed
            )
        )
    assert f"EqualTo(run_date,{DAY})" in plan
    assert "Exchange" not in plan and "Python" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_reports_run_without_broadcast_and_prune_description_column(
    spark, as_if_large, awkward_dir
):
    def check_report(name: str) -> None:
        result = JOBS[name](spark, awkward_dir)
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python|description", final_plan(result)
        ), name
        assert_results_equal(result, expected_result(name, awkward_dir))

    names = [
        "brand_weekday_prices",
        "discount_rollup",
        "price_at_review",
        "price_outliers",
        "co_reviewed_products",
    ]
    run_concurrently(spark, *(partial(check_report, name) for name in names))
