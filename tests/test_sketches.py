"""Tests that approximate reports match the exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shelfledger.reports import sketches
from shelfledger.session import temporary_settings
from tests.support import expected_result, read_rows, collect_records, tuples


@pytest.fixture(params=["shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(result: list[tuple], counts: Counter) -> None:
    max_error = counts.total() / 10_000
    estimates = {product_id: estimate for _, product_id, estimate, _ in result}
    assert [(row[0], row[3]) for row in result] == [
        (rank + 1, counts.total()) for rank in range(min(100, len(counts)))
    ]
    assert list(estimates.values()) == sorted((row[2] for row in result), reverse=True)
    assert all(
        abs(estimate - counts[product_id]) <= max_error
        for product_id, estimate in estimates.items()
    )
    min_top_count = min((counts[product_id] for product_id in estimates), default=0)
    assert all(
        count <= min_top_count + 2 * max_error
        for product_id, count in counts.items()
        if product_id not in estimates
    )


def test_distinct_author_estimates_are_within_five_percent(spark, data_dir):
    estimated = tuples(sketches.approx_distinct_reviewers(spark, data_dir))
    for (*group, estimate), (*expected_group, exact) in zip(
        estimated,
        tuples(expected_result("exact_distinct_authors", data_dir)),
        strict=True,
    ):
        assert group == expected_group
        assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = tuples(expected_result("sorted_category_prices", data_dir))
    prices_by_group = {
        (category_id, date_id): prices for category_id, date_id, prices in groups
    }
    for row in collect_records(sketches.approx_price_quantiles(spark, data_dir)):
        prices = prices_by_group.pop((row["category_id"], row["date_id"]))
        assert (row["products"], row["min_price"], row["max_price"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.01 * len(prices) + 1
                for rank in ranks
            )
    assert not prices_by_group


def test_finds_most_reviewed_products_with_empty_partitions(spark, data_dir):
    counts = Counter(row["product_id"] for row in read_rows(data_dir, "stored_reviews"))
    del counts[None]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_heavy_hitters(
            tuples(sketches.approx_most_reviewed_products(spark, data_dir)), counts
        )


@pytest.mark.parametrize("leaders", [30, 150])
def test_finds_heavy_hitters_in_long_tail_distribution(spark, make_dir, leaders):
    counts = Counter({id_: 1 + max(leaders - id_, 0) for id_ in range(147_000)})
    reviews = (
        {"review_id": review_id, "product_id": id_}
        for review_id, id_ in enumerate(counts.elements())
    )
    assert_heavy_hitters(
        tuples(
            sketches.approx_most_reviewed_products(
                spark, make_dir(stored_reviews=reviews)
            )
        ),
        counts,
    )
