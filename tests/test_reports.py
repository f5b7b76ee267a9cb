"""Test report tie-breaking and boundary conditions on small inputs with hand-computed results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import pytest

from shelfledger.catalog import JOBS
from shelfledger.functions.calendar import python_date_to_id
from tests.support import make_date_rows, day, make_page, response, tuples


@pytest.fixture
def report(spark, make_dir) -> Callable[..., list[tuple]]:
    """Return a report runner. Unless overridden, inputs include a full calendar and products 1 to 12 in category 7."""
    default_tables = {
        "stored_dates": make_date_rows(day(-60), 200),
        "stored_products": [
            {"product_id": id_, "category_id": 7} for id_ in range(1, 13)
        ],
    }

    def run_report(name: str, **tables: list[dict]) -> list[tuple]:
        rows = tuples(JOBS[name](spark, make_dir(**default_tables | tables)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_report


def make_time_series(
    column: str,
    values_by_day: dict[int, object],
    product_id: int = 1,
    **constants: object,
) -> list[dict]:
    return [
        {"product_id": product_id, "date_id": key(offset), column: value, **constants}
        for offset, value in values_by_day.items()
    ]


def key(offset: int) -> int:
    return python_date_to_id(day(offset))


def with_review_ids(reviews: list[dict]) -> list[dict]:
    return [review | {"review_id": id_} for id_, review in enumerate(reviews)]


def test_price_cut_is_misleading_only_above_thirty_day_low(report):
    prices = [
        *make_time_series("price", {0: 50.0, 29: 100.0, 30: 80.0, 31: 70.0}),
        *make_time_series(
            "price", {0: 50.0, 1: 50.0, 2: 100.0, 3: 60.0, 4: 50.0}, product_id=2
        ),
    ]
    assert report("misleading_price_cuts", stored_prices=prices) == [
        (1, day(30), 80.0, 100.0, 50.0, day(0)),
        (2, day(3), 60.0, 100.0, 50.0, day(1)),
    ]


def test_price_index_uses_only_products_priced_on_both_days(report):
    prices = (
        make_time_series("price", {0: 10.0, 2: 80.0})
        + make_time_series("price", {0: 10.0, 2: 5.0}, 2)
        + make_time_series("price", {5: 9.0}, 3)
    )
    assert report("category_price_index", stored_prices=prices) == [
        (7, key(0), 2, 0, 1.0, 100.0),
        (7, key(2), 2, 2, 2.0, 200.0),
        (7, key(5), 1, 0, 1.0, 200.0),
    ]


def test_missing_observations_do_not_start_or_end_stockouts(report):
    stocks = [
        *make_time_series("stock_qty", {0: 0, 1: None, 4: -1, 5: 1, 6: 9}),
        *make_time_series("stock_qty", {6: 0}),
    ]
    assert report("stockout_spells", stored_prices=stocks) == [
        (1, day(0), day(4), 2, day(5), 1),
        (1, day(6), day(6), 1, None, None),
    ]


def test_review_burst_requires_five_reviews_and_five_times_28_day_mean(report):
    counts = {1: {0: 28, 28: 5}, 2: {0: 29, 28: 5, 29: 5}, 3: {0: 4}}
    reviews = [
        {
            "product_id": id_,
            "date_id": key(offset),
            "customer_id": index % 2,
            "rating": 5 if index else None,
        }
        for id_, daily_counts in counts.items()
        for offset, count in daily_counts.items()
        for index in range(count)
    ]
    assert report("review_bursts", stored_reviews=with_review_ids(reviews)) == [
        (1, day(0), 28, 0, 2, 27),
        (1, day(28), 5, 28, 2, 4),
        (2, day(0), 29, 0, 2, 28),
        (2, day(29), 5, 5, 2, 4),
    ]


def test_elasticity_is_minus_two_when_price_halves_and_sales_quadruple(report):
    prices = [
        *make_time_series("quantity_sold", {0: 0, 1: 1}, price=20.0),
        *make_time_series("quantity_sold", {2: 8, 3: 5, 5: 99}, price=10.0),
        *make_time_series("quantity_sold", {0: 0, 1: 5, 2: 50}, 2, price=10.0),
    ]
    assert report("price_elasticity", stored_prices=prices) == [(7, 1, 2, -2.0)]


def test_days_since_last_price_change_include_days_without_valid_price(report):
    prices = make_time_series(
        "price", {0: 10.0, 1: 10.0, 2: 0.0, 3: math.nan, 4: 5.0, 6: 10.0}
    )
    assert report("price_changes", stored_prices=prices) == [
        (1, day(4), 5.0, day(1), 10.0, 0.5, 4),
        (1, day(6), 10.0, day(4), 5.0, 2.0, 2),
    ]


def test_moving_average_covers_seven_forward_filled_days(report):
    filled = report(
        "filled_price_calendar",
        stored_prices=make_time_series("price", {0: 70.0, 1: 7.0, 7: 14.0}),
    )
    assert filled[1] == (1, day(1), 7.0, 0, 38.5)
    assert filled[6:] == [(1, day(6), 7.0, 5, 16.0), (1, day(7), 14.0, 0, 8.0)]


def test_price_at_exactly_three_times_median_is_not_an_outlier(report):
    prices = (
        make_time_series("price", {0: 10.0, 1: 20.0, 2: 40.0, 3: 90.0, 4: 9.0, 5: 0.0})
        + make_time_series("price", {6: 91.0}) * 9
    )
    assert report("price_outliers", stored_prices=prices) == [
        (1, key(4), 9.0, 30.0, "too_low", 1),
        (1, key(5), 0.0, 30.0, "not_positive", 1),
        (1, key(6), 91.0, 30.0, "too_high", 9),
    ]


def test_sales_estimate_resumes_after_counter_reset(report):
    prices = make_time_series(
        "quantity_sold", {0: 10, 1: 10, 2: None, 3: 2, 4: 5}, price=2.0
    )
    assert set(report("daily_sales_estimate", stored_prices=prices)) == {
        (1, day(1), 1, False, 0, 0.0),
        (1, day(3), 2, True, None, None),
        (1, day(4), 1, False, 3, 6.0),
    }


def test_top_products_break_ties_by_lowest_id_and_compute_share_over_all_products(
    report,
):
    prices = [
        row
        for id_ in range(1, 12)
        for row in make_time_series(
            "quantity_sold", {0: 0, 2: 10 if id_ == 11 else 1}, id_
        )
    ]
    assert report("weekly_top_products", stored_prices=prices) == [
        (day(2), 7, 1, 11, None, 10, 0.5),
        *((day(2), 7, id_ + 1, id_, None, 1, 0.05) for id_ in range(1, 10)),
    ]


def test_rating_summary_interpolates_median_and_treats_null_thanks_as_zero(report):
    review_values = [(1, -1), (2, None), (5, 0), (5, 0), (0, 0), (None, 0)]
    reviews = with_review_ids(
        [
            {"product_id": 1, "rating": rating, "thank_count": thanks}
            for rating, thanks in review_values
        ]
    )
    summary = report(
        "product_rating_summary", stored_reviews=reviews, stored_products=[]
    )
    assert summary == [(1, 6, 1, 1, 0, 0, 2, 2, 3.25, 3.5, 1)]


def test_three_month_rating_window_includes_empty_calendar_months(report):
    reviews = with_review_ids(
        make_time_series("rating", {2: 1, 3: 1, 35: 4, 63: 5, 64: 0})
    )
    assert report("monthly_rating_trend", stored_reviews=reviews) == [
        (1, dt.date(2024, 12, 1), 2, 1.0, 1.0, 2, 1.0),
        (1, dt.date(2025, 2, 1), 1, 4.0, 2.0, 3, 2.0),
        (1, dt.date(2025, 3, 1), 1, 5.0, 4.5, 4, 2.75),
    ]


def test_price_at_review_uses_latest_valid_price_as_of_review_date(report):
    reviews = with_review_ids(make_time_series("rating", {1: 5, 4: 5, 0: 5}))
    prices = make_time_series("price", {1: 10.0, 4: 0.0, 5: 20.0})
    assert report("price_at_review", stored_reviews=reviews, stored_prices=prices) == [
        (0, 1, key(1), 5, key(1), 10.0),
        (1, 1, key(4), 5, key(1), 10.0),
        (2, 1, key(0), 5, None, None),
    ]


def test_offer_at_list_price_is_not_discounted(report):
    offers = [(1, 10.0, 40.0), (1, 10.0, 20.0), (2, 10.0, 10.0), (3, 1.0, None)]
    prices = [
        row
        for id_, price, list_price in offers
        for row in make_time_series("price", {0: price}, id_, list_price=list_price)
    ]
    assert set(report("discount_rollup", stored_prices=prices)) == {
        (key(0), level, category, None, 2, 1, 0.75, 0.5)
        for level, category in [("brand", 7), ("category", 7), ("day", None)]
    }


def test_cohorts_use_calendar_months_and_include_inactive_customers(report):
    customers = [
        {"customer_id": id_, "created_time": dt.datetime(2024, 12, 31, 23, 59)}
        for id_ in (1, 2)
    ]
    reviews = with_review_ids(
        make_time_series("customer_id", {-28: 1, -27: 1, 3: 1, 4: 1})
    )
    assert report(
        "reviewer_cohorts", stored_customers=customers, stored_reviews=reviews
    ) == [
        (dt.date(2024, 12, 1), 0, 2, 1, 2, 0.5),
        (dt.date(2024, 12, 1), 1, 2, 1, 1, 0.5),
    ]


def test_listing_ranks_count_invalid_entries_and_use_page_size_of_forty(report):
    pages = [
        response(1, make_page({"id": 1}, {"id": 2}, {"id": 3})),
        response(2, make_page(None, {"id": 2}, {"id": 4}, {"id": 2}), run=2),
        response(3, make_page({"id": 1}), run=2, page=2),
    ]
    assert {
        row[2:] for row in report("listing_movements", listing_responses=pages)
    } == {
        (1, 41, 1, "down"),
        (2, 2, 2, "same"),
        (3, None, 3, "left"),
        (4, 3, None, "entered"),
    }


def test_crawl_schedule_uses_batches_of_ten_and_fetches_reviews_after_products(report):
    schedule = report(
        "crawl_rate_schedule",
        listing_responses=[response(1, make_page(*({"id": -n} for n in range(11))))],
    )
    start = dt.datetime(2024, 12, 28, 0, 30)
    assert [row[1:] for row in schedule if row[2] <= -9] == [
        ("product", -10, 2, 1, start.replace(second=5)),
        ("product", -9, 1, 10, start),
        ("review", -10, 4, 1, start.replace(second=15)),
        ("review", -9, 3, 10, start.replace(second=10)),
    ]


def test_review_is_vanished_only_if_missing_from_later_complete_crawl(report):
    pages = [
        response(1, make_page({"id": 0}, {"id": 1})),
        response(2, make_page({"id": 1, "rating": "flawed"}), run=1),
        response(3, make_page(last_page=2), run=5),
    ]
    reviews = with_review_ids(make_time_series("rating", {-2: 5, -1: 5, 1: 5}))
    assert report(
        "vanished_reviews", review_responses=pages, stored_reviews=reviews
    ) == [(0, 1, 5, key(-2), day(1), day(0))]
