"""Tests for streaming jobs: late and duplicate data, restarts, and partial batch failures."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from shelfledger.cli import main
from shelfledger.schemas import (
    FEEDS,
    LISTING_FEED,
    PRICES,
    PRODUCT_FEED,
    REVIEW_FEED,
    REVIEWS,
    Feed,
    TableSpec,
)
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.tables import Table
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming.alerts import OBSERVATIONS, PriceDropAlerts
from shelfledger.streaming.live_ratings import COUNTED_REVIEWS, ProductRatings
from shelfledger.streaming.loads import ProductLoad, ReviewLoad
from shelfledger.streaming.monitors import FetchHealth, OverdueDetails
from tests.support import DAY, make_page, response, tuples


@pytest.fixture
def landing(spark, tmp_path) -> Dataset:
    dataset = Dataset(spark, str(tmp_path / "landing"))
    for feed in FEEDS:
        dataset.feed_location(feed).make_folder()
    return dataset


def land_responses(landing: Dataset, feed: Feed, *responses: dict) -> None:
    """Append responses partitioned by run date, matching the crawler's layout."""
    arrow_table = pa.Table.from_pylist(list(responses), to_arrow_schema(feed.schema))
    pq.write_to_dataset(
        arrow_table, landing.feed_location(feed).uri, partition_cols=["run_date"]
    )


def timestamp_at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(DAY, dt.time(hour, minute))


@contextmanager
def failing_to_publish(spec: TableSpec) -> Iterator[None]:
    """Inject a publish failure for this table and assert the stream fails. Earlier tables publish normally."""
    original_publish = Table.publish

    def publish_or_fail(table: Table, version):
        if table.spec == spec:
            raise OSError("made-up outage")
        return original_publish(table, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Table, "publish", publish_or_fail)
        yield


def test_restarted_load_reads_only_new_files_and_late_data_does_not_overwrite(
    spark, landing, folder
):
    warehouse = Warehouse(spark, folder.uri)
    land_responses(
        landing, PRODUCT_FEED, response(5, {"id": 1, "name": "new", "price": 5}, run=1)
    )
    job = ProductLoad(landing, warehouse)
    with failing_to_publish(PRICES):
        job.catch_up()
    job.catch_up()

    land_responses(
        landing,
        PRODUCT_FEED,
        response(9, {"id": 1, "name": "old", "price": 9}),
        response(6, {"id": 2}, run=1),
    )
    query = ProductLoad(landing, Warehouse(spark, folder.uri)).catch_up()
    assert [progress.numInputRows for progress in query.recentProgress] == [2]
    assert dict(tuples(warehouse.products.read().select("product_id", "name"))) == {
        1: "new",
        2: None,
    }
    price_keys_df = warehouse.prices.read().select("date_id", "product_id")
    assert tuples(price_keys_df) == [(20241228, 1), (20241229, 1), (20241229, 2)]
    assert warehouse.leftovers() == []


def test_loads_poll_empty_source_and_write_to_same_warehouse_concurrently(
    spark, landing, folder
):
    warehouse = Warehouse(spark, folder.uri)
    jobs = [ProductLoad(landing, warehouse), ReviewLoad(landing, warehouse)]
    queries = [job.start(every="200 milliseconds") for job in jobs]
    try:
        land_responses(landing, PRODUCT_FEED, response(1, {"id": 1}), response(2, None))
        land_responses(landing, REVIEW_FEED, response(1, make_page({"id": 1}, None)))
        # Wait twice: the first call may return after a trigger that started before the files landed.
        for query in queries * 2:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert tuples(warehouse.prices.read().select("product_id", "date_id")) == [
        (1, 20241228)
    ]
    assert [
        table.read().count()
        for table in (warehouse.reviews, *(job.rejects for job in jobs))
    ] == [1, 1, 1]


def test_customers_and_dates_are_published_before_reviews(spark, landing, folder):
    warehouse = Warehouse(spark, folder.uri)
    land_responses(
        landing,
        REVIEW_FEED,
        response(
            1, make_page({"id": 1, "created_at": 0, "created_by": {"id": 7}}, None)
        ),
    )
    job = ReviewLoad(landing, warehouse)
    tables = (job.rejects, warehouse.customers, warehouse.dates, warehouse.reviews)
    with failing_to_publish(REVIEWS):
        job.catch_up()
    assert [table.read().count() for table in tables] == [1, 1, 1, 0]
    main(["follow", job.name, "--data", landing.root.uri, "--output", folder.uri])
    assert [table.read().count() for table in tables] == [1, 1, 1, 1]


def test_ratings_count_latest_review_version_once_on_batch_replay(landing, folder):
    def make_review(review_id: int, product_id: int, rating: int) -> dict:
        return {
            "id": review_id,
            "product_id": product_id,
            "rating": rating,
            "thank_count": 1,
        }

    job = ProductRatings(landing, folder)
    land_responses(
        landing,
        REVIEW_FEED,
        response(5, make_page(make_review(1, 10, 5), make_review(2, 20, 1))),
    )
    job.catch_up()
    land_responses(
        landing,
        REVIEW_FEED,
        response(4, make_page(make_review(1, 10, 1))),
        response(6, make_page(make_review(2, 10, 2))),
    )
    with failing_to_publish(COUNTED_REVIEWS):
        job.catch_up()
    job.catch_up()
    assert tuples(job.read()) == [(10, 2, 2, 3.5, 2)]


def test_late_observations_create_update_and_retract_alerts(landing, folder):
    def land_prices(*prices: tuple[int, int]) -> None:
        land_responses(
            landing,
            PRODUCT_FEED,
            *(
                response(fetch_id, {"id": 1, "price": price})
                for fetch_id, price in prices
            ),
        )

    job = PriceDropAlerts(landing, folder)
    land_prices((10, 100), (20, 90), (30, 50), (40, 50))
    job.catch_up()
    assert tuples(job.read().select("fetch_id", "previous_price")) == [
        (20, 100.0),
        (30, 90.0),
    ]

    land_prices((15, 95), (25, 200), (35, 60), (30, 50))
    with failing_to_publish(OBSERVATIONS):
        job.catch_up()
    job.catch_up()
    assert tuples(job.read().select("fetch_id", "previous_price")) == [
        (30, 200.0),
        (40, 60.0),
    ]


def test_health_windows_ignore_duplicates_and_include_late_responses(landing, folder):
    throttled = response(1, None, status_code=429, landed_at=timestamp_at(9, 10))
    job = FetchHealth(landing, folder)
    land_responses(landing, PRODUCT_FEED, throttled, response(2, None, run=30))
    job.catch_up()
    land_responses(
        landing,
        PRODUCT_FEED,
        throttled,
        response(3, None, status_code=None, landed_at=timestamp_at(9, 9)),
    )
    job.catch_up()
    assert tuples(
        job.read().where("year(window_start) = 2024").drop("feed", "other_errors")
    ) == [
        (timestamp_at(8, 40), 1, 1, 0),
        (timestamp_at(8, 50), 2, 1, 1),
        (timestamp_at(9, 0), 2, 1, 1),
        (timestamp_at(9, 10), 1, 0, 1),
    ]


def test_missing_details_are_cleared_or_marked_late_on_arrival(landing, folder):
    job = OverdueDetails(landing, folder)
    land_responses(
        landing,
        LISTING_FEED,
        response(
            1, make_page({"id": 1}, {"id": 2}, {"id": 3}), landed_at=timestamp_at(1)
        ),
    )
    job.catch_up()
    assert tuples(job.read().select("state")) == [("missing",)] * 3
    land_responses(
        landing,
        PRODUCT_FEED,
        response(1, {"id": 1}, landed_at=timestamp_at(7)),
        response(2, {"id": 2}, landed_at=timestamp_at(7, 1)),
    )
    job.catch_up()
    assert tuples(job.read().select("product_id", "state")) == [
        (2, "late"),
        (3, "missing"),
    ]
