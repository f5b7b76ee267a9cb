"""End-to-end ingestion: run a rate-limited crawl, land every response, and load the results into the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, isnull, when

from shelfledger.functions.calendar import date_id, python_date_to_id
from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import union_all
from shelfledger.operators.paging import compute_completeness, aggregate_page_outcomes
from shelfledger.plans.collection import read_listing_entries, select_listed_products
from shelfledger.plans.crawl import (
    REPLAY_THROTTLE,
    Crawler,
    ReplayCrawler,
    read_crawled_responses,
)
from shelfledger.plans.daily import StagedRuns, run_daily
from shelfledger.plans.setup import open_warehouse
from shelfledger.schemas import LISTING_FEED, PRODUCT_FEED, REVIEW_FEED
from shelfledger.sources.dataset import Dataset, get_run_dates
from shelfledger.sources.shop import UNRECORDED, Pace
from shelfledger.storage.scratch import leaving_no_steps, materialize
from shelfledger.storage.warehouse import Warehouse

_PRODUCT_KEY = PRODUCT_FEED.collection


class LoadedRuns(NamedTuple):
    """The run dates a job loaded, and one materialized table of per-product ``review_outcome`` for each load pass."""

    run_dates: list[dt.date]
    review_outcomes: list[DataFrame]


def crawl_and_load(
    crawler: Crawler,
    listings: DataFrame,
    warehouse: Warehouse,
    sample_size: int | None = None,
) -> LoadedRuns:
    """Crawl the listings, given as ``run_date`` and ``listing_id``, and load their runs, oldest first.

    A product's reviews are loaded only if all their pages were fetched successfully. Runs that are already landed and
    loaded are skipped, so the job is idempotent and can be restarted after a failure.
    """
    landing = crawler.landing
    landed_runs = (
        landing.run_dates(LISTING_FEED)
        if landing.feed_location(LISTING_FEED).exists()
        else []
    )
    pending_runs = [
        run
        for run in get_run_dates(listings)
        if not (run in landed_runs and warehouse.runs.covers(run, sample_size))
    ]
    if pending_runs or not landed_runs:
        crawler.crawl(listings.filter(col("run_date").isin(pending_runs)), sample_size)
    review_outcomes = []

    def filter_complete_reviews(staged: StagedRuns) -> StagedRuns:
        products = _materialize_review_completeness(landing, staged.run_dates)
        review_outcomes.append(products.select(*_PRODUCT_KEY, "review_outcome"))
        return _drop_incomplete_reviews(products, staged)

    run_daily(
        landing,
        warehouse,
        pending_runs,
        sample_size=sample_size,
        reload=True,
        after_staging=filter_complete_reviews,
    )
    return LoadedRuns(pending_runs, review_outcomes)


@leaving_no_steps
def crawl_and_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Collection[dt.date] | None = None,
    pace: Pace = REPLAY_THROTTLE,
) -> DataFrame:
    """Crawl and load the runs by replaying recorded responses, and report the outcome for each discovered product.

    Detail and review outcomes are each ``ok``, ``unrecorded`` or ``failed``. The other columns are read back from the
    warehouse. Raw responses are stored in the warehouse's ``landing`` folder.
    """
    recording = Dataset(spark, data_dir)
    runs = recording.run_dates(LISTING_FEED) if run_dates is None else list(run_dates)
    warehouse = open_warehouse(recording, warehouse_dir)
    landing = Dataset(spark, (warehouse.root / "landing").uri)
    loaded_runs, review_outcomes = crawl_and_load(
        ReplayCrawler(recording, landing, pace),
        recording.responses(LISTING_FEED, runs),
        warehouse,
    )
    if (skipped_runs := set(runs) - set(loaded_runs)) or not loaded_runs:
        review_outcomes.append(
            _materialize_review_completeness(landing, skipped_runs).select(
                *_PRODUCT_KEY, "review_outcome"
            )
        )

    details = read_crawled_responses(landing, PRODUCT_FEED).filter(
        col("run_date").isin(runs)
    )
    detail_outcome = _classify_outcome(
        bool_or(col("outcome") == "ok"), bool_and(col("outcome") == UNRECORDED)
    )
    review_counts = (
        warehouse.reviews.read().groupBy("product_id").agg(count("*").alias("reviews"))
    )
    prices = warehouse.prices.read().filter(
        col("date_id").isin([python_date_to_id(run) for run in runs])
    )
    return (
        select_listed_products(read_listing_entries(landing, runs))
        .join(
            details.groupBy(_PRODUCT_KEY).agg(detail_outcome.alias("detail_outcome")),
            _PRODUCT_KEY,
            "left",
        )
        .join(union_all(review_outcomes), _PRODUCT_KEY, "left")
        .withColumn("date_id", date_id(col("run_date")))
        .join(prices, ["product_id", "date_id"], "left")
        .join(
            warehouse.products.read().select("product_id", "name"), "product_id", "left"
        )
        .join(review_counts, "product_id", "left")
        .select(
            *_PRODUCT_KEY,
            "detail_outcome",
            "review_outcome",
            "name",
            "price",
            "seller_id",
            "reviews",
        )
        .fillna({"reviews": 0})
    )


def _classify_outcome(is_ok: Column, is_unrecorded: Column) -> Column:
    return when(is_ok, "ok").when(is_unrecorded, UNRECORDED).otherwise("failed")


def _materialize_review_completeness(
    landing: Dataset, runs: Collection[dt.date]
) -> DataFrame:
    """Materialize review page completeness per product and run, for reuse by both the load and its report.

    Every requested product has ``review_outcome`` and ``last_good_page``. ``page_count`` is null unless it is complete.
    """
    responses = read_crawled_responses(landing, REVIEW_FEED).filter(
        col("run_date").isin(list(runs))
    )
    # A page's unrecorded attempts form a separate row. It is never valid, so it does not count toward completeness.
    pages = aggregate_page_outcomes(
        responses.withColumn("unrecorded", col("outcome") == UNRECORDED),
        [*_PRODUCT_KEY, "unrecorded"],
    )
    products = compute_completeness(
        materialize(pages),
        _PRODUCT_KEY,
        bool_and("unrecorded").alias("unrecorded"),
        F.max(when(col("is_good"), col("page"))).alias("last_good_page"),
    )
    is_complete = isnull("first_failed_page")
    outcome = _classify_outcome(is_complete, col("unrecorded")).alias("review_outcome")
    page_count = when(is_complete, col("page_count")).alias("page_count")
    return materialize(
        products.select(*_PRODUCT_KEY, outcome, "last_good_page", page_count)
    )


def _drop_incomplete_reviews(products: DataFrame, staged: StagedRuns) -> StagedRuns:
    """Mark reviews invalid if their product is incomplete, or their page is null or beyond the expected page count.

    The lookup is recomputed for every table derived from reviews, so it holds only products with pages to exclude.
    """
    affected_products = products.filter(
        "last_good_page IS NOT NULL AND (page_count IS NULL OR last_good_page > page_count)"
    )
    affected_products = affected_products.selectExpr(
        "run_date", "product_id AS requested_id", "page_count", "true AS loses_pages"
    )
    reviews = lookup(
        staged.reviews, materialize(affected_products), ["run_date", "requested_id"]
    )
    is_valid = expr(
        "is_good AND if(loses_pages, page <= page_count, page IS NOT NULL) IS TRUE"
    )
    return replace(staged, reviews=reviews.withColumn("is_good", is_valid))
