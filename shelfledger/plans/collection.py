"""Derive crawl results and coverage gaps from raw responses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from shelfledger.operators.paging import (
    filter_valid_pages,
    compute_completeness,
    find_missing_pages,
    get_page_counts,
    aggregate_page_outcomes,
)
from shelfledger.operators.sampling import sample_per_group
from shelfledger.operators.sequences import with_running_total
from shelfledger.schemas import LISTING_FEED, PRODUCT_FEED, REVIEW_FEED, Feed
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import judge_pages, validate_responses
from shelfledger.sources.shop import Pace
from shelfledger.storage.scratch import materialize, resolve_output_folder

SAMPLE_SIZE = 10

# Start time of each run, in UTC.
RUN_START = dt.time(0, 30)


def select_listed_products(
    entries: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Return the distinct products listed in each run, or a deterministic sample of them with their ``rank``."""
    products = entries.select("run_date", "product_id").distinct()
    return (
        products
        if sample_size is None
        else sample_per_group(products, "product_id", ["run_date"], sample_size)
    )


def parse_fetched_pages(
    responses: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Parse responses once and return each requested page's outcome, with ``fields`` as arrays over its elements."""
    pages = judge_pages(responses, feed.shape).withColumns(
        {name: col(f"elements.record.{name}") for name in fields}
    )
    return materialize(aggregate_page_outcomes(pages, feed.collection, fields))


def read_listing_entries(
    dataset: Dataset, run_dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Read the products on each listing's expected pages, with their ``page`` and ``index`` within the page."""
    return _explode_listing_entries(
        parse_fetched_pages(
            dataset.responses_to_parse(LISTING_FEED, run_dates), LISTING_FEED, ["id"]
        )
    )


def _explode_listing_entries(pages: DataFrame) -> DataFrame:
    listing_key = LISTING_FEED.collection
    return (
        filter_valid_pages(pages, get_page_counts(pages, listing_key), listing_key)
        .select(*listing_key, "page", posexplode("id").alias("index", "product_id"))
        .filter("product_id IS NOT NULL")
    )


def crawl_listing_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the products on the expected pages of each listing and run, with occurrence count and first position.

    Failed pages are skipped and written to ``failed_pages``.
    """
    listing_key = LISTING_FEED.collection
    pages = parse_fetched_pages(
        Dataset(spark, data_dir).responses_to_parse(LISTING_FEED), LISTING_FEED, ["id"]
    )
    failed_pages = pages.filter("NOT is_good").select(
        *listing_key, "page", "attempts", "last_status", "last_reason"
    )
    (resolve_output_folder(spark, output_dir, "listings") / "failed_pages").write_table(
        failed_pages
    )
    return (
        _explode_listing_entries(pages)
        .groupBy(*listing_key, "product_id")
        .agg(
            count("*").alias("times_listed"),
            F.min("page").alias("first_page"),
            (F.min(struct("page", "index"))["index"] + 1).alias("first_position"),
        )
    )


def crawl_rate_schedule(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = Pace.batch_size,
    pause_seconds: float = Pace.pause_seconds,
) -> DataFrame:
    """Compute the earliest fetch time for each discovered product under a single rate limit per run.

    Products are batched in order of first appearance in the listings. A run processes all batches for the details,
    and then again for the reviews. Times are in UTC.
    """
    first_position = F.min(struct("listing_id", "page", "index")).alias("place")
    products = materialize(
        read_listing_entries(Dataset(spark, data_dir))
        .groupBy("run_date", "product_id")
        .agg(first_position)
    )
    batch = expr(
        f"turn * ((group_total - 1) DIV {batch_size} + 1) + (running_total - 1) DIV {batch_size} + 1"
    )
    start_offset = dt.timedelta(hours=RUN_START.hour, minutes=RUN_START.minute)
    delay = (col("batch") - 1) * lit(dt.timedelta(seconds=pause_seconds))
    return (
        with_running_total(products, ["run_date"], ["place"], lit(1))
        .select(
            "*",
            posexplode(lit([PRODUCT_FEED.name, REVIEW_FEED.name])).alias(
                "turn", "feed"
            ),
        )
        .withColumns(
            {
                "batch": batch,
                "slot": ((col("running_total") - 1) % batch_size + 1).cast("int"),
            }
        )
        .withColumn(
            "not_before",
            col("run_date").cast("timestamp_ntz") + lit(start_offset) + delay,
        )
        .select("run_date", "feed", "product_id", "batch", "slot", "not_before")
    )


def sample_listed_products(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 42
) -> DataFrame:
    """Sample ``size`` distinct products per listing and run, unbiased by listing frequency or position."""
    listing_key = LISTING_FEED.collection
    entries = (
        Dataset(spark, data_dir)
        .good(LISTING_FEED)
        .withColumnRenamed("requested_id", "listing_id")
    )
    products = materialize(entries.select(*listing_key, "product_id").distinct())
    population_sizes = products.groupBy(*listing_key).agg(
        count("*").alias("population")
    )
    sampled = sample_per_group(products, "product_id", listing_key, size, seed).join(
        population_sizes, listing_key
    )
    return sampled.select(
        *listing_key, col("rank").alias("slot"), "product_id", "population"
    )


def lookup_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed product's detail fetch per run as ``ok``, ``redirected``, ``failed`` or ``not_fetched``.

    Uses the latest valid document for the requested ID. A document with a different ID counts as redirected.
    """
    dataset = Dataset(spark, data_dir)
    document = struct(col("product_id").alias("document_id"), "name", "price")
    requests = (
        dataset.judged(PRODUCT_FEED)
        .groupBy("run_date", "requested_id")
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            max_by(document, when(col("is_good"), col("fetch_id"))).alias("document"),
        )
        .withColumnRenamed("requested_id", "product_id")
    )
    outcome = (
        when(isnull("attempts"), "not_fetched")
        .when(isnull("document"), "failed")
        .when(col("document.document_id") == col("product_id"), "ok")
        .otherwise("redirected")
    )
    product_key = PRODUCT_FEED.collection
    products = select_listed_products(dataset.good(LISTING_FEED)).join(
        requests, product_key, "left"
    )
    return products.select(
        *product_key,
        zeroifnull("attempts").alias("attempts"),
        outcome.alias("outcome"),
        "document.*",
    )


def collect_product_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the valid reviews of products whose expected pages were all fetched successfully in a run.

    A product with a failed page is excluded entirely and written to ``incomplete_products`` with its first failed page.
    """
    product_key = REVIEW_FEED.collection
    fields = ["id", "rating", "thank_count"]
    pages = parse_fetched_pages(
        Dataset(spark, data_dir).responses_to_parse(REVIEW_FEED), REVIEW_FEED, fields
    )
    completeness = compute_completeness(pages, product_key)
    folder = resolve_output_folder(spark, output_dir, "reviews")
    incomplete = (folder / "incomplete_products").write_table(
        completeness.filter("first_failed_page IS NOT NULL")
    )
    return (
        filter_valid_pages(
            pages,
            get_page_counts(pages, product_key).join(
                incomplete, product_key, "left_anti"
            ),
            product_key,
        )
        .select(
            *product_key,
            "page",
            posexplode(arrays_zip(*fields)).alias("index", "review"),
        )
        .filter("review.id IS NOT NULL")
        .selectExpr(
            *product_key,
            "page",
            "index + 1 AS position",
            "review.id AS review_id",
            "review.rating",
            "review.thank_count",
        )
    )


def review_pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review pages still missing from each run, with their attempt count and last status."""
    product_key = REVIEW_FEED.collection
    pages = validate_responses(
        Dataset(spark, data_dir).responses_to_parse(REVIEW_FEED), REVIEW_FEED
    )
    return find_missing_pages(
        materialize(aggregate_page_outcomes(pages, product_key)), product_key
    )
