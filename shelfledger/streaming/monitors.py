"""Crawl monitoring. These jobs aggregate in Spark's state store and write only the rows that changed."""

from __future__ import annotations

import datetime as dt
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, window

from shelfledger.operators.keyed import deduplicate_by_key, union_all
from shelfledger.schemas import (
    BIGINT,
    DATE,
    FEEDS,
    LISTING_FEED,
    PRODUCT_FEED,
    STRING,
    TIMESTAMP,
    TableSpec,
    struct_of,
)
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import parse_valid_records
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import create_scratch_folder
from shelfledger.storage.tables import DELETED
from shelfledger.streaming.jobs import StreamJob
from shelfledger.streaming.replay import create_landing_dataset, replay

HEALTH_WINDOWS = TableSpec(
    "fetch_health",
    struct_of(
        feed=STRING,
        window_start=TIMESTAMP,
        responses=BIGINT,
        timeouts=BIGINT,
        throttled=BIGINT,
        other_errors=BIGINT,
    ),
    key=("feed", "window_start"),
)

OVERDUE_DETAILS = TableSpec(
    "overdue_details",
    struct_of(
        run_date=DATE,
        product_id=BIGINT,
        listed_at=TIMESTAMP,
        detail_at=TIMESTAMP,
        state=STRING,
    ),
    key=("run_date", "product_id"),
)

WINDOW_DURATION = "30 minutes"
SLIDE_DURATION = "10 minutes"
DETAILS_DUE_WITHIN = dt.timedelta(hours=6)


class FetchHealth(StreamJob):
    """Counts responses, timeouts, throttled requests and other errors per feed in sliding windows on ``landed_at``."""

    name = "fetch_health"
    feeds = FEEDS

    def __init__(self, landing: Dataset, output: Location) -> None:
        super().__init__(landing, output)
        self.windows = self.table(HEALTH_WINDOWS)

    def transform(self, *responses: DataFrame) -> DataFrame:
        fetches = union_all(
            stream.select(
                lit(feed.name).alias("feed"), "fetch_id", "landed_at", "status_code"
            )
            for feed, stream in zip(self.feeds, responses, strict=True)
        )
        status = col("status_code")
        return (
            deduplicate_by_key(fetches, ["feed", "fetch_id"])
            .groupBy("feed", window("landed_at", WINDOW_DURATION, SLIDE_DURATION))
            .agg(
                count("*").alias("responses"),
                count_if(status.isNull()).alias("timeouts"),
                count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
                    "throttled"
                ),
                count_if(
                    ~status.isin(
                        HTTPStatus.OK.value, HTTPStatus.TOO_MANY_REQUESTS.value
                    )
                ).alias("other_errors"),
            )
            .withColumn("window_start", col("window.start"))
            .select(HEALTH_WINDOWS.columns)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.windows.upsert(batch_df, label)

    def read(self) -> DataFrame:
        return self.windows.read()


class OverdueDetails(StreamJob):
    """Tracks listed products whose details are still ``missing`` or arrived ``late``.

    Both streams feed a single aggregation by run date and product, so the result is independent of processing order.
    """

    name = "overdue_details"
    feeds = (LISTING_FEED, PRODUCT_FEED)

    def __init__(
        self,
        landing: Dataset,
        output: Location,
        due_within: dt.timedelta = DETAILS_DUE_WITHIN,
    ) -> None:
        super().__init__(landing, output)
        self.overdue = self.table(OVERDUE_DETAILS)
        self._due_within = due_within

    def transform(self, listings: DataFrame, products: DataFrame) -> DataFrame:
        listed_df = parse_valid_records(listings, LISTING_FEED).selectExpr(
            "run_date", "product_id", "landed_at AS listed_at"
        )
        details_df = parse_valid_records(products, PRODUCT_FEED).selectExpr(
            "run_date", "requested_id AS product_id", "landed_at AS detail_at"
        )
        is_late = col("detail_at") > col("listed_at") + lit(self._due_within)
        return (
            union_all([listed_df, details_df])
            .groupBy(*OVERDUE_DETAILS.key)
            .agg(
                F.min("listed_at").alias("listed_at"),
                F.min("detail_at").alias("detail_at"),
            )
            .filter("listed_at IS NOT NULL")
            .withColumn(
                "state", when(isnull("detail_at"), "missing").when(is_late, "late")
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.overdue.upsert(batch_df.withColumn(DELETED, isnull("state")), label)

    def read(self) -> DataFrame:
        return self.overdue.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all three feeds and return their error counts in 30-minute windows that slide every 10 minutes."""
    archive = Dataset(spark, data_dir)
    job = FetchHealth(
        create_landing_dataset(archive), create_scratch_folder(spark, FetchHealth.name)
    )
    replay(archive, job)
    return job.read()


def stream_overdue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listing and product responses and return products with no details within six hours of being listed."""
    archive = Dataset(spark, data_dir)
    job = OverdueDetails(
        create_landing_dataset(archive),
        create_scratch_folder(spark, OverdueDetails.name),
    )
    replay(archive, job)
    return job.read()
