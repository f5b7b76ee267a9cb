"""Distributed, rate-limited crawl of listings, then product details, then review pages.

Requests are DataFrames. Each step derives them from the responses landed so far, skips those that already have a
valid response, and hash-partitions the rest into lanes (parallel request streams). A product with many review pages
is therefore spread across all lanes, and a restarted crawl fetches only what is missing.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import find_new_rows, latest_per_key, union_all
from shelfledger.operators.paging import get_expected_pages, aggregate_page_outcomes
from shelfledger.operators.sequences import with_running_total
from shelfledger.plans.collection import read_listing_entries, select_listed_products
from shelfledger.schemas import (
    BIGINT,
    CRAWL_METADATA_SCHEMA,
    FEEDS,
    INT,
    LISTING_FEED,
    PRODUCT_FEED,
    REVIEW_FEED,
    Feed,
)
from shelfledger.session import add_library_to_worker_path
from shelfledger.sources.dataset import Dataset, get_run_dates
from shelfledger.sources.documents import validate_responses
from shelfledger.sources.shop import (
    UNRECORDED,
    Pace,
    ReplayClient,
    ShopClient,
    fetch_rate_limited,
)
from shelfledger.storage.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)

_RESPONSES_PER_TRANSFER = 256

# Number of consecutive requests per chunk when a lane is split across tasks.
REQUESTS_PER_STRETCH = 2048

# Each run has its own fetch ID range, so a crawl never has to read other runs.
_FETCH_IDS_PER_RUN = 10**12

# Replays need no throttling and cost nothing to repeat, so their responses need no checkpointing.
REPLAY_THROTTLE = Pace(pause_seconds=0.0, save_every=None)


class Crawler:
    """Fetches from ``client`` and appends the raw responses to ``landing`` for downstream loads."""

    def __init__(
        self, client: ShopClient, landing: Dataset, pace: Pace = Pace()
    ) -> None:
        self.client = client
        self.landing = landing
        self.pace = pace
        self.lanes = len(pace.shares)
        self._splits_lanes = not (pace.pause_seconds or client.may_answer_differently)
        add_library_to_worker_path(landing.spark)

    def crawl(self, listings: DataFrame, sample_size: int | None = None) -> None:
        """Crawl the listings, given as ``run_date`` and ``listing_id``, with all their products or a sample per run."""
        with temporary_steps(self.landing.spark):
            listings = materialize(listings.select(LISTING_FEED.collection).distinct())
            runs = get_run_dates(listings)
            self._fetch_all_pages(LISTING_FEED, listings, runs)
            listed_products = select_listed_products(
                read_listing_entries(self.landing, runs), sample_size
            )
            products = materialize(listed_products.select(PRODUCT_FEED.collection))
            self.fetch(PRODUCT_FEED, products, runs)
            self._fetch_all_pages(REVIEW_FEED, products, runs)

    def fetch(self, feed: Feed, requests: DataFrame, runs: Collection[dt.date]) -> None:
        """Send the runs' distinct requests that have no valid response yet. Failures are also written as rows."""
        target = self.landing.feed_location(feed)
        pending = requests.select(feed.request)
        if target.exists():
            pending = find_new_rows(
                pending,
                self._landed(feed, pending, runs).where("reason IS NULL"),
                feed.request,
            )
        for checkpoint_batch in self._in_portions(pending):
            prepared = self._prepare(feed, self._in_stretches(feed, checkpoint_batch))
            responses = self._send(feed, prepared, self._next_serial(feed, runs))
            responses.write.mode("append").partitionBy("run_date").parquet(target.uri)

    def _fetch_all_pages(
        self, feed: Feed, collections: DataFrame, runs: Collection[dt.date]
    ) -> None:
        """Fetch page 1 of each listing or product, then the remaining pages based on the page count it reports."""
        first_pages = collections.withColumn("page", lit(1))
        self.fetch(feed, first_pages, runs)
        outcomes = aggregate_page_outcomes(
            self._landed(feed, first_pages, runs), feed.collection
        )
        self.fetch(
            feed,
            materialize(
                get_expected_pages(outcomes, feed.collection).where("page > 1")
            ),
            runs,
        )

    def _landed(
        self, feed: Feed, requests: DataFrame, runs: Collection[dt.date]
    ) -> DataFrame:
        """Return the responses landed so far for ``requests``, with their validation results."""
        responses = lookup(
            self.landing.responses_to_parse(feed, runs),
            requests,
            feed.request,
            "left_semi",
        )
        return validate_responses(responses, feed)

    def _next_serial(self, feed: Feed, runs: Collection[dt.date]) -> int:
        if not self.landing.feed_location(feed).exists():
            return 0
        sequence_number = pmod("fetch_id", lit(_FETCH_IDS_PER_RUN))
        return (
            self.landing.responses(feed, runs)
            .agg(zeroifnull(F.max(sequence_number) + 1))
            .first()[0]
        )

    def _in_portions(self, requests: DataFrame) -> list[DataFrame]:
        if self.pace.save_every is None:
            return [requests]
        requests = materialize(requests)
        num_batches = max(
            math.ceil(requests.count() / (self.lanes * self.pace.save_every)), 1
        )
        return [
            requests.where(pmod(F.hash(*requests.columns), num_batches) == index)
            for index in range(num_batches)
        ]

    def _in_stretches(self, feed: Feed, requests: DataFrame) -> DataFrame:
        """Assign each request a ``lane`` and a ``stretch``, the start offset of its chunk within that lane.

        Without pauses or retries, each request's position is known in advance, so a lane's chunks can be sent in
        parallel. Otherwise each lane is a single chunk.
        """
        requests = requests.withColumn(
            "lane", pmod(xxhash64(*feed.request), lit(self.lanes)).cast("int")
        )
        if not self._splits_lanes:
            return requests.withColumn("stretch", lit(0))
        position = col("running_total") - 1
        numbered = with_running_total(requests, ["lane"], feed.request, lit(1))
        return numbered.select(
            *requests.columns,
            (position - position % REQUESTS_PER_STRETCH).alias("stretch"),
        )

    def _prepare(self, feed: Feed, requests: DataFrame) -> DataFrame:
        """Return the requests unchanged. Subclasses override this to add any columns their client needs."""
        return requests

    def _send(self, feed: Feed, requests: DataFrame, sequence_start: int) -> DataFrame:
        client = self.client
        pace = self.pace
        num_lanes = self.lanes
        feed_name = feed.name
        schema = StructType([*feed.schema, *CRAWL_METADATA_SCHEMA]).add(
            "sent_before", BIGINT
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (row for batch in batches for row in batch.to_pylist())
            for (lane, chunk_offset), chunk_requests in groupby(
                pending, itemgetter("lane", "stretch")
            ):
                responses = fetch_rate_limited(
                    client, feed_name, chunk_requests, pace, lane, chunk_offset
                )
                while response_batch := list(
                    islice(responses, _RESPONSES_PER_TRANSFER)
                ):
                    yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

        sequence_number = sequence_start + col("sent_before") * num_lanes + col("lane")
        if self._splits_lanes:
            partitioned = requests.repartition("lane", "stretch")
        else:
            partitioned = requests.repartitionById(num_lanes, "lane")
        return (
            partitioned.sortWithinPartitions("lane", *feed.request)
            .mapInArrow(fetch_partition, schema)
            .withColumn(
                "fetch_id",
                coalesce(
                    "fetch_id",
                    unix_date("run_date") * _FETCH_IDS_PER_RUN + sequence_number,
                ),
            )
            .drop("sent_before")
        )


class ReplayCrawler(Crawler):
    """A crawler that replays the raw responses recorded in earlier runs.

    Each request gets its latest valid response, or else its latest failure, if any. Responses keep their ``fetch_id``.
    """

    def __init__(
        self, recording: Dataset, landing: Dataset, pace: Pace = REPLAY_THROTTLE
    ) -> None:
        super().__init__(ReplayClient(), landing, pace)
        self.recording = recording

    def _prepare(self, feed: Feed, requests: DataFrame) -> DataFrame:
        response_counts = (
            self.recording.responses(feed)
            .groupBy(feed.request)
            .count()
            .join(requests, feed.request, "left_semi")
        )
        candidates = lookup(
            self.recording.responses_to_parse(feed),
            materialize(response_counts),
            feed.request,
            "inner",
        )
        candidates = candidates.withColumn(
            "recorded", struct("fetch_id", "status_code", "body")
        )
        # Skip parsing when a request has only one response, since it is selected regardless of validity.
        validated = validate_responses(
            candidates.withColumn("body", when(col("count") > 1, col("body"))), feed
        )
        best_responses = latest_per_key(
            validated.withColumn("is_good", isnull("reason")),
            feed.request,
            ["is_good", "fetch_id"],
        )
        return requests.join(
            best_responses.select(*feed.request, "recorded"), feed.request, "left"
        )


def read_crawled_responses(landing: Dataset, feed: Feed) -> DataFrame:
    """Read and validate responses, including crawl metadata and an ``outcome`` of ``ok`` or the failure reason."""
    reader = landing.spark.read.schema(
        StructType([*feed.schema, *CRAWL_METADATA_SCHEMA])
    )
    outcome = when(col("error") == UNRECORDED, UNRECORDED).otherwise(
        coalesce("reason", lit("ok"))
    )
    return validate_responses(
        reader.parquet(landing.feed_location(feed).uri), feed
    ).withColumn("outcome", outcome)


def read_crawl_log(landing: Dataset) -> DataFrame:
    """Return one row per request sent, with its lane, batch and outcome."""

    def read_feed_log(feed: Feed) -> DataFrame:
        return read_crawled_responses(landing, feed).select(
            lit(feed.name).alias("feed"),
            "fetch_id",
            "run_date",
            col(feed.subject).alias("requested_id"),
            (col("page") if feed.paged else lit(None).cast(INT)).alias("page"),
            "status_code",
            "outcome",
            *CRAWL_METADATA_SCHEMA.fieldNames(),
        )

    return union_all(map(read_feed_log, FEEDS))


def paced_shop_crawl(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    pace: Pace = REPLAY_THROTTLE,
    sample_size: int | None = None,
) -> DataFrame:
    """Replay the crawl for every recorded listing and run, using recorded responses instead of the live shop.

    Returns the log of all requests. ``paused_seconds`` is the lane's cumulative pause time within that step. Replays
    are unthrottled by default; ``Pace()`` applies the live shop's pause of five seconds per ten requests.
    """
    recording = Dataset(spark, data_dir)
    landing = Dataset(spark, resolve_output_folder(spark, landing_dir, "crawl").uri)
    ReplayCrawler(recording, landing, pace).crawl(
        recording.responses(LISTING_FEED), sample_size
    )
    return read_crawl_log(landing)
