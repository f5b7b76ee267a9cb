"""Product ratings, updated incrementally as review pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from shelfledger.functions.numbers import is_valid_rating, valid_rating_or_null
from shelfledger.operators.keyed import latest_per_key
from shelfledger.plans import star
from shelfledger.schemas import BIGINT, REVIEW_FEED, SOURCE, TableSpec, struct_of
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import parse_valid_records
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import materialize, create_scratch_folder
from shelfledger.storage.tables import DELETED, publish_in_order
from shelfledger.streaming.jobs import StreamJob
from shelfledger.streaming.replay import create_landing_dataset, replay

COUNTED_REVIEWS = TableSpec(
    "counted_reviews",
    struct_of(review_id=BIGINT, product_id=BIGINT, rating=BIGINT, thank_count=BIGINT),
    key=("review_id",),
)

RATING_TOTALS = TableSpec(
    "product_ratings",
    struct_of(
        product_id=BIGINT,
        reviews=BIGINT,
        rated_reviews=BIGINT,
        stars=BIGINT,
        thanks=BIGINT,
    ),
    key=("product_id",),
)


class ProductRatings(StreamJob):
    """Aggregates ratings per product, counting only the latest version of each review.

    Each batch subtracts the contributions of superseded versions and adds those of the new ones. A product's other
    reviews are never re-aggregated, so the cost depends only on the new pages, even for popular products.
    """

    name = "product_ratings"
    feeds = (REVIEW_FEED,)

    def __init__(self, landing: Dataset, output: Location) -> None:
        super().__init__(landing, output)
        self.counted = self.state_table(COUNTED_REVIEWS, "review_id")
        self.totals = self.state_table(RATING_TOTALS, "product_id")

    def transform(self, responses: DataFrame) -> DataFrame:
        return parse_valid_records(responses, REVIEW_FEED).select(
            *COUNTED_REVIEWS.columns, star.source_order_column()
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        # Commit totals first. If the job stops between the two commits, the retry sees its label and skips them.
        writes = (
            []
            if self.totals.last_load().label == label
            else [self.totals.draft_upsert(self._new_totals(batch_df))]
        )
        publish_in_order(
            self.spark, [*writes, self.counted.draft_upsert(batch_df)], label
        )

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "product_id",
            "reviews",
            "rated_reviews",
            "try_divide(stars, rated_reviews) AS avg_rating",
            "thanks",
        )

    def _new_totals(self, batch_df: DataFrame) -> DataFrame:
        old_df = self.counted.read_matching(batch_df)
        new_df = latest_per_key(
            old_df.unionByName(batch_df), COUNTED_REVIEWS.key, [SOURCE]
        )
        deltas = materialize(
            _sum_by_product(
                _signed_contributions(new_df, 1).union(
                    _signed_contributions(old_df, -1)
                )
            )
        )
        existing_totals = self.totals.read_matching(deltas).drop(SOURCE)
        return _sum_by_product(existing_totals.union(deltas)).withColumn(
            DELETED, col("reviews") == 0
        )


def _signed_contributions(reviews: DataFrame, sign: int) -> DataFrame:
    measures = [
        lit(1),
        is_valid_rating().cast(BIGINT),
        valid_rating_or_null(),
        col("thank_count"),
    ]
    signed_df = reviews.select(
        "product_id", *(sign * zeroifnull(measure) for measure in measures)
    )
    return signed_df.toDF(*RATING_TOTALS.columns).filter("product_id IS NOT NULL")


def _sum_by_product(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("product_id")
        .sum(*RATING_TOTALS.columns[1:])
        .toDF(*RATING_TOTALS.columns)
    )


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay review responses and return each product's review count, average rating and total thank count."""
    archive = Dataset(spark, data_dir)
    job = ProductRatings(
        create_landing_dataset(archive),
        create_scratch_folder(spark, ProductRatings.name),
    )
    replay(archive, job)
    return job.read()
