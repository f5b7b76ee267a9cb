"""Detection of stored reviews deleted at the source, which upserts alone would retain indefinitely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from shelfledger.functions.calendar import date_id
from shelfledger.operators.joins import lookup
from shelfledger.operators.paging import compute_completeness, aggregate_page_outcomes
from shelfledger.schemas import REVIEW_FEED, REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import validate_responses
from shelfledger.storage.scratch import leaving_no_steps, materialize


@leaving_no_steps
def vanished_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that predate their product's last complete crawl but are missing from that run and all later ones.

    A review counts as seen if its id appears on any valid page, even under another product or with invalid fields.
    Products that were never crawled completely are skipped.
    """
    data = Dataset(spark, data_dir)
    crawl_key = REVIEW_FEED.collection
    pages = validate_responses(data.responses_to_parse(REVIEW_FEED), REVIEW_FEED)
    pages = materialize(
        pages.withColumn("ids", col("elements.record.id")).drop("elements", "raw_text")
    )
    last_complete_crawls = (
        compute_completeness(
            materialize(aggregate_page_outcomes(pages, crawl_key)), crawl_key
        )
        .filter("first_failed_page IS NULL")
        .groupBy("product_id")
        .agg(F.max("run_date").alias("checked_on"))
    )
    seen_reviews = pages.select("run_date", explode("ids").alias("review_id"))
    return (
        lookup(data.table(REVIEWS), last_complete_crawls, "product_id", "inner")
        .filter(col("date_id") < date_id(col("checked_on")))
        .join(
            seen_reviews.groupBy("review_id").agg(
                F.max("run_date").alias("last_seen_on")
            ),
            "review_id",
            "left",
        )
        .filter("last_seen_on IS NULL OR last_seen_on < checked_on")
        .select(
            "review_id", "product_id", "rating", "date_id", "checked_on", "last_seen_on"
        )
    )
