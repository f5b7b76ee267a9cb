"""Ingestion metrics and quarantine of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from shelfledger.operators.keyed import deduplicate_by_key, union_all
from shelfledger.schemas import FEEDS, REJECTS, Feed
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import (
    RECORD_REJECT_REASONS,
    flat_columns,
    validate_responses,
    get_rejected_records,
)
from shelfledger.storage.scratch import resolve_output_folder


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three feeds' failed responses and invalid records with their raw text, and return them without it.

    Position 0 denotes a whole response; positions within a page are 1-based.
    """
    data = Dataset(spark, data_dir)
    rejects = deduplicate_by_key(
        union_all(get_rejected_records(data.judged(feed)) for feed in FEEDS),
        REJECTS.key,
    )
    return (
        resolve_output_folder(spark, output_dir, "quarantine")
        .write_table(rejects)
        .drop("raw_text")
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts of landed, late, failed, rejected and valid data per run and feed.

    Only ``rows_landed`` includes duplicate deliveries of a response.
    """
    data = Dataset(spark, data_dir)

    def get_validation_results(feed: Feed) -> DataFrame:
        is_late = (to_date("landed_at") > col("run_date")).alias("is_late")
        valid_id = col(flat_columns(feed)[0]).alias("good_id")
        return data.judged(feed).select(
            "run_date", "feed", "fetch_id", "position", "reason", is_late, valid_id
        )

    records = union_all(map(get_validation_results, FEEDS))
    is_first_in_response = col("position") <= 1
    is_rejected_record = col("reason").isin(*RECORD_REJECT_REASONS)
    return (
        records.groupBy(records.columns)
        .agg(count("*").alias("deliveries"))
        .groupBy("run_date", "feed")
        .agg(
            F.sum(when(is_first_in_response, col("deliveries"))).alias("rows_landed"),
            count_if(is_first_in_response).alias("responses"),
            count_if(is_first_in_response & col("is_late")).alias("late_responses"),
            count_if(~is_rejected_record).alias("failed_responses"),
            (count("good_id") + count_if(is_rejected_record)).alias("records"),
            count_if(is_rejected_record).alias("rejected_records"),
            count_distinct("good_id").alias("distinct_ids"),
        )
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retry effectiveness by counting retried and recovered requests per feed and initial failure type.

    A request is one page or product in one run. It has recovered if any later attempt returned a valid response.
    """
    data = Dataset(spark, data_dir)

    def summarize_requests(feed: Feed) -> DataFrame:
        return (
            validate_responses(data.responses_to_parse(feed), feed)
            .groupBy(feed.request)
            .agg(
                min_by(struct("reason", "status_code"), "fetch_id").alias("first"),
                count_distinct("fetch_id").alias("attempts"),
                bool_or(isnull("reason")).alias("recovered"),
            )
            .select(lit(feed.name).alias("feed"), "first.*", "attempts", "recovered")
        )

    return (
        union_all(map(summarize_requests, FEEDS))
        .filter("reason IS NOT NULL")
        .groupBy("feed", "reason", "status_code")
        .agg(
            count("*").alias("requests"),
            count_if(col("attempts") > 1).alias("retried"),
            count_if("recovered").alias("recovered"),
            F.sum(col("attempts") - 1).alias("retries"),
        )
    )
