"""Parse raw responses once into flat, typed tables so downstream jobs can read only the columns they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.keyed import deduplicate_by_key
from shelfledger.schemas import PRODUCT_FEED, REVIEW_FEED
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import get_valid_records, flat_columns
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import resolve_output_folder


def parse_product_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one typed row per valid product response. Rejects are stored with their reason and raw text."""
    written = write_parsed_records(
        Dataset(spark, data_dir).judged(PRODUCT_FEED),
        resolve_output_folder(spark, output_dir, "products"),
    )
    return get_valid_records(written).select(
        "fetch_id", "run_date", "requested_id", *flat_columns(PRODUCT_FEED)
    )


def parse_review_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one typed row per valid review received.

    Invalid pages and reviews are stored with their reason and raw text.
    """
    written = write_parsed_records(
        Dataset(spark, data_dir).judged(REVIEW_FEED),
        resolve_output_folder(spark, output_dir, "reviews"),
    )
    return get_valid_records(written).select(
        "fetch_id", "position", "run_date", *flat_columns(REVIEW_FEED)
    )


def write_parsed_records(validated: DataFrame, folder: Location) -> DataFrame:
    """Deduplicate and write validated records in a single pass, then read the table back.

    The ``is_good=true`` partition holds the valid typed records and ``is_good=false`` holds the rejects.
    """
    records = deduplicate_by_key(
        validated.filter("is_good OR reason IS NOT NULL"), ["fetch_id", "position"]
    )
    return folder.write_table(records, ["is_good"])
