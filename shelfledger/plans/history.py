"""Jobs that deduplicate history and capture changes that regular loads overwrite."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from shelfledger.operators.keyed import latest_per_key
from shelfledger.plans import star
from shelfledger.schemas import (
    PRICES,
    PRODUCT_FEED,
    DAILY_PRICE_KEY,
    REVIEW_FEED,
    REVIEWS,
)
from shelfledger.session import run_concurrently
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import resolve_output_folder

# Deduplication keeps the maximum by these columns per product and day. A higher quantity_sold means a later reading.
READING_PRECEDENCE = (
    "quantity_sold",
    "price",
    "list_price",
    "original_price",
    "stock_qty",
    "seller_id",
)

# A change in any of these columns starts a new version of a product.
VERSIONED_COLUMNS = ("name", "brand_name", "category_id", "list_price")


def compact_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate prices to one intact row per product and day, adding a source row count and a conflict flag.

    Writes the deduplicated fact to ``prices`` and rows with a null product or date key to ``quarantine``.
    """
    prices = Dataset(spark, data_dir).table(PRICES)
    has_key = isnotnull("product_id") & isnotnull("date_id")
    reading = struct(*READING_PRECEDENCE)
    deduplicated = (
        prices.filter(has_key)
        .groupBy(*DAILY_PRICE_KEY)
        .agg(
            F.max(reading).alias("kept"),
            F.min(reading).alias("least"),
            count("*").alias("source_rows"),
        )
        .select("*", "kept.*")
        .select(
            *PRICES.columns,
            "source_rows",
            (col("kept") != col("least")).alias("had_conflict"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "compacted")
    written, _ = run_concurrently(
        spark,
        partial(
            (folder / "prices").write_table,
            deduplicated.sortWithinPartitions("date_id"),
        ),
        partial(
            (folder / "quarantine").write_table,
            prices.filter(~has_key).withColumn("reason", lit("null_key")),
        ),
    )
    return written


def product_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each product's name, brand, category and list price, effective by run date.

    ``valid_to`` is the start of the next version, and null for the current one.
    """
    documents = Dataset(spark, data_dir).good(PRODUCT_FEED)
    product_window = Window.partitionBy("product_id").orderBy("run_date")
    tracked_attributes = struct(*VERSIONED_COLUMNS)
    history = (
        latest_per_key(documents, ["product_id", "run_date"], ["fetch_id"])
        .withColumn(
            "unchanged",
            tracked_attributes.eqNullSafe(lag(tracked_attributes).over(product_window)),
        )
        .filter("NOT unchanged")
        .select(
            "product_id",
            row_number().over(product_window).alias("version"),
            *VERSIONED_COLUMNS,
            col("run_date").alias("valid_from"),
            lead("run_date").over(product_window).alias("valid_to"),
        )
    )
    return resolve_output_folder(spark, output_dir, "product-history").write_table(
        history
    )


def review_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that loading the review fact would apply, with old and new values."""
    data = Dataset(spark, data_dir)
    incoming = star.get_latest_records(
        star.review_rows(data.good(REVIEW_FEED)), REVIEWS.key
    ).alias("new")
    existing = data.table(REVIEWS).withColumn("is_stored", lit(True)).alias("old")
    value_columns = [name for name in REVIEWS.columns if name not in REVIEWS.key]
    changed_columns = concat_ws(
        ",",
        *(
            when(~equal_null(f"old.{name}", f"new.{name}"), name)
            for name in value_columns
        ),
    )
    return (
        incoming.join(existing, "review_id", "left")
        .select(
            "review_id",
            when(col("is_stored"), "update").otherwise("insert").alias("change"),
            when(col("is_stored"), changed_columns).alias("changed_columns"),
            col("old.rating").alias("old_rating"),
            col("new.rating").alias("new_rating"),
            col("old.thank_count").alias("old_thank_count"),
            col("new.thank_count").alias("new_thank_count"),
        )
        .filter("change = 'insert' OR changed_columns != ''")
    )
