"""Streaming ingestion of responses into the warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.operators.joins import lookup
from shelfledger.plans import star
from shelfledger.plans.setup import open_warehouse
from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    PRICES,
    PRODUCT_FEED,
    PRODUCTS,
    REJECTS,
    REVIEW_FEED,
    REVIEWS,
    SELLERS,
)
from shelfledger.sources.dataset import Dataset, get_run_dates
from shelfledger.sources.documents import get_valid_records, judge_records
from shelfledger.storage.scratch import materialize
from shelfledger.storage.tables import publish_in_order
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming.jobs import StreamJob
from shelfledger.streaming.replay import create_landing_dataset, replay


class WarehouseLoad(StreamJob):
    """Streams one feed into the warehouse. Each batch appends only its own rows; the latest in source order wins.

    Each load has its own reject table, so the product and review loads have no tables in common and can run
    concurrently.
    """

    def __init__(self, landing: Dataset, warehouse: Warehouse) -> None:
        super().__init__(landing, warehouse.root)
        self.warehouse = warehouse
        self.rejects = self.table(replace(REJECTS, name=f"rejected_by_{self.name}"))
        warehouse.create_missing_tables()

    def transform(self, responses: DataFrame) -> DataFrame:
        (feed,) = self.feeds
        return star.prepare_for_load(judge_records(responses, feed), feed)


class ProductLoad(WarehouseLoad):
    """Incrementally loads the product, seller and price tables."""

    name = "product_load"
    feeds = (PRODUCT_FEED,)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        products = get_valid_records(batch_df)
        writes = [
            self.rejects.draft_upsert(star.reject_rows(batch_df)),
            self.warehouse.products.draft_upsert(star.product_rows(products)),
            self.warehouse.sellers.draft_upsert(star.seller_rows(products)),
            self.warehouse.prices.draft_merge_days(
                star.build_price_rows(products), get_run_dates(batch_df)
            ),
        ]
        publish_in_order(self.spark, writes, label)


class ReviewLoad(WarehouseLoad):
    """Incrementally loads the customer, date and review tables."""

    name = "review_load"
    feeds = (REVIEW_FEED,)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        reviews = get_valid_records(batch_df)
        writes = [
            self.rejects.draft_upsert(star.reject_rows(batch_df)),
            self.warehouse.customers.draft_upsert(star.customer_rows(reviews)),
            self.warehouse.dates.draft_insert_absent(star.build_date_rows(reviews)),
            self.warehouse.reviews.draft_upsert(star.review_rows(reviews)),
        ]
        publish_in_order(self.spark, writes, label)


def stream_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay product responses into the warehouse and return the loaded dates' prices joined to current names."""
    archive = Dataset(spark, data_dir)
    warehouse = open_warehouse(archive, None, [PRODUCTS, SELLERS, PRICES])
    replay(archive, ProductLoad(create_landing_dataset(archive), warehouse))
    return (
        warehouse.prices.read()
        .filter(col("date_id").isin(warehouse.prices.version().replaced_days))
        .select("product_id", "date_id", "price", "stock_qty", "seller_id")
        .transform(
            lookup, warehouse.products.read().select("product_id", "name"), "product_id"
        )
        .transform(
            lookup,
            warehouse.sellers.read().select("seller_id", "seller_name"),
            "seller_id",
        )
    )


def stream_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay review responses into the warehouse and return all reviews with their customer name and weekday."""
    archive = Dataset(spark, data_dir)
    warehouse = open_warehouse(archive, None, [CUSTOMERS, DATES, REVIEWS])
    replay(archive, ReviewLoad(create_landing_dataset(archive), warehouse))
    return (
        warehouse.reviews.read()
        .transform(
            lookup,
            warehouse.customers.read().selectExpr(
                "customer_id", "name AS customer_name"
            ),
            "customer_id",
        )
        .transform(
            lookup, warehouse.dates.read().select("date_id", "weekday"), "date_id"
        )
    )
