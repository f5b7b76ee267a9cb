"""Backfill missed runs after newer ones have been loaded."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfledger.plans import star
from shelfledger.plans.setup import open_warehouse
from shelfledger.plans.table_loads import load_validated_records
from shelfledger.schemas import PRICES, PRODUCT_FEED, PRODUCTS, SOURCE_RUN
from shelfledger.sources.dataset import Dataset, get_run_dates
from shelfledger.storage.tables import drafted_together
from shelfledger.storage.warehouse import Warehouse


def load_product_runs(
    dataset: Dataset, warehouse: Warehouse, start_date: dt.date, end_date: dt.date
) -> None:
    """Load the product dimension and the price fact for runs from ``start_date`` to ``end_date`` inclusive.

    Each run overwrites the prices for its own date. Product details written by a newer run are preserved.
    """
    run_dates = get_run_dates(
        dataset.responses(PRODUCT_FEED).filter(
            col("run_date").between(start_date, end_date)
        )
    )

    def load_tables(products: DataFrame) -> None:
        product_draft = warehouse.products.draft_upsert(
            star.product_rows(products), run_dates
        )
        price_draft = warehouse.prices.draft_replace_days(
            star.build_price_rows(products), run_dates
        )
        with drafted_together(warehouse.spark, [product_draft, price_draft]) as drafts:
            for run_date, draft in itertools.product(run_dates, drafts):
                draft.publish_next(f"run {run_date}")

    validated = dataset.judged(PRODUCT_FEED, run_dates)
    load_validated_records(
        warehouse,
        validated,
        PRODUCT_FEED,
        [PRODUCTS, PRICES],
        f"runs {start_date} to {end_date}",
        load_tables,
    )


def backfill_missed_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recover from an outage by publishing the latest run first, then backfilling the older ones.

    Returns each product with the source run of its details, its price row count and its latest price date.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(dataset, warehouse_dir, [PRODUCTS, PRICES])
    run_dates = dataset.run_dates(PRODUCT_FEED)
    for runs in (run_dates[-1:], run_dates[:-1]):
        if runs:
            load_product_runs(dataset, warehouse, runs[0], runs[-1])

    products = warehouse.products.read_with_source().select(
        "product_id",
        "name",
        "price",
        "brand_name",
        col(SOURCE_RUN).alias("source_run_date"),
    )
    price_history = (
        warehouse.prices.read()
        .groupBy("product_id")
        .agg(count("*").alias("price_rows"), F.max("date_id").alias("last_date_id"))
    )
    return products.join(price_history, "product_id", "left").fillna({"price_rows": 0})
