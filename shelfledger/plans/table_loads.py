"""Load individual warehouse tables from all raw responses, including those for unlisted products.

Each job opens the given warehouse folder, or seeds a new warehouse from the stored tables, and reads its table back
after loading. All jobs are idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from shelfledger.plans import star
from shelfledger.plans.setup import open_warehouse
from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    PRICES,
    PRODUCT_FEED,
    PRODUCTS,
    REVIEW_FEED,
    REVIEWS,
    SELLERS,
    SOURCE,
    Feed,
    TableSpec,
)
from shelfledger.session import run_concurrently
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import get_valid_records
from shelfledger.storage.warehouse import Warehouse

ALL_RUNS = "all runs"
_SNAPSHOT_LABEL_PREFIX = "snapshot of run"


def load_validated_records(
    warehouse: Warehouse,
    validated: DataFrame,
    feed: Feed,
    specs: Sequence[TableSpec],
    label: str,
    load: Callable[[DataFrame], object],
) -> None:
    """Pass valid records to ``load`` and upsert rejects into the reject table, parsing the input only once.

    The intermediate staging table is pruned to the columns required for ``specs`` and the reject table.
    """
    with warehouse.staging_folder() as staging:
        staged = staging.write_table(star.prepare_for_load(validated, feed, specs))
        upsert_rejects = partial(
            warehouse.rejects.upsert, star.reject_rows(staged), label
        )
        run_concurrently(
            warehouse.spark, upsert_rejects, partial(load, get_valid_records(staged))
        )


def load_product_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest document into the product dimension."""
    return _upsert_all_runs(
        Dataset(spark, data_dir),
        warehouse_dir,
        PRODUCT_FEED,
        PRODUCTS,
        star.product_rows,
    )


def load_seller_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each seller from the latest product document that references it."""
    return _upsert_all_runs(
        Dataset(spark, data_dir), warehouse_dir, PRODUCT_FEED, SELLERS, star.seller_rows
    )


def load_customer_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each review author from their most recently received review."""
    return _upsert_all_runs(
        Dataset(spark, data_dir),
        warehouse_dir,
        REVIEW_FEED,
        CUSTOMERS,
        star.customer_rows,
    )


def load_review_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each review, so updated ratings and thank counts overwrite old values."""
    return _upsert_all_runs(
        Dataset(spark, data_dir), warehouse_dir, REVIEW_FEED, REVIEWS, star.review_rows
    )


def upsert_partial_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert only the three price columns of the product dimension, leaving other columns unchanged."""

    def select_prices(products: DataFrame) -> DataFrame:
        return star.product_rows(products).select(
            "product_id", "price", "list_price", "original_price", SOURCE
        )

    return _upsert_all_runs(
        Dataset(spark, data_dir), warehouse_dir, PRODUCT_FEED, PRODUCTS, select_prices
    )


def load_date_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert missing run dates and review dates into the date dimension, leaving existing rows unchanged."""
    data = Dataset(spark, data_dir)
    dates = open_warehouse(data, warehouse_dir, [DATES]).dates
    dates.insert_absent(
        star.build_date_rows(data.good(REVIEW_FEED), data.run_dates(PRODUCT_FEED)),
        ALL_RUNS,
        rewrite=True,
    )
    return dates.read()


def load_price_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each run date's price rows with that run's latest reading per product; other dates are unchanged.

    Responses for the latest run may still be arriving, so that run is read and loaded again at the end.
    """
    data = Dataset(spark, data_dir)
    warehouse = open_warehouse(data, warehouse_dir, [PRICES])
    run_dates = data.run_dates(PRODUCT_FEED)

    def load_runs(runs: list[dt.date], label: str) -> None:
        def replace_days(products: DataFrame) -> None:
            warehouse.prices.replace_days(star.build_price_rows(products), runs, label)

        load_validated_records(
            warehouse,
            data.judged(PRODUCT_FEED, runs),
            PRODUCT_FEED,
            [PRICES],
            label,
            replace_days,
        )

    load_runs(run_dates, ALL_RUNS)
    load_runs(run_dates[-1:], "newest run")
    return warehouse.prices.read()


def versioned_customer_snapshots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a customer dimension snapshot for each run that lacks one, and return all snapshots.

    Snapshots are numbered from 1 in publish order; version 0 holds the table's initial rows.
    Intermediate versions published by other jobs or compactions are excluded from the numbering.
    """
    data = Dataset(spark, data_dir)
    customers = open_warehouse(data, warehouse_dir, [CUSTOMERS]).customers

    def get_snapshot_versions() -> dict[str, int]:
        versions = map(customers.version, customers.version_numbers())
        return {
            version.label: version.number
            for version in versions
            if version.label.startswith(_SNAPSHOT_LABEL_PREFIX)
        }

    published = get_snapshot_versions()
    if pending := [
        run
        for run in data.run_dates(REVIEW_FEED)
        if f"{_SNAPSHOT_LABEL_PREFIX} {run}" not in published
    ]:
        with customers.draft_upsert(
            star.customer_rows(data.good(REVIEW_FEED, pending)), pending
        ) as staged_write:
            for run in pending:
                staged_write.publish_next(f"{_SNAPSHOT_LABEL_PREFIX} {run}")
    version_numbers = [0, *get_snapshot_versions().values()]
    snapshot_index = array_position(lit(version_numbers), col("version")) - 1
    return customers.read_versions(version_numbers).withColumn(
        "version", snapshot_index.cast("int")
    )


def _upsert_all_runs(
    data: Dataset,
    warehouse_dir: str | None,
    feed: Feed,
    spec: TableSpec,
    to_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse = open_warehouse(data, warehouse_dir, [spec])
    table = warehouse.table(spec)

    def upsert_records(records: DataFrame) -> None:
        table.upsert(to_rows(records), ALL_RUNS)

    load_validated_records(
        warehouse, data.judged(feed), feed, [spec], ALL_RUNS, upsert_records
    )
    return table.read()
