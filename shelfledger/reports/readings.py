"""Reporting helpers that join facts to the date dimension and aggregate them to one row per product and day.

Aggregation happens before any shuffle by product. Each product's row count is then bounded by the number of days,
so windows partitioned by product are safe even on skewed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from shelfledger.functions.numbers import (
    all_not_null,
    is_valid_price,
    valid_price_or_null,
)
from shelfledger.operators.joins import lookup
from shelfledger.schemas import DATES, PRICES, PRODUCTS, TableSpec
from shelfledger.sources.dataset import Dataset


def join_dimension(
    df: DataFrame, data: Dataset, dimension: TableSpec, *columns: str
) -> DataFrame:
    """Left join the given dimension columns onto ``df``; they are null for unmatched rows."""
    return lookup(
        df, data.table(dimension).select(*dimension.key, *columns), dimension.key
    )


def with_category(df: DataFrame, data: Dataset) -> DataFrame:
    return join_dimension(df, data, PRODUCTS, "category_id")


def read_fact_with_date(data: Dataset, fact: TableSpec) -> DataFrame:
    """Read fact rows that have a non-null ``date`` in the date dimension. Filtering on it prunes fact partitions."""
    return data.table(fact).join(
        data.table(DATES).select("date_id", "date").filter("date IS NOT NULL"),
        "date_id",
    )


def get_daily_product_metrics(data: Dataset) -> DataFrame:
    """Return the minimum valid ``price``, maximum sales ``counter`` and minimum ``stock`` per product and ``date``."""
    return (
        read_fact_with_date(data, PRICES)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", "date")
        .agg(
            F.min(valid_price_or_null()).alias("price"),
            F.max("quantity_sold").alias("counter"),
            F.min("stock_qty").alias("stock"),
        )
    )


def get_daily_min_prices(prices: DataFrame, date_col: str) -> DataFrame:
    """Return the minimum positive, finite ``price`` per product and ``date_col``, omitting days without one."""
    valid_prices = prices.filter(
        all_not_null("product_id", date_col) & is_valid_price("price")
    )
    return valid_prices.groupBy("product_id", date_col).agg(
        F.min("price").alias("price")
    )


def product_history_window(date_col: str = "date") -> WindowSpec:
    """Return a window partitioned by product and ordered by ``date_col``."""
    return Window.partitionBy("product_id").orderBy(date_col)


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-product window of ``start`` to ``end`` days from the current row; negative offsets look back."""
    return (
        Window.partitionBy("product_id")
        .orderBy(unix_date("date"))
        .rangeBetween(start, end)
    )
