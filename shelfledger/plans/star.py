"""Transform valid records into rows for the warehouse's star schema.

Each row carries the ``_source`` of its record. Tables use it to resolve duplicate keys, which makes loads idempotent
and order-independent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    struct,
    to_date,
    to_json,
    when,
)

from shelfledger.functions.calendar import date_dimension_columns, date_id
from shelfledger.operators.keyed import latest_per_key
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
    SOURCE,
    SOURCE_TYPE,
    WAREHOUSE_TABLES,
    Feed,
    TableSpec,
)
from shelfledger.sources.documents import get_rejected_records

_AUTHOR_COLUMNS = [
    "author_id",
    "author_name",
    "author_fullname",
    "author_region",
    "author_created_time",
]

# The entity embedded in each feed's records, and its columns. The first column is its id.
_EMBEDDED_ENTITIES = {
    PRODUCT_FEED: ("seller", SELLERS.columns),
    REVIEW_FEED: ("author", _AUTHOR_COLUMNS),
}

# Input columns each table needs in addition to those it maps directly by name.
_EXTRA_INPUT_COLUMNS = {
    CUSTOMERS: _AUTHOR_COLUMNS,
    DATES: ["created_at"],
    REVIEWS: ["created_at"],
}


def prepare_for_load(
    validated: DataFrame, feed: Feed, specs: Sequence[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Prune validated records to the columns required by the reject table and the given tables.

    A seller or author with attributes but no id is marked as a reject under the ``seller`` or ``author`` feed. The
    parent product or review remains valid.
    """
    if feed in _EMBEDDED_ENTITIES:
        entity, (id_column, *attributes) = _EMBEDDED_ENTITIES[feed]
        has_attributes = " OR ".join(f"{name} IS NOT NULL" for name in attributes)
        is_missing_id = expr(f"is_good AND {id_column} IS NULL AND ({has_attributes})")
        reject_columns = {
            "feed": lit(entity),
            "reason": lit("null_id"),
            "raw_text": to_json(struct(*attributes)),
        }
        validated = validated.withColumns(
            {
                name: when(is_missing_id, value).otherwise(col(name))
                for name, value in reject_columns.items()
            }
        )
    required = {"is_good", "requested_id", "page"}
    required.update(
        name
        for spec in (REJECTS, *specs)
        for name in spec.columns + _EXTRA_INPUT_COLUMNS.get(spec, [])
    )
    return validated.drop(*(name for name in validated.columns if name not in required))


def column_expressions(spec: TableSpec) -> dict[str, Column]:
    """Map each table column to an expression over a product or review record. Most map directly by name."""
    derived = {}
    if spec == PRICES:
        derived = {"date_id": date_id(col("run_date"))}
    elif spec == REVIEWS:
        derived = {"date_id": date_id(to_date("created_at"))}
    elif spec == CUSTOMERS:
        derived = dict(zip(spec.columns, map(col, _AUTHOR_COLUMNS), strict=True))
    return {
        name: derived[name] if name in derived else col(name) for name in spec.columns
    }


def product_rows(products: DataFrame) -> DataFrame:
    """Build one dimension row per product document, keyed by the id in the document body."""
    return _select_table_rows(PRODUCTS, products)


def seller_rows(products: DataFrame) -> DataFrame:
    """Extract the seller from each product document, skipping null ids."""
    return _select_table_rows(SELLERS, products).filter("seller_id IS NOT NULL")


def build_price_rows(products: DataFrame) -> DataFrame:
    """Build one price row per product document, dated by run date rather than processing time."""
    return _select_table_rows(PRICES, products)


def customer_rows(reviews: DataFrame) -> DataFrame:
    """Extract the author of each review as a customer row, skipping null ids."""
    return _select_table_rows(CUSTOMERS, reviews).filter("customer_id IS NOT NULL")


def review_rows(reviews: DataFrame) -> DataFrame:
    """Build one fact row per review, dated by its UTC creation date."""
    return _select_table_rows(REVIEWS, reviews)


def build_date_rows(
    reviews: DataFrame, run_dates: Collection[dt.date] = ()
) -> DataFrame:
    """Build each run's date dimension rows: its reviews' UTC dates, plus the run date if it is in ``run_dates``."""
    runs = reviews.sparkSession.range(1).select(
        explode(lit(list(run_dates)).cast("array<date>")).alias("run_date")
    )
    days = reviews.selectExpr("run_date", "to_date(created_at) AS day").union(
        runs.select("run_date", "run_date")
    )
    days_per_run = (
        days.filter("day IS NOT NULL")
        .distinct()
        .selectExpr("*", "0L AS fetch_id", "0 AS position")
    )
    return days_per_run.select(
        *date_dimension_columns(col("day")), source_order_column()
    )


def reject_rows(records: DataFrame) -> DataFrame:
    """Build reject rows for invalid responses and records, and for sellers or authors with attributes but no id."""
    return get_rejected_records(records).select("*", source_order_column())


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key by source order, dropping the source column."""
    return latest_per_key(df, key, [SOURCE]).drop(SOURCE)


def source_order_column() -> Column:
    """Return the struct that orders records by run date, then fetch id, then position on the page."""
    return struct(*SOURCE_TYPE.fieldNames()).alias(SOURCE)


def _select_table_rows(spec: TableSpec, records: DataFrame) -> DataFrame:
    return records.select(
        *(value.alias(name) for name, value in column_expressions(spec).items()),
        source_order_column(),
    )
