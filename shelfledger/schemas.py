"""Schemas for the shop's documents, the raw response feeds and the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LISTING_ENTRY_SCHEMA = struct_of(id=BIGINT)

PRODUCT_SCHEMA = struct_of(
    id=BIGINT,
    name=STRING,
    price=DOUBLE,
    list_price=DOUBLE,
    original_price=DOUBLE,
    description=STRING,
    categories=struct_of(id=BIGINT, name=STRING),
    brand=struct_of(name=STRING),
    stock_item=struct_of(qty=BIGINT),
    quantity_sold=BIGINT,
    current_seller=struct_of(
        id=BIGINT, link=STRING, logo=STRING, name=STRING, store_id=BIGINT
    ),
)

REVIEW_SCHEMA = struct_of(
    id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    seller=struct_of(id=BIGINT),
    rating=BIGINT,
    thank_count=BIGINT,
    created_at=BIGINT,
    created_by=struct_of(
        id=BIGINT, name=STRING, full_name=STRING, region=STRING, created_time=BIGINT
    ),
)


@dataclass(frozen=True)
class Feed:
    """A shop endpoint, with the id column of the requested entity (``subject``) and its record schema (``shape``)."""

    name: str
    subject: str
    shape: StructType
    paged: bool

    @property
    def table(self) -> str:
        return f"{self.name}_responses"

    @property
    def collection(self) -> list[str]:
        """Key columns that identify a requested entity within a run."""
        return ["run_date", self.subject]

    @property
    def request(self) -> list[str]:
        """Key columns that identify a request."""
        return [*self.collection, "page"] if self.paged else self.collection

    @property
    def schema(self) -> StructType:
        """Schema of a raw response. Rows with the same ``fetch_id`` are duplicates."""
        request_fields = (
            {self.subject: BIGINT, "page": INT}
            if self.paged
            else {self.subject: BIGINT}
        )
        return struct_of(
            fetch_id=BIGINT,
            run_date=DATE,
            landed_at=TIMESTAMP,
            **request_fields,
            status_code=INT,
            body=STRING,
        )


LISTING_FEED = Feed("listing", "listing_id", LISTING_ENTRY_SCHEMA, paged=True)
PRODUCT_FEED = Feed("product", "product_id", PRODUCT_SCHEMA, paged=False)
REVIEW_FEED = Feed("review", "product_id", REVIEW_SCHEMA, paged=True)
FEEDS = (LISTING_FEED, PRODUCT_FEED, REVIEW_FEED)

# Per-request crawl metadata, recorded alongside the raw response columns.
CRAWL_METADATA_SCHEMA = struct_of(
    attempt=INT, lane=INT, batch=BIGINT, paused_seconds=DOUBLE, error=STRING
)

# Number of entries on a full listing page.
LISTING_PAGE_SIZE = 40


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key. Key columns are non-null and unique in combination."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


PRODUCTS = TableSpec(
    "dim_products",
    struct_of(
        product_id=BIGINT,
        name=STRING,
        price=DOUBLE,
        list_price=DOUBLE,
        original_price=DOUBLE,
        description=STRING,
        category_id=BIGINT,
        brand_name=STRING,
        category_name=STRING,
    ),
    key=("product_id",),
)

SELLERS = TableSpec(
    "dim_sellers",
    struct_of(
        seller_id=BIGINT,
        seller_link=STRING,
        seller_logo=STRING,
        seller_name=STRING,
        store_id=BIGINT,
    ),
    key=("seller_id",),
)

CUSTOMERS = TableSpec(
    "dim_customers",
    struct_of(
        customer_id=BIGINT,
        name=STRING,
        fullname=STRING,
        region=STRING,
        created_time=TIMESTAMP,
    ),
    key=("customer_id",),
)

DATES = TableSpec(
    "dim_date",
    struct_of(
        date_id=BIGINT,
        date=DATE,
        year=INT,
        month=INT,
        day=INT,
        weekday=STRING,
        day_of_week=INT,
        week_of_year=INT,
        quarter=INT,
        is_weekend=BOOLEAN,
    ),
    key=("date_id",),
)

PRICES = TableSpec(
    "fact_daily_products_prices",
    struct_of(
        product_id=BIGINT,
        price=DOUBLE,
        list_price=DOUBLE,
        original_price=DOUBLE,
        stock_qty=BIGINT,
        quantity_sold=BIGINT,
        seller_id=BIGINT,
        date_id=BIGINT,
    ),
)

REVIEWS = TableSpec(
    "fact_reviews",
    struct_of(
        review_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        seller_id=BIGINT,
        rating=BIGINT,
        thank_count=BIGINT,
        date_id=BIGINT,
    ),
    key=("review_id",),
)

DIMENSIONS = (PRODUCTS, SELLERS, CUSTOMERS, DATES)
FACTS = (PRICES, REVIEWS)
WAREHOUSE_TABLES = DIMENSIONS + FACTS

# The price history has no primary key, but every load writes one row per product and day.
DAILY_PRICE_KEY = ("product_id", "date_id")

# Lineage column identifying a loaded row's source record. A greater value is more recent, regardless of arrival order.
SOURCE = "_source"
SOURCE_TYPE = struct_of(run_date=DATE, fetch_id=BIGINT, position=INT)
SOURCE_RUN = f"{SOURCE}.run_date"

REJECTS = TableSpec(
    "rejected_records",
    struct_of(
        feed=STRING,
        fetch_id=BIGINT,
        position=INT,
        run_date=DATE,
        reason=STRING,
        raw_text=STRING,
    ),
    key=("feed", "fetch_id", "position"),
)
