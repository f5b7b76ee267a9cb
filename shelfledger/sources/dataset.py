"""Read the tables in a data folder with their declared schemas."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    PRICES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    WAREHOUSE_TABLES,
    Feed,
    TableSpec,
)
from shelfledger.sources.documents import parse_valid_records, judge_records
from shelfledger.storage.database import Database
from shelfledger.storage.locations import Location
from shelfledger.storage.warehouse import Warehouse

_STORED_TABLE_NAMES = {
    PRODUCTS.name: "stored_products",
    SELLERS.name: "stored_sellers",
    CUSTOMERS.name: "stored_customers",
    DATES.name: "stored_dates",
    PRICES.name: "stored_prices",
    REVIEWS.name: "stored_reviews",
}

# Session config key for the number of partitions to repartition into before parsing text. Useful for tables with fewer
# row groups than the cluster has cores. If unset, text is parsed in the scan tasks, without a shuffle.
PARSING_TASKS_KEY = "spark.shelfledger.parsingTasks"

DATABASE_FILE = "database.json"


class Dataset:
    """A folder containing ``<feed>_responses.parquet`` and the warehouse tables.

    Tables come from a loaded warehouse, the database configured in ``database.json``, or ``stored_<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.root = Location(spark, folder)

    def feed_location(self, feed: Feed) -> Location:
        return self.root / f"{feed.table}.parquet"

    def stored_location(self, spec: TableSpec) -> Location:
        return self.root / f"{_STORED_TABLE_NAMES[spec.name]}.parquet"

    def has_files(self, spec: TableSpec) -> bool:
        """Return whether the warehouse table is stored as files in this folder."""
        return (self.root / spec.name).exists() or self.stored_location(spec).exists()

    def responses(
        self, feed: Feed, run_dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Read raw responses, optionally filtered to ``run_dates``. A feed may be partitioned by ``run_date``."""
        df = self.spark.read.schema(feed.schema).parquet(self.feed_location(feed).uri)
        return (
            df
            if run_dates is None
            else df.filter(col("run_date").isin(list(run_dates)))
        )

    def response_stream(
        self, feed: Feed, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream raw responses as files arrive, regardless of file age."""
        # Partition columns come last, and the stream's schema must match that order even if the folder is still empty.
        schema = StructType(
            sorted(feed.schema, key=lambda field: field.name == "run_date")
        )
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.feed_location(feed).uri)

    def responses_to_parse(
        self, feed: Feed, run_dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Read raw responses, repartitioned for parsing if ``PARSING_TASKS_KEY`` is set."""
        return _repartition_for_parsing(self.responses(feed, run_dates))

    def judged(
        self, feed: Feed, run_dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Return every record in a feed with either its typed fields or a reject reason."""
        return judge_records(self.responses_to_parse(feed, run_dates), feed)

    def good(
        self, feed: Feed, run_dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Return the valid records in a feed."""
        return parse_valid_records(self.responses_to_parse(feed, run_dates), feed)

    def run_dates(self, feed: Feed) -> list[dt.date]:
        return get_run_dates(self.responses(feed))

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a warehouse table's latest file version, falling back to the database, then the stored Parquet table."""
        if (self.root / spec.name).exists():
            return Warehouse(self.spark, self.root.uri).table(spec).read()
        if (settings_file := self.root / DATABASE_FILE).exists():
            return Database(self.spark, **json.loads(settings_file.read_text())).read(
                spec
            )
        return self.spark.read.schema(spec.schema).parquet(
            self.stored_location(spec).uri
        )

    def table_to_parse(self, spec: TableSpec) -> DataFrame:
        """Read a warehouse table, repartitioned for text parsing if ``PARSING_TASKS_KEY`` is set."""
        return _repartition_for_parsing(self.table(spec))

    def create_views(self) -> None:
        """Register the current version of each of the six warehouse tables as a temp view with the same name."""
        for spec in WAREHOUSE_TABLES:
            self.table(spec).createOrReplaceTempView(spec.name)


def get_run_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct run dates in ascending order. There is at most one per calendar day."""
    return sorted(
        run_date for (run_date,) in df.select("run_date").distinct().collect()
    )


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    num_partitions = df.sparkSession.conf.get(PARSING_TASKS_KEY, None)
    return df.repartition(int(num_partitions)) if num_partitions else df
