"""Alerts for products whose price has dropped significantly since the previous fetch."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, when

from shelfledger.operators.keyed import union_all
from shelfledger.operators.sequences import with_previous_row
from shelfledger.schemas import BIGINT, DATE, DOUBLE, PRODUCT_FEED, TableSpec, struct_of
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import parse_valid_records
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import materialize, create_scratch_folder
from shelfledger.storage.tables import DELETED, publish_in_order
from shelfledger.streaming.jobs import StreamJob
from shelfledger.streaming.replay import create_landing_dataset, replay

OBSERVATIONS = TableSpec(
    "price_observations",
    struct_of(fetch_id=BIGINT, product_id=BIGINT, run_date=DATE, price=DOUBLE),
    key=("fetch_id",),
)

ALERTS = TableSpec(
    "price_drop_alerts",
    struct_of(
        fetch_id=BIGINT,
        product_id=BIGINT,
        run_date=DATE,
        price=DOUBLE,
        previous_price=DOUBLE,
        previous_run_date=DATE,
    ),
    key=("fetch_id",),
)


class PriceDropAlerts(StreamJob):
    """Compares each observed price with the product's previous price, ordered by run date and fetch ID.

    A late-arriving observation is inserted into that order, so it can create, update or delete the alert for the
    next observation. All other alerts are unaffected.
    """

    name = "price_drop_alerts"
    feeds = (PRODUCT_FEED,)

    def __init__(
        self, landing: Dataset, output: Location, drop_percent: int = 10
    ) -> None:
        super().__init__(landing, output)
        self.observations = self.state_table(OBSERVATIONS, "product_id")
        self.alerts = self.table(ALERTS)
        self._ratio = Fraction(100 - drop_percent, 100)

    def transform(self, responses: DataFrame) -> DataFrame:
        return (
            parse_valid_records(responses, PRODUCT_FEED)
            .filter("price > 0")
            .select(OBSERVATIONS.columns)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        # Commit alerts first: a retried batch recomputes them only while its observations are still uncommitted.
        writes = [
            self.alerts.draft_upsert(self._changed_alerts(batch_df)),
            self.observations.draft_upsert(batch_df),
        ]
        publish_in_order(self.spark, writes, label)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _changed_alerts(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self.observations.read_matching(batch_df)
        history_df = (
            union_all(
                [
                    existing_df.withColumn("is_new", lit(False)),
                    batch_df.withColumn("is_new", lit(True)),
                ]
            )
            .groupBy(OBSERVATIONS.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        is_price_drop = self._ratio.denominator * col(
            "price"
        ) <= self._ratio.numerator * col("previous.price")
        return (
            with_previous_row(
                history_df,
                ["product_id"],
                ["run_date", "fetch_id"],
                ["price", "run_date", "is_new"],
            )
            .filter(
                when(col("is_new"), is_price_drop).otherwise(col("previous.is_new"))
            )
            .select(
                *OBSERVATIONS.columns,
                col("previous.price").alias("previous_price"),
                col("previous.run_date").alias("previous_run_date"),
                (~is_price_drop).alias(DELETED),
            )
        )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay product responses and return the fetches priced at least 10% below the previous fetch."""
    archive = Dataset(spark, data_dir)
    job = PriceDropAlerts(
        create_landing_dataset(archive),
        create_scratch_folder(spark, PriceDropAlerts.name),
    )
    replay(archive, job)
    return job.read()
