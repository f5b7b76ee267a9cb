"""Identify dates in the price history that need to be reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    sequence,
    when,
)

from shelfledger.functions.calendar import date_from_id
from shelfledger.schemas import PRICES
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize

LOOKBACK_DAYS = 7

# A day is "doubled" at this many rows per product or more, and "incomplete" below this fraction of usual_products.
DOUBLED_THRESHOLD = 1.5
INCOMPLETE_THRESHOLD = 0.75


def price_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day in the price history's date range as ``ok``, ``missing``, ``incomplete`` or ``doubled``.

    The baseline, ``usual_products``, is the maximum daily product count over the preceding week. Dates come from the
    price fact's own ``date_id``, because a failed run also leaves a gap in the date dimension.
    """
    daily_counts = materialize(
        Dataset(spark, data_dir)
        .table(PRICES)
        .filter("product_id IS NOT NULL")
        .groupBy("date_id")
        .agg(
            count("*").alias("readings"), count_distinct("product_id").alias("products")
        )
    )
    daily_counts = daily_counts.select(
        date_from_id(col("date_id")).alias("date"), "readings", "products"
    ).filter("date IS NOT NULL")
    date_spine = daily_counts.agg(
        sequence(F.min("date"), F.max("date")).alias("span")
    ).select(explode("span").alias("date"))
    following_week = sequence(date_add("date", 1), date_add("date", LOOKBACK_DAYS))
    baseline = (
        daily_counts.withColumn("date", explode(following_week))
        .groupBy("date")
        .agg(F.max("products"))
    )
    state = (
        when(col("readings") == 0, "missing")
        .when(
            col("products") < INCOMPLETE_THRESHOLD * col("usual_products"), "incomplete"
        )
        .when(col("readings") >= DOUBLED_THRESHOLD * col("products"), "doubled")
        .otherwise("ok")
    )
    coverage = date_spine.join(daily_counts, "date", "left").join(
        baseline.toDF("date", "usual_products"), "date", "left"
    )
    return coverage.fillna(0, ["readings", "products"]).withColumn("state", state)
