"""Reports on product rankings in the shop's listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, when

from shelfledger.operators.joins import lookup
from shelfledger.schemas import LISTING_FEED, LISTING_PAGE_SIZE
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize


def listing_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's rank change in a listing as ``entered``, ``left``, ``up``, ``down`` or ``same``.

    Each run is compared with the listing's previous non-empty run.
    """
    listing_rank = (col("page").cast("bigint") - 1) * LISTING_PAGE_SIZE + col(
        "position"
    )
    entries = (
        Dataset(spark, data_dir)
        .good(LISTING_FEED)
        .withColumnRenamed("requested_id", "listing_id")
    )
    run_key = ["listing_id", "run_date"]
    entry_key = ["listing_id", "run_date", "product_id"]
    ranks = materialize(
        entries.groupBy(entry_key).agg(F.min(listing_rank).alias("rank"))
    )

    run_window = Window.partitionBy("listing_id").orderBy("run_date")
    adjacent_run_cols = {
        "last_run": lag("run_date").over(run_window),
        "next_run": lead("run_date").over(run_window),
    }
    ranks_with_runs = lookup(
        ranks, ranks.select(run_key).distinct().withColumns(adjacent_run_cols), run_key
    )
    current_ranks = ranks_with_runs.filter("last_run IS NOT NULL").select(
        *entry_key, "rank"
    )
    previous_ranks = ranks_with_runs.filter("next_run IS NOT NULL").selectExpr(
        "listing_id", "next_run AS run_date", "product_id", "rank AS previous_rank"
    )
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("rank"), "left")
        .when(col("rank") < col("previous_rank"), "up")
        .when(col("rank") > col("previous_rank"), "down")
        .otherwise("same")
    )
    return current_ranks.join(previous_ranks, entry_key, "full").withColumn(
        "movement", movement
    )
