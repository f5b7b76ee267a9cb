"""Reports on sales and stock, derived from daily snapshots of the cumulative sales counter and the stock level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    desc,
    lag,
    lead,
    max_by,
    when,
)

from shelfledger.functions.calendar import week_start
from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import top_n_per_key
from shelfledger.reports.readings import (
    get_daily_product_metrics,
    product_history_window,
    join_dimension,
    with_category,
)
from shelfledger.schemas import PRODUCTS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize


def compute_sales_deltas(daily_df: DataFrame) -> DataFrame:
    """Compute the ``units`` sold and ``days_covered`` between a product's consecutive non-null counter values.

    Each product's first observation is dropped. ``counter_fell`` flags a counter reset, for which ``units`` is null.
    """
    counter = col("counter")
    previous_counter = lag("counter").over(product_history_window())
    delta_columns = {
        "days_covered": date_diff("date", lag("date").over(product_history_window())),
        "counter_fell": counter < previous_counter,
        "units": when(counter >= previous_counter, counter - previous_counter),
    }
    return (
        daily_df.filter("counter IS NOT NULL")
        .withColumns(delta_columns)
        .filter("days_covered IS NOT NULL")
    )


def daily_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units sold and revenue per product and day from sales counter deltas."""
    deltas_df = compute_sales_deltas(
        get_daily_product_metrics(Dataset(spark, data_dir))
    )
    return deltas_df.selectExpr(
        "product_id",
        "date",
        "days_covered",
        "counter_fell",
        "units",
        "units * price AS revenue",
    )


def weekly_top_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the best-selling products per category and week, with their share of the category's units."""
    dataset = Dataset(spark, data_dir)
    weekly_df = (
        compute_sales_deltas(get_daily_product_metrics(dataset))
        .filter("units > 0")
        .groupBy("product_id", week_start(col("date")).alias("week_start"))
        .agg(F.sum("units").alias("units"))
    )
    sales_df = materialize(with_category(weekly_df, dataset))
    group_keys = ["week_start", "category_id"]
    top_df = top_n_per_key(sales_df, group_keys, [desc("units"), "product_id"], top)
    totals_df = sales_df.groupBy(group_keys).agg(F.sum("units").alias("market_units"))
    return join_dimension(
        lookup(top_df, totals_df, group_keys, match_nulls=True),
        dataset,
        PRODUCTS,
        "name",
    ).selectExpr(
        *group_keys,
        "rank",
        "product_id",
        "name",
        "units",
        "units / market_units AS unit_share",
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive out-of-stock observations, with its restock date and quantity."""
    daily_df = get_daily_product_metrics(Dataset(spark, data_dir)).filter(
        "stock IS NOT NULL"
    )
    window_columns = {
        "days_in_stock": count_if(col("stock") > 0).over(product_history_window()),
        "next_date": lead("date").over(product_history_window()),
        "next_stock": lead("stock").over(product_history_window()),
    }
    return (
        daily_df.withColumns(window_columns)
        .filter("stock <= 0")
        .groupBy("product_id", "days_in_stock")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("observed_days"),
            max_by("next_date", "date").alias("restocked_on"),
            max_by("next_stock", "date").alias("restocked_qty"),
        )
        .drop("days_in_stock")
    )
