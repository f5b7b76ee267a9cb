"""Reports on product prices and price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    exp,
    explode,
    grouping,
    isnotnull,
    lag,
    lead,
    lit,
    ln,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfledger.functions.numbers import (
    all_not_null,
    is_finite,
    is_valid_price,
    valid_price_or_null,
)
from shelfledger.functions.text import normalize_for_matching
from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.operators.keyed import first_per_key
from shelfledger.operators.sequences import exact_median
from shelfledger.reports.readings import (
    read_fact_with_date,
    get_daily_min_prices,
    day_range_window,
    product_history_window,
    join_dimension,
    with_category,
)
from shelfledger.schemas import DATES, PRICES, PRODUCTS, DAILY_PRICE_KEY, SELLERS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize

CATALOG_DATE = dt.date(2024, 11, 20)


def brand_weekday_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and stock per brand and weekday, dropping duplicate rows and treating negative stock as zero."""
    data = Dataset(spark, data_dir)
    observations = join_dimension(
        data.table(PRICES).filter("product_id IS NOT NULL").distinct(),
        data,
        DATES,
        "weekday",
    )
    stock = when(col("stock_qty") < 0, 0).otherwise(col("stock_qty")).cast("double")
    product_stats = observations.groupBy("product_id", "weekday").agg(
        count("*").alias("readings"),
        F.min(valid_price_or_null()).alias("min_price"),
        F.max(valid_price_or_null()).alias("max_price"),
        F.sum(valid_price_or_null()).alias("price_total"),
        count(valid_price_or_null()).alias("priced"),
        F.sum(stock).alias("stock_total"),
        count(stock).alias("stocked"),
    )
    return (
        join_dimension(product_stats, data, PRODUCTS, "brand_name")
        .groupBy("brand_name", "weekday")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("products"),
            F.min("min_price").alias("min_price"),
            try_divide(F.sum("price_total"), F.sum("priced")).alias("avg_price"),
            F.max("max_price").alias("max_price"),
            try_divide(F.sum("stock_total"), F.sum("stocked")).alias("avg_stock"),
        )
    )


def catalog_as_of_date(
    spark: SparkSession, data_dir: str, as_of: dt.date = CATALOG_DATE
) -> DataFrame:
    """Return each product's latest offer on or before ``as_of``, breaking ties by lowest price."""
    data = Dataset(spark, data_dir)
    offers = read_fact_with_date(data, PRICES).filter(
        isnotnull("product_id") & is_valid_price("price") & (col("date") <= as_of)
    )
    sort_order = [
        desc("date"),
        "price",
        asc_nulls_last("seller_id"),
        asc_nulls_last("stock_qty"),
    ]
    catalog = first_per_key(offers, ["product_id"], sort_order).select(
        "product_id",
        col("date").alias("observed_on"),
        date_diff(lit(as_of), "date").alias("age_days"),
        "price",
        "stock_qty",
        "seller_id",
    )
    return join_dimension(
        join_dimension(catalog, data, PRODUCTS, "name"), data, SELLERS, "seller_name"
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a product's daily minimum price, with the previous price and how many days it lasted."""
    daily_prices = get_daily_min_prices(
        read_fact_with_date(Dataset(spark, data_dir), PRICES), "date"
    ).withColumns(
        {
            "previous_date": lag("date").over(product_history_window()),
            "previous_price": lag("price").over(product_history_window()),
        }
    )
    return (
        daily_prices.filter("price IS DISTINCT FROM previous_price")
        .withColumn("price_ratio", col("price") / col("previous_price"))
        .withColumn(
            "days_held", date_diff("date", lag("date").over(product_history_window()))
        )
        .filter("previous_price IS NOT NULL")
    )


def filled_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily prices over each product's observed date range, with price age and a 7-day moving average."""
    daily_prices = get_daily_min_prices(
        read_fact_with_date(Dataset(spark, data_dir), PRICES), "date"
    )
    days_until_next = date_diff(lead("date").over(product_history_window()), "date")
    return (
        daily_prices.withColumn("oldest", zeroifnull(days_until_next - 1))
        .withColumn("age_days", explode(sequence(lit(0), "oldest")))
        .select(
            "product_id",
            date_add("date", "age_days").alias("date"),
            "price",
            "age_days",
        )
        .withColumn(
            "avg_price_7d",
            avg("price").over(product_history_window().rowsBetween(-6, 0)),
        )
    )


def misleading_price_cuts(
    spark: SparkSession, data_dir: str, look_back_days: int = 30
) -> DataFrame:
    """Find price cuts where the new price is still above the product's lowest price in the lookback window."""
    daily_prices = get_daily_min_prices(
        read_fact_with_date(Dataset(spark, data_dir), PRICES), "date"
    )
    cheapest_then_latest = struct(-col("price"), "date", "price")
    return (
        daily_prices.withColumn(
            "previous_price", lag("price").over(product_history_window())
        )
        .withColumn(
            "lowest",
            F.max(cheapest_then_latest).over(day_range_window(-look_back_days, -1)),
        )
        .filter("price < previous_price AND price > lowest.price")
        .withColumns(
            {"lowest_price": col("lowest.price"), "lowest_on": col("lowest.date")}
        )
        .drop("lowest")
    )


def discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up discount frequency and depth for each product's cheapest daily offer by brand, category and day."""
    data = Dataset(spark, data_dir)
    valid_prices = data.table(PRICES).filter(
        all_not_null(*DAILY_PRICE_KEY)
        & is_valid_price("price")
        & is_valid_price("list_price")
    )
    offers = first_per_key(valid_prices, DAILY_PRICE_KEY, ["price", "list_price"])
    price_ratio = col("price") / col("list_price")
    level = when(grouping("category_id") == 1, "day").when(
        grouping("brand_name") == 1, "category"
    )
    metrics = {
        "offers": count("*"),
        "discounted_offers": count_if(col("price") < col("list_price")),
        "avg_price_ratio": avg(price_ratio),
        "min_price_ratio": F.min(price_ratio),
    }
    group_cols = ["date_id", "category_id", "brand_name"]
    return (
        join_dimension(offers, data, PRODUCTS, "category_id", "brand_name")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.otherwise("brand").alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("date_id", "level", "category_id", "brand_name", *metrics)
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per category, starting at 100.

    Each link is the geometric mean of the price ratios of products priced on both of two successive days, so
    products entering or leaving the catalog do not affect it.
    """
    data = Dataset(spark, data_dir)
    log_ratios = get_daily_min_prices(data.table(PRICES), "date_id").withColumns(
        {
            "since": lag("date_id").over(product_history_window("date_id")),
            "log_ratio": ln("price")
            - ln(lag("price").over(product_history_window("date_id"))),
        }
    )
    category_window = Window.partitionBy("category_id").orderBy("date_id")
    previous_date_id = F.max("date_id").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = (
        with_category(log_ratios, data)
        .filter("category_id IS NOT NULL")
        .groupBy("category_id", "date_id", "since")
        .agg(count("*").alias("products"), F.sum("log_ratio").alias("log_ratio"))
        .withColumn("matched", col("since") == previous_date_id)
        .groupBy("category_id", "date_id")
        .agg(
            F.sum("products").alias("products"),
            F.sum(when(col("matched"), col("products")).otherwise(0)).alias(
                "matched_products"
            ),
            F.sum(when(col("matched"), col("log_ratio"))).alias("log_ratio"),
        )
    )
    mean_log_ratio = zeroifnull(try_divide("log_ratio", "matched_products"))
    index_cols = {
        "daily_ratio": exp(mean_log_ratio),
        "price_index": 100 * exp(F.sum(mean_log_ratio).over(category_window)),
    }
    return daily_totals.withColumns(index_cols).drop("log_ratio")


def same_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that share a name, ignoring case and whitespace, and attach each group's cheapest offer."""
    priced_products = (
        Dataset(spark, data_dir).table(PRODUCTS).filter(is_valid_price("price"))
    )
    normalized_products = materialize(
        priced_products.select(
            "product_id",
            normalize_for_matching(col("name")).alias("match_name"),
            "price",
        )
    )
    return with_cheapest_offer(
        normalized_products.filter("match_name IS NOT NULL"), "match_name"
    )


def with_cheapest_offer(products: DataFrame, group_col: str) -> DataFrame:
    """Return products in groups of two or more, each with its group's size and cheapest priced member."""
    cheapest_first = when(isnotnull("price"), struct("price", "product_id"))
    return with_group_aggregates(
        products,
        [group_col],
        count("*").alias("offers"),
        min_by("product_id", cheapest_first).alias("cheapest_product_id"),
        F.min("price").alias("cheapest_price"),
    ).filter("offers > 1")


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find prices that are non-positive, or more than ``factor`` times above or below the product's exact median."""
    prices = (
        Dataset(spark, data_dir)
        .table(PRICES)
        .filter(all_not_null(*DAILY_PRICE_KEY) & is_finite("price"))
    )
    observations = materialize(
        prices.groupBy(*DAILY_PRICE_KEY, "price").agg(count("*").alias("source_rows"))
    )
    medians = exact_median(observations.filter("price > 0"), ["product_id"], "price")
    price, median = col("price"), col("median")
    reason = (
        when(price <= 0, "not_positive")
        .when(factor * price < median, "too_low")
        .when(price > factor * median, "too_high")
    )
    return (
        lookup(observations, medians, "product_id", "inner")
        .select(
            *DAILY_PRICE_KEY,
            "price",
            median.alias("median_price"),
            reason.alias("reason"),
            "source_rows",
        )
        .filter("reason IS NOT NULL")
    )
