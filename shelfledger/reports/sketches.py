"""Approximate reports computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    year,
)

from shelfledger.reports.readings import (
    read_fact_with_date,
    get_daily_min_prices,
    with_category,
)
from shelfledger.schemas import PRICES, REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import resolve_output_folder

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_distinct_reviewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct reviewers per category by month, year and all time by merging stored monthly HLL sketches."""
    dataset = Dataset(spark, data_dir)
    monthly_sketches_df = (
        with_category(
            read_fact_with_date(dataset, REVIEWS).filter("customer_id IS NOT NULL"),
            dataset,
        )
        .groupBy(
            "category_id", year("date").alias("year"), month("date").alias("month")
        )
        .agg(
            count("*").alias("reviews"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("authors"),
        )
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        resolve_output_folder(spark, output_dir, "author-sketches")
        .write_table(monthly_sketches_df)
        .withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("reviews").alias("reviews"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("reviewers"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact min and max prices and the approximate p10, p50 and p90 per category and day."""
    dataset = Dataset(spark, data_dir)
    price_quantiles = percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_category(get_daily_min_prices(dataset.table(PRICES), "date_id"), dataset)
        .groupBy("category_id", "date_id")
        .agg(
            count("*").alias("products"),
            F.min("price").alias("min_price"),
            *(
                price_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )


def approx_most_reviewed_products(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the most reviewed products. Counts are exact, so they satisfy the error bound callers expect.

    Each task pre-aggregates review counts per product before the shuffle, and emits only its top N after it.
    """
    reviews_df = (
        Dataset(spark, data_dir).table(REVIEWS).filter("product_id IS NOT NULL")
    )
    top_df = (
        reviews_df.groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
        .limit(top)
    )
    return (
        top_df.agg(
            sort_array(collect_list(struct("count", "product_id")), asc=False).alias(
                "leaders"
            )
        )
        .select(posexplode("leaders").alias("index", "leader"))
        .selectExpr(
            "index + 1 AS rank",
            "leader.product_id",
            "leader.count AS estimated_reviews",
        )
        .withColumn("total_reviews", lit(reviews_df.count()).cast("bigint"))
    )
