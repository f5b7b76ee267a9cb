"""Reports on reviews and reviewers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from shelfledger.functions.calendar import (
    date_id,
    is_weekend,
    to_local_date,
    month_index,
)
from shelfledger.functions.numbers import (
    STAR_RATINGS,
    is_valid_rating,
    valid_rating_or_null,
)
from shelfledger.functions.text import normalize_for_matching
from shelfledger.operators.joins import as_of_lookup, lookup, with_group_aggregates
from shelfledger.plans import star
from shelfledger.reports.readings import (
    read_fact_with_date,
    get_daily_min_prices,
    day_range_window,
    with_category,
)
from shelfledger.schemas import CUSTOMERS, PRICES, PRODUCTS, REVIEW_FEED, REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize

TIME_ZONES = ("UTC", "Asia/Ho_Chi_Minh", "America/New_York")


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's star counts, mean rating, exact median rating and most-thanked review."""
    dataset = Dataset(spark, data_dir)
    star_counts = {
        f"stars_{rating}": count_if(col("rating") == rating) for rating in STAR_RATINGS
    }
    counts = {
        "reviews": F.count("*"),
        **star_counts,
        "unrated": F.count("*") - F.count(valid_rating_or_null()),
    }
    top_review_sort_key = struct(zeroifnull("thank_count"), bitwise_not("review_id"))
    summary_df = (
        dataset.table(REVIEWS)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            avg(valid_rating_or_null()).alias("avg_rating"),
            _median_stars(list(star_counts.values())).alias("median_rating"),
            max_by("review_id", top_review_sort_key).alias("top_review_id"),
        )
    )
    return (
        dataset.table(PRODUCTS)
        .select("product_id")
        .join(summary_df, "product_id", "full")
        .fillna(0, list(counts))
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly, rolling three-calendar-month and cumulative mean ratings."""
    monthly_df = (
        read_fact_with_date(Dataset(spark, data_dir), REVIEWS)
        .filter(isnotnull("product_id") & is_valid_rating())
        .groupBy("product_id", trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )
    cumulative_window = Window.partitionBy("product_id").orderBy(
        month_index(col("month_start"))
    )
    rolling_window = cumulative_window.rangeBetween(-2, 0)
    trend_columns = {
        "avg_rating": col("stars") / col("reviews"),
        "avg_rating_3m": F.sum("stars").over(rolling_window)
        / F.sum("reviews").over(rolling_window),
        "reviews_to_date": F.sum("reviews").over(cumulative_window),
        "avg_rating_to_date": F.sum("stars").over(cumulative_window)
        / F.sum("reviews").over(cumulative_window),
    }
    return monthly_df.withColumns(trend_columns).drop("stars")


def price_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its product's last known price as of the review date."""
    dataset = Dataset(spark, data_dir)
    prices_df = get_daily_min_prices(dataset.table(PRICES), "date_id")
    price_history_df = prices_df.selectExpr(
        "product_id", "date_id", "date_id AS price_date_id", "price"
    )
    reviews_df = dataset.table(REVIEWS).select(
        "review_id", "product_id", "date_id", "rating"
    )
    return as_of_lookup(reviews_df, price_history_df, "product_id", "date_id")


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by signup month and count active reviewers for each month since signup."""
    dataset = Dataset(spark, data_dir)
    cohort_month = trunc(to_date("created_time"), "month").alias("cohort_month")
    members_df = (
        dataset.table(CUSTOMERS)
        .filter("created_time IS NOT NULL")
        .select("customer_id", cohort_month)
    )
    active_months_df = (
        read_fact_with_date(dataset, REVIEWS)
        .groupBy("customer_id", month_index(col("date")).alias("month"))
        .count()
    )
    activity_df = (
        lookup(active_months_df, members_df, "customer_id", "inner")
        .withColumn("months_since", col("month") - month_index(col("cohort_month")))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("reviews"))
    )
    cohort_sizes_df = members_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return activity_df.join(cohort_sizes_df, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "reviews",
        "active_customers / cohort_size AS active_share",
    )


def region_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews and ratings by region and category. A ``lift`` above 1 means the region favours it."""
    dataset = Dataset(spark, data_dir)
    per_customer_df = (
        with_category(dataset.table(REVIEWS).filter(is_valid_rating()), dataset)
        .groupBy("customer_id", "category_id")
        .agg(F.count("*").alias("written"), F.sum("rating").alias("stars"))
    )
    regions_df = dataset.table(CUSTOMERS).select(
        "customer_id", normalize_for_matching(col("region")).alias("region")
    )
    stats_df = materialize(
        lookup(per_customer_df, regions_df, "customer_id")
        .groupBy("region", "category_id")
        .agg(
            F.sum("written").alias("reviews"),
            F.count("customer_id").alias("reviewers"),
            (F.sum("stars") / F.sum("written")).alias("avg_rating"),
        )
    )
    with_region_totals_df = with_group_aggregates(
        stats_df, ["region"], F.sum("reviews").alias("in_region")
    )
    category_totals_df = stats_df.groupBy("category_id").agg(
        F.sum("reviews").alias("in_category")
    )
    overall_share = col("in_category") / stats_df.agg(F.sum("reviews")).scalar()
    lift = col("reviews") / col("in_region") / overall_share
    return lookup(
        with_region_totals_df, category_totals_df, "category_id", match_nulls=True
    ).select(*stats_df.columns, lift.alias("lift"))


def review_bursts(
    spark: SparkSession,
    data_dir: str,
    look_back_days: int = 28,
    factor: int = 5,
    min_reviews: int = 5,
) -> DataFrame:
    """Find days when a product's review count is at least ``factor`` times its daily mean in the lookback window."""
    daily_df = (
        read_fact_with_date(Dataset(spark, data_dir), REVIEWS)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", "date")
        .agg(
            F.count("*").alias("reviews"),
            count_distinct("customer_id").alias("reviewers"),
            count_if(col("rating") == max(STAR_RATINGS)).alias("five_star_reviews"),
        )
    )
    review_count = col("reviews")
    return (
        daily_df.withColumn(
            "prior_reviews",
            zeroifnull(F.sum(review_count).over(day_range_window(-look_back_days, -1))),
        )
        .filter(
            (review_count >= min_reviews)
            & (look_back_days * review_count >= factor * col("prior_reviews"))
        )
        .select(
            "product_id",
            "date",
            "reviews",
            "prior_reviews",
            "reviewers",
            "five_star_reviews",
        )
    )


def review_days_by_zone(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Count deduplicated feed reviews by time zone and local date, and how many have a different UTC date."""
    reviews_df = (
        Dataset(spark, data_dir)
        .good(REVIEW_FEED)
        .select("review_id", "created_at", star.source_order_column())
    )
    return (
        star.get_latest_records(reviews_df, REVIEWS.key)
        .filter("created_at IS NOT NULL")
        .withColumn("zone", explode(lit(list(zones))))
        .withColumn("day", to_local_date(col("created_at"), col("zone")))
        .groupBy(
            "zone",
            date_id(col("day")).alias("date_id"),
            is_weekend(col("day")).alias("is_weekend"),
        )
        .agg(
            F.count("*").alias("reviews"),
            expr("count_if(day != to_date(created_at)) AS shifted_reviews"),
        )
    )


def _median_stars(star_counts: list[Column]) -> Column:
    """Compute the median rating from the five per-star counts to avoid sorting a product's reviews."""
    *cumulative_counts, total_count = accumulate(star_counts)
    lower = 1 + sum(
        (2 * count < total_count).cast("int") for count in cumulative_counts
    )
    upper = 1 + sum(
        (2 * count <= total_count).cast("int") for count in cumulative_counts
    )
    return when(total_count > 0, (lower + upper) / 2)
