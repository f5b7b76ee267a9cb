"""Suspicion scoring for paid or fake reviews.

There is no labelled data, so the score uses known behavioural indicators of opinion spam (Mukherjee et al., 2013).
Each signal ranges from 0 to 1. Signals are treated as independent and combined with a noisy-OR:
``1 - prod(1 - weight * signal)``. The score ranks reviews for inspection and is not a calibrated probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    year,
    zeroifnull,
)

from shelfledger.functions.numbers import (
    STAR_RATINGS,
    all_not_null,
    clamp,
    valid_rating_or_null,
)
from shelfledger.operators.joins import lookup
from shelfledger.reports.readings import day_range_window, join_dimension
from shelfledger.schemas import CUSTOMERS, DATES, REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize

# The score that each signal alone produces at its maximum value.
SIGNAL_WEIGHTS = {
    "burst": 0.35,
    "serial_bursts": 0.60,
    "new_account": 0.30,
    "deviant_rating": 0.20,
    "only_extremes": 0.25,
    "busy_day": 0.25,
    "repeat_review": 0.20,
}

NEIGHBOURING_DAYS = 28
NEW_ACCOUNT_HALF_LIFE_DAYS = 14

# The source sends a timestamp near the Unix epoch when the account creation date is unknown.
_PLACEHOLDER_YEAR = 1970


def score_suspicious_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with a ``suspicion`` from 0 to 1, its strongest signal as ``main_signal``, and all signals.

    * ``burst``: far more customers reviewed the product that day than on the surrounding days.
    * ``serial_bursts``: the author appears in the bursts of several products.
    * ``new_account``: the account was created shortly before the review.
    * ``deviant_rating``: the rating is far from the mean of the product's other ratings.
    * ``only_extremes``: the author gives only one or five stars.
    * ``busy_day``: the author wrote several reviews that day.
    * ``repeat_review``: the author reviewed the product several times.
    """
    dataset = Dataset(spark, data_dir)
    reviews = join_dimension(dataset.table(REVIEWS), dataset, DATES, "date").withColumn(
        "stars", valid_rating_or_null()
    )
    reviews = materialize(
        lookup(reviews, _detect_review_bursts(reviews), ["product_id", "date"])
    )
    product_stats = reviews.groupBy("product_id").agg(
        F.sum("stars").alias("all_stars"), count("stars").alias("all_rated")
    )
    customer_day_counts = reviews.groupBy("customer_id", "date_id").agg(
        count("*").alias("that_day")
    )
    customer_product_counts = reviews.groupBy("customer_id", "product_id").agg(
        count("*").alias("that_product")
    )
    features = (
        lookup(
            reviews,
            join_dimension(
                _aggregate_author_features(reviews), dataset, CUSTOMERS, "created_time"
            ),
            "customer_id",
        )
        .transform(lookup, product_stats, "product_id")
        .transform(
            lookup,
            customer_day_counts.filter("that_day > 1"),
            ["customer_id", "date_id"],
        )
        .transform(
            lookup,
            customer_product_counts.filter("that_product > 1"),
            ["customer_id", "product_id"],
        )
    )
    weighted = {name: weight * col(name) for name, weight in SIGNAL_WEIGHTS.items()}
    strongest = greatest(
        *(
            struct(weighted[name].alias("proof"), lit(name).alias("name"))
            for name in weighted
        )
    )
    return features.withColumns(_build_signal_columns()).select(
        "review_id",
        "customer_id",
        "product_id",
        "date_id",
        "rating",
        (1 - math.prod(1 - value for value in weighted.values())).alias("suspicion"),
        when(strongest["proof"] > 0, strongest["name"]).alias("main_signal"),
        *SIGNAL_WEIGHTS,
    )


def _detect_review_bursts(reviews: DataFrame) -> DataFrame:
    """Find spikes in each product's daily author count, scaling z-scores of 1 to 4 to a ``burst`` of 0 to 1."""
    daily_counts = (
        reviews.filter(all_not_null("product_id", "date"))
        .groupBy("product_id", "date")
        .agg(count_distinct("customer_id").alias("authors"))
    )
    window_total = F.sum("authors").over(
        day_range_window(-NEIGHBOURING_DAYS, NEIGHBOURING_DAYS)
    )
    baseline = (window_total - col("authors")) / (2 * NEIGHBOURING_DAYS)
    z_score = (col("authors") - 1 - baseline) / sqrt(1 + baseline)
    return daily_counts.select(
        "product_id", "date", _min_max_scale(z_score, 1, 4).alias("burst")
    ).filter("burst > 0")


def _aggregate_author_features(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy("customer_id", "product_id")
        .agg(
            F.max("burst").alias("burst"),
            bool_and(col("stars").isin(min(STAR_RATINGS), max(STAR_RATINGS))).alias(
                "extreme"
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("burst").alias("bursts"),
            count_if("extreme").alias("extremes"),
            count("extreme").alias("rated"),
        )
    )


def _build_signal_columns() -> dict[str, Column]:
    created_date = when(
        year("created_time") > _PLACEHOLDER_YEAR, to_date("created_time")
    )
    age_days = date_diff("date", created_date)
    other_ratings_mean = try_divide(
        col("all_stars") - col("stars"), col("all_rated") - 1
    )
    return {
        "burst": zeroifnull("burst"),
        "serial_bursts": _min_max_scale(col("bursts"), 1, 3),
        "new_account": zeroifnull(
            when(age_days >= 0, F.pow(0.5, age_days / NEW_ACCOUNT_HALF_LIFE_DAYS))
        ),
        "deviant_rating": _min_max_scale(
            F.abs(col("stars") - other_ratings_mean), 1, 3
        ),
        "only_extremes": _min_max_scale(col("extremes") / (col("rated") + 1), 0.5, 0.9),
        "busy_day": _min_max_scale(col("that_day"), 1, 5),
        "repeat_review": _min_max_scale(col("that_product"), 1, 5),
    }


def _min_max_scale(value: Column, lower: float, upper: float) -> Column:
    """Scale linearly from ``[lower, upper]`` to ``[0, 1]``, clamping out-of-range values and mapping null to 0."""
    return clamp(zeroifnull((value - lower) / (upper - lower)), 0.0, 1.0)
