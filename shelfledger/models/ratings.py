"""Model ratings as a global mean plus product and customer biases (Koren, 2008).

Biases are regularized towards zero, as if each product and customer had a few extra reviews at the mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from shelfledger.functions.numbers import (
    STAR_RATINGS,
    all_not_null,
    clamp,
    is_valid_rating,
)
from shelfledger.models.evaluation import Evaluation
from shelfledger.operators.graphs import iterate_with_checkpoints
from shelfledger.operators.joins import lookup
from shelfledger.reports.readings import read_fact_with_date
from shelfledger.schemas import REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)

REVIEW_CUTOFF = dt.date(2024, 10, 1)
PRIOR_REVIEW_COUNT = 5
NEUTRAL_RATING = 3.0

_MEAN_RATING_EXPR = "sum(stars) / sum(reviews)"


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Return each product's rating, adjusted for customer bias and low review counts."""
    valid_reviews = (
        Dataset(spark, data_dir)
        .table(REVIEWS)
        .filter(all_not_null("customer_id", "product_id") & is_valid_rating())
    )
    rating_totals = _aggregate_ratings(valid_reviews, "customer_id", "product_id")
    mean = _mean_rating(rating_totals)
    unadjusted = rating_totals.groupBy("product_id").agg(
        F.sum("reviews").alias("reviews"), expr(f"{_MEAN_RATING_EXPR} AS avg_rating")
    )
    adjusted = unadjusted.join(
        _fit_product_biases(rating_totals, mean, iterations), "product_id"
    )
    return adjusted.select(
        *unadjusted.columns, (mean + col("product_id_offset")).alias("adjusted_rating")
    )


def predict_ratings(
    train_df: DataFrame, test_df: DataFrame, iterations: int = 3
) -> DataFrame:
    """Fit on ``train_df`` and add ``predicted_rating`` and ``training_mean`` to ``test_df``, using only its ids.

    Seller biases are fitted on the residuals after product and customer biases. Null or unseen ids have zero bias.
    """
    rating_totals = _aggregate_ratings(
        train_df, "customer_id", "product_id", "seller_id"
    )
    mean = _mean_rating(rating_totals)
    product_biases = materialize(_fit_product_biases(rating_totals, mean, iterations))
    customer_biases = materialize(
        _estimate_biases(rating_totals, mean, "customer_id", product_biases)
    )
    seller_biases = _estimate_biases(
        rating_totals, mean, "seller_id", product_biases, customer_biases
    )
    return _with_expected_rating(
        test_df, mean, product_biases, customer_biases, seller_biases
    ).select(
        *test_df.columns,
        clamp(col("expected"), min(STAR_RATINGS), max(STAR_RATINGS)).alias(
            "predicted_rating"
        ),
        lit(mean).alias("training_mean"),
    )


def predict_review_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = REVIEW_CUTOFF,
) -> DataFrame:
    """Train on reviews before the cutoff and predict ratings for reviews on or after it.

    Reports RMSE against a baseline that always predicts the training mean.
    """
    reviews = read_fact_with_date(Dataset(spark, data_dir), REVIEWS).filter(
        is_valid_rating()
    )
    folder = resolve_output_folder(spark, output_dir, "rating-model")
    with temporary_steps(spark):
        predictions = predict_ratings(
            reviews.filter(col("date") < cutoff), reviews.filter(col("date") >= cutoff)
        )
        saved_predictions = (folder / "predictions").write_table(predictions)
    rmse_exprs = (
        f"sqrt(avg(pow({pred} - rating, 2)))"
        for pred in ("predicted_rating", "training_mean")
    )
    Evaluation(
        "root mean squared error",
        *saved_predictions.selectExpr(*rmse_exprs, "count(*)").first(),
    ).report(folder)
    return saved_predictions.select(
        "review_id", "customer_id", "product_id", "rating", "predicted_rating"
    )


def _aggregate_ratings(reviews: DataFrame, *id_cols: str) -> DataFrame:
    """Compute sufficient statistics per id combination: the review count (``reviews``) and rating sum (``stars``)."""
    return materialize(
        reviews.groupBy(*id_cols).agg(
            count("*").alias("reviews"), F.sum("rating").alias("stars")
        )
    )


def _mean_rating(rating_totals: DataFrame) -> float:
    return rating_totals.selectExpr(_MEAN_RATING_EXPR).first()[0] or NEUTRAL_RATING


def _fit_product_biases(
    rating_totals: DataFrame, mean: float, iterations: int
) -> DataFrame:
    """Fit product biases by alternating product and customer updates, with customer biases initialized to zero."""

    def refit(product_biases: DataFrame) -> DataFrame:
        return _estimate_biases(
            rating_totals,
            mean,
            "product_id",
            _estimate_biases(rating_totals, mean, "customer_id", product_biases),
        )

    return iterate_with_checkpoints(
        _estimate_biases(rating_totals, mean, "product_id"),
        refit,
        iterations - 1,
        save_every=3,
    )


def _estimate_biases(
    rating_totals: DataFrame, mean: float, key: str, *fixed_biases: DataFrame
) -> DataFrame:
    """Estimate the bias per ``key`` value as the regularized mean residual, holding the other biases fixed."""
    bias = expr(
        f"sum(stars - reviews * expected) / (sum(reviews) + {PRIOR_REVIEW_COUNT}) AS {key}_offset"
    )
    return (
        _with_expected_rating(rating_totals, mean, *fixed_biases).groupBy(key).agg(bias)
    )


def _with_expected_rating(
    reviews: DataFrame, mean: float, *bias_tables: DataFrame
) -> DataFrame:
    expected = lit(mean)
    for table in bias_tables:
        join_key, bias_col = table.columns
        reviews = lookup(reviews, table, join_key)
        expected = expected + zeroifnull(bias_col)
    return reviews.withColumn("expected", expected)
