"""Predict a product's category from the words in its name, brand and description.

Each word votes for the categories that are overrepresented among the products containing it. Votes are shrunk
according to the word's purity: how much more often than chance two products with that word share a category. This is
the method-of-moments estimate of a per-word Dirichlet prior (Mosimann, 1962). A brand or product noun therefore
becomes decisive after a few examples, while uninformative words have no effect, however many a description contains.

The model is a table of vote weights, trained by aggregation and applied with a join, so the vocabulary never has to
fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    md5,
    try_divide,
    when,
    zeroifnull,
)

from shelfledger.functions.numbers import clamp
from shelfledger.functions.text import strip_tags, words
from shelfledger.models.evaluation import Evaluation
from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.schemas import BIGINT, PRODUCTS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)

TEXT_FIELDS = ("name", "brand_name", "description")

# Products are held out for testing if the MD5 of their id starts with one of these digits.
TEST_SPLIT_DIGITS = ("0", "1", "2")

# Word purity is smoothed towards its field's average with this pseudo-count, and capped so some shrinkage remains.
PRIOR_PRODUCT_COUNT = 2
MAX_WORD_PURITY = 0.95

# A vote is the increase in a category's probability. Votes at or below this threshold are dropped as noise.
MIN_VOTE_WEIGHT = 0.05

_WORD_KEY = ["field", "word"]


def classify_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the classifier on the ``train`` split and predict a category for every product.

    Reports accuracy on the ``test`` split against a majority-class baseline. Products whose words have no votes fall
    back to the majority class, with confidence 0.
    """
    split = (
        when(isnull("category_id"), "unlabelled")
        .when(
            md5(col("product_id").cast("string")).substr(1, 1).isin(*TEST_SPLIT_DIGITS),
            "test",
        )
        .otherwise("train")
    )
    data = Dataset(spark, data_dir)
    products = data.table(PRODUCTS).withColumn("split", split)
    texts = data.table_to_parse(PRODUCTS).withColumn("split", split)
    folder = resolve_output_folder(spark, output_dir, "category-model")
    with temporary_steps(spark):
        category_counts = materialize(
            products.filter("split = 'train'").groupBy("category_id").count()
        )
        majority_class = lit(
            category_counts.selectExpr(
                "min_by(category_id, (-count, category_id))"
            ).first()[0]
        ).cast(BIGINT)
        occurrences = materialize(
            extract_word_occurrences(texts, "category_id", "split")
        )
        votes = (folder / "votes").write_table(
            fit_vote_weights(occurrences.filter("split = 'train'"), category_counts)
        )
        predictions = products.join(
            predict_from_votes(occurrences, votes), "product_id", "left"
        ).select(
            "product_id",
            "category_id",
            "split",
            coalesce("winner", majority_class).alias("predicted_category_id"),
            zeroifnull("confidence").alias("confidence"),
        )
        saved_predictions = (folder / "predictions").write_table(predictions)
    is_correct = (
        col("category_id").eqNullSafe(pred).cast("int")
        for pred in (col("predicted_category_id"), majority_class)
    )
    Evaluation(
        "accuracy",
        *saved_predictions.filter("split = 'test'")
        .agg(*map(avg, is_correct), count("*"))
        .first(),
    ).report(folder)
    return saved_predictions


def extract_word_occurrences(products: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per product, ``field`` and distinct ``word`` in the full text of that field."""
    texts = products.unpivot(
        ["product_id", *passthrough_cols], list(TEXT_FIELDS), "field", "text"
    )
    return texts.withColumn(
        "word", explode(array_distinct(words(strip_tags(col("text")))))
    ).drop("text")


def fit_vote_weights(occurrences: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Compute each word's ``vote`` per category from labelled occurrences and the product ``count`` per category."""
    total, sum_of_squares = category_counts.selectExpr(
        "coalesce(sum(count), 1)", "coalesce(sum(pow(count, 2)), 0)"
    ).first()
    chance_agreement = sum_of_squares / total**2
    word_counts = materialize(occurrences.groupBy(*_WORD_KEY, "category_id").count())

    # For each product with the word, take the fraction of the word's other products in the same category, then sum.
    agreement_sum = expr(
        "try_divide(sum(double(count) * (count - 1)), sum(count) - 1) AS agreeing"
    )
    vocabulary = word_counts.groupBy(_WORD_KEY).agg(
        F.sum("count").alias("products"), agreement_sum
    )
    field_agreement = expr(
        "coalesce(round(sum(agreeing) / sum(nullif(products, 1)), 6), 1) AS field_agreement"
    )
    sample_size = when(col("products") > 1, col("products")).otherwise(0)
    agreement = (
        zeroifnull("agreeing") + PRIOR_PRODUCT_COUNT * col("field_agreement")
    ) / (sample_size + PRIOR_PRODUCT_COUNT)
    purity = clamp(
        zeroifnull(try_divide(agreement - chance_agreement, lit(1 - chance_agreement))),
        0.0,
        MAX_WORD_PURITY,
    )
    reliability = purity * col("products") / (1 + purity * (col("products") - 1))
    word_reliability = with_group_aggregates(
        vocabulary, ["field"], field_agreement
    ).select(*_WORD_KEY, "products", reliability.alias("trust"))

    # Decimal sums are order-independent, so ties do not depend on how rows are partitioned.
    vote = expr("CAST(trust * (count / products - share) AS DECIMAL(7, 6)) AS vote")
    category_priors = category_counts.select(
        "category_id", (col("count") / total).alias("share")
    )
    word_stats = lookup(word_counts, word_reliability, _WORD_KEY).transform(
        lookup, category_priors, "category_id"
    )
    return word_stats.select(*_WORD_KEY, "category_id", vote).filter(
        col("vote") > MIN_VOTE_WEIGHT
    )


def predict_from_votes(occurrences: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each product's top-scoring category as ``winner`` and its vote share as ``confidence``.

    Confidence is scaled down when the votes sum to less than 1.
    """
    return (
        lookup(occurrences.select("product_id", *_WORD_KEY), votes, _WORD_KEY, "inner")
        .groupBy("product_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            expr("min_by(category_id, (-votes, category_id)) AS winner"),
            expr("double(max(votes)) / greatest(double(sum(votes)), 1) AS confidence"),
        )
    )
