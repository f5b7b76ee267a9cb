"""Graph reports on customers and products connected by reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from shelfledger.functions.numbers import all_not_null
from shelfledger.operators.graphs import (
    symmetrise_edges,
    connected_components,
    page_rank,
)
from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.operators.overlap import (
    group_identical_sets,
    pairs_sharing_kinds,
    filter_shared_elements,
)
from shelfledger.operators.sequences import with_previous_row
from shelfledger.operators.top_overlap import top_overlaps
from shelfledger.schemas import REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import leaving_no_steps, materialize


@leaving_no_steps
def co_reviewed_products(
    spark: SparkSession, data_dir: str, top: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each product, return the products that share the most reviewers with it, and their Jaccard similarity."""
    reviews = (
        Dataset(spark, data_dir)
        .table(REVIEWS)
        .filter(all_not_null("customer_id", "product_id"))
    )
    product_reviewers = materialize(
        reviews.selectExpr("product_id AS owner", "customer_id AS element").distinct()
    )
    reviewer_counts = product_reviewers.groupBy("owner").count()
    return (
        top_overlaps(product_reviewers, top, min_shared)
        .transform(lookup, reviewer_counts.toDF("owner", "own_size"), "owner")
        .transform(lookup, reviewer_counts.toDF("partner", "partner_size"), "partner")
        .selectExpr(
            "owner AS product_id",
            "rank",
            "partner AS related_product_id",
            "shared AS shared_reviewers",
            "shared / (own_size + partner_size - shared) AS jaccard",
        )
    )


def find_rings(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Find customers linked by reviewing at least ``min_products`` of the same products on the same days.

    A ring is a connected component, identified by its smallest customer id. Accounts with identical sets of shared
    (product, day) events, as in a bot farm, are collapsed into one node weighted by the number of accounts.
    """
    event_key = struct("product_id", "date_id").alias("element")
    valid_reviews = reviews.filter(all_not_null("customer_id", "product_id", "date_id"))
    shared_events = materialize(
        filter_shared_elements(
            valid_reviews.select(
                col("customer_id").alias("owner"), event_key
            ).distinct()
        )
    )
    shared_events = shared_events.select(
        "owner", "element", col("element.product_id").alias("kind")
    )
    candidates = (
        shared_events.groupBy("owner")
        .agg(count_distinct("kind").alias("kinds"))
        .filter(col("kinds") >= min_products)
    )
    accounts = materialize(
        group_identical_sets(lookup(shared_events, candidates, "owner", "left_semi"))
    )
    representatives = accounts.filter("owner = representative").select(
        "owner", "copies"
    )

    edges = materialize(
        pairs_sharing_kinds(
            lookup(shared_events, representatives, "owner", "left_semi"), min_products
        ).toDF("a", "b")
    )
    external_degrees = (
        lookup(
            symmetrise_edges(edges),
            representatives.toDF("neighbour", "copies"),
            "neighbour",
        )
        .groupBy("node")
        .agg(F.sum("copies").alias("outside_links"))
        .join(connected_components(edges), "node")
    )
    ring_assignments = lookup(
        accounts,
        external_degrees.withColumnRenamed("node", "representative"),
        "representative",
    ).selectExpr(
        "owner AS customer_id",
        "coalesce(component, representative) AS ring_id",
        "copies - 1 + coalesce(outside_links, 0) AS links",
    )
    members = with_group_aggregates(
        materialize(ring_assignments.filter("links > 0")),
        ["ring_id"],
        count("*").alias("ring_size"),
    )
    return members.select("customer_id", "ring_id", "ring_size", "links")


@leaving_no_steps
def reviewer_rings(
    spark: SparkSession, data_dir: str, min_products: int = 3
) -> DataFrame:
    """Group customers linked, directly or transitively, by repeatedly reviewing the same products on the same days."""
    return find_rings(Dataset(spark, data_dir).table(REVIEWS), min_products)


@leaving_no_steps
def product_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank of products, with an edge for each customer's transition between reviewed products."""
    reviews = (
        Dataset(spark, data_dir)
        .table(REVIEWS)
        .filter(all_not_null("customer_id", "product_id", "date_id"))
        .select("customer_id", "date_id", "review_id", "product_id")
    )
    edges = materialize(
        with_previous_row(
            reviews, ["customer_id"], ["date_id", "review_id"], ["product_id"]
        )
        .filter("previous.product_id != product_id")
        .groupBy(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(reviews.selectExpr("product_id AS node"), edges, iterations)
    return ranks.selectExpr("node AS product_id", "score", "in_weight", "out_weight")
