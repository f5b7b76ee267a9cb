"""Product recommendations based on each customer's category preferences and peer group.

Products are ranked by distinct reviewer count globally, per category and per peer group. A product's score is the
maximum, over these rankings, of its share of the ranking's reviews times the ranking's weight for the customer. A
category is weighted by the customer's review count in it, and its score is added to the global score. The global and
peer group rankings each have a fixed weight equivalent to a few reviews.

Within a ranking, scores increase with popularity, so only the top positions of each customer's rankings need to be
scored. This gives exact results without a cross join of customers and products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfledger.functions.numbers import all_not_null
from shelfledger.models.evaluation import Evaluation
from shelfledger.models.ratings import REVIEW_CUTOFF
from shelfledger.operators.joins import (
    SALT_COLUMN,
    salt_bucket_count,
    in_one_block,
    lookup,
    with_group_aggregates,
)
from shelfledger.operators.keyed import find_new_rows, top_n_per_key, union_all
from shelfledger.operators.sequences import explode_range, with_running_total
from shelfledger.reports.readings import read_fact_with_date, with_category
from shelfledger.schemas import REVIEWS
from shelfledger.session import num_partitions_for_rows
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)

# Weight of the global ranking and of the peer group ranking, expressed as a number of reviews.
SMOOTHING_REVIEW_COUNT = 5

# Added to a peer group's review count so that a small group cannot inflate a product's score.
PEER_SHRINKAGE = 200

# Number of ranking positions per page when joining customers to rankings.
PLACES_PER_PAGE = 32

# Candidates of customers with more reviews than this are ranked across multiple salt buckets.
REVIEWS_PER_BLOCK = 10_000

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]

# One of these columns identifies a ranking; both are null for the global ranking.
_RANKING_KEY = ["category_id", "peer_group"]


def assign_peer_groups(history: DataFrame) -> DataFrame:
    """Assign each customer a ``peer_group`` using label propagation (Raghavan, Albert and Kumara, 2007).

    Customers are initially labelled with their most popular product. Each product then takes the most frequent label
    among its customers, and each customer the most frequent label among their products.
    """
    with_popularity = with_group_aggregates(
        history, ["product_id"], F.count("*").alias("audience")
    )
    groups = with_popularity.groupBy("customer_id").agg(
        expr("max_by(product_id, (audience, product_id)) AS peer_group")
    )
    for source_key, target_key in (
        _CUSTOMER_PRODUCT_KEY,
        reversed(_CUSTOMER_PRODUCT_KEY),
    ):
        label_counts = (
            lookup(history, groups, source_key)
            .groupBy(target_key, "peer_group")
            .count()
        )
        groups = label_counts.groupBy(target_key).agg(
            expr("max_by(peer_group, (count, peer_group)) AS peer_group")
        )
    return groups


def score_candidates(history: DataFrame, count: int) -> DataFrame:
    """Return unreviewed candidates that include each customer's top ``count`` by ``score`` and by ``popularity``.

    ``history`` has one row per customer and reviewed product, with the product's ``category_id``.
    """
    ranking_rows = _explode_ranking_groups(history)
    interests = materialize(
        ranking_rows.groupBy("customer_id", *_RANKING_KEY).agg(
            F.count("*").alias("reviewed")
        )
    )
    interests = interests.withColumn("depth", col("reviewed") + count)
    review_count = history.count()
    candidate_count = interests.agg(zeroifnull(F.sum("depth"))).first()[0]
    global_weight = SMOOTHING_REVIEW_COUNT / max(review_count, 1)
    score = col("popularity") * (
        when(
            isnotnull("category_id"),
            col("reviewed") / col("chart_size") + global_weight,
        )
        .when(
            isnotnull("peer_group"),
            SMOOTHING_REVIEW_COUNT / (col("chart_size") + PEER_SHRINKAGE),
        )
        .otherwise(global_weight)
    )
    page_limit = least(
        col("depth") - col("page") * PLACES_PER_PAGE, lit(PLACES_PER_PAGE)
    ).cast("int")
    scored = (
        explode_range(
            interests, "page", lit(0), expr(f"(depth - 1) div {PLACES_PER_PAGE}")
        )
        .transform(
            lookup,
            _paginate_rankings(ranking_rows, interests),
            [*_RANKING_KEY, "page"],
            "inner",
            match_nulls=True,
        )
        .select("*", inline(F.slice("entries", 1, page_limit)))
        .select(*_CUSTOMER_PRODUCT_KEY, score.alias("score"), "popularity")
    )
    return _select_top_unreviewed(
        scored,
        history,
        count,
        num_partitions_for_rows(history.sparkSession, review_count + candidate_count),
    )


def select_top_products(
    candidates: DataFrame, order_column: str, count: int
) -> DataFrame:
    """Return each customer's top ``count`` candidates by ``order_column``, breaking ties by lowest product ID."""
    repartitioned = candidates.repartition(
        num_partitions_for_rows(candidates.sparkSession, candidates.count()),
        "customer_id",
    )
    return top_n_per_key(
        repartitioned, ["customer_id"], [desc(order_column), "product_id"], count
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = REVIEW_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not reviewed, training only on reviews before the cutoff.

    Reports the hit rate (the share of customers who later review a recommendation) against a popularity baseline.
    """
    dataset = Dataset(spark, data_dir)
    reviews = read_fact_with_date(dataset, REVIEWS).filter(
        all_not_null(*_CUSTOMER_PRODUCT_KEY)
    )
    folder = resolve_output_folder(spark, output_dir, "recommendations")
    with temporary_steps(spark):
        history = materialize(
            with_category(
                reviews.filter(col("date") < cutoff)
                .select(_CUSTOMER_PRODUCT_KEY)
                .distinct(),
                dataset,
            )
        )
        candidates = materialize(score_candidates(history, count))
        top_products = select_top_products(candidates, "score", count).select(
            "customer_id", "rank", "product_id", "score"
        )
        predictions = (folder / "predictions").write_table(top_products)
        holdout = (
            reviews.filter(col("date") >= cutoff)
            .select(_CUSTOMER_PRODUCT_KEY)
            .distinct()
        )
        _evaluate_hit_rate(
            history,
            holdout,
            predictions,
            materialize(select_top_products(candidates, "popularity", count)),
        ).report(folder)
    return predictions


def _explode_ranking_groups(history: DataFrame) -> DataFrame:
    """Emit each history row once per ranking: global, category (if any) and peer group."""
    peer_rows = materialize(
        lookup(
            history.select(_CUSTOMER_PRODUCT_KEY),
            assign_peer_groups(history),
            "customer_id",
        )
    )
    return union_all(
        [
            history.select(_CUSTOMER_PRODUCT_KEY),
            history.filter("category_id IS NOT NULL"),
            peer_rows,
        ]
    )


def _paginate_rankings(ranking_rows: DataFrame, interests: DataFrame) -> DataFrame:
    """Return the sorted ``entries`` for each ``page`` of each ranking, up to the maximum customer ``depth``."""
    ranking_stats = interests.groupBy(_RANKING_KEY).agg(
        F.sum("reviewed").alias("chart_size"), F.max("depth").alias("depth")
    )
    return materialize(
        ranking_rows.groupBy(*_RANKING_KEY, "product_id")
        .agg(F.count("*").alias("popularity"))
        .withColumn("order", -col("popularity"))
        .transform(with_running_total, _RANKING_KEY, ["order", "product_id"], lit(1))
        .withColumnRenamed("running_total", "place")
        .transform(lookup, ranking_stats, _RANKING_KEY, match_nulls=True)
        .filter("place <= depth")
        .groupBy(
            *_RANKING_KEY,
            "chart_size",
            expr(f"(place - 1) div {PLACES_PER_PAGE}").alias("page"),
        )
        .agg(
            sort_array(collect_list(struct("place", "product_id", "popularity"))).alias(
                "entries"
            )
        )
    )


def _select_top_unreviewed(
    scored: DataFrame, history: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Select the top ``count`` unreviewed products by score and by popularity per customer and salt, in one shuffle."""
    most_active = materialize(
        history.groupBy("customer_id").count().filter(col("count") > REVIEWS_PER_BLOCK)
    )
    bucket_window = Window.partitionBy("customer_id", SALT_COLUMN)
    ranks = (
        row_number().over(bucket_window.orderBy(desc(name), "product_id"))
        for name in ("score", "popularity")
    )
    return (
        union_all(
            [scored, history.select(*_CUSTOMER_PRODUCT_KEY, lit(True).alias("is_own"))]
        )
        .transform(lookup, most_active, "customer_id")
        .transform(
            in_one_block,
            salt_bucket_count(col("count"), REVIEWS_PER_BLOCK),
            "product_id",
        )
        .repartition(num_partitions, "customer_id", SALT_COLUMN)
        .groupBy(*_CUSTOMER_PRODUCT_KEY, SALT_COLUMN)
        .agg(*(F.max(name).alias(name) for name in ("score", "popularity", "is_own")))
        .filter("is_own IS NULL")
        .withColumn("rank", least(*ranks))
        .filter(col("rank") <= count)
        .select(*_CUSTOMER_PRODUCT_KEY, "score", "popularity")
    )


def _evaluate_hit_rate(
    history: DataFrame, holdout: DataFrame, model: DataFrame, baseline: DataFrame
) -> Evaluation:
    """Compute model and baseline hit rates over customers whose holdout reviews include a recommendable product."""
    eligible = find_new_rows(holdout, history, _CUSTOMER_PRODUCT_KEY)
    for name in _CUSTOMER_PRODUCT_KEY:
        eligible = lookup(eligible, history.select(name).distinct(), name, "left_semi")
    pair_dfs = {
        "reachable": materialize(eligible),
        "model": model,
        "baseline": baseline,
    }
    eligible = (
        union_all(
            pairs.select(*_CUSTOMER_PRODUCT_KEY, lit(1).alias(name))
            for name, pairs in pair_dfs.items()
        )
        .repartition(
            num_partitions_for_rows(
                history.sparkSession, sum(pairs.count() for pairs in pair_dfs.values())
            ),
            *_CUSTOMER_PRODUCT_KEY,
        )
        .groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(*(F.max(name).alias(name) for name in pair_dfs))
        .filter("reachable IS NOT NULL")
    )
    hits = eligible.groupBy("customer_id").agg(
        F.max("model").alias("model"), F.max("baseline").alias("baseline")
    )
    rates = hits.selectExpr(
        "try_divide(count(model), count(*))",
        "try_divide(count(baseline), count(*))",
        "count(*)",
    )
    return Evaluation("hit rate", *rates.first())
