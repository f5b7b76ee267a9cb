"""Iterative graph algorithms on edge tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.storage.scratch import materialize


def iterate_with_checkpoints(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    save_every: int = 5,
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing every ``save_every`` steps to truncate lineage and keep recovery cheap.

    The steps between two checkpoints form one query, in which Spark shuffles a static edge table only once.
    """
    for iteration in range(iterations):
        state = step(
            materialize(state) if iteration and iteration % save_every == 0 else state
        )
    return state


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute ``score``, ``in_weight`` and ``out_weight`` for each ``node`` from edges ``(source, target, weight)``.

    A dangling node (one without outgoing edges) distributes its score over all nodes. The total dangling score is
    held in a virtual node with a null ID, which links to every node and receives a copy of every contribution to a
    dangling node. Each iteration is then a single join and sum, with no separate global aggregation.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, in_weight, out_weight)"
    )
    nodes = materialize(
        endpoints.union(nodes.selectExpr("node", "0L", "0L"))
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
    )
    node_count, dangling_count = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(out_weight = 0)"
    ).first()
    out_weights = nodes.select("node", "out_weight")
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    links = (
        lookup(edges, out_weights.toDF("source", "out_weight"), "source")
        .selectExpr("source", "target", "weight / out_weight AS share")
        .union(nodes.select(virtual_node, "node", lit(1 / node_count)))
    )
    links_to_virtual_node = (
        lookup(links, out_weights.toDF("target", "out_weight"), "target")
        .filter("out_weight = 0 OR source IS NULL")
        .groupBy("source", virtual_node.alias("target"))
        .agg(expr("sum(if(out_weight = 0, share, 0)) AS share"))
    )
    links = materialize(
        links.union(links_to_virtual_node).withColumnRenamed("source", "node")
    )

    def uniform_score(node_column: str) -> Column:
        return when(isnull(node_column), dangling_count / node_count).otherwise(
            1 / node_count
        )

    def update_scores(scores: DataFrame) -> DataFrame:
        score = (1 - damping) * uniform_score("target") + damping * expr(
            "sum(share * score)"
        )
        contributions = lookup(links, scores, "node", "inner", match_nulls=True)
        return contributions.groupBy("target").agg(score).toDF("node", "score")

    initial_scores = (
        links.select("target")
        .distinct()
        .select(col("target").alias("node"), uniform_score("target").alias("score"))
    )
    return nodes.join(
        iterate_with_checkpoints(initial_scores, update_scores, iterations), "node"
    )


def symmetrise_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit each edge ``(a, b)`` in both directions as ``node``, ``neighbour`` and the ``extra_columns``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *extra_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the smallest node ID in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    smallest hash, and the process repeats on the contracted graph with a new hash seed. Even a long chain converges
    in a logarithmic number of iterations, and no adjacency list is ever collected in a single task.
    """
    edges = materialize(edges.select("a", "b"))
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(materialize(_choose_merge_targets(edges, seed=len(merges))))
        for endpoint in ("a", "b"):
            edges = (
                lookup(edges, merges[-1].toDF(endpoint, "merged"), endpoint)
                .withColumn(endpoint, col("merged"))
                .drop("merged")
            )
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    # Later iterations reuse node IDs, so identify a component by its final ID and the iteration it converged in.
    labels = None
    for iteration, merge in reversed(list(enumerate(merges))):
        label = struct(lit(iteration).alias("finished_in"), "merged")
        if labels is not None:
            merge = lookup(merge, labels.toDF("merged", "label"), "merged")
            label = coalesce("label", label)
        labels = merge.select("node", label.alias("label"))
    return with_group_aggregates(
        labels, ["label"], F.min("node").alias("component")
    ).drop("label")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = symmetrise_edges(edges).withColumn(
        "neighbour", explode(array("node", "neighbour"))
    )
    return candidates.groupBy("node").agg(
        min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("merged")
    )
