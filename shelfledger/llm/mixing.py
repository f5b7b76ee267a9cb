"""Mix sources according to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents in random order, repeated up to the maximum number of epochs. A document's virtual
finish time is the cumulative word count of its queue, including the document, divided by the source's weight. Sorting
by finish time interleaves the sources in proportion to their weights, and the mix is the prefix that fits the budget.
When a source is exhausted, its unused allocation is redistributed among the remaining sources.

Only documents that would have started under perfectly fair service are eligible (Bennett and Zhang, 1996). Otherwise,
budget left unused by a source waiting on a large document would push the other sources past their targets.

Both running totals are computed over sorted range partitions, so neither a skewed source nor the global sort runs in
a single task. Only ids and sizes are sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from shelfledger.llm.corpus import split_words
from shelfledger.llm.execution import run_with_shuffle_cleanup
from shelfledger.operators.joins import lookup
from shelfledger.operators.sequences import with_running_total
from shelfledger.storage.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "source"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, for a budget of ``budget_share`` times the total word count.

    ``weights`` has the columns ``source`` and ``weight``. Sources without a positive weight are not sampled.
    Returns one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` in
    words, ``copies``, ``taken`` (size times copies) and ``positions`` (the word offset of each copy in the mix).
    Documents are never split, so a source deviates from its target by less than one of its own documents.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled. Rows with the same
    ``doc_id`` (including null) and ``source`` count as one document with their combined size. Ties are broken by
    source and id, so the mix is deterministic for a given input and ``seed``. Other columns are ignored.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )

    def build_plan() -> DataFrame:
        doc_sizes = materialize(
            docs.groupBy(_DOCUMENT_KEY).agg(
                F.sum(size(split_words("text"))).alias("size")
            )
        )
        sources = materialize(_join_source_weights(doc_sizes, weights))
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        target = least(
            col("source_size") * max_epochs,
            col("weight") * _compute_fair_share(sources, budget, max_epochs),
        )
        sources = sources.withColumn("target", target)
        selected = _select_within_budget(doc_sizes, sources, budget, max_epochs, seed)
        return (
            lookup(
                lookup(doc_sizes, selected, _DOCUMENT_KEY, match_nulls=True),
                sources,
                "source",
                match_nulls=True,
            )
            .withColumn("positions", coalesce("positions", array()))
            .withColumn("copies", size("positions"))
            .withColumn("taken", col("size") * col("copies"))
            .select(
                *_DOCUMENT_KEY,
                "size",
                "source_size",
                "target",
                "copies",
                "taken",
                "positions",
            )
        )

    return run_with_shuffle_cleanup(docs.sparkSession, build_plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row as many times as ``plan`` specifies, adding or replacing the ``position`` sort column."""
    docs_df = docs.drop("position").alias("rows")
    selected_df = plan.filter("copies > 0").hint("shuffle_hash").alias("taken")
    join_condition = [
        col(f"rows.{name}").eqNullSafe(col(f"taken.{name}")) for name in _DOCUMENT_KEY
    ]
    return docs_df.join(selected_df, join_condition).select(
        "rows.*", explode("taken.positions").alias("position")
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    ranked_sources = with_running_total(sources, [], ["is_null", "source"], lit(1))
    weight = lit([float(weight) for weight in pattern])[
        ((col("running_total") - 1) % len(pattern)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    return lookup(source_sizes, source_weights, "source", match_nulls=True).withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _compute_fair_share(sources: DataFrame, budget: float, max_epochs: int) -> float:
    """Return the words allocated per unit of weight to sources that are not exhausted.

    Sources are exhausted in order of capacity per unit of weight. Each source gives a candidate share by assuming all
    earlier sources are exhausted. No candidate exceeds the true share and one equals it, so the maximum is exact.
    """
    capacity = col("source_size") * max_epochs
    queues = sources.filter("weight > 0").select(
        "source",
        "weight",
        capacity.alias("supply"),
        (capacity / col("weight")).alias("lasts"),
    )
    order_by = ["lasts", "source"]
    queues = with_running_total(queues, [], order_by, col("supply")).selectExpr(
        *order_by, "weight", "running_total - supply AS spent"
    )
    share = (budget - col("spent")) / (
        col("group_total") - col("running_total") + col("weight")
    )
    return (
        with_running_total(queues, [], order_by, col("weight"))
        .agg(F.max(share))
        .first()[0]
        or 0.0
    )


def _select_within_budget(
    doc_sizes: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Select documents in finish-time order until the budget is reached, and return their ``positions``."""
    randomized_docs = doc_sizes.filter("size > 0").withColumn(
        "turn", xxhash64(lit(seed), "doc_id")
    )
    queued_docs = with_running_total(
        randomized_docs, ["source"], ["turn", "doc_id"], col("size")
    )
    finish_times = materialize(
        lookup(
            queued_docs,
            sources.filter("weight > 0"),
            "source",
            "inner",
            match_nulls=True,
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("queued_words", expr("epoch * source_size + running_total"))
        .filter("queued_words - size < target")
        .selectExpr(*_DOCUMENT_KEY, "size", "queued_words / weight AS finish_time")
    )
    return (
        with_running_total(
            finish_times, [], ["finish_time", "source", "doc_id"], col("size")
        )
        .filter(col("running_total") - col("size") / 2 <= budget)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(col("running_total") - col("size"))).alias(
                "positions"
            )
        )
    )
