"""Key-based operators: deduplication, upserts and primary key validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number, struct

from shelfledger.functions.numbers import all_not_null

_MAX_ERROR_EXAMPLES = 3


class KeyViolation(ValueError):
    """Raised when rows have null or duplicate keys."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a 1-based ``rank``.

    Spark applies the limit inside each task before the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles only ``count`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_n_per_key(df, key, order_by, 1).drop("rank")


def latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by the ``recency`` columns descending with nulls last."""
    return first_per_key(df, key, [desc_nulls_last(name) for name in recency])


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Rows with the same key are assumed to be identical."""
    return (
        df.dropDuplicates(list(key)) if df.isStreaming else first_per_key(df, key, key)
    )


def find_new_rows(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return batch.join(target.select(*key), list(key), "left_anti")


def replace_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Merge the latest batch row for each key into the target, always overwriting existing rows for that key.

    The target is scanned once, and is not shuffled as long as the batch's keys are small enough to broadcast.
    """
    return find_new_rows(target, batch, key).unionByName(
        latest_per_key(batch, key, recency)
    )


def upsert(
    target: DataFrame, batch: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Merge the batch like ``replace_keys``, but keep a target row if it is more recent than the batch's.

    The full target rows are still scanned once. Only the key and ``recency`` columns are read a second time.
    """

    def select_versions(df: DataFrame) -> DataFrame:
        return df.select(
            *(col(name).alias(f"_other_{name}") for name in key),
            struct(*recency).alias("_other"),
        )

    same_key = [col(name) == col(f"_other_{name}") for name in key]
    version = struct(*recency)
    target_versions = select_versions(
        target.join(batch.select(*key), list(key), "left_semi")
    )
    unchanged = target.join(
        select_versions(batch), [*same_key, version <= col("_other")], "left_anti"
    )
    upserts = latest_per_key(batch, key, recency).join(
        target_versions, [*same_key, version < col("_other")], "left_anti"
    )
    return unchanged.unionByName(upserts)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, each with its row ``count``."""
    return df.groupBy(*key).count().filter((col("count") > 1) | ~all_not_null(*key))


def validate_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``KeyViolation`` with a few examples if any key is duplicated or contains a null."""
    if key and (
        examples := find_key_violations(df, key)
        .select(*key)
        .orderBy(*key)
        .take(_MAX_ERROR_EXAMPLES)
    ):
        examples_text = ", ".join(str(example.asDict()) for example in examples)
        raise KeyViolation(
            f"{table_name} has null or repeated keys, such as {examples_text}"
        )


def enforce_non_null_key(
    df: DataFrame, key: Sequence[str], table_name: str
) -> DataFrame:
    """Add a lazy not-null check that fails the job when a null key is evaluated."""
    guarded = {
        name: expr(
            f"coalesce({name}, raise_error('{table_name} has a row without {name}'))"
        )
        for name in key
    }
    return df.withColumns(guarded)
