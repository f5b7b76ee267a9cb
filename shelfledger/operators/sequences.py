"""Skew-tolerant operations on ordered groups of any size.

A plain window sorts each group in a single task. Here the rows are first range-partitioned along the sort order.
Windows then run within each partition, and a second pass over per-partition aggregates propagates values between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfledger.operators.joins import lookup
from shelfledger.session import full_parallelism
from shelfledger.storage.scratch import materialize

_PARTITION_ID_COLUMN = "_slice"
_RANGE_CHUNK_SIZE = 4096


def explode_range(
    rows: DataFrame, output_column: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    chunk_starts = sequence(
        first.cast("bigint"), last.cast("bigint"), lit(_RANGE_CHUNK_SIZE).cast("bigint")
    )
    chunk_start = col("_start")
    return (
        rows.filter(first <= last)
        .withColumn("_start", explode(chunk_starts))
        .repartition(full_parallelism(rows.sparkSession), *rows.columns, "_start")
        .withColumn(
            output_column,
            explode(
                sequence(
                    chunk_start, least(chunk_start + (_RANGE_CHUNK_SIZE - 1), last)
                )
            ),
        )
        .drop("_start")
    )


def with_previous_row(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    lag_columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the ``lag_columns`` of the preceding row in the group, or null for the first."""
    partitioned = _range_partition(rows, key, order)
    values = struct(*lag_columns)
    boundary_values = (
        partitioned.groupBy(*key, _PARTITION_ID_COLUMN)
        .agg(max_by(values, struct(*order)).alias("_handed"))
        .withColumn(
            "_handed",
            lag("_handed").over(Window.partitionBy(*key).orderBy(_PARTITION_ID_COLUMN)),
        )
        .filter("_handed IS NOT NULL")
    )
    partition_lag = lag(values).over(
        Window.partitionBy(*key, _PARTITION_ID_COLUMN).orderBy(*order)
    )
    joined = lookup(
        partitioned, boundary_values, [*key, _PARTITION_ID_COLUMN], match_nulls=True
    )
    return joined.select(
        *rows.columns, coalesce(partition_lag, "_handed").alias("previous")
    )


def with_running_total(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value`` within each group, and ``group_total``."""
    partitioned = _range_partition(rows, key, order)
    group_window = Window.partitionBy(*key)
    partition_offsets = (
        partitioned.groupBy(*key, _PARTITION_ID_COLUMN)
        .agg(F.sum(value).alias("_own"))
        .select(
            *key,
            _PARTITION_ID_COLUMN,
            (
                F.sum("_own").over(group_window.orderBy(_PARTITION_ID_COLUMN))
                - col("_own")
            ).alias("_before"),
            (F.sum("_own").over(group_window) - col("_own")).alias("_other"),
        )
        .filter("_before != 0 OR _other != 0")
    )
    partition_window = Window.partitionBy(*key, _PARTITION_ID_COLUMN)
    cumulative_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return lookup(
        partitioned, partition_offsets, [*key, _PARTITION_ID_COLUMN], match_nulls=True
    ).select(
        *rows.columns,
        (F.sum(value).over(cumulative_window) + zeroifnull("_before")).alias(
            "running_total"
        ),
        (F.sum(value).over(partition_window) + zeroifnull("_other")).alias(
            "group_total"
        ),
    )


def exact_median(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two if the count is even."""
    value_counts = rows.filter(isnotnull(value)).groupBy(*key, value).count()
    cumulative_counts = with_running_total(value_counts, key, [value], col("count"))
    middle = cumulative_counts.filter(
        "2 * running_total >= group_total AND 2 * (running_total - count) <= group_total"
    )
    return middle.groupBy(*key).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def _range_partition(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep partition IDs stable downstream.
    return materialize(
        rows.repartitionByRange(*key, *order).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )
