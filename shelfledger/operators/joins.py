"""Joins and salting helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    explode,
    expr,
    greatest,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

SALT_COLUMN = "_block"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a lookup table with few rows per key, letting adaptive query execution split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. That excludes the common cases: a table that was just aggregated by the join key, or a result
    that is aggregated by it next. A null-safe comparison partitions on expressions other than the plain key, which
    gives the join its own shuffles. A table that Spark measures as small is broadcast instead. Consecutive lookups
    on the same key would share a shuffle again, so join their two lookup tables first.

    Null keys never match unless ``match_nulls`` is set, in which case they match each other.
    """
    key_columns = [key] if isinstance(key, str) else list(key)
    aliases = {name: f"_table_{name}" for name in key_columns}
    if not match_nulls:
        table = table.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
        )
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, including null keys. Unlike a window, this lets a group span multiple tasks."""
    return lookup(
        rows, rows.groupBy(*key).agg(*aggregates), key, "inner", match_nulls=True
    )


def as_of_lookup(
    rows: DataFrame, history: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key on or before its date.

    ``history`` has one row per key and date. Only the distinct requested dates are unioned with it, so each window
    partition is bounded by the number of calendar days, regardless of the input row count.
    """
    value_columns = [name for name in history.columns if name not in (key, date_column)]
    lookup_keys = rows.select(key, date_column, lit(True).alias("_asked")).distinct()
    versions = history.select(
        key,
        date_column,
        lit(False).alias("_asked"),
        struct(*value_columns).alias("_known"),
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_column, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = (
        versions.unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=[key, date_column])
        .withColumn("_known", last("_known", ignorenulls=True).over(fill_window))
        .filter("_asked")
    )
    return lookup(
        rows, forward_filled.select(key, date_column, "_known.*"), [key, date_column]
    )


def salt_bucket_count(group_size: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets needed for about ``bucket_size`` rows each, with a minimum of one."""
    return greatest(ceil(group_size / bucket_size), lit(1)).cast("int")


def in_one_block(rows: DataFrame, blocks: Column, member: str) -> DataFrame:
    """Salt the skewed side of a join by hashing the ``member`` column into one of ``blocks`` buckets."""
    return rows.withColumn(SALT_COLUMN, pmod(xxhash64(member), blocks).cast("int"))


def replicate_across_salts(rows: DataFrame, blocks: Column) -> DataFrame:
    """Replicate each row across all of its group's salt buckets, to match the salted side of a join."""
    return rows.withColumn(SALT_COLUMN, explode(sequence(lit(0), blocks - 1)))
