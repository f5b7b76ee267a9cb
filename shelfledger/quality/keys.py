"""Primary key and foreign key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shelfledger.functions.numbers import all_not_null
from shelfledger.operators.keyed import find_key_violations, union_all
from shelfledger.plans import star
from shelfledger.schemas import (
    CUSTOMERS,
    DIMENSIONS,
    DOUBLE,
    FACTS,
    PRODUCT_FEED,
    PRODUCTS,
    DAILY_PRICE_KEY,
    REVIEW_FEED,
    REVIEWS,
    SELLERS,
    WAREHOUSE_TABLES,
    Feed,
    TableSpec,
)
from shelfledger.sources.dataset import Dataset


def batch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary key violations that would remain in each run's batch after dropping only exact duplicates.

    A violation is a ``null_key``, or a ``conflict`` when the run contains different rows with the same key.
    """
    data = Dataset(spark, data_dir)

    def hash_batch_rows(feed: Feed, specs: Sequence[TableSpec]) -> DataFrame:
        return data.good(feed).select(
            "run_date", "fetch_id", "position", inline(array(*map(_row_digest, specs)))
        )

    row_hashes = hash_batch_rows(PRODUCT_FEED, [PRODUCTS, SELLERS]).union(
        hash_batch_rows(REVIEW_FEED, [CUSTOMERS, REVIEWS])
    )
    group_cols = ["run_date", "table_name", "key_value"]
    violation = when(isnull("key_value"), "null_key").when(
        col("distinct_rows") > 1, "conflict"
    )
    return (
        row_hashes.distinct()
        .groupBy(group_cols)
        .agg(
            count_distinct("digest").alias("distinct_rows"),
            count("*").alias("source_rows"),
        )
        .select(
            *group_cols, violation.alias("violation"), "distinct_rows", "source_rows"
        )
        .filter("violation IS NOT NULL")
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null (``null_key``) and duplicate (``repeated``) primary keys in the six warehouse tables.

    ``key_value`` is a table's first column. The price fact is checked per product and ``date_id``.
    """
    data = Dataset(spark, data_dir)

    def find_table_violations(spec: TableSpec) -> DataFrame:
        key_cols = spec.key or DAILY_PRICE_KEY
        return find_key_violations(data.table(spec), key_cols).select(
            lit(spec.name).alias("table_name"),
            col(key_cols[0]).alias("key_value"),
            *key_cols[1:],
            when(all_not_null(*key_cols), "repeated")
            .otherwise("null_key")
            .alias("violation"),
            col("count").alias("table_rows"),
        )

    violations = union_all(map(find_table_violations, WAREHOUSE_TABLES))
    return violations.select(
        "table_name", "key_value", "date_id", "violation", "table_rows"
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the two fact tables with no matching dimension row, with their row counts and date range."""
    data = Dataset(spark, data_dir)

    def unpivot_foreign_keys(fact: TableSpec) -> DataFrame:
        foreign_keys = [
            dimension.key[0]
            for dimension in DIMENSIONS
            if dimension.key[0] in fact.columns
        ]
        id_cols = [lit(fact.name).alias("fact_table"), col("date_id").alias("day")]
        return data.table(fact).unpivot(
            id_cols, foreign_keys, "column_name", "missing_id"
        )

    dimension_keys = union_all(
        data.table(spec).unpivot([], list(spec.key), "column_name", "missing_id")
        for spec in DIMENSIONS
    )
    fact_keys = (
        union_all(map(unpivot_foreign_keys, FACTS))
        .filter("missing_id IS NOT NULL")
        .groupBy("fact_table", "column_name", "missing_id")
        .agg(
            count("*").alias("fact_rows"),
            F.min("day").alias("first_date_id"),
            F.max("day").alias("last_date_id"),
        )
    )
    return fact_keys.join(
        dimension_keys, ["column_name", "missing_id"], "left_anti"
    ).select(fact_keys.columns)


def _row_digest(spec: TableSpec) -> Column:
    """Build a struct of table name, key and SHA-256 row hash. Hashing avoids shuffling long descriptions."""
    columns = star.column_expressions(spec)
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    columns |= {
        field.name: columns[field.name] + 0.0
        for field in spec.schema
        if field.dataType == DOUBLE
    }
    values = [value.alias(name) for name, value in columns.items()]
    return struct(
        lit(spec.name).alias("table_name"),
        columns[spec.key[0]].alias("key_value"),
        unhex(sha2(to_json(struct(*values)), 256)).alias("digest"),
    )
