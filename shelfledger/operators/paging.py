"""Completeness checks for paginated collections, such as a listing or a product's reviews.

A collection is one paginated resource in one run, and its first page reports the total page count. These operators
never collect a whole collection in one task, since a single product can account for a large share of all review pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    when,
    zeroifnull,
)

from shelfledger.operators.joins import lookup
from shelfledger.operators.sequences import explode_range

_MAX_PAGE_NUMBER = 2**31 - 1


def aggregate_page_outcomes(
    pages: DataFrame, collection_key: Sequence[str], content_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate classified responses into one row per requested page.

    ``attempts``, ``last_status`` and ``last_reason`` describe the requests. If ``is_good`` is true, ``last_page`` and
    the ``content_columns`` come from the latest successful response; a later failure does not overwrite them.
    """
    successful_fetch_id = when(isnull("reason"), col("fetch_id"))
    return pages.groupBy(*collection_key, "page").agg(
        count_distinct("fetch_id").alias("attempts"),
        max_by("status_code", "fetch_id").alias("last_status"),
        max_by("reason", "fetch_id").alias("last_reason"),
        bool_or(isnull("reason")).alias("is_good"),
        *(
            max_by(name, successful_fetch_id).alias(name)
            for name in ("last_page", *content_columns)
        ),
    )


def get_page_counts(
    outcomes: DataFrame, collection_key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each collection's ``page_count`` as reported by page 1, or null if that page failed or omits it.

    ``aggregates`` are additional aggregations over a collection's pages, computed in the same pass.
    """
    reported_count = F.max(when(col("page") == 1, col("last_page")))
    return outcomes.groupBy(*collection_key).agg(
        reported_count.alias("page_count"), *aggregates
    )


def filter_valid_pages(
    outcomes: DataFrame, page_counts: DataFrame, collection_key: Sequence[str]
) -> DataFrame:
    """Keep the successful pages from 1 to ``page_count`` for the collections in ``page_counts``."""
    return lookup(
        outcomes.filter("is_good"), page_counts, collection_key, "inner"
    ).filter("page BETWEEN 1 AND page_count")


def compute_completeness(
    outcomes: DataFrame, collection_key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Extend ``get_page_counts`` with each collection's ``first_failed_page``, null if all expected pages succeeded."""
    successful = outcomes.filter("is_good AND page >= 1").select(
        *collection_key, col("page").cast("bigint")
    )
    gaps = successful.withColumn("page", col("page") + 1).join(
        successful, [*collection_key, "page"], "left_anti"
    )
    first_gaps = gaps.groupBy(*collection_key).agg(F.min("page").alias("gap"))
    first_failed = when(isnull("page_count"), 1).when(
        col("gap") <= col("page_count"), col("gap")
    )
    return (
        get_page_counts(outcomes, collection_key, *aggregates)
        .join(first_gaps, list(collection_key), "left")
        .withColumn("first_failed_page", first_failed)
        .drop("gap")
    )


def get_expected_pages(outcomes: DataFrame, collection_key: Sequence[str]) -> DataFrame:
    """Return one row per page up to each collection's reported page count, always including page 1."""
    last_page = least(greatest("page_count", lit(1)), lit(_MAX_PAGE_NUMBER))
    pages = explode_range(
        get_page_counts(outcomes, collection_key), "page", lit(1), last_page
    )
    return pages.select(*collection_key, col("page").cast("int"))


def find_missing_pages(outcomes: DataFrame, collection_key: Sequence[str]) -> DataFrame:
    """Return the expected pages that have no successful response, with their ``attempts`` and ``last_status``."""
    return (
        get_expected_pages(outcomes, collection_key)
        .join(outcomes, [*collection_key, "page"], "left")
        .filter("is_good IS NOT TRUE")
        .select(
            *collection_key,
            "page",
            zeroifnull("attempts").alias("attempts"),
            "last_status",
        )
    )
