"""Validation of keys, prices and ratings. Spark orders NaN above infinity, so one comparison excludes both."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

STAR_RATINGS = range(1, 6)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_finite(column: str) -> Column:
    return F.abs(column) < math.inf


def is_valid_price(column: str) -> Column:
    """Check that a value is positive and finite."""
    return (col(column) > 0) & (col(column) < math.inf)


def valid_price_or_null(column: str = "price") -> Column:
    """Return the price if it is positive and finite, otherwise null."""
    return when(is_valid_price(column), col(column))


def is_valid_rating(column: str = "rating") -> Column:
    return col(column).between(min(STAR_RATINGS), max(STAR_RATINGS))


def valid_rating_or_null(column: str = "rating") -> Column:
    """Return the rating if it is 1 to 5 stars, otherwise null."""
    return when(is_valid_rating(column), col(column))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given range."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
