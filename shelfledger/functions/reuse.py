"""Explicit common subexpression elimination for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it.

    Spark eliminates common subexpressions in a plain projection, but not inside conditionals, lambdas or generators.
    """
    return transform(array(value), func)[0]
