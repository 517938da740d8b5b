"""Aggregates that avoid rounding errors that could affect thresholds or ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count, expr, try_divide


def rating_total(column: str = "rating") -> Column:
    """Return the exact sum of ratings, using a wider decimal type to avoid overflow."""
    return expr(f"sum(CAST({column} AS decimal(8,1)))")


def mean_rating(column: str = "rating") -> Column:
    """Return the mean rating as a double.

    A decimal average is rounded and a double average accumulates floating-point error, so either
    can flip a threshold comparison. Dividing the exact sum once avoids this.
    """
    return try_divide(rating_total(column).cast("double"), count(column))


def value_range(column: str) -> Column:
    """Return the maximum value minus the minimum."""
    return expr(f"max({column}) - min({column})")


def population_stddev(column: str) -> Column:
    """Return the population standard deviation.

    The result is exactly 0 when all values are equal, regardless of partitioning.
    """
    return expr(f"if(min({column}) = max({column}), 0D, stddev_pop({column}))")
