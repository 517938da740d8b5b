"""Sort orders shared by all rankings.

Null sorts as the largest value. Scores are compared at nine decimal places, so that floating-point
error from a distributed sum can't override the tie-breaker columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr

_SCORE_SCALE = 1e9


def ascending(*columns: Column | str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [asc_nulls_last(column) for column in columns]


def descending(column: Column | str, *tie_breakers: Column | str) -> list[Column]:
    """Sort by ``column`` descending with nulls first, then by ``tie_breakers`` ascending."""
    return [desc_nulls_first(column), *ascending(*tie_breakers)]


def score_key(column: str) -> Column:
    """Scale and round a score for use as a sort key."""
    return expr(f"rint({column} * {_SCORE_SCALE:e})")


def score_keys(scores: np.ndarray) -> np.ndarray:
    """Compute the equivalent of ``score_key`` for a NumPy array of scores."""
    keys = scores * _SCORE_SCALE
    return np.rint(keys, out=keys)
