"""Strict parsing of date and timestamp strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted formats: yyyy-MM-dd and yyyy-MM-dd HH:mm:ss, for years 1 to 9999.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_day(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null if the format or date is invalid."""
    return _parse(column, _DATE_PATTERN, 10, "date")


def parse_time(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    return _parse(column, _TIMESTAMP_PATTERN, 19, "timestamp_ntz")


def _parse(column: str, pattern: str, length: int, data_type: str) -> Column:
    # A plain cast is too lenient: it accepts padding, short fields and trailing text.
    text_expr = f"CAST({column} AS string)"
    matches_format = (
        f"octet_length({text_expr}) = {length} AND {text_expr} RLIKE '^{pattern}'"
    )
    return expr(
        f"CASE WHEN {matches_format} THEN try_cast({text_expr} AS {data_type}) END"
    )
