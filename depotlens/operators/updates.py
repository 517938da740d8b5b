"""Operators for adding columns and updating rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, lit, when


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a null column of the given type if it does not already exist."""
    return df if name in df.columns else df.withColumn(name, lit(None).cast(data_type))


def update_by_key(
    df: DataFrame, updates: DataFrame, key: str, flag: str | None = None
) -> DataFrame:
    """Apply ``updates``, including nulls, to matching rows and leave other rows unchanged.

    ``updates`` contains ``key`` and the columns to set. Unmatched updates are ignored, and
    multiple updates for one row raise an error. If given, ``flag`` names a boolean column that
    marks the updated rows.
    """
    update_cols = [column for column in updates.columns if column != key]
    changes = updates.groupBy(key).agg(
        count("*").alias("_updates"),
        *(first(column).alias(f"_new_{column}") for column in update_cols),
    )
    is_updated = expr(
        f"if(_updates > 1, raise_error('several updates for {key} ' || {key}), _updates <=> 1)"
    )
    assignments = {
        col: when(is_updated, F.col(f"_new_{col}")).otherwise(F.col(col))
        for col in update_cols
    }
    flag_cols = [is_updated.alias(flag)] if flag else []
    return (
        df.join(changes, key, "left")
        .withColumns(assignments)
        .select(*df.columns, *flag_cols)
    )
