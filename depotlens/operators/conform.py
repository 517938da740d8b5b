"""Validate a feed against its table spec and mark each row as accepted or rejected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from depotlens.functions.dates import parse_day, parse_time
from depotlens.functions.ordering import ascending
from depotlens.operators.audit import find_invalid_values
from depotlens.operators.joins import lookup
from depotlens.operators.partitioning import salt_bucket, shuffle_partitions
from depotlens.schema import TableSpec
from depotlens.sources.stored import COPIES, RAW_ROW, REASON
from depotlens.sources.workspace import materialize


def conform(
    df: DataFrame,
    spec: TableSpec,
    parent_keys: Mapping[str, DataFrame],
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per distinct input row, cast to ``spec`` and with its validation result.

    Empty strings become null. A row is rejected for a null key, a string over its length limit, an
    invalid date or time, a foreign key missing from its parent, or a key in ``existing_keys``. When
    the remaining rows share a key, the first in the table's precedence order is accepted.

    ``parent_keys`` maps each parent table to a single-column DataFrame of its keys. See
    ``with_validation_result`` for the output columns.
    """
    source_df, columns = df, df.columns
    reasons = row_validation_errors(spec)
    has_duplicate_keys = False
    has_hot_key = False
    reference_keys = {
        column: parent_keys[parent] for column, parent in spec.parents.items()
    }
    error_messages = {
        column: f"is not in {parent}" for column, parent in spec.parents.items()
    }
    if spec.key:
        reference_keys[spec.key], error_messages[spec.key] = (
            existing_keys,
            "is already stored",
        )
    if reference_keys:
        # Validate distinct key values, then join only the few invalid ones back to the wide rows.
        invalid_condition = (
            f"value IS NOT NULL AND listed = (column_name = '{spec.key}')"
        )
        key_values = materialize(
            find_invalid_values(source_df, reference_keys, invalid_condition)
        )
        stats = bool_or("faulty"), F.sum("uses"), F.max("most_uses")
        stats = {
            row[0]: row[1:]
            for row in key_values.groupBy("column_name").agg(*stats).collect()
        }
        _, total_count, max_key_count = stats.get(spec.key, (False, 0, 0))
        has_duplicate_keys = max_key_count > 1
        has_hot_key = has_duplicate_keys and _fills_a_task(
            df, max_key_count, total_count
        )
        # Collapse heavily duplicated rows before any other step shuffles them.
        df = _count_duplicates(df) if has_hot_key else df
        for column in (
            column for column in reference_keys if column in stats and stats[column][0]
        ):
            invalid_keys = key_values.filter(f"faulty AND column_name = '{column}'")
            invalid_keys = invalid_keys.selectExpr(
                f"value AS {column}", f"true AS _bad_{column}"
            )
            df = lookup(
                df,
                invalid_keys,
                column,
                "left",
                spread_by=columns,
                skewed_like=source_df,
            )
            reasons.append(
                when(col(f"_bad_{column}"), f"{column} {error_messages[column]}")
            )
    df = df.select(*columns, *([COPIES] if has_hot_key else []), join_reasons(reasons))

    if has_hot_key:
        df = _reject_duplicate_keys(
            df, spec, columns, shuffle_partitions(df.sparkSession)
        )
    elif has_duplicate_keys:
        # With no hot key, a single shuffle by key serves both steps.
        df = _reject_duplicate_keys(
            _count_duplicates(df.repartition(spec.key)), spec, columns, 1
        )
    return with_validation_result(df, typed_columns(spec, columns))


def row_validation_errors(spec: TableSpec) -> list[Column]:
    """Return one error message column per row-level rule, null where the row passes."""
    errors = [when(isnull(spec.key), f"{spec.key} is null")] if spec.key else []
    for column, limit in spec.limits.items():
        errors.append(
            when(expr(f"length({column}) > {limit}"), f"{column} exceeds {limit}")
        )
    for columns, parse, kind in (
        (spec.days, parse_day, "date"),
        (spec.times, parse_time, "time"),
    ):
        for column in columns:
            is_invalid = expr(f"CAST({column} AS string) != ''") & isnull(parse(column))
            errors.append(when(is_invalid, f"{column} is not a valid {kind}"))
    return errors


def join_reasons(reasons: list[Column]) -> Column:
    """Concatenate a row's error messages into ``reject_reason``, or null if there are none."""
    return nullif(concat_ws("; ", *reasons), lit("")).alias(REASON)


def typed_columns(spec: TableSpec, columns: list[str]) -> dict[str, Column]:
    """Return expressions that convert the given feed columns to their stored types."""
    typed_cols = {}
    for column in columns:
        if column in spec.days:
            typed_cols[column] = parse_day(column)
        elif column in spec.times:
            typed_cols[column] = parse_time(column)
        elif spec.columns[column] == "string":
            typed_cols[column] = expr(f"nullif({column}, '')")
        else:
            typed_cols[column] = expr(f"CAST({column} AS {spec.columns[column]})")
        if column in spec.lenient_days:
            typed_cols[f"{column}_date"] = parse_day(column)
    return typed_cols


def with_validation_result(
    df: DataFrame, typed_cols: Mapping[str, Column]
) -> DataFrame:
    """Project rows with a ``reject_reason`` column so one write populates table and quarantine.

    Accepted rows populate ``typed_cols``, while rejected rows keep their input in ``raw_row``.
    ``copies`` is the number of times the row occurred in the input.
    """
    is_accepted = isnull(REASON)
    raw_row = struct(
        *(column for column in df.columns if column not in (REASON, COPIES))
    )
    return df.select(
        *(when(is_accepted, value).alias(name) for name, value in typed_cols.items()),
        REASON,
        COPIES if COPIES in df.columns else expr(f"1L AS {COPIES}"),
        when(~is_accepted, raw_row).alias(RAW_ROW),
    )


def _fills_a_task(df: DataFrame, key_count: int, total_count: int) -> bool:
    return 4 * key_count * shuffle_partitions(df.sparkSession) > total_count


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def _reject_duplicate_keys(
    df: DataFrame, spec: TableSpec, columns: list[str], num_buckets: int
) -> DataFrame:
    """Accept one row per key. With salting, only each bucket's top row enters the final ranking."""
    precedence = typed_columns(
        spec, [name for name in spec.precedence if name in columns]
    )
    # Break ties on the raw columns so that a retried task selects the same row.
    order = ascending(isnotnull(REASON), *precedence.values(), *columns)

    def mark_duplicates(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(spec.key, *salt_cols).orderBy(*order)
        )
        duplicate_reason = when(rank > 1, f"{spec.key} is taken by another row")
        return candidates.withColumn(REASON, coalesce(REASON, duplicate_reason))

    if num_buckets == 1:
        return mark_duplicates(df)
    salt = salt_bucket(columns, num_buckets)
    return mark_duplicates(mark_duplicates(df, salt), when(isnotnull(REASON), salt))
