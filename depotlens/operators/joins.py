"""Skew-aware joins that keep tasks balanced when a hot key dominates a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, when

from depotlens.operators.partitioning import (
    broadcast_threshold,
    estimated_bytes,
    find_hot_keys,
    input_bytes,
    salt_bucket,
    shuffle_partitions,
    estimate_task_count,
)
from depotlens.sources.workspace import materialize

_MIN_SALT_BUCKETS = 2048
# A semi-join prefilter pays off once a table exceeds the broadcast threshold by this factor.
_SKEW_RATIO = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: str | list[str],
    skewed_like: DataFrame | None = None,
    measure: bool = False,
    by_files: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    The table is broadcast if its estimated size is within the broadcast threshold. Otherwise the
    hot keys of ``rows`` are salted: their rows are distributed across salt buckets by
    ``spread_by``, and the table's rows for only those keys are replicated to each bucket. Other
    keys are left to adaptive query execution. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.

    Detecting hot keys requires a scan. If ``rows`` is expensive to compute, pass its source feed as
    ``skewed_like`` to scan that instead. Set ``measure`` to materialize and recheck a table that is
    likely much smaller than Spark's estimate. Set ``by_files`` for a narrow, unfiltered projection
    of a feed. It is then sized by its input files, as in ``disable_broadcast_if_large``, and if it
    is large, the join's task count scales with the input files of both sides.
    """
    threshold = broadcast_threshold(rows.sparkSession)
    is_large = by_files and input_bytes(table) > threshold
    if input_bytes(rows) <= threshold:
        if how != "inner" and (
            is_large or input_bytes(table) > _SKEW_RATIO * threshold
        ):
            # A left join can't broadcast its small left side, so prefilter the table by its keys.
            table = table.join(rows.select(on).distinct(), on, "left_semi")
        return rows.join(table, on, how)
    skew_source = rows if skewed_like is None else skewed_like
    keys = _to_column_list(on)
    salt_cols = _to_column_list(spread_by)
    if is_large:
        num_tasks = estimate_task_count(rows, table)
        return _salted_join(
            rows,
            disable_broadcast_if_large(table),
            keys,
            how,
            salt_cols,
            skew_source,
            num_tasks,
        )
    if estimated_bytes(table) <= threshold:
        return rows.join(table, on, how)
    if measure and estimated_bytes(table := materialize(table)) <= threshold:
        return rows.join(table, on, how)
    return _salted_join(rows, table, keys, how, salt_cols, skew_source)


def disable_broadcast_if_large(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if the table's total input file size exceeds the broadcast threshold.

    Spark estimates a column's share of the compressed file from the width of its type. Millions of
    keys can therefore pass its size check and then use about twenty times the estimated memory.
    """
    is_large = input_bytes(table) > broadcast_threshold(table.sparkSession)
    return table.hint("merge") if is_large else table


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    within: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of ``left`` and ``right`` blocks that match on ``within``.

    Both sides need ``left_blocks`` and ``right_blocks``, the block counts for the group, and
    ``block``, the row's block index. No task holds more than two blocks at a time. ``compare`` may
    receive an empty block.
    """

    def replicate_blocks(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = (
            df.withColumnRenamed("block", f"_{side}")
            .withColumn(
                f"_{other_side}",
                expr(f"explode(sequence(0, int({other_side}_blocks) - 1))"),
            )
            .drop("left_blocks", "right_blocks")
        )
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return replicated.toDF(*replicated.columns).groupBy(*within, "_left", "_right")

    cogrouped = replicate_blocks(left, "left", "right").cogroup(
        replicate_blocks(right, "right", "left")
    )
    return cogrouped.applyInArrow(lambda lhs, rhs: compare(lhs, rhs), schema)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    salt_cols: list[str],
    skew_source: DataFrame,
    num_tasks: int | None = None,
) -> DataFrame:
    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_tasks:
            left = left.repartition(num_tasks, *on)
            right = right.repartition(num_tasks, *on)
        return left.join(right, on, how)

    # All sides must hash the same types to agree on which keys are salted.
    types = {key: rows.schema[key].dataType.simpleString() for key in keys}
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in types)})"
    )
    num_partitions = num_tasks or shuffle_partitions(rows.sparkSession)
    hot_keys = find_hot_keys(skew_source, key_hash, num_partitions)
    if not hot_keys:
        return join(rows, table, keys)

    # Salt buckets hash to arbitrary partitions, so balancing the load takes many per partition.
    total_buckets = max(16 * num_partitions, _MIN_SALT_BUCKETS)
    bucket_counts = ", ".join(
        f"{key}L, {math.ceil(fraction * total_buckets)}"
        for key, fraction in hot_keys.items()
    )
    is_hot = f"{key_hash} IN ({', '.join(map(str, hot_keys))})"
    num_buckets = f"map({bucket_counts})[{key_hash}]"
    salt = when(expr(is_hot), salt_bucket(salt_cols, num_buckets)).otherwise(0)
    all_salts = expr(f"explode(if({is_hot}, sequence(0, {num_buckets} - 1), array(0)))")
    salted = rows.withColumn("_lane", salt)
    replicated = table.withColumn("_lane", all_salts)
    return join(salted, replicated, [*keys, "_lane"]).drop("_lane")


def _to_column_list(columns: str | list[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
