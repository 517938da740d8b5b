"""Helpers for size estimation, size-based partitioning and skew handling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, xxhash64

MAX_HOT_VALUES = 512
_SAMPLE_BYTES_PER_PARTITION = 64 << 10
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SIGHTINGS = 8
# Key columns can expand to 100x their compressed size in hash tables and sorts.
_FILE_BYTES_PER_TASK = 4 << 20
_UNKNOWN_BYTES = 1 << 62


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast ``rows``."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, or a very large value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate the number of tasks needed for a fixed input file size per task.

    Returns None, deferring to Spark, if the size is unknown or needs at most one task per core.
    """
    total_bytes = sum(map(input_bytes, tables))
    num_tasks = math.ceil(total_bytes / _FILE_BYTES_PER_TASK)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return num_tasks if cores < num_tasks and total_bytes < _UNKNOWN_BYTES else None


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, scaling the task count with the input to bound partition size."""
    num_tasks = estimate_task_count(rows)
    if not num_tasks:
        return rows.dropDuplicates([key])
    if find_hot_keys(rows, f"xxhash64({key})"):
        # Deduplicate first, so hot keys are reduced map-side before being shuffled to one task.
        return rows.dropDuplicates([key]).repartition(num_tasks, xxhash64(key))
    return rows.repartition(num_tasks, key).dropDuplicates([key])


def find_hot_keys(
    rows: DataFrame, key_expr: str, partitions: int | None = None
) -> dict[int, float]:
    """Map each key that fills at least a quarter of a partition to its fraction of all rows.

    ``key_expr`` must be non-null. Hot keys are detected by sampling; missing one can cause skew
    but never loses rows.
    """
    partitions = partitions or shuffle_partitions(rows.sparkSession)
    fraction = partitions * _SAMPLE_BYTES_PER_PARTITION / max(input_bytes(rows), 1)
    fraction = min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0)
    counts = (
        rows.selectExpr(f"{key_expr} AS value")
        .sample(fraction, 0)
        .rollup("value")
        .count()
    )
    # The rollup's grand total row has a null value and sorts first.
    top_counts = dict(counts.orderBy(desc("count"), "value").take(MAX_HOT_VALUES + 1))
    total = top_counts.pop(None, 0)
    min_count = max(total / (4 * partitions), _MIN_SIGHTINGS)
    return {
        value: count / total
        for value, count in top_counts.items()
        if count >= min_count
    }


def salt_bucket(columns: list[str], num_buckets: int | str) -> Column:
    """Hash ``columns`` to a salt in ``[0, num_buckets)`` that is stable across task retries."""
    return expr(f"CAST(pmod(xxhash64({', '.join(columns)}), {num_buckets}) AS int)")
