"""Skew-safe lag: pair each row with its predecessor, splitting long sequences across tasks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode, expr, lag, lit, struct, xxhash64

from depotlens.operators.partitioning import shuffle_partitions

MAX_SPLIT_POINTS = 2048

Position = tuple[int, ...]


def choose_split_points(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> list[Position]:
    """Return the positions at which to split long sequences, in ascending order.

    Split points come from a bounded random sample of all rows, so each sequence is split in
    proportion to its length. Keys sampled only once are small enough to leave unsplit.
    """
    sample_size = min(8 * shuffle_partitions(df.sparkSession), MAX_SPLIT_POINTS)
    row_hash = xxhash64(key, *order_by)
    # Filter first; otherwise every task would send its own ``sample_size`` rows.
    candidates = df.filter(row_hash / 2.0**64 + 0.5 <= sample_size / max(df.count(), 1))
    sample = (
        candidates.select(key, *order_by).distinct().orderBy(row_hash).take(sample_size)
    )
    key_counts = Counter(row[0] for row in sample)
    return sorted(tuple(row) for row in sample if key_counts[row[0]] > 1)


def with_predecessors(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lag_cols: Sequence[str],
    splits: list[Position],
) -> DataFrame:
    """Add the preceding row's ``lag_cols`` as a ``previous`` struct, dropping each key's first row.

    ``key`` and ``order_by`` must be non-null integer columns that uniquely identify a row.
    Sequences are segmented at ``splits``, which must refer to existing rows. Each boundary row
    ends one segment and starts the next, so every consecutive pair falls in exactly one segment.
    """
    segment = explode(_assign_segments(key, order_by, splits)) if splits else lit(0)
    window = Window.partitionBy(key, "_stretch").orderBy(*order_by)
    return (
        df.withColumn("_stretch", segment)
        .withColumn("previous", lag(struct(*lag_cols)).over(window))
        .filter("previous IS NOT NULL")
        .drop("_stretch")
    )


def _assign_segments(
    key: str, order_by: Sequence[str], splits: list[Position]
) -> Column:
    """Find each row's segment ids (two for a boundary row) by binary search over ``splits``."""
    bounds = f"from_json('{[list(split) for split in splits]}', 'array<array<bigint>>')"
    position = f"CAST(array({', '.join([key, *order_by])}) AS array<bigint>)"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(splits).bit_length()))
    )
    search_expr = f"""aggregate(
        array({steps}), 0,
        (below, step) -> below + if(get({bounds}, below + step - 1) < {position}, step, 0),
        below -> if(get({bounds}, below) = {position}, array(below, below + 1), array(below)))"""
    hot_keys = ", ".join(str(value) for value in sorted({split[0] for split in splits}))
    return expr(f"if({key} IN ({hot_keys}), {search_expr}, array(0))")
