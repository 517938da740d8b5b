"""Global and per-group ranking. Top-k operators limit rows in each task before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from depotlens.functions.ordering import ascending
from depotlens.sources.workspace import materialize


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. End ``order_by`` with a key to break ties deterministically."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle, so even a skewed group shuffles only ``k`` rows per task.
    """
    col_name = rank_col or "_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(col_name, row_number().over(window)).filter(
        f"{col_name} <= {k:d}"
    )
    return ranked if rank_col else ranked.drop(col_name)


def top_k_distinct(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` distinct rows in ascending order, shuffling at most ``k`` per task."""
    sort_keys = [(column, "ascending") for column in order_by]

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_batches = []
        for batch in batches:
            combined = pa.Table.from_batches([*top_batches, batch])
            distinct = combined.group_by(
                combined.column_names, use_threads=False
            ).aggregate([])
            top_batches = (
                distinct.sort_by(sort_keys)[:k].cast(batch.schema).to_batches()
            )
        yield from top_batches

    return top_k(
        df.mapInArrow(select_top_k, df.schema).distinct(), ascending(*order_by), k
    )


def rank_all(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must define a total order.

    Each range partition is numbered separately and offset by the number of rows before it.
    """
    partitioned = df.repartitionByRange(*order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    sizes = partitioned.groupBy("_range").agg(count("*").alias("_size"))
    offsets = sizes.selectExpr(
        "_range", "sum(_size) OVER (ORDER BY _range) - _size AS _start"
    )
    rank = col("_start") + row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, "_range").select(*df.columns, rank.alias(rank_col))
