"""Two-stage aggregations: sorted string concatenation, subgroup statistics and vector sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    repeat,
    sort_array,
    struct,
    when,
)

from depotlens.functions.aggregates import population_stddev, value_range
from depotlens.functions.matrices import pack, sum_rows_by, unpack

# ``total`` is the sum of ``terms`` vectors, stored as packed doubles.
SUMS_SCHEMA = "key bigint, terms bigint, total binary"
_SUMS_ARROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "terms": pa.int64(), "total": pa.binary()}
)


def concat_sorted_by_group(
    df: DataFrame, group_cols: Sequence[str], text_col: str, separator: str = ", "
) -> DataFrame:
    """Return each group's ``row_count`` and ``listed``, its non-empty strings in code-point order.

    Duplicates are kept, and ``listed`` is null if no strings remain. The result is a single value,
    so it must fit in one task. However, duplicates are pre-aggregated and distinct strings are
    sorted in balanced range partitions, even if they share a prefix, so the final task only has to
    concatenate prebuilt chunks.
    """
    delimiter = lit(separator)
    text_counts = df.groupBy(
        *group_cols, expr(f"nullif({text_col}, '') AS _text")
    ).count()
    repeated = concat(
        repeat(concat("_text", delimiter), expr("int(count) - 1")), "_text"
    )
    sorted_df = (
        text_counts.repartitionByRange(*group_cols, "_text")
        .sortWithinPartitions(*group_cols, "_text")
        .withColumn("_piece", repeated)
    )

    def concat_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flagged = pa.table(batch).append_column("_blank", batch["_text"].is_null())
            runs = flagged.group_by(
                [*group_cols, "_blank"], use_threads=False
            ).aggregate([("_text", "min"), ("count", "sum"), ("_piece", "list")])
            joined = pc.binary_join(
                runs["_piece_list"], pa.scalar(separator, batch["_piece"].type)
            )
            run_stats = runs.select([*group_cols, "_text_min", "count_sum"])
            yield from pa.table(
                [*run_stats.columns, joined], schema=batch.schema
            ).to_batches()

    entries = collect_list(when(isnotnull("_text"), struct("_text", "_piece")))
    merged = nullif(
        array_join(sort_array(entries).getField("_piece"), separator), lit("")
    )
    chunks = sorted_df.mapInArrow(concat_within_batches, sorted_df.schema)
    return chunks.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"), merged.alias("listed")
    )


def subgroup_consistency(
    df: DataFrame, key_col: str, subgroup_col: str, value_col: str
) -> DataFrame:
    """Measure how much the mean of ``value_col`` varies across the subgroups of each key.

    Returns the ``subgroups`` count, and the ``range``, population ``stddev`` and unweighted
    ``mean`` of the subgroup means.
    """
    means = df.groupBy(key_col, subgroup_col).agg(avg(value_col).alias("_mean"))
    return means.groupBy(key_col).agg(
        count("*").alias("subgroups"),
        value_range("_mean").alias("range"),
        population_stddev("_mean").alias("stddev"),
        avg("_mean").alias("mean"),
    )


def partial_sums(
    keys: np.ndarray, matrix: np.ndarray, vector_counts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Sum a task's rows by key, as input to ``merge_sums``.

    ``vector_counts`` is the number of vectors each row represents, one by default.
    """
    unique_keys, totals = sum_rows_by(keys, matrix)
    counts = np.bincount(unique_keys.searchsorted(keys), vector_counts).astype(np.int64)
    return pa.record_batch(
        [unique_keys, counts, pack(totals)], schema=_SUMS_ARROW_SCHEMA
    )


def merge_sums(partials: DataFrame, width: int) -> DataFrame:
    """Merge partial sums into one total per key, streaming so no task holds a whole group."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            sums = pa.concat_batches([*pending, batch.cast(_SUMS_ARROW_SCHEMA)])
            totals = unpack(sums["total"], width, np.float64)
            sums = partial_sums(
                sums["key"].to_numpy(), totals, sums["terms"].to_numpy()
            )
            # Buffer the last key, since it may continue in the next batch.
            yield sums[:-1]
            pending = [sums[-1:]]
        yield from pending

    return (
        partials.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(merge, SUMS_SCHEMA)
    )


def collect_sums(
    partials: DataFrame, keys: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the counts and totals for keys 0 to ``keys`` - 1 into fixed-size arrays."""
    counts = np.zeros(keys, np.int64)
    totals = np.zeros((keys, width))
    for row in merge_sums(partials, width).collect():
        counts[row.key], totals[row.key] = row.terms, np.frombuffer(row.total)
    return counts, totals
