"""Shared streaming helpers for deduplication and checkpointed query execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from depotlens.sources.workspace import is_local, materialized

# Unbounded state outgrows the heap, so use RocksDB unless the session configures a state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and an optional trigger interval (e.g. ``"1 minute"``)."""

    files_per_batch: int = 1000
    interval: str | None = None


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how late duplicates arrive.

    Streaming deduplication shuffles every row before dropping any, so a heavily duplicated key
    would overload one task. To limit this skew, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger_config: Pace
) -> None:
    """Run the query until all available data is processed or, with an interval, until stopped."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State store partitions are never coalesced, and the default 200 is excessive locally.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        # The query copies the session config on start, so the settings can be unset afterwards.
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_config: Pace,
) -> None:
    """Pass each micro-batch's updated rows to ``write_batch``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if every partition is fully consumed. ``write_batch`` may skip a
        # replayed batch or read one twice, so materialize the whole batch exactly once here.
        with materialized(batch_df) as materialized_df:
            write_batch(materialized_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(stream.sparkSession, writer, checkpoint, trigger_config)
