"""Streaming jobs over the source tables of the graph's edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.joins import lookup, union_all
from depotlens.plans.network import build_graph_from_tables
from depotlens.sources.feeds import read_table, stream_table
from depotlens.sources.keyed import KeyedTable
from depotlens.sources.workspace import materialized, resolve_output_folder
from depotlens.streaming.runner import Pace, deduplicate_stream, for_each_batch

__all__ = ["stream_item_edge_counts"]

# Maps each count column to the edge label it counts.
_EDGE_COUNT_LABELS = {
    "order_edges": "order_contains_item",
    "line_edges": "order_item_contains_item",
    "log_edges": "maintenance_log_for_item",
}


def stream_item_edge_counts(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each item's edge counts as order lines and maintenance logs arrive.

    The streaming query only deduplicates. Each micro-batch is then built into a small graph,
    whose in-degrees are added to the stored counts of the affected items.
    """
    lines = stream_table(spark, source, "order_items", pace.files_per_batch)
    logs = stream_table(spark, source, "maintenance_logs", pace.files_per_batch)
    streams = [
        lines.select("order_item_id", "order_id", "item_id"),
        logs.select("log_id", "item_id"),
    ]
    deduplicated_df = deduplicate_stream(
        union_all(streams), ["order_item_id", "log_id"]
    )
    static_tables = {
        name: read_table(spark, source, name)
        for name in ("supply_items", "purchase_orders")
    }
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/item_edge_counts", "item_id"
    )
    table.create(
        ", ".join(f"{column} bigint" for column in ("item_id", *_EDGE_COUNT_LABELS))
    )

    def upsert_batch(batch_df: DataFrame, epoch: int) -> None:
        batch_tables = {
            "order_items": batch_df.filter("order_item_id IS NOT NULL"),
            "maintenance_logs": batch_df.filter("log_id IS NOT NULL"),
        }
        delta_df = build_graph_from_tables(static_tables | batch_tables).in_degrees(
            "supply_items"
        )
        delta_df = delta_df.withColumnRenamed("target_id", "item_id")
        total_exprs = (
            f"coalesce({name}, 0) + {label} AS {name}"
            for name, label in _EDGE_COUNT_LABELS.items()
        )
        with materialized(delta_df) as delta_df:
            joined_df = lookup(
                delta_df, table.near(delta_df), "item_id", "left", spread_by="item_id"
            )
            table.upsert(joined_df.selectExpr("item_id", *total_exprs), "stream", epoch)

    for_each_batch(deduplicated_df, upsert_batch, f"{table.path}/_checkpoint", pace)
    return table.read()
