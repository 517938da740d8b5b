"""Maintenance log reports: overdue service, recurring faults and post-delivery maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, datediff, desc, expr

from depotlens.embedding.columns import text_distance
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.operators.joins import lookup
from depotlens.operators.ranking import top_k_per_group
from depotlens.operators.sequences import choose_split_points, with_predecessors
from depotlens.plans.deliveries import dated_orders, join_order_items
from depotlens.sources.feeds import Source, read_table
from depotlens.sources.workspace import materialize

__all__ = ["maintenance_after_orders", "overdue_maintenance", "recurring_faults"]

OVERDUE_CUTOFF = date(2027, 1, 1)


def overdue_maintenance(
    spark: SparkSession, source: Source, cut_off: date = OVERDUE_CUTOFF
) -> DataFrame:
    """Return items overdue for service as of ``cut_off``, based on their latest log before it."""
    cutoff_date = expr(f"DATE '{cut_off.isoformat()}'")
    logs = read_table(spark, source, "maintenance_logs").filter(
        col("maintenance_date") < cutoff_date
    )
    latest_logs = top_k_per_group(
        logs, ["item_id"], [desc("maintenance_date"), desc("log_id")], 1
    )
    return (
        latest_logs.filter(col("next_service_date") < cutoff_date)
        .join(read_table(spark, source, "supply_items"), "item_id")
        .select(
            "item_id",
            "item_name",
            "log_id",
            "maintenance_date",
            "next_service_date",
            datediff(cutoff_date, "next_service_date").alias("days_overdue"),
        )
    )


def recurring_faults(
    spark: SparkSession, source: Source, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Compute the text embedding distance and days between consecutive logs for each item."""
    logs = _read_dated_logs(spark, source, "log_text")
    sort_cols = ["day", "log_id"]
    split_points = choose_split_points(logs, "item_id", sort_cols)
    pairs = with_predecessors(
        logs.distinct(), "item_id", sort_cols, [*sort_cols, "log_text"], split_points
    )
    return pairs.select(
        "log_id",
        "item_id",
        expr("previous.log_id AS previous_log_id"),
        expr("day - previous.day AS days_since"),
        text_distance("log_text", "previous.log_text", encoder).alias("distance"),
    )


def maintenance_after_orders(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """Count maintenance logs for each delivered order's items within ``days`` after delivery.

    Avoids a range join between orders and logs by computing a running log count per item. The
    running count has at most one row per item and day, regardless of log volume.
    """
    orders = dated_orders(spark, source).selectExpr(
        "order_id", "unix_date(delivered_on) AS day"
    )
    items = read_table(spark, source, "supply_items").select("item_id")
    delivered_items = materialize(
        join_order_items(spark, source, orders.filter("day IS NOT NULL"))
    )

    # A log counts toward deliveries in the inclusive range [log day - days, log day].
    deltas = (
        _read_dated_logs(spark, source)
        .distinct()
        .selectExpr(
            "item_id", f"stack(2, day - {days:d}, 1, day + 1, -1) AS (day, change)"
        )
    )
    running_window = (
        Window.partitionBy("item_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    log_counts = (
        deltas.union(delivered_items.selectExpr("item_id", "day", "0"))
        .groupBy("item_id", "day")
        .agg(
            F.sum("change").alias("net_change"),
            expr("bool_or(change = 0) AS has_delivery"),
        )
        .withColumn("logs", F.sum("net_change").over(running_window))
        .filter("has_delivery")
        .join(items, "item_id")
        .select("item_id", "day", "logs")
    )
    return (
        lookup(delivered_items, log_counts, ["item_id", "day"], spread_by="order_id")
        .groupBy("order_id", date_from_unix_date("day").alias("delivered_on"))
        .agg(
            count("*").alias("item_count"),
            expr("count_if(logs > 0) AS serviced_items"),
            F.sum("logs").alias("log_count"),
        )
    )


def _read_dated_logs(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    return (
        read_table(spark, source, "maintenance_logs")
        .filter("item_id IS NOT NULL AND maintenance_date IS NOT NULL")
        .selectExpr("log_id", "item_id", "unix_date(maintenance_date) AS day", *columns)
    )
