"""Shipping reports that compare shipped quantities with orders and stock on hand.

Duplicate rows are counted once. Tables are pre-aggregated by join key, which prevents fan-out from
inflating totals and reduces a skewed item or warehouse key to a single row in the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, desc_nulls_last, expr

from depotlens.functions.dates import parse_day
from depotlens.operators.grouping import concat_sorted_by_group
from depotlens.operators.joins import lookup, union_all
from depotlens.operators.ranking import top_k_per_group
from depotlens.sources.feeds import Source, read_once, read_table

__all__ = ["shipment_manifests", "shipped_against_ordered", "stock_days_of_cover"]

LAST_SHIPPING_DAY = date(2026, 12, 31)


def shipped_against_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's ordered and shipped quantities, outstanding balance and shipped ratio."""
    ordered = _sum_by_key(
        read_once(spark, source, "order_items"), "item_id", "quantity_ordered"
    )
    shipped = _sum_by_key(
        read_once(spark, source, "shipment_items"), "item_id", "quantity_shipped"
    )
    return (
        read_table(spark, source, "supply_items")
        .join(ordered, "item_id", "left")
        .join(shipped, "item_id", "left")
        .selectExpr(
            "item_id",
            "item_name",
            "coalesce(quantity_ordered, 0) AS total_ordered",
            "coalesce(quantity_shipped, 0) AS total_shipped",
            "total_ordered - total_shipped AS balance",
            "try_divide(double(total_shipped), double(total_ordered)) AS shipped_ratio",
        )
    )


def shipment_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per shipment with its statuses, line totals, item names and latest report."""
    shipments = read_table(spark, source, "shipments").filter("shipment_id IS NOT NULL")
    statuses = shipments.select("shipment_id", "shipment_status").distinct()
    grouped_lines = read_once(spark, source, "shipment_items").groupBy("shipment_id")
    line_totals = grouped_lines.agg(
        count("*").alias("lines"), F.sum("quantity_shipped").alias("quantity")
    )

    shipment_items = read_table(spark, source, "shipment_items").select(
        "shipment_id", "item_id"
    )
    items = read_table(spark, source, "supply_items").select("item_id", "item_name")
    with_item_names = lookup(
        shipment_items.distinct(),
        items,
        "item_id",
        spread_by="shipment_id",
        skewed_like=shipment_items,
    )
    newest_first = [desc_nulls_last("report_date"), desc("report_id")]
    reports = read_table(spark, source, "shipment_reports")
    latest_reports = top_k_per_group(reports, ["shipment_id"], newest_first, 1)

    def concat_by_shipment(df: DataFrame, column: str, alias: str) -> DataFrame:
        return concat_sorted_by_group(df, ["shipment_id"], column).selectExpr(
            "shipment_id", f"listed {alias}"
        )

    # Lists and reports are unbounded in length, so don't let a size estimate trigger a broadcast.
    return (
        concat_by_shipment(statuses, "shipment_status", "statuses")
        .join(line_totals, "shipment_id", "left")
        .join(
            concat_by_shipment(with_item_names, "item_name", "item_names").hint(
                "merge"
            ),
            "shipment_id",
            "left",
        )
        .join(latest_reports.hint("merge"), "shipment_id", "left")
        .selectExpr(
            "shipment_id",
            "statuses",
            "coalesce(lines, 0) AS line_count",
            "coalesce(quantity, 0) AS total_shipped",
            "item_names",
            "report_id AS latest_report_id",
            "report_text AS latest_report_text",
        )
    )


def stock_days_of_cover(
    spark: SparkSession,
    source: Source,
    last_day: date = LAST_SHIPPING_DAY,
    days: int = 90,
) -> DataFrame:
    """Compute days of cover per warehouse and item from the shipping rate over the last ``days``.

    A shipment with conflicting rows is attributed to the lowest warehouse ID among its rows in that
    window. Days of cover is null if nothing was shipped, and negative if the stock is negative.
    """
    age_days = datediff(expr(f"DATE '{last_day}'"), parse_day("shipment_date"))
    recent_shipments = (
        read_table(spark, source, "shipments")
        .filter(age_days.between(0, days - 1))
        .groupBy("shipment_id")
        .agg(F.min("warehouse_id").alias("warehouse_id"))
    )
    line_items = read_table(spark, source, "shipment_items")
    # Join first so that only recent line items need to be deduplicated.
    line_items = lookup(
        line_items,
        recent_shipments,
        "shipment_id",
        spread_by="shipment_item_id",
        measure=True,
    )
    stock = read_table(spark, source, "stock_levels")
    days_of_cover_sql = f"double(on_hand) * {days:d} / double(recently_shipped)"
    return (
        union_all([stock, line_items.distinct()])
        .dropna(subset=["warehouse_id", "item_id"])
        .groupBy("warehouse_id", "item_id")
        .agg(
            expr("coalesce(sum(quantity_in_stock), 0) AS on_hand"),
            expr("coalesce(sum(quantity_shipped), 0) AS recently_shipped"),
        )
        .withColumn(
            "days_of_cover",
            expr(f"if(recently_shipped > 0, {days_of_cover_sql}, NULL)"),
        )
    )


def _sum_by_key(df: DataFrame, key: str, quantity_column: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(quantity_column).alias(quantity_column))
