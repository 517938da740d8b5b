"""Inventory reports and updates based on catalogue stock and warehouse stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from depotlens.functions.ordering import ascending, descending
from depotlens.operators.joins import lookup, union_all
from depotlens.operators.ranking import top_k, top_k_per_group
from depotlens.operators.updates import update_by_key
from depotlens.plans.ingestion import rewrite_table
from depotlens.sources.feeds import Source, fingerprint_inputs, read_table
from depotlens.sources.stored import get_output_table

__all__ = [
    "catalogue_breakdown",
    "highest_stock_items",
    "lowest_stock_items",
    "most_valuable_stock",
    "publish_stock_snapshot",
    "restock_worklist",
    "stock_discrepancies",
    "stock_extremes_by_type",
    "update_item_stock",
    "warehouse_stock_on_hand",
    "warehouse_stock_totals",
]

_STOCK_COLUMNS = ("item_id", "item_name", "quantity_in_stock")


def lowest_stock_items(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the lowest stock, sorting nulls last."""
    items = read_table(spark, source, "supply_items").select(*_STOCK_COLUMNS)
    return top_k(items, ascending("quantity_in_stock", "item_id"), k)


def highest_stock_items(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the highest stock, sorting nulls first."""
    items = read_table(spark, source, "supply_items").select(*_STOCK_COLUMNS)
    return top_k(items, descending("quantity_in_stock", "item_id"), k)


def most_valuable_stock(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by stock value, excluding null prices and quantities."""
    items = read_table(spark, source, "supply_items").selectExpr(
        *_STOCK_COLUMNS, "unit_price * quantity_in_stock AS stock_value"
    )
    return top_k(
        items.filter("stock_value IS NOT NULL"), descending("stock_value", "item_id"), k
    )


def stock_extremes_by_type(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the bottom and top ``k`` items by stock for each type, excluding null stock."""
    items = read_table(spark, source, "supply_items").filter(
        "quantity_in_stock IS NOT NULL"
    )
    sort_orders = {
        "lowest": ascending("quantity_in_stock", "item_id"),
        "highest": descending("quantity_in_stock", "item_id"),
    }
    return union_all(
        top_k_per_group(items, ["item_type"], sort_order, k, "stock_rank").select(
            "item_type", lit(side).alias("side"), "stock_rank", *_STOCK_COLUMNS
        )
        for side, sort_order in sort_orders.items()
    )


def restock_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return all items in restock order: lowest stock first, then highest unit price."""
    items = read_table(spark, source, "supply_items").select(
        *_STOCK_COLUMNS, "unit_price"
    )
    return items.orderBy(
        *ascending("quantity_in_stock"), *descending("unit_price", "item_id")
    )


def catalogue_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate item count and total stock by supplier, item type and raw weight category."""
    return (
        read_table(spark, source, "supply_items")
        .groupBy("supplier_id", "item_type", "weight_category")
        .agg(
            count("*").alias("item_count"),
            F.sum("quantity_in_stock").alias("total_stock"),
        )
    )


def warehouse_stock_totals(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return the ``k`` warehouses whose suppliers have the lowest total catalogue stock.

    All warehouses of a supplier report the same total. For per-warehouse stock, see
    ``warehouse_stock_on_hand``.
    """
    supplier_totals = (
        read_table(spark, source, "supply_items")
        .groupBy("supplier_id")
        .agg(F.sum("quantity_in_stock").alias("total_on_hand"))
    )
    warehouses = read_table(spark, source, "warehouses")
    warehouse_totals = lookup(
        warehouses, supplier_totals, "supplier_id", spread_by="warehouse_id"
    )
    return top_k(
        warehouse_totals, ascending("total_on_hand", "warehouse_id"), k
    ).select("warehouse_id", "total_on_hand")


def warehouse_stock_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each warehouse's distinct item count, units on hand and capacity utilization."""
    warehouse_stock = (
        read_table(spark, source, "stock_levels")
        .groupBy("warehouse_id")
        .agg(
            count_distinct("item_id").alias("items"),
            F.sum("quantity_in_stock").alias("units"),
        )
    )
    return (
        read_table(spark, source, "warehouses")
        .join(warehouse_stock, "warehouse_id", "left")
        .selectExpr(
            "warehouse_id",
            "coalesce(items, 0) AS item_count",
            "coalesce(units, 0) AS total_on_hand",
            "capacity",
            "try_divide(double(coalesce(units, 0)), double(capacity)) AS fill_ratio",
        )
    )


def stock_discrepancies(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize mismatches between warehouse stock and catalogue stock by supplier."""
    on_hand = _get_stock_on_hand(spark, source).withColumnRenamed(
        "quantity_in_stock", "held"
    )
    discrepancies = (
        read_table(spark, source, "supply_items")
        .join(on_hand, "item_id")
        .selectExpr("supplier_id", "held - quantity_in_stock AS gap")
        .filter("gap != 0")
    )
    return discrepancies.groupBy("supplier_id").agg(
        count("*").alias("mismatched_items"),
        F.sum("gap").alias("net_gap"),
        F.sum(F.abs("gap")).alias("gross_gap"),
    )


def update_item_stock(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update catalogue stock from warehouse totals, leaving unmatched items unchanged.

    The stored table records ``previous_stock`` and a ``was_updated`` flag for each item.
    """

    def apply_updates(items: DataFrame) -> DataFrame:
        items = items.drop("was_updated").withColumn(
            "previous_stock", col("quantity_in_stock")
        )
        return update_by_key(
            items, _get_stock_on_hand(spark, source), "item_id", flag="was_updated"
        )

    fingerprint = output and fingerprint_inputs(
        spark, source, ["stock_levels"], "stock"
    )
    items = rewrite_table(
        spark, source, "supply_items", apply_updates, output, fingerprint
    )
    return items.select("item_id", "previous_stock", "quantity_in_stock", "was_updated")


def publish_stock_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write net stock per warehouse and item. Readers see the old snapshot until commit."""
    table = get_output_table(spark, output, "stock_snapshot")
    grouped_stock = read_table(spark, source, "stock_levels").groupBy(
        "warehouse_id", "item_id"
    )
    snapshot = grouped_stock.agg(F.sum("quantity_in_stock").alias("quantity_in_stock"))
    return table.refresh(
        output and fingerprint_inputs(spark, source, ["stock_levels"]), lambda: snapshot
    )


def _get_stock_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Sum stock per item, rounding half away from zero; null if all quantities are null."""
    return (
        read_table(spark, source, "stock_levels")
        .groupBy("item_id")
        .agg(expr("bigint(round(sum(quantity_in_stock))) AS quantity_in_stock"))
    )
