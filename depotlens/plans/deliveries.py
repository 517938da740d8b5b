"""Reports on orders, shipments and supplier delivery performance.

An order's delay is its actual minus its expected delivery date in days, so early deliveries are
negative. The delay is null unless both dates are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    trunc,
)

from depotlens.functions.aggregates import population_stddev, value_range
from depotlens.functions.dates import parse_day
from depotlens.operators.grouping import subgroup_consistency
from depotlens.operators.joins import lookup
from depotlens.sources.feeds import Source, read_once, read_table

__all__ = [
    "approx_delivery_delay_quantiles",
    "approx_item_type_reach",
    "dated_orders",
    "delivery_consistency_by_weight",
    "item_price_ranges",
    "monthly_lead_times",
    "order_totals",
    "orders_with_status",
    "shipment_status_counts",
    "supplier_delivery_performance",
]

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def dated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Read orders and add their three parsed dates (null if invalid) and ``delay``."""
    parsed_dates = {
        "ordered_on": parse_day("order_date"),
        "due_on": parse_day("expected_delivery"),
        "delivered_on": parse_day("actual_delivery"),
    }
    orders = read_table(spark, source, "purchase_orders").withColumns(parsed_dates)
    return orders.withColumn("delay", datediff("delivered_on", "due_on"))


def supplier_delivery_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts of measurable and late deliveries, with delay statistics, per supplier."""
    has_invalid_delivery_date = expr("actual_delivery != '' AND delivered_on IS NULL")
    return (
        dated_orders(spark, source)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("order_count"),
            count_if(has_invalid_delivery_date).alias("bad_delivery_texts"),
            count("delay").alias("measured_orders"),
            expr("count_if(delay > 0) AS late_orders"),
            avg("delay").alias("avg_delay_days"),
            population_stddev("delay").alias("delay_stddev"),
            value_range("delay").alias("delay_range"),
        )
    )


def approx_delivery_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each supplier's median, 90th and 99th percentile delay using mergeable sketches."""
    quantiles = f"percentile_approx(delay, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS delays"
    return (
        dated_orders(spark, source)
        .groupBy("supplier_id")
        .agg(count("delay").alias("measured_orders"), expr(quantiles))
        .filter("measured_orders > 0")
        .selectExpr(
            "supplier_id",
            "measured_orders",
            "delays[0] AS delay_p50",
            "delays[1] AS delay_p90",
            "delays[2] AS delay_p99",
        )
    )


def delivery_consistency_by_weight(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how each supplier's mean delay varies across weight categories.

    An order counts once per distinct category in its line items. Categories are lowercased and
    trimmed, and null is treated as an empty string.
    """
    categories = read_table(spark, source, "supply_items").selectExpr(
        "item_id", "coalesce(lower(trim(weight_category)), '') AS category"
    )
    delays = (
        dated_orders(spark, source).select("order_id", "supplier_id", "delay").dropna()
    )
    category_delays = (
        join_order_items(spark, source, delays, categories).drop("item_id").distinct()
    )
    return subgroup_consistency(
        category_delays, "supplier_id", "category", "delay"
    ).toDF(
        "supplier_id",
        "category_count",
        "delay_range",
        "delay_stddev",
        "overall_avg_delay",
    )


def approx_item_type_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct orders and suppliers for each item type."""
    item_types = read_table(spark, source, "supply_items").select(
        "item_id", "item_type"
    )
    orders = read_table(spark, source, "purchase_orders").select(
        "order_id", "supplier_id"
    )
    # HLL sketches ignore duplicates, so skip deduplication to avoid a shuffle.
    order_lines = join_order_items(spark, source, orders, item_types, once=False)

    def estimate_distinct_count(column: str) -> Column:
        sketch = hll_sketch_agg(column, _SKETCH_BITS)
        # An unmerged sketch's estimate depends on input order. A self-union makes it deterministic.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return order_lines.groupBy("item_type").agg(
        estimate_distinct_count("order_id").alias("approx_orders"),
        estimate_distinct_count("supplier_id").alias("approx_suppliers"),
    )


def orders_with_status(
    spark: SparkSession, source: Source, status: str = "Open"
) -> DataFrame:
    """Return the orders whose status exactly matches ``status``."""
    orders = read_table(spark, source, "purchase_orders").filter(
        col("status") == status
    )
    return orders.select("order_id", "supplier_id", "order_date", "expected_delivery")


def monthly_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and mean expected lead time in days for each order month."""
    return (
        dated_orders(spark, source)
        .groupBy(trunc("ordered_on", "month").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            avg(datediff("due_on", "ordered_on")).alias("avg_lead_days"),
        )
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and total quantity per order, after deduplicating order lines."""
    return (
        read_once(spark, source, "order_items")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity_ordered").alias("total_quantity"),
        )
    )


def item_price_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum, maximum and range of the unit price for each item."""
    return (
        read_table(spark, source, "order_items")
        .groupBy("item_id")
        .agg(
            F.min("price_per_unit").alias("lowest_price"),
            F.max("price_per_unit").alias("highest_price"),
            value_range("price_per_unit").alias("price_range"),
        )
    )


def shipment_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and distinct shipments per warehouse and status, including past statuses."""
    return (
        read_table(spark, source, "shipments")
        .groupBy("warehouse_id", "shipment_status")
        .agg(
            count("*").alias("row_count"),
            count_distinct("shipment_id").alias("shipments"),
        )
    )


def join_order_items(
    spark: SparkSession,
    source: Source,
    orders: DataFrame,
    items: DataFrame | None = None,
    once: bool = True,
) -> DataFrame:
    """Join ``orders`` to their order lines and, if provided, to ``items``.

    If ``once`` is true, order-item pairs are deduplicated; otherwise there is one row per line.
    Both joins handle skew, since an item can be in many orders and an order can have many lines.
    """
    order_lines = read_table(spark, source, "order_items").select("order_id", "item_id")
    pairs = order_lines.distinct() if once else order_lines
    pairs = lookup(
        pairs, orders, "order_id", spread_by="item_id", skewed_like=order_lines
    )
    if items is None:
        return pairs
    return lookup(
        pairs, items, "item_id", spread_by="order_id", skewed_like=order_lines
    )
