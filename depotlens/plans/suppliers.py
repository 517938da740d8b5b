"""Reports covering all suppliers. Tables are pre-aggregated by supplier before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, expr, trunc

from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.functions.aggregates import population_stddev, mean_rating, rating_total
from depotlens.functions.dates import parse_time
from depotlens.operators.grouping import concat_sorted_by_group
from depotlens.operators.joins import lookup
from depotlens.plans.concepts import (
    HEAVY,
    LOW_DELAY,
    items_with_weight_distance,
    reviews_with_delay_distance,
)
from depotlens.sources.feeds import Source, read_table

__all__ = [
    "contract_terms",
    "item_type_ratings",
    "monthly_ratings",
    "reviewed_supplier_items",
    "supplier_contacts",
    "supplier_item_lists",
    "supplier_order_counts",
    "supplier_rating_spread",
    "supplier_scorecard",
    "warehouse_supplier_quality",
]


def supplier_scorecard(
    spark: SparkSession, source: Source, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return each supplier's counts, stock, rating, and "heavy items" and "low delay" distances."""
    item_stats = (
        items_with_weight_distance(spark, source, HEAVY, encoder)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("items"),
            F.sum("quantity_in_stock").alias("total_stock"),
            avg("weight_dist").alias("avg_heavy_dist"),
        )
    )
    review_stats = (
        reviews_with_delay_distance(spark, source, LOW_DELAY, encoder)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("reviews"),
            mean_rating().alias("avg_rating"),
            avg("delay_dist").alias("avg_delay_dist"),
        )
    )
    warehouse_counts = (
        read_table(spark, source, "warehouses")
        .groupBy("supplier_id")
        .agg(count("*").alias("warehouses"))
    )
    return (
        read_table(spark, source, "suppliers")
        .join(item_stats, "supplier_id", "left")
        .join(review_stats, "supplier_id", "left")
        .join(warehouse_counts, "supplier_id", "left")
        .selectExpr(
            "supplier_id",
            "supplier_name",
            "coalesce(items, 0) AS item_count",
            "coalesce(warehouses, 0) AS warehouse_count",
            "coalesce(reviews, 0) AS review_count",
            "total_stock",
            "avg_rating",
            "avg_heavy_dist",
            "avg_delay_dist",
        )
    )


def supplier_item_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier with its item count and full sorted list of item names."""
    suppliers = read_table(spark, source, "suppliers")
    item_lists = concat_sorted_by_group(
        read_table(spark, source, "supply_items"), ["supplier_id"], "item_name"
    )
    # Item lists are unbounded in length, so don't let a size estimate trigger a broadcast.
    return suppliers.join(item_lists.hint("merge"), "supplier_id", "left").selectExpr(
        "supplier_id",
        "supplier_name",
        "coalesce(row_count, 0) item_count",
        "listed AS item_names",
    )


def supplier_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contact details of each supplier."""
    return read_table(spark, source, "suppliers").selectExpr(
        "supplier_id",
        "supplier_name AS firm",
        "contact_name AS contact",
        "contact_phone AS phone",
        "contact_email AS email",
    )


def contract_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contract's start, end and duration in days. Invalid timestamps yield nulls."""
    return (
        read_table(spark, source, "suppliers")
        .select(
            "supplier_id",
            parse_time("contract_start_date").alias("starts_at"),
            parse_time("contract_end_date").alias("ends_at"),
        )
        .withColumn("term_days", datediff("ends_at", "starts_at"))
    )


def supplier_order_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contact and order count of each known supplier with at least one order."""
    order_counts = (
        read_table(spark, source, "purchase_orders").groupBy("supplier_id").count()
    )
    return order_counts.join(
        read_table(spark, source, "suppliers"), "supplier_id"
    ).selectExpr("supplier_id", "supplier_name", "contact_name", "count AS order_count")


def supplier_rating_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean and population standard deviation of each supplier's ratings."""
    return (
        read_table(spark, source, "supplier_reviews")
        .groupBy("supplier_id")
        .agg(
            count("rating").alias("rated_reviews"),
            mean_rating().alias("avg_rating"),
            population_stddev("rating").alias("rating_stddev"),
        )
    )


def monthly_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's mean rating per calendar month for trend analysis."""
    return (
        read_table(spark, source, "supplier_reviews")
        .groupBy("supplier_id", trunc("review_date", "month").alias("review_month"))
        .agg(mean_rating().alias("avg_rating"))
    )


def reviewed_supplier_items(spark: SparkSession, source: Source) -> DataFrame:
    """Join each reviewed supplier's mean rating to its items, keeping one row if it has none."""
    ratings = supplier_rating_spread(spark, source).filter("supplier_id IS NOT NULL")
    ratings = ratings.select("supplier_id", "avg_rating")
    items = read_table(spark, source, "supply_items").select(
        "supplier_id", "item_id", "item_name"
    )
    # A plain left join would put items on the right side, where skewed partitions can't be split.
    with_items = lookup(items, ratings, "supplier_id", spread_by="item_id")
    without_items = ratings.join(
        items.select("supplier_id").distinct(), "supplier_id", "left_anti"
    )
    return with_items.unionByName(without_items, allowMissingColumns=True)


def item_type_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean rating per item type over all (item, review) pairs that share a supplier.

    Rating totals are weighted by item counts, so the pairs are never materialized.
    """
    item_counts = (
        read_table(spark, source, "supply_items")
        .groupBy("supplier_id", "item_type")
        .count()
    )
    review_stats = (
        read_table(spark, source, "supplier_reviews")
        .groupBy("supplier_id")
        .agg(
            rating_total().cast("double").alias("total"),
            count("rating").alias("ratings"),
        )
    )
    return (
        lookup(item_counts, review_stats, "supplier_id", spread_by="item_type")
        .groupBy("item_type")
        .agg(
            count("*").alias("supplier_count"),
            expr(
                "try_divide(sum(count * total), sum(count * double(ratings))) AS avg_rating"
            ),
        )
    )


def warehouse_supplier_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return supplier mean stock and rating per warehouse, for suppliers with items and reviews."""
    stock_stats = (
        read_table(spark, source, "supply_items")
        .groupBy("supplier_id")
        .agg(avg("quantity_in_stock").alias("avg_stock"))
    )
    supplier_stats = stock_stats.join(
        supplier_rating_spread(spark, source), "supplier_id"
    )
    warehouses = read_table(spark, source, "warehouses")
    return lookup(
        warehouses, supplier_stats, "supplier_id", spread_by="warehouse_id"
    ).select("warehouse_id", "supplier_id", "avg_stock", "avg_rating")
