"""Embedding distances from free-text weight and delay categories to concept phrases.

Distances are Euclidean, so smaller means more similar. A category that cannot be embedded has a
null distance and is excluded from averages.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from depotlens.embedding.columns import concept_distance, embed, embed_phrase
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.functions.ordering import score_key
from depotlens.functions.vectors import vector_distance
from depotlens.operators.joins import union_all
from depotlens.schema import CATEGORY_COLUMNS
from depotlens.sources.feeds import Source, read_table

__all__ = [
    "category_concept_distances",
    "item_type_affinity",
    "nearest_weight_concepts",
]

# Reference concept phrases used by the rankings.
HEAVY = "heavy items"
MEDIUM = "medium items"
LIGHT = "light items"
LOW_DELAY = "low delay"
FAST = "fast delivery"

CONCEPTS = {
    "supply_items": (HEAVY, MEDIUM, LIGHT),
    "supplier_reviews": (LOW_DELAY, FAST),
}


def items_with_weight_distance(
    spark: SparkSession, source: Source, phrase: str, encoder: Encoder
) -> DataFrame:
    """Read items and add ``weight_dist``, the distance from weight category to ``phrase``."""
    items = read_table(spark, source, "supply_items")
    return items.withColumn(
        "weight_dist", _distance(items, "supply_items", phrase, encoder)
    )


def reviews_with_delay_distance(
    spark: SparkSession, source: Source, phrase: str, encoder: Encoder
) -> DataFrame:
    """Read reviews and add ``delay_dist``, the distance from delay category to ``phrase``."""
    reviews = read_table(spark, source, "supplier_reviews")
    return reviews.withColumn(
        "delay_dist", _distance(reviews, "supplier_reviews", phrase, encoder)
    )


def category_concept_distances(
    spark: SparkSession, source: Source, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the distance from each distinct category to each concept, as used by the rankings."""

    def build_concept_struct(phrase: str) -> Column:
        vector = from_json(
            lit(json.dumps(embed_phrase(phrase, encoder))), "array<double>"
        )
        return struct(lit(phrase).alias("phrase"), vector.alias("concept"))

    def build_category_concept_pairs(table_name: str) -> DataFrame:
        category_col = CATEGORY_COLUMNS[table_name][0]
        return (
            read_table(spark, source, table_name)
            .groupBy(col(category_col).alias("category"))
            .agg(count("*").alias("row_count"))
            .withColumns(
                {
                    "source_column": lit(category_col),
                    "vector": embed("category", encoder),
                }
            )
            .select(
                "*", inline(array(*map(build_concept_struct, CONCEPTS[table_name])))
            )
        )

    return union_all(map(build_category_concept_pairs, CONCEPTS)).select(
        "source_column",
        "category",
        "phrase",
        "row_count",
        vector_distance("vector", "concept", "euclidean").alias("euclidean_distance"),
        vector_distance("vector", "concept", "manhattan").alias("manhattan_distance"),
    )


def nearest_weight_concepts(
    spark: SparkSession, source: Source, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Label each item with its nearest weight concept, or null if its category has no embedding."""
    items = read_table(spark, source, "supply_items")
    phrases = {"to_heavy": HEAVY, "to_medium": MEDIUM, "to_light": LIGHT}
    distances = {
        name: _distance(items, "supply_items", phrases[name], encoder)
        for name in phrases
    }
    candidates = (
        struct(
            score_key(name), lit(phrase).alias("concept"), col(name).alias("distance")
        )
        for name, phrase in phrases.items()
    )
    nearest = when(isnotnull("to_heavy"), least(*candidates)).alias("nearest")
    labeled_items = items.withColumns(distances).select(
        "item_id", "weight_category", nearest
    )
    return labeled_items.select(
        "item_id", "weight_category", "nearest.concept", "nearest.distance"
    )


def item_type_affinity(
    spark: SparkSession,
    source: Source,
    phrase: str = HEAVY,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Return the item count and mean distance to a weight concept for each item type."""
    return (
        items_with_weight_distance(spark, source, phrase, encoder)
        .groupBy("item_type")
        .agg(count("*").alias("item_count"), avg("weight_dist").alias("avg_distance"))
    )


def _distance(df: DataFrame, table_name: str, phrase: str, encoder: Encoder) -> Column:
    """Return the distance from the table's category to ``phrase``.

    Uses the stored vector column if present, and otherwise embeds the category text.
    """
    category_col, vector_col = CATEGORY_COLUMNS[table_name]
    return concept_distance(
        vector_col if vector_col in df.columns else category_col, phrase, encoder
    )
