"""DuckDB reference queries for category-to-concept distances."""

from depotlens.plans.common_sql import (
    with_embedding,
    euclidean,
    items,
    manhattan,
    phrase,
)

_WEIGHT_CONCEPTS = ("heavy items", "medium items", "light items")


def _category_distances_sql(table: str, category_col: str, concept: str) -> str:
    category_counts = f"(SELECT {category_col} AS category, count(*) AS row_count FROM {table} GROUP BY ALL)"
    return f"""
SELECT '{category_col}' AS source_column, category, '{concept}' AS phrase, row_count,
       {euclidean("encoding", "concept")} AS euclidean_distance,
       {manhattan("encoding", "concept")} AS manhattan_distance
FROM {with_embedding(category_counts, "category")}, {phrase(concept)}"""


CATEGORY_CONCEPT_DISTANCES = " UNION ALL ".join(
    [
        _category_distances_sql("supply_items", "weight_category", concept)
        for concept in _WEIGHT_CONCEPTS
    ]
    + [
        _category_distances_sql("supplier_reviews", "transit_delay_category", concept)
        for concept in ("low delay", "fast delivery")
    ]
)

_CONCEPT_CANDIDATES = " UNION ALL ".join(
    f"SELECT *, '{name}' AS name FROM {items(name)}" for name in _WEIGHT_CONCEPTS
)

NEAREST_WEIGHT_CONCEPTS = f"""
SELECT DISTINCT ON (item_id) item_id, weight_category,
       CASE WHEN dist IS NOT NULL THEN name END AS concept, dist AS distance
FROM ({_CONCEPT_CANDIDATES}) ORDER BY item_id, round(dist, 9), name"""

ITEM_TYPE_AFFINITY = f"""
SELECT item_type, count(*) AS item_count, avg(dist) AS avg_distance
FROM {items("heavy items")} GROUP BY ALL"""
