"""DuckDB SQL for the rankings, joining items, reviews and warehouses without pre-aggregation."""

from depotlens.plans import inventory_sql
from depotlens.plans.common_sql import ITEM_NAMES, items, reviews

QUALIFIED_SUPPLIERS = f"""
SELECT supplier_id, avg(quantity_in_stock) AS avg_stock, avg(rating) AS avg_rating,
       avg(dist) AS avg_delay_dist
FROM supply_items JOIN {reviews()} USING (supplier_id)
GROUP BY supplier_id HAVING avg_stock > 100 AND sum(rating) >= 4 * count(rating)"""

RELIABLE_SUPPLIERS = f"""
{QUALIFIED_SUPPLIERS} ORDER BY round(avg_delay_dist, 9), supplier_id LIMIT 10"""


def _supplier_profiles_sql(
    scores_sql: str, score_columns: list[str], order_by: str
) -> str:
    return f"""
SELECT supplier_name, contact_name, {", ".join(f"round({column}, 9) AS {column}" for column in score_columns)},
       {ITEM_NAMES}
FROM ({scores_sql}) JOIN suppliers USING (supplier_id) JOIN supply_items USING (supplier_id)
GROUP BY ALL ORDER BY {order_by} LIMIT 10"""


RELIABLE_SUPPLIER_PROFILES = _supplier_profiles_sql(
    QUALIFIED_SUPPLIERS,
    ["avg_stock", "avg_rating", "avg_delay_dist"],
    "avg_delay_dist, supplier_name, contact_name, avg_stock, avg_rating",
)

HEAVY_FAST_SUPPLIERS = _supplier_profiles_sql(
    f"""SELECT supplier_id, avg(i.dist) AS avg_heavy_dist, avg(r.dist) AS avg_delay_dist
        FROM {items("heavy items")} i JOIN {reviews()} r USING (supplier_id) GROUP BY ALL""",
    ["avg_heavy_dist", "avg_delay_dist"],
    "avg_heavy_dist, avg_delay_dist, supplier_name, contact_name",
)


def _top_suppliers_by_item_distance_sql(weight_category: str) -> str:
    return f"""
SELECT supplier_id, count(*) AS item_count, avg(dist) AS avg_{weight_category}_dist
FROM {items(f"{weight_category} items")}
GROUP BY supplier_id ORDER BY round(avg(dist), 9), supplier_id LIMIT 5"""


HEAVY_ITEM_SUPPLIERS = _top_suppliers_by_item_distance_sql("heavy")

LIGHT_ITEM_SUPPLIERS = _top_suppliers_by_item_distance_sql("light")

SUPPLIER_DELAY_CONSISTENCY = f"""
SELECT supplier_id, supplier_name, item_names, round(max(mean) - min(mean), 9) AS delay_range,
       round(stddev_pop(mean), 9) AS delay_stddev, avg(mean) AS overall_avg_delay
FROM (SELECT supplier_id, weight_category, avg(dist) AS mean
      FROM supply_items JOIN {reviews()} USING (supplier_id) GROUP BY ALL)
JOIN (SELECT supplier_id, {ITEM_NAMES} FROM supply_items GROUP BY ALL) USING (supplier_id)
JOIN suppliers USING (supplier_id)
GROUP BY supplier_id, supplier_name, item_names
ORDER BY delay_range, round(overall_avg_delay, 9), supplier_id LIMIT 10"""


def _warehouse_item_review_join_sql(
    weight_concept: str, delay_concept: str = "low delay"
) -> str:
    return f"""warehouses JOIN {items(weight_concept)} i USING (supplier_id)
                          JOIN {reviews(delay_concept)} r USING (supplier_id)"""


_DELAY_CONSISTENCY = f"""(
SELECT supplier_id, supplier_name, avg(i.dist) AS avg_medium_score, avg(r.dist) AS avg_delay,
       stddev_pop(r.dist) AS delay_stddev
FROM {_warehouse_item_review_join_sql("medium items")} JOIN suppliers USING (supplier_id) GROUP BY ALL)"""

STEADY_SUPPLIERS = f"""
SELECT * EXCLUDE (avg_medium_score) FROM {_DELAY_CONSISTENCY}
ORDER BY round(delay_stddev, 9), supplier_id LIMIT 5"""

STEADY_MEDIUM_WEIGHT_SUPPLIERS = f"""
SELECT * FROM {_DELAY_CONSISTENCY}
ORDER BY round(avg_medium_score, 9), round(delay_stddev, 9), supplier_id LIMIT 5"""

HEAVY_FAST_WAREHOUSES = f"""
SELECT warehouse_id, avg(i.dist) AS avg_heavy_score, avg(r.dist) AS avg_fast_score
FROM {_warehouse_item_review_join_sql("heavy items", "fast delivery")} GROUP BY warehouse_id
ORDER BY round(avg_heavy_score, 9), round(avg_fast_score, 9), warehouse_id LIMIT 5"""

EXPEDITE_HEAVY_ITEMS = f"""
SELECT item_id, item_name, warehouse_id, i.dist AS heavy_score, r.dist AS delay_score
FROM {_warehouse_item_review_join_sql("heavy items")}
ORDER BY round(heavy_score, 9), round(delay_score, 9), item_id, warehouse_id LIMIT 10"""

EXPEDITE_ITEMS_PER_WAREHOUSE = f"""
SELECT warehouse_id,
       (row_number() OVER (PARTITION BY warehouse_id ORDER BY round(i.dist, 9), item_id))::INT
       AS item_rank,
       item_id, item_name, i.dist AS heavy_score, min(r.dist) AS delay_score
FROM {_warehouse_item_review_join_sql("heavy items")}
GROUP BY warehouse_id, item_id, item_name, i.dist QUALIFY item_rank <= 10"""

STANDARD_REPORTS = {
    "reliable_suppliers": RELIABLE_SUPPLIERS,
    "heavy_item_suppliers": HEAVY_ITEM_SUPPLIERS,
    "light_item_suppliers": LIGHT_ITEM_SUPPLIERS,
    "reliable_supplier_profiles": RELIABLE_SUPPLIER_PROFILES,
    "heavy_fast_suppliers": HEAVY_FAST_SUPPLIERS,
    "supplier_delay_consistency": SUPPLIER_DELAY_CONSISTENCY,
    "lowest_stock_items": inventory_sql.LOWEST_STOCK_ITEMS,
    "highest_stock_items": inventory_sql.HIGHEST_STOCK_ITEMS,
    "warehouse_stock_totals": inventory_sql.WAREHOUSE_STOCK_TOTALS,
    "heavy_fast_warehouses": HEAVY_FAST_WAREHOUSES,
    "steady_suppliers": STEADY_SUPPLIERS,
    "expedite_heavy_items": EXPEDITE_HEAVY_ITEMS,
}

RUN_SUPPLIER_RANKINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({query})"
    for name, query in STANDARD_REPORTS.items()
)
