"""DuckDB SQL equivalents of the inventory reports."""

from depotlens.plans.common_sql import rank

_STOCK_COLUMNS = "item_id, item_name, quantity_in_stock"

_STOCK_ON_HAND = """(SELECT item_id, round(sum(quantity_in_stock))::BIGINT AS held, true AS is_held
            FROM stock_levels GROUP BY item_id)"""

LOWEST_STOCK_ITEMS = f"""
SELECT {_STOCK_COLUMNS} FROM supply_items ORDER BY quantity_in_stock NULLS LAST, item_id LIMIT 10"""

HIGHEST_STOCK_ITEMS = f"""
SELECT {_STOCK_COLUMNS} FROM supply_items ORDER BY quantity_in_stock DESC NULLS FIRST, item_id LIMIT 10"""

MOST_VALUABLE_STOCK = f"""
SELECT {_STOCK_COLUMNS}, (unit_price * quantity_in_stock)::DECIMAL(31, 2) AS stock_value FROM supply_items
WHERE stock_value IS NOT NULL ORDER BY stock_value DESC, item_id LIMIT 10"""

STOCK_EXTREMES_BY_TYPE = f"""
SELECT item_type, side,
       {rank("item_type, side", "direction * quantity_in_stock, item_id")} AS stock_rank, {_STOCK_COLUMNS}
FROM supply_items, (VALUES ('lowest', 1), ('highest', -1)) sides(side, direction)
WHERE quantity_in_stock IS NOT NULL QUALIFY stock_rank <= 10"""

RESTOCK_WORKLIST = f"""
SELECT {_STOCK_COLUMNS}, unit_price FROM supply_items
ORDER BY quantity_in_stock NULLS LAST, unit_price DESC NULLS FIRST, item_id"""

CATALOGUE_BREAKDOWN = """
SELECT supplier_id, item_type, weight_category, count(*) AS item_count,
       sum(quantity_in_stock)::BIGINT AS total_stock
FROM supply_items GROUP BY ALL"""

WAREHOUSE_STOCK_TOTALS = """
SELECT warehouse_id, sum(quantity_in_stock)::BIGINT AS total_on_hand
FROM warehouses JOIN supply_items USING (supplier_id)
GROUP BY ALL ORDER BY total_on_hand NULLS LAST, warehouse_id LIMIT 5"""

WAREHOUSE_STOCK_ON_HAND = """
SELECT warehouse_id, count(DISTINCT item_id) AS item_count,
       coalesce(sum(quantity_in_stock), 0) AS total_on_hand, capacity,
       total_on_hand::DOUBLE / nullif(capacity, 0)::DOUBLE AS fill_ratio
FROM warehouses LEFT JOIN stock_levels USING (warehouse_id) GROUP BY warehouse_id, capacity"""

STOCK_DISCREPANCIES = f"""
SELECT supplier_id, count(*) AS mismatched_items, sum(held - quantity_in_stock)::BIGINT AS net_gap,
       sum(abs(held - quantity_in_stock))::BIGINT AS gross_gap
FROM supply_items JOIN {_STOCK_ON_HAND} USING (item_id) WHERE held <> quantity_in_stock GROUP BY ALL"""

UPDATE_ITEM_STOCK = f"""
SELECT item_id, quantity_in_stock AS previous_stock,
       CASE WHEN is_held THEN held ELSE quantity_in_stock END AS quantity_in_stock,
       is_held IS TRUE AS was_updated
FROM supply_items LEFT JOIN {_STOCK_ON_HAND} USING (item_id)"""

PUBLISH_STOCK_SNAPSHOT = """
SELECT warehouse_id, item_id, sum(quantity_in_stock) AS quantity_in_stock
FROM stock_levels GROUP BY ALL"""
