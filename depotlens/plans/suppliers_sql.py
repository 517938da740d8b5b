"""DuckDB SQL for the supplier reports."""

from depotlens.plans.common_sql import ITEM_NAMES, items, parse_timestamp, reviews

SUPPLIER_SCORECARD = f"""
WITH i AS {items("heavy items")}, r AS {reviews()}
SELECT supplier_id, supplier_name,
       (SELECT count(*) FROM i WHERE supplier_id = s.supplier_id) AS item_count,
       (SELECT count(*) FROM warehouses WHERE supplier_id = s.supplier_id) AS warehouse_count,
       (SELECT count(*) FROM r WHERE supplier_id = s.supplier_id) AS review_count,
       (SELECT sum(quantity_in_stock)::BIGINT FROM i WHERE supplier_id = s.supplier_id)
       AS total_stock,
       (SELECT avg(rating) FROM r WHERE supplier_id = s.supplier_id) AS avg_rating,
       (SELECT avg(dist) FROM i WHERE supplier_id = s.supplier_id) AS avg_heavy_dist,
       (SELECT avg(dist) FROM r WHERE supplier_id = s.supplier_id) AS avg_delay_dist
FROM suppliers s"""

SUPPLIER_ITEM_LISTS = f"""
SELECT supplier_id, supplier_name, count(item_id) AS item_count, {ITEM_NAMES}
FROM suppliers LEFT JOIN supply_items USING (supplier_id) GROUP BY ALL"""

SUPPLIER_CONTACTS = """
SELECT supplier_id, supplier_name AS firm, contact_name AS contact, contact_phone AS phone,
       contact_email AS email
FROM suppliers"""

CONTRACT_TERMS = f"""
SELECT supplier_id, {parse_timestamp("contract_start_date")} AS starts_at,
       {parse_timestamp("contract_end_date")} AS ends_at, (ends_at::DATE - starts_at::DATE)::INT AS term_days
FROM suppliers"""

SUPPLIER_ORDER_COUNTS = """
SELECT supplier_id, supplier_name, contact_name, count(*) AS order_count
FROM purchase_orders JOIN suppliers USING (supplier_id) GROUP BY ALL"""

SUPPLIER_RATING_SPREAD = """
SELECT supplier_id, count(rating) AS rated_reviews, avg(rating) AS avg_rating,
       stddev_pop(rating) AS rating_stddev
FROM supplier_reviews GROUP BY ALL"""

MONTHLY_RATINGS = """
SELECT supplier_id, date_trunc('month', review_date)::DATE AS review_month,
       avg(rating) AS avg_rating
FROM supplier_reviews GROUP BY ALL"""

REVIEWED_SUPPLIER_ITEMS = f"""
SELECT supplier_id, item_id, item_name, avg_rating
FROM ({SUPPLIER_RATING_SPREAD}) LEFT JOIN supply_items USING (supplier_id)
WHERE supplier_id IS NOT NULL"""

ITEM_TYPE_RATINGS = """
SELECT item_type, count(DISTINCT supplier_id) AS supplier_count, avg(rating) AS avg_rating
FROM supply_items JOIN supplier_reviews USING (supplier_id) GROUP BY ALL"""

WAREHOUSE_SUPPLIER_QUALITY = """
SELECT warehouse_id, supplier_id, avg(quantity_in_stock) AS avg_stock, avg(rating) AS avg_rating
FROM warehouses JOIN supply_items USING (supplier_id) JOIN supplier_reviews USING (supplier_id)
GROUP BY ALL"""
