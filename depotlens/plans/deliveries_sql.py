"""DuckDB reference queries for the order and shipment reports."""

from depotlens.plans.common_sql import ORDERS

DATED_ORDERS = f"SELECT * FROM {ORDERS}"

SUPPLIER_DELIVERY_PERFORMANCE = f"""
SELECT supplier_id, count(*) AS order_count,
       count(*) FILTER (actual_delivery <> '' AND delivered_on IS NULL) AS bad_delivery_texts,
       count(delay) AS measured_orders, count(*) FILTER (delay > 0) AS late_orders,
       avg(delay) AS avg_delay_days, stddev_pop(delay) AS delay_stddev,
       max(delay) - min(delay) AS delay_range
FROM {ORDERS} GROUP BY supplier_id"""

DELIVERY_CONSISTENCY_BY_WEIGHT = f"""
WITH contents AS (
  SELECT DISTINCT order_id, o.supplier_id, delay,
         nullif(lower(trim(weight_category, ' ')), '') AS category
  FROM {ORDERS} o JOIN order_items USING (order_id) JOIN supply_items USING (item_id)
  WHERE delay IS NOT NULL AND o.supplier_id IS NOT NULL)
SELECT supplier_id, count(*) AS category_count, max(mean) - min(mean) AS delay_range,
       stddev_pop(mean) AS delay_stddev, avg(mean) AS overall_avg_delay
FROM (SELECT supplier_id, category, avg(delay) AS mean FROM contents GROUP BY ALL)
GROUP BY supplier_id"""

EXACT_ITEM_TYPE_REACH = """
SELECT item_type, count(DISTINCT order_id) AS orders, count(DISTINCT o.supplier_id) AS suppliers
FROM order_items JOIN purchase_orders o USING (order_id) JOIN supply_items USING (item_id)
GROUP BY item_type"""

SORTED_DELAYS = f"""
SELECT supplier_id, list(delay ORDER BY delay) AS delays
FROM {ORDERS} WHERE delay IS NOT NULL GROUP BY supplier_id"""

ORDERS_WITH_STATUS = """
SELECT order_id, supplier_id, order_date, expected_delivery FROM purchase_orders
WHERE status = 'Open'"""

MONTHLY_LEAD_TIMES = f"""
SELECT date_trunc('month', ordered_on)::DATE AS order_month, count(*) AS order_count,
       avg(due_on - ordered_on) AS avg_lead_days
FROM {ORDERS} GROUP BY ALL"""

ORDER_TOTALS = """
SELECT order_id, count(*) AS line_count, sum(quantity_ordered) AS total_quantity
FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL"""

ITEM_PRICE_RANGES = """
SELECT item_id, min(price_per_unit) AS lowest_price, max(price_per_unit) AS highest_price,
       highest_price - lowest_price AS price_range
FROM order_items GROUP BY item_id"""

SHIPMENT_STATUS_COUNTS = """
SELECT warehouse_id, shipment_status, count(*) AS row_count,
       count(DISTINCT shipment_id) AS shipments
FROM shipments GROUP BY ALL"""
