"""DuckDB SQL equivalents of the maintenance reports."""

from depotlens.plans.common_sql import (
    ORDER_ITEM_LINKS,
    LOGS,
    ORDERS,
    with_embedding,
    euclidean,
)

OVERDUE_MAINTENANCE = """
SELECT item_id, item_name, log_id, maintenance_date, next_service_date,
       (DATE '2027-01-01' - next_service_date)::INT AS days_overdue
FROM supply_items JOIN (
  SELECT DISTINCT ON (item_id) * FROM maintenance_logs WHERE maintenance_date < DATE '2027-01-01'
  ORDER BY item_id, maintenance_date DESC, log_id DESC) USING (item_id)
WHERE days_overdue > 0"""

RECURRING_FAULTS = f"""
SELECT log_id, item_id, previous_log_id, days_since, {euclidean("encoding", "earlier")} AS distance
FROM (SELECT *, lag(log_id) OVER history AS previous_log_id, lag(encoding) OVER history AS earlier,
             (maintenance_date - lag(maintenance_date) OVER history)::INT AS days_since
      FROM {with_embedding(LOGS, "log_text")} WHERE item_id IS NOT NULL AND maintenance_date IS NOT NULL
      WINDOW history AS (PARTITION BY item_id ORDER BY maintenance_date, log_id))
WHERE previous_log_id IS NOT NULL"""

MAINTENANCE_AFTER_ORDERS = f"""
SELECT order_id, delivered_on, count(DISTINCT links.item_id) AS item_count,
       count(DISTINCT logs.item_id) AS serviced_items, count(DISTINCT log_id) AS log_count
FROM {ORDER_ITEM_LINKS} links JOIN {ORDERS} USING (order_id)
LEFT JOIN maintenance_logs logs
       ON logs.item_id = links.item_id
      AND maintenance_date BETWEEN delivered_on AND delivered_on + 90
WHERE delivered_on IS NOT NULL GROUP BY ALL"""
