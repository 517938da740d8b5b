"""DuckDB SQL for the shipping reports."""

from depotlens.plans.common_sql import ITEM_NAMES, day

_SHIPMENT_LINES = "(SELECT DISTINCT * FROM shipment_items)"

SHIPPED_AGAINST_ORDERED = f"""
SELECT *, total_ordered - total_shipped AS balance,
       total_shipped::DOUBLE / nullif(total_ordered, 0)::DOUBLE AS shipped_ratio
FROM (SELECT item_id, item_name,
             (SELECT coalesce(sum(quantity_ordered), 0) FROM (SELECT DISTINCT * FROM order_items)
              WHERE item_id = i.item_id) AS total_ordered,
             (SELECT coalesce(sum(quantity_shipped), 0) FROM {_SHIPMENT_LINES}
              WHERE item_id = i.item_id) AS total_shipped
      FROM supply_items i)"""

SHIPMENT_MANIFESTS = f"""
SELECT shipment_id, statuses, coalesce(lines, 0) AS line_count, coalesce(total, 0) AS total_shipped,
       item_names, report_id AS latest_report_id, report_text AS latest_report_text
FROM (SELECT shipment_id, string_agg(status, ', ' ORDER BY status) AS statuses
      FROM (SELECT DISTINCT shipment_id, nullif(shipment_status, '') AS status FROM shipments)
      WHERE shipment_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT shipment_id, count(*) AS lines, sum(quantity_shipped) AS total
           FROM {_SHIPMENT_LINES} GROUP BY ALL) USING (shipment_id)
LEFT JOIN (SELECT shipment_id, {ITEM_NAMES}
           FROM (SELECT DISTINCT shipment_id, item_id FROM shipment_items)
           JOIN supply_items USING (item_id) GROUP BY ALL) USING (shipment_id)
LEFT JOIN (SELECT DISTINCT ON (shipment_id) * FROM shipment_reports
           ORDER BY report_date DESC NULLS LAST, report_id DESC) USING (shipment_id)"""

STOCK_DAYS_OF_COVER = f"""
WITH recent AS (
  SELECT shipment_id, min(warehouse_id) AS warehouse_id FROM shipments
  WHERE {day("shipment_date")} BETWEEN DATE '2026-10-03' AND DATE '2026-12-31' GROUP BY ALL)
SELECT warehouse_id, item_id, coalesce(held, 0) AS on_hand, coalesce(sent, 0) AS recently_shipped,
       CASE WHEN sent > 0 THEN on_hand::DOUBLE * 90 / sent::DOUBLE END AS days_of_cover
FROM (SELECT warehouse_id, item_id, sum(quantity_in_stock) AS held FROM stock_levels GROUP BY ALL)
FULL JOIN (SELECT warehouse_id, item_id, sum(quantity_shipped) AS sent
           FROM {_SHIPMENT_LINES} JOIN recent USING (shipment_id) GROUP BY ALL) USING (warehouse_id, item_id)
WHERE warehouse_id IS NOT NULL AND item_id IS NOT NULL"""
