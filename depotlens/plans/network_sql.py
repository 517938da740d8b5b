"""DuckDB SQL equivalents of the graph queries."""

from depotlens.plans.common_sql import ORDER_ITEM_LINKS, rank

BUILD_GRAPH_VERTICES = """
SELECT 'suppliers' AS vertex_label, supplier_id AS vertex_id, * EXCLUDE (address) FROM suppliers
UNION BY NAME
SELECT 'supply_items' AS vertex_label, item_id AS vertex_id, * EXCLUDE (weight_category)
FROM supply_items
UNION BY NAME
SELECT 'purchase_orders' AS vertex_label, order_id AS vertex_id, * FROM purchase_orders
UNION BY NAME
SELECT 'order_items' AS vertex_label, order_item_id AS vertex_id, * FROM order_items
UNION BY NAME
SELECT 'maintenance_logs' AS vertex_label, log_id AS vertex_id, * EXCLUDE (log_text_vector)
FROM maintenance_logs"""

GRAPH = f"""
vertices AS (SELECT vertex_label, vertex_id FROM ({BUILD_GRAPH_VERTICES})),
candidates(edge_label, edge_id, source_label, source_id, target_id) AS (
  SELECT 'order_contains_item', order_item_id, 'purchase_orders', order_id, item_id FROM order_items
  UNION SELECT 'order_item_contains_item', order_item_id, 'order_items', order_item_id, item_id
        FROM order_items
  UNION SELECT 'maintenance_log_for_item', log_id, 'maintenance_logs', log_id, item_id
        FROM maintenance_logs),
edges AS (
  SELECT * FROM candidates
  SEMI JOIN vertices ON vertex_label = source_label AND vertex_id = source_id
  SEMI JOIN supply_items ON item_id = target_id)"""

BUILD_GRAPH_EDGES = f"""
WITH {GRAPH}
SELECT * EXCLUDE (target_id), 'supply_items' AS target_label, target_id FROM edges"""

RUN_GRAPH_BUILD = f"""
WITH {GRAPH}
SELECT name AS element_label, 'vertex' AS element_kind,
       (SELECT count(*) FROM vertices WHERE vertex_label = name) AS element_count,
       0 AS rejected_count
FROM unnest(['suppliers', 'supply_items', 'purchase_orders', 'order_items', 'maintenance_logs'])
     labels(name)
UNION ALL
SELECT name, 'edge', (SELECT count(*) FROM edges WHERE edge_label = name),
       (SELECT count(*) FROM (FROM candidates EXCEPT FROM edges) WHERE edge_label = name)
FROM unnest(['order_contains_item', 'order_item_contains_item', 'maintenance_log_for_item'])
     labels(name)"""

GRAPH_MATCH_ONE_HOP = f"""
WITH {GRAPH}
SELECT edge_label, edge_id, source_id, status, quantity_ordered, maintenance_date,
       i.item_id, i.item_name, i.item_type, i.supplier_id
FROM edges JOIN ({BUILD_GRAPH_VERTICES}) ON vertex_label = source_label AND vertex_id = source_id
           JOIN supply_items i ON i.item_id = target_id"""

_DELIVERED_EDGES = """(
  SELECT DISTINCT edge_label, id AS edge_id, item_id,
         CASE edge_label WHEN 'order_contains_item' THEN order_id
                         WHEN 'order_item_contains_item' THEN order_item_id
                         WHEN 'maintenance_log_for_item' THEN log_id END AS source_id,
         CASE edge_label WHEN 'order_contains_item' THEN 'purchase_orders'
                         WHEN 'order_item_contains_item' THEN 'order_items'
                         ELSE 'maintenance_logs' END AS source_label
  FROM delivered_edges)"""

MATCH_GIVEN_EDGES = f"""
SELECT edge_label, edge_id, source_id, status, quantity_ordered, maintenance_date,
       i.item_id, i.item_name, i.item_type, i.supplier_id
FROM {_DELIVERED_EDGES} e
JOIN ({BUILD_GRAPH_VERTICES}) ON vertex_label = source_label AND vertex_id = source_id
JOIN supply_items i ON i.item_id = e.item_id"""

RECONCILE_GRAPH_EDGES = f"""
WITH {GRAPH}
SELECT edge_label, source_id, item_id, coalesce(due, 0) AS implied_edges,
       coalesce(got, 0) AS delivered_edges,
       CASE WHEN coalesce(got, 0) < due THEN 'missing' ELSE 'surplus' END AS finding
FROM (SELECT edge_label, source_id, target_id AS item_id, count(*) AS due
      FROM candidates GROUP BY ALL)
FULL JOIN (SELECT edge_label, source_id, item_id, count(*) AS got FROM {_DELIVERED_EDGES} GROUP BY ALL)
USING (edge_label, source_id, item_id)
WHERE source_id IS NOT NULL AND item_id IS NOT NULL AND due IS DISTINCT FROM got"""


def _top_items_by_edge_count_sql(condition: str) -> str:
    return f"""
WITH {GRAPH}
SELECT target_id AS item_id, count(*) AS num_maintenance_logs FROM edges WHERE {condition}
GROUP BY ALL ORDER BY num_maintenance_logs DESC, item_id LIMIT 10"""


ITEM_EDGE_COUNTS = _top_items_by_edge_count_sql("true")

ITEM_MAINTENANCE_COUNTS = _top_items_by_edge_count_sql(
    "edge_label = 'maintenance_log_for_item'"
)

GRAPH_VERTEX_DEGREES = f"""
WITH {GRAPH}
SELECT vertex_label, vertex_id,
       (SELECT count(*) FROM (SELECT *, 'supply_items' AS target_label FROM edges)
        WHERE target_label = vertex_label AND target_id = vertex_id) AS in_degree,
       (SELECT count(*) FROM edges
        WHERE source_label = vertex_label AND source_id = vertex_id) AS out_degree
FROM vertices"""

# Connected components: propagate the minimum item ID between neighbours until convergence.
GRAPH_COMPONENTS = f"""
WITH RECURSIVE {GRAPH},
steps(vertex_label, vertex_id, to_label, to_id, stays) AS (
  SELECT source_label, source_id, 'supply_items', target_id, false FROM edges
  UNION SELECT 'supply_items', target_id, source_label, source_id, false FROM edges
  UNION SELECT *, *, true FROM vertices),
flood(vertex_label, vertex_id, smallest, changed) AS (
  SELECT 'supply_items', item_id, item_id, true FROM supply_items
  UNION ALL
  SELECT to_label, to_id, min(smallest), min(smallest) IS DISTINCT FROM min(smallest) FILTER (stays)
  FROM (FROM flood QUALIFY bool_or(changed) OVER ()) JOIN steps USING (vertex_label, vertex_id)
  GROUP BY to_label, to_id)
SELECT vertex_label, vertex_id, min(smallest) AS component_item_id,
       greatest(count(min(smallest)) OVER (PARTITION BY min(smallest)), 1) AS component_size
FROM vertices LEFT JOIN flood USING (vertex_label, vertex_id) GROUP BY vertex_label, vertex_id"""

ITEM_CENTRALITY = f"""
WITH RECURSIVE steps AS (
  SELECT *, count(*) OVER (PARTITION BY is_item, id) AS degree
  FROM (SELECT true AS is_item, item_id AS id, order_id AS neighbour FROM {ORDER_ITEM_LINKS}
        UNION ALL SELECT false, order_id, item_id FROM {ORDER_ITEM_LINKS})),
scores(iteration, is_item, id, score) AS (
  SELECT DISTINCT 0, is_item, id, 1::DOUBLE FROM steps
  UNION ALL
  SELECT iteration + 1, NOT is_item, neighbour, 0.15 + 0.85 * sum(score / degree)
  FROM scores JOIN steps USING (is_item, id) WHERE iteration < 20 GROUP BY ALL)
SELECT DISTINCT id AS item_id, degree AS order_count, score AS centrality
FROM scores JOIN steps USING (is_item, id) WHERE iteration = 20 AND is_item"""

# Multi-source BFS from out-of-stock items. Each iteration retains all visited items, and the
# frontier propagates its source item IDs to its neighbours.
STOCKOUT_REACH = f"""
WITH RECURSIVE links AS {ORDER_ITEM_LINKS},
reached(step, item_id, best) AS (
  SELECT 0, item_id, [0, item_id] FROM supply_items WHERE quantity_in_stock <= 0
  UNION ALL
  SELECT step + 1, item_id, min(best)
  FROM (FROM reached QUALIFY bool_or(best[1] = step) OVER ()
        UNION ALL
        SELECT step, item_id, [step + 1, origin]
        FROM (SELECT step, order_id, min(best[2]) AS origin
              FROM reached JOIN links USING (item_id) WHERE best[1] = step GROUP BY ALL)
        JOIN links USING (order_id))
  GROUP BY step, item_id)
SELECT item_id, min(best)[1]::INT AS hops, min(best)[2] AS nearest_stockout_id
FROM supply_items LEFT JOIN reached USING (item_id) GROUP BY item_id"""

ITEMS_ORDERED_TOGETHER = f"""
SELECT a.item_id, {rank("a.item_id", "count(*) DESC, b.item_id")} AS partner_rank,
       b.item_id AS other_item_id, count(*) AS shared_orders
FROM {ORDER_ITEM_LINKS} a JOIN {ORDER_ITEM_LINKS} b ON a.order_id = b.order_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY partner_rank <= 5"""
