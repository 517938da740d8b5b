"""DuckDB reference queries for each streaming job's output after all input is processed."""

from depotlens.plans.batch_search_sql import top_k_per_question
from depotlens.plans.common_sql import (
    QUESTION,
    QUESTIONS,
    REPORTS,
    REVIEWS,
    with_embedding,
    euclidean,
    manhattan,
    reviews,
    usable,
)
from depotlens.plans.network_sql import GRAPH

STREAM_EMBED_REPORTS = f"""
SELECT report_id, shipment_id, report_date, encoding AS report_text_vector
FROM {with_embedding(REPORTS, "report_text")}"""

STREAM_DAILY_REPORT_AFFINITY = f"""
SELECT report_date::DATE AS report_day, count(*) AS report_count, count(distance) AS scored_reports,
       avg(distance) AS avg_distance
FROM (SELECT *, {euclidean("v", "q")} AS distance FROM {REPORTS} LEFT JOIN {QUESTION} ON true)
GROUP BY ALL"""

STREAM_STANDING_QUESTIONS = top_k_per_question(
    f"""SELECT question_id, review_id, supplier_id, {manhattan("v", "q")} AS distance
        FROM {REVIEWS}, {QUESTIONS} WHERE {usable("v")}""",
    "round(distance, 9), review_id",
    5,
)

STREAM_RELIABLE_SUPPLIERS = f"""
SELECT supplier_id, count(*) AS review_count, avg(rating) AS avg_rating,
       avg(dist) AS avg_delay_dist, avg_stock,
       (avg_stock > 100 AND sum(rating) >= 4 * count(rating)) IS TRUE AS is_reliable
FROM {reviews()} LEFT JOIN (
  SELECT supplier_id, avg(quantity_in_stock) AS avg_stock FROM supply_items GROUP BY ALL
) USING (supplier_id)
WHERE supplier_id IS NOT NULL GROUP BY supplier_id, avg_stock"""

STREAM_ITEM_EDGE_COUNTS = f"""
WITH {GRAPH}
SELECT target_id AS item_id,
       count(*) FILTER (edge_label = 'order_contains_item') AS order_edges,
       count(*) FILTER (edge_label = 'order_item_contains_item') AS line_edges,
       count(*) FILTER (edge_label = 'maintenance_log_for_item') AS log_edges
FROM edges GROUP BY ALL"""
