"""DuckDB SQL equivalents of the single-question searches."""

from depotlens.plans.common_sql import (
    LOGS,
    QUESTION,
    REPORTS,
    REVIEWS,
    cosine,
    with_embedding,
    euclidean,
    hybrid_score,
    manhattan,
    phrase,
    rank,
    usable,
)

_REVIEW_COLUMNS = (
    "review_id, supplier_id, review_text, rating, review_date, submitted_by"
)

NEAREST_SHIPMENT_REPORT = f"""
SELECT report_id, shipment_id, report_text, report_date, submitted_by FROM {REPORTS}, {QUESTION}
ORDER BY round({euclidean("v", "q")}, 9), report_id LIMIT 1"""

NEAREST_SUPPLIER_REVIEW = f"""
SELECT {_REVIEW_COLUMNS} FROM {REVIEWS}, {QUESTION}
ORDER BY round({manhattan("v", "q")}, 9), review_id LIMIT 1"""

HYBRID_REVIEW_SEARCH = f"""
SELECT {_REVIEW_COLUMNS}, {hybrid_score("v", "q")} AS hybrid_score FROM {REVIEWS}, {QUESTION}
ORDER BY round(hybrid_score, 9) DESC NULLS FIRST, review_id LIMIT 2"""

FILTERED_REVIEW_SEARCH = f"""
SELECT item_type, {rank("item_type", "round(distance, 9), review_id")} AS hit_rank,
       review_id, supplier_id, distance
FROM (SELECT DISTINCT item_type, supplier_id FROM supply_items
      WHERE quantity_in_stock > 0 AND item_type IS NOT NULL)
JOIN (SELECT *, {manhattan("v", "q")} AS distance FROM {REVIEWS}, {QUESTION}
      WHERE {usable("v")} AND {usable("q")}) USING (supplier_id)
QUALIFY hit_rank <= 5"""

REPORT_DISTANCES = f"""
SELECT report_id, shipment_id, {euclidean("v", "q")} AS distance FROM {REPORTS}, {QUESTION}"""

REVIEW_DISTANCES = f"""
SELECT review_id, supplier_id, {manhattan("v", "q")} AS distance FROM {REVIEWS}, {QUESTION}"""

LOG_DISTANCES = f"""
SELECT log_id, item_id, 1 - {cosine("v", "q")} AS distance FROM {LOGS}, {QUESTION}"""

REVIEW_HYBRID_SCORES = f"""
SELECT review_id, rating, {cosine("v", "q")} AS similarity, {hybrid_score("v", "q")} AS hybrid_score
FROM {REVIEWS}, {QUESTION}"""

WAREHOUSE_REPORT_AFFINITY = f"""
SELECT warehouse_id, count(*) AS report_count, avg(distance) AS avg_distance,
       first(report_id ORDER BY round(distance, 9), report_id) FILTER (distance IS NOT NULL)
       AS nearest_report_id
FROM ({REPORT_DISTANCES})
JOIN (SELECT DISTINCT shipment_id, warehouse_id FROM shipments) USING (shipment_id)
WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id"""

SEARCH_LOGS_BY_PHRASE = f"""
SELECT log_id, item_id, maintenance_date, {euclidean("encoding", "concept")} AS distance
FROM {with_embedding(LOGS, "log_text")}, {phrase("scorched relay or seized fan")}
ORDER BY round(distance, 9), log_id LIMIT 10"""

SEARCH_REVIEWS_BY_PHRASE = f"""
SELECT review_id, supplier_id, rating, {hybrid_score("encoding", "concept")} AS hybrid_score
FROM {with_embedding(REVIEWS, "review_text")}, {phrase("consignments reached the dock promptly")}
ORDER BY round(hybrid_score, 9) DESC NULLS LAST, review_id LIMIT 10"""

RUN_SEMANTIC_SEARCH = f"""
WITH question AS (
  SELECT encoding AS q FROM {with_embedding("user_questions", "question_text")} WHERE question_id = 7),
reviews AS (SELECT * FROM {with_embedding(REVIEWS, "review_text")}, question),
scores(search_name, wanted, direction, hit_id, score) AS (
  SELECT 'report_euclidean', 1, 1, report_id, {euclidean("encoding", "q")}
  FROM {with_embedding(REPORTS, "report_text")}, question
  UNION ALL SELECT 'review_manhattan', 1, 1, review_id, {manhattan("encoding", "q")} FROM reviews
  UNION ALL SELECT 'review_hybrid', 2, -1, review_id, {hybrid_score("encoding", "q")} FROM reviews)
SELECT search_name, {rank("search_name", "round(direction * score, 9), hit_id")} AS hit_rank,
       hit_id, score
FROM scores WHERE score IS NOT NULL QUALIFY hit_rank <= wanted"""
