"""DuckDB reference queries for batch search, scoring every pair by brute force."""

from depotlens.plans.common_sql import (
    LOGS,
    QUESTIONS,
    REPORTS,
    REVIEWS,
    cosine,
    with_embedding,
    euclidean,
    hybrid_score,
    manhattan,
    rank,
    usable,
)


def top_k_per_question(scores_sql: str, order_by: str, k: int) -> str:
    return f"""
SELECT question_id, {rank("question_id", order_by)} AS hit_rank, * EXCLUDE (question_id)
FROM ({scores_sql}) QUALIFY hit_rank <= {k}"""


SEARCH_REPORTS_ALL_QUESTIONS = top_k_per_question(
    f"""SELECT question_id, report_id, shipment_id, {euclidean("v", "q")} AS distance
        FROM {REPORTS}, {QUESTIONS} WHERE {usable("v")}""",
    "round(distance, 9), report_id",
    10,
)

_HYBRID_SCORES = f"""
SELECT question_id, review_id, supplier_id, rating, {hybrid_score("v", "q")} AS hybrid_score
FROM {REVIEWS}, {QUESTIONS} WHERE {usable("v")} AND rating IS NOT NULL"""

HYBRID_SEARCH_ALL_QUESTIONS = top_k_per_question(
    _HYBRID_SCORES, "round(hybrid_score, 9) DESC, review_id", 2
)

BEST_SUPPLIERS_PER_QUESTION = top_k_per_question(
    f"""SELECT question_id, supplier_id, supplier_name, count(*) AS review_count,
               avg(hybrid_score) AS avg_hybrid_score
        FROM ({_HYBRID_SCORES}) JOIN suppliers USING (supplier_id) GROUP BY ALL""",
    "round(avg_hybrid_score, 9) DESC, supplier_id",
    10,
)

SEARCH_ACROSS_TABLES = top_k_per_question(
    f"""SELECT question_id, source_table, source_id, {cosine("v", "q")} AS similarity
        FROM (SELECT 'supplier_reviews' AS source_table, review_id AS source_id, v FROM {REVIEWS}
              UNION ALL SELECT 'shipment_reports', report_id, v FROM {REPORTS}
              UNION ALL SELECT 'maintenance_logs', log_id, v FROM {LOGS}), {QUESTIONS}
        WHERE {usable("v")}""",
    "round(similarity, 9) DESC, source_table, source_id",
    10,
)

SEARCH_DOCUMENTS_FROM_TEXT = top_k_per_question(
    f"""SELECT question_id, document_id, max({cosine("d.encoding", "q.encoding")}) AS similarity
        FROM {with_embedding("procurement_documents", "document_text")} d,
             {with_embedding("user_questions", "question_text")} q
        WHERE document_id IS NOT NULL
        GROUP BY question_id, document_id HAVING similarity IS NOT NULL""",
    "round(similarity, 9) DESC, document_id",
    5,
)

_RANKS = ", ".join(
    f"nullif(least({rank('question_id', f'round({metric}_distance, 9), review_id')}, 11), 11)"
    f" AS {metric}_rank"
    for metric in ("euclidean", "manhattan", "cosine")
)

COMPARE_DISTANCE_METRICS = f"""
SELECT *, {_RANKS}
FROM (SELECT question_id, review_id, {euclidean("v", "q")} AS euclidean_distance,
             {manhattan("v", "q")} AS manhattan_distance, 1 - {cosine("v", "q")} AS cosine_distance
      FROM {REVIEWS}, {QUESTIONS} WHERE {usable("v")})
QUALIFY coalesce(euclidean_rank, manhattan_rank, cosine_rank) IS NOT NULL"""

ROUTE_REPORTS_TO_QUESTIONS = f"""
SELECT report_id, question_id, similarity
FROM {REPORTS} LEFT JOIN (
  SELECT DISTINCT ON (report_id) report_id, question_id, {cosine("v", "q")} AS similarity
  FROM {REPORTS}, {QUESTIONS} WHERE {usable("v")}
  ORDER BY report_id, round(similarity, 9) DESC, question_id) USING (report_id)"""
