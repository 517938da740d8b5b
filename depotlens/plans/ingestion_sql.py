"""DuckDB reference queries for the output of the ingestion and embedding jobs."""

from depotlens.plans.common_sql import with_embedding, parse_timestamp, empty_to_null
from depotlens.plans.loading_sql import valid_rows_sql

INGEST_MAINTENANCE_LOGS = f"""
SELECT log_id, item_id, maintenance_date, technician_id, next_service_date,
       encoding AS log_text_vector
FROM {with_embedding(valid_rows_sql("maintenance_logs"), "log_text")}"""

_EARLIEST_UPLOADS = f"""(
SELECT DISTINCT ON (document_id) *
FROM (SELECT document_id, {empty_to_null("document_name", "document_text")}, supplier_id,
             {parse_timestamp("date_uploaded")} AS date_uploaded
      FROM {valid_rows_sql("procurement_documents")})
ORDER BY document_id, date_uploaded, document_name, document_text, supplier_id)"""

INGEST_PROCUREMENT_DOCUMENTS = f"""
SELECT document_id, document_name, supplier_id, date_uploaded, encoding AS document_text_vector
FROM {with_embedding(_EARLIEST_UPLOADS, "document_text")}"""

INGEST_SHIPMENT_REPORTS = f"""
SELECT report_id, shipment_id, report_date, {empty_to_null("submitted_by")}, encoding AS report_text_vector
FROM {with_embedding(valid_rows_sql("shipment_reports"), "report_text")}"""

INGEST_SUPPLIER_REVIEWS = f"""
SELECT review_id, supplier_id, rating, review_date, {empty_to_null("submitted_by")},
       encoding AS supply_review_vector
FROM {with_embedding(valid_rows_sql("supplier_reviews"), "review_text")}"""

INGEST_USER_QUESTIONS = f"""
SELECT question_id, {empty_to_null("question_text")}, encoding AS question_vector
FROM {with_embedding(valid_rows_sql("user_questions"), "question_text")}"""

_LATEST_UPLOADS = f"""(
SELECT DISTINCT ON (document_id) * REPLACE (date_uploaded::TIMESTAMP AS date_uploaded)
FROM procurement_documents
WHERE document_id IS NOT NULL AND {parse_timestamp("date_uploaded")} IS NOT NULL
ORDER BY document_id, date_uploaded DESC, document_name DESC NULLS LAST,
         document_text DESC NULLS LAST, supplier_id DESC NULLS LAST)"""

UPSERT_PROCUREMENT_DOCUMENTS = f"""
SELECT document_id, document_name, supplier_id, date_uploaded, encoding AS document_text_vector
FROM {with_embedding(_LATEST_UPLOADS, "document_text")}"""

BACKFILL_LOG_EMBEDDINGS = f"""
SELECT DISTINCT log_id, item_id, maintenance_date, log_text_vector IS NOT NULL AS had_vector,
       encoding AS log_text_vector
FROM {with_embedding("maintenance_logs", "log_text")}"""

EMBED_WEIGHT_CATEGORIES = f"""
SELECT item_id, weight_category, encoding AS weight_category_vector
FROM {with_embedding("supply_items", "weight_category")}"""

EMBED_DELAY_CATEGORIES = f"""
SELECT review_id, transit_delay_category, encoding AS transit_delay_vector
FROM {with_embedding("supplier_reviews", "transit_delay_category")}"""

_ALL_TEXTS = """(
SELECT 'shipment_reports' AS source_table, report_id AS source_id, report_text AS body
FROM shipment_reports
UNION SELECT 'supplier_reviews', review_id, review_text FROM supplier_reviews
UNION SELECT 'maintenance_logs', log_id, log_text FROM maintenance_logs
UNION SELECT 'procurement_documents', document_id, document_text FROM procurement_documents
UNION SELECT 'user_questions', question_id, question_text FROM user_questions)"""

EMBED_ALL_TEXTS = f"""
SELECT source_table, source_id, encoding AS embedding FROM {with_embedding(_ALL_TEXTS, "body")}"""
