"""DuckDB reference queries for the audits."""

from depotlens.plans.common_sql import usable, well_formed
from depotlens.plans.loading_sql import PRIMARY_KEYS, PARENT_TABLES

PRIMARY_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
               count(DISTINCT t) AS distinct_rows
        FROM {table} t GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key in PRIMARY_KEYS.items()
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{PRIMARY_KEYS[parent]}' AS child_column,
               {PRIMARY_KEYS[parent]} AS missing_key, '{parent}' AS parent_table, count(*) AS orphan_rows
        FROM {child} ANTI JOIN {parent} USING ({PRIMARY_KEYS[parent]})
        WHERE {PRIMARY_KEYS[parent]} IS NOT NULL GROUP BY ALL"""
    for child, parents in PARENT_TABLES.items()
    for parent in parents
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, row_count - value AS null_count,
               row_count
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)),
             (SELECT count(*) AS row_count FROM {table})"""
    for table in PRIMARY_KEYS
)

EMBEDDING_COVERAGE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(*) - count({vector}) AS null_vectors,
               count({vector}) - count({well_formed(vector)}) AS malformed_vectors,
               count(*) FILTER (NOT {usable(vector)}) AS zero_vectors,
               count(*) FILTER ({usable(vector)}) AS usable_vectors,
               count(*) FILTER ({usable(vector)} IS NOT TRUE AND {text} <> '') AS needs_embedding
        FROM (SELECT DISTINCT * FROM {table})"""
    for table, text, vector in (
        ("maintenance_logs", "log_text", "log_text_vector"),
        ("shipment_reports", "report_text", "report_text_vector"),
        ("supplier_reviews", "review_text", "supply_review_vector"),
        ("user_questions", "question_text", "question_vector"),
    )
)

PARSE_TEXT_VECTORS = r"""
WITH trimmed AS (SELECT *, trim(document_text_vector, ' ') AS body FROM procurement_documents),
split AS (
  SELECT *, [trim(e, ' ') FOR e IN
             string_split(CASE WHEN body LIKE '[%]' THEN body[2:-2] ELSE body END, ',')] AS parts
  FROM trimmed),
parsed AS (
  SELECT *, [try_cast(e AS FLOAT) FOR e IN parts
             IF regexp_full_match(e, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(e AS FLOAT))] AS numbers
  FROM split)
SELECT document_id, date_uploaded,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN len(numbers) < len(parts) THEN 'malformed'
            WHEN len(numbers) = 96 THEN 'ok' ELSE 'wrong_length' END AS parse_status,
       CASE WHEN parse_status IN ('ok', 'wrong_length') THEN len(numbers)::INT END AS element_count,
       CASE WHEN parse_status = 'ok' THEN numbers END AS parsed_vector
FROM parsed"""
