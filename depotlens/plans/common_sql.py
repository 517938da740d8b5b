"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations that favor simplicity over scalability and share no
code or constants with the Spark jobs. The tests compare the results of both implementations.
"""


def with_embedding(relation: str, text_col: str) -> str:
    """Return a subquery that adds the word-hash embedding of ``text_col`` as ``encoding``."""
    return f"""(
  SELECT * EXCLUDE (digests, sums, norm),
         CASE WHEN norm > 0 THEN [(s / norm)::FLOAT FOR s IN sums] END AS encoding
  FROM (SELECT *, sqrt(list_sum([s * s FOR s IN sums])) AS norm
        FROM (SELECT *, [list_sum([2 * strpos('0123456789abcdef', d[j]) - 17 FOR d IN digests])
                         FOR j IN range(1, 65)] AS sums
              FROM (SELECT *, [sha256(w) FOR w IN regexp_extract_all(lower({text_col}), '[a-z0-9]+')]
                              AS digests
                    FROM {relation}))))"""


def phrase(text: str) -> str:
    """Return a single-row subquery with the embedding of ``text`` as ``concept``."""
    phrase_sql = f"(SELECT '{text}' AS phrase)"
    return f"(SELECT encoding AS concept FROM {with_embedding(phrase_sql, 'phrase')})"


def scored(table: str, category_col: str, concept: str) -> str:
    """Return a subquery that adds the distance from ``category_col`` to ``concept`` as ``dist``."""
    category_embeddings = with_embedding(
        f"(SELECT DISTINCT {category_col} FROM {table})", category_col
    )
    return f"""(SELECT * FROM {table} LEFT JOIN (
  SELECT {category_col}, {euclidean("encoding", "concept")} AS dist
  FROM {category_embeddings}, {phrase(concept)}) USING ({category_col}))"""


def items(concept: str) -> str:
    return scored("supply_items", "weight_category", concept)


def reviews(concept: str = "low delay") -> str:
    return scored("supplier_reviews", "transit_delay_category", concept)


def well_formed(vector: str) -> str:
    """Return SQL that yields the vector if it has exactly 96 finite elements, otherwise null."""
    finite_count = f"len([x FOR x IN {vector} IF isfinite(x)])"
    return f"(CASE WHEN len({vector}) = 96 AND {finite_count} = 96 THEN {vector} END)"


def usable(vector: str) -> str:
    return f"(list_max([abs(x) FOR x IN {well_formed(vector)}]) > 0)"


def _elementwise_sum(term_template: str, left: str, right: str) -> str:
    pairs = f"list_zip({left}::DOUBLE[], {right}::DOUBLE[])"
    return f"list_sum([{term_template.format(a='p[1]', b='p[2]')} FOR p IN {pairs}])"


def euclidean(left: str, right: str) -> str:
    return f"sqrt({_elementwise_sum('({a} - {b}) * ({a} - {b})', left, right)})"


def manhattan(left: str, right: str) -> str:
    return _elementwise_sum("abs({a} - {b})", left, right)


def cosine(left: str, right: str) -> str:
    """Return SQL for cosine similarity, which is null if either vector is all zeros."""
    squared_norm_product = f"{_elementwise_sum('{a} * {b}', left, left)} * {_elementwise_sum('{a} * {b}', right, right)}"
    return f"({_elementwise_sum('{a} * {b}', left, right)} / nullif(sqrt({squared_norm_product}), 0))"


def hybrid_score(left: str, right: str) -> str:
    return f"(0.7 * {cosine(left, right)} + 0.3 * rating::DOUBLE / 5)"


def day(column: str) -> str:
    """Return SQL that parses a date, yielding null unless it round-trips to the same string."""
    parsed = f"try_cast({column} AS DATE)"
    return f"(CASE WHEN length({column}) = 10 AND {parsed}::VARCHAR = {column} THEN {parsed} END)"


def parse_timestamp(column: str) -> str:
    parsed = f"try_cast({column} AS TIMESTAMP)"
    return f"(CASE WHEN length({column}) = 19 AND {parsed}::VARCHAR = {column} THEN {parsed} END)"


def within_length_limits(**limits: int) -> str:
    return " AND ".join(
        f"coalesce(length({column}), 0) <= {max_length}"
        for column, max_length in limits.items()
    )


def known(column: str, parent_table: str) -> str:
    return f"({column} IS NULL OR {column} IN (SELECT {column} FROM {parent_table}))"


def is_blank_or_parsed(parsed: str, column: str) -> str:
    return f"(coalesce({column}, '') = '' OR {parsed} IS NOT NULL)"


def empty_to_null(*columns: str) -> str:
    """Return a select list that converts empty strings in ``columns`` to null."""
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


def rank(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


ITEM_NAMES = "string_agg(nullif(item_name, ''), ', ' ORDER BY item_name) AS item_names"

QUESTION = f"""(SELECT {well_formed("question_vector")} AS q
                FROM user_questions WHERE question_id = 7)"""

QUESTIONS = f"""(SELECT question_id, question_vector AS q
                 FROM user_questions WHERE {usable("question_vector")})"""

REPORTS = f"(SELECT DISTINCT *, {well_formed('report_text_vector')} AS v FROM shipment_reports)"
REVIEWS = (
    f"(SELECT *, {well_formed('supply_review_vector')} AS v FROM supplier_reviews)"
)
LOGS = (
    f"(SELECT DISTINCT *, {well_formed('log_text_vector')} AS v FROM maintenance_logs)"
)

ORDERS = f"""(SELECT *, {day("order_date")} AS ordered_on, {day("expected_delivery")} AS due_on,
                     {day("actual_delivery")} AS delivered_on, (delivered_on - due_on)::INT AS delay
              FROM purchase_orders)"""

ORDER_ITEM_LINKS = """(SELECT DISTINCT order_id, item_id FROM order_items
            JOIN purchase_orders USING (order_id) JOIN supply_items USING (item_id))"""
