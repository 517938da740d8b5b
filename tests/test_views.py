from __future__ import annotations

import pytest

from depotlens import views
from depotlens.plans import concepts_sql, network_sql, question_search_sql
from tests.compare import assert_matches_sql

STATEMENTS = {
    concepts_sql.ITEM_TYPE_AFFINITY: """
        SELECT item_type, count(*) AS item_count,
               avg(vector_distance(vector_embedding(weight_category),
                                   (SELECT vector_embedding('heavy items')),
                                   'EUCLIDEAN')) AS avg_distance
        FROM supply_items GROUP BY item_type""",
    question_search_sql.REVIEW_DISTANCES: """
        SELECT review_id, supplier_id,
               vector_distance(supply_review_vector,
                               (SELECT question_vector FROM user_questions WHERE question_id = 7),
                               'manhattan') AS distance
        FROM supplier_reviews""",
    network_sql.BUILD_GRAPH_EDGES: "SELECT * FROM graph_edges",
}


@pytest.fixture(scope="module")
def session(spark, small_feeds):
    session = spark.newSession()
    views.register_views(session, small_feeds)
    views.register_functions(session)
    return session


@pytest.mark.parametrize("expected", STATEMENTS, ids=["phrase", "question", "graph"])
def test_query_on_registered_views_matches_reference_sql(
    session, small_feeds, expected
):
    assert_matches_sql(session.sql(STATEMENTS[expected]), expected, small_feeds)
