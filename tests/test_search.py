from __future__ import annotations

from decimal import Decimal

import pytest

from depotlens.operators import search
from depotlens.plans import batch_search, batch_search_sql, question_search
from depotlens.sources.feeds import read_table
from tests.compare import assert_matches_sql
from tests.feeds import make_rows, vector, write_feeds

QUESTION_COLUMNS = "question_id question_vector"
REVIEW_COLUMNS = "review_id supplier_id rating supply_review_vector"


def ids(df) -> list[int]:
    return [row[0] for row in df.collect()]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    """Question 7 is nearest to (4, 0) by Manhattan distance and to (3, 2) by Euclidean distance."""
    vectors = {1: None, 2: vector(4, 0), 3: vector(3, 2)}
    return write_feeds(
        tmp_path_factory.mktemp("search"),
        user_questions=make_rows(QUESTION_COLUMNS, (7, vector(1, 0)), (8, None)),
        shipment_reports=make_rows("report_id report_text_vector", *vectors.items())
        * 2,
        supplier_reviews=make_rows(
            REVIEW_COLUMNS, *((n, 1, Decimal(n), v) for n, v in vectors.items())
        ),
    )


def test_each_search_uses_its_own_metric_and_deduplicates_results(spark, feeds):
    assert ids(question_search.nearest_shipment_report(spark, feeds, k=5)) == [3, 2, 1]
    assert ids(question_search.nearest_supplier_review(spark, feeds, k=5)) == [2, 3, 1]


def test_hybrid_search_combines_similarity_and_rating_with_nulls_first(spark, feeds):
    hits = question_search.hybrid_review_search(spark, feeds, k=3).collect()
    assert [(hit.review_id, hit.hybrid_score) for hit in hits] == [
        (1, None),
        (2, pytest.approx(0.7 + 0.12)),
        (3, pytest.approx(0.7 * 3 / 13**0.5 + 0.18)),
    ]


def test_null_question_vector_ties_all_rows_and_unknown_question_returns_empty(
    spark, feeds
):
    assert ids(
        question_search.nearest_supplier_review(spark, feeds, question_id=8)
    ) == [1]
    assert (
        ids(question_search.nearest_supplier_review(spark, feeds, question_id=9)) == []
    )


def test_supplier_with_opposite_review_vectors_has_non_null_score(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        suppliers=[{"supplier_id": 1}],
        user_questions=make_rows(QUESTION_COLUMNS, (7, vector(1))),
        supplier_reviews=make_rows(
            REVIEW_COLUMNS,
            (1, 1, Decimal(0), vector(2)),
            (2, 1, Decimal(0), vector(-1)),
        ),
    )
    (best_supplier,) = batch_search.best_suppliers_per_question(spark, source).collect()
    assert (best_supplier.review_count, best_supplier.avg_hybrid_score) == (2, 0)


def test_results_match_sql_when_questions_exceed_broadcast_limit(
    strained, odd_feeds, monkeypatch
):
    monkeypatch.setattr(search, "_ROWS_PER_BLOCK", 50)
    reports_df = read_table(strained, odd_feeds, "shipment_reports")
    reports_df = reports_df.select("report_id", "shipment_id", "report_text_vector")
    questions_df = batch_search.read_stored_questions(strained, odd_feeds)
    search_kwargs = {
        "vector": "report_text_vector",
        "dimension": 96,
        "max_broadcast": 4,
    }

    measures = {"distance": search.distance_measure("euclidean")}
    hits_df = search.nearest_rows(
        reports_df,
        questions_df,
        key=["report_id"],
        measures=measures,
        k=10,
        **search_kwargs,
    ).drop("ranked_by")
    assert_matches_sql(
        hits_df, batch_search_sql.SEARCH_REPORTS_ALL_QUESTIONS, odd_feeds
    )
    routes_df = search.nearest_query(
        reports_df, questions_df, key="report_id", **search_kwargs
    )
    assert_matches_sql(
        routes_df, batch_search_sql.ROUTE_REPORTS_TO_QUESTIONS, odd_feeds
    )
