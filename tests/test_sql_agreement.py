"""Tests that every job expressible in SQL returns the same result as its reference query."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from depotlens.cli import get_jobs
from tests.compare import assert_matches_sql

# These jobs are approximate or read more than the core tables, so they are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_delivery_delay_quantiles",
    "approx_item_type_reach",
    "approx_report_search",
    "approx_similar_reviews",
    "audit_all_constraints",
    "cluster_report_topics",
    "embed_with_sentence_model",
    "ingest_customer_questions",
    "label_new_items",
    "label_new_reviews",
    "load_delivery",
    "load_edge_tables",
    "load_personnel_and_shipment_items",
    "predict_delay_category",
    "predict_late_orders",
    "predict_weight_category",
    "rank_with_sentence_model",
    "score_new_orders",
}

# Jobs that inspect their data before building a query plan, or must return rows on empty input.
EMPTY_INPUT_JOBS = [
    "best_suppliers_per_question",
    "embedding_coverage_audit",
    "graph_components",
    "item_centrality",
    "items_ordered_together",
    "load_all_tables",
    "primary_key_audit",
    "recurring_faults",
    "run_graph_build",
    "run_semantic_search",
    "run_supplier_rankings",
    "stockout_reach",
    "stream_embed_reports",
    "stream_item_edge_counts",
]

JOBS = get_jobs()
EXACT_JOBS = sorted(JOBS.keys() - JOBS_WITHOUT_SQL)
SETUPS = {
    "small": ("spark", "small_feeds", EXACT_JOBS),
    "odd": ("strained", "odd_feeds", EXACT_JOBS),
    "empty": ("spark", "empty_feeds", EMPTY_INPUT_JOBS),
}


def get_reference_sql(job_name: str) -> str:
    module = f"{JOBS[job_name].__module__}_sql"
    module = (
        module
        if importlib.util.find_spec(module)
        else "depotlens.streaming.results_sql"
    )
    return getattr(importlib.import_module(module), job_name.upper())


@pytest.fixture(scope="module")
def comparisons(request):
    """Start all selected cases concurrently up front, since one small job can't use all cores."""

    def compare(session, source: str, job_name: str) -> None:
        assert_matches_sql(
            JOBS[job_name](session, source), get_reference_sql(job_name), source
        )

    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in (item.callspec.params for item in selected_tests):
        session, source = map(request.getfixturevalue, SETUPS[case["setup"]][:2])
        futures[case["setup"], case["name"]] = pool.submit(
            compare, session, source, case["name"]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("setup", "name"), [(setup, name) for setup in SETUPS for name in SETUPS[setup][2]]
)
def test_job_matches_reference_sql(comparisons, setup, name):
    comparisons[setup, name].result()
