"""Test jobs against hand-calculated results for a small synthetic depot dataset."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from depotlens.cli import get_jobs
from depotlens.plans import audits
from depotlens.sources.stored import get_output_table
from tests.feeds import INF, make_edges, make_rows, vector, write_feeds
from tests.plain import to_multiset, word_hash

EAST = vector(1, 0)
NORTH = vector(0, 1)
SLANT = vector(3, 4)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)

DEPOT = {
    "suppliers": make_rows(
        "supplier_id supplier_name contact_name contract_start_date contract_end_date",
        (1, "Acme", "Ann", "2025-01-01 00:00:00", "2025-01-11 12:00:00"),
        (2, "Bolt Co", "Bo", "soon", None),
        (3, "Idle", "", None, None),
    ),
    "supply_items": make_rows(
        "item_id item_name item_type unit_price quantity_in_stock supplier_id weight_category",
        (10, "Anvil", "Tool", 2, 200, 1, "heavy items"),
        (11, "Wire", "Part", 1, 100, 1, "light items"),
        (12, "Nut", "Part", 5, 0, 2, "light items"),
        (13, "Lost", None, None, None, 9, None),
    ),
    "warehouses": make_rows(
        "warehouse_id capacity supplier_id", (20, 100, 1), (21, 0, 2)
    ),
    "stock_levels": make_rows(
        "stock_level_id item_id warehouse_id quantity_in_stock",
        *[
            (1, 10, 20, 30),
            (2, 10, 20, 15),
            (3, 11, 20, 100),
            (4, 12, 99, Decimal("4.5")),
        ],
    ),
    "purchase_orders": make_rows(
        "order_id order_date expected_delivery actual_delivery supplier_id status",
        (30, "2026-01-01", "2026-01-11", "2026-01-15", 1, "Received"),
        (31, "2026-01-05", "2026-01-25", "2026-01-23", 1, "open"),
        (32, "2026-02-01", "2026-02-06", "tbc", 2, "Open"),
    ),
    "order_items": make_rows(
        "order_item_id order_id item_id quantity_ordered price_per_unit",
        *[(40, 30, 10, 2, 2)] * 2,
        *[
            (41, 30, 11, 3, 1),
            (42, 31, 10, 4, 3),
            (43, 32, 12, 1, 5),
            (44, 32, 11, None, None),
        ],
    ),
    "shipments": make_rows(
        "shipment_id shipment_date warehouse_id shipment_status",
        (50, "2026-12-31", 20, "Sent"),
        (50, "2026-12-31", 21, "Lost"),
        (51, "2026-10-02", 20, "Sent"),
    ),
    "shipment_items": make_rows(
        "shipment_item_id shipment_id item_id quantity_shipped",
        *[(60, 50, 10, 9), (60, 50, 10, 9), (61, 50, 11, None), (62, 51, 10, 3)],
    ),
    "shipment_reports": make_rows(
        "report_id shipment_id report_text report_date report_text_vector",
        *[(70, 50, "seal", datetime(2026, 1, 1, 9), EAST)] * 2,
        (71, 50, "pump", datetime(2026, 1, 1, 8), SLANT),
        (72, 51, None, None, None),
    ),
    "supplier_reviews": make_rows(
        "review_id supplier_id review_text rating review_date supply_review_vector "
        "transit_delay_category",
        (80, 1, "seal", 5, datetime(2026, 1, 1), EAST, "low delay"),
        (81, 1, "pump", 3, datetime(2026, 1, 20), NORTH, "high delay"),
        (82, 2, "?", 2, datetime(2026, 2, 1), SLANT, "low delay"),
    ),
    "maintenance_logs": make_rows(
        "log_id item_id maintenance_date log_text next_service_date log_text_vector",
        *[(90, 10, date(2026, 1, 20), "seal", date(2026, 6, 1), SLANT)] * 2,
        (91, 10, date(2026, 4, 20), "pump", date(2026, 12, 30), vector()),
    ),
    "procurement_documents": make_rows(
        "document_id document_name document_text date_uploaded document_text_vector",
        (100, "first", "seal", "2026-01-01 00:00:00", "1,2"),
        (100, "second", "pump", "2026-02-01 00:00:00", None),
        (None, "stray", "rust", None, "oops"),
    ),
    "user_questions": make_rows(
        "question_id question_text question_vector", (7, "seal", EAST), (8, None, NORTH)
    ),
    "personnel": make_rows(
        "personnel_id assigned_warehouse", (1, 20), (None, 5), (2, 5), (3, None)
    ),
    "delivered_edges": [
        *make_edges(
            "order_contains_item", (1, 30, 10), (1, 30, 10), (2, 30, 10), (3, 99, 10)
        ),
        *make_edges(
            "maintenance_log_for_item", (4, 90, 12), (5, 91, 10), (6, None, 10)
        ),
    ],
}

SEAL, PUMP = word_hash("seal"), word_hash("pump")
HEAVY, MEDIUM, LIGHT = (
    word_hash(f"{weight} items") for weight in ("heavy", "medium", "light")
)
LOW = word_hash("low delay")
HIGH = word_hash("high delay")
WEIGHT_GAP = math.dist(HEAVY, LIGHT)
DELAY_GAP = math.dist(LOW, HIGH)


def make_expected_result(
    columns: str, *rows: tuple, where: str = "true", **options
) -> tuple:
    """Build a test case from the selected columns, expected rows, row filter and job options."""
    return columns.split(), rows, where, options


EXPECTED_RESULTS = {
    "load_all_tables": make_expected_result(
        "*",
        ("suppliers", 3, 0, 1, 2),
        ("supply_items", 4, 0, 2, 2),
        ("warehouses", 2, 0, 0, 2),
        ("stock_levels", 4, 0, 1, 3),
        ("purchase_orders", 3, 0, 0, 3),
        ("order_items", 6, 1, 1, 4),
        ("shipments", 3, 0, 1, 2),
        ("shipment_reports", 4, 1, 0, 3),
        ("supplier_reviews", 3, 0, 1, 2),
        ("maintenance_logs", 3, 1, 0, 2),
        ("procurement_documents", 3, 0, 2, 1),
        ("user_questions", 2, 0, 0, 2),
    ),
    "load_suppliers": make_expected_result(
        "supplier_id contact_name contract_end_date",
        *[(1, "Ann", datetime(2025, 1, 11, 12)), (3, None, None)],
    ),
    "load_supply_items": make_expected_result("item_id", (10,), (11,), (12,)),
    "load_warehouses": make_expected_result(
        "warehouse_id capacity", (20, 100), (21, 0)
    ),
    "load_stock_levels": make_expected_result("stock_level_id", (1,), (2,), (3,)),
    "load_purchase_orders": make_expected_result(
        "order_date actual_delivery actual_delivery_date",
        *[(JANUARY, "2026-01-15", date(2026, 1, 15)), (FEBRUARY, "tbc", None)],
        where="order_id != 31",
    ),
    "load_order_items": make_expected_result(
        "order_item_id", (40,), (41,), (42,), (43,), (44,)
    ),
    "rule_violations": make_expected_result(
        "*",
        ("suppliers", "contract_start_date is not a valid time", 1),
        ("procurement_documents", "document_id is null", 1),
    ),
    "ingest_maintenance_logs": make_expected_result(
        "log_id log_text_vector", (90, SEAL), (91, PUMP)
    ),
    "ingest_procurement_documents": make_expected_result(
        "document_name document_text_vector", ("first", SEAL)
    ),
    "upsert_procurement_documents": make_expected_result(
        "document_name document_text_vector", ("second", PUMP)
    ),
    "ingest_shipment_reports": make_expected_result(
        "report_id report_text_vector", (70, SEAL), (71, PUMP), (72, None)
    ),
    "ingest_supplier_reviews": make_expected_result(
        "review_id supply_review_vector", (80, SEAL), (81, PUMP), (82, None)
    ),
    "ingest_user_questions": make_expected_result(
        "*", (7, "seal", SEAL), (8, None, None)
    ),
    "embed_all_texts": make_expected_result(
        "source_id embedding",
        *[(90, SEAL), (91, PUMP), (100, SEAL), (100, PUMP)],
        where="source_id >= 90",
    ),
    "primary_key_audit": make_expected_result(
        "*",
        ("order_items", 40, 2, 1),
        ("shipments", 50, 2, 2),
        ("shipment_reports", 70, 2, 1),
        ("maintenance_logs", 90, 2, 1),
        ("procurement_documents", 100, 2, 2),
        ("procurement_documents", None, 1, 1),
    ),
    "foreign_key_audit": make_expected_result(
        "*",
        ("supply_items", "supplier_id", 9, "suppliers", 1),
        ("stock_levels", "warehouse_id", 99, "warehouses", 1),
    ),
    "embedding_coverage_audit": make_expected_result(
        "*",
        ("shipment_reports", 3, 1, 0, 0, 2, 0),
        ("supplier_reviews", 3, 0, 0, 0, 3, 0),
        ("maintenance_logs", 2, 0, 0, 1, 1, 1),
        ("user_questions", 2, 0, 0, 0, 2, 0),
    ),
    "parse_text_vectors": make_expected_result(
        "parse_status element_count parsed_vector",
        *[("ok", 2, [1, 2]), ("missing", None, None), ("malformed", None, None)],
        dimension=2,
    ),
    "column_profile": make_expected_result(
        "column_name null_count row_count",
        *[("question_id", 0, 2), ("question_text", 1, 2), ("question_vector", 0, 2)],
        where="table_name = 'user_questions'",
    ),
    "run_semantic_search": make_expected_result(
        "*",
        ("report_euclidean", 1, 70, 0),
        ("review_manhattan", 1, 80, 0),
        ("review_hybrid", 1, 80, 1),
        ("review_hybrid", 2, 81, 0.7 * math.sumprod(SEAL, PUMP) + 0.18),
    ),
    "filtered_review_search": make_expected_result(
        "*",
        *(
            (kind, *hit)
            for kind in ("Tool", "Part")
            for hit in [(1, 80, 1, 0), (2, 81, 1, 2)]
        ),
    ),
    "warehouse_report_affinity": make_expected_result(
        "*", (20, 3, 5**0.5, 70), (21, 2, 5**0.5, 70)
    ),
    "report_distances": make_expected_result(
        "*", (70, 50, 0), (71, 50, 20**0.5), (72, 51, None)
    ),
    "review_distances": make_expected_result("*", (80, 1, 0), (81, 1, 2), (82, 2, 6)),
    "log_distances": make_expected_result("*", (90, 10, 0.4), (91, 10, None)),
    "review_hybrid_scores": make_expected_result(
        "*", (80, 5, 1, 1), (81, 3, 0, 0.18), (82, 2, 0.6, 0.54)
    ),
    "search_logs_by_phrase": make_expected_result(
        "log_id distance", (90, 0), (91, math.dist(SEAL, PUMP)), phrase="Seal!", k=2
    ),
    "search_reviews_by_phrase": make_expected_result(
        "*", (81, 1, 3, 0.88), phrase="pump", k=1
    ),
    "search_reports_all_questions": make_expected_result(
        "question_id hit_rank report_id distance",
        *[(7, 1, 70, 0), (7, 2, 71, 20**0.5), (8, 1, 70, 2**0.5), (8, 2, 71, 18**0.5)],
    ),
    "hybrid_search_all_questions": make_expected_result(
        "question_id hit_rank review_id hybrid_score",
        *[(7, 1, 80, 1), (7, 2, 82, 0.54), (8, 1, 81, 0.88), (8, 2, 82, 0.68)],
    ),
    "best_suppliers_per_question": make_expected_result(
        "question_id hit_rank supplier_id review_count avg_hybrid_score",
        *[
            (7, 1, 1, 2, 0.59),
            (7, 2, 2, 1, 0.54),
            (8, 1, 2, 1, 0.68),
            (8, 2, 1, 2, 0.59),
        ],
    ),
    "search_across_tables": make_expected_result(
        "hit_rank source_table source_id similarity",
        (1, "shipment_reports", 70, 1),
        (2, "supplier_reviews", 80, 1),
        (3, "maintenance_logs", 90, 0.6),
        where="question_id = 7",
        k=3,
    ),
    "search_documents_from_text": make_expected_result("*", (7, 1, 100, 1)),
    "compare_distance_metrics": make_expected_result(
        "*",
        (7, 80, 0, 0, 0, 1, 1, 1),
        (7, 81, 2**0.5, 2, 1, 2, 2, None),
        (7, 82, 20**0.5, 6, 0.4, None, None, 2),
        where="question_id = 7",
        k=2,
    ),
    "route_reports_to_questions": make_expected_result(
        "*", (70, 7, 1), (71, 8, 0.8), (72, None, None)
    ),
    "category_concept_distances": make_expected_result(
        "category row_count euclidean_distance",
        *[("heavy items", 1, 0), ("light items", 2, WEIGHT_GAP), (None, 1, None)],
        where="phrase = 'heavy items'",
    ),
    "nearest_weight_concepts": make_expected_result(
        "item_id concept distance",
        *[
            (10, "heavy items", 0),
            (11, "light items", 0),
            (12, "light items", 0),
            (13, None, None),
        ],
    ),
    "item_type_affinity": make_expected_result(
        "*", ("Tool", 1, 0), ("Part", 2, WEIGHT_GAP), (None, 1, None)
    ),
    "qualified_suppliers": make_expected_result("*", (1, 150, 4, DELAY_GAP / 2)),
    "light_item_suppliers": make_expected_result(
        "*", (2, 1, 0), (1, 2, WEIGHT_GAP / 2), k=2
    ),
    "heavy_fast_suppliers": make_expected_result(
        "*", ("Acme", "Ann", WEIGHT_GAP / 2, DELAY_GAP / 2, "Anvil, Wire"), k=1
    ),
    "steady_medium_weight_suppliers": make_expected_result(
        "supplier_id avg_medium_score delay_stddev",
        (1, (math.dist(HEAVY, MEDIUM) + math.dist(LIGHT, MEDIUM)) / 2, DELAY_GAP / 2),
        (2, math.dist(LIGHT, MEDIUM), 0),
    ),
    "expedite_items_per_warehouse": make_expected_result(
        "warehouse_id item_rank item_id heavy_score delay_score",
        *[(20, 1, 10, 0, 0), (20, 2, 11, WEIGHT_GAP, 0), (21, 1, 12, WEIGHT_GAP, 0)],
    ),
    "supplier_scorecard": make_expected_result(
        "*",
        (1, "Acme", 2, 1, 2, 300, 4, WEIGHT_GAP / 2, DELAY_GAP / 2),
        (2, "Bolt Co", 1, 1, 1, 0, 2, WEIGHT_GAP, 0),
        (3, "Idle", 0, 0, 0, None, None, None, None),
    ),
    "supplier_item_lists": make_expected_result(
        "*",
        (1, "Acme", 2, "Anvil, Wire"),
        (2, "Bolt Co", 1, "Nut"),
        (3, "Idle", 0, None),
    ),
    "supplier_contacts": make_expected_result(
        "firm contact", ("Acme", "Ann"), ("Bolt Co", "Bo"), ("Idle", "")
    ),
    "contract_terms": make_expected_result(
        "supplier_id term_days", (1, 10), (2, None), (3, None)
    ),
    "supplier_order_counts": make_expected_result(
        "*", (1, "Acme", "Ann", 2), (2, "Bolt Co", "Bo", 1)
    ),
    "supplier_rating_spread": make_expected_result("*", (1, 2, 4, 1), (2, 1, 2, 0)),
    "monthly_ratings": make_expected_result("*", (1, JANUARY, 4), (2, FEBRUARY, 2)),
    "reviewed_supplier_items": make_expected_result(
        "item_id avg_rating", (10, 4), (11, 4), (12, 2)
    ),
    "item_type_ratings": make_expected_result("*", ("Tool", 1, 4), ("Part", 2, 10 / 3)),
    "warehouse_supplier_quality": make_expected_result(
        "*", (20, 1, 150, 4), (21, 2, 0, 2)
    ),
    "most_valuable_stock": make_expected_result(
        "item_id stock_value", (10, 400), (11, 100), k=2
    ),
    "stock_extremes_by_type": make_expected_result(
        "item_type side item_id",
        *[("Tool", "lowest", 10), ("Tool", "highest", 10)],
        *[("Part", "lowest", 12), ("Part", "highest", 11)],
        k=1,
    ),
    "catalogue_breakdown": make_expected_result(
        "supplier_id item_type item_count total_stock",
        *[
            (1, "Tool", 1, 200),
            (1, "Part", 1, 100),
            (2, "Part", 1, 0),
            (9, None, 1, None),
        ],
    ),
    "warehouse_stock_on_hand": make_expected_result(
        "*", (20, 2, 145, 100, 1.45), (21, 0, 0, 0, None)
    ),
    "stock_discrepancies": make_expected_result("*", (1, 1, -155, 155), (2, 1, 5, 5)),
    "publish_stock_snapshot": make_expected_result(
        "*", (20, 10, 45), (20, 11, 100), (99, 12, 4.5)
    ),
    "dated_orders": make_expected_result(
        "order_id delay", (30, 4), (31, -2), (32, None)
    ),
    "supplier_delivery_performance": make_expected_result(
        "*", (1, 2, 0, 2, 1, 1, 3, 6), (2, 1, 1, 0, 0, None, None, None)
    ),
    "delivery_consistency_by_weight": make_expected_result("*", (1, 2, 3, 1.5, 2.5)),
    "orders_with_status": make_expected_result("order_id", (32,)),
    "monthly_lead_times": make_expected_result("*", (JANUARY, 2, 15), (FEBRUARY, 1, 5)),
    "order_totals": make_expected_result("*", (30, 2, 5), (31, 1, 4), (32, 2, 1)),
    "item_price_ranges": make_expected_result(
        "*", (10, 2, 3, 1), (11, 1, 1, 0), (12, 5, 5, 0)
    ),
    "shipment_status_counts": make_expected_result(
        "*", (20, "Sent", 2, 2), (21, "Lost", 1, 1)
    ),
    "shipped_against_ordered": make_expected_result(
        "item_id total_ordered total_shipped balance shipped_ratio",
        *[(10, 6, 12, -6, 2), (11, 3, 0, 3, 0), (12, 1, 0, 1, 0), (13, 0, 0, 0, None)],
    ),
    "shipment_manifests": make_expected_result(
        "*",
        (50, "Lost, Sent", 2, 9, "Anvil, Wire", 70, "seal"),
        (51, "Sent", 1, 3, "Anvil", 72, None),
    ),
    "stock_days_of_cover": make_expected_result(
        "*", (20, 10, 45, 9, 450), (20, 11, 100, 0, None), (99, 12, 4.5, 0, None)
    ),
    "overdue_maintenance": make_expected_result(
        "item_name log_id days_overdue", ("Anvil", 91, 2)
    ),
    "recurring_faults": make_expected_result(
        "*", (91, 10, 90, 90, math.dist(SEAL, PUMP))
    ),
    "maintenance_after_orders": make_expected_result(
        "*", (30, date(2026, 1, 15), 2, 1, 1), (31, date(2026, 1, 23), 1, 1, 1)
    ),
    "run_graph_build": make_expected_result(
        "*",
        *[("order_items", "vertex", 5, 0), ("order_contains_item", "edge", 2, 1)],
        ("order_item_contains_item", "edge", 0, 0),
        where="element_label LIKE 'order%'",
        given_edges=True,
    ),
    "build_graph_vertices": make_expected_result(
        "vertex_label item_id item_name log_text",
        *[("supply_items", 10, "Anvil", None), ("maintenance_logs", 10, None, "seal")],
        where="vertex_id IN (10, 90)",
    ),
    "build_graph_edges": make_expected_result(
        "edge_label edge_id source_label source_id",
        ("order_contains_item", 43, "purchase_orders", 32),
        ("order_item_contains_item", 43, "order_items", 43),
        where="target_id = 12",
    ),
    "graph_match_one_hop": make_expected_result(
        "source_id status quantity_ordered maintenance_date item_name",
        *[(30, "Received", None, None, "Anvil"), (40, None, 2, None, "Anvil")],
        (90, None, None, date(2026, 1, 20), "Anvil"),
        where="edge_id IN (40, 90)",
    ),
    "match_given_edges": make_expected_result(
        "edge_id source_id status item_name",
        *[(1, 30, "Received", "Anvil"), (2, 30, "Received", "Anvil")],
        *[(4, 90, None, "Nut"), (5, 91, None, "Anvil")],
    ),
    "reconcile_graph_edges": make_expected_result(
        "source_id item_id implied_edges delivered_edges finding",
        *[
            (30, 10, 1, 2, "surplus"),
            (30, 11, 1, 0, "missing"),
            (40, 10, 1, 0, "missing"),
        ],
        *[
            (90, 10, 1, 0, "missing"),
            (90, 12, 0, 1, "surplus"),
            (99, 10, 0, 1, "surplus"),
        ],
        where="source_id IN (30, 40, 90, 91, 99)",
    ),
    "graph_vertex_degrees": make_expected_result(
        "vertex_id in_degree out_degree",
        *[(10, 6, 0), (13, 0, 0), (30, 0, 2), (40, 0, 1), (90, 0, 1)],
        where="vertex_id IN (10, 13, 30, 40, 90)",
    ),
    "graph_components": make_expected_result(
        "vertex_id component_item_id component_size",
        *[(1, None, 1), (12, 10, 13), (13, 13, 1), (91, 10, 13)],
        where="vertex_id IN (1, 12, 13, 91)",
    ),
    "item_centrality": make_expected_result(
        "*", (10, 2, 1.425), (11, 2, 1), (12, 1, 0.575), iterations=1
    ),
    "stockout_reach": make_expected_result(
        "*", (10, 2, 12), (11, 1, 12), (12, 0, 12), (13, None, None)
    ),
    "items_ordered_together": make_expected_result(
        "*", (10, 1, 11, 1), (11, 1, 10, 1), (11, 2, 12, 1), (12, 1, 11, 1)
    ),
    "stream_embed_reports": make_expected_result(
        "report_id report_text_vector", (70, SEAL), (71, PUMP), (72, None)
    ),
    "stream_daily_report_affinity": make_expected_result(
        "*", (JANUARY, 2, 2, 5**0.5), (None, 1, 0, None)
    ),
    "stream_standing_questions": make_expected_result(
        "*", (7, 1, 80, 1, 0), (8, 1, 81, 1, 0), k=1
    ),
    "stream_reliable_suppliers": make_expected_result(
        "*", (1, 2, 4, DELAY_GAP / 2, 150, True), (2, 1, 2, 0, 0, False)
    ),
    "stream_item_edge_counts": make_expected_result(
        "*", (10, 2, 2, 2), (11, 2, 2, 0), (12, 1, 1, 0)
    ),
}


@pytest.fixture(scope="module")
def depot(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("depot"), **DEPOT)


@pytest.fixture(scope="module")
def results(request, spark, depot):
    """Run the selected jobs concurrently up front, since one small job can't use all cores."""

    def run_job(name: str) -> list:
        columns, _, where, options = EXPECTED_RESULTS[name]
        return (
            jobs[name](spark, depot, **options).filter(where).select(columns).collect()
        )

    jobs = get_jobs()
    selected_tests = {item.name for item in request.session.items}
    job_names = [
        name
        for name in EXPECTED_RESULTS
        if f"test_the_worked_answer[{name}]" in selected_tests
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_the_worked_answer(results, name):
    def apply_tolerance(value):
        return (
            pytest.approx(value, abs=1e-6)
            if isinstance(value, (float, list))
            else value
        )

    actual_rows = [tuple(map(apply_tolerance, row)) for row in results[name].result()]
    for row in EXPECTED_RESULTS[name][1]:
        assert row in actual_rows
        actual_rows.remove(row)
    assert not actual_rows


def test_audit_reports_all_constraints_and_writes_violating_rows(
    spark, depot, tmp_path
):
    counts = audits.audit_all_constraints(spark, depot, str(tmp_path)).collect()
    assert (
        [row.constraint_kind for row in counts].count("primary")
        == 17
        == len(counts) - 19
    )
    assert ("order_item_contains_item", "id", "primary", None, 0, 0, 0) in counts
    assert {tuple(row) for row in counts if row.violating_rows} == {
        ("supply_items", "supplier_id", "foreign", "suppliers", 4, 1, 1),
        ("stock_levels", "warehouse_id", "foreign", "warehouses", 4, 1, 1),
        ("order_items", "order_item_id", "primary", None, 6, 2, 1),
        ("shipments", "shipment_id", "primary", None, 3, 2, 1),
        ("shipment_items", "shipment_item_id", "primary", None, 4, 2, 1),
        ("shipment_reports", "report_id", "primary", None, 4, 2, 1),
        ("maintenance_logs", "log_id", "primary", None, 3, 2, 1),
        ("procurement_documents", "document_id", "primary", None, 3, 3, 1),
        ("personnel", "personnel_id", "primary", None, 4, 1, 0),
        ("personnel", "assigned_warehouse", "foreign", "warehouses", 4, 2, 1),
        ("order_contains_item", "id", "primary", None, 4, 2, 1),
        ("order_contains_item", "order_id", "foreign", "purchase_orders", 4, 1, 1),
    }
    violations_df = get_output_table(
        spark, str(tmp_path), "violations/personnel"
    ).read()
    assert to_multiset(violations_df.select("broken_column", "personnel_id")) == {
        ("personnel_id", None): 1,
        ("assigned_warehouse", None): 1,
        ("assigned_warehouse", 2): 1,
    }


def test_primary_key_audit_distinguishes_vectors_by_null_position(spark, tmp_path):
    vectors = [(1, [-INF, None]), (1, [None, -INF]), (1, [-INF]), (1, [-INF])]
    source = write_feeds(
        tmp_path, maintenance_logs=make_rows("log_id log_text_vector", *vectors)
    )
    assert to_multiset(audits.primary_key_audit(spark, source)) == {
        ("maintenance_logs", 1, 4, 3): 1
    }
