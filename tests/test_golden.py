"""Golden tests of the main queries against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

from decimal import Decimal

import pytest

from depotlens.cli import get_jobs
from tests.feeds import make_edges, make_rows, vector, write_feeds

# Supplier ID -> list of (item ID, stock quantity, weight category).
ITEMS = {
    101: [
        (1001, 50, "heavy"),
        (1004, 75, "medium"),
        (1006, 150, "low"),
        (1010, 250, "heavy"),
    ],
    102: [
        (1002, 200, "medium"),
        (1005, 50000, "low"),
        (1008, 100, "medium"),
        (1009, 3000, "heavy"),
    ],
    103: [(1003, 100, "medium"), (1007, 200, "low")],
}
BY_STOCK = [1001, 1004, 1003, 1008, 1006, 1002, 1007, 1010, 1009, 1005]
BY_STOCK_DESCENDING = [1005, 1009, 1010, 1002, 1007, 1006, 1003, 1008, 1004, 1001]

# Query name -> (options, expected values of selected columns in row order).
EXPECTED_RESULTS = {
    "hybrid_review_search": ({"k": 4}, {"hybrid_score": [0.30, 0.21, 0.12, 0.12]}),
    "item_edge_counts": (
        {"given_edges": True},
        {
            "item_id": [1006, 1007, 1008, 1009, 1010],
            "num_maintenance_logs": [3, 3, 1, 1, 1],
        },
    ),
    "item_maintenance_counts": (
        {"given_edges": True},
        {"num_maintenance_logs": [1] * 5},
    ),
    "reliable_suppliers": (
        {},
        {"supplier_id": [103], "avg_stock": [150], "avg_rating": [5]},
    ),
    "reliable_supplier_profiles": ({}, {"item_names": ["Part 1003, Part 1007"]}),
    "heavy_item_suppliers": (
        {},
        {"supplier_id": [101, 102, 103], "item_count": [4, 4, 2]},
    ),
    "supplier_delay_consistency": (
        {},
        {"delay_range": [0] * 3, "delay_stddev": [0] * 3},
    ),
    "lowest_stock_items": ({}, {"item_id": BY_STOCK}),
    "highest_stock_items": ({}, {"item_id": BY_STOCK_DESCENDING}),
    "warehouse_stock_totals": (
        {},
        {"warehouse_id": [4003, 4001, 4002], "total_on_hand": [300, 525, 525]},
    ),
    "heavy_fast_warehouses": ({}, {"warehouse_id": [4001, 4002, 4003]}),
    "steady_suppliers": (
        {},
        {"supplier_id": [103, 101], "delay_stddev": [0, 1.064984 / 2]},
    ),
    "expedite_heavy_items": (
        {"k": 99},
        {"heavy_score": [0.796329] * 8 + [1.348045] * (4 + 1) + [1.365680] * (4 + 1)},
    ),
}


@pytest.fixture(scope="module")
def fixture(tmp_path_factory) -> str:
    reviews = [(1, 101, "3.5", "low"), (2, 102, "2.0", "high"), (3, 103, "5.0", "low")]
    reviews += [(4, 101, "2.0", "medium")]
    return write_feeds(
        tmp_path_factory.mktemp("golden"),
        suppliers=make_rows(
            "supplier_id supplier_name", *((key, f"Firm {key}") for key in ITEMS)
        ),
        supply_items=make_rows(
            "supplier_id item_name item_id quantity_in_stock weight_category",
            *((key, f"Part {item[0]}", *item) for key in ITEMS for item in ITEMS[key]),
        ),
        supplier_reviews=make_rows(
            "review_id supplier_id rating transit_delay_category supply_review_vector",
            *(
                (n, key, Decimal(rating), f"{d} delay", vector(0, 1))
                for n, key, rating, d in reviews
            ),
        ),
        user_questions=make_rows("question_id question_vector", (7, vector(1))),
        warehouses=make_rows(
            "warehouse_id supplier_id", (4001, 101), (4002, 101), (4003, 103)
        ),
        purchase_orders=make_rows("order_id", (2005,), (2006,)),
        order_items=make_rows("order_item_id", (3006,), (3007,)),
        maintenance_logs=make_rows("log_id", *zip(range(1, 10))),
        delivered_edges=[
            *make_edges("order_contains_item", (1, 2005, 1006), (2, 2006, 1007)),
            *make_edges("order_item_contains_item", (1, 3006, 1006), (2, 3007, 1007)),
            *make_edges(
                "maintenance_log_for_item", *((n, 4 + n, 1005 + n) for n in range(1, 6))
            ),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_golden_result(spark, fixture, name):
    options, expected = EXPECTED_RESULTS[name]
    rows = get_jobs()[name](spark, fixture, **options).collect()
    for column, values in expected.items():
        assert [row[column] for row in rows] == pytest.approx(values, abs=1e-6)
