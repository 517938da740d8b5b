"""Tests for the ranking jobs on a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from depotlens.plans import inventory, rankings, rankings_sql
from depotlens.sources.stored import open_tables, get_output_table
from tests.compare import assert_matches_sql
from tests.feeds import make_rows, write_feeds

# Embedding distances from "heavy" to "heavy items", and from "high delay" to "low delay".
HEAVY_DISTANCE = pytest.approx(0.796329, abs=1e-6)
HIGH_DELAY_DISTANCE = 1.002422


@pytest.fixture(scope="module")
def register(tmp_path_factory) -> str:
    """Suppliers 1 and 2 share a name, 3 has a mean stock of exactly 100, and 4 has no reviews."""
    return write_feeds(
        tmp_path_factory.mktemp("register"),
        suppliers=make_rows(
            "supplier_id supplier_name",
            (1, "Twin"),
            (2, "Twin"),
            (3, "Edge"),
            (4, "Unrated"),
        ),
        supply_items=make_rows(
            "item_id supplier_id item_name quantity_in_stock weight_category",
            (11, 1, "Winch", 300, "low"),
            (12, 1, "", 100, "?"),
            (21, 2, "Anvil", 200, "LOW"),
            (31, 3, "Crane", 100, "heavy"),
            (32, 3, "Crane", None, "HEAVY!"),
            (41, 4, "Hoist", 900, "heavy items"),
        ),
        supplier_reviews=make_rows(
            "review_id supplier_id rating transit_delay_category",
            (1, 1, Decimal("3.9"), "low delay"),
            (2, 1, Decimal("4.1"), "Low-Delay"),
            (3, 2, Decimal("4.0"), "low delay"),
            (4, 3, Decimal("5.0"), "low delay"),
            (5, 3, Decimal("5.0"), "low delay"),
            (6, 3, Decimal("5.0"), "high delay"),
        ),
        warehouses=make_rows(
            "warehouse_id supplier_id", (7, 1), (8, 3), (9, 3), (10, 4), (11, None)
        ),
    )


def listed(df, *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in df.collect()]


def test_stock_threshold_is_exclusive_and_rating_threshold_is_inclusive(
    spark, register
):
    reliable_df = rankings.reliable_suppliers(spark, register)
    assert listed(reliable_df, *reliable_df.columns) == [(1, 200, 4, 0), (2, 200, 4, 0)]


def test_profiles_and_item_lists_are_grouped_by_supplier_name(spark, register):
    profiles_df = rankings.reliable_supplier_profiles(spark, register, stock_above=99)
    assert listed(profiles_df, "supplier_name", "avg_delay_dist", "item_names") == [
        ("Twin", 0, "Anvil, Winch"),
        ("Edge", pytest.approx(HIGH_DELAY_DISTANCE / 3, abs=1e-6), "Crane, Crane"),
    ]


def test_item_without_embedding_is_counted_but_not_averaged(spark, register):
    ranked_df = rankings.heavy_item_suppliers(spark, register)
    low_weight_distance = pytest.approx(1.348045, abs=1e-6)
    expected = [
        (4, 1, 0),
        (3, 2, HEAVY_DISTANCE),
        (1, 2, low_weight_distance),
        (2, 1, low_weight_distance),
    ]
    assert listed(ranked_df, *ranked_df.columns) == expected


def test_steady_suppliers_excludes_suppliers_without_warehouse(spark, register):
    steady_df = rankings.steady_suppliers(spark, register)
    expected_stddev = pytest.approx(HIGH_DELAY_DISTANCE * 2**0.5 / 3, abs=1e-6)
    assert listed(steady_df, "supplier_id", "delay_stddev") == [
        (1, 0),
        (3, expected_stddev),
    ]


def test_expedited_item_has_one_row_per_warehouse_and_review(spark, register):
    unfiltered_df = rankings.expedite_heavy_items(spark, register, k=5)
    assert listed(unfiltered_df, "item_id", "warehouse_id") == [(31, 8)] * 2 + [
        (31, 9)
    ] * 2 + [(32, 8)]
    filtered_df = rankings.expedite_heavy_items(spark, register, k=3, warehouse_id=7)
    assert listed(filtered_df, "item_id", "warehouse_id") == [(11, 7), (11, 7), (12, 7)]


def test_null_stock_sorts_as_largest(spark, register):
    ids_by_stock = [(12,), (31,), (21,), (11,), (41,), (32,)]
    assert (
        listed(inventory.lowest_stock_items(spark, register), "item_id") == ids_by_stock
    )
    assert (
        listed(inventory.restock_worklist(spark, register), "item_id") == ids_by_stock
    )
    assert listed(inventory.highest_stock_items(spark, register, k=2), "item_id") == [
        (32,),
        (41,),
    ]


def test_resumed_run_writes_only_missing_reports(
    spark, odd_feeds, tmp_path, monkeypatch
):
    def steady_suppliers(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rankings, "steady_suppliers", steady_suppliers)
        rankings.run_supplier_rankings(spark, odd_feeds, str(tmp_path))
    existing_batches = set(tmp_path.rglob("batch-*"))
    rankings.run_supplier_rankings(spark, odd_feeds, str(tmp_path))
    (new_batch,) = set(tmp_path.rglob("batch-*")) - existing_batches
    assert new_batch.parent.name == "steady_suppliers"

    for name, sql in rankings_sql.STANDARD_REPORTS.items():
        report_table = get_output_table(spark, str(tmp_path), f"reports/{name}")
        assert_matches_sql(report_table.read(), sql, odd_feeds)
    from_stored_vectors_df = rankings.reliable_suppliers(
        spark, open_tables(spark, str(tmp_path))
    )
    assert_matches_sql(
        from_stored_vectors_df, rankings_sql.RELIABLE_SUPPLIERS, odd_feeds
    )
