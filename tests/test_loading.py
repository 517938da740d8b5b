from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from depotlens.operators.conform import conform
from depotlens.plans import (
    deliveries,
    ingestion,
    ingestion_sql,
    inventory,
    loading,
    loading_sql,
)
from depotlens.schema import TABLES
from depotlens.sources.feeds import read_table
from depotlens.sources.stored import open_tables, get_output_table
from tests.compare import assert_matches_sql
from tests.feeds import make_edge_case_tables, make_rows, to_arrow, vector, write_feeds
from tests.plain import to_multiset, word_hash

SHIPMENT_COLUMNS = "shipment_id shipment_date warehouse_id destination"


def test_every_row_is_loaded_or_quarantined_with_reasons(spark, tmp_path):
    source = write_feeds(
        tmp_path / "in",
        warehouses=[{"warehouse_id": 5}],
        shipments=make_rows(
            SHIPMENT_COLUMNS,
            (1, "2025-01-02", 5, ""),
            (1, "2025-01-02", 5, ""),
            (1, "2025-01-03", 5, None),
            (1, "2025-01-01", 6, None),
            (None, "tbc", None, None),
            (None, "tbc", None, None),
            (2, None, None, "🚚" * 100),
            (3, None, None, "x" * 101),
        ),
    )
    loaded_df = loading.load_shipments(spark, source, str(tmp_path))
    assert to_multiset(loaded_df.select(*SHIPMENT_COLUMNS.split())) == {
        (1, date(2025, 1, 2), 5, None): 1,
        (2, None, None, "🚚" * 100): 1,
    }
    rejected_df = get_output_table(spark, str(tmp_path), "shipments").rejected()
    assert to_multiset(
        rejected_df.select("shipment_id", "shipment_date", "reject_reason", "copies")
    ) == {
        (1, "2025-01-03", "shipment_id is taken by another row", 1): 1,
        (1, "2025-01-01", "warehouse_id is not in warehouses", 1): 1,
        (None, "tbc", "shipment_id is null; shipment_date is not a valid date", 2): 1,
        (3, None, "destination exceeds 100", 1): 1,
    }


def test_hot_key_handling_does_not_change_validation_results(
    strained, odd_feeds, monkeypatch
):
    df = read_table(strained, odd_feeds, "shipments")
    parents = {
        "warehouses": read_table(strained, odd_feeds, "warehouses").select(
            "warehouse_id"
        )
    }
    results = []
    for hot in (False, True):
        monkeypatch.setattr(
            "depotlens.operators.conform._fills_a_task", lambda *_, hot=hot: hot
        )
        results.append(to_multiset(conform(df, TABLES["shipments"], parents)))
    assert results[0] == results[1]


def test_primary_key_is_enforced_within_and_across_batches(spark, tmp_path):
    columns = "warehouse_id manager_name"
    output = str(tmp_path / "out")
    first_batch = write_feeds(
        tmp_path / "monday", warehouses=make_rows(columns, (1, "Ash"), (1, "Bo"))
    )
    second_batch = write_feeds(
        tmp_path / "tuesday", warehouses=make_rows(columns, (1, "Cy"), (2, "Di"))
    )
    for source in (first_batch, second_batch, first_batch):
        loaded_df = loading.load_warehouses(spark, source, output)
    assert to_multiset(loaded_df.select(*columns.split())) == {
        (1, "Ash"): 1,
        (2, "Di"): 1,
    }
    rejected_df = get_output_table(spark, output, "warehouses").rejected()
    assert to_multiset(rejected_df.select("manager_name", "reject_reason")) == {
        ("Bo", "warehouse_id is taken by another row"): 1,
        ("Cy", "warehouse_id is already stored"): 1,
    }


def test_interrupted_load_resumes_and_output_is_queryable(
    spark, odd_feeds, tmp_path, monkeypatch
):
    output, checked_tables = str(tmp_path), []

    def interrupt_once(df, spec, *args):
        checked_tables.append(spec.name)
        if checked_tables.count("shipments") == 1 and spec.name == "shipments":
            raise InterruptedError
        return conform(df, spec, *args)

    monkeypatch.setattr(loading, "conform", interrupt_once)
    with pytest.raises(InterruptedError):
        loading.load_all_tables(spark, odd_feeds, output)
    summary_df = loading.load_all_tables(spark, odd_feeds, output)
    assert_matches_sql(summary_df, loading_sql.LOAD_ALL_TABLES, odd_feeds)
    assert sorted(checked_tables) == sorted([*loading_sql.PRIMARY_KEYS, "shipments"])

    tables = open_tables(spark, output)
    performance_pdf = deliveries.supplier_delivery_performance(spark, tables).toPandas()
    dates_df = tables["purchase_orders"].select(
        "expected_delivery", "actual_delivery_date"
    )
    assert performance_pdf.measured_orders.sum() == dates_df.dropna().count() > 0


def test_personnel_and_shipment_items_load_enforces_constraints(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        warehouses=[{"warehouse_id": 1}],
        shipments=[{"shipment_id": 2}] * 2,
        supply_items=[{"item_id": 3}],
        personnel=make_rows(
            "personnel_id rank assigned_warehouse",
            (1, "r" * 30, 1),
            (2, "r" * 31, 1),
            (3, "", 9),
        ),
        shipment_items=make_rows(
            "shipment_item_id shipment_id item_id",
            *[
                (1, 2, 3),
                (1, 2, 3),
                (2, None, None),
                (3, 9, 3),
                (4, 2, 9),
                (None, 2, 3),
            ],
        ),
    )
    assert set(
        to_multiset(loading.load_personnel_and_shipment_items(spark, source))
    ) == {
        ("personnel", 3, 0, 2, 1),
        ("shipment_items", 6, 1, 3, 2),
    }


def test_customer_question_ingestion_preserves_duplicates(spark):
    # Synthetic questions.
    questions = make_rows(
        "customer_id cust_question", (1, "Any pumps?"), (1, "Any pumps?"), (None, "")
    )
    source = {
        "customer_questions": spark.createDataFrame(
            to_arrow("customer_questions", questions)
        )
    }
    stored = (
        ingestion.ingest_customer_questions(spark, source)
        .orderBy("customer_id")
        .collect()
    )
    assert [tuple(row[:2]) for row in stored] == [
        (None, None),
        *[(1, "Any pumps?")] * 2,
    ]
    for row in stored:
        assert row.embedding == pytest.approx(word_hash(row.cust_question), abs=1e-7)


def test_upsert_keeps_latest_revision_regardless_of_batching(
    spark, odd_feeds, tmp_path
):
    uploads = make_edge_case_tables()["procurement_documents"]
    for batch in (2, 0, 2, 1):
        batch_df = spark.createDataFrame(
            to_arrow("procurement_documents", uploads[batch::3])
        )
        merged_df = ingestion.upsert_procurement_documents(
            spark, {"procurement_documents": batch_df}, str(tmp_path), f"part {batch}"
        )
    assert_matches_sql(merged_df, ingestion_sql.UPSERT_PROCUREMENT_DOCUMENTS, odd_feeds)
    skipped_df = get_output_table(spark, str(tmp_path), "skipped_uploads").rejected()
    null_id_count = sum(upload["document_id"] is None for upload in uploads)
    assert skipped_df.where("document_id IS NULL").count() == null_id_count > 0


def test_backfill_updates_only_stored_vectors(spark, tmp_path):
    columns = "log_id log_text technician_id log_text_vector"
    logs = make_rows(columns, (1, "seal", 7, None), (2, "?", 8, vector(1)))
    source = write_feeds(tmp_path / "in", maintenance_logs=logs)
    output = str(tmp_path / "out")
    loading.load_table(spark, source, "maintenance_logs", output)
    for _ in range(2):
        ingestion.backfill_log_embeddings(spark, {}, output)
    stored_df = (
        get_output_table(spark, output, "maintenance_logs").read().orderBy("log_id")
    )
    assert [
        tuple(row) for row in stored_df.select(*columns.split(), "had_vector").collect()
    ] == [
        (1, "seal", 7, pytest.approx(word_hash("seal"), abs=1e-7), False),
        (2, "?", 8, None, True),
    ]


def test_category_embedding_preserves_existing_columns(spark, tmp_path):
    review = {
        "review_id": 1,
        "review_date": datetime(2025, 3, 9, 2, 30),
        "review_text": "",
    }
    source = write_feeds(
        tmp_path, supplier_reviews=[review | {"supply_review_vector": vector(1)}]
    )
    ingestion.embed_delay_categories(spark, source, source)
    stored_df = get_output_table(spark, source, "supplier_reviews").read()
    input_df = read_table(spark, source, "supplier_reviews")
    assert stored_df.columns == [*input_df.columns, "transit_delay_vector"]
    assert stored_df.drop("transit_delay_vector").collect() == input_df.collect()


def test_stock_update_is_idempotent(spark, tmp_path):
    stock_levels = [
        (1, 1, "1.25"),
        (2, 1, "1.25"),
        (3, 2, "-0.5"),
        (4, 3, None),
        (5, 9, "1"),
    ]
    source = write_feeds(
        tmp_path,
        supply_items=make_rows(
            "item_id quantity_in_stock", (1, 10), (2, 20), (3, 30), (4, 40)
        ),
        stock_levels=make_rows(
            "stock_level_id item_id quantity_in_stock",
            *[
                (key, item, quantity and Decimal(quantity))
                for key, item, quantity in stock_levels
            ],
        ),
    )
    loading.load_supply_items(spark, source, source)
    for update_source in (
        source,
        source,
        {"stock_levels": read_table(spark, source, "stock_levels")},
    ):
        items_df = inventory.update_item_stock(spark, update_source, source).drop(
            "previous_stock"
        )
        assert set(to_multiset(items_df)) == {
            (1, 3, True),
            (2, -1, True),
            (3, None, True),
            (4, 40, False),
        }
