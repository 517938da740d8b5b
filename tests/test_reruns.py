"""Tests that rerunning a job with the same output picks up new input and skips completed work."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from depotlens.plans import (
    ingestion,
    inventory,
    loading,
    network,
    question_search,
    rankings,
)
from depotlens.plans.similarity import approx_report_search
from depotlens.sources.stored import get_output_table
from tests.feeds import make_rows, vector, write_feeds
from tests.plain import to_multiset, word_hash


class LengthEncoder:
    dimension, identity = 2, "length"

    def load(self):
        return lambda texts: np.array([[1.0, len(text)] for text in texts]).reshape(
            -1, 2
        )


def delivery(folder, row_id: int) -> str:
    """Write one distinct row per table, using `row_id` for every id except the question's."""
    return write_feeds(
        folder,
        suppliers=make_rows("supplier_id", (row_id,)),
        supply_items=make_rows(
            "item_id supplier_id weight_category", (row_id, row_id, "heavy")
        ),
        stock_levels=make_rows(
            "stock_level_id item_id quantity_in_stock",
            (row_id, row_id, Decimal(row_id)),
        ),
        purchase_orders=make_rows("order_id", (row_id,)),
        order_items=make_rows(
            "order_item_id order_id item_id", (row_id, row_id, row_id)
        )
        * 2,
        supplier_reviews=make_rows(
            "review_id review_text transit_delay_category supply_review_vector",
            (row_id, "prompt", "low delay", vector(1)),
        ),
        maintenance_logs=make_rows("log_id item_id log_text", (row_id, row_id, "seal")),
        shipment_reports=make_rows(
            "report_id report_text report_text_vector", (row_id, "ok", vector(1))
        ),
        user_questions=make_rows(
            "question_id question_text question_vector", (7, "ok", vector(1))
        ),
    )


def list_batch_paths(folder) -> set:
    return set(folder.rglob("batch-*"))


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (approx_report_search, "report_id"),
        (ingestion.backfill_log_embeddings, "log_id"),
        (ingestion.embed_weight_categories, "item_id"),
        (inventory.publish_stock_snapshot, "item_id"),
        (inventory.update_item_stock, "quantity_in_stock"),
        (network.build_graph_edges, "edge_id"),
        (question_search.run_semantic_search, "hit_id"),
    ],
)
def test_rerun_processes_changed_files_and_skips_unchanged_files(
    spark, tmp_path, job, column
):
    for row_id in (1, 2):
        source = delivery(tmp_path / "in", row_id)
        assert set(
            to_multiset(job(spark, source, f"{tmp_path}/out").select(column))
        ) == {(row_id,)}
    existing_batches = list_batch_paths(tmp_path)
    job(spark, source, f"{tmp_path}/out")
    assert list_batch_paths(tmp_path) == existing_batches


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (network.run_graph_build, "graph/order_contains_item"),
        (rankings.run_supplier_rankings, "reports/lowest_stock_items"),
    ],
)
def test_changed_files_trigger_full_recompute(spark, tmp_path, job, table):
    for row_id in (1, 2):
        job(spark, delivery(tmp_path / "in", row_id), f"{tmp_path}/out")
        stored_df = get_output_table(spark, f"{tmp_path}/out", table).read()
        assert to_multiset(stored_df.select("item_id")) == {(row_id,): 1}


def test_encoder_change_invalidates_stored_embeddings(spark, tmp_path):
    source = delivery(tmp_path, 1)
    output = f"{tmp_path}/out"
    question_search.run_semantic_search(spark, source, output)
    hits_df = question_search.run_semantic_search(
        spark, source, output, encoder=LengthEncoder()
    )
    assert hits_df.filter(
        "search_name = 'review_manhattan'"
    ).first().score == pytest.approx(
        abs(np.array([1, 2]) / 5**0.5 - np.array([1, 6]) / 37**0.5).sum()
    )
    ingestion.upsert_procurement_documents(spark, source, output)
    with pytest.raises(ValueError, match="another encoder"):
        ingestion.upsert_procurement_documents(
            spark, source, output, encoder=LengthEncoder()
        )


@pytest.mark.parametrize(
    ("name", "embed", "text"),
    [
        ("maintenance_logs", ingestion.backfill_log_embeddings, "seal"),
        ("supply_items", ingestion.embed_weight_categories, "heavy"),
        ("supplier_reviews", ingestion.embed_delay_categories, "low delay"),
        ("supplier_reviews", ingestion.ingest_supplier_reviews, "prompt"),
    ],
)
def test_embedding_after_each_load_covers_all_rows(spark, tmp_path, name, embed, text):
    for row_id in (1, 2):
        source = delivery(tmp_path / "in", row_id)
        loading.load_table(spark, source, name, f"{tmp_path}/out")
        rows = sorted(embed(spark, source, f"{tmp_path}/out").collect())
    assert [row[0] for row in rows] == [1, 2]
    assert [row[-1] for row in rows] == [pytest.approx(word_hash(text), abs=1e-7)] * 2


def test_load_counts_are_preserved_after_table_rewrites(spark, tmp_path):
    source = delivery(tmp_path, 1)
    output = f"{tmp_path}/out"
    load_counts = to_multiset(loading.load_all_tables(spark, source, output))
    assert {("order_items", 2, 1, 0, 1), ("supply_items", 1, 0, 0, 1)} <= set(
        load_counts
    )
    ingestion.embed_weight_categories(spark, source, output)
    ingestion.backfill_log_embeddings(spark, source, output)
    inventory.update_item_stock(spark, source, output)
    assert to_multiset(loading.load_all_tables(spark, source, output)) == load_counts


def test_load_delivery_is_idempotent_and_resumable(spark, tmp_path, monkeypatch):
    def write_delivery(name: str, item_id: int, *logs: tuple) -> str:
        items = make_rows("item_id", (item_id,))
        logs = make_rows("log_id item_id log_text", *logs)
        return write_feeds(tmp_path / name, supply_items=items, maintenance_logs=logs)

    output = f"{tmp_path}/out"
    first_source = write_delivery(
        "first", 1, (10, 1, "seal"), (10, 1, "seal"), (11, 2, "too early")
    )
    second_source = write_delivery(
        "second", 2, (20, 1, "pump"), (21, 2, "rust"), (22, None, "?")
    )
    ingestion.load_delivery(spark, first_source, output)
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(ingestion, "embed_stored_rows")
        ingestion.load_delivery(spark, second_source, output)
    for source in (second_source, first_source):
        logs = sorted(ingestion.load_delivery(spark, source, output).collect())
        assert [row[:2] for row in logs] == [(10, 1), (20, 2), (21, 2), (22, 2)]
    for row, text in zip(logs, ["seal", "pump", "rust", "?"]):
        assert row.log_text_vector == pytest.approx(word_hash(text), abs=1e-7)
    assert get_output_table(spark, output, "supply_items").read().count() == 2
    rejected_df = get_output_table(spark, output, "maintenance_logs").rejected()
    assert to_multiset(rejected_df.select("log_id", "reject_reason")) == {
        (11, "item_id is not in supply_items"): 1
    }
