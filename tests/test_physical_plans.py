"""Check the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from depotlens.cli import get_jobs
from depotlens.operators.conform import conform
from depotlens.plans import (
    batch_search,
    deliveries,
    inventory,
    network,
    question_search,
    rankings,
)
from depotlens.schema import TABLES
from depotlens.sources.feeds import read_table


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def steps(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "best_suppliers_per_question",
        "expedite_heavy_items",
        "filtered_review_search",
        "maintenance_after_orders",
        "match_given_edges",
        "reconcile_graph_edges",
        "recurring_faults",
        "route_reports_to_questions",
        "shipment_manifests",
        "shipped_against_ordered",
        "stock_days_of_cover",
        "warehouse_report_affinity",
    ],
)
def test_plan_avoids_unscalable_operators(strained, small_feeds, name):
    plan = get_physical_plan(get_jobs()[name](strained, small_feeds))
    for operator in (
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
        "BatchEvalPython",
    ):
        assert operator not in plan


def test_single_question_search_scans_once_without_shuffle(spark, small_feeds):
    operators = steps(question_search.hybrid_review_search(spark, small_feeds))
    assert operators.count("Scan") == operators.count("ArrowEvalPython") == 1
    assert "TakeOrderedAndProject" in operators
    assert "Exchange" not in operators


def test_batch_search_scans_once_and_shuffles_only_hits(spark, small_feeds):
    operators = steps(batch_search.search_reports_all_questions(spark, small_feeds))
    key_shuffle_idx, question_shuffle_idx = (
        i for i, op in enumerate(operators) if op == "Exchange"
    )
    assert operators.count("Scan") == 1
    assert operators.index("MapInArrow") < key_shuffle_idx
    assert operators[question_shuffle_idx - 1] == "WindowGroupLimit"


def test_rankings_prune_text_and_vector_columns(spark, small_feeds):
    plan = get_physical_plan(rankings.heavy_fast_warehouses(spark, small_feeds))
    assert "review_text" not in plan
    assert "supply_review_vector" not in plan


def test_group_limit_is_applied_before_shuffle(spark, small_feeds):
    operators = steps(inventory.stock_extremes_by_type(spark, small_feeds))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_two_edge_labels_share_one_order_items_scan(spark, small_feeds):
    assert (
        get_physical_plan(network.item_edge_counts(spark, small_feeds)).count(
            "order_items.parquet"
        )
        == 1
    )


def test_filter_is_pushed_down_to_scan(spark, small_feeds):
    assert "EqualTo(status,Open)" in get_physical_plan(
        deliveries.orders_with_status(spark, small_feeds)
    )


def test_order_item_sketch_aggregation_shuffles_once(spark, small_feeds):
    assert (
        steps(deliveries.approx_item_type_reach(spark, small_feeds)).count("Exchange")
        == 1
    )


def test_phrase_search_shuffles_only_top_k_per_partition(spark, small_feeds):
    operators = steps(question_search.search_logs_by_phrase(spark, small_feeds))
    assert operators.count("Exchange") == 1
    assert operators.index("MapInArrow") < operators.index("Exchange")


def test_conform_joins_only_invalid_keys_for_large_parent_tables(spark, small_feeds):
    spec = TABLES["order_items"]
    parent_keys_df = spark.range(5_000_000)
    lines_df = read_table(spark, small_feeds, spec.name)
    validated_df = conform(
        lines_df,
        spec,
        dict.fromkeys(spec.parents.values(), parent_keys_df.filter("id > 9")),
    )
    assert (
        get_physical_plan(validated_df).count("order_items.parquet")
        == steps(validated_df).count("Exchange")
        == 1
    )
    assert "Range" not in steps(validated_df)
