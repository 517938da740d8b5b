"""Test the large-input code paths of the graph jobs by lowering the size thresholds."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from depotlens.operators import partitioning
from depotlens.plans import network, network_sql
from depotlens.sources.feeds import read_table
from depotlens.sources.stored import StoredTable
from tests.compare import assert_matches_sql
from tests.feeds import make_edges, make_rows, write_feeds
from tests.plain import to_multiset
from tests.test_physical_plans import get_physical_plan, steps


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    """Write feeds with duplicates, dangling edges and a hot key (item 7, on a third of lines)."""
    lines = [(n, n % 2100, n % 2050 if n % 3 else 7) for n in range(6000)] + [
        (6000, None, None)
    ]
    logs = [(n, 3 * n) for n in range(900)]
    return write_feeds(
        tmp_path_factory.mktemp("large"),
        suppliers=make_rows("supplier_id", (1,)),
        supply_items=make_rows("item_id", *zip(range(2000))),
        purchase_orders=make_rows("order_id", *zip(range(2000))),
        order_items=make_rows("order_item_id order_id item_id", *lines, *lines[::50]),
        maintenance_logs=make_rows("log_id item_id", *logs, *logs[::50]),
        delivered_edges=make_edges(
            "order_contains_item", *lines[9:], *lines[::50], (6001, 1, 5)
        ),
    )


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the DataFrames passed to ``StoredTable.replace``, keyed by table name."""
    original_replace = StoredTable.replace
    captured = {}

    def spy_replace(table, rows, **kwargs):
        captured[Path(table.path).name] = rows
        original_replace(table, rows, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    return captured


@pytest.fixture(params=[5, 10])
def line_tasks(request, feeds, monkeypatch) -> int:
    """Lower the bytes-per-task limit so that the order lines need ``request.param`` tasks."""
    size = Path(feeds, "order_items.parquet").stat().st_size
    monkeypatch.setattr(
        partitioning, "_FILE_BYTES_PER_TASK", size // request.param + 1, False
    )
    return request.param


def get_shuffle_partition_counts(df, key: str) -> list[int]:
    """Return the partition count of each shuffle on ``key``."""
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_physical_plan(df)
        )
    ]


def test_large_vertex_table_keys_are_not_broadcast(spark, feeds, written):
    session = spark.newSession()
    threshold = Path(feeds, "supply_items.parquet").stat().st_size // 2
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert_matches_sql(
        network.run_graph_build(session, feeds), network_sql.RUN_GRAPH_BUILD, feeds
    )
    for label in network.EDGES:
        assert "Broadcast" not in get_physical_plan(written[label])
    for job in (network.graph_match_one_hop, network.item_edge_counts):
        assert "Broadcast" not in get_physical_plan(job(session, feeds))


def test_edge_reconciliation_partitions_scale_with_input_size(spark, feeds, line_tasks):
    diff_df = network.reconcile_graph_edges(spark, feeds)
    assert get_shuffle_partition_counts(diff_df, "order_item_id") == [line_tasks]
    assert "Sort" not in get_physical_plan(diff_df)
    assert_matches_sql(diff_df, network_sql.RECONCILE_GRAPH_EDGES, feeds)


def test_heavily_duplicated_row_is_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "_FILE_BYTES_PER_TASK", 500)
    logs = [(n, n % 7) for n in range(300)]
    skewed_logs = make_rows("log_id item_id", *logs, *[logs[5]] * 300)
    df = read_table(
        spark, write_feeds(tmp_path, maintenance_logs=skewed_logs), "maintenance_logs"
    )
    deduplicated_df = partitioning.deduplicate_by_key(df, "log_id").select(
        "log_id", "item_id"
    )
    assert steps(deduplicated_df).index("HashAggregate") < steps(deduplicated_df).index(
        "Exchange"
    )
    assert to_multiset(deduplicated_df) == dict.fromkeys(logs, 1)


def test_vertex_degree_partitions_scale_with_input_size(strained, feeds, line_tasks):
    degrees_df = network.graph_vertex_degrees(strained, feeds)
    for endpoint_col in ("order_id", "target_id"):
        edge_partitions, vertex_partitions = get_shuffle_partition_counts(
            degrees_df, endpoint_col
        )
        assert edge_partitions == vertex_partitions >= line_tasks
    assert_matches_sql(degrees_df, network_sql.GRAPH_VERTEX_DEGREES, feeds)


def test_edge_build_partitions_scale_with_input_size(spark, feeds, line_tasks, written):
    edges_df = network.build_graph_edges(spark, feeds)
    for label in ("order_contains_item", "order_item_contains_item"):
        assert get_shuffle_partition_counts(written[label], "order_item_id") == [
            line_tasks
        ]
    assert_matches_sql(edges_df, network_sql.BUILD_GRAPH_EDGES, feeds)
