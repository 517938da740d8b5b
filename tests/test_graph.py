"""Test the graph and its algorithms against brute force, with low limits to hit every code path."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from depotlens.graph.centrality import item_page_rank
from depotlens.graph.components import connected_components
from depotlens.graph.cooccurrence import top_cooccurring_items
from depotlens.graph.property_graph import EdgeTable, PropertyGraph, VertexTable
from depotlens.graph.reach import hops_from
from depotlens.plans import loading, network, network_sql
from depotlens.sources.stored import StoredTable
from depotlens.sources.workspace import materialize
from tests.compare import assert_matches_sql
from tests.feeds import make_edges, make_rows, write_feeds
from tests.plain import to_multiset, make_df

LINK_SCHEMA = "basket bigint, item bigint"


def make_skewed_links() -> set[tuple[int, int]]:
    """Return skewed (basket, item) links.

    There are two large overlapping baskets, some medium ones and many small ones. One hot item
    appears in every third basket.
    """
    rng = random.Random(0)
    sizes = [
        120,
        100,
        *(rng.randint(7, 30) for _ in range(12)),
        *rng.choices(range(1, 6), k=90),
    ]
    links = {
        (b, item)
        for b, size in enumerate(sizes)
        for item in rng.sample(range(180), size)
    }
    return links | {(basket, 170) for basket in range(0, len(sizes), 3)}


def group_by_key(pairs) -> dict[int, set[int]]:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


@pytest.fixture(scope="module")
def depots(spark) -> PropertyGraph:
    """Build a graph in which a depot and a part share key 1.

    Two ``holds`` edges are dangling: edge 3 has an unknown source and edge 4 has a null target.
    """
    depots_df = make_df(
        spark, "id bigint, name string, door_code string", [(1, "Quay", "made up")]
    )
    parts_df = make_df(spark, "id bigint, name string", [(1, "Bolt"), (2, "Nut")])
    schema = "id bigint, start bigint, finish bigint, amount int"
    edges_df = make_df(
        spark, schema, [(1, 1, 1, 5), (2, 1, 1, 6), (3, 2, 1, 7), (4, 1, None, 8)]
    )
    return PropertyGraph(
        [
            VertexTable("depot", depots_df, "id", ["name"]),
            VertexTable("part", parts_df, "id", ["name"]),
        ],
        [
            EdgeTable(
                "holds", edges_df, "id", "depot", "start", "part", "finish", ["amount"]
            ),
            EdgeTable(
                "ships_to",
                edges_df.where("id = 3"),
                "id",
                "part",
                "start",
                "depot",
                "finish",
            ),
        ],
    )


def test_match_excludes_dangling_edges(depots):
    properties = {"source": ["name"], "edge": ["amount"], "target": ["name"]}
    columns = ["edge_label", "source_name", "edge_amount", "target_name"]
    ships_to_edges = {("ships_to", "Nut", None, "Quay")}
    holds_edges = {("holds", "Quay", 5, "Bolt"), ("holds", "Quay", 6, "Bolt")}
    assert (
        set(to_multiset(depots.match(**properties).select(*columns)))
        == holds_edges | ships_to_edges
    )
    assert (
        set(to_multiset(depots.match("ships_to", **properties).select(*columns)))
        == ships_to_edges
    )
    assert set(to_multiset(depots.degrees())) == {
        ("depot", 1, 1, 2),
        ("part", 1, 2, 0),
        ("part", 2, 0, 1),
    }


def test_non_property_columns_are_not_exposed(depots):
    assert "door_code" not in depots.vertices().columns
    with pytest.raises(ValueError, match="door_code"):
        depots.match(source=["door_code"])


def test_graph_build_is_idempotent_and_output_can_be_reopened(
    spark, odd_feeds, tmp_path
):
    for _ in range(2):
        counts_df = network.run_graph_build(spark, odd_feeds, str(tmp_path))
    assert_matches_sql(counts_df, network_sql.RUN_GRAPH_BUILD, odd_feeds)
    graph = PropertyGraph.open(spark, f"{tmp_path}/graph")
    assert_matches_sql(graph.vertices(), network_sql.BUILD_GRAPH_VERTICES, odd_feeds)
    assert_matches_sql(graph.match(), network_sql.BUILD_GRAPH_EDGES, odd_feeds)
    rejected_df = StoredTable(spark, f"{tmp_path}/graph/order_contains_item").rejected()
    assert ("order_id is not in purchase_orders",) in to_multiset(
        rejected_df.select("reject_reason")
    )


def test_delivered_edges_are_loaded_and_override_derived_edges(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        supply_items=make_rows("item_id", (1,), (2,)),
        purchase_orders=make_rows("order_id", (5,)),
        order_items=make_rows("order_item_id order_id item_id", (6, 5, 1)),
        maintenance_logs=make_rows("log_id item_id", (7, 1), (7, 1)),
        delivered_edges=make_edges(
            "order_contains_item", (1, 5, 2), (1, 5, 2), (2, 9, 2)
        )
        + make_edges("maintenance_log_for_item", (1, 7, 2)),
    )
    assert to_multiset(network.item_edge_counts(spark, source)) == {(1, 3): 1}
    assert to_multiset(network.item_edge_counts(spark, source, given_edges=True)) == {
        (2, 2): 1
    }
    assert to_multiset(
        network.item_maintenance_counts(spark, source, given_edges=True)
    ) == {(2, 1): 1}
    assert set(to_multiset(loading.load_edge_tables(spark, source))) == {
        ("order_contains_item", 3, 1, 1, 1),
        ("order_item_contains_item", 0, 0, 0, 0),
        ("maintenance_log_for_item", 1, 0, 0, 1),
    }


def test_connected_components_merge_across_partitions(spark):
    chain = list(range(1000, 1600))
    star = [-(2**63), *range(300), 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((star[5], leaf) for leaf in star),
        (5000, 5001),
        (5001, 5000),
    ]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_step=60
    )
    components = group_by_key(
        (row.component, row.vertex) for row in result_df.collect()
    )
    assert sorted(map(sorted, components.values())) == [star, chain, [5000, 5001]]
    assert result_df.count() == len(star) + len(chain) + 2


@pytest.mark.parametrize(("iterations", "block"), [(0, 80), (3, 80), (3, 10_000)])
def test_page_rank_is_unchanged_by_hub_splitting(spark, iterations, block):
    links = make_skewed_links()
    edges = [(("basket", basket), ("item", item)) for basket, item in links]
    adjacency = group_by_key([*edges, *(edge[::-1] for edge in edges)])
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {
            vertex: score / len(adjacency[vertex]) for vertex, score in scores.items()
        }
        scores = {
            v: 0.15 + 0.85 * sum(contributions[n] for n in adjacency[v])
            for v in adjacency
        }
    ranked = item_page_rank(
        make_df(spark, LINK_SCHEMA, links), iterations, links_per_block=block
    ).collect()
    assert sorted(map(tuple, ranked)) == [
        (vertex[1], len(adjacency[vertex]), pytest.approx(score))
        for vertex, score in sorted(scores.items())
        if vertex[0] == "item"
    ]


@pytest.mark.parametrize(("length", "scatter"), [(9, 3), (601, 1)])
def test_hops_from_has_no_depth_limit_and_breaks_ties_by_smallest_origin(
    spark, length, scatter
):
    """Non-consecutive basket IDs make the chain cross a block boundary at almost every hop."""
    chain = [
        (n * scatter % (length - 1), n + offset)
        for n in range(length - 1)
        for offset in (0, 1)
    ]
    links_df = make_df(spark, LINK_SCHEMA, [*chain, (-1, -1), (-1, -2)])
    origins_df = make_df(spark, "item bigint", [(0,), (length - 1,), (9999,)])
    expected = {(9999, 9999, 0): 1}
    for item in range(length):
        hops, origin = min((item, 0), (length - 1 - item, length - 1))
        expected[item, origin, hops] = 1
    assert (
        to_multiset(hops_from(links_df, origins_df, links_per_block=length // 2))
        == expected
    )


def test_hops_are_unchanged_by_hub_splitting(strained):
    rng = random.Random(1)
    links = {(rng.randrange(150), rng.randrange(200)) for _ in range(330)}
    links |= {(75, item) for item in range(60, 120)}
    expected, items_by_basket = {
        item: (item, 0) for item in (3, 150, 199)
    }, group_by_key(links)
    for hops in range(1, 200):
        candidate_origins = group_by_key(
            (item, expected[other][0])
            for basket, item in links
            for other in items_by_basket[basket] & expected.keys()
            if item not in expected
        )
        expected |= {
            item: (min(origins), hops) for item, origins in candidate_origins.items()
        }
    origins = make_df(strained, "item bigint", [(3,), (150,), (199,)])
    result_df = hops_from(
        make_df(strained, LINK_SCHEMA, links), origins, links_per_block=50
    )
    assert to_multiset(result_df) == {
        (item, *path): 1 for item, path in expected.items()
    }


@pytest.mark.parametrize("small_basket", [2, 20])
def test_cooccurrence_is_exact_when_large_baskets_are_handled_separately(
    spark, small_basket
):
    links = make_skewed_links()
    items_by_basket = group_by_key(links)
    expected = {}
    for item, baskets in group_by_key(link[::-1] for link in links).items():
        counts = Counter(
            other for basket in baskets for other in items_by_basket[basket] - {item}
        )
        top_k = sorted(counts, key=lambda other: (-counts[other], other))[:5]
        expected |= {
            (item, rank, other, counts[other]): 1 for rank, other in enumerate(top_k, 1)
        }
    result_df = top_cooccurring_items(
        make_df(spark, LINK_SCHEMA, links), 5, small_basket
    )
    assert to_multiset(result_df) == expected


def test_cooccurrence_avoids_pair_explosion_for_large_baskets(spark):
    """Two baskets of 60,000 items would expand to seven billion pairs."""
    links_df = spark.range(60_000).selectExpr(
        "stack(2, 1L, id, 2L, id + 30000) AS (basket, item)"
    )
    partners_pdf = (
        top_cooccurring_items(materialize(links_df), 2)
        .toPandas()
        .set_index(["item", "partner_rank"])
    )
    assert len(partners_pdf) == 2 * 90_000
    assert tuple(partners_pdf.loc[0, 1]) == (1, 1)
    assert tuple(partners_pdf.loc[45_000, 2]) == (30_001, 2)
    assert tuple(partners_pdf.loc[89_999, 1]) == (30_000, 1)


def test_cooccurrence_avoids_pair_explosion_for_many_identical_large_baskets(spark):
    """Twenty baskets of 6,000 items would expand to 720 million pairs."""
    links_df = spark.range(20 * 6000).selectExpr(
        "id div 6000 AS basket", "id % 6000 AS item"
    )
    partners_df = top_cooccurring_items(materialize(links_df), 2)
    assert to_multiset(partners_df.select("partner_rank", "partner", "shared")) == {
        (1, 0, 20): 5999,
        (1, 1, 20): 1,
        (2, 1, 20): 5998,
        (2, 2, 20): 2,
    }
