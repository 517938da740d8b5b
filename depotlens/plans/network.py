"""Supply-chain graph construction and item co-occurrence analytics.

::

    purchase_orders  --order_contains_item------> supply_items
    order_items      --order_item_contains_item-> supply_items
    maintenance_logs --maintenance_log_for_item-> supply_items
    suppliers        (no edges)

Each order line produces one edge for each of the first two labels, and each log produces one for
the third, provided both endpoints exist. Duplicate rows count once. With ``given_edges``, a job
instead reads the edges from the ``delivered_edges`` feed or the three tables loaded from it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, get, lit, nullif

from depotlens.functions.ordering import descending
from depotlens.graph.centrality import item_page_rank
from depotlens.graph.components import connected_components
from depotlens.graph.cooccurrence import top_cooccurring_items
from depotlens.graph.property_graph import EdgeTable, PropertyGraph, VertexTable
from depotlens.graph.reach import hops_from
from depotlens.operators.joins import lookup, union_all
from depotlens.operators.partitioning import deduplicate_by_key
from depotlens.operators.ranking import top_k
from depotlens.plans.deliveries import join_order_items
from depotlens.schema import TABLES
from depotlens.sources.feeds import Source, fingerprint_inputs, read_once, read_table
from depotlens.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "build_graph_edges",
    "build_graph_vertices",
    "graph_components",
    "graph_match_one_hop",
    "graph_vertex_degrees",
    "item_centrality",
    "item_edge_counts",
    "item_maintenance_counts",
    "items_ordered_together",
    "match_given_edges",
    "reconcile_graph_edges",
    "run_graph_build",
    "stockout_reach",
]

LINKED_LABELS = ("supply_items", "purchase_orders", "order_items", "maintenance_logs")
VERTEX_LABELS = ("suppliers", *LINKED_LABELS)

# Vertex table columns that are not exposed as graph properties.
EXCLUDED_COLUMNS = ("address", "weight_category", "log_text_vector")

# Edge label -> (table the edges are derived from, source vertex label).
EDGES = {
    "order_contains_item": ("order_items", "purchase_orders"),
    "order_item_contains_item": ("order_items", "order_items"),
    "maintenance_log_for_item": ("maintenance_logs", "maintenance_logs"),
}


def build_supply_chain_graph(
    spark: SparkSession,
    source: Source,
    labels: Collection[str] = VERTEX_LABELS,
    given_edges: bool = False,
) -> PropertyGraph:
    """Build the graph from the vertex tables in ``labels`` and the edges between them."""
    edge_labels = [
        label
        for label, (_, src_label) in EDGES.items()
        if given_edges and src_label in labels
    ]
    tables = {name: read_table(spark, source, name) for name in (*labels, *edge_labels)}
    return build_graph_from_tables(
        tables, repeating=[name for name in tables if TABLES[name].repeats]
    )


def build_graph_from_tables(
    tables: dict[str, DataFrame], repeating: Collection[str] = ()
) -> PropertyGraph:
    """Build the graph from DataFrames. Tables named in ``repeating`` may contain duplicates."""

    def build_vertex_table(label: str) -> VertexTable:
        properties = [
            column for column in TABLES[label].columns if column not in EXCLUDED_COLUMNS
        ]
        return VertexTable(
            label, tables[label], TABLES[label].key, properties, label in repeating
        )

    def build_edge_table(label: str) -> EdgeTable:
        base_table, src_label = EDGES[label]
        name = label if label in tables else base_table
        return EdgeTable(
            label,
            tables[name],
            key=TABLES[name].key,
            source_label=src_label,
            source=TABLES[src_label].key,
            target_label="supply_items",
            target="item_id",
            properties=(TABLES[src_label].key, "item_id"),
            repeats=name in repeating,
        )

    return PropertyGraph(
        [build_vertex_table(label) for label in VERTEX_LABELS if label in tables],
        [
            build_edge_table(label)
            for label, (_, src_label) in EDGES.items()
            if src_label in tables
        ],
    )


def run_graph_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    given_edges: bool = False,
) -> DataFrame:
    """Write the graph to ``<output>/graph`` for ``PropertyGraph.open`` and return counts by label.

    Edges with a missing endpoint are quarantined. A rerun on the same input files writes only the
    missing labels.
    """
    graph = build_supply_chain_graph(spark, source, given_edges=given_edges)
    fingerprint = output and fingerprint_inputs(
        spark, source, [*VERTEX_LABELS, *(EDGES if given_edges else ())]
    )
    stored_tables = graph.save(
        f"{resolve_output_folder(spark, output)}/graph", fingerprint
    )

    def count_elements(label: str) -> DataFrame:
        if label in EDGES:
            counts = (
                stored_tables[label]
                .account()
                .selectExpr("'edge'", "loaded_rows", "rejected_rows")
            )
        else:
            counts = (
                stored_tables[label].read().selectExpr("'vertex'", "count(*)", "0L")
            )
        columns = ("element_label", "element_kind", "element_count", "rejected_count")
        return counts.select(lit(label), "*").toDF(*columns)

    return union_all(map(count_elements, stored_tables))


def build_graph_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Return every vertex with its label, key and exposed properties."""
    return build_supply_chain_graph(spark, source).vertices()


def build_graph_edges(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one table per edge label and return all stored edges with their endpoint labels."""
    graph = build_supply_chain_graph(spark, source, LINKED_LABELS)
    fingerprint = output and fingerprint_inputs(spark, source, LINKED_LABELS)
    stored_tables = graph.save_edges(
        f"{resolve_output_folder(spark, output)}/graph", fingerprint
    )
    return union_all(
        stored_tables[label]
        .read()
        .selectExpr(
            f"'{label}' AS edge_label",
            f"{edges.key} AS edge_id",
            f"'{edges.source_label}' AS source_label",
            f"{edges.source} AS source_id",
            f"'{edges.target_label}' AS target_label",
            f"{edges.target} AS target_id",
        )
        for label, edges in graph.edge_tables.items()
    )


def graph_match_one_hop(
    spark: SparkSession, source: Source, given_edges: bool = False
) -> DataFrame:
    """Return every edge with selected properties of its source vertex and target item."""
    source_properties = ["status", "quantity_ordered", "maintenance_date"]
    item_properties = ["item_id", "item_name", "item_type", "supplier_id"]
    graph = build_supply_chain_graph(spark, source, LINKED_LABELS, given_edges)
    return graph.match(source=source_properties, target=item_properties).selectExpr(
        "edge_label",
        "edge_id",
        "source_id",
        *(f"source_{name} AS {name}" for name in source_properties),
        *(f"target_{name} AS {name}" for name in item_properties),
    )


def match_given_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return feed edges whose endpoints exist, with the endpoint properties.

    The edge's own ``item_id`` determines the target item.
    """
    return graph_match_one_hop(spark, source, given_edges=True)


def reconcile_graph_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Report count mismatches between feed edges and edges derived from order lines and logs.

    Edges with a null endpoint are ignored. Endpoints are not checked for existence.
    """
    # Encode labels as integer indices to keep rows narrow and avoid a sort.
    labels = array(*map(lit, EDGES))
    src_keys = [TABLES[src_label].key for _, src_label in EDGES.values()]

    def derive_edges(name: str) -> DataFrame:
        label_indices = [
            i for i, (base_table, _) in enumerate(EDGES.values()) if base_table == name
        ]
        stack_args = ", ".join(f"{i}, {src_keys[i]}" for i in label_indices)
        stack_expr = (
            f"stack({len(label_indices)}, {stack_args}) AS (edge_label, source_id)"
        )
        rows = deduplicate_by_key(read_table(spark, source, name), TABLES[name].key)
        return rows.selectExpr(stack_expr, "item_id", "false AS delivered")

    label_index = (
        nullif(array_position(labels, col("edge_label")), lit(0)).cast("int") - 1
    )
    feed_edges = read_table(spark, source, "delivered_edges").select(
        "id",
        label_index.alias("edge_label"),
        get(array(*src_keys), label_index).alias("source_id"),
        "item_id",
    )
    edge_dfs = [
        deduplicate_by_key(feed_edges, "id")
        .drop("id")
        .withColumn("delivered", lit(True)),
        derive_edges("order_items"),
        derive_edges("maintenance_logs"),
    ]
    return (
        union_all(edge_dfs)
        .dropna()
        .groupBy("edge_label", "source_id", "item_id")
        .agg(
            expr("count_if(NOT delivered) AS implied_edges"),
            expr("count_if(delivered) AS delivered_edges"),
        )
        .filter("implied_edges != delivered_edges")
        .withColumn("edge_label", get(labels, "edge_label"))
        .withColumn(
            "finding", expr("if(delivered_edges < implied_edges, 'missing', 'surplus')")
        )
    )


def item_edge_counts(
    spark: SparkSession, source: Source, k: int = 10, given_edges: bool = False
) -> DataFrame:
    """Return the top ``k`` items by in-degree across all edge labels.

    The output schema matches ``item_maintenance_counts`` so the two are interchangeable.
    """
    return _top_items_by_edge_count(
        build_supply_chain_graph(spark, source, LINKED_LABELS, given_edges), k
    )


def item_maintenance_counts(
    spark: SparkSession, source: Source, k: int = 10, given_edges: bool = False
) -> DataFrame:
    """Return the top ``k`` items by maintenance log count."""
    graph = build_supply_chain_graph(
        spark, source, ["supply_items", "maintenance_logs"], given_edges
    )
    return _top_items_by_edge_count(graph, k)


def graph_vertex_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vertex's in-degree and out-degree, to identify hubs and isolated vertices."""
    return build_supply_chain_graph(spark, source).degrees()


def graph_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return every vertex with the minimum item ID and the size of its connected component.

    A non-item vertex inherits the component of one of its items, if any. Components are therefore
    computed over items only, linking each item to the minimum item ID of every order containing it.
    """
    links = materialize(get_order_item_links(spark, source))
    min_items = links.groupBy("basket").agg(F.min("item").alias("item_id"))
    pairs = lookup(links, min_items, "basket", spread_by="item").filter(
        "item != item_id"
    )
    components = connected_components(pairs.select("item", "item_id").distinct())
    items = (
        read_table(spark, source, "supply_items")
        .join(components.toDF("item_id", "component"), "item_id", "left")
        .selectExpr("item_id", "coalesce(component, item_id) AS component")
    )

    def map_vertices_to_items(label: str) -> DataFrame:
        rows = read_once(spark, source, label)
        if label == "purchase_orders":
            rows = rows.join(
                min_items.withColumnRenamed("basket", "order_id"), "order_id", "left"
            )
        item_expr = (
            "item_id" if "item_id" in rows.columns else "bigint(NULL) AS item_id"
        )
        return rows.selectExpr(
            f"'{label}' vertex_label", f"{TABLES[label].key} vertex_id", item_expr
        )

    vertices = materialize(union_all(map(map_vertices_to_items, VERTEX_LABELS)))
    component_stats = (
        items.join(vertices.groupBy("item_id").count(), "item_id")
        .groupBy("component")
        .agg(F.min("item_id").alias("component_item_id"), F.sum("count").alias("size"))
    )
    item_components = lookup(
        items, component_stats, "component", spread_by="item_id", skewed_like=components
    )
    return lookup(
        vertices, item_components, "item_id", "left", spread_by="vertex_id"
    ).selectExpr(
        "vertex_label",
        "vertex_id",
        "component_item_id",
        "coalesce(size, 1) AS component_size",
    )


def item_centrality(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every ordered item in the bipartite order-item graph."""
    links = materialize(get_order_item_links(spark, source))
    return item_page_rank(links, iterations, damping).toDF(
        "item_id", "order_count", "centrality"
    )


def stockout_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's nearest out-of-stock item and the hop count via shared orders."""
    items = read_table(spark, source, "supply_items")
    stockouts = items.filter("quantity_in_stock <= 0").selectExpr("item_id AS item")
    distances = hops_from(materialize(get_order_item_links(spark, source)), stockouts)
    nearest_stockouts = distances.selectExpr(
        "item AS item_id", "hops", "origin AS nearest_stockout_id"
    )
    return items.select("item_id").join(nearest_stockouts, "item_id", "left")


def items_ordered_together(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return the top ``k`` co-occurring items for each item, counted across all orders."""
    cooccurrences = top_cooccurring_items(
        materialize(get_order_item_links(spark, source)), k
    )
    return cooccurrences.toDF(
        "item_id", "partner_rank", "other_item_id", "shared_orders"
    )


def get_order_item_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct order-item pairs as ``(basket, item)``, where both order and item exist."""
    orders = read_table(spark, source, "purchase_orders").select("order_id")
    items = read_table(spark, source, "supply_items").select("item_id")
    order_items = join_order_items(spark, source, orders, items)
    return order_items.selectExpr("order_id AS basket", "item_id AS item")


def _top_items_by_edge_count(graph: PropertyGraph, k: int) -> DataFrame:
    totals = graph.in_degrees("supply_items").selectExpr(
        "target_id AS item_id",
        f"{' + '.join(graph.edge_tables)} AS num_maintenance_logs",
    )
    return top_k(totals, descending("num_maintenance_logs", "item_id"), k)
