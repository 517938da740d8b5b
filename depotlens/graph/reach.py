"""Multi-source shortest paths over the bipartite graph of items and baskets.

The links are partitioned once into blocks of bounded size, so a high-degree vertex simply spans
many blocks. Each superstep runs a local breadth-first search to completion in each block, and each
vertex keeps the shortest path found by any block (Tian et al., "From think like a vertex to think
like a graph", 2013). The number of supersteps therefore depends on how often a path crosses
between blocks, not on its hop count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from depotlens.sources.workspace import delete_materialized, materialize

LINKS_PER_BLOCK = 1_000_000

_VERTEX_KEY = ["is_item", "id"]
# A step is one edge between an item and a basket, so an item-to-item hop is two steps.
_PATHS_SCHEMA = "is_item boolean, id bigint, steps bigint, origin bigint"


def hops_from(
    links: DataFrame, origins: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each reachable ``item``, its nearest ``origin`` and the distance in ``hops``.

    ``links`` has ``basket`` and ``item`` columns, and ``origins`` has distinct ``item`` values.
    Ties go to the smallest origin ID.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(links.count() // links_per_block, parallelism)
    partitioned = links.repartitionByRange(num_blocks, "basket", "item")
    blocks = materialize(partitioned.withColumn("block", spark_partition_id()))
    endpoints = blocks.selectExpr(
        "block", "stack(2, false, basket, true, item) AS (is_item, id)"
    )
    block_vertices = materialize(endpoints.distinct())

    paths = origins.selectExpr(
        "true AS is_item",
        "item AS id",
        "0L AS steps",
        "item AS origin",
        "true AS is_new",
    )
    while not (frontier := paths.where("is_new")).isEmpty():
        starts = block_vertices.join(frontier, _VERTEX_KEY).groupBy("block")
        local_paths = (
            blocks.groupBy("block")
            .cogroup(starts)
            .applyInArrow(_find_shortest_paths, _PATHS_SCHEMA)
        )
        # On a tie the existing path is kept, because is_new = false sorts before true.
        candidates = paths.withColumn("is_new", lit(False)).union(
            local_paths.selectExpr("*", "true")
        )
        shortest = candidates.groupBy(_VERTEX_KEY).agg(
            expr("min(struct(steps, origin, is_new)) AS best")
        )
        paths, previous_paths = (
            materialize(shortest.select(*_VERTEX_KEY, "best.*")),
            paths,
        )
        delete_materialized(previous_paths)
    delete_materialized(blocks, block_vertices)
    return paths.where("is_item").selectExpr(
        "id AS item", "origin", "int(steps div 2) AS hops"
    )


def _find_shortest_paths(links: pa.Table, starts: pa.Table) -> pa.Table:
    """Find the shortest path through any of ``starts`` to each reachable vertex in a block."""
    items, item_ids = pd.factorize(pd.Index(links["item"].to_numpy()))
    baskets, basket_ids = pd.factorize(pd.Index(links["basket"].to_numpy()))
    vertex_ids = np.concatenate([item_ids, basket_ids])
    baskets = baskets + len(item_ids)
    sources = np.concatenate([items, baskets])
    targets = np.concatenate([baskets, items])[np.argsort(sources)]
    degrees = np.bincount(sources)
    end_offsets = np.cumsum(degrees)

    starts = starts.sort_by("steps")
    is_item, start_ids, start_steps, start_origins = (
        starts[name].to_numpy() for name in (*_VERTEX_KEY, "steps", "origin")
    )
    seeds = np.where(
        is_item,
        item_ids.get_indexer(start_ids),
        basket_ids.get_indexer(start_ids) + len(item_ids),
    )
    steps = np.full(len(vertex_ids), -1)
    origins = np.full(len(vertex_ids), np.iinfo(np.int64).max)
    queue = seeds[:0]
    queue_origins = start_origins[:0]
    next_seed = 0
    step = 0
    while len(queue) or next_seed < len(seeds):
        step = step + 1 if len(queue) else start_steps[next_seed]
        seed_slice = slice(
            next_seed, next_seed := np.searchsorted(start_steps, step, "right")
        )
        queue = np.append(queue, seeds[seed_slice])
        queue_origins = np.append(queue_origins, start_origins[seed_slice])
        is_unvisited = steps[queue] < 0
        np.minimum.at(origins, queue[is_unvisited], queue_origins[is_unvisited])
        frontier = np.unique(queue[is_unvisited])
        steps[frontier], num_neighbors = step, degrees[frontier]
        queue = targets[
            np.arange(num_neighbors.sum())
            + np.repeat(end_offsets[frontier] - np.cumsum(num_neighbors), num_neighbors)
        ]
        queue_origins = np.repeat(origins[frontier], num_neighbors)
    visited = np.flatnonzero(steps >= 0)
    columns = [
        visited < len(item_ids),
        vertex_ids[visited],
        steps[visited],
        origins[visited],
    ]
    return pa.table(columns, [*_VERTEX_KEY, "steps", "origin"])
