"""Connected components by iterative graph contraction.

Each task contracts its local edges into stars, similar to a map-side combine. A vertex that appears
in stars from several tasks connects their centres, and those edges form the next, much smaller
graph. Centres are chosen at random, which shrinks even a long chain by a constant factor per pass
(Bögeholz et al., 2020). No step requires all edges of a vertex or component in one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from depotlens.operators.joins import lookup
from depotlens.sources.workspace import delete_materialized, materialize

EDGES_PER_BATCH = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``vertex`` and ``component`` for every vertex in ``edges``.

    ``edges`` must have two non-null bigint columns and is treated as undirected. Each component
    is identified by an arbitrary one of its vertices.
    """
    levels = []
    for level in count():
        stars = materialize(
            _contract_edges(edges.toDF("one", "other"), level, edges_per_step)
        )
        levels.append(stars)
        edges = stars.selectExpr("centre", "explode(other_centres)")
        if edges.isEmpty():
            break
        edges = edges.distinct()

    checkpoint = levels.pop()
    components = checkpoint.selectExpr("vertex", "centre AS component")
    for stars in reversed(levels):
        merged = components.toDF("centre", "_merged")
        merged = lookup(
            stars.drop("other_centres"), merged, "centre", "left", spread_by="vertex"
        )
        merged = merged.selectExpr("vertex", "coalesce(_merged, centre) AS component")
        components = materialize(merged)
        delete_materialized(checkpoint, stars)
        checkpoint = components
    return components


def _contract_edges(edges: DataFrame, seed: int, edges_per_step: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = pa.table(
            {"one": pa.array([], pa.int64()), "other": pa.array([], pa.int64())}
        )
        for batch in batches:
            buffer = pa.concat_tables([buffer, pa.table(batch).cast(buffer.schema)])
            while len(buffer) >= edges_per_step:
                yield spanning_stars(buffer[:edges_per_step], seed)
                buffer = buffer[edges_per_step:]
        yield spanning_stars(buffer, seed)

    symmetric_edges = edges.selectExpr(
        "stack(2, one, other, other, one) AS (one, other)"
    )
    # Rebalancing co-locates a vertex's edges where possible and splits skewed partitions. Sorting
    # on both columns gives a total order, so a retried task produces identical stars.
    sorted_edges = symmetric_edges.hint("rebalance", "one").sortWithinPartitions(
        "one", "other"
    )
    # A vertex gets at most one centre per batch of edges, regardless of its degree.
    return (
        sorted_edges.mapInArrow(contract_partition, "vertex bigint, centre bigint")
        .groupBy("vertex")
        .agg(
            F.min("centre").alias("centre"),
            expr("array_remove(collect_set(centre), min(centre)) AS other_centres"),
        )
    )


def spanning_stars(edges: pa.Table, seed: int = 0) -> pa.RecordBatch:
    """Map each vertex in ``edges`` to the vertex with the smallest hash in its local component."""
    endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
    codes, vertices = pd.factorize(endpoints)
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(vertices) + np.uint64(seed))
    )
    src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
    parents = np.arange(len(vertices))
    while (needs_merge := src != dst).any():
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return pa.record_batch(
        {"vertex": vertices[hash_order], "centre": vertices[hash_order[parents]]}
    )
