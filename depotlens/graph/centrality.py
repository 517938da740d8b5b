"""PageRank (Brin and Page, 1998) for the items in a bipartite basket-item graph.

A join and aggregation per iteration would shuffle one row per edge, twenty times over. Instead,
edges are partitioned once into bounded-size blocks using a vertex cut, so a high-degree vertex
spans many blocks (Gonzalez et al., 2012). Each block pre-aggregates its vertices' contributions,
the partial sums are merged by vertex, and the new scores are sent back to the blocks. Both shuffles
batch many vertices per row in the ``parcel`` array column.

A normal-sized basket fits in a single block, so its score is computed without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from depotlens.operators.joins import lookup
from depotlens.operators.partitioning import salt_bucket
from depotlens.sources.workspace import delete_materialized, materialize

LINKS_PER_BLOCK = 500_000
_MIN_LINKS_PER_BLOCK = 25_000
_SHUFFLES_PER_CHECKPOINT = 5
_BLOCKS_SCHEMA = "block int, parcel array<struct<basket:bigint, item:bigint>>"
_SUMS_SCHEMA = "block int, owner int, parcel array<struct<vertex:bigint, received:double, links:bigint>>"
_CONTRIBUTIONS_SCHEMA = "block int, parcel array<struct<vertex:bigint, share:double>>"


def item_page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return ``item``, ``degree`` and PageRank ``score`` from distinct ``basket``-``item`` edges.

    All vertices start at 1 and are updated synchronously. Each side's scores depend only on the
    other side's scores from the previous iteration, so each iteration computes just one side.
    """
    num_edges = edges.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        num_edges // links_per_block + 1,
        min(num_edges // _MIN_LINKS_PER_BLOCK, parallelism),
        2,
    )
    skewed_baskets = materialize(
        edges.groupBy("basket").count().where(f"count > {links_per_block // 8}")
    )
    blocks = materialize(_partition_links(edges, skewed_baskets, num_blocks))
    item_path = (
        ["item", "basket", "item"] if skewed_baskets.isEmpty() else ["item", "basket"]
    )

    # Use zero damping before the first iteration so that every score is initialized to 1.
    side = "basket" if iterations % 2 else "item"
    step_damping = 0.0
    num_shuffles = 0
    sums = _propagate_contributions(blocks, None, [side], num_blocks, damping)
    checkpoint = None
    while iterations:
        if num_shuffles == _SHUFFLES_PER_CHECKPOINT:
            sums, num_shuffles = materialize(sums), 0
            delete_materialized(checkpoint)
            checkpoint = sums
        path = item_path if side == "item" else ["basket", "item"]
        sums = _propagate_contributions(
            blocks,
            _compute_contributions(sums, step_damping),
            path,
            num_blocks,
            damping,
        )
        side, step_damping = path[-1], damping
        iterations -= len(path) - 1
        num_shuffles += 1
    return (
        sums.selectExpr("inline(parcel)")
        .groupBy(col("vertex").alias("item"))
        .agg(
            F.sum("links").alias("degree"),
            _score(F.sum("received"), step_damping).alias("score"),
        )
    )


def _score(contribution_sum: Column | pd.Series, damping: float) -> Column | pd.Series:
    return 1 - damping + damping * contribution_sum


def _partition_links(
    edges: DataFrame, skewed_baskets: DataFrame, num_blocks: int
) -> DataFrame:
    """Partition edges into one row per block. Only ``skewed_baskets`` are salted across blocks."""

    def pack_block(table: pa.Table) -> pa.Table:
        return _group_by_destination(
            table.drop_columns("block").to_pandas(), "block", table["block"].to_numpy()
        )

    block_id = salt_bucket(["basket", "if(count IS NULL, 0, item)"], num_blocks).alias(
        "block"
    )
    bucketed_edges = lookup(
        edges, skewed_baskets, "basket", "left", spread_by="item"
    ).select(block_id, "basket", "item")
    return bucketed_edges.groupBy("block").applyInArrow(pack_block, _BLOCKS_SCHEMA)


def _propagate_contributions(
    blocks: DataFrame,
    contributions: DataFrame | None,
    path: list[str],
    num_buckets: int,
    damping: float,
) -> DataFrame:
    """Propagate contributions within each block from the first side of ``path`` to the last.

    If ``contributions`` is None, nothing is propagated and only edges per vertex are counted.
    """

    def aggregate_block(block: pa.Table, messages: pa.Table | None = None) -> pa.Table:
        edges = _open(block).assign(share=0.0)
        sides = path
        if messages is not None:
            edges["share"] = edges[path[0]].map(
                _open(messages).set_index("vertex").share
            )
            sides = path[1:]
        for side in sides[:-1]:
            incoming = edges.groupby(side, sort=False).share
            edges["share"] = _score(
                incoming.transform("sum"), damping
            ) / incoming.transform("size")
        sums = edges.groupby(sides[-1], sort=False).share.agg(
            received="sum", links="size"
        )
        bucket_ids = pd.util.hash_array(sums.index.to_numpy()) % num_buckets
        outgoing = _group_by_destination(
            sums.reset_index(names="vertex"), "owner", bucket_ids
        )
        return outgoing.add_column(
            0, "block", pa.repeat(block["block"][0], len(outgoing))
        )

    # Re-alias the columns to avoid ambiguous references to those of earlier iterations.
    grouped_blocks = blocks.toDF(*blocks.columns).groupBy("block")
    if contributions is None:
        return grouped_blocks.applyInArrow(
            lambda block: aggregate_block(block), _SUMS_SCHEMA
        )
    return grouped_blocks.cogroup(contributions.groupBy("block")).applyInArrow(
        aggregate_block, _SUMS_SCHEMA
    )


def _compute_contributions(sums: DataFrame, damping: float) -> DataFrame:
    """Merge each vertex's partial sums and route its per-edge contribution back to its blocks."""

    def merge_partial_sums(messages: pa.Table) -> pa.Table:
        partials = _open(messages)
        totals = partials.groupby("vertex", sort=False).transform("sum")
        contributions = partials[["vertex"]].assign(
            share=_score(totals.received, damping) / totals.links
        )
        source_blocks = messages["block"].take(
            messages["parcel"].combine_chunks().value_parent_indices()
        )
        return _group_by_destination(contributions, "block", source_blocks.to_numpy())

    return sums.groupBy("owner").applyInArrow(merge_partial_sums, _CONTRIBUTIONS_SCHEMA)


def _group_by_destination(
    pdf: pd.DataFrame, key_col: str, keys: np.ndarray
) -> pa.Table:
    """Group rows into one ``parcel`` array per distinct destination key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    records = (
        pa.RecordBatch.from_pandas(pdf, preserve_index=False)
        .take(order)
        .to_struct_array()
    )
    batches = pa.ListArray.from_arrays(np.append(offsets, len(pdf)), records)
    return pa.table({key_col: unique_keys.astype(np.int32), "parcel": batches})


def _open(table: pa.Table) -> pd.DataFrame:
    return pa.Table.from_struct_array(
        table["parcel"].combine_chunks().flatten()
    ).to_pandas()
