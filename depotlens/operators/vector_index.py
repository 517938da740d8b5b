"""A persisted inverted file (IVF) index for approximate Euclidean search (Jégou et al., 2011).

Vectors are partitioned into cells of roughly equal size, so the cell count grows with the data.
A query ranks the cells by their summary statistics, reads only the partitions of the top-ranked
cells, and computes exact distances to the vectors in them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from depotlens.functions.matrices import (
    euclidean_distances,
    pack,
    squared_lengths,
    unpack,
)
from depotlens.functions.ordering import ascending, score_key
from depotlens.operators.cells import (
    AUDITED_POINTS,
    RECALL,
    CellTree,
    RecallAudit,
    build_cells,
    knn_join_in_cells,
)
from depotlens.operators.clustering import to_points
from depotlens.operators.grouping import SUMS_SCHEMA, merge_sums, partial_sums
from depotlens.operators.ranking import top_k_per_group
from depotlens.operators.search import MAX_BROADCAST_QUERIES, Measure, nearest_rows
from depotlens.sources.keyed import KeyedTable
from depotlens.sources.stored import StoredTable
from depotlens.sources.workspace import delete_materialized, materialize, materialized

CELL_SIZE = 128
_MIN_PROBES = 8
_PROBE_GROWTH_FACTOR = 4

# Low-norm vectors are near any query that has no close match. Adding the norm as a clustering
# feature groups them into their own cells, where such queries can find them.
_NORM_WEIGHT = 4.0


class VectorIndex:
    """An IVF index in ``folder``, with ``entries`` partitioned by cell and a ``cells`` summary."""

    def __init__(self, spark: SparkSession, folder: str, dimension: int):
        self.entries = KeyedTable(spark, f"{folder}/entries", "cell")
        self.cells = StoredTable(spark, f"{folder}/cells")
        self.dimension = dimension

    def build(
        self,
        points: DataFrame,
        k: int,
        origin: str | None = None,
        *,
        recall: float = RECALL,
        audited: int = AUDITED_POINTS,
        cell_size: int = CELL_SIZE,
    ) -> None:
        """Build the index, unless a complete one has already been built from ``origin``.

        Point ids must be unique. A sample of ``audited`` points is used to calibrate how many
        cells a query must probe to reach the target ``recall`` for its ``k`` nearest neighbours.
        """
        if self.cells.comes_from(origin) and self._is_whole():
            return
        points = materialize(points)
        count = points.count()
        entries, sizes = build_cells(
            CellTree(self.dimension, _append_norm, cell_size), points, count
        )
        num_cells = sizes.count()
        # Bucket count and cells per bucket both grow with the index, so the fraction read shrinks.
        num_buckets = 4 * math.isqrt(num_cells) + 1
        KeyedTable(points.sparkSession, self.entries.path, "cell", num_buckets).replace(
            entries.drop("resides")
        )
        cells = materialize(_summarize_cells(entries, self.dimension))
        audit = RecallAudit(
            points, count, _negative_distances, k, self.dimension, audited
        )
        hits, probes = None, 0
        while hits is None or probes < num_cells and audit.least_recall(hits) < recall:
            probe_range = range(probes, probes := max(2 * probes, _MIN_PROBES))
            hits = self._read_cells(cells, audit.queries, probe_range, k + 1, hits)
        metadata = {"cells": num_cells, "probes": probes, "recall": recall}
        metadata["entries"] = self.entries.version()
        self.cells.replace(cells, properties=metadata, origin=origin)
        delete_materialized(points, cells, hits)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        max_broadcast: int = MAX_BROADCAST_QUERIES,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``hit_rank``, ``id`` and ``distance``.

        Each query probes its top ``probes`` cells, and more if they hold fewer than ``k`` points.
        By default it starts with the calibrated probe count. Because queries may be distributed
        differently from the indexed points, probing then continues until the first half of the
        probed cells alone meets the target recall. No cell is probed twice for the same query.
        """
        if not self._is_whole():
            raise RuntimeError("the index was left half built; build it again")
        metadata = self.cells.properties()
        cells = self.cells.read()
        pending_queries = queries = queries.toDF("query_id", "vector")
        hits = None
        probe_range = range(probes or metadata["probes"])
        while True:
            hits = self._read_cells(
                cells, pending_queries, probe_range, k, hits, max_broadcast
            )
            recall_expr = (
                "1" if probes else f"avg(int(choice <= {probe_range.stop / 2}))"
            )
            pending = expr(
                f"count(*) < {k} OR {recall_expr} < {metadata['recall']} AS unsure"
            )
            pending = (
                hits.groupBy(col("id").alias("query_id")).agg(pending).filter("unsure")
            )
            pending_queries = queries.join(pending, "query_id", "left_semi")
            if probe_range.stop >= metadata["cells"] or pending.isEmpty():
                return hits.selectExpr(
                    "id AS query_id",
                    "hit_rank",
                    "neighbour_id AS id",
                    "abs(score) AS distance",
                )
            # With explicit probes only a few hits are missing, so a smaller growth factor suffices.
            probe_range = range(
                probe_range.stop,
                (2 if probes else _PROBE_GROWTH_FACTOR) * probe_range.stop,
            )

    def _is_whole(self) -> bool:
        return self.cells.properties()["entries"] == self.entries.version()

    def _read_cells(
        self,
        cells: DataFrame,
        queries: DataFrame,
        probe_range: range,
        k: int,
        prev_hits: DataFrame | None,
        max_broadcast: int = MAX_BROADCAST_QUERIES,
    ) -> DataFrame:
        """Probe the cells ranked in ``probe_range`` for each query and merge with ``prev_hits``."""
        ranked_cells = nearest_rows(
            cells,
            queries,
            key=["cell"],
            vector="mean",
            measures={"mean_square": Measure(_mean_squared_distances)},
            k=probe_range.stop,
            dimension=self.dimension,
            max_broadcast=max_broadcast,
        )
        probed_cells = ranked_cells.filter(
            f"hit_rank > {probe_range.start}"
        ).selectExpr("query_id AS id", "cell", "residents", "hit_rank AS choice")
        with materialized(probed_cells) as probed_cells:
            sizes = probed_cells.groupBy("cell", "residents").agg(
                F.count("*").alias("visits")
            )
            query_points = to_points(queries, "query_id", "vector", self.dimension)
            cell_queries = probed_cells.drop("residents").join(query_points, "id")
            entries = self.entries.near(probed_cells)
            pairs = knn_join_in_cells(
                cell_queries, entries, sizes, _negative_distances, k, self.dimension
            )
            pairs = (
                pairs
                if prev_hits is None
                else pairs.unionByName(prev_hits.drop("hit_rank"))
            )
            order_by = ascending(score_key("-score"), "neighbour_id")
            hits = materialize(top_k_per_group(pairs, ["id"], order_by, k, "hit_rank"))
        delete_materialized(prev_hits)
        return hits


def _negative_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return -euclidean_distances(queries, vectors)


def _mean_squared_distances(
    queries: np.ndarray, means: np.ndarray, cells: pa.RecordBatch
):
    return euclidean_distances(queries, means) ** 2 + cells["variance"].to_numpy()


def _append_norm(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return np.column_stack([vectors, _NORM_WEIGHT * np.sqrt(squared_lengths(vectors))])


def _summarize_cells(entries: DataFrame, dimension: int) -> DataFrame:
    """Compute each cell's vector count (``residents``), ``mean`` and ``variance``."""

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpack(batch["packed"], dimension).astype(np.float64)
            terms = np.column_stack([vectors, squared_lengths(vectors)])
            yield partial_sums(batch["cell"].to_numpy(), terms)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in filter(len, batches):
            totals = unpack(sums["total"], dimension + 1, np.float64)
            means, mean_squares = np.hsplit(
                totals / sums["terms"].to_numpy()[:, None], [dimension]
            )
            variances = mean_squares[:, 0] - squared_lengths(means)
            # Search skips zero vectors, so add an epsilon to keep every mean non-zero.
            columns = [sums["key"], sums["terms"], pack(means + 1e-100), variances]
            yield pa.record_batch(columns, ["cell", "residents", "mean", "variance"])

    partials = entries.select("cell", "packed").mapInArrow(sum_by_cell, SUMS_SCHEMA)
    return merge_sums(partials, dimension + 1).mapInArrow(
        compute_stats, "cell bigint, residents bigint, mean binary, variance double"
    )
