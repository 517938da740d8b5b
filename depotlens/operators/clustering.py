"""k-means clustering over a table of vectors, with helpers shared by the vector indexes.

*Points* are a DataFrame of ``id`` and ``packed``, one row per key with a valid vector.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from depotlens.functions.matrices import (
    pack,
    squared_lengths,
    sum_rows_by,
    to_matrix,
    unpack,
)
from depotlens.functions.ordering import score_keys
from depotlens.operators.grouping import SUMS_SCHEMA, collect_sums, partial_sums
from depotlens.sources.stored import StoredTable

POINTS_SCHEMA = "id bigint, packed binary"
MAX_PASSES = 100
SEEDS_PER_CLUSTER = 256
_DISTANCES_PER_BATCH = 1 << 20


def to_points(
    df: DataFrame, key_col: str, vector_col: str, dimension: int
) -> DataFrame:
    """Convert rows with valid vectors to points. Keys are not deduplicated."""

    def pack_valid_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch[vector_col], dimension)
            is_valid = squared_lengths(matrix) > 0
            packed = pack(matrix[is_valid].astype(np.float32))
            yield pa.record_batch(
                {"id": batch[key_col].filter(is_valid), "packed": packed}
            )

    return df.select(key_col, vector_col).mapInArrow(pack_valid_vectors, POINTS_SCHEMA)


def is_sampled(fraction: float | str, seed: int | str = 0) -> Column:
    """Return a predicate that samples ``fraction`` of the points, independent of partitioning."""
    return expr(f"xxhash64(id, {seed}) / pow(2, 64) + 0.5 <= {fraction}")


def sample_points(
    points: DataFrame, num_points: int, sample_size: int, seed: int = 0
) -> pa.Table:
    """Randomly sample at most ``sample_size`` of the ``num_points`` points."""
    sample = points.filter(is_sampled(1.5 * sample_size / max(num_points, 1), seed))
    return sample.orderBy(expr(f"xxhash64(id, {seed})")).limit(sample_size).toArrow()


def sample_vectors(
    points: DataFrame, num_points: int, sample_size: int, dimension: int, seed: int = 0
) -> np.ndarray:
    """Return a random sample of vectors for centroid initialization."""
    return unpack(
        sample_points(points, num_points, sample_size, seed)["packed"], dimension
    )


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    # Single precision is sufficient once the centroids are mean-centred and at roughly unit scale.
    mean = centroids.mean(axis=0, dtype=np.float64)
    scale = np.abs(centroids - mean).max() or 1.0
    centroids = ((centroids - mean) / scale).astype(np.float32)
    offsets = squared_lengths(centroids) / 2
    nearest = np.empty((len(vectors), k), np.int64)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    for start in range(0, len(vectors), batch_size):
        batch = (vectors[start : start + batch_size] - mean) / scale
        scores = batch.astype(np.float32) @ centroids.T
        scores -= offsets
        for rank in range(k):
            nearest[start : start + batch_size, rank] = best = scores.argmax(axis=1)
            scores[np.arange(len(best)), best] = -np.inf
    return nearest


def fit_centroids(
    sample: np.ndarray, k: int, *, passes: int = 6, min_members: int = 1, seed: int = 0
) -> np.ndarray:
    """Fit up to ``k`` centroids to a non-empty sample using Lloyd's algorithm.

    Centroids assigned fewer than ``min_members`` sample points are dropped, but at least one is
    always kept.
    """
    distinct = np.array(
        list({row.tobytes(): row for row in sample}.values()), np.float64
    )
    centroids = np.random.default_rng(seed).permutation(distinct)[:k]
    for _ in range(passes):
        labels = nearest_centroids(sample, centroids)[:, 0]
        cluster_ids, totals = sum_rows_by(labels, sample)
        centroids = totals / np.bincount(labels)[cluster_ids, None]
    sizes = np.bincount(
        nearest_centroids(sample, centroids)[:, 0], minlength=len(centroids)
    )
    return (
        centroids[sizes >= min_members] if sizes.max() >= min_members else centroids[:1]
    )


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model.

    ``anchors`` are the centroids used to assign points, and ``means`` are the exact means of the
    resulting clusters.
    """

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Return ``id``, ``cluster`` and ``centre_distance``, the distance to the cluster mean."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = unpack(batch["packed"], self.means.shape[1])
                labels = _assign_clusters(vectors, self.anchors)
                distances = np.sqrt(squared_lengths(vectors - self.means[labels]))
                columns = [batch["id"], labels.astype(np.int32), distances]
                yield pa.record_batch(columns, ["id", "cluster", "centre_distance"])

        return points.mapInArrow(
            assign_batches, "id bigint, cluster int, centre_distance double"
        )

    def save(self, table: StoredTable) -> None:
        """Write one row per cluster. Skip the write if there are no clusters."""
        if len(self.sizes):
            columns = {
                "cluster": np.arange(len(self.sizes), dtype=np.int32),
                "size": self.sizes.astype(np.int64),
                "anchor": self.anchors.tolist(),
                "mean": self.means.tolist(),
            }
            table.replace(table.spark.createDataFrame(pa.table(columns)))

    @staticmethod
    def load(table: StoredTable) -> Clusters:
        columns = table.read().toArrow().sort_by("cluster").to_pydict()
        return Clusters(
            *(np.array(columns[name]) for name in ("anchor", "mean", "size"))
        )


def k_means(
    points: DataFrame,
    k: int,
    dimension: int,
    *,
    tolerance: float = 0.01,
    max_passes: int = MAX_PASSES,
    seeds_per_cluster: int = SEEDS_PER_CLUSTER,
) -> Clusters:
    """Cluster all points until the fraction that would be reassigned is at most ``tolerance``.

    Only initialization uses a sample, of ``seeds_per_cluster`` points per centroid. Each pass scans
    the points once and shuffles ``k`` sums per batch, so ``points`` should be materialized. Warns
    if the clusters have not converged after ``max_passes``.
    """
    num_points = points.count()
    if not num_points:
        return Clusters(np.empty((0, dimension)), np.empty((0, dimension)), np.empty(0))
    sample = sample_vectors(points, num_points, seeds_per_cluster * k, dimension)
    candidates = [fit_centroids(sample, k, passes=12, seed=seed) for seed in range(6)]
    centroids = min(
        candidates,
        key=lambda c: squared_lengths(sample - c[_assign_clusters(sample, c)]).sum(),
    )

    clusters, _ = _lloyd_pass(points, centroids, centroids)
    for iteration in range(max_passes):
        next_clusters, num_reassigned = _lloyd_pass(
            points, clusters.means, clusters.anchors
        )
        if iteration and num_reassigned <= tolerance * num_points:
            return clusters
        clusters = next_clusters
    warnings.warn(
        f"the clusters have not settled after {max_passes} passes", stacklevel=2
    )
    return clusters


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Compare score keys so identical vectors get the same cluster regardless of batch position.
    return score_keys(squared_lengths(centroids) - vectors @ (2 * centroids.T)).argmin(
        axis=1
    )


def _lloyd_pass(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[Clusters, int]:
    """Cluster points by ``centroids`` and count reassignments since ``previous_centroids``."""
    k, dimension = centroids.shape

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpack(batch["packed"], dimension).astype(np.float64)
            labels = _assign_clusters(vectors, centroids)
            is_reassigned = labels != _assign_clusters(vectors, previous_centroids)
            yield partial_sums(labels, np.column_stack([vectors, is_reassigned]))

    sizes, totals = collect_sums(
        points.mapInArrow(sum_by_cluster, SUMS_SCHEMA), k, dimension + 1
    )
    means, non_empty = centroids.copy(), sizes > 0
    means[non_empty] = totals[non_empty, :-1] / sizes[non_empty, None]
    return Clusters(centroids, means, sizes), int(totals[:, -1].sum())
