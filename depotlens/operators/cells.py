"""Shared utilities for approximate nearest-neighbour search: cell partitioning and recall audits.

Points are partitioned into cells, and oversized cells are split recursively on the executors, as in
a k-means tree (Muja and Lowe, 2014), so the number of cells is unbounded. Each point is a
*resident* of (indexed in) its nearest cell and may *visit* (probe) a few more.

A *placed* point has ``cells``, its assigned cells with the nearest first, and ``resides``, which
indicates whether it is indexed in that first cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, lit

from depotlens.functions.matrices import pack, to_vectors, unpack
from depotlens.functions.ordering import score_keys
from depotlens.operators.clustering import (
    POINTS_SCHEMA,
    sample_points,
    sample_vectors,
    fit_centroids,
    is_sampled,
    nearest_centroids,
)
from depotlens.operators.joins import compare_blocks, lookup
from depotlens.operators.partitioning import salt_bucket
from depotlens.operators.search import Measure, nearest_rows
from depotlens.sources.workspace import (
    delete_materialized,
    materialize,
    materialize_with_cleanup,
)

# Maps query and candidate matrices to one row of scores per query. Higher is more similar.
SimilarityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Yields slices of the query matrix, each with the sorted indices of the candidate rows that could
# be among its k nearest neighbours.
CandidateSelector = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[slice, np.ndarray]]
]

RECALL = 0.9
AUDITED_POINTS = 512

_PLACED_SCHEMA = f"{POINTS_SCHEMA}, resides boolean, cells array<bigint>"
_ROWS_PER_BLOCK = 20_000
_MAX_NUMBERS_PER_BLOCK = 1 << 24
_SCORES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class CellTree:
    """Configuration and routing logic for partitioning points into cells.

    Attributes:
        space: Transforms vectors into the space where Euclidean distance determines their cell.
        cell_size, fan_out: A split creates up to ``fan_out`` cells of about ``cell_size`` points.
        probes: Number of cells a resident is assigned to in each split.
        enough: Minimum residents per cell. Copies of a vector beyond this count become visitors.
        sample_per_cell: Number of training points sampled per centroid.
        roomy: Whether to skip splitting cells that fit in a task, as a split shuffles all visits.
    """

    dimension: int
    space: Callable[[np.ndarray], np.ndarray]
    cell_size: int
    fan_out: int = 2048
    probes: int = 1
    enough: int | None = None
    sample_per_cell: int = 32
    seed: int = 0
    roomy: bool = False

    @property
    def capacity(self) -> int:
        """The resident count above which a cell is oversized."""
        return max(8 * self.cell_size, 2 * _ROWS_PER_BLOCK if self.roomy else 0)

    def first_centres(self, points: DataFrame, num_points: int) -> np.ndarray:
        """Fit the top-level centroids on a sample of the ``num_points`` points."""
        num_cells = min(num_points // self.cell_size + 1, self.fan_out)
        sample_size = self.sample_per_cell * num_cells
        sample = sample_vectors(
            points, num_points, sample_size, self.dimension, self.seed
        )
        return self.fit(sample, num_cells) if num_points else sample

    def fit(self, sample: np.ndarray, cells: int) -> np.ndarray:
        return fit_centroids(
            self.space(sample), cells, min_members=self.enough or 1, seed=self.seed
        )

    def route(
        self, rows: pa.Table, centroids: np.ndarray, cells: np.ndarray, resident: bool
    ) -> pa.RecordBatch:
        """Assign residents to their ``probes`` nearest cells, or visitors to the nearest one."""
        rows = rows.sort_by("id")
        vectors = unpack(rows["packed"], self.dimension)
        nearest = nearest_centroids(
            self.space(vectors), centroids, self.probes if resident else 1
        )
        packed = pd.Series(rows["packed"].to_numpy(zero_copy_only=False))
        duplicate_rank = packed.groupby(packed, sort=False).cumcount().to_numpy()
        resides = (duplicate_rank < (self.enough or math.inf)) & resident
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * nearest.shape[1]
        assigned_cells = pa.ListArray.from_arrays(offsets, cells[nearest.ravel()])
        columns = [rows["id"].to_numpy(), pack(vectors), resides, assigned_cells]
        return pa.record_batch(columns, ["id", "packed", "resides", "cells"])


def build_cells(
    tree: CellTree,
    points: DataFrame,
    num_points: int,
    centroids: np.ndarray | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all visits (``cell``, ``id``, ``packed``, ``resides``) and the size of each cell.

    Pass the tree's top-level ``centroids`` if they have already been fitted.
    """
    centroids = (
        tree.first_centres(points, num_points) if centroids is None else centroids
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield tree.route(batch, centroids, np.arange(len(centroids)), resident=True)

    assignments = materialize(points.mapInArrow(route_batches, _PLACED_SCHEMA))
    cost = math.inf
    while True:
        visits = assignments.selectExpr("*", "posexplode(cells) AS (choice, cell)")
        visits = visits.selectExpr(
            "cell", "id", "packed", "resides AND choice = 0 AS resides"
        )
        counts = count_if("resides").alias("residents"), count("*").alias("visits")
        cell_sizes = materialize(visits.groupBy("cell").agg(*counts))
        oversized = cell_sizes.where(f"residents > {tree.capacity}")
        # The sum of squared sizes decreases whenever a split separates any points. Once it stops
        # decreasing, the remaining cells are searched exhaustively, block by block.
        previous_cost = cost
        cost = oversized.agg(expr("sum(pow(residents, 2))")).first()[0]
        if not cost or cost >= previous_cost:
            return visits, cell_sizes
        updated = materialize_with_cleanup(
            lambda: _split_oversized_cells(tree, visits, oversized)
        )
        delete_materialized(assignments, cell_sizes)
        assignments = updated


def _split_oversized_cells(
    tree: CellTree, visits: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Split all oversized cells at once, fitting and applying their centroids on the executors."""
    to_split = lookup(visits, oversized, "cell", spread_by="id")
    unchanged = lookup(visits, oversized, "cell", "left_anti", spread_by="id")
    centroids = materialize(_fit_child_centroids(tree, to_split)).join(
        oversized, "cell"
    )

    def route_block(rows: pa.Table, children: pa.Table) -> pa.Table:
        children = children.sort_by("child")
        matrix = np.array(
            [np.frombuffer(centroid) for centroid in children["centre"].to_pylist()]
        )
        is_resident = bool(len(rows)) and rows["resides"][0].as_py()
        return pa.table(
            tree.route(rows, matrix, children["child"].to_numpy(), is_resident)
        )

    # Keep residents in separate blocks to co-locate duplicates. Each block gets all centroids.
    block_counts = {
        "left_blocks": expr(
            f"ceil(if(resides, residents, visits) / {_ROWS_PER_BLOCK})"
        ),
        "right_blocks": lit(1),
    }
    rows = to_split.withColumns(block_counts).withColumn(
        "block", salt_bucket(["id"], "left_blocks")
    )
    children = centroids.selectExpr(
        "*", "explode(array(true, false)) AS resides", "0 AS block"
    )
    reassigned = compare_blocks(
        rows,
        children.withColumns(block_counts),
        ["cell", "resides"],
        route_block,
        _PLACED_SCHEMA,
    )
    return reassigned.union(
        unchanged.selectExpr("id", "packed", "resides", "array(cell)")
    )


def _fit_child_centroids(tree: CellTree, visits: DataFrame) -> DataFrame:
    """Return each cell's ``child`` ids and centroids, fitted on a bounded sample of residents."""

    def fit_cell(group: pa.Table) -> pa.Table:
        vectors = unpack(group.sort_by("packed")["packed"], tree.dimension)
        centroids = tree.fit(vectors, group["parts"][0].as_py())
        cell = pa.repeat(group["cell"][0], len(centroids))
        child_indices = np.arange(len(centroids))
        return pa.table(
            {"cell": cell, "part": child_indices, "centre": pack(centroids)}
        )

    num_children = f"least(ceil(residents / {tree.cell_size}), {tree.fan_out})"
    # Seed by cell, otherwise every level would sample the same points.
    in_sample = is_sampled(
        f"{tree.sample_per_cell} * {num_children} / residents", seed="cell"
    )
    return (
        visits.where(col("resides") & in_sample)
        .selectExpr("cell", "packed", f"{num_children} AS parts")
        .groupBy("cell")
        .applyInArrow(fit_cell, "cell bigint, part bigint, centre binary")
        .selectExpr("cell", "xxhash64(cell, part) AS child", "centre")
    )


def knn_join_in_cells(
    visitors: DataFrame,
    residents: DataFrame,
    cell_sizes: DataFrame,
    similarity: SimilarityFn,
    k: int,
    dimension: int,
    *,
    mutual: bool = False,
    capacity: int = 0,
    shortlists: CandidateSelector | None = None,
) -> DataFrame:
    """Return each visitor's top ``k`` per block of its cell, as ``neighbour_id`` and ``score``.

    Both sides have ``cell``, ``id`` and ``packed``; other visitor columns are passed through.
    ``cell_sizes`` holds the ``visits`` and ``residents`` counts of the cells to search. If
    ``mutual``, residents are also queries: they count towards ``visits`` but are not in
    ``visitors``. Blocks are sized to hold ``capacity`` rows, up to the per-task limit.
    """
    passthrough = visitors.drop("cell", "packed").schema
    columns = passthrough.names
    block_size = max(
        _ROWS_PER_BLOCK, min(capacity, _MAX_NUMBERS_PER_BLOCK // dimension)
    )
    # Residents that fit in one block are reused as queries to avoid shuffling their vectors twice.
    left_count = f"visits - if({mutual} AND residents <= {block_size}, residents, 0)"
    block_counts = cell_sizes.where("residents > 0").selectExpr(
        "cell",
        f"greatest(ceil(({left_count}) / {block_size}), 1) AS left_blocks",
        f"ceil(residents / {block_size}) AS right_blocks",
    )

    def assign_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return lookup(df, block_counts, "cell", spread_by="id").withColumn(
            "block", salt_bucket(["id"], count_col)
        )

    def search_block(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        corpus = corpus.sort_by("id")
        if (
            mutual
            and len(corpus)
            and corpus["asks"][0].as_py()
            and not corpus["_left"][0].as_py()
        ):
            tables = [
                side.select([*columns, "packed"])
                for side in (queries, corpus)
                if len(side)
            ]
            queries = pa.concat_tables(tables, promote_options="default")
        query_vectors = unpack(queries["packed"], dimension)
        corpus_vectors = unpack(corpus["packed"], dimension).astype(np.float64)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for chunk, indices in (shortlists or _all_candidates)(
            query_vectors, corpus_vectors, k
        ):
            candidates = (
                corpus_vectors
                if len(indices) == len(corpus_vectors)
                else corpus_vectors[indices]
            )
            scores = similarity(query_vectors[chunk].astype(np.float64), candidates)
            query_idx, match_idx = top_k_indices(scores, k)
            hits.append(
                (
                    chunk.start + query_idx,
                    indices[match_idx],
                    scores[query_idx, match_idx],
                )
            )
        query_idx, match_idx, scores = map(np.concatenate, zip(*hits))
        matches = queries.select(columns).take(query_idx)
        matches = matches.append_column("neighbour_id", corpus["id"].take(match_idx))
        return matches.append_column("score", pa.array(scores))

    schema = f"{passthrough.toDDL().replace(' NOT NULL', '')}, neighbour_id bigint, score double"
    left = assign_blocks(visitors, "left_blocks")
    right = assign_blocks(residents, "right_blocks")
    if mutual:
        left = left.unionByName(
            assign_blocks(residents, "left_blocks").where("right_blocks > 1")
        )
        right = right.withColumn("asks", expr("right_blocks = 1"))
    return compare_blocks(left, right, ["cell"], search_block, schema)


def _all_candidates(
    asking: np.ndarray, living: np.ndarray, _: int
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(1, _SCORES_PER_STEP // max(len(living), 1))
    indices = np.arange(len(living))
    for start in range(0, len(asking), batch_size):
        yield slice(start, start + batch_size), indices


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` finite scores, leftmost on ties."""
    keys = score_keys(scores)
    rows = np.arange(len(scores))
    indices = [np.empty((2, 0), np.int64)]
    for _ in range(min(k, scores.shape[1])):
        best = keys.argmax(axis=1)
        indices.append(np.stack([rows, best])[:, keys[rows, best] > -np.inf])
        keys[rows, best] = -np.inf
    return tuple(np.hstack(indices))


class RecallAudit:
    """Estimates recall against the exact ``k`` neighbours of up to ``audited`` random points."""

    def __init__(
        self,
        points: DataFrame,
        num_points: int,
        similarity: SimilarityFn,
        k: int,
        dimension: int,
        audited: int = AUDITED_POINTS,
    ):
        sample = sample_points(points, num_points, audited, seed=-1)
        vectors = to_vectors(unpack(sample["packed"], dimension))
        self.queries = points.sparkSession.createDataFrame(
            pa.table({"query_id": sample["id"], "vector": vectors})
        )
        exact_neighbours = nearest_rows(
            points,
            self.queries,
            key=["id"],
            vector="packed",
            measures={
                "score": Measure(lambda left, right, _: similarity(left, right), True)
            },
            k=k + 1,
            dimension=dimension,
        )
        aggregations = F.min("score").alias("bar"), collect_list("id").alias("nearest")
        self._bars = materialize(
            exact_neighbours.groupBy("query_id").agg(*aggregations)
        )
        self._due = min(k, num_points - 1)
        self._points = points
        self._drawn = sample
        self._dimension = dimension

    @cached_property
    def _true_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The query index and neighbour vector of each ground-truth pair."""
        pairs = self._bars.selectExpr("query_id", "explode(nearest) AS id").where(
            "id != query_id"
        )
        neighbours = self._points.join(pairs, "id").toArrow()
        query_indices = pc.index_in(
            neighbours["query_id"], self._drawn["id"].combine_chunks()
        )
        return query_indices.to_numpy(), unpack(neighbours["packed"], self._dimension)

    def recall_within(self, tree: CellTree, centroids: np.ndarray) -> float:
        """Estimate ``least_recall`` for a full search of the probed cells without running it."""
        if self._due < 1 or len(centroids) <= tree.probes:
            return 1.0
        query_indices, neighbours = self._true_neighbours
        query_vectors = unpack(self._drawn["packed"], self._dimension)
        probed = nearest_centroids(tree.space(query_vectors), centroids, tree.probes)
        is_hit = (
            probed[query_indices]
            == nearest_centroids(tree.space(neighbours), centroids)
        ).any(axis=1)
        return _mean_lower_bound(
            pd.Series(is_hit).groupby(query_indices).mean().to_numpy()
        )

    def least_recall(self, hits: DataFrame) -> float:
        """Return the mean recall of the sampled points minus two standard errors.

        A hit counts if it scores at least as high as the true ``k``-th neighbour. Tied neighbours
        are therefore interchangeable, but only those actually returned are counted.
        """
        if self._due < 1:
            return 1.0
        audited = hits.join(self._bars, expr("id = query_id"))
        correct = (
            audited.where("id != neighbour_id AND score >= bar - 1e-9")
            .groupBy("id")
            .count()
        )
        recalls = np.zeros(self._bars.count())
        counts = [row["count"] for row in correct.collect()]
        recalls[: len(counts)] = np.minimum(counts, self._due) / self._due
        return _mean_lower_bound(recalls)


def _mean_lower_bound(recalls: np.ndarray) -> float:
    return recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
