"""Approximate k-nearest-neighbour self-join that avoids an all-pairs comparison.

Each point is compared only with the points in its few nearest cells. Before any vector is
shuffled, the cell size is increased until the estimated recall on an audit sample meets the
target, so one pass is usually enough. If the measured recall still falls short, the search is
repeated with new, larger cells and merged with the previous hits. The last possible pass is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from depotlens.functions.matrices import cosine_similarities, unit_rows
from depotlens.functions.ordering import ascending, score_key
from depotlens.operators.cells import (
    AUDITED_POINTS,
    RECALL,
    CellTree,
    RecallAudit,
    build_cells,
    knn_join_in_cells,
)
from depotlens.operators.ranking import top_k_per_group
from depotlens.sources.workspace import (
    delete_materialized,
    materialize,
    materialize_with_cleanup,
)

_PROBES = 3
_CANDIDATE_BATCH_SIZE = 96
_HITS_PER_TASK = 500_000


def find_similar_points(
    points: DataFrame,
    k: int,
    dimension: int,
    *,
    recall: float = RECALL,
    audited: int = AUDITED_POINTS,
    cell_size: int = 400,
    fan_out: int = 2048,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each point.

    Returns ``id``, ``hit_rank``, ``neighbour_id`` and the exact cosine ``similarity``. Every point
    gets ``k`` neighbours if that many exist. The search repeats until the recall measured on
    ``audited`` randomly sampled points reaches ``recall``.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall is a share between 0 and 1")
    points = materialize(points)
    count = points.count()
    audit = RecallAudit(points, count, cosine_similarities, k, dimension, audited)
    # Ties go to the smaller id, so only the first k + 1 identical vectors can be neighbours.
    sample_size = max(32, 4 * (k + 1))
    tree = CellTree(
        dimension,
        unit_rows,
        cell_size,
        fan_out,
        _PROBES,
        k + 1,
        sample_size,
        roomy=True,
    )
    cores = points.sparkSession.sparkContext.defaultParallelism
    ranking_tasks = max(count * _PROBES * (k + 1) // _HITS_PER_TASK, cores)

    def search(
        tree: CellTree, centroids: np.ndarray, prev_hits: DataFrame | None
    ) -> DataFrame:
        assignments, sizes = build_cells(tree, points, count, centroids)
        sides = (
            assignments.filter(side).drop("resides")
            for side in ("NOT resides", "resides")
        )
        options = {
            "mutual": True,
            "capacity": tree.capacity,
            "shortlists": _prune_candidates,
        }
        pairs = knn_join_in_cells(
            *sides, sizes, cosine_similarities, k + 1, dimension, **options
        )
        pairs = (
            pairs
            if prev_hits is None
            else pairs.unionByName(prev_hits.drop("hit_rank"))
        )
        # A point's hits come from different tasks, so a map-side top-k would not drop any rows.
        pairs = pairs.filter("id != neighbour_id").repartition(ranking_tasks, "id")
        order_by = ascending(score_key("-score"), "neighbour_id")
        distinct_pairs = pairs.dropDuplicates(["id", "neighbour_id"])
        return top_k_per_group(distinct_pairs, ["id"], order_by, k, "hit_rank")

    hits = None
    while hits is None or audit.least_recall(hits) < recall:
        while (
            audit.recall_within(tree, centroids := tree.first_centres(points, count))
            < recall
        ):
            tree = _double_cell_size(tree, max(tree.cell_size, count // tree.fan_out))
        hits, prev_hits = (
            materialize_with_cleanup(partial(search, tree, centroids, hits)),
            hits,
        )
        delete_materialized(prev_hits)
        tree = _double_cell_size(tree, tree.cell_size)
    delete_materialized(points)
    return hits.selectExpr("id", "hit_rank", "neighbour_id", "score AS similarity")


def _double_cell_size(tree: CellTree, cell_size: int) -> CellTree:
    return replace(tree, cell_size=2 * cell_size, seed=tree.seed + 1)


def _prune_candidates(
    asking: np.ndarray, living: np.ndarray, k: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of the queries (``asking``) with its candidates' indices in ``living``.

    Scores are computed in float32, so a candidate is pruned only if it scores below ``k`` others
    by more than the rounding error.
    """
    candidates_f32 = unit_rows(living).astype(np.float32).T
    tolerance = 2 * (living.shape[1] + 2) * np.finfo(np.float32).eps
    # The maximum scores of any k candidate groups give a lower bound on the k-th best score.
    num_groups = 32 * k
    num_grouped = len(living) // num_groups * num_groups
    for start in range(0, len(asking), _CANDIDATE_BATCH_SIZE):
        query_slice = slice(start, start + _CANDIDATE_BATCH_SIZE)
        if not num_grouped:
            yield query_slice, np.arange(len(living))
            continue
        scores = unit_rows(asking[query_slice]).astype(np.float32) @ candidates_f32
        group_max = (
            scores[:, :num_grouped].reshape(len(scores), -1, num_groups).max(axis=1)
        )
        thresholds = np.partition(group_max, -k)[:, -k, None] - tolerance
        yield query_slice, np.flatnonzero((scores >= thresholds).any(axis=0))
