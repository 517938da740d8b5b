"""Hierarchical Navigable Small World (HNSW) index for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes arrive in random order, so each layer is simply a prefix of
the one below it, and all adjacency lists fit in one flat array. Searches and insertions are both
batched so that they can be vectorized, with one matrix row per query.
"""

from __future__ import annotations

import numpy as np

from depotlens.llm.texts import expand_counts

NO_NODE = -1
_SEARCH_BATCH_SIZE = 64
_EXPANSIONS_PER_STEP = 6
_UPPER_LAYER_BEAM_WIDTH = 12
_MAX_INSERT_BATCH_SIZE = 512


def split_layers(
    neighbours: np.ndarray, num_nodes: int, links: int
) -> list[np.ndarray]:
    """Split the flat array into per-layer views, bottom layer first, with one row per node."""
    shapes = _layer_shapes(num_nodes, links)
    ends = np.cumsum([rows * width for rows, width in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(neighbours, ends), shapes)
    ]


def build(vectors: np.ndarray, links: int, beam: int) -> np.ndarray:
    """Build the flat adjacency array: ``2 * links`` slots per node in layer 0, ``links`` above."""
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    num_slots = sum(rows * width for rows, width in _layer_shapes(len(vectors), links))
    neighbours = np.full(num_slots, NO_NODE, np.int32)
    layers = split_layers(neighbours, len(vectors), links)
    inserted = 1
    while inserted < len(vectors):
        batch = np.arange(
            inserted,
            min(2 * inserted, inserted + _MAX_INSERT_BATCH_SIZE, len(vectors)),
            dtype=np.int32,
        )
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            new_nodes = batch[batch < len(layer)]
            beam_width = beam if len(new_nodes) else _UPPER_LAYER_BEAM_WIDTH
            nearest = _search_layer(
                vectors, layer[:inserted], vectors[batch], nearest, beam_width
            )
            if len(new_nodes):
                _insert_nodes(vectors, layer, new_nodes, nearest[: len(new_nodes)])
        inserted += len(batch)
    return neighbours


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found per query, nearest first, padded with ``NO_NODE``."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for layer in reversed(layers[1:]):
        entry_points = _search_layer(
            vectors, layer, queries, entry_points, _UPPER_LAYER_BEAM_WIDTH
        )
    return _search_layer(vectors, layers[0], queries, entry_points, beam)


def held_out_recall(
    vectors: np.ndarray, layers: list[np.ndarray], num_queries: int, k: int, beam: int
) -> float:
    """Estimate recall@k by holding out the last ``num_queries`` nodes as queries.

    At most an eighth of the nodes are held out. Their incoming edges are removed first: a query
    that reached its own node would get direct access to its neighbours, inflating recall.
    """
    num_indexed = len(vectors) - min(num_queries, len(vectors) // 8)
    if num_indexed == len(vectors):
        return 1.0
    k = min(k, num_indexed)
    layers = [np.where(layer < num_indexed, layer, NO_NODE) for layer in layers]
    recalls = []
    for query, retrieved in zip(
        vectors[num_indexed:], search(vectors, layers, vectors[num_indexed:], beam)
    ):
        scores = vectors[:num_indexed] @ query
        hits = scores[retrieved[retrieved != NO_NODE]] >= np.partition(scores, -k)[-k]
        recalls.append(min(hits.sum() / k, 1))
    return float(np.mean(recalls))


def _layer_shapes(num_nodes: int, links: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * links)]
    while (num_nodes := num_nodes // links) > 1:
        shapes.append((num_nodes, links))
    return shapes


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    split_points = range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
    batches = zip(np.split(queries, split_points), np.split(entry_points, split_points))
    return np.vstack([_beam_search(vectors, layer, *batch, beam) for batch in batches])


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Expand the best open (unexpanded) nodes in each query's beam until none remain."""
    result = nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, vectors.dtype)
    is_open = np.zeros(nodes.shape, bool)
    # The extra column is a sentinel slot for NO_NODE.
    visited = np.zeros((len(queries), len(layer) + 1), np.uint16)
    visited[:, NO_NODE] = 1
    active = np.arange(len(queries))
    while len(active):
        # Deduplicate candidates: each occurrence writes a unique tag, and only the last is kept.
        slots = candidates + visited.shape[1] * active[:, None]
        tags = np.arange(candidates.shape[1]) + 1
        unvisited = visited.take(slots) == 0
        visited.put(slots, tags)
        candidates = np.where(
            unvisited & (visited.take(slots) == tags), candidates, NO_NODE
        )

        scores = np.hstack([scores, _score_nodes(vectors, queries[active], candidates)])
        top_indices = _to_flat_indices(np.argsort(-scores, axis=1), beam)
        nodes = np.hstack([nodes, candidates]).take(top_indices)
        scores = scores.take(top_indices)
        is_open = np.hstack([is_open, candidates != NO_NODE]).take(top_indices)
        result[active] = nodes

        has_open = is_open.any(axis=1)
        active = active[has_open]
        nodes = nodes[has_open]
        scores = scores[has_open]
        is_open = is_open[has_open]
        to_expand = _to_flat_indices(
            np.argsort(~is_open, axis=1, kind="stable"), _EXPANSIONS_PER_STEP
        )
        candidates = np.where(
            is_open.take(to_expand)[..., None], layer[nodes.take(to_expand)], NO_NODE
        )
        candidates = candidates.reshape(
            len(active), to_expand.shape[1] * layer.shape[1]
        )
        is_open.put(to_expand, False)
    return result


def _insert_nodes(
    vectors: np.ndarray, layer: np.ndarray, batch: np.ndarray, nearest: np.ndarray
) -> None:
    """Link new nodes to their best neighbours in ``nearest`` and ``batch``; add reverse edges."""
    pairwise_scores = vectors[batch] @ vectors[batch].T
    np.fill_diagonal(pairwise_scores, -np.inf)
    scores = np.hstack(
        [_score_nodes(vectors, vectors[batch], nearest), pairwise_scores]
    )
    top_indices = _to_flat_indices(np.argsort(-scores, axis=1), nearest.shape[1])
    candidates = np.hstack(
        [nearest, np.broadcast_to(batch, pairwise_scores.shape)]
    ).take(top_indices)
    candidates[np.isinf(scores.take(top_indices))] = NO_NODE
    max_degree = layer.shape[1]
    layer[batch] = selected = _select(vectors, batch, candidates, max_degree)

    sources = np.repeat(batch, max_degree)
    targets = selected.ravel()
    by_target = np.lexsort(
        (-_score_nodes(vectors, vectors[batch], selected).ravel(), targets)
    )
    by_target = by_target[targets[by_target] != NO_NODE]
    targets, counts = np.unique(targets[by_target], return_counts=True)
    rows, columns = expand_counts(counts)
    incoming = np.full((len(targets), min(counts.max(), max_degree)), NO_NODE, np.int32)
    incoming[rows[columns < max_degree], columns[columns < max_degree]] = sources[
        by_target
    ][columns < max_degree]
    layer[targets] = _select(
        vectors, targets, np.hstack([layer[targets], incoming]), max_degree
    )


def _select(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select each node's nearest candidates using the HNSW diversity heuristic.

    A candidate is deprioritized if it is closer to an already selected neighbour than to the node.
    This favours edges that point in different directions, which keeps clusters connected.
    """
    if len(nodes) > _MAX_INSERT_BATCH_SIZE:
        halves = zip(np.array_split(nodes, 2), np.array_split(candidates, 2))
        return np.vstack([_select(vectors, *half, max_degree) for half in halves])
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    scores = _score_nodes(vectors, vectors[nodes], candidates)
    by_score = _to_flat_indices(
        np.argsort(-scores, axis=1), (candidates != NO_NODE).sum(axis=1).max()
    )
    candidates = candidates.take(by_score)
    scores = scores.take(by_score)
    points = vectors.take(candidates, axis=0)
    dominates = (
        points @ np.ascontiguousarray(points.transpose(0, 2, 1)) > scores[:, None, :]
    )
    is_diverse = candidates != NO_NODE
    for rank in range(candidates.shape[1]):
        is_diverse[:, rank + 1 :] &= ~(
            is_diverse[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    selected = candidates.take(
        _to_flat_indices(np.argsort(~is_diverse, axis=1, kind="stable"), max_degree)
    )
    return np.pad(
        selected, ((0, 0), (0, max_degree - selected.shape[1])), constant_values=NO_NODE
    )


def _score_nodes(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    scores = (vectors.take(nodes, axis=0) @ queries[..., None])[..., 0]
    scores[nodes == NO_NODE] = -np.inf
    return scores


def _to_flat_indices(order: np.ndarray, count: int) -> np.ndarray:
    """Convert the first ``count`` columns of a row-wise ``argsort`` to flat ``take`` indices."""
    return order[:, :count] + order.shape[1] * np.arange(len(order))[:, None]
