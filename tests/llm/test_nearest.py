from __future__ import annotations

import math

import numpy as np
import pytest

from depotlens.llm import small_world
from depotlens.llm.nearest import GraphIndex, GraphSettings
from depotlens.llm.queries import nearest_embeddings, read_corpus
from depotlens.sources.stored import get_output_table
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            i: np.dot(vectors[query_id], v) for i, v in vectors.items() if i != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def generate_vectors(distribution, count, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 32))
    if distribution == "clustered":
        vectors = vectors[rng.integers(0, 30, count)] + 0.2 * vectors
    if distribution == "crowded":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    if distribution == "uneven lengths":
        vectors *= rng.lognormal(size=(count, 1))
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("kind", ["uniform", "clustered", "crowded", "uneven lengths"])
def test_narrow_beam_search_has_high_recall(kind):
    vectors = generate_vectors(kind, 3000)
    layers = small_world.split_layers(
        small_world.build(vectors, 16, 64), len(vectors), 16
    )
    actual = small_world.search(vectors, layers, vectors[::20], 96)[:, :20]
    ground_truth = np.argsort(-vectors[::20] @ vectors.T, axis=1)[:, :20]
    assert [layer.shape for layer in layers] == [(3000, 32), (187, 16), (11, 16)]
    assert (
        np.mean(
            [np.isin(true_ids, hits) for true_ids, hits in zip(ground_truth, actual)]
        )
        >= 0.93
    )


def test_search_merges_top_k_across_shards_and_blocks(strained, tmp_path):
    vectors = dict(enumerate(generate_vectors("uniform", 1200)))
    df = table(strained, list(vectors.items()), VECTOR_SCHEMA)
    GraphIndex.build(df, GraphSettings(shard_size=500, search_beam=24), str(tmp_path))
    index = GraphIndex(get_output_table(strained, str(tmp_path), "graph_index"))
    queries = df.filter("vec_id % 20 = 0")
    actual = index.search(queries, 10, block_size=25).collect()
    ground_truth = {
        (q, i): score
        for q, _, i, score in brute_force_knn(vectors, range(0, 1200, 20), 10)
    }
    recall = np.mean([(row.query_id, row.vec_id) in ground_truth for row in actual])
    assert len(actual) == len(ground_truth) and recall >= 0.95
    assert index.recall(queries, 10) == pytest.approx(recall)
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )


def test_held_out_recall_estimates_recall_on_unseen_queries():
    vectors = generate_vectors("uniform", 3000)
    queries = generate_vectors("uniform", 300, seed=1)
    layers = small_world.split_layers(
        small_world.build(vectors, 4, 16), len(vectors), 4
    )
    actual = small_world.search(vectors, layers, queries, 24)[:, :20]
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    recall = np.mean(
        [np.isin(true_ids, hits) for true_ids, hits in zip(ground_truth, actual)]
    )
    estimated_recall = small_world.held_out_recall(vectors, layers, 128, 20, 24)
    assert recall < 0.8 and estimated_recall == pytest.approx(recall, abs=0.06)


@pytest.mark.parametrize(("links", "is_walked"), [(8, True), (2, False)])
def test_shard_meets_recall_target_when_initial_beam_is_too_narrow(
    spark, links, is_walked
):
    df = table(spark, list(enumerate(generate_vectors("uniform", 2000))), VECTOR_SCHEMA)
    queries = table(
        spark,
        list(enumerate(generate_vectors("uniform", 100, seed=1), 5000)),
        VECTOR_SCHEMA,
    )
    index = GraphIndex.build(df, GraphSettings(links=links, search_beam=21))
    (shard,) = index.shards().collect()
    assert shard.recall >= 0.95 and (shard.beam is not None) == is_walked
    assert index.recall(queries, 20, beam=21) < 0.9 < index.recall(queries, 20)


def test_shard_size_scales_with_index_up_to_task_limits():
    settings = GraphSettings()
    shard_counts = [settings.shards_for(n, 64 * n) for n in (0, 1 << 16, 1 << 20)]
    assert shard_counts == [1, 4, 16]
    for dimension in (2, 64, 4096):
        shard_size = 10**10 / settings.shards_for(10**10, dimension * 10**10)
        assert (
            shard_size <= settings.shard_size
            and shard_size * dimension <= settings.shard_values
        )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(strained):
    valid = {n: [1.0, 2.0] for n in range(300)} | {-n: [3.0, n] for n in range(1, 30)}
    valid |= {1000: [1.0, 0.0], 1001: [-4.0, -0.5]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0] * 3,
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 2000),
        (None, [9.0, 9.0]),
        (5, [1.0, 2.0]),
    ]
    rows = with_conflicting_columns(table(strained, rows, VECTOR_SCHEMA))
    actual = (
        GraphIndex.build(rows, GraphSettings(shard_size=200)).search(rows, 5).collect()
    )
    assert sorted(map(tuple, actual)) == sorted(brute_force_knn(valid, valid, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_neighbours_when_k_exceeds_index_size(spark, count):
    vectors = {n: [n + 1.0, -1.0] for n in range(count)}
    df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    actual = GraphIndex.build(df).search(df, 20).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_knn(vectors, vectors, 20))


def test_corpus_search_has_high_recall(spark, medium_feeds):
    rows = read_corpus(spark, medium_feeds, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    ground_truth = {
        hit[:3]
        for hit in brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    }
    actual = {row[:3] for row in nearest_embeddings(spark, medium_feeds).collect()}
    assert len(actual) == len(ground_truth) and len(
        actual & ground_truth
    ) >= 0.95 * len(ground_truth)
