"""Compare the approximate jobs against brute-force results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from depotlens.operators import cells, neighbours
from depotlens.operators.clustering import to_points
from depotlens.operators.vector_index import VectorIndex
from depotlens.plans import batch_search, deliveries, deliveries_sql, similarity
from depotlens.sources.feeds import read_table
from depotlens.sources.keyed import KeyedTable
from tests.compare import run_sql
from tests.feeds import make_rows, vector, write_feeds
from tests.plain import to_multiset, usable_vectors


def euclidean(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows - query, axis=1)


def negative_cosine(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return -(rows @ query) / np.linalg.norm(rows, axis=1) / np.linalg.norm(query)


def recall(hits, queries: dict, rows: dict, metric, k: int) -> float:
    """Assert that hit counts, ranks, ordering and scores are correct, then return recall@k."""
    hits_by_query = defaultdict(list)
    for query, rank, key, score in sorted(hits.collect()):
        hits_by_query[query].append(
            (rank, key, score if metric is euclidean else -score)
        )
    keys = list(rows)
    matrix = np.array(list(rows.values()))
    in_top_k = []
    assert hits_by_query.keys() <= queries.keys()
    for query, query_vector in queries.items():
        distances = dict(zip(keys, metric(query_vector, matrix).tolist()))
        if queries is rows:
            del distances[query]
        expected_count = min(k, len(distances))
        assert [rank for rank, _, _ in hits_by_query[query]] == list(
            range(1, expected_count + 1)
        )
        sort_keys = [
            (round(distances[key], 9), key) for _, key, _ in hits_by_query[query]
        ]
        assert sort_keys == sorted(set(sort_keys))
        assert all(
            abs(score - distances[key]) < 1e-10
            for _, key, score in hits_by_query[query]
        )
        kth_distance = (
            sorted(distances.values())[expected_count - 1] if expected_count else 0
        )
        in_top_k += [distances[key] <= kth_distance + 1e-10 for _, key in sort_keys]
    return np.mean(in_top_k) if in_top_k else 1.0


def report_recall(hits, data_dir: str) -> float:
    questions = usable_vectors(data_dir, "user_questions")
    return recall(
        hits, questions, usable_vectors(data_dir, "shipment_reports"), euclidean, 10
    )


def review_recall(hits, data_dir: str) -> float:
    reviews = usable_vectors(data_dir, "supplier_reviews")
    return recall(hits, reviews, reviews, negative_cosine, 5)


def read_review_points(spark, data_dir: str):
    reviews = read_table(spark, data_dir, "supplier_reviews")
    return to_points(reviews, "review_id", "supply_review_vector", 96)


def test_report_index_finds_nearest_neighbours_and_is_reused(
    spark, medium_feeds, tmp_path
):
    hits = similarity.approx_report_search(spark, medium_feeds, str(tmp_path))
    assert report_recall(hits, medium_feeds) >= 0.9

    index = VectorIndex(spark, f"{tmp_path}/report_index", 96)
    questions = batch_search.read_stored_questions(spark, medium_feeds)
    blockwise_hits = index.search(questions, 10, max_broadcast=16)
    assert to_multiset(blockwise_hits.drop("distance")) == to_multiset(
        hits.drop("distance")
    )
    assert report_recall(index.search(questions, 10, probes=1000), medium_feeds) == 1
    assert report_recall(index.search(questions, 10, probes=1), medium_feeds) < 0.9


def test_single_query_scans_small_fraction_of_index(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 96)).repeat(40, axis=0) + 0.3 * rng.normal(
        size=(12_000, 96)
    )
    data_dir = write_feeds(
        tmp_path,
        user_questions=make_rows("question_id question_vector", (1, vectors[0])),
        shipment_reports=make_rows(
            "report_id report_text_vector", *enumerate(vectors[1:])
        ),
    )
    similarity.approx_report_search(spark, data_dir, data_dir, cell_size=30)
    original_near, scans = KeyedTable.near, []
    monkeypatch.setattr(
        KeyedTable,
        "near",
        lambda *args: scans.append(original_near(*args)) or scans[-1],
    )
    hits = similarity.approx_report_search(spark, data_dir, data_dir, cell_size=30)
    assert report_recall(hits, data_dir) == 1
    assert 0 < sum(entries.count() for entries in scans) < 0.15 * len(vectors)


def test_duplicate_ties_do_not_inflate_recall_estimate(spark, tmp_path):
    """Each of 400 synthetic reviews appears six times and has fourteen noisy variants."""

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    rng = np.random.default_rng(0)
    originals = normalize(rng.normal(size=(400, 96)))
    variants = normalize(
        originals.repeat(14, axis=0) + 1.5 * normalize(rng.normal(size=(5600, 96)))
    )
    vectors = rng.permutation(
        np.vstack([originals.repeat(6, axis=0), variants])
    ).astype(np.float32)
    reviews = make_rows("review_id supply_review_vector", *enumerate(vectors))
    points = read_review_points(spark, write_feeds(tmp_path, supplier_reviews=reviews))
    hits = neighbours.find_similar_points(points, 5, 96, cell_size=160).toPandas()
    thresholds = np.concatenate(
        [np.sort(batch @ vectors.T)[:, -6] for batch in np.split(vectors, 8)]
    )
    assert len(hits) == 5 * len(vectors)
    assert np.mean(hits.similarity >= thresholds[hits.id] - 1e-6) >= 0.88


def test_report_index_handles_ties_and_invalid_vectors(strained, odd_feeds):
    assert (
        report_recall(similarity.approx_report_search(strained, odd_feeds), odd_feeds)
        >= 0.9
    )


@pytest.mark.parametrize("feeds", ["medium_feeds", "odd_feeds"])
def test_similar_review_search_has_high_recall(spark, feeds, request):
    data_dir = request.getfixturevalue(feeds)
    assert (
        review_recall(similarity.approx_similar_reviews(spark, data_dir), data_dir)
        >= 0.95
    )


def test_oversized_cells_are_split_and_compared_in_blocks(
    spark, medium_feeds, monkeypatch
):
    monkeypatch.setattr(cells, "_ROWS_PER_BLOCK", 150)
    points = read_review_points(spark, medium_feeds)
    hits = neighbours.find_similar_points(points, 5, 96, cell_size=30, fan_out=5)
    assert review_recall(hits, medium_feeds) >= 0.85


@pytest.mark.parametrize(
    "scales", [np.ones(300), np.linspace(1, 3, 300)], ids=["equal", "scaled"]
)
def test_recall_stays_high_with_one_third_duplicate_reviews(strained, tmp_path, scales):
    vectors = np.random.default_rng(0).normal(size=(900, 4))
    vectors[::3] = np.outer(scales, vectors[0])
    reviews = make_rows(
        "review_id supply_review_vector", *enumerate(vector(*v) for v in vectors)
    )
    data_dir = write_feeds(tmp_path, supplier_reviews=reviews)
    hits = neighbours.find_similar_points(
        read_review_points(strained, data_dir), 5, 96, cell_size=15
    )
    assert review_recall(hits, data_dir) >= 0.9


def test_review_and_report_searches_maintain_recall_on_unclustered_vectors(
    spark, tmp_path
):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(3030, 96)).tolist()))
    data_dir = write_feeds(
        tmp_path,
        user_questions=make_rows("question_id question_vector", *vectors[:30]),
        supplier_reviews=make_rows("review_id supply_review_vector", *vectors[30:1030]),
        shipment_reports=make_rows("report_id report_text_vector", *vectors[30:]),
    )
    hits = neighbours.find_similar_points(
        read_review_points(spark, data_dir), 5, 96, cell_size=80
    )
    assert review_recall(hits, data_dir) >= 0.9
    assert (
        report_recall(similarity.approx_report_search(spark, data_dir), data_dir) >= 0.9
    )


def test_cells_are_enlarged_before_any_vector_is_shuffled(spark, tmp_path, monkeypatch):
    vectors = enumerate(np.random.default_rng(0).normal(size=(1000, 96)).tolist())
    reviews = make_rows("review_id supply_review_vector", *vectors)
    data_dir = write_feeds(tmp_path, supplier_reviews=reviews)
    original_compare_blocks = cells.compare_blocks
    shuffled_row_counts = []

    def compare_blocks_spy(left, right, *args):
        shuffled_row_counts.append(left.count() + right.count())
        return original_compare_blocks(left, right, *args)

    monkeypatch.setattr(cells, "compare_blocks", compare_blocks_spy)
    hits = neighbours.find_similar_points(
        read_review_points(spark, data_dir), 5, 96, cell_size=40
    )
    assert review_recall(hits, data_dir) >= 0.9
    assert len(shuffled_row_counts) == 1
    assert shuffled_row_counts[0] <= 3 * len(reviews)


@pytest.mark.parametrize("block", [40, 120])
def test_splitting_cells_into_blocks_preserves_hits(
    spark, tmp_path, monkeypatch, block
):
    monkeypatch.setattr(cells, "_ROWS_PER_BLOCK", block)
    monkeypatch.setattr(cells, "_MAX_NUMBERS_PER_BLOCK", 0)
    vectors = enumerate(np.random.default_rng(0).normal(size=(250, 96)).tolist())
    reviews = make_rows("review_id supply_review_vector", *vectors)
    data_dir = write_feeds(tmp_path, supplier_reviews=reviews)
    hits = neighbours.find_similar_points(
        read_review_points(spark, data_dir), 5, 96, cell_size=100
    )
    assert review_recall(hits, data_dir) == 1


def test_pruning_keeps_candidates_indistinguishable_in_float32():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 96)).repeat(50, axis=0) + 1e-4 * rng.normal(
        size=(1000, 96)
    )
    for batch, candidates in neighbours._prune_candidates(vectors, vectors, 6):
        nearest = [
            np.argsort(negative_cosine(query, vectors))[:6] for query in vectors[batch]
        ]
        assert np.isin(nearest, candidates).all()
        assert len(candidates) <= 150


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_vectors_for_small_inputs(spark, tmp_path, count):
    vectors = [(key, vector(1, key)) for key in range(count)]
    data_dir = write_feeds(
        tmp_path,
        user_questions=make_rows("question_id question_vector", (1, vector(1))),
        supplier_reviews=make_rows("review_id supply_review_vector", *vectors),
        shipment_reports=make_rows("report_id report_text_vector", *vectors),
    )
    assert similarity.approx_similar_reviews(spark, data_dir).count() == count * (
        count - 1
    )
    assert similarity.approx_report_search(spark, data_dir).count() == count
    assert similarity.cluster_report_topics(spark, data_dir).count() == count


@pytest.mark.parametrize("feeds", ["medium_feeds", "odd_feeds"])
def test_topic_clusters_are_compact_stable_and_persisted(
    spark, feeds, request, tmp_path
):
    data_dir = request.getfixturevalue(feeds)
    result = similarity.cluster_report_topics(spark, data_dir, str(tmp_path))
    topics = result.toPandas()
    reports = usable_vectors(data_dir, "shipment_reports")
    assert sorted(topics.report_id) == sorted(reports)
    assert set(topics.topic) == set(range(8))

    vectors = np.array([reports[key] for key in topics.report_id])
    centroids = np.array(
        [vectors[topics.topic == topic].mean(axis=0) for topic in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(vectors)), topics.topic]
    np.testing.assert_allclose(topics.centre_distance, assigned_distances, atol=1e-10)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (assigned_distances**2).sum() <= 0.55 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    assert topics.groupby([v.tobytes() for v in vectors]).topic.nunique().max() == 1

    next_batch = {
        "shipment_reports": read_table(spark, data_dir, "shipment_reports").limit(20)
    }
    assignments = to_multiset(
        similarity.cluster_report_topics(spark, next_batch, str(tmp_path))
    )
    assert assignments and assignments <= to_multiset(result)


@pytest.mark.parametrize("feeds", ["medium_feeds", "odd_feeds"])
def test_delay_quantiles_are_observed_values_within_rank_error(spark, feeds, request):
    data_dir = request.getfixturevalue(feeds)
    exact = dict(
        zip(*run_sql(deliveries_sql.SORTED_DELAYS, data_dir).to_pydict().values())
    )
    estimates = deliveries.approx_delivery_delay_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == {
        key: len(exact[key]) for key in exact
    }
    for supplier, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, delay in enumerate(exact[supplier], 1) if delay == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


@pytest.mark.parametrize("feeds", ["medium_feeds", "odd_feeds"])
def test_item_type_reach_is_within_relative_tolerance(spark, feeds, request):
    data_dir = request.getfixturevalue(feeds)
    exact = run_sql(deliveries_sql.EXACT_ITEM_TYPE_REACH, data_dir).to_pylist()
    estimates = deliveries.approx_item_type_reach(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in estimates} == {
        row["item_type"]: pytest.approx((row["orders"], row["suppliers"]), rel=0.03)
        for row in exact
    }


def test_reach_estimates_are_independent_of_row_order_and_duplicates(spark, strained):
    def estimate_reach(session, transform) -> list:
        keys = session.range(0, 30_000, numPartitions=1)
        source = {
            "order_items": transform(
                keys.selectExpr("id AS order_id", "0L AS item_id")
            ),
            "purchase_orders": keys.selectExpr(
                "id AS order_id", "bigint(NULL) AS supplier_id"
            ),
            "supply_items": keys.selectExpr("id AS item_id", "'Power' AS item_type"),
        }
        return deliveries.approx_item_type_reach(session, source).collect()

    (baseline,) = estimate_reach(spark, lambda df: df)
    assert estimate_reach(strained, lambda df: df.union(df)) == [baseline]
    assert tuple(baseline) == ("Power", pytest.approx(30_000, rel=0.03), 0)
