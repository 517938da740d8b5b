"""Exact vector search, for one query or for many in a single scan.

A vector is *usable* if it has the right number of finite elements and they are not all zero.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from depotlens.functions import matrices
from depotlens.functions.ordering import ascending, descending, score_key, score_keys
from depotlens.functions.vectors import HybridWeights, distance_to, is_usable
from depotlens.operators.joins import compare_blocks
from depotlens.operators.partitioning import salt_bucket
from depotlens.operators.ranking import top_k, top_k_per_group

# Up to this many queries are sent to every task. More are shuffled to the rows in blocks.
MAX_BROADCAST_QUERIES = 4096
_ROWS_PER_BLOCK = 50_000
_SCORES_PER_STEP = 1 << 20

Batches = Iterable[pa.RecordBatch]
QueryTask = Callable[[np.ndarray, np.ndarray, Batches], Batches]


@dataclass(frozen=True)
class Measure:
    """A way to rank rows.

    ``score`` maps the queries, the rows' vectors and the rows themselves to one line of scores
    per query. NaN keeps a row out of the ranking.
    """

    score: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], np.ndarray]
    larger_is_better: bool = False


def distance_measure(metric: str) -> Measure:
    distances = matrices.DISTANCES[metric]
    return Measure(lambda queries, vectors, rows: distances(queries, vectors))


def similarity_measure() -> Measure:
    similarities = matrices.cosine_similarities
    return Measure(lambda queries, vectors, rows: similarities(queries, vectors), True)


def hybrid_measure(value: str, blend: HybridWeights) -> Measure:
    """Cosine similarity blended with the numeric column ``value``."""
    similarities = matrices.cosine_similarities

    def score(
        queries: np.ndarray, vectors: np.ndarray, rows: pa.RecordBatch
    ) -> np.ndarray:
        values = rows[value].cast(pa.float64()).to_numpy(zero_copy_only=False)
        return blend.of(similarities(queries, vectors), values)

    return Measure(score, True)


def semantic_search(
    rows: DataFrame,
    query: Sequence[float] | None,
    *,
    key: str,
    vector: str,
    metric: str,
    k: int,
    dimension: int,
) -> DataFrame:
    """The ``k`` rows nearest to one vector, with their ``distance``. Null distances come last."""
    scored = rows.withColumn("distance", distance_to(vector, query, metric, dimension))
    return top_k(scored.drop(vector), ascending(score_key("distance"), key), k)


def hybrid_search(
    rows: DataFrame,
    query: Sequence[float] | None,
    *,
    key: str,
    vector: str,
    value: str,
    k: int,
    dimension: int,
    blend: HybridWeights = HybridWeights(),
) -> DataFrame:
    """The ``k`` rows with the largest ``hybrid_score``. Null scores come first, as in any sort."""
    similarity = 1 - distance_to(vector, query, "cosine", dimension)
    scored = rows.withColumn(
        "hybrid_score", blend.of(similarity, col(value).cast("double"))
    )
    return top_k(scored.drop(vector), descending(score_key("hybrid_score"), key), k)


def nearest_rows(
    rows: DataFrame,
    queries: DataFrame,
    *,
    key: Sequence[str],
    vector: str,
    measures: Mapping[str, Measure],
    k: int,
    dimension: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """For each query and measure, the ``k`` best rows with distinct keys and usable vectors.

    ``queries`` has an id and a vector. The result has that id, ``ranked_by`` (the measure),
    ``hit_rank``, the row's columns without its vector, and a column for each measure's score.
    Ties go to the smaller key, and of rows that share a key the best one stands for all.

    Each task scores its rows as a matrix and hands on only its own best, so the table is read
    once and never shuffled. Those hits are spread by key and cut again before a query's meet.
    """
    query_id = queries.columns[0]
    carried = [column for column in rows.schema if column.name != vector]
    schema = ", ".join(
        [f"{query_id} bigint", "ranked_by string", "_order double"]
        + [f"{column.name} {column.dataType.simpleString()}" for column in carried]
        + [f"{name} double" for name in measures]
    )
    group = [query_id, "ranked_by"]

    def best_of_task(ids: np.ndarray, targets: np.ndarray, batches: Batches) -> Batches:
        shortlists = {name: _TopKAccumulator(len(ids), key, k) for name in measures}
        for batch, vectors in _usable_rows(batches, vector, dimension, len(ids)):
            scores = {
                name: way.score(targets, vectors, batch)
                for name, way in measures.items()
            }
            for name, way in measures.items():
                order = score_keys(
                    -scores[name] if way.larger_is_better else scores[name]
                )
                shortlists[name].offer(order, batch, scores)
        for name, shortlist in shortlists.items():
            if shortlist.hits is not None:
                hits = shortlist.hits.set_column(
                    0, query_id, pc.take(ids, shortlist.hits[0])
                )
                yield from hits.add_column(
                    1, "ranked_by", pa.repeat(name, len(hits))
                ).to_batches()

    hits = scan_with_queries(
        rows, queries, best_of_task, schema, dimension, max_broadcast
    )
    best_per_key = top_k_per_group(hits, [*group, *key], ascending("_order"), 1)
    ranked = top_k_per_group(
        best_per_key, group, ascending("_order", *key), k, "hit_rank"
    )
    return ranked.select(
        *group, "hit_rank", *(column.name for column in carried), *measures
    )


def nearest_query(
    rows: DataFrame,
    queries: DataFrame,
    *,
    key: str,
    vector: str,
    dimension: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """For each key the id of the query with the largest cosine ``similarity``.

    Ties go to the smaller id. Both are null if the row's vector, or every query's, is unusable.
    """
    query_id = queries.columns[0]

    def route(ids: np.ndarray, targets: np.ndarray, batches: Batches) -> Batches:
        for batch in _split_batches(batches, len(ids)):
            best = np.zeros(len(batch), np.int64)
            similarity = np.full(len(batch), np.nan)
            if len(ids):
                vectors = matrices.to_matrix(batch[vector], dimension)
                scores = matrices.cosine_similarities(vectors, targets)
                winners = score_keys(scores).argmax(axis=1)
                best = ids[winners]
                similarity = scores[np.arange(len(batch)), winners]
            found = [
                pa.array(best, mask=np.isnan(similarity)),
                matrices.to_doubles(similarity),
            ]
            yield pa.record_batch([batch[key], *found], [key, query_id, "similarity"])

    schema = f"{key} bigint, {query_id} bigint, similarity double"
    narrow = rows.select(key, vector)
    routed = scan_with_queries(narrow, queries, route, schema, dimension, max_broadcast)
    return top_k_per_group(
        routed, [key], ascending(score_key("-similarity"), query_id), 1
    )


def scan_with_queries(
    rows: DataFrame,
    queries: DataFrame,
    task: QueryTask,
    schema: str,
    dimension: int,
    max_broadcast: int,
) -> DataFrame:
    """Run ``task(ids, vectors, batches of rows)`` so that each row meets each usable query once."""
    queries = usable_queries(queries, dimension)
    few = take_queries(queries, dimension, max_broadcast)
    if few is not None:
        return rows.mapInArrow(lambda batches: task(*few, batches), schema)

    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def compare(some_queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        some_queries = some_queries.sort_by("id")
        targets = matrices.to_matrix(some_queries["vector"].combine_chunks(), dimension)
        batches = some_rows.drop_columns(["_left", "_right"]).to_batches()
        results = task(some_queries["id"].to_numpy(), targets, batches)
        return pa.Table.from_batches(
            (batch.cast(arrow_schema) for batch in results), arrow_schema
        )

    blocks = {
        "left_blocks": lit(math.ceil(queries.count() / max_broadcast)),
        "right_blocks": lit(rows.count() // _ROWS_PER_BLOCK + 1),
    }
    left = queries.withColumns(blocks).withColumn(
        "block", salt_bucket(["id"], "left_blocks")
    )
    # Copies of a row would all fall into one block.
    right = rows.distinct().withColumns(blocks)
    right = right.withColumn("block", salt_bucket(rows.columns, "right_blocks"))
    return compare_blocks(left, right, [], compare, schema)


def usable_queries(queries: DataFrame, dimension: int) -> DataFrame:
    return queries.toDF("id", "vector").where(is_usable("vector", dimension))


def take_queries(
    queries: DataFrame, dimension: int, limit: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """The ids in ascending order and their vectors, or None if there are more than ``limit``."""
    taken = sorted(queries.take(limit + 1))
    if len(taken) > limit:
        return None
    ids = np.array([query.id for query in taken], np.int64)
    return ids, np.array([query.vector for query in taken]).reshape(-1, dimension)


class _TopKAccumulator:
    """The best ``k`` keys per query among the rows that a task has seen so far."""

    def __init__(self, queries: int, key: Sequence[str], k: int):
        self.hits: pa.Table | None = None
        self._bar = np.full(queries, np.inf)
        self._key, self._k = list(key), k

    def offer(
        self, order: np.ndarray, rows: pa.RecordBatch, scores: Mapping[str, np.ndarray]
    ):
        """Take in a batch, where a smaller ``order[query, row]`` is better."""
        repeated = rows.select(self._key).to_pandas().duplicated().to_numpy()
        distinct = np.compress(~repeated, order, axis=1)
        if distinct.shape[1] >= self._k:
            distinct.partition(self._k - 1, axis=1)
            self._bar = np.fmin(self._bar, distinct[:, self._k - 1])
        query, row = np.nonzero(order <= self._bar[:, None])
        offered = pa.table(
            {"_query": query, "_order": order[query, row]}
            | {name: rows[name].take(row) for name in rows.column_names}
            | {name: values[query, row] for name, values in scores.items()}
        )
        hits = offered if self.hits is None else pa.concat_tables([self.hits, offered])
        places = hits.select(["_query", "_order", *self._key]).to_pandas()
        places = places.sort_values(list(places.columns)).drop_duplicates(
            ["_query", *self._key]
        )
        self.hits = hits.take(
            places.groupby("_query").head(self._k).index.to_numpy(np.int64)
        )


def _split_batches(batches: Batches, queries: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the matrix of scores stays small however many queries there are."""
    size = _SCORES_PER_STEP // max(queries, 1)
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _usable_rows(
    batches: Batches, vector: str, dimension: int, queries: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in _split_batches(batches, queries):
        vectors = matrices.to_matrix(batch[vector], dimension)
        usable = matrices.squared_lengths(vectors) > 0
        yield batch.drop_columns(vector).filter(usable), vectors[usable]
