"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned by id into bounded-size shards, so dense clusters and duplicate vectors
cannot cause skew. Each shard is stored as one row of flat arrays. Every query block searches every
shard's graph, and the top hits are merged across shards. Search cost scales with queries times
shards, so the shard count grows only as the square root of the vector count, until shards reach
the per-task size limit.

At build time, each shard measures its recall against brute force and increases its beam width
until it meets the target. Shards that cannot meet the target fall back to exact search.

A vector is skipped if it is null, empty or all zeros, has a null or non-finite component, or has a
null id. Rows are deduplicated by id, keeping the lexicographically greatest vector. Only vectors
of the same dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, size

from depotlens.llm import small_world
from depotlens.llm.texts import expand_counts, sizes_to_offsets
from depotlens.operators.joins import compare_blocks
from depotlens.operators.partitioning import salt_bucket
from depotlens.operators.ranking import top_k_per_group
from depotlens.sources.stored import StoredTable, get_output_table
from depotlens.sources.workspace import materialize

QUERIES_PER_BLOCK = 16_384

_QUERIES_PER_BATCH = 64
# Up to this many vectors use one shard. The shard count doubles as the vector count quadruples.
_INITIAL_SHARD_SIZE = 4096
# Once the beam exceeds this fraction of the nodes, graph search is no cheaper than brute force.
_MAX_BEAM_FRACTION = 1 / 8
_SHARD_SCHEMA = """shard int, dimension int, beam int, recall double, vectors array<double>,
    neighbours array<int>, vec_ids array<bigint>, id_offsets array<bigint>"""
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphSettings:
    """HNSW settings: shard size, links per node (doubled in the base layer) and beam widths.

    A shard holds at most roughly ``shard_size`` vectors and ``shard_values`` vector components.
    Each shard doubles ``search_beam`` until recall@``recall_at``, measured on ``probes`` of its
    nodes, reaches the ``recall`` target.
    """

    shard_size: int = 1 << 18
    shard_values: int = 1 << 23
    links: int = 16
    build_beam: int = 64
    search_beam: int = 192
    recall: float = 0.95
    recall_at: int = 20
    probes: int = 128
    seed: int = 0

    def shards_for(self, vectors: int, num_values: int) -> int:
        """Return the shard count for the given number of vectors and total vector components."""
        min_shards_for_memory = max(
            vectors / self.shard_size, num_values / self.shard_values
        )
        return math.ceil(
            max(math.sqrt(vectors / _INITIAL_SHARD_SIZE), min_shards_for_memory, 1)
        )


class GraphIndex:
    """Sharded HNSW index backed by a stored table."""

    def __init__(self, table: StoredTable):
        self._table = table

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        output: str | None = None,
    ) -> GraphIndex:
        """Index each valid ``embedding`` by ``vec_id``. Identical vectors in a shard share a node."""
        stats = vectors.selectExpr(
            "count(*)", "coalesce(sum(array_size(embedding)), 0)"
        )
        num_shards = settings.shards_for(*stats.first())
        graphs = (
            _prepare_vectors(vectors)
            .withColumn(
                "shard", salt_bucket(["vec_id", f"{settings.seed:d}"], num_shards)
            )
            .repartitionById(num_shards, "shard")
            .groupBy("shard", "dimension")
            .applyInArrow(lambda shard: _build_shard(shard, settings), _SHARD_SCHEMA)
        )
        table = get_output_table(vectors.sparkSession, output, "graph_index")
        table.replace(
            graphs, properties={"shards": num_shards, "settings": vars(settings)}
        )
        return cls(table)

    def shards(self) -> DataFrame:
        """Return each shard's ``beam`` and measured ``recall``. A null beam means exact search."""
        return self._table.read().select("shard", "dimension", "beam", "recall")

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None = None,
        block_size: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A query's own id is excluded. Scores are exact, and ties go to the smaller id. ``beam``
        overrides the per-shard beam widths. Returns no rows if the queries or the index are empty.
        """
        settings = GraphSettings(**self._table.properties()["settings"])

        def search_shard(
            shard: pa.Table, vectors: np.ndarray, points: np.ndarray
        ) -> np.ndarray:
            beam_width = beam or shard["beam"][0].as_py()
            if beam_width is None:
                return _scan(shard, vectors, points)
            neighbours = _column_to_array(shard, "neighbours")
            layers = small_world.split_layers(neighbours, len(vectors), settings.links)
            return small_world.search(vectors, layers, points, max(beam_width, k + 1))

        return self._best(queries, k, block_size, search_shard)

    def recall(self, queries: DataFrame, k: int, beam: int | None = None) -> float:
        """Compute the recall@k of ``search`` against brute-force ground truth."""
        ground_truth = self._best(queries, k, QUERIES_PER_BLOCK, _scan).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, k, beam), ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr(
            "coalesce(try_divide(count(rank), count(*)), 1D)"
        ).first()[0]

    def _best(
        self, queries: DataFrame, k: int, block_size: int, find_nodes: Callable
    ) -> DataFrame:
        queries = materialize(_prepare_vectors(queries))
        num_blocks = max(math.ceil(queries.count() / block_size), 1)
        block_counts = {
            "left_blocks": lit(self._table.properties()["shards"]),
            "right_blocks": lit(num_blocks),
        }

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return _HITS_SCHEMA.empty_table()
            points = _column_to_matrix(query_block, "embedding")
            vectors = _column_to_matrix(shard, "vectors")
            query_ids = query_block["vec_id"].to_numpy()
            boundaries = range(_QUERIES_PER_BATCH, len(query_ids), _QUERIES_PER_BATCH)
            return pa.concat_tables(
                _top_k_hits(
                    shard,
                    vectors,
                    batch_ids,
                    batch,
                    find_nodes(shard, vectors, batch),
                    k,
                )
                for batch_ids, batch in zip(
                    np.split(query_ids, boundaries), np.split(points, boundaries)
                )
            )

        hits = compare_blocks(
            self._table.read()
            .withColumnRenamed("shard", "block")
            .withColumns(block_counts),
            queries.withColumns(
                {"block": salt_bucket(["vec_id"], num_blocks), **block_counts}
            ),
            ["dimension"],
            search_block,
            "query_id bigint, vec_id bigint, score double",
        )
        top_hits = top_k_per_group(
            hits, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
        )
        return top_hits.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above all other values, so the infinity checks also filter out NaN.
    is_valid = """vec_id IS NOT NULL
        AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
        AND (array_max(embedding) > 0 OR array_min(embedding) < 0)
        AND NOT exists(embedding, x -> x IS NULL)"""
    return (
        vectors.filter(is_valid)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _column_to_array(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return (
        _column_to_array(table, column)
        .reshape(-1, table["dimension"][0].as_py())
        .astype(np.float64)
    )


def _build_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    table = table.sort_by("vec_id")
    unique_vectors, inverse = np.unique(
        _column_to_matrix(table, "embedding"), axis=0, return_inverse=True
    )
    node_ids = np.random.default_rng(settings.seed).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(node_ids)]
    row_to_node = node_ids[inverse.ravel()]
    neighbours = small_world.build(vectors, settings.links, settings.build_beam)
    beam, recall = _tune_beam_width(vectors, neighbours, settings)
    arrays = {
        "vectors": vectors.ravel(),
        "neighbours": neighbours,
        "vec_ids": table["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
        "id_offsets": sizes_to_offsets(np.bincount(row_to_node)),
    }
    shard = table.select(["shard", "dimension"])[:1]
    shard = shard.append_column("beam", pa.array([beam], pa.int32()))
    shard = shard.append_column("recall", pa.array([recall]))
    for name, values in arrays.items():
        shard = shard.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return shard


def _tune_beam_width(
    vectors: np.ndarray, neighbours: np.ndarray, settings: GraphSettings
) -> tuple[int | None, float]:
    """Return the first beam width that meets the recall target, along with its measured recall.

    If none does, return ``(None, 1.0)`` so that the shard falls back to exact search.
    """
    layers = small_world.split_layers(neighbours, len(vectors), settings.links)
    beam = settings.search_beam
    while beam <= max(settings.search_beam, _MAX_BEAM_FRACTION * len(vectors)):
        recall = small_world.held_out_recall(
            vectors, layers, settings.probes, settings.recall_at, beam
        )
        if recall >= settings.recall:
            return beam, recall
        beam *= 2
    return None, 1.0


def _scan(shard: pa.Table, vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.argsort(-(points @ vectors.T), axis=1)


def _top_k_hits(
    shard: pa.Table,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` hits from its candidate nodes, which are sorted nearest first."""

    def compute_scores(query_idx: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        # Sum left to right so that identical vectors get identical scores in every shard.
        return np.cumsum(points[query_idx] * vectors[node_ids], axis=1)[:, -1]

    # Take k + 1 candidates to allow for a self-match, then include any ties at the cutoff.
    counts = np.minimum(
        k + 1, num_candidates := (candidates != small_world.NO_NODE).sum(axis=1)
    )
    tied = np.arange(len(candidates))
    cutoff_scores = compute_scores(tied, candidates[tied, counts - 1])
    while len(tied := tied[counts[tied] < num_candidates[tied]]):
        tied = tied[
            compute_scores(tied, candidates[tied, counts[tied]]) >= cutoff_scores[tied]
        ]
        counts[tied] += 1
    query_idx, ranks = expand_counts(counts)
    node_ids = candidates[query_idx, ranks]
    id_offsets = _column_to_array(shard, "id_offsets")
    hit_idx, duplicate_idx = expand_counts(
        np.minimum(id_offsets[node_ids + 1] - id_offsets[node_ids], k + 1)
    )
    vec_ids = _column_to_array(shard, "vec_ids")[
        id_offsets[node_ids][hit_idx] + duplicate_idx
    ]
    query_idx, scores = query_idx[hit_idx], compute_scores(query_idx, node_ids)[hit_idx]

    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[vec_ids[order] != query_ids[query_idx[order]]]
    order = order[expand_counts(np.bincount(query_idx[order]))[1] < k]
    return pa.table(
        [query_ids[query_idx[order]], vec_ids[order], scores[order]],
        schema=_HITS_SCHEMA,
    )
