"""Exact top-k search for all stored questions in a single scan of the searched data.

Invalid and all-zero vectors are excluded. Scores are compared at nine decimal places, and ties
are broken by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from depotlens.embedding.columns import embed
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.functions.matrices import DISTANCES, to_matrix, unit_rows
from depotlens.functions.vectors import HybridWeights
from depotlens.operators.grouping import SUMS_SCHEMA, merge_sums, partial_sums
from depotlens.operators.joins import union_all
from depotlens.operators.search import (
    Measure,
    distance_measure,
    hybrid_measure,
    nearest_query,
    nearest_rows,
    similarity_measure,
)
from depotlens.schema import FEED_DIMENSION, TABLES
from depotlens.sources.feeds import Source, read_table

__all__ = [
    "best_suppliers_per_question",
    "compare_distance_metrics",
    "hybrid_search_all_questions",
    "route_reports_to_questions",
    "search_across_tables",
    "search_documents_from_text",
    "search_reports_all_questions",
]


def search_reports_all_questions(
    spark: SparkSession, source: Source, k: int = 10, dimension: int = FEED_DIMENSION
) -> DataFrame:
    """Return the ``k`` nearest shipment reports per question by Euclidean distance."""
    return nearest_rows(
        _read_rows_with_vectors(
            spark, source, "shipment_reports", "report_id", "shipment_id"
        ),
        read_stored_questions(spark, source),
        key=["report_id"],
        vector="vector",
        measures={"distance": distance_measure("euclidean")},
        k=k,
        dimension=dimension,
    ).drop("ranked_by")


def hybrid_search_all_questions(
    spark: SparkSession,
    source: Source,
    k: int = 2,
    dimension: int = FEED_DIMENSION,
    weights: HybridWeights = HybridWeights(),
) -> DataFrame:
    """Return the top ``k`` rated reviews per question by weighted cosine similarity and rating."""
    return nearest_rows(
        _read_rows_with_vectors(
            spark, source, "supplier_reviews", "review_id", "supplier_id", "rating"
        ),
        read_stored_questions(spark, source),
        key=["review_id"],
        vector="vector",
        measures={"hybrid_score": hybrid_measure("rating", weights)},
        k=k,
        dimension=dimension,
    ).drop("ranked_by")


def search_across_tables(
    spark: SparkSession, source: Source, k: int = 10, dimension: int = FEED_DIMENSION
) -> DataFrame:
    """Return the ``k`` most similar texts per question across reviews, reports and logs."""
    texts = union_all(
        _read_rows_with_vectors(
            spark,
            source,
            name,
            f"'{name}' source_table",
            f"{TABLES[name].key} source_id",
        )
        for name in ("supplier_reviews", "shipment_reports", "maintenance_logs")
    )
    return nearest_rows(
        texts,
        read_stored_questions(spark, source),
        key=["source_table", "source_id"],
        vector="vector",
        measures={"similarity": similarity_measure()},
        k=k,
        dimension=dimension,
    ).drop("ranked_by")


def search_documents_from_text(
    spark: SparkSession, source: Source, k: int = 5, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Embed the raw text and return the ``k`` most similar documents per question.

    A document with multiple uploads is ranked by its highest-scoring upload.
    """
    uploads = read_table(spark, source, "procurement_documents").filter(
        "document_id IS NOT NULL"
    )
    questions = read_table(spark, source, "user_questions")
    vector = embed("document_text", encoder).alias("vector")
    return nearest_rows(
        uploads.select("document_id", vector),
        questions.select("question_id", embed("question_text", encoder)),
        key=["document_id"],
        vector="vector",
        measures={"similarity": similarity_measure()},
        k=k,
        dimension=encoder.dimension,
    ).drop("ranked_by")


def compare_distance_metrics(
    spark: SparkSession, source: Source, k: int = 10, dimension: int = FEED_DIMENSION
) -> DataFrame:
    """Compare the ``k`` nearest reviews per question across all three distance metrics.

    A review in the top ``k`` for any metric gets all three distances. Its rank is null for
    metrics where it falls outside the top ``k``.
    """
    measures = {f"{metric}_distance": distance_measure(metric) for metric in DISTANCES}
    hits = nearest_rows(
        _read_rows_with_vectors(spark, source, "supplier_reviews", "review_id"),
        read_stored_questions(spark, source),
        key=["review_id"],
        vector="vector",
        measures=measures,
        k=k,
        dimension=dimension,
    )
    ranks = (
        expr(
            f"min(hit_rank) FILTER (WHERE ranked_by = '{metric}_distance') AS {metric}_rank"
        )
        for metric in DISTANCES
    )
    distances = (F.min(name).alias(name) for name in measures)
    return hits.groupBy("question_id", "review_id").agg(*distances, *ranks)


def route_reports_to_questions(
    spark: SparkSession, source: Source, dimension: int = FEED_DIMENSION
) -> DataFrame:
    """Assign each report to its most similar question."""
    return nearest_query(
        read_table(spark, source, "shipment_reports"),
        read_stored_questions(spark, source),
        key="report_id",
        vector="report_text_vector",
        dimension=dimension,
    )


def best_suppliers_per_question(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    dimension: int = FEED_DIMENSION,
    weights: HybridWeights = HybridWeights(),
) -> DataFrame:
    """Return the top ``k`` suppliers per question by mean hybrid score of their rated reviews.

    Suppliers missing from the ``suppliers`` table are excluded. Mean cosine similarity equals the
    dot product with the mean of the unit vectors, so reviews are pre-aggregated per supplier,
    which avoids a cross join of reviews and questions.
    """

    def sum_by_supplier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = unit_rows(to_matrix(batch["vector"], dimension))
            # The ones column counts reviews and keeps the sum nonzero if the vectors cancel out.
            terms = np.column_stack(
                [unit_vectors, batch["stars"].to_numpy(), np.ones(len(batch))]
            )
            valid_mask = ~np.isnan(unit_vectors[:, 0])
            yield partial_sums(
                batch["supplier_id"].to_numpy()[valid_mask], terms[valid_mask]
            )

    def compute_mean_score(
        questions: np.ndarray, totals: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        means = totals / totals[:, -1:]
        return weights.of(unit_rows(questions) @ means.T, means[:, dimension])

    reviews = _read_rows_with_vectors(
        spark, source, "supplier_reviews", "supplier_id", "double(rating) stars"
    )
    suppliers = (
        merge_sums(
            reviews.dropna().mapInArrow(sum_by_supplier, SUMS_SCHEMA), dimension + 2
        )
        .withColumnsRenamed({"key": "supplier_id", "terms": "review_count"})
        .join(read_table(spark, source, "suppliers"), "supplier_id")
        .select("supplier_id", "supplier_name", "review_count", "total")
    )
    padded_vector = expr("concat(question_vector, array(0F, 0F))")
    return nearest_rows(
        suppliers,
        read_stored_questions(spark, source).select("question_id", padded_vector),
        key=["supplier_id"],
        vector="total",
        measures={
            "avg_hybrid_score": Measure(compute_mean_score, larger_is_better=True)
        },
        k=k,
        dimension=dimension + 2,
    ).drop("ranked_by")


def read_stored_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the id and vector of every stored question."""
    return read_table(spark, source, "user_questions").select(
        "question_id", "question_vector"
    )


def _read_rows_with_vectors(
    spark: SparkSession, source: Source, table_name: str, *columns: str
) -> DataFrame:
    df = read_table(spark, source, table_name).selectExpr(
        *columns, f"{TABLES[table_name].vector} AS vector"
    )
    return df.filter("vector IS NOT NULL")
