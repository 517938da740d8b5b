"""Approximate nearest neighbour search and clustering for data too large to compare all pairs.

Invalid vectors are excluded, and all returned distances and similarities are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.cells import AUDITED_POINTS, RECALL
from depotlens.operators.clustering import (
    MAX_PASSES,
    SEEDS_PER_CLUSTER,
    Clusters,
    k_means,
    to_points,
)
from depotlens.operators.neighbours import find_similar_points
from depotlens.operators.vector_index import CELL_SIZE, VectorIndex
from depotlens.plans.batch_search import read_stored_questions
from depotlens.schema import FEED_DIMENSION, TABLES
from depotlens.sources.feeds import Source, fingerprint_inputs, read_table
from depotlens.sources.stored import get_output_table
from depotlens.sources.workspace import materialize, resolve_output_folder

__all__ = ["approx_report_search", "approx_similar_reviews", "cluster_report_topics"]


def approx_report_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = 10,
    probes: int | None = None,
    recall: float = RECALL,
    audited: int = AUDITED_POINTS,
    cell_size: int = CELL_SIZE,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Search the report vector index for each stored question, rebuilding it if reports change.

    Each query probes cells of ``cell_size`` reports. The probe count is calibrated to reach the
    target ``recall`` on a sample of ``audited`` reports, and increases while results keep
    improving. Set ``probes`` to use a fixed count instead.
    """
    index = VectorIndex(
        spark, f"{resolve_output_folder(spark, output)}/report_index", dimension
    )
    settings = {"recall": recall, "audited": audited, "cell_size": cell_size}
    fingerprint = output and fingerprint_inputs(
        spark, source, ["shipment_reports"], k, dimension, settings
    )
    index.build(
        _points(spark, source, "shipment_reports", dimension),
        k,
        fingerprint,
        **settings,
    )
    hits = index.search(read_stored_questions(spark, source), k, probes)
    return hits.withColumnsRenamed({"query_id": "question_id", "id": "report_id"})


def approx_similar_reviews(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    recall: float = RECALL,
    audited: int = AUDITED_POINTS,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Find each review's ``k`` approximate nearest neighbours by cosine similarity.

    The search expands until it reaches the target ``recall``, measured against an exact search for
    a random sample of ``audited`` reviews.
    """
    reviews = _points(spark, source, "supplier_reviews", dimension)
    hits = find_similar_points(reviews, k, dimension, recall=recall, audited=audited)
    return hits.withColumnsRenamed(
        {"id": "review_id", "neighbour_id": "similar_review_id"}
    )


def cluster_report_topics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    topics: int = 8,
    max_passes: int = MAX_PASSES,
    seeds_per_topic: int = SEEDS_PER_CLUSTER,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Assign each report to a topic and return its distance to the topic centroid.

    Centroids are fitted on all reports with k-means and saved. Existing centroids in ``output`` are
    reused so that topic IDs stay stable. Fitting is initialized from ``seeds_per_topic`` random
    reports per topic, and warns if it does not converge within ``max_passes``.
    """
    centroid_table = get_output_table(spark, output, "topic_centres")
    reports = _points(spark, source, "shipment_reports", dimension)
    if centroid_table.exists():
        clusters = Clusters.load(centroid_table)
    else:
        reports = materialize(reports)
        clusters = k_means(
            reports,
            topics,
            dimension,
            max_passes=max_passes,
            seeds_per_cluster=seeds_per_topic,
        )
        clusters.save(centroid_table)
    return clusters.assign(reports).toDF("report_id", "topic", "centre_distance")


def _points(
    spark: SparkSession, source: Source, table_name: str, dimension: int
) -> DataFrame:
    spec = TABLES[table_name]
    points = to_points(
        read_table(spark, source, table_name), spec.key, spec.vector, dimension
    )
    return points.distinct() if spec.repeats else points
