"""Semantic search for a single stored question or free-text phrase.

A vector is treated as null unless it has exactly ``dimension`` finite values. An unknown question
ID returns no rows. Scores are compared to nine decimal places, with ties broken by ascending ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from depotlens.embedding.columns import concept_distance
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.functions.ordering import ascending, score_key
from depotlens.functions.vectors import HybridWeights, distance_to, is_usable
from depotlens.operators.joins import lookup
from depotlens.operators.ranking import top_k, top_k_distinct, top_k_per_group
from depotlens.operators.search import (
    Measure,
    distance_measure,
    hybrid_measure,
    hybrid_search,
    nearest_rows,
    semantic_search,
)
from depotlens.plans.ingestion import embed_tables
from depotlens.schema import FEED_DIMENSION, TABLES
from depotlens.sources.feeds import Source, read_once, read_table
from depotlens.sources.workspace import resolve_output_folder

__all__ = [
    "filtered_review_search",
    "hybrid_review_search",
    "log_distances",
    "nearest_shipment_report",
    "nearest_supplier_review",
    "report_distances",
    "review_distances",
    "review_hybrid_scores",
    "run_semantic_search",
    "search_logs_by_phrase",
    "search_reviews_by_phrase",
    "warehouse_report_affinity",
]

# The stored question about suppliers that deliver on time and in good condition.
DEFAULT_QUESTION_ID = 7

_REPORT_COLUMNS = (
    "report_id",
    "shipment_id",
    "report_text",
    "report_date",
    "submitted_by",
)
_REVIEW_COLUMNS = (
    "review_id",
    "supplier_id",
    "review_text",
    "rating",
    "review_date",
    "submitted_by",
)


class StoredQuestion:
    """One row of ``user_questions``. Its vector is inlined as a literal to avoid a join."""

    def __init__(
        self, spark: SparkSession, source: Source, question_id: int, dimension: int
    ):
        question_df = read_table(spark, source, "user_questions").filter(
            f"question_id = {question_id:d}"
        )
        row = question_df.select(
            "question_vector", is_usable("question_vector", dimension)
        ).first()
        self.exists = row is not None
        self.vector, self.is_usable = row or (None, False)
        self.dimension = dimension

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or an empty DataFrame if the question does not exist."""
        return df if self.exists else df.filter("false")

    def distance(self, vector_column: str, metric: str) -> Column:
        return distance_to(vector_column, self.vector, metric, self.dimension).alias(
            "distance"
        )


def nearest_shipment_report(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    k: int = 1,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return the ``k`` reports nearest to a question by Euclidean distance."""
    question = StoredQuestion(spark, source, question_id, dimension)
    # Skip deduplication when k is 1, since duplicates cannot change the top result.
    reports = (read_table if k == 1 else read_once)(spark, source, "shipment_reports")
    return semantic_search(
        question.candidates(reports),
        question.vector,
        key="report_id",
        vector="report_text_vector",
        metric="euclidean",
        k=k,
        dimension=dimension,
    ).select(*_REPORT_COLUMNS)


def nearest_supplier_review(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    k: int = 1,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return the ``k`` reviews nearest to a question by Manhattan distance."""
    question = StoredQuestion(spark, source, question_id, dimension)
    return semantic_search(
        question.candidates(read_table(spark, source, "supplier_reviews")),
        question.vector,
        key="review_id",
        vector="supply_review_vector",
        metric="manhattan",
        k=k,
        dimension=dimension,
    ).select(*_REVIEW_COLUMNS)


def hybrid_review_search(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    k: int = 2,
    dimension: int = FEED_DIMENSION,
    weights: HybridWeights = HybridWeights(),
) -> DataFrame:
    """Return the top ``k`` reviews for a question by hybrid score.

    The default weights are 70% cosine similarity and 30% rating.
    A review without a rating or a valid vector has a null score, which sorts first.
    ``hybrid_search_all_questions`` excludes such reviews.
    """
    question = StoredQuestion(spark, source, question_id, dimension)
    return hybrid_search(
        question.candidates(read_table(spark, source, "supplier_reviews")),
        question.vector,
        key="review_id",
        vector="supply_review_vector",
        value="rating",
        k=k,
        dimension=dimension,
        blend=weights,
    ).select(*_REVIEW_COLUMNS, "hybrid_score")


def filtered_review_search(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    k: int = 5,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return a question's ``k`` nearest reviews per item type, among suppliers stocking that type.

    Only each supplier's ``k`` nearest reviews can appear in the result, so only those are joined.
    """
    question = StoredQuestion(spark, source, question_id, dimension)
    reviews = (
        read_table(spark, source, "supplier_reviews")
        .filter(is_usable("supply_review_vector", dimension) & lit(question.is_usable))
        .select(
            "review_id",
            "supplier_id",
            question.distance("supply_review_vector", "manhattan"),
        )
    )
    in_stock_types = (
        read_table(spark, source, "supply_items")
        .filter("quantity_in_stock > 0 AND item_type IS NOT NULL")
        .select("supplier_id", "item_type")
        .distinct()
    )
    sort_order = ascending(score_key("distance"), "review_id")
    top_per_supplier = top_k_per_group(reviews, ["supplier_id"], sort_order, k)
    candidates = lookup(
        in_stock_types, top_per_supplier, "supplier_id", spread_by="item_type"
    )
    hits = top_k_per_group(candidates, ["item_type"], sort_order, k, "hit_rank")
    return hits.select("item_type", "hit_rank", "review_id", "supplier_id", "distance")


def warehouse_report_affinity(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return each warehouse's report count, mean report distance to a question and nearest report.

    Reports are pre-aggregated by shipment, since a shipment may be listed under many warehouses.
    """
    sort_key = when(isnotnull("distance"), struct(score_key("distance"), "report_id"))
    shipment_stats = (
        report_distances(spark, source, question_id, dimension)
        .groupBy("shipment_id")
        .agg(
            count("*").alias("reports"),
            count("distance").alias("scored"),
            F.sum("distance").alias("total"),
            F.min(sort_key).alias("nearest"),
        )
    )
    shipments = read_table(spark, source, "shipments").select(
        "shipment_id", "warehouse_id"
    )
    return (
        lookup(
            shipments.dropna().distinct(),
            shipment_stats,
            "shipment_id",
            spread_by="warehouse_id",
        )
        .groupBy("warehouse_id")
        .agg(
            F.sum("reports").alias("report_count"),
            expr("try_divide(sum(total), sum(scored)) AS avg_distance"),
            expr("min(nearest).report_id AS nearest_report_id"),
        )
    )


def report_distances(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return each report's Euclidean distance to a question.

    Useful for choosing a distance threshold or as input to downstream jobs.
    """
    question = StoredQuestion(spark, source, question_id, dimension)
    return _compute_distances(
        spark, source, "shipment_reports", "shipment_id", question, "euclidean"
    )


def review_distances(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return each review's Manhattan distance to a question."""
    question = StoredQuestion(spark, source, question_id, dimension)
    return _compute_distances(
        spark, source, "supplier_reviews", "supplier_id", question, "manhattan"
    )


def log_distances(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Return each maintenance log's cosine distance to a question."""
    question = StoredQuestion(spark, source, question_id, dimension)
    return _compute_distances(
        spark, source, "maintenance_logs", "item_id", question, "cosine"
    )


def review_hybrid_scores(
    spark: SparkSession,
    source: Source,
    question_id: int = DEFAULT_QUESTION_ID,
    dimension: int = FEED_DIMENSION,
    weights: HybridWeights = HybridWeights(),
) -> DataFrame:
    """Return each review's rating, similarity and hybrid score, for tuning the weights."""
    question = StoredQuestion(spark, source, question_id, dimension)
    return (
        _compute_distances(
            spark, source, "supplier_reviews", "rating", question, "cosine"
        )
        .selectExpr("review_id", "rating", "1 - distance AS similarity")
        .withColumn(
            "hybrid_score", weights.of(col("similarity"), expr("double(rating)"))
        )
    )


def search_logs_by_phrase(
    spark: SparkSession,
    source: Source,
    phrase: str = "scorched relay or seized fan",
    k: int = 10,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Return the ``k`` maintenance logs nearest to a phrase. Log text is embedded at query time."""
    logs = read_table(spark, source, "maintenance_logs")
    distance = concept_distance("log_text", phrase, encoder).alias("distance")
    scored = logs.select("log_id", "item_id", "maintenance_date", distance)
    scored = scored.withColumn("order", score_key("distance"))
    return top_k_distinct(scored, ["order", "log_id"], k).drop("order")


def search_reviews_by_phrase(
    spark: SparkSession,
    source: Source,
    phrase: str = "consignments reached the dock promptly",
    k: int = 10,
    encoder: Encoder = WORD_HASH,
    weights: HybridWeights = HybridWeights(),
) -> DataFrame:
    """Return the top ``k`` reviews for a phrase by similarity and rating. Null scores sort last."""
    reviews = read_table(spark, source, "supplier_reviews")
    similarity = 1 - concept_distance("review_text", phrase, encoder, "cosine")
    score = weights.of(similarity, expr("double(rating)")).alias("hybrid_score")
    scored = reviews.select("review_id", "supplier_id", "rating", score)
    return top_k(scored, ascending(score_key("-hybrid_score"), "review_id"), k)


def run_semantic_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    question_id: int = DEFAULT_QUESTION_ID,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Embed and store questions, reports and reviews, then run the searches for one question.

    Returns the nearest report, the nearest review and the top two reviews by hybrid score. Runs
    with the same ``output``, even for another question, reuse the stored embeddings of each table
    whose files and encoder are unchanged.
    """
    table_names = ["user_questions", "shipment_reports", "supplier_reviews"]
    folder = f"{resolve_output_folder(spark, output)}/searchable"
    embedded_tables = embed_tables(spark, source, table_names, folder, encoder)
    question_df = embedded_tables["user_questions"].filter(
        f"question_id = {question_id:d}"
    )

    def search_table(
        table_name: str, extra_columns: list[str], measures: dict[str, Measure], k: int
    ) -> DataFrame:
        spec = TABLES[table_name]
        hits = nearest_rows(
            embedded_tables[table_name].selectExpr(
                f"{spec.key} AS hit_id", spec.vector, *extra_columns
            ),
            question_df.select("question_id", "question_vector"),
            key=["hit_id"],
            vector=spec.vector,
            measures=measures,
            k=k,
            dimension=encoder.dimension,
        )
        when_clauses = " ".join(
            f"WHEN '{measure}' THEN {measure}" for measure in measures
        )
        return hits.selectExpr(
            "ranked_by AS search_name",
            "hit_rank",
            "hit_id",
            f"CASE ranked_by {when_clauses} END score",
        )

    report_hits = search_table(
        "shipment_reports", [], {"report_euclidean": distance_measure("euclidean")}, 1
    )
    review_measures = {
        "review_manhattan": distance_measure("manhattan"),
        "review_hybrid": hybrid_measure("rating", HybridWeights()),
    }
    review_hits = search_table("supplier_reviews", ["rating"], review_measures, 2)
    return report_hits.union(
        review_hits.filter("hit_rank = 1 OR search_name = 'review_hybrid'")
    )


def _compute_distances(
    spark: SparkSession,
    source: Source,
    table_name: str,
    extra_column: str,
    question: StoredQuestion,
    metric: str,
) -> DataFrame:
    spec = TABLES[table_name]
    candidates = question.candidates(read_table(spark, source, table_name))
    scored = candidates.select(
        spec.key, extra_column, question.distance(spec.vector, metric)
    )
    # Deduplicate after scoring to avoid shuffling the vector column.
    return scored.dropDuplicates([spec.key]) if spec.repeats else scored
