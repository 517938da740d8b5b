"""Streaming queries over supplier reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from depotlens.embedding.columns import concept_distance
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.functions.aggregates import mean_rating
from depotlens.functions.ordering import ascending, score_key
from depotlens.operators.joins import lookup
from depotlens.operators.ranking import top_k_per_group
from depotlens.operators.search import distance_measure, nearest_rows
from depotlens.plans.batch_search import read_stored_questions
from depotlens.plans.concepts import LOW_DELAY
from depotlens.plans.rankings import is_reliable
from depotlens.schema import FEED_DIMENSION
from depotlens.sources.feeds import fingerprint_inputs, read_table, stream_table
from depotlens.sources.keyed import KeyedTable
from depotlens.sources.stored import get_output_table
from depotlens.sources.workspace import resolve_output_folder
from depotlens.streaming.runner import Pace, for_each_batch, run_stream

__all__ = ["stream_reliable_suppliers", "stream_standing_questions"]


def stream_standing_questions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    k: int = 5,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Maintain the ``k`` nearest reviews for each stored question, by Manhattan distance.

    The global top k is a subset of the stored top k combined with the new micro-batch's top k, so
    the output table is the only state required.
    """
    table = get_output_table(spark, output, "standing_questions")
    table.create(
        "question_id bigint, hit_rank int, review_id bigint, supplier_id bigint, distance double"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_hits = nearest_rows(
            batch_df,
            read_stored_questions(spark, source),
            key=["review_id"],
            vector="supply_review_vector",
            measures={"distance": distance_measure("manhattan")},
            k=k,
            dimension=dimension,
        )
        hits = table.read().unionByName(batch_hits.drop("ranked_by"))
        order = ascending(score_key("distance"), "review_id")
        table.replace(
            top_k_per_group(hits, ["question_id"], order, k, "hit_rank"),
            "stream",
            batch_id,
        )

    reviews = stream_table(spark, source, "supplier_reviews", pace.files_per_batch)
    writer = reviews.select(
        "review_id", "supplier_id", "supply_review_vector"
    ).writeStream
    run_stream(
        spark, writer.foreachBatch(merge_batch), f"{table.path}/_checkpoint", pace
    )
    return table.read()


def stream_reliable_suppliers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Maintain the rating, delay score and reliability flag for each reviewed supplier."""
    review_stats = (
        stream_table(spark, source, "supplier_reviews", pace.files_per_batch)
        .filter("supplier_id IS NOT NULL")
        .withColumn(
            "delay_dist", concept_distance("transit_delay_category", LOW_DELAY, encoder)
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("review_count"),
            mean_rating().alias("avg_rating"),
            avg("delay_dist").alias("avg_delay_dist"),
        )
    )
    mean_stock = (
        read_table(spark, source, "supply_items")
        .groupBy("supplier_id")
        .agg(avg("quantity_in_stock").alias("avg_stock"))
    )
    output = resolve_output_folder(spark, output)
    stock_table = KeyedTable(spark, f"{output}/supplier_stock", "supplier_id")
    stock_table.refresh(
        fingerprint_inputs(spark, source, ["supply_items"]), lambda: mean_stock
    )
    table = KeyedTable(spark, f"{output}/supplier_reliability", "supplier_id")
    table.create(
        f"{review_stats.schema.toDDL()}, avg_stock double, is_reliable boolean"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = lookup(
            batch_df,
            stock_table.near(batch_df),
            "supplier_id",
            "left",
            spread_by="supplier_id",
        )
        flagged_df = joined_df.withColumn("is_reliable", is_reliable().eqNullSafe(True))
        table.upsert(flagged_df, "stream", batch_id)

    for_each_batch(review_stats, upsert_batch, f"{table.path}/_checkpoint", pace)
    return table.read()
