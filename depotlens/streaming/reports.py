"""Streaming jobs over shipment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from depotlens.embedding.columns import embed
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.plans.question_search import DEFAULT_QUESTION_ID, StoredQuestion
from depotlens.schema import FEED_DIMENSION
from depotlens.sources.feeds import stream_table
from depotlens.sources.keyed import KeyedTable
from depotlens.sources.workspace import resolve_output_folder
from depotlens.streaming.runner import (
    Pace,
    deduplicate_stream,
    for_each_batch,
    run_stream,
)

__all__ = ["stream_daily_report_affinity", "stream_embed_reports"]


def stream_embed_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Deduplicate, embed and append reports, with their text, to ``<output>/embedded_reports``.

    Spark's file sink tracks committed files, so a restart does not produce duplicates.
    """
    reports_df = stream_table(spark, source, "shipment_reports", pace.files_per_batch)
    deduplicated_df = deduplicate_stream(
        reports_df.drop("report_text_vector"), ["report_id"]
    )
    embedded_df = deduplicated_df.withColumn(
        "report_text_vector", embed("report_text", encoder)
    )
    folder = f"{resolve_output_folder(spark, output)}/embedded_reports"
    writer = embedded_df.writeStream.format("parquet").option("path", folder)
    run_stream(spark, writer, f"{folder}/_checkpoint", pace)
    output_df = spark.read.schema(embedded_df.schema).parquet(folder)
    return output_df.select(
        "report_id", "shipment_id", "report_date", "report_text_vector"
    )


def stream_daily_report_affinity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    question_id: int = DEFAULT_QUESTION_ID,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Maintain daily report counts and the reports' mean Euclidean distance to a question.

    Late reports update the row for their report date. Undated reports are grouped under a null day.
    """
    question = StoredQuestion(spark, source, question_id, dimension)
    scored_df = stream_table(
        spark, source, "shipment_reports", pace.files_per_batch
    ).select(
        "report_id",
        expr("date(report_date) AS report_day"),
        question.distance("report_text_vector", "euclidean"),
    )
    daily_stats_df = (
        deduplicate_stream(scored_df, ["report_id"])
        .groupBy("report_day")
        .agg(
            count("*").alias("report_count"),
            count("distance").alias("scored_reports"),
            avg("distance").alias("avg_distance"),
        )
    )
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/daily_report_affinity",
        "report_day",
    )
    table.create(daily_stats_df.schema.toDDL())

    def upsert_batch(batch_df: DataFrame, epoch: int) -> None:
        table.upsert(batch_df, "stream", epoch)

    for_each_batch(daily_stats_df, upsert_batch, f"{table.path}/_checkpoint", pace)
    return table.read()
