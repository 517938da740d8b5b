"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, regardless of column names. See each operator for how
it handles nulls, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from depotlens.llm.line_dedup import deduplicate_lines
from depotlens.llm.mixing import mix_sources, mixed_documents
from depotlens.llm.packing import packed_pieces
from depotlens.llm.quality_model import drop_low_quality
from depotlens.llm.queries import corpus_quality_model, read_corpus, training_sequences
from depotlens.llm.simhash import drop_near_duplicates
from depotlens.sources.workspace import delete_materialized, materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus labels. No-op without labels."""
    return drop_low_quality(docs, corpus_quality_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first one, and update ``n_chars``.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    input_row = struct("*").withField("text", lit("")).alias("given")
    deduplicated_df = deduplicate_lines(docs.select("doc_id", "text", input_row))
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("bigint"))
    return deduplicated_df.select(updated_row.alias("updated")).select("updated.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each SimHash near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, downsampling any that exceed their target weight."""
    return mixed_documents(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return each segment with its IDs and position."""
    return packed_pieces(training_sequences(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        output_df = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        delete_materialized(docs)
        docs = output_df
    return docs
