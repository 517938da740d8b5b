"""Queries that apply the operators to a corpus folder with production settings.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from depotlens.llm.line_dedup import deduplicate_lines
from depotlens.llm.mixing import mix_sources
from depotlens.llm.nearest import GraphIndex
from depotlens.llm.packing import pack_sequences, packed_pieces
from depotlens.llm.quality_model import QualityModel, score_quality, train_quality_model
from depotlens.llm.repetition import check_repetition
from depotlens.llm.simhash import near_duplicate_groups
from depotlens.llm.token_files import read_token_files, write_token_files
from depotlens.sources.workspace import resolve_output_folder

__all__ = [
    "line_dedup_report",
    "nearest_embeddings",
    "packing_report",
    "quality_scores",
    "repetition_report",
    "simhash_groups",
    "source_mixture",
    "token_file_report",
]


def read_corpus(
    spark: SparkSession, corpus: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document segment in a mixture that no source dominates."""
    schedule = mix_sources(read_corpus(spark, corpus), carry=["doc_id", "source"])
    return schedule.select("document.*", "*").drop("document")


def repetition_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return check_repetition(read_corpus(spark, corpus)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "covered_fraction", "longest_repeat"),
    )


def nearest_embeddings(
    spark: SparkSession,
    corpus: str,
    k: int = 20,
    query_every: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours for ids divisible by ``query_every``."""
    vectors = read_corpus(spark, corpus, "embeddings")
    index = GraphIndex.build(vectors, output=output)
    return index.search(vectors.filter(col("vec_id") % query_every == 0), k)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def corpus_quality_model(spark: SparkSession, corpus: str) -> QualityModel:
    """Train a quality model on the corpus labels, excluding the holdout set."""
    labels = read_corpus(spark, corpus, "labels").filter(~held_out())
    return train_quality_model(read_corpus(spark, corpus), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    scored = score_quality(
        read_corpus(spark, corpus), corpus_quality_model(spark, corpus)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_dedup_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    deduplicated = deduplicate_lines(
        read_corpus(spark, corpus).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def token_file_report(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return a per-document summary."""
    folder = f"{resolve_output_folder(spark, output)}/tokens"
    tokenizer_path = _tokenizer_file(tokenizers, "word_bpe_49k.json")
    write_token_files(read_corpus(spark, corpus), folder, tokenizer_path, end_id=2)
    stored = read_token_files(spark, folder)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def packing_report(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(
        training_sequences(read_corpus(spark, corpus), tokenizers)
    ).drop("ids")


def training_sequences(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    return pack_sequences(
        docs, _tokenizer_file(tokenizers, "byte_bpe_50k.json"), end_id=1
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_corpus(spark, corpus)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _tokenizer_file(folder: str | None, name: str) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )
