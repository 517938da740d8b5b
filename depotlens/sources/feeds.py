"""Batch and streaming readers that apply the input tables' declared schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from depotlens.schema import TABLES

# A folder with one ``<table>.parquet`` file or folder per table, or DataFrames keyed by table name.
Source = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table's raw rows, without validation or deduplication."""
    spec = TABLES[name]
    if isinstance(source, Mapping) and (name in source or not spec.feed):
        return source[name]
    if spec.feed:
        feed_df = read_table(spark, source, spec.feed)
        return feed_df.filter(f"edge_label = '{name}'").select(*spec.columns)
    return spark.read.schema(spec.ddl).parquet(f"{source}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, with up to ``files_per_batch`` files per micro-batch."""
    escaped_folder = re.sub(r"([\[\]{}*?\\])", r"\\\1", str(folder))
    # The file source rejects a path to a single file, but a glob matches both files and folders.
    return (
        spark.readStream.schema(TABLES[name].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        .parquet(f"{escaped_folder}/{{{name}}}.parquet")
    )


def read_once(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table deduplicated by key. Assumes rows sharing a key are exact duplicates."""
    df = read_table(spark, source, name)
    return df.dropDuplicates([TABLES[name].key]) if TABLES[name].repeats else df


def fingerprint_inputs(
    spark: SparkSession, source: Source, tables: Iterable[str], *settings: object
) -> str | None:
    """Return a fingerprint of the tables' current files and the given settings.

    It changes when a file is added, removed or rewritten, so it is safe to use as a cache key.
    Returns None for DataFrame sources, which disables reuse of cached results.
    """
    if isinstance(source, Mapping):
        return None
    paths = sorted({f"{source}/{TABLES[name].feed or name}.parquet" for name in tables})
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
    return " ".join(map(str, ["files", digest, *settings]))
