"""Readers for binary files in a folder or object store."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, sha2

from depotlens.operators.partitioning import input_bytes
from depotlens.sources.files import Location
from depotlens.sources.workspace import materialize

_LISTING = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "size_bytes": pa.int64()}
)
_MANY_FILES = 1024
_NAMES_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, in bytes. Spark's 4 MB default creates a task per 32 files.
_OPENING_BYTES = 8 << 10
# Matches Hadoop checksum files and in-progress copies.
_BOOKKEEPING = r"(?s)\A\..*\.crc\z|\._COPYING_\z"


def read_objects(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Return ``file_name``, ``path``, ``size_bytes`` and ``content`` for each matching file.

    Contents are read on the executors, and only if the query uses ``content``. Mounted folders
    with many files are also listed on the executors, and the listing is materialized in the shared
    folder. All other locations use Spark's own file listing.
    """
    folder = Location(spark, location)
    if _has_many_files(folder.mounted_path):
        return _read_mounted(spark, folder, pattern)
    return _read_through_hadoop(spark, location, pattern)


def compute_object_checksums(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Return each matching file's name, size and SHA-256, for validation against a manifest."""
    return read_objects(spark, location, pattern).select(
        "file_name", "size_bytes", sha2("content", 256).alias("content_sha256")
    )


def _has_many_files(path: str | None) -> bool:
    if not (path and os.path.isdir(path)):
        return False
    with os.scandir(path) as entries:
        return any(islice(entries, _MANY_FILES, None))


def _read_mounted(spark: SparkSession, folder: Location, pattern: str) -> DataFrame:
    """List a folder in one task, as listing is sequential, then stat and read files in parallel."""
    root = folder.mounted_path

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(root) as entries:
            for names in batched(
                (e.name for e in entries if e.is_file()), _NAMES_PER_BATCH
            ):
                yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    def get_sizes(names: pa.Array) -> pa.Array:
        return pa.array(
            [os.path.getsize(f"{root}/{n}") for n in names.to_pylist()], pa.int64()
        )

    def read_file(name: str) -> bytes:
        with open(f"{root}/{name}", "rb", buffering=0) as file:
            return file.readall()

    def read_contents(names: pa.Array) -> pa.Array:
        return pa.array(map(read_file, names.to_pylist()), pa.binary())

    glob_regex = (
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
        .compile(pattern)
        .pattern()
    )
    name_col = col("file_name")
    listing_df = materialize(
        spark.range(1, numPartitions=1)
        .mapInArrow(list_names, "file_name string")
        .filter(
            name_col.rlike(rf"(?s)\A(?:{glob_regex})\z") & ~name_col.rlike(_BOOKKEEPING)
        )
        .repartition(spark.sparkContext.defaultParallelism, name_col)
        .withColumn("size_bytes", arrow_udf(get_sizes, "bigint")(name_col))
    )
    file_count, size = listing_df.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)"
    ).first()
    return listing_df.repartition(
        _estimate_read_tasks(spark, file_count, size), name_col
    ).select(
        name_col,
        concat(lit(f"{folder.qualified.rstrip('/')}/"), name_col).alias("path"),
        "size_bytes",
        arrow_udf(read_contents, "binary")(name_col).alias("content"),
    )


def _read_through_hadoop(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(location)
    )
    paths = pa.array(Location(spark, location).matching(pattern), pa.string())
    files_df = files_df.coalesce(
        _estimate_read_tasks(spark, len(paths), input_bytes(files_df))
    )
    path_exprs = "substring_index(path, '/', -1) AS file_name", "path"
    objects_df = files_df.selectExpr(*path_exprs, "length AS size_bytes", "content")
    # Spark's reader skips empty files and names that it treats as hidden or metadata files.
    unread_df = spark.createDataFrame(pa.table({"path": paths})).selectExpr(*path_exprs)
    unread_df = unread_df.join(objects_df.hint("merge"), "file_name", "left_anti")
    entries = {name: Location(spark, path) for name, path in unread_df.collect()}
    skipped_files = [
        {"file_name": name, "path": entry.uri, "size_bytes": size}
        for name, entry in entries.items()
        if (size := entry.size()) is not None
    ]
    if not skipped_files:
        return objects_df
    skipped_df = spark.createDataFrame(pa.Table.from_pylist(skipped_files, _LISTING))
    content_col = arrow_udf(_read_file_contents, "binary")("path", "size_bytes")
    return objects_df.unionByName(skipped_df.withColumn("content", content_col))


def _estimate_read_tasks(spark: SparkSession, files: int, size: int) -> int:
    num_tasks = (size + files * _OPENING_BYTES) // _BYTES_PER_TASK + 1
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def _read_file_contents(paths: pa.Array, sizes: pa.Array) -> pa.Array:
    def read_file(uri: str) -> bytes:
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path, compression=None) as file:
            return file.read()

    files = zip(paths.to_pylist(), sizes.to_pylist())
    return pa.array(
        [read_file(path) if size else b"" for path, size in files], pa.binary()
    )
