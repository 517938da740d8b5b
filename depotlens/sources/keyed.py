"""Stored tables hash-partitioned by key, so small lookups and upserts touch few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from depotlens.sources.stored import StoredTable


class KeyedTable(StoredTable):
    """A table with ``buckets`` hash buckets (default: two per core), fixed by the first write."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, buckets: int | None = None
    ):
        super().__init__(spark, path)
        self.key = key
        self._buckets = buckets or 2 * spark.sparkContext.defaultParallelism

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the given keys hash to, pruning the other buckets."""
        version = self._published()
        return self._scan(self._touched(keys_df, version), version.schema)

    def upsert(
        self, rows: DataFrame, batch_id: str | None = None, epoch: int = 0
    ) -> None:
        """Insert or replace whole rows, one per key, rewriting only the affected buckets.

        Keys are compared null-safely. ``rows`` is read three times, so materialize it if it is
        expensive to compute.
        """
        version = self._latest()
        if not version.holds(batch_id, epoch):
            rows = self._fit(rows, version)
            affected_folders = self._touched(rows, version)
            upsert_keys_df = rows.select(col(self.key).alias("_key"))
            unchanged_df = self._scan(affected_folders, version.schema).join(
                upsert_keys_df, col(self.key).eqNullSafe(col("_key")), "left_anti"
            )
            new_folders = self._write(unchanged_df.unionByName(rows), version)
            version.folders = (
                sorted(set(version.folders) - set(affected_folders)) + new_folders
            )
            self._publish(version, batch_id, epoch)

    def _bucket(self, version) -> Column:
        return pmod(xxhash64(self.key), lit(version.properties["buckets"]))

    def _touched(self, keys_df: DataFrame, version) -> list[str]:
        if not version.folders:
            return []
        buckets_df = self._fit(keys_df.select(self.key), version).select(
            self._bucket(version)
        )
        bucket_ids = {str(row[0]) for row in buckets_df.distinct().collect()}
        return [
            folder
            for folder in version.folders
            if folder.rpartition("=")[2] in bucket_ids
        ]

    def _write(self, rows: DataFrame, version) -> list[str]:
        if version.schema is None or not version.folders:
            version.properties["buckets"] = self._buckets
        rows = self._fit(rows, version).withColumn("bucket", self._bucket(version))
        rows = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", self.key)
        return self._write_folders(rows, "bucket")
