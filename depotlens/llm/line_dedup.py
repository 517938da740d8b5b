"""Incremental line-level deduplication across documents.

Previously seen lines are stored as LSM-style leveled runs: Parquet tables of line hashes with the
same bucketing and sort order. Each batch anti-joins its hashes against every run with a sort-merge
join, without shuffling the runs, and writes the remaining hashes as a new level-0 run. Every few
batches, these are compacted into a single level-1 run, which is later compacted into level 2, and
so on. The number of runs a batch reads is therefore logarithmic in the number of earlier batches.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are
compared by a 128-bit hash, which keeps the collision risk negligible for trillions of lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    percentile_approx,
    size,
    split,
    struct,
    xxhash64,
)

from depotlens.llm.texts import (
    WHITESPACE,
    as_bytes,
    chunks,
    expand_counts,
    sanitize_text,
)
from depotlens.operators.partitioning import shuffle_partitions
from depotlens.sources.files import Location
from depotlens.sources.versions import read_latest_version, publish_version
from depotlens.sources.workspace import materialize, resolve_output_folder

MIN_KEY_LENGTH = 10
FAN_IN = 3
BATCHES = 4

_HASH_COLUMNS = ["high", "low"]
_ENTRY_COLUMNS = [*_HASH_COLUMNS, "owner"]
_RUN_SCHEMA = "high bigint, low bigint, owner bigint"
_MAX_ID = (1 << 63) - 1


@dataclass
class _IndexState:
    buckets: int
    fan_in: int
    min_key_length: int
    number: int = 0
    # Run folder names, grouped by level.
    levels: list[list[str]] = field(default_factory=lambda: [[]])


class LineIndex:
    """Single-writer index of line hashes and their owning documents, persisted in ``folder``.

    The settings apply only when creating a new index. ``buckets`` defaults to the session's shuffle
    partition count and should be chosen for the index's eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_key_length: int = MIN_KEY_LENGTH,
        fan_in: int = FAN_IN,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("a merge needs at least two runs")
        self._spark = spark
        self.folder = Location(spark, resolve_output_folder(spark, folder)).qualified
        self._new = _IndexState(
            buckets or shuffle_partitions(spark), fan_in, min_key_length
        )

    def levels(self) -> list[list[str]]:
        """Return the active run folders by level. A retention job may delete any other runs."""
        return [
            [f"{self.folder}/{run}" for run in level] for level in self._state().levels
        ]

    def deduplicate(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Add ``docs`` to the index and return them without lines owned by other documents.

        A key of at least ``min_key_length`` code points is owned by the smallest ``doc_id`` in the
        first batch that contains it, and the owner keeps all of its own occurrences. ``docs`` is
        split into ``batches`` ascending id ranges. The operation is idempotent, so an interrupted
        job can simply be rerun.

        ``text`` is replaced by the retained lines, ``n_lines`` is the original line count and
        ``n_dropped`` is the number removed. Existing columns with these names are overwritten and
        the rest are preserved. Null or empty text counts as one empty line. Rows that share an id,
        including duplicates, are treated as one document: they are not deduplicated against each
        other, and all are returned. A null id is treated as the largest possible id.
        """
        line_hashes = materialize(
            _compute_line_hashes(docs, self._state().min_key_length)
        )
        runs = [
            self._add(line_hashes.filter(predicate))
            for predicate in _id_ranges(line_hashes, batches)
        ]
        # Including the owner in the join key avoids skew on frequently repeated lines.
        duplicate_lines = (
            line_hashes.join(self._entries(runs), _ENTRY_COLUMNS, "left_anti")
            .groupBy("owner", "version")
            .agg(collect_set("line").alias("lines"))
        )
        return _remove_lines(docs, duplicate_lines)

    def _add(self, line_hashes: DataFrame) -> str:
        """Publish a run of the hashes owned by this batch's documents and return its name."""
        state = self._state()
        candidates = line_hashes.groupBy(_HASH_COLUMNS).agg(
            F.min("owner").alias("owner")
        )
        candidates = candidates.repartition(state.buckets, *_HASH_COLUMNS)
        for run in (run for level in state.levels for run in level):
            seen_hashes = self._read(run, state).toDF(
                "seen_high", "seen_low", "seen_owner"
            )
            is_duplicate = expr(
                "high = seen_high AND low = seen_low AND owner != seen_owner"
            )
            candidates = candidates.join(
                seen_hashes.hint("merge"), is_duplicate, "left_anti"
            )
        new_run = self._write(candidates, state)
        state.number += 1
        state.levels[0].append(new_run)
        self._compact(state)
        publish_version(self._spark, self.folder, asdict(state))
        return new_run

    def _compact(self, state: _IndexState) -> None:
        """After every ``fan_in ** n`` batches, merge all runs up to level ``n`` into one."""
        target_level = 0
        while state.number % state.fan_in ** (target_level + 1) == 0:
            target_level += 1
        if target_level:
            # Don't union the bucketed tables: Spark 4.1 wrongly treats them as co-partitioned.
            runs = [run for level in state.levels[: target_level + 1] for run in level]
            merged = (
                self._entries(runs)
                .repartition(state.buckets, *_HASH_COLUMNS)
                .distinct()
            )
            state.levels[: target_level + 1] = [[] for _ in range(target_level + 1)]
            state.levels[target_level].append(self._write(merged, state))

    def _state(self) -> _IndexState:
        return _IndexState(
            **(read_latest_version(self._spark, self.folder) or asdict(self._new))
        )

    def _write(self, entries: DataFrame, state: _IndexState) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._table_name() as name:
            writer = entries.write.bucketBy(state.buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            )
            writer.saveAsTable(name, format="parquet", path=f"{self.folder}/{run}")
        return run

    def _entries(self, runs: list[str]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self.folder}/{run}" for run in runs)
        )

    def _read(self, run: str, state: _IndexState) -> DataFrame:
        location = f"{self.folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) "
                f"SORTED BY (high, low) INTO {state.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark reads bucketing only from its catalog.

        The table is dropped on exit, which leaves its data files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def deduplicate_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Run ``LineIndex.deduplicate`` on a new index. The smallest ``doc_id`` keeps a shared line."""
    return LineIndex(docs.sparkSession, None, min_key_length).deduplicate(docs, batches)


def _document_key() -> list[Column]:
    """Return the document id and a content hash that distinguishes texts sharing that id."""
    owner = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return [owner.alias("owner"), xxhash64("text").alias("version")]


def _id_ranges(line_hashes: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the ids into ascending ranges with similar line counts."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    quantile_ids = (
        quantiles
        and line_hashes.agg(
            percentile_approx("owner", quantiles, 10 * num_ranges)
        ).first()[0]
    )
    boundaries = sorted(set(quantile_ids or []))
    owner = col("owner")
    lower_bounds = [lit(True), *(owner > boundary for boundary in boundaries)]
    upper_bounds = [*(owner <= boundary for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def _compute_line_hashes(docs: DataFrame, min_key_length: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"], 4 << 20)
        ):
            lines = pc.split_pattern(chunk["text"], "\n")
            rows, line_numbers = expand_counts(pc.list_value_length(lines).to_numpy())
            keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
            length_mask = pc.utf8_length(keys).to_numpy() >= min_key_length
            digests = b"".join(
                map(xxhash.xxh3_128_digest, as_bytes(keys.filter(length_mask)))
            )
            high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            doc_keys = chunk.select(["owner", "version"]).take(rows[length_mask])
            yield pa.record_batch(
                [high, low, *doc_keys.columns, line_numbers[length_mask]],
                [*_ENTRY_COLUMNS, "version", "line"],
            )

    texts = docs.select(*_document_key(), sanitize_text("text").alias("text"))
    return texts.mapInArrow(hash_lines, f"{_RUN_SCHEMA}, version bigint, line bigint")


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("doc"), *_document_key())
    keyed_docs = keyed_docs.join(
        duplicate_lines.hint("shuffle_hash"), ["owner", "version"], "left"
    ).select(
        "doc",
        split(sanitize_text("doc.text"), "\n").alias("lines"),
        coalesce("lines", array()).alias("dropped"),
    )
    retained_lines_expr = (
        "transform(array_except(sequence(0L, size(lines) - 1), dropped), i -> lines[i])"
    )
    cleaned_doc = (
        col("doc")
        .withField("text", array_join(expr(retained_lines_expr), "\n"))
        .withField("n_lines", size("lines").cast("bigint"))
        .withField("n_dropped", size("dropped").cast("bigint"))
    )
    return keyed_docs.select(cleaned_doc.alias("doc")).select("doc.*")
