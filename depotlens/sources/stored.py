"""Versioned Parquet tables with atomic commits.

Spark writes each batch to its own folder, which readers ignore until a small version file
references it. A failed run therefore leaves the table unchanged, and an already committed batch
is skipped on retry. Files are never overwritten or deleted. Each table supports only one writer
at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructType

from depotlens.schema import TABLES
from depotlens.sources.files import Location
from depotlens.sources.versions import read_latest_version, publish_version
from depotlens.sources.workspace import resolve_output_folder

# Optional validation columns outside the table schema. Rows with a reject reason are quarantined.
REASON, COPIES, RAW_ROW = VERDICT_COLUMNS = ("reject_reason", "copies", "raw_row")

_LOAD_STATS_EXPRS = {
    "input_rows": f"sum({COPIES})",
    "repeated_rows": f"sum({COPIES} - 1)",
    "rejected_rows": f"count({REASON})",
    "loaded_rows": f"count_if({REASON} IS NULL)",
}
_log = logging.getLogger(__name__)


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    origin: str | None = None
    quarantine_schema: dict | None = None
    quarantine: list[str] = field(default_factory=list)
    account: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def holds(self, batch_id: str | None, epoch: int) -> bool:
        return self.batches.get(batch_id, -1) >= epoch


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    Writes that specify a ``batch_id`` are idempotent. A stream reuses one batch ID and increments
    ``epoch``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return self._latest().number

    def exists(self) -> bool:
        return self.version() > 0

    def holds(self, batch_id: str | None, epoch: int = 0) -> bool:
        """Return whether the batch has been committed at ``epoch`` or later."""
        return self._latest().holds(batch_id, epoch)

    def properties(self) -> dict:
        """Return the table properties committed with the data."""
        return self._published().properties

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the DataFrame."""
        version = self._published()
        return self._scan(version.folders, version.schema)

    def rejected(self) -> DataFrame:
        """Return the raw quarantined rows with their reject reason and occurrence count."""
        version = self._published()
        quarantine_df = self._scan(version.quarantine, version.quarantine_schema)
        return quarantine_df.select(f"{RAW_ROW}.*", REASON, COPIES)

    def account(self) -> DataFrame:
        """Return input, duplicate, rejected and loaded row counts across all validated batches."""
        counts = self._published().account
        count_exprs = (
            f"{counts.get(name, 0)}L AS {name}" for name in _LOAD_STATS_EXPRS
        )
        return self.spark.sql(f"SELECT {', '.join(count_exprs)}")

    def live_folders(self) -> list[str]:
        """Return the current version's folders. A retention job may delete older ones."""
        version = self._published()
        return [
            f"{self.path}/{folder}" for folder in version.folders + version.quarantine
        ]

    def create(self, schema_ddl: str) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self._publish(_Version(schema=DataType.fromDDL(schema_ddl).jsonValue()))

    def append(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        properties: dict | None = None,
    ) -> None:
        """Append rows, matching columns by name. Missing columns are read as null."""
        version = self._latest()
        if not version.holds(batch_id, 0):
            version.folders += self._write(rows, version)
            self._publish(version, batch_id, properties=properties)

    def replace(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        epoch: int = 0,
        properties: dict | None = None,
        origin: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        version = self._latest()
        if not version.holds(batch_id, epoch):
            version.schema = None
            if REASON in rows.columns:
                version.quarantine, version.account = [], {}
            version.folders = self._write(rows, version)
            self._publish(version, batch_id, epoch, properties, origin)

    def comes_from(self, origin: str | None) -> bool:
        """Return whether the last write recorded ``origin`` as the fingerprint of its inputs."""
        return origin is not None and self._latest().origin == origin

    def refresh(
        self,
        origin: str | None,
        compute: Callable[[], DataFrame],
        properties: dict | None = None,
    ) -> DataFrame:
        """Read the table, first rebuilding it unless its input fingerprint matches ``origin``."""
        if not self.comes_from(origin):
            self.replace(compute(), properties=properties, origin=origin)
        return self.read()

    def _scan(self, folders: list[str], schema: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame, version: _Version) -> list[str]:
        """Write a batch, record its schema and validation results, and return accepted folders."""
        rows = self._fit(rows, version)
        if REASON not in rows.columns:
            return self._write_folders(rows)
        status_col = expr(f"if({REASON} IS NULL, 'accepted', 'quarantined')")
        folders = self._write_folders(rows.withColumn("verdict", status_col), "verdict")
        version.quarantine_schema = rows.select(*VERDICT_COLUMNS).schema.jsonValue()
        version.quarantine += [
            folder for folder in folders if folder.endswith("quarantined")
        ]
        stats_df = self._scan(folders, version.quarantine_schema).selectExpr(
            *_LOAD_STATS_EXPRS.values()
        )
        for name, count in zip(_LOAD_STATS_EXPRS, stats_df.first()):
            version.account[name] = version.account.get(name, 0) + (count or 0)
        return [folder for folder in folders if folder.endswith("accepted")]

    def _write_folders(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        folder = f"batch-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        if not partition_by:
            return [folder]
        names = Location(self.spark, f"{self.path}/{folder}").names()
        return [
            f"{folder}/{name}"
            for name in sorted(names)
            if name.startswith(f"{partition_by}=")
        ]

    def _fit(self, rows: DataFrame, version: _Version) -> DataFrame:
        """Cast ``rows`` to the table schema, or adopt their schema if the table has none."""
        input_schema = StructType(
            [col for col in rows.schema if col.name not in VERDICT_COLUMNS]
        )
        version.schema = version.schema or input_schema.jsonValue()
        table_schema = StructType.fromJson(version.schema)
        unknown_columns = [
            name for name in input_schema.names if name not in table_schema.names
        ]
        if unknown_columns:
            raise ValueError(f"{self.path} has no column {', '.join(unknown_columns)}")
        casts = {
            name: F.col(name).cast(table_schema[name].dataType.simpleString())
            for name in input_schema.names
            if input_schema[name].simpleString() != table_schema[name].simpleString()
        }
        return rows.withColumns(casts) if casts else rows

    def _latest(self) -> _Version:
        return _Version(**read_latest_version(self.spark, self.path))

    def _published(self) -> _Version:
        version = self._latest()
        if not version.number:
            raise FileNotFoundError(f"no table is published at {self.path}")
        return version

    def _publish(
        self,
        version: _Version,
        batch_id: str | None = None,
        epoch: int = 0,
        properties: dict | None = None,
        origin: str | None = None,
    ) -> None:
        version.number += 1
        version.origin = origin
        version.properties.update(properties or {})
        if batch_id:
            version.batches[batch_id] = epoch
        publish_version(self.spark, self.path, asdict(version))
        _log.info(
            "published version %d of %s (batch %s)", version.number, self.path, batch_id
        )


def get_output_table(spark: SparkSession, output: str | None, name: str) -> StoredTable:
    """Return the table ``name`` in a job's output folder."""
    return StoredTable(spark, f"{resolve_output_folder(spark, output)}/{name}")


def open_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables loaded into ``folder``, for use as the source of any batch job."""
    tables = {name: StoredTable(spark, f"{folder}/{name}") for name in TABLES}
    return {name: table.read() for name, table in tables.items() if table.exists()}
