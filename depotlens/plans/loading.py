"""Load feeds into typed tables, enforcing primary key, value and foreign key constraints.

Every distinct input row is written to the table or quarantined (``StoredTable.rejected``). Each
load is one batch, identified by ``batch`` or, by default, a fingerprint of its input files. Loads
are idempotent: a rerun adds no rows, while a new batch is validated against the existing keys and
appended.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, isnotnull, lit

from depotlens.embedding.columns import embed
from depotlens.embedding.encoders import Encoder
from depotlens.operators.conform import conform, row_validation_errors
from depotlens.operators.joins import union_all
from depotlens.schema import CORE_TABLES, EDGE_TABLES, TABLES, TableSpec
from depotlens.session import run_concurrently
from depotlens.sources.feeds import Source, fingerprint_inputs, read_table
from depotlens.sources.stored import REASON, StoredTable, get_output_table
from depotlens.sources.workspace import resolve_output_folder

__all__ = [
    "load_all_tables",
    "load_edge_tables",
    "load_order_items",
    "load_personnel_and_shipment_items",
    "load_purchase_orders",
    "load_shipments",
    "load_stock_levels",
    "load_suppliers",
    "load_supply_items",
    "load_warehouses",
    "rule_violations",
]

_log = logging.getLogger(__name__)


def load_suppliers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load suppliers, parsing contract dates as timestamps."""
    return load_table(spark, source, "suppliers", output, batch)


def load_supply_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load catalogue items, rejecting those that reference an unknown supplier."""
    return load_table(spark, source, "supply_items", output, batch)


def load_warehouses(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load warehouses without enforcing a foreign key on ``supplier_id``."""
    return load_table(spark, source, "warehouses", output, batch)


def load_stock_levels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load stock levels, rejecting rows that reference an unknown item or warehouse."""
    return load_table(spark, source, "stock_levels", output, batch)


def load_purchase_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load purchase orders, storing both the raw and the parsed delivery date."""
    return load_table(spark, source, "purchase_orders", output, batch)


def load_order_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load deduplicated order lines, rejecting those that reference an unknown order or item."""
    return load_table(spark, source, "order_items", output, batch)


def load_shipments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load shipments, keeping the earliest row for each shipment ID."""
    return load_table(spark, source, "shipments", output, batch)


def load_personnel_and_shipment_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load warehouse personnel and shipment lines, and return load statistics."""
    return _load_concurrently(
        spark, source, ["personnel", "shipment_items"], output, batch
    )


def load_edge_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load the three edge tables from the edge feed and return load statistics."""
    return _load_concurrently(
        spark, source, [spec.name for spec in EDGE_TABLES], output, batch
    )


def load_all_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load all twelve core tables and return cumulative load statistics across all batches.

    Foreign keys are validated against the loaded parent tables, so rejections cascade to child
    rows. Independent tables load concurrently, and a rerun resumes with the unfinished tables.
    """
    output = resolve_output_folder(spark, output)
    tables = {
        spec.name: get_output_table(spark, output, spec.name) for spec in CORE_TABLES
    }

    def load(name: str) -> DataFrame:
        spec = TABLES[name]
        parent_keys = {
            p: tables[p].read().select(TABLES[p].key) for p in spec.parents.values()
        }
        rows = read_table(spark, source, name)
        load_batch(
            tables[name],
            rows,
            spec,
            parent_keys,
            batch or fingerprint_inputs(spark, source, [name]),
        )
        return _get_load_stats(tables[name], name)

    sorter = TopologicalSorter(
        {spec.name: spec.parents.values() for spec in CORE_TABLES}
    )
    sorter.prepare()
    load_stats = []
    while ready_tables := sorter.get_ready():
        load_stats += run_concurrently(spark, load, ready_tables)
        sorter.done(*ready_tables)
    return union_all(load_stats)


def rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the input rows that fail each row-level validation rule, without loading them."""
    errors = union_all(
        read_table(spark, source, spec.name).select(
            lit(spec.name).alias("table_name"),
            explode(array(*row_validation_errors(spec))).alias(REASON),
        )
        for spec in CORE_TABLES
    )
    grouped_errors = errors.filter(isnotnull(REASON)).groupBy("table_name", REASON)
    return grouped_errors.agg(count("*").alias("row_count"))


def load_table(
    spark: SparkSession,
    source: Source,
    name: str,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Load one table, validating foreign keys against ``source``, and return the stored rows."""
    spec = TABLES[name]
    table = get_output_table(spark, output, name)
    parent_keys = {
        parent: read_table(spark, source, parent).select(TABLES[parent].key)
        for parent in spec.parents.values()
    }
    rows = read_table(spark, source, name)
    batch = batch or output and fingerprint_inputs(spark, source, [name])
    load_batch(table, rows, spec, parent_keys, batch, encoder)
    return table.read()


def load_batch(
    table: StoredTable,
    rows: DataFrame,
    spec: TableSpec,
    parent_keys: Mapping[str, DataFrame],
    batch: str | None,
    encoder: Encoder | None = None,
) -> None:
    """Validate and append one batch, unless it has already been loaded.

    If ``encoder`` is given, all vectors in the resulting table come from that encoder. Existing
    rows are re-embedded if their vectors came from a feed or a different encoder.
    """
    if encoder and table.exists():
        embed_stored_rows(table, spec, encoder)
    if table.holds(batch):
        _log.info(
            "%s already holds batch %s, which is not loaded again", table.path, batch
        )
        return
    existing_keys = (
        table.read().select(spec.key) if spec.key and table.exists() else None
    )
    validated = conform(
        rows.drop(spec.vector) if encoder else rows, spec, parent_keys, existing_keys
    )
    if encoder:
        validated = validated.withColumn(spec.vector, embed(spec.text, encoder))
    table.append(
        validated, batch, {"loaded": True, "encoder": encoder and encoder.identity}
    )


def embed_stored_rows(table: StoredTable, spec: TableSpec, encoder: Encoder) -> None:
    """Recompute the text embeddings of all stored rows unless they came from ``encoder``."""
    if table.properties().get("encoder") != encoder.identity:
        embedded = table.read().withColumn(spec.vector, embed(spec.text, encoder))
        table.replace(embedded, properties={"encoder": encoder.identity})


def _load_concurrently(
    spark: SparkSession,
    source: Source,
    names: list[str],
    output: str | None,
    batch: str | None,
) -> DataFrame:
    output = resolve_output_folder(spark, output)

    def load(name: str) -> DataFrame:
        load_table(spark, source, name, output, batch)
        return _get_load_stats(get_output_table(spark, output, name), name)

    return union_all(run_concurrently(spark, load, names))


def _get_load_stats(table: StoredTable, name: str) -> DataFrame:
    return table.account().selectExpr(f"'{name}' AS table_name", "*")
