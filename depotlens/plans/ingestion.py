"""Ingestion, upsert and backfill jobs that store text together with its embedding.

The ``ingest_*`` jobs are validated loads (see ``loading``) that ignore any vector in the source
and embed the full text. Rows whose text cannot be embedded are stored with a null vector. The
jobs persist all columns but omit long text columns from the returned DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from depotlens.embedding.columns import embed
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.embedding.sentence_model import ModelRegistry
from depotlens.functions.dates import parse_time
from depotlens.operators.conform import conform, join_reasons, with_validation_result
from depotlens.operators.joins import union_all
from depotlens.operators.ranking import top_k_per_group
from depotlens.plans.loading import embed_stored_rows, load_table
from depotlens.schema import CATEGORY_COLUMNS, CORE_TABLES, TABLES, TableSpec
from depotlens.session import run_concurrently
from depotlens.sources.feeds import Source, fingerprint_inputs, read_table
from depotlens.sources.keyed import KeyedTable
from depotlens.sources.stored import REASON, VERDICT_COLUMNS, get_output_table
from depotlens.sources.workspace import materialized, resolve_output_folder

__all__ = [
    "backfill_log_embeddings",
    "embed_all_texts",
    "embed_delay_categories",
    "embed_weight_categories",
    "embed_with_sentence_model",
    "ingest_customer_questions",
    "ingest_maintenance_logs",
    "ingest_procurement_documents",
    "ingest_shipment_reports",
    "ingest_supplier_reviews",
    "ingest_user_questions",
    "load_delivery",
    "upsert_procurement_documents",
]

# Sort key for a document's uploads. The greatest value is the latest revision; nulls sort lowest.
REVISION_ORDER = ("date_uploaded", "document_name", "document_text", "supplier_id")


def ingest_maintenance_logs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Load and embed maintenance logs, validating their item references."""
    return load_table(spark, source, "maintenance_logs", output, batch, encoder).drop(
        "log_text"
    )


def ingest_procurement_documents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Load and embed contracts and tenders, keeping the first valid upload per document id."""
    documents = load_table(
        spark, source, "procurement_documents", output, batch, encoder
    )
    return documents.drop("document_text")


def ingest_shipment_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Load and embed shipment reports, validating their shipment references."""
    return load_table(spark, source, "shipment_reports", output, batch, encoder).drop(
        "report_text"
    )


def ingest_supplier_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Load and embed supplier reviews, validating their supplier references."""
    reviews = load_table(spark, source, "supplier_reviews", output, batch, encoder)
    return reviews.drop("review_text", "transit_delay_category")


def ingest_user_questions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Load and embed user questions so that searches can reference them by id."""
    return load_table(spark, source, "user_questions", output, batch, encoder)


def ingest_customer_questions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Load and embed customer questions. The table has no primary key, so duplicates are kept."""
    return load_table(spark, source, "customer_questions", output, batch, encoder)


def upsert_procurement_documents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Upsert a batch of uploads into a table holding the latest revision of each document.

    Only uploads newer than the stored revision are embedded and written, so batches can arrive
    in any order. Uploads without an id or a valid timestamp are quarantined in
    ``<output>/skipped_uploads``. All batches must use the same encoder.
    """
    output = resolve_output_folder(spark, output)
    table = KeyedTable(spark, f"{output}/latest_documents", "document_id")
    quarantine = get_output_table(spark, output, "skipped_uploads")
    if quarantine.exists() and quarantine.properties()["encoder"] != encoder.identity:
        raise ValueError(f"the vectors in {table.path} were made by another encoder")
    batch = batch or fingerprint_inputs(spark, source, ["procurement_documents"])
    if not table.holds(batch):
        uploads = read_table(spark, source, "procurement_documents").drop(
            "document_text_vector"
        )
        uploaded_at = parse_time("date_uploaded")
        rejection_reasons = [
            when(isnull("document_id"), "document_id is null"),
            when(isnull(uploaded_at), "date_uploaded is not a valid time"),
        ]
        typed_columns = {name: col(name) for name in uploads.columns} | {
            "date_uploaded": uploaded_at
        }
        validated = with_validation_result(
            uploads.select("*", join_reasons(rejection_reasons)), typed_columns
        )
        quarantine.append(
            validated.filter(isnotnull(REASON)), batch, {"encoder": encoder.identity}
        )

        newest_first = [desc_nulls_last(column) for column in REVISION_ORDER]
        valid_uploads = validated.filter(isnull(REASON)).drop(*VERDICT_COLUMNS)
        latest = top_k_per_group(valid_uploads, ["document_id"], newest_first, 1)
        if table.exists():
            revision = struct(*REVISION_ORDER)
            existing = table.near(uploads).select(
                "document_id", revision.alias("stored")
            )
            is_newer = isnull("stored") | (revision > col("stored"))
            # Stored revisions include the full text, so shuffle only those with ids in this batch.
            matched = existing.join(
                uploads.select("document_id").distinct(), "document_id"
            )
            latest = (
                latest.join(matched, "document_id", "left")
                .filter(is_newer)
                .drop("stored")
            )
        changes = latest.withColumn(
            "document_text_vector", embed("document_text", encoder)
        )
        with materialized(changes) as changes:
            table.upsert(changes, batch)
    return table.read().drop("document_text")


def load_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Append a batch of items and maintenance logs, then re-embed all stored logs.

    New items are appended without validation. A log is quarantined if its item is in neither this
    batch nor an earlier one. Returns all stored logs, with their batch number in ``delivery``.
    """
    output, spec = resolve_output_folder(spark, output), TABLES["maintenance_logs"]
    items, logs = (
        get_output_table(spark, output, name) for name in ("supply_items", spec.name)
    )
    batch = batch or fingerprint_inputs(spark, source, ["supply_items", spec.name])
    new_items = read_table(spark, source, "supply_items")
    if items.exists():
        new_items = new_items.join(items.read(), "item_id", "left_anti")
    items.append(new_items, batch, {"loaded": True})
    if not logs.holds(batch):
        existing_keys = logs.read().select(spec.key) if logs.exists() else None
        batch_number = (
            logs.properties().get("deliveries", 0) + 1 if logs.exists() else 1
        )
        parent_keys = {"supply_items": items.read().select("item_id")}
        validated = conform(
            read_table(spark, source, spec.name), spec, parent_keys, existing_keys
        )
        properties = {"loaded": True, "encoder": None, "deliveries": batch_number}
        logs.append(
            validated.withColumn("delivery", lit(batch_number)), batch, properties
        )
    embed_stored_rows(logs, spec, encoder)
    return logs.read().select(
        "log_id", "delivery", "item_id", "maintenance_date", spec.vector
    )


def backfill_log_embeddings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Re-embed all logs, recording in ``had_vector`` whether an existing vector was replaced."""

    def recompute_embeddings(logs: DataFrame) -> DataFrame:
        flagged = logs.withColumn("had_vector", isnotnull("log_text_vector"))
        # Drop the old vectors before deduplicating to keep them out of the shuffle.
        deduplicated = flagged.drop("log_text_vector").distinct()
        return deduplicated.withColumn("log_text_vector", embed("log_text", encoder))

    step = f"backfill by {encoder.identity}"
    properties = {"encoder": encoder.identity}
    logs = rewrite_table(
        spark,
        source,
        "maintenance_logs",
        recompute_embeddings,
        output,
        step,
        properties,
    )
    return logs.select(
        "log_id", "item_id", "maintenance_date", "had_vector", "log_text_vector"
    )


def embed_weight_categories(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Embed each item's weight category as ``weight_category_vector``."""
    items = embed_categories(spark, source, "supply_items", output, encoder)
    return items.select("item_id", *CATEGORY_COLUMNS["supply_items"])


def embed_delay_categories(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Embed each review's delay category as ``transit_delay_vector``."""
    reviews = embed_categories(spark, source, "supplier_reviews", output, encoder)
    return reviews.select("review_id", *CATEGORY_COLUMNS["supplier_reviews"])


def embed_all_texts(
    spark: SparkSession, source: Source, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return an ``embedding`` for each distinct (id, text) pair in the five free-text tables."""

    def read_texts(spec: TableSpec) -> DataFrame:
        df = read_table(spark, source, spec.name).selectExpr(
            f"'{spec.name}' AS source_table",
            f"{spec.key} AS source_id",
            f"{spec.text} AS text",
        )
        return df.distinct() if spec.repeats else df

    texts = union_all(read_texts(spec) for spec in CORE_TABLES if spec.text)
    return texts.withColumn("embedding", embed("text", encoder)).drop("text")


def embed_with_sentence_model(
    spark: SparkSession,
    source: Source,
    model_location: str,
    output: str | None = None,
    model_name: str = "sentences",
) -> DataFrame:
    """Register the ONNX model at ``model_location``, embed all texts and store the embeddings."""
    output = resolve_output_folder(spark, output)
    encoder = ModelRegistry(spark, f"{output}/registry").register(
        model_name, model_location
    )
    text_tables = [spec.name for spec in CORE_TABLES if spec.text]
    return get_output_table(spark, output, f"embeddings/{model_name}").refresh(
        fingerprint_inputs(spark, source, text_tables, encoder.identity),
        lambda: embed_all_texts(spark, source, encoder),
    )


def embed_tables(
    spark: SparkSession, source: Source, names: list[str], output: str, encoder: Encoder
) -> dict[str, DataFrame]:
    """Embed and store tables without validation, skipping any that are already up to date."""

    def embed_and_store(name: str) -> DataFrame:
        spec = TABLES[name]
        df = read_table(spark, source, name).drop(spec.vector)
        df = df.distinct() if spec.repeats else df
        return get_output_table(spark, output, name).refresh(
            fingerprint_inputs(spark, source, [name], encoder.identity),
            lambda: df.withColumn(spec.vector, embed(spec.text, encoder)),
        )

    return dict(zip(names, run_concurrently(spark, embed_and_store, names)))


def embed_categories(
    spark: SparkSession, source: Source, name: str, output: str | None, encoder: Encoder
) -> DataFrame:
    """Add and populate a table's category vector column in a single commit."""
    category_col, vector_col = CATEGORY_COLUMNS[name]

    def add_vectors(df: DataFrame) -> DataFrame:
        return df.withColumn(vector_col, embed(category_col, encoder))

    return rewrite_table(
        spark, source, name, add_vectors, output, f"{vector_col} {encoder.identity}"
    )


def rewrite_table(
    spark: SparkSession,
    source: Source,
    name: str,
    change: Callable[[DataFrame], DataFrame],
    output: str | None,
    step: str | None,
    properties: Mapping | None = None,
) -> DataFrame:
    """Apply ``change`` and commit a new table version, unless ``step`` produced the current one.

    A table that was loaded into ``output`` is transformed from its stored rows. Any other table
    is a copy of the one in ``source``, and is recopied and transformed in a single pass whenever
    the source has changed.
    """
    table = get_output_table(spark, output, name)
    stored_properties = table.properties() if table.exists() else {}
    fingerprint = (
        None
        if stored_properties.get("loaded")
        else output and fingerprint_inputs(spark, source, [name])
    )
    properties = {**(properties or {}), "copy_of": fingerprint}
    if (
        stored_properties.get("loaded")
        or fingerprint
        and fingerprint == stored_properties.get("copy_of")
    ):
        return table.refresh(step, lambda: change(table.read()), properties)
    table.replace(
        change(read_table(spark, source, name)), properties=properties, origin=step
    )
    return table.read()
