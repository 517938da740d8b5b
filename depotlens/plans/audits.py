"""Read-only data quality reports on the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from depotlens.functions.vectors import is_usable, is_well_formed, parse_vectors
from depotlens.operators.audit import (
    find_invalid_values,
    foreign_key_violations,
    primary_key_violations,
)
from depotlens.operators.joins import lookup, union_all
from depotlens.schema import (
    CORE_TABLES,
    EDGE_TABLES,
    EXTRA_TABLES,
    FEED_DIMENSION,
    TABLES,
    VECTOR_TYPE,
    TableSpec,
)
from depotlens.session import run_concurrently
from depotlens.sources.feeds import Source, read_table
from depotlens.sources.stored import get_output_table
from depotlens.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "audit_all_constraints",
    "column_profile",
    "embedding_coverage_audit",
    "foreign_key_audit",
    "parse_text_vectors",
    "primary_key_audit",
]


def primary_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and duplicate primary keys. ``distinct_rows`` is 1 for exact duplicates."""
    return primary_key_violations(_read_core_tables(spark, source), list(CORE_TABLES))


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphaned foreign key values and their row counts."""
    return foreign_key_violations(_read_core_tables(spark, source), CORE_TABLES)


def audit_all_constraints(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the rows violating each primary and foreign key, including in staff and edge tables.

    Violating rows are written to ``<output>/violations/<table>``, once per ``broken_column``.
    Every duplicate row is counted, and a parent's violations do not cascade to its children.
    """
    output = resolve_output_folder(spark, output)

    def audit_table(spec: TableSpec) -> DataFrame:
        df = read_table(spark, source, spec.name)
        references = {spec.key: None} | {
            col: read_table(spark, source, parent).select(TABLES[parent].key)
            for col, parent in spec.parents.items()
        }
        is_pk = f"column_name = '{spec.key}'"
        kind_expr = f"if({is_pk}, 'primary', 'foreign') AS constraint_kind"
        is_invalid = (
            f"if({is_pk}, value IS NULL OR uses > 1, value IS NOT NULL AND NOT listed)"
        )
        values = materialize(find_invalid_values(df, references, is_invalid))

        # Join on a struct so that null keys also match.
        structs = ", ".join(
            f"struct('{col}' column_name, {col} value)" for col in references
        )
        exploded = df.withColumn("_use", expr(f"explode(array({structs}))"))
        invalid_keys = values.filter("faulty").selectExpr(
            "struct(column_name, value) AS _use"
        )
        invalid_df = lookup(
            exploded, invalid_keys, "_use", "left_semi", spread_by=list(references)
        )
        invalid_df = invalid_df.select("_use.column_name", *df.columns)
        violations = invalid_df.selectExpr(
            "column_name AS broken_column", kind_expr, *df.columns
        )
        get_output_table(spark, output, f"violations/{spec.name}").replace(violations)

        parents = [f"('{spec.key}', string(NULL))", *map(repr, spec.parents.items())]
        constraints = spark.sql(f"VALUES {', '.join(parents)}").toDF(
            "column_name", "parent_table"
        )
        counts = values.groupBy("column_name").agg(
            expr("sum(uses) AS row_count"),
            expr("sum(uses) FILTER (WHERE faulty) AS violating_rows"),
            expr("count(value) AS violating_values"),
        )
        constraint_cols = (
            f"'{spec.name}' AS table_name",
            "column_name",
            kind_expr,
            "parent_table",
        )
        summary = constraints.join(counts, "column_name", "left").fillna(0)
        return summary.selectExpr(*constraint_cols, *counts.columns[1:])

    keyed_specs = [
        spec for spec in CORE_TABLES + EXTRA_TABLES + EDGE_TABLES if spec.key
    ]
    return union_all(run_concurrently(spark, audit_table, keyed_specs))


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report row and null counts for every column of the core tables, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = ", ".join(
            f"'{col}', count_if({col} IS NULL)" for col in df.columns
        )
        return df.selectExpr(
            "count(*) AS row_count", f"map({null_counts}) AS counts"
        ).selectExpr(
            f"'{name}' AS table_name",
            "explode(counts) AS (column_name, null_count)",
            "row_count",
        )

    return union_all(
        profile_table(*table) for table in _read_core_tables(spark, source).items()
    )


def embedding_coverage_audit(
    spark: SparkSession, source: Source, dimension: int = FEED_DIMENSION
) -> DataFrame:
    """Count the null, malformed, zero and usable vectors in each table.

    ``needs_embedding`` counts the rows that have text but no usable vector.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        df = read_table(spark, source, spec.name).select(
            spec.key,
            isnotnull(spec.vector).alias("present"),
            is_well_formed(spec.vector, dimension).alias("well_formed"),
            is_usable(spec.vector, dimension).alias("usable"),
            expr(f"{spec.text} != '' AS has_text"),
        )
        return (df.distinct() if spec.repeats else df).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            "count_if(NOT present) AS null_vectors",
            "count_if(present AND NOT well_formed) AS malformed_vectors",
            "count_if(well_formed AND NOT usable) AS zero_vectors",
            "count_if(usable) AS usable_vectors",
            "count_if(has_text AND NOT usable) AS needs_embedding",
        )

    return union_all(
        audit_table(spec)
        for spec in CORE_TABLES
        if VECTOR_TYPE in spec.columns.values()
    )


def parse_text_vectors(
    spark: SparkSession, source: Source, dimension: int = FEED_DIMENSION
) -> DataFrame:
    """Parse each document's text-encoded vector, reporting any failure in ``parse_status``."""
    documents = read_table(spark, source, "procurement_documents")
    return parse_vectors(documents, "document_text_vector", dimension).select(
        "document_id", "date_uploaded", "parse_status", "element_count", "parsed_vector"
    )


def _read_core_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, source, spec.name) for spec in CORE_TABLES}
