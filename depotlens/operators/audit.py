"""Detect primary and foreign key violations across multiple tables in one job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import ArrayType

from depotlens.operators.joins import union_all
from depotlens.schema import TableSpec

_PK_VIOLATION_CONDITION = "row_count > 1 OR key_value IS NULL"


def primary_key_violations(
    tables: Mapping[str, DataFrame], specs: list[TableSpec]
) -> DataFrame:
    """Return one row per null or duplicate primary key value in each table.

    ``row_count`` and ``distinct_rows`` are the total and distinct row counts for the key. If a
    table is expected to have unique keys and has no violations, only its key column is read. Rows
    are compared by a 128-bit fingerprint to avoid shuffling text and vector columns.
    """

    def select_keys(spec: TableSpec, *extra_exprs: str) -> DataFrame:
        key_exprs = (f"'{spec.name}' AS table_name", f"{spec.key} AS key_value")
        return tables[spec.name].selectExpr(*key_exprs, *extra_exprs)

    tables_to_hash = {spec.name for spec in specs if spec.repeats}
    if expected_unique := [select_keys(spec) for spec in specs if not spec.repeats]:
        grouped = union_all(expected_unique).groupBy("table_name", "key_value")
        violations = grouped.agg(count("*").alias("row_count")).filter(
            _PK_VIOLATION_CONDITION
        )
        tables_to_hash |= {
            row.table_name
            for row in violations.select("table_name").distinct().collect()
        }
        if not tables_to_hash:
            return violations.withColumn("distinct_rows", col("row_count")).filter(
                "false"
            )

    row_hashes = union_all(
        select_keys(s, *_row_hash_exprs(tables[s.name]))
        for s in specs
        if s.name in tables_to_hash
    )
    return (
        row_hashes.groupBy(*row_hashes.columns)
        .count()
        .groupBy("table_name", "key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(_PK_VIOLATION_CONDITION)
    )


def foreign_key_violations(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Return each non-null foreign key value missing from its parent, with its ``orphan_rows``.

    Child rows are counted per value before the join, so a hot key contributes only one row.
    """
    specs = {spec.name: spec for spec in specs}
    foreign_keys = [
        (name, *reference)
        for name, spec in specs.items()
        for reference in spec.parents.items()
    ]
    child_keys = union_all(
        tables[child].selectExpr(
            f"'{child}' AS child_table",
            f"'{column}' AS child_column",
            f"{column} AS missing_key",
            f"'{parent}' AS parent_table",
        )
        for child, column, parent in foreign_keys
    )
    parent_keys = union_all(
        tables[parent].selectExpr(
            f"'{parent}' AS parent_table", f"{specs[parent].key} missing_key"
        )
        for parent in sorted({parent for _, _, parent in foreign_keys})
    )
    return (
        child_keys.filter("missing_key IS NOT NULL")
        .groupBy(*child_keys.columns)
        .agg(count("*").alias("orphan_rows"))
        .join(parent_keys.distinct(), parent_keys.columns, "left_anti")
        .select(*child_keys.columns, "orphan_rows")
    )


def find_invalid_values(
    df: DataFrame, lookups: Mapping[str, DataFrame | None], invalid_condition: str
) -> DataFrame:
    """Find the distinct key column values that match ``invalid_condition`` in a single scan.

    ``lookups`` maps each column to an optional single-column lookup table. The condition can
    reference ``column_name``, ``value``, ``uses`` (the value's row count) and ``listed`` (whether
    it is in the lookup table). The result contains the first three, plus ``faulty`` and
    ``most_uses``. Each column's valid values are aggregated into one row with a null ``value``, so
    the result grows only with the number of invalid values.
    """
    stack_args = ", ".join(f"'{column}', bigint({column})" for column in lookups)
    value_dfs = [
        df.selectExpr(
            f"stack({len(lookups)}, {stack_args}) AS (column_name, value)", "true used"
        )
    ]
    value_dfs += [
        lookup_df.toDF("key").selectExpr(
            f"'{column}' column_name", "bigint(key) value", "false used"
        )
        for column, lookup_df in lookups.items()
        if lookup_df is not None
    ]
    return (
        union_all(value_dfs)
        .groupBy("column_name", "value")
        .agg(expr("count_if(used) AS uses"), expr("bool_or(NOT used) AS listed"))
        .filter("uses > 0")
        .withColumn("faulty", expr(invalid_condition))
        .groupBy("column_name", "faulty", expr("if(faulty, value, NULL) AS value"))
        .agg(F.sum("uses").alias("uses"), F.max("uses").alias("most_uses"))
    )


def _row_hash_exprs(df: DataFrame) -> list[str]:
    # xxhash64 skips nulls, so their positions must be encoded explicitly.
    hash_inputs = []
    for field in df.schema:
        name = field.name
        hash_inputs += [f"isnull({name})", name]
        if isinstance(field.dataType, ArrayType):
            hash_inputs.append(
                f"if(exists({name}, x -> x IS NULL), string({name}), NULL)"
            )
    return [
        f"xxhash64({seed}, {', '.join(hash_inputs)}) AS _hash_{seed}" for seed in (1, 2)
    ]
