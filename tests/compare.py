"""Helpers for comparing Spark results with reference SQL run in DuckDB over a feed directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, feed_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(feed_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, feed_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(sql, feed_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for floats."""
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name, dtype in _describe_schema(actual):
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if dtype not in ("double", "list<float>"):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        ), name
        if dtype != "double":
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        np.testing.assert_allclose(
            actual_col.to_numpy(zero_copy_only=False),
            expected_col.to_numpy(zero_copy_only=False),
            rtol=1e-9 if dtype == "double" else 2e-7,
            atol=1e-9,
            err_msg=name,
        )


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error rarely affects the order."""
    exact_keys, approx_keys = {}, {}
    for name, dtype in _describe_schema(table):
        if dtype == "double":
            approx_keys[name] = pc.round(table[name], 6)
        elif dtype == "list<float>":
            prefixes = pc.list_slice(table[name], 0, 8).to_pylist()
            approx_keys[name] = pa.array(
                [str(prefix) for prefix in prefixes], pa.string()
            )
        else:
            exact_keys[name] = table[name]
    keys = pa.table(exact_keys | approx_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
