"""Naive Python reference implementations of the library's logic, plus small test helpers."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from depotlens.schema import TABLES


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def word_hash(text: str | None) -> list[float] | None:
    sums = [0] * 64
    for word in re.findall("[a-z0-9]+", (text or "").lower()):
        for i, digit in enumerate(hashlib.sha256(word.encode()).hexdigest()):
            sums[i] += 2 * int(digit, 16) - 15
    norm = math.hypot(*sums)
    return [value / norm for value in sums] if norm else None


def usable_vectors(data_dir: str, table_name: str) -> dict[int, np.ndarray]:
    spec = TABLES[table_name]
    data = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    vectors = {
        key: np.array(v or [], float)
        for key, v in zip(data[spec.key], data[spec.vector])
    }
    return {
        k: v
        for k, v in vectors.items()
        if len(v) == 96 and np.isfinite(v).all() and v.any()
    }
