"""Vector column functions: validation, distances, hybrid scoring and string parsing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, split, when

from depotlens.functions.matrices import DISTANCES, to_doubles, to_matrix

_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_NUMBER_LIST_PATTERN = rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\z"


@dataclass(frozen=True)
class HybridWeights:
    """Weights for a hybrid score of cosine similarity and a value whose maximum is ``scale``."""

    similarity_weight: float = 0.7
    value_weight: float = 0.3
    scale: float = 5.0

    def of(self, similarity, value):
        """Compute the hybrid score from Spark columns or NumPy arrays."""
        return (
            self.similarity_weight * similarity + self.value_weight * value / self.scale
        )


def is_well_formed(vector_col: str, dimension: int) -> Column:
    """Check that the vector consists of exactly ``dimension`` finite numbers. Never null."""
    # array_contains returns null instead of false when the array has a null element.
    return expr(
        f"(size({vector_col}) = {dimension} AND NOT array_contains({vector_col}, float('-inf'))"
        f" AND array_max({vector_col}) < float('inf')) <=> true"
    )


def is_usable(vector_col: str, dimension: int) -> Column:
    """Check that the vector is well formed and nonzero. Never null."""
    is_nonzero = expr(f"array_max({vector_col}) != 0 OR array_min({vector_col}) != 0")
    return is_well_formed(vector_col, dimension) & is_nonzero


def vector_distance(left: str, right: str, metric: str = "euclidean") -> Column:
    """Compute the distance between two vector columns; null if either is null.

    A length mismatch raises an error, as it means the vectors come from different encoders. To
    compare a large table with a single vector, ``distance_to`` is about twice as fast.
    """
    return expr(distance_sql(left, right, metric))


def distance_sql(left: str, right: str, metric: str) -> str:
    """Build the Spark SQL expression for ``vector_distance``."""

    def build_sum_sql(term: str) -> str:
        terms = f"zip_with(CAST({left} AS array<double>), {right}, (a, b) -> {term})"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"

    norm_product = (
        f"sqrt({build_sum_sql('a * a')}) * sqrt({build_sum_sql('double(b) * b')})"
    )
    distance_expr = {
        "euclidean": f"sqrt({build_sum_sql('(a - b) * (a - b)')})",
        "manhattan": build_sum_sql("abs(a - b)"),
        "cosine": f"1 - try_divide({build_sum_sql('a * b')}, {norm_product})",
    }[metric]
    length_mismatch = f"array_size({left}) != array_size({right})"
    return f"if({length_mismatch}, raise_error('vectors differ in length'), {distance_expr})"


def distance_to(
    vector_col: Column | str, query: Sequence[float] | None, metric: str, dimension: int
) -> Column:
    """Compute the distance from each vector to ``query``.

    Returns null unless both are well formed. Cosine distance is also null if either is all zeros.
    """
    distance_fn = DISTANCES[metric]
    query_matrix = to_matrix(pa.array([query], pa.list_(pa.float64())), dimension)

    @arrow_udf("double")
    def distance(vectors: pa.Array) -> pa.Array:
        return to_doubles(distance_fn(query_matrix, to_matrix(vectors, dimension))[0])

    return distance(vector_col)


def parse_vectors(df: DataFrame, text_col: str, dimension: int) -> DataFrame:
    """Parse ``text_col`` as comma-separated numbers, optionally enclosed in square brackets.

    Adds ``parse_status`` (``ok``, ``missing``, ``malformed`` or ``wrong_length``),
    ``element_count`` (set if all elements are finite) and ``parsed_vector`` (set if ``ok``).
    """
    csv_text = expr(
        f"if(startswith(trim({text_col}), '[') AND endswith(trim({text_col}), ']'),"
        f" substring(trim({text_col}), 2, length(trim({text_col})) - 2), {text_col})"
    )
    numbers = when(
        csv_text.rlike(_NUMBER_LIST_PATTERN), split(csv_text, ",").cast("array<float>")
    )
    all_finite = (
        "array_min(_numbers) > float('-inf') AND array_max(_numbers) < float('inf')"
    )
    status = f"""CASE WHEN coalesce(trim({text_col}), '') = '' THEN 'missing'
                      WHEN element_count IS NULL THEN 'malformed'
                      WHEN element_count = {dimension} THEN 'ok'
                      ELSE 'wrong_length' END"""
    return (
        df.withColumn("_numbers", numbers)
        .withColumn("element_count", expr(f"if({all_finite}, size(_numbers), NULL)"))
        .withColumn("parse_status", expr(status))
        .withColumn(
            "parsed_vector", expr(f"if(element_count = {dimension}, _numbers, NULL)")
        )
        .select(*df.columns, "parse_status", "element_count", "parsed_vector")
    )
