"""Helpers for processing vector columns as NumPy matrices within a task.

A missing vector is represented as a row of NaN, which propagates to a null result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_IN_CACHE = 256


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector.

    Accepts numeric arrays, or finite floats or doubles serialized by ``pack``. Any array that is
    not exactly ``dimension`` finite numbers is treated as missing.
    """
    if vectors.type in (pa.binary(), pa.large_binary()):
        is_float32 = len(vectors) and len(vectors[0].as_py()) == 4 * dimension
        return np.asarray(
            unpack(vectors, dimension, np.float32 if is_float32 else float), float
        )
    is_valid = pc.list_value_length(vectors).to_numpy(zero_copy_only=False) == dimension
    values = pc.list_flatten(vectors if is_valid.all() else vectors.filter(is_valid))
    values = values.to_numpy(zero_copy_only=False).reshape(-1, dimension)
    matrix = np.empty((len(vectors), dimension))
    matrix[is_valid] = values
    is_valid[is_valid] = np.isfinite(values).all(axis=1)
    matrix[~is_valid] = np.nan
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """An ``array<float>`` column from the rows of a matrix."""
    is_missing = np.isnan(matrix[:, 0])
    offsets = np.append(0, np.cumsum(~is_missing) * matrix.shape[1]).astype(np.int32)
    values = matrix[~is_missing].astype(np.float32, copy=False).ravel()
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(is_missing))


def to_doubles(values: np.ndarray) -> pa.Array:
    """Convert values to a ``double`` column, replacing NaN with null."""
    return pa.array(values, pa.float64(), mask=np.isnan(values))


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to raw bytes to avoid Spark's per-element transfer overhead."""
    data = np.ascontiguousarray(matrix).reshape(-1)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack(packed: pa.Array, dimension: int, dtype: type = np.float32) -> np.ndarray:
    """Deserialize the output of ``pack`` back into a matrix."""
    data = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, dtype).reshape(-1, dimension)


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row as float64. All-zero rows can't be normalized and become missing."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.sqrt(squared_lengths(matrix))
    return matrix / np.where(norms > 0, norms, np.nan)[:, None]


def sum_rows_by(
    group_keys: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct group keys in ascending order and the sum of each group's rows."""
    order = np.argsort(group_keys, kind="stable")
    unique_keys, offsets = np.unique(group_keys[order], return_index=True)
    return unique_keys, np.add.reduceat(matrix[order], offsets, dtype=np.float64)


def euclidean_distances(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return pairwise distances, with one row per query and one column per row of ``matrix``."""
    squared_norm_sums = squared_lengths(queries)[:, None] + squared_lengths(matrix)
    squared_distances = (-2 * queries) @ matrix.T
    squared_distances += squared_norm_sums
    # Recompute near-identical pairs directly to avoid catastrophic cancellation.
    is_close = squared_distances < 1e-4 * squared_norm_sums
    for i in np.flatnonzero(is_close.any(axis=1)):
        squared_distances[i, is_close[i]] = squared_lengths(
            matrix[is_close[i]] - queries[i]
        )
    return np.sqrt(squared_distances, out=squared_distances)


def manhattan_distances(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    distances = np.empty((len(queries), len(matrix)))
    for start in range(0, len(matrix), _ROWS_IN_CACHE):
        block = matrix[start : start + _ROWS_IN_CACHE]
        diffs = np.empty_like(block)
        for i, query in enumerate(queries):
            np.abs(np.subtract(block, query, out=diffs), out=diffs)
            np.einsum("ij->i", diffs, out=distances[i, start : start + len(block)])
    return distances


def cosine_similarities(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return unit_rows(queries) @ unit_rows(matrix).T


def cosine_distances(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.clip(1 - cosine_similarities(queries, matrix), 0, 2)


DISTANCES = {
    "euclidean": euclidean_distances,
    "manhattan": manhattan_distances,
    "cosine": cosine_distances,
}
