"""Vectorized text utilities that represent strings as a NumPy UTF-8 byte buffer plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WHITESPACE = " \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 19


class Words(NamedTuple):
    """Words in input order, each with its byte range, source text index and vocabulary index."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to a sanitized text column in chunks, using an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[rows]) for rows in chunks(texts)])

    return arrow_udf(apply_in_chunks, result_type)(sanitize_text(text))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` bytes, not counting each slice's last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, then the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array. Inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


NOT_WHITESPACE = ~byte_lookup_table(WHITESPACE.encode())


def split_words(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray = NOT_WHITESPACE
) -> Words:
    """Split flattened texts into runs of the same byte class. Class 0 bytes are delimiters."""
    byte_classes = class_table.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = byte_classes[bounds[:-1]] != 0
    starts = bounds[:-1][is_word]
    ends = bounds[1:][is_word]
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    encoded = unflatten(data, bounds).filter(is_word).dictionary_encode()
    return Words(
        starts, ends, text_indices, encoded.indices.to_numpy(), encoded.dictionary
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to a NumPy array of Python ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
