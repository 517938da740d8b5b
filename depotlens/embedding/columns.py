"""Embedding whole text columns on the executors.

Each task loads the encoder once, and encodes each distinct text of an Arrow batch once. A
category column costs only a few model calls per task, with no shuffle and no join.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from depotlens.embedding.encoders import Encode, Encoder
from depotlens.functions.matrices import (
    DISTANCES,
    squared_lengths,
    to_doubles,
    to_matrix,
    to_vectors,
    unit_rows,
)
from depotlens.functions.words import to_texts
from depotlens.schema import VECTOR_TYPE

_EMBEDDING_CACHE_SIZE = 1024


def embed(text: Column | str, encoder: Encoder) -> Column:
    """The unit vector of each whole text; null for a text that is null or has no encoding."""
    return embedding_udf(encoder)(text)


def embedding_udf(encoder: Encoder) -> Callable[[Column | str], Column]:
    """``embed`` in a form that can be registered for SQL."""

    @arrow_udf(VECTOR_TYPE)
    def embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_cached_encoder(encoder)
        for texts in batches:
            matrix, positions = _embed_distinct(encode, texts)
            yield to_vectors(matrix).take(positions)

    return embedding


def embed_phrase(phrase: str, encoder: Encoder) -> list[float] | None:
    """The vector of one phrase, to search with."""
    return to_vectors(_embed(encoder.load(), [phrase]))[0].as_py()


def concept_distance(
    column: Column | str, phrase: str, encoder: Encoder, metric: str = "euclidean"
) -> Column:
    """The distance from each value to the embedding of ``phrase``.

    ``column`` holds either texts or the vectors that ``embed`` made of them. With texts, no
    vector ever leaves the Python worker.
    """
    distances = DISTANCES[metric]

    @arrow_udf("double")
    def distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_cached_encoder(encoder)
        concept = _embed(encode, [phrase])
        for values in batches:
            if pa.types.is_list(values.type):
                if pc.any(
                    pc.not_equal(values.value_lengths(), encoder.dimension)
                ).as_py():
                    raise ValueError("the stored vectors were made by another encoder")
                yield to_doubles(
                    distances(concept, to_matrix(values, encoder.dimension))[0]
                )
            else:
                matrix, positions = _embed_distinct(encode, values)
                yield to_doubles(distances(concept, matrix)[0]).take(positions)

    return distance(column)


def text_distance(left: Column | str, right: Column | str, encoder: Encoder) -> Column:
    """The Euclidean distance between the embeddings of two texts; null if either has none."""

    @arrow_udf("double")
    def distance(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in batches:
            matrix, positions = _embed_distinct(
                encode, pa.concat_arrays(texts).fill_null("")
            )
            one, other = positions.to_numpy().reshape(2, -1)
            yield to_doubles(np.sqrt(squared_lengths(matrix[one] - matrix[other])))

    return distance(left, right)


def _load_cached_encoder(encoder: Encoder) -> Encode:
    """Load an encoder that, for a column of few spellings, keeps their vectors between batches."""
    encode, known = encoder.load(), {}

    def encode_new(texts: Sequence[str]) -> np.ndarray:
        new = [text for text in texts if text not in known]
        if len(known) + len(new) > _EMBEDDING_CACHE_SIZE:
            return encode(texts)
        known.update(zip(new, encode(new)))
        return np.reshape([known[text] for text in texts], (-1, encoder.dimension))

    return encode_new


def _embed(encode: Encode, texts: Sequence[str]) -> np.ndarray:
    # Cut to the precision of a stored vector, so that storing one changes no distance.
    return unit_rows(encode(texts)).astype(np.float32).astype(np.float64)


def _embed_distinct(encode: Encode, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = texts.dictionary_encode()
    return _embed(encode, to_texts(coded.dictionary)), coded.indices
