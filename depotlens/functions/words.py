"""Word tokenization for batches of text within a task."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode()
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)


def to_texts(strings: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings.

    Spark does not validate UTF-8, so invalid bytes are replaced rather than failing the job.
    """
    raw_bytes = (
        strings.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in raw_bytes]


def split_words(texts: Iterable[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Lowercase the texts and tokenize them into runs of ``[a-z0-9]``.

    Returns the vocabulary and two arrays with one entry per token, in input order: the index of
    its source text and its index in the vocabulary.
    """
    normalized = [
        text.lower().encode().translate(_NON_WORD_TO_SPACE).strip() for text in texts
    ]
    words = pc.ascii_split_whitespace(
        pa.array([text or None for text in normalized], pa.string())
    )
    dict_encoded = words.flatten().dictionary_encode()
    vocabulary = (
        dict_encoded.dictionary.cast(pa.binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return (
        vocabulary,
        words.value_parent_indices().to_numpy(),
        dict_encoded.indices.to_numpy(),
    )
