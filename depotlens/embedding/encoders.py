"""The encoder protocol and a hash-based implementation that needs no model file."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np

from depotlens.functions.words import split_words

Encode = Callable[[Sequence[str]], np.ndarray]

_WORDS_PER_BATCH = 2048


class Encoder(Protocol):
    """A lightweight model descriptor that is serialized to the executors."""

    dimension: int
    # Two encoders may share an identity only if they produce the same vectors.
    identity: str

    def load(self) -> Encode:
        """Return a function that maps each text to an unnormalized vector. Called once per task.

        An all-zero vector means that the text has no encoding.
        """


class WordHashEncoder:
    """Sums a fixed pseudo-random vector per word, capturing word overlap rather than semantics.

    Element j of a word's vector is ``2h - 15``, where h is the jth hex digit of the word's
    SHA-256. Case, punctuation and word order are ignored.
    """

    dimension = 64
    identity = "word-hash"

    def load(self) -> Encode:
        return self._encode

    def _encode(self, texts: Sequence[str]) -> np.ndarray:
        vocabulary, text_indices, word_indices = split_words(texts)
        digests = np.frombuffer(
            b"".join(hashlib.sha256(w).digest() for w in vocabulary), np.uint8
        )
        hex_digits = np.column_stack([digests >> 4, digests & 15]).reshape(
            -1, self.dimension
        )
        word_vectors = 2 * hex_digits.astype(np.int16) - 15
        sums = np.zeros((len(texts), self.dimension))
        # Small batches prevent int16 overflow and bound memory use, regardless of text length.
        for start in range(0, len(word_indices), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            offsets = np.flatnonzero(np.diff(text_indices[batch], prepend=-1))
            batch_sums = np.add.reduceat(
                word_vectors[word_indices[batch]], offsets, dtype=np.int16
            )
            sums[text_indices[batch][offsets]] += batch_sums
        return sums


WORD_HASH = WordHashEncoder()
