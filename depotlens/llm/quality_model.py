"""Text quality classifier using logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., 2013), whose L1 penalty keeps the weights sparse. In
each epoch, every shard makes one pass over its examples starting from the broadcast state, and
Spark averages the updates (McDonald et al., 2010). Scoring is a sparse dot product with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from depotlens.llm.texts import (
    NOT_WHITESPACE,
    as_bytes,
    byte_lookup_table,
    chunks,
    flatten,
    map_texts,
    split_words,
    sanitize_text,
)
from depotlens.operators.grouping import SUMS_SCHEMA, collect_sums, partial_sums
from depotlens.sources.stored import StoredTable
from depotlens.sources.workspace import materialized

THRESHOLD = 0.7

# Tokenize punctuation runs separately so that markup is detected even when attached to a word.
_BYTE_CLASSES = NOT_WHITESPACE.astype(np.uint8) + byte_lookup_table(
    string.punctuation.encode()
)
# The first three feature indices are reserved, and the hashed features follow them.
_BIAS, _SAME_WORD, _SEEN_BEFORE = _RESERVED = range(3)
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each shard's state delta is split into _SLICES slices and quantized to multiples of _STEP.
_SLICES, _STEP = 64, 2.0**-20


@dataclass(frozen=True)
class TrainingConfig:
    """Feature settings, training set size limit, and FTRL hyperparameters.

    If more than ``max_examples`` ids are labelled, those with the smallest hashes are sampled.
    """

    max_ngram: int = 2
    hash_bits: int = 20
    max_examples: int = 20_000
    shards: int = 8
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


class _SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained model's non-zero weights and feature extraction settings."""

    max_ngram: int
    hash_bits: int
    features: np.ndarray
    weights: np.ndarray

    def save(self, table: StoredTable) -> None:
        rows = pa.table({"feature": self.features, "weight": self.weights})
        settings = {"max_ngram": self.max_ngram, "hash_bits": self.hash_bits}
        table.replace(table.spark.createDataFrame(rows), properties=settings)

    @classmethod
    def load(cls, table: StoredTable) -> QualityModel:
        features, weights = (
            column.to_numpy() for column in table.read().toArrow().columns
        )
        return cls(**table.properties(), features=features, weights=weights)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_col: str = "quality",
) -> QualityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` is labelled 0 or 1.

    Other labels and null ids are ignored, and multiple labels for an id are averaged. Documents
    are deduplicated by id, keeping the maximum text, and null text is treated as empty. With no
    examples, the model has no weights. The result does not depend on the input partitioning.
    """
    sampled_labels = (
        labels.filter(
            col(label_col).cast("double").isin(0, 1) & col("doc_id").isNotNull()
        )
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .withColumn("turn", xxhash64("doc_id", lit(config.seed)))
        .orderBy("turn", "doc_id")
        .limit(config.max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("turn", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )
    # FTRL's per-feature accumulators: the sums of adjusted gradients (z) and squared gradients (n).
    state = np.zeros((2, 1 << config.hash_bits))
    with materialized(examples) as examples:
        for _ in range(config.epochs):
            state = state + _train_epoch(examples, state, config)
    weights = _ftrl_weights(state, config)
    features = np.flatnonzero(weights)
    return QualityModel(config.max_ngram, config.hash_bits, features, weights[features])


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the full text has label 1, and ``predicted`` (0 or 1).

    Scores depend only on the text, so identical texts get identical scores. Null text is treated
    as empty and scored on the bias alone. The threshold is inclusive. A model with no weights
    scores 0.5. Existing columns with either name are overwritten.
    """
    score = _score(docs, model, text_col)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out rows that score below the threshold. A model with no weights keeps every row."""
    return (
        docs.filter(_score(docs, model, text_col) >= threshold)
        if len(model.weights)
        else docs
    )


def _score(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    dense_weights = np.zeros(1 << model.hash_bits, np.float32)
    dense_weights[model.features] = model.weights
    weights = docs.sparkSession.sparkContext.broadcast(dense_weights)
    max_ngram = model.max_ngram
    hash_bits = model.hash_bits

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts, max_ngram, hash_bits)
        return pa.array(
            _logistic(np.bincount(rows, weights.value[columns] * values, len(texts)))
        )

    return map_texts(text_col, score_batch, "double")


def _train_epoch(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the mean state delta across shards. Its size depends only on the feature count."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("text", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        local_state = broadcast_state.value.copy()
        for rows in chunks(texts):
            features = _extract_features(
                texts[rows], config.max_ngram, config.hash_bits
            )
            _ftrl_update(local_state, features, labels[rows], config)
        # Quantize the deltas so that their sum is exact regardless of shard order.
        deltas = np.rint((local_state - broadcast_state.value) / _STEP).reshape(
            _SLICES, -1
        )
        return pa.table(partial_sums(np.arange(_SLICES), deltas))

    shards = examples.withColumn("shard", pmod("turn", lit(config.shards))).groupBy(
        "shard"
    )
    _, deltas = collect_sums(
        shards.applyInArrow(train_shard, SUMS_SCHEMA), _SLICES, state.size // _SLICES
    )
    broadcast_state.destroy()
    return deltas.reshape(state.shape) * (_STEP / config.shards)


def _ftrl_update(
    state: np.ndarray,
    features: _SparseFeatures,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Update ``state`` in place, one example at a time."""
    bounds = np.searchsorted(features.rows, np.arange(len(labels) + 1))
    for label, start, end in zip(labels, bounds, bounds[1:]):
        columns = features.columns[start:end]
        values = features.values[start:end]
        z, n = accumulators = state[:, columns]
        weights = _ftrl_weights(accumulators, config)
        gradient = (_logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / config.alpha
        state[:, columns] = z + gradient - sigma * weights, new_n


def _ftrl_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus regularisation."""
    z, n = state
    thresholded_z = z - np.clip(z, -config.l1, config.l1)
    return -thresholded_z / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_features(
    texts: pa.Array, max_ngram: int, hash_bits: int
) -> _SparseFeatures:
    """Return the square root of each n-gram's frequency, normalised by text length.

    Words in repetitive text are often unseen in training, so two shared features also count
    consecutive duplicate words and repeated occurrences of the highest-order n-grams.
    """
    words = split_words(*flatten(texts), _BYTE_CLASSES)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )
    hashes = hashes[words.codes]
    row_prefixes = words.owners << hash_bits
    same_word = (hashes[1:] == hashes[:-1]) & (row_prefixes[1:] == row_prefixes[:-1])
    keys = [
        np.arange(len(texts)) << hash_bits | _BIAS,
        row_prefixes[1:][same_word] | _SAME_WORD,
    ]
    ngrams = np.zeros(len(hashes) + 1, np.uint64)
    for word_offset in range(max_ngram):
        ngrams = (ngrams[:-1] ^ hashes[word_offset:]) * _HASH_MULTIPLIER
        columns = np.maximum(
            (ngrams >> np.uint64(64 - hash_bits)).view(np.int64), len(_RESERVED)
        )
        same_doc = row_prefixes[word_offset:] == row_prefixes[: len(ngrams)]
        keys.append((row_prefixes[word_offset:] | columns)[same_doc])
    longest = np.sort(keys[-1])
    keys.append(
        longest[1:][longest[1:] == longest[:-1]] >> hash_bits << hash_bits
        | _SEEN_BEFORE
    )

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> hash_bits
    columns = keys & ((1 << hash_bits) - 1)
    lengths = np.maximum(np.bincount(words.owners, minlength=len(texts)), 1)
    return _SparseFeatures(
        rows, columns, np.where(columns == _BIAS, 1, np.sqrt(counts / lengths[rows]))
    )
