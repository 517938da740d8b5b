"""A linear classifier over text and vector features, trained in a single scan.

The model is a ridge regression on one-hot labels (Rifkin et al., 2003) with hashed word features
(Weinberger et al., 2009). Its sufficient statistics are sums of products. Accumulating them per
fold yields both the final model and the leave-one-fold-out models from one scan.

*Examples* are a DataFrame of ``id``, ``label`` (null if unknown), ``text`` and, if the features
have a non-zero dimension, ``vector``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from depotlens.functions.matrices import to_matrix, unit_rows
from depotlens.functions.words import split_words, to_texts
from depotlens.operators.grouping import SUMS_SCHEMA, collect_sums, partial_sums
from depotlens.operators.partitioning import salt_bucket
from depotlens.sources.stored import StoredTable

# Scales the vector and bias features so that they are regularized less than rare words.
_DENSE_WEIGHT = 3.0


@dataclass(frozen=True)
class Features:
    """Word indicators hashed into ``buckets`` columns, the normalized vector, and a bias term.

    Numeric tokens are mostly serial numbers, so they are ignored unless ``numbers`` is set.
    """

    buckets: int
    dimension: int = 0
    numbers: bool = False

    @property
    def width(self) -> int:
        return self.buckets + self.dimension + 1

    def of(self, examples: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(examples), self.width), np.float32)
        vocabulary, row_indices, word_indices = split_words(to_texts(examples["text"]))
        # Ignored words map to the bias column, which is overwritten below.
        columns = [
            (
                zlib.crc32(word) % self.buckets
                if self.numbers or not word.isdigit()
                else -1
            )
            for word in vocabulary
        ]
        matrix[row_indices, np.array(columns, np.int64)[word_indices]] = 1
        if self.dimension:
            unit_vectors = unit_rows(to_matrix(examples["vector"], self.dimension))
            matrix[:, self.buckets : -1] = _DENSE_WEIGHT * np.nan_to_num(
                unit_vectors, copy=False
            )
        matrix[:, -1] = _DENSE_WEIGHT
        return matrix


@dataclass(frozen=True)
class Classifier:
    """A linear model with ``weights[fold, feature, class]``. Examples use their fold's weights."""

    classes: Sequence[str]
    features: Features
    weights: np.ndarray

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted class as ``prediction`` and drop the text and vector columns."""
        schema = (
            examples.drop("text", "vector").withColumn("prediction", lit("")).schema
        )
        passthrough_cols = schema.names[:-1]

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fold, batch in _split_by_fold(batches, len(self.weights)):
                class_indices = (self.features.of(batch) @ self.weights[fold]).argmax(
                    axis=1
                )
                predictions = pa.array(self.classes).take(class_indices)
                yield batch.select(passthrough_cols).append_column(
                    "prediction", predictions
                )

        with_folds = examples.withColumn("fold", salt_bucket(["id"], len(self.weights)))
        return with_folds.mapInArrow(predict_batches, schema.toNullable())

    def save(self, table: StoredTable) -> None:
        """Write one row per class and fold, with the feature settings as table properties."""
        rows = [
            {"fold": fold, "label": label, "weights": weights[:, class_idx].tolist()}
            for fold, weights in enumerate(self.weights)
            for class_idx, label in enumerate(self.classes)
        ]
        settings = {"classes": list(self.classes), "features": asdict(self.features)}
        weights_df = table.spark.createDataFrame(pa.Table.from_pylist(rows))
        table.replace(weights_df, properties=settings)

    @staticmethod
    def load(table: StoredTable) -> Classifier:
        settings = table.properties()
        classes = settings["classes"]
        stored_weights = {
            (row.fold, row.label): row.weights for row in table.read().collect()
        }
        folds = range(len(stored_weights) // len(classes))
        weights = np.array(
            [[stored_weights[fold, label] for label in classes] for fold in folds]
        )
        return Classifier(
            classes, Features(**settings["features"]), weights.transpose(0, 2, 1)
        )


def train(
    examples: DataFrame,
    classes: Sequence[str],
    features: Features,
    *,
    folds: int = 4,
    penalty: float = 3.0,
) -> tuple[Classifier, Classifier]:
    """Train on all examples labelled with one of ``classes``.

    Returns the final model for new examples and a cross-fitted model for the training examples.
    The latter predicts each example with weights trained without that example's fold.
    """
    width = features.width
    num_columns = features.width + len(classes)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((folds, width, num_columns))
        for fold, batch in _split_by_fold(batches, folds):
            inputs = features.of(batch)
            targets = pc.index_in(batch["label"], pa.array(classes)).to_numpy()
            products[fold, :, :width] += inputs.T @ inputs
            products[fold, :, width:] += (
                inputs.T @ np.eye(len(classes), dtype=np.float32)[targets]
            )
        products = products.reshape(-1, num_columns)
        nonzero_rows = np.flatnonzero(products.any(axis=1))
        yield partial_sums(nonzero_rows, products[nonzero_rows])

    labelled = examples.filter(col("label").isin(*classes)).withColumn(
        "fold", salt_bucket(["id"], folds)
    )
    _, totals = collect_sums(
        labelled.mapInArrow(sum_products, SUMS_SCHEMA), folds * width, num_columns
    )
    per_fold = totals.reshape(folds, width, num_columns)

    def solve(fold_products: np.ndarray) -> np.ndarray:
        products = fold_products.sum(axis=0)
        gram = products[:, :width]
        # The second term keeps the penalty above the rounding error of very large sums.
        ridge = np.diag(penalty + 1e-5 * np.diag(gram))
        return np.linalg.solve(gram + ridge, products[:, width:])

    final_weights = np.array([solve(per_fold)])
    cv_weights = np.array(
        [solve(np.delete(per_fold, fold, axis=0)) for fold in range(folds)]
    )
    return Classifier(classes, features, final_weights), Classifier(
        classes, features, cv_weights
    )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch], folds: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in range(folds):
            yield fold, batch.filter(pc.equal(batch["fold"], fold))
