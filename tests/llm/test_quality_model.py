from __future__ import annotations

import zlib

import numpy as np
import pytest

from depotlens.llm.quality_model import (
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from depotlens.llm.queries import quality_scores, read_corpus
from depotlens.sources.stored import StoredTable
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table

FAST_TRAINING_CONFIG = TrainingConfig(hash_bits=16, shards=2, epochs=2)
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_example(seed):
    """Return synthetic prose for even seeds and deliberately corrupted text for odd seeds."""
    text = generate_prose(seed, 30 + seed % 50)
    if seed % 2 == 0:
        return text
    return " | ".join(text.split()) if seed % 4 == 1 else f"w{seed} " * 40


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (None, 1),
        (0, None),
        (2, 7),
        (4, 1),
        (999, 0),
    ]
    rows = [(n, make_example(n)) for n in range(200)] + [
        (6, make_example(6)),
        (None, "lost"),
    ]
    return documents(spark, rows), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, FAST_TRAINING_CONFIG)


def test_classifies_unseen_documents(spark, model):
    unseen_df = documents(spark, [(n, make_example(n)) for n in range(1000, 1100)])
    filtered_df = drop_low_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1000, 1100, 2)
    )


def test_weights_are_independent_of_partitioning(examples, model):
    retrained = train_quality_model(
        examples[0].repartition(5), examples[1].repartition(3), FAST_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.features, model.features)
    assert np.array_equal(retrained.weights, model.weights)


def test_single_update_matches_hand_computed_weight(spark):
    """Empty text has only the bias term. Its gradient is -0.5, so w = (0.5 - l1) / (1.5 / 2 + l2)."""
    config = TrainingConfig(
        hash_bits=8, shards=1, epochs=1, alpha=2, beta=1, l1=0.1, l2=0.25
    )
    labels = table(spark, [(1, 1)], LABEL_SCHEMA)
    model = train_quality_model(documents(spark, [(1, None)]), labels, config)
    assert model.weights.tolist() == pytest.approx([0.4])


def test_score_depends_only_on_text(strained, model, tmp_path):
    model_table = StoredTable(strained, str(tmp_path))
    model.save(model_table)
    rows = make_edge_case_rows()
    scored_rows = score_quality(documents(strained, rows), model).collect()
    repartitioned_df = score_quality(
        documents(strained, rows).repartition(7), QualityModel.load(model_table)
    )
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert {
        row.text: row.score for row in score_quality(repartitioned_df, model).collect()
    } == scores
    assert scores[None] == scores[""]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )


def test_model_without_training_data_rejects_nothing(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "any text")])
    empty_model = train_quality_model(
        empty_df, table(spark, [], LABEL_SCHEMA), TrainingConfig(epochs=1)
    )
    assert score_quality(docs, empty_model).first().score == 0.5
    assert drop_low_quality(docs, empty_model).count() == 1
    assert score_quality(empty_df, model).count() == 0


def test_predicts_held_out_labels(spark, medium_feeds):
    scores = quality_scores(spark, medium_feeds).collect()
    labels = dict(
        read_corpus(spark, medium_feeds, "labels").select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
