from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from depotlens.embedding.columns import concept_distance, embed, embed_phrase
from depotlens.embedding.encoders import WORD_HASH
from depotlens.functions import matrices
from depotlens.functions.aggregates import population_stddev, mean_rating
from depotlens.functions.dates import parse_day, parse_time
from depotlens.functions.vectors import (
    distance_to,
    is_usable,
    is_well_formed,
    parse_vectors,
    vector_distance,
)
from tests.feeds import INF, NAN
from tests.plain import make_df, word_hash

examples = settings(deadline=None, database=None)
points = st.lists(
    st.lists(st.floats(-64, 64, width=32), min_size=5, max_size=5), min_size=1
)


def values(df, column) -> list:
    return df.select(column.alias("value")).toArrow()["value"].to_pylist()


def test_parse_day_accepts_only_valid_iso_dates(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    bad = [
        "2025-02-29",
        "0000-01-01",
        "2025-3-7",
        "2025-3-7  ",
        "2025-06-11\n",
        "2025-06-11T",
        "",
    ]
    cases |= dict.fromkeys([*bad, None])
    df = make_df(spark, "text string", zip(cases))
    assert values(df, parse_day("text")) == list(cases.values())


def test_parse_time_returns_naive_timestamps(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    bad = [
        "2025-04-11 24:00:00",
        "2025-04-11T09:30:00",
        "2025-04-11 09:30:60",
        "2025-04-11",
    ]
    df = make_df(spark, "text string", zip([str(dst_gap_time), *bad]))
    assert values(df, parse_time("text")) == [dst_gap_time, None, None, None, None]


def test_mean_rating_does_not_round_across_threshold(spark):
    below_threshold_df = spark.range(300_000).selectExpr(
        "if(id = 0, 3.9, 4.0) AS rating"
    )
    at_threshold_df = make_df(
        spark, "rating decimal(2,1)", zip([Decimal("3.9"), Decimal("4.1")] * 500)
    )
    assert below_threshold_df.select(mean_rating()).first()[0] < 4
    assert at_threshold_df.select(mean_rating()).first()[0] == 4


def test_stddev_of_constant_values_is_exactly_zero(spark):
    constant_df = spark.range(0, 1001, numPartitions=7).selectExpr("0.1D AS value")
    assert constant_df.select(population_stddev("value")).first()[0] == 0


@examples
@given(points, points)
def test_matrix_distances_match_reference(queries, rows):
    rows = rows + queries
    pairs = [(query, row) for query in queries for row in rows]
    euclidean = matrices.euclidean_distances(np.array(queries), np.array(rows)).ravel()
    manhattan = matrices.manhattan_distances(np.array(queries), np.array(rows)).ravel()
    assert euclidean == pytest.approx(
        [math.dist(*pair) for pair in pairs], rel=1e-10, abs=0
    )
    assert manhattan == pytest.approx(
        [np.abs(np.subtract(*pair)).sum() for pair in pairs]
    )


@examples
@given(points, st.integers(0, 3))
def test_vectors_round_trip_through_arrow_and_packing(rows, offset):
    matrix = np.array(rows)
    assert (
        matrices.to_matrix(matrices.to_vectors(matrix)[offset:], 5).tolist()
        == rows[offset:]
    )
    assert (
        matrices.unpack(matrices.pack(matrix)[offset:], 5, np.float64).tolist()
        == rows[offset:]
    )


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        ("euclidean", [math.sqrt(2), 2, 1, None]),
        ("manhattan", [2, 2, 1, None]),
        ("cosine", [1, 0, None, None]),
    ],
)
def test_vector_distance_and_distance_to_agree(spark, metric, expected):
    rows = [
        (vector, [1.0, 0.0]) for vector in ([0.0, 1.0], [3.0, 0.0], [0.0, 0.0], None)
    ]
    pairs_df = make_df(spark, "v array<float>, q array<float>", rows)
    assert values(pairs_df, vector_distance("v", "q", metric)) == pytest.approx(
        expected
    )
    assert values(pairs_df, distance_to("v", [1, 0], metric, 2)) == pytest.approx(
        expected
    )


def test_vector_distance_raises_on_dimension_mismatch(spark):
    pair_df = make_df(spark, "v array<float>, q array<float>", [([1.0], [1.0, 0.0])])
    with pytest.raises(PySparkException, match="differ in length"):
        pair_df.select(vector_distance("v", "q")).collect()


def test_concept_distance_raises_on_encoder_mismatch(spark):
    stored_df = make_df(spark, "vector array<float>", [([1.0, 0.0],)])
    with pytest.raises(PySparkException, match="another encoder"):
        stored_df.select(concept_distance("vector", "low delay", WORD_HASH)).collect()


def test_vector_checks_are_never_null(spark):
    malformed = [None, [], [1.0], [1.0, None], [NAN, 1.0], [1.0, INF], [-INF, 1.0]]
    df = make_df(spark, "v array<float>", zip([[-1.0, 0.0], [0.0, -0.0], *malformed]))
    assert values(df, is_well_formed("v", 2)) == [True, True] + [False] * len(malformed)
    assert values(df, is_usable("v", 2)) == [True, False] + [False] * len(malformed)


def test_vectors_parse_from_text(spark):
    cases = {
        " [ 1. , -.5e1 ] ": ("ok", 2, [1.0, -5.0]),
        "1,2,3": ("wrong_length", 3, None),
        "  ": ("missing", None, None),
        **dict.fromkeys(
            ["[]", "[1,2", "1,", "NaN,1", "1e39,1", "1f,2"], ("malformed", None, None)
        ),
    }
    parsed_df = parse_vectors(make_df(spark, "text string", zip(cases)), "text", 2)
    assert {row[0]: tuple(row[1:]) for row in parsed_df.collect()} == cases


@examples
@given(st.text(st.sampled_from("ab Z9-\n\x00éKİ霧🚚") | st.characters(codec="utf-8")))
def test_word_hash_matches_reference(text):
    assert embed_phrase(text, WORD_HASH) == pytest.approx(word_hash(text), abs=1e-7)


def test_embed_does_not_truncate_long_text(strained):
    texts = [
        "rust " * 40_000 + "gale " * 30_000,
        None,
        "",
        "Gale, RUST!",
        "rust gale",
    ] * 10
    vectors = values(
        make_df(strained, "text string", zip(texts)), embed("text", WORD_HASH)
    )
    for text, vector in zip(texts[:5], vectors):
        assert vector == pytest.approx(word_hash(text), abs=1e-7)
    assert vectors == vectors[:5] * 10
    assert vectors[3] == vectors[4]


def test_embed_treats_invalid_utf8_as_word_separator(spark):
    # Corrupted on purpose: 0xFF is never valid in UTF-8.
    corrupt_df = spark.range(1).selectExpr("string(unhex('61FF62')) AS text")
    assert values(corrupt_df, embed("text", WORD_HASH)) == [
        embed_phrase("a b", WORD_HASH)
    ]


def test_concept_distance_matches_for_text_and_stored_vectors(spark):
    text_df = make_df(spark, "text string", zip(["Low-Delay", "high delay", "?", None]))
    text_distances = values(
        text_df, concept_distance(col("text"), "low delay", WORD_HASH)
    )
    stored_df = text_df.select(embed("text", WORD_HASH).alias("vector"))
    assert (
        values(stored_df, concept_distance("vector", "low delay", WORD_HASH))
        == text_distances
    )
    assert text_distances == [0, pytest.approx(1.002422, abs=1e-6), None, None]
