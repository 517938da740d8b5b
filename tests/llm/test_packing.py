from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotlens.llm.packing import first_fit, pack_sequences, packed_pieces
from depotlens.llm.queries import packing_report, read_corpus
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose


@pytest.fixture(scope="module")
def file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def expected_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start, len(piece), zlib.crc32(piece), len(ids)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_matches_linear_scan(sizes):
    remaining, expected = [20] * len(sizes), []
    for size in sizes:
        expected.append(
            next(index for index, free in enumerate(remaining) if free >= size)
        )
        remaining[expected[-1]] -= size
    assert first_fit(sizes, 20).tolist() == expected


def test_packs_longest_first_and_does_not_pad_power_of_two_lengths(spark, file):
    rows = [
        (doc_id, " a" * (size - 1)) for doc_id, size in enumerate([2, 3, 7, 4, 5, 2])
    ]
    sequences = pack_sequences(
        documents(spark, rows), file, 1, length=10, pad_id=9
    ).collect()
    assert [[piece.doc_id for piece in row.pieces] for row in sequences] == [
        [2, 1],
        [4, 3],
        [0, 5],
    ]
    assert [(row.n_tokens, len(row.ids) // 4) for row in sequences] == [
        (10, 10),
        (9, 10),
        (4, 4),
    ]
    assert np.frombuffer(sequences[1].ids, "<u4")[-2:].tolist() == [1, 9]


def test_packs_each_token_exactly_once_on_edge_cases(strained, file):
    rows = make_edge_case_rows() + [(100 + n, generate_prose(n, n)) for n in range(200)]
    docs = documents(strained, rows)
    settings = {"length": 256, "group_bytes": 100_000}
    sequences = pack_sequences(docs, file, 1, **settings)
    pieces = packed_pieces(sequences).collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(rows, file, 256)
    )

    actual = sorted(sequences.collect())
    assert len({row.sequence_id for row in actual}) == len(actual)
    for row in actual:
        ends = list(accumulate(piece.length for piece in row.pieces))
        assert [piece.offset for piece in row.pieces] == [0, *ends[:-1]]
        assert ends[-1] == row.n_tokens <= 256
    assert (
        sorted(pack_sequences(docs.repartition(7), file, 1, **settings).collect())
        == actual
    )


def test_duplicate_rows_are_distributed_across_groups(spark, file):
    rows = [(None, generate_prose(0, 20))] * 3001 + [(1, "alone")]
    pieces = packed_pieces(
        pack_sequences(documents(spark, rows), file, 1, group_bytes=40_000)
    )
    pieces = pieces.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(rows, file, 2048)
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 800


def test_empty_input_returns_no_sequences(spark, file):
    assert pack_sequences(documents(spark, []), file, 1).count() == 0


def test_packs_entire_corpus_with_low_padding_overhead(spark, small_feeds, file):
    pieces = packing_report(spark, small_feeds).collect()
    docs = read_corpus(spark, small_feeds).select("doc_id", "text").collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(docs, file, 2048)
    )
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.97 * capacity
