from __future__ import annotations

import mmap
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from depotlens.llm.elias_fano import EliasFano, encode
from depotlens.llm.queries import read_corpus, token_file_report
from depotlens.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=300),
    st.integers(0, 63),
)
def test_elias_fano_round_trip(values, shift):
    values = sorted(value >> shift for value in values)
    encoded = EliasFano(bytes(8) + encode(np.array(values, np.uint64)), 8)
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_encoded_offsets_size_is_near_theoretical_minimum():
    lengths = np.random.default_rng(0).integers(1, 2000, 100_000)
    lengths[500] = 5_000_000
    offsets = np.cumsum(lengths)
    encoded = encode(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(lengths.mean()) + 2.3
    assert np.array_equal(EliasFano(encoded).take(np.arange(len(offsets))), offsets)


def test_invalid_input_raises():
    with pytest.raises(ValueError):
        encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano(encode(np.array([1, 2]))).take([2])
    with pytest.raises(ValueError):
        TokenShard(bytes(64))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_on_edge_cases(
    strained, tokenizer_dir, tmp_path, end_id
):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    output_dir = tmp_path / "tokens"
    rows = make_edge_case_rows() + [
        (100 + 7 * n, generate_prose(n, n)) for n in range(150)
    ]
    write_token_files(
        documents(strained, rows),
        str(output_dir),
        tokenizer_path,
        end_id,
        shard_tokens=2000,
    )
    actual = read_token_files(strained, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id)
        for row in rows
    )
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        r[0] for r in rows if r[0]
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    mmap_records = Counter()
    for path in output_dir.glob("part=*/end=*/part-*"):
        with path.open("rb") as shard_file:
            shard = TokenShard(
                mmap.mmap(shard_file.fileno(), 0, access=mmap.ACCESS_READ)
            )
        mmap_records.update(
            (doc_id, *shard[i]) for i, doc_id in enumerate(shard.doc_ids().to_pylist())
        )
    assert mmap_records == expected


def test_empty_input_writes_empty_output_and_second_write_raises(
    spark, tokenizer_dir, tmp_path
):
    args = (
        documents(spark, []),
        f"{tmp_path}/out",
        f"{tokenizer_dir}/word_bpe_49k.json",
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, f"{tmp_path}/out").count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)


def test_write_preserves_session_config(spark, tokenizer_dir, tmp_path):
    original_conf = spark.conf.getAll
    docs = documents(spark, [(1, generate_prose(1, 5), "web")])
    write_token_files(docs, f"{tmp_path}/out", f"{tokenizer_dir}/word_bpe_49k.json", 2)
    assert spark.conf.getAll == original_conf


def test_report_matches_reference_tokenizer(spark, small_feeds, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected, start = set(), 0
    for doc in read_corpus(spark, small_feeds).orderBy("doc_id").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.add((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert set(map(tuple, token_file_report(spark, small_feeds).collect())) == expected
