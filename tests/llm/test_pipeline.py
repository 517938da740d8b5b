from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from depotlens.sources.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table

FOOTER = "Thank you for reading the page and the rest of it."


def write_corpus(spark, corpus_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    sources = ["web"] * 4 + ["books", "news"]
    good = [
        (n, f"{generate_prose(n, 400)}\n{FOOTER}", sources[n % 6])
        for n in range(100, 220)
    ]
    # Deliberately corrupted text, and near-duplicates with different line breaks.
    corrupted = [
        (n, " | ".join(generate_prose(n, 60).split()), "web") for n in range(300, 340)
    ]
    duplicates = [
        (n + 300, " ".join(generate_prose(n, 400).split()), "news")
        for n in range(101, 106)
    ]
    labels = [(row[0], int(row in good)) for row in (good + corrupted)[::2]]
    docs = input_df = write_corpus(
        spark, tmp_path, good + corrupted + duplicates + make_edge_case_rows(), labels
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(
            [row for row in docs.collect() if 100 <= (row.doc_id or 0) < 1000]
        )
    classified, cleaned, deduplicated, mixed, pieces = results

    assert {row.doc_id for row in classified} == {row[0] for row in good + duplicates}
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert {row.doc_id for row in deduplicated} == {row[0] for row in good}
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["news"] == 20 and source_counts["web"] < 80
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert {piece.doc_id: piece.length for piece in pieces} == {
        row.doc_id: len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        for row in mixed
    }


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_runs_without_labels(spark, tmp_path, tokenizer_dir, rows):
    write_corpus(spark, tmp_path, rows, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == bool(rows)
    total_tokens = sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert sum(piece.length for piece in pieces) == total_tokens
