from __future__ import annotations

import hashlib
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depotlens.llm.line_dedup import LineIndex, deduplicate_lines
from depotlens.llm.queries import line_dedup_report, read_corpus
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows

RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "text"]


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs = [
        (r[0], math.inf if r[0] is None else r[0], (r[1] or "").split("\n"))
        for r in rows
    ]
    first_seen = {}
    for _, sort_key, lines in docs:
        for line in lines:
            first_seen[normalize(line)] = min(
                sort_key, first_seen.get(normalize(line), sort_key)
            )
    for doc_id, sort_key, lines in docs:
        retained = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_seen[normalize(line)] == sort_key
        ]
        yield doc_id, len(lines), len(lines) - len(retained), "\n".join(retained)


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_cases_match_reference_implementation(strained, batches):
    rows = make_edge_case_rows() + [
        (20, "Ten chars!\nTen chars!\nnine char\nééééééééé\nÉCOLE NORMALE"),
        (21, "  TEN CHARS!\r\nnine char\nééééééééé\néCOLE NORMALE\n\nten chars!\n"),
        (22, "ten chars!"),
    ]
    docs = documents(strained, rows)
    deduped_df = deduplicate_lines(docs, batches=batches)
    actual = Counter(map(tuple, deduped_df.select(RESULT_COLUMNS).collect()))
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert actual == Counter(reference_line_dedup(rows))
    assert (21, 7, 2, "nine char\nééééééééé\néCOLE NORMALE\n\n") in actual


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_deduplicates_against_earlier_batches_across_compactions(spark, tmp_path):
    def ingest_batch(batch_id):
        text = "\n".join(f"line number {line}" for line in range(batch_id + 1))
        index = LineIndex(spark, str(tmp_path / "it's here"), fan_in=2, buckets=2)
        deduped_text = (
            index.deduplicate(documents(spark, [(100 - batch_id, text)])).first().text
        )
        assert deduped_text == f"line number {batch_id}"
        return index.levels()

    level_sizes = [
        [len(level) for level in ingest_batch(batch_id)] for batch_id in (0, 1, 1, 2, 3)
    ]
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    (compacted_path,) = ingest_batch(2)[2]
    buckets = list(
        map(pq.read_table, Path(compacted_path.removeprefix("file:")).glob("*.parquet"))
    )
    assert len(buckets) <= 2 and sum(map(len, buckets)) == 3
    assert all(bucket == bucket.sort_by("high") for bucket in buckets)


def test_report_hashes_deduplicated_text(spark, medium_feeds):
    docs = read_corpus(spark, medium_feeds).select("doc_id", "text").collect()
    assert set(map(tuple, line_dedup_report(spark, medium_feeds).collect())) == {
        (*rest, hashlib.sha256(text.encode()).hexdigest())
        for *rest, text in reference_line_dedup(docs)
    }
