from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from depotlens.llm.queries import read_corpus, repetition_report
from depotlens.llm.repetition import (
    RepetitionRules,
    check_repetition,
    longest_repeats,
    suffix_array,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_repetition_stats(doc_id, text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_and_longest_repeats_match_brute_force(symbols):
    symbols = [*symbols, 0]
    indices = range(len(symbols))

    def common_prefix_length(i, j):
        return next(n for n in indices if symbols[i + n] != symbols[j + n])

    assert suffix_array(np.array(symbols)).tolist() == sorted(
        indices, key=lambda i: symbols[i:]
    )
    assert longest_repeats(np.array(symbols)).tolist() == [
        max((common_prefix_length(i, j) for j in indices if j != i), default=0)
        for i in indices
    ]


def test_repetition_stats_match_reference_on_edge_cases(strained):
    rows = make_edge_case_rows()
    result_df = check_repetition(documents(strained, rows))
    actual = result_df.select(*BASE_COLUMNS, "base_failed").collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_repetition_stats(*row[:2]) for row in rows
    )
    assert check_repetition(result_df).columns == result_df.columns
    assert check_repetition(documents(strained, [])).count() == 0


def test_repeat_spans_are_union_of_all_occurrences(spark):
    text = "ü a b c d é f x\ta b c d é y b c d é f"
    result = check_repetition(documents(spark, [(1, text)])).first()
    assert [text[start:end] for start, end in result.repeat_spans] == [
        "a b c d é f",
        "a b c d é",
        "b c d é f",
    ]
    assert (result.longest_repeat, result.covered_fraction) == (5, 16 / 19)


def test_each_threshold_rejects_independently(spark):
    passage = generate_prose(1, 60)
    long_words = " ".join(letter * 90 for letter in "vwxyz")
    rows = [
        (1, generate_prose(2, 2000)),
        (2, f"{passage} {generate_prose(3, 2000)} {passage}"),
        (3, f"{long_words} {generate_prose(4, 100)} {long_words}"),
    ]
    result_df = check_repetition(
        documents(spark, rows), RepetitionRules(max_longest_repeat=59)
    )
    flags = [
        (row.base_failed, row.kept) for row in result_df.orderBy("doc_id").collect()
    ]
    assert flags == [(False, True), (False, False), (False, False)]


def test_report_runs_in_single_pass_without_shuffle(spark, medium_feeds):
    report = repetition_report(spark, medium_feeds)
    docs = read_corpus(spark, medium_feeds).select("doc_id", "text").collect()
    assert "Exchange" not in get_executed_plan(report)
    assert get_executed_plan(report).count("over_texts(") == 1
    assert {row[:7] for row in report.collect()} == {
        reference_repetition_stats(*doc) for doc in docs
    }
