from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from depotlens.llm.mixing import (
    mix_sources,
    mixed_documents,
    build_period_schedule,
    to_integer_shares,
)
from depotlens.llm.queries import read_corpus, source_mixture
from tests.llm.corpus import documents, make_edge_case_rows, get_executed_plan


def earliest_deadline_first(shares, num_slots):
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = [0] * len(shares)
    for slot in range(num_slots):
        released = [
            n
            for n, w in enumerate(weights)
            if w and math.floor(block_counts[n] / w) <= slot
        ]
        selected = min(
            released, key=lambda n: math.ceil((block_counts[n] + 1) / weights[n])
        )
        block_counts[selected] += 1
        yield selected


def assert_proportionate(schedule):
    """Assert slots are contiguous and in their windows, and each stream's lag is under a block."""
    by_slot = {row.slot: row for row in schedule if row.slot is not None}
    assert sorted(by_slot) == list(range(len(by_slot)))
    assert len(
        {(row.stream, row.block) for row in schedule if row.slot is not None}
    ) == len(by_slot)
    weights = {row.stream: row.weight for row in schedule}
    block_counts = Counter()
    for slot, row in sorted(by_slot.items()):
        assert (
            row.release <= slot < row.deadline and row.block == block_counts[row.stream]
        )
        block_counts[row.stream] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * w) < 1 - 1e-9
            for name, w in weights.items()
        )
    return [row.stream for _, row in sorted(by_slot.items())]


@pytest.mark.parametrize(
    "shares", [[1], [5, 3, 2, 0], [90, *[1] * 10], [37, 23, 23, 11, 5, 1]]
)
def test_period_schedule_is_earliest_deadline_first(spark, shares):
    actual = [
        row.number
        for row in build_period_schedule(spark, shares).orderBy("place").collect()
    ]
    assert actual * 2 == list(earliest_deadline_first(shares, 2 * sum(shares)))


@pytest.mark.parametrize(
    ("shares", "span"),
    [
        ([37, 23, 23, 11, 5, 1, 0], 1),
        ([900, 400, 7, 7, 3, 2, *[1] * 20], 7),
        ([n * n % 97 + 1 for n in range(60)], 50),
    ],
)
def test_period_schedule_is_independent_of_span_size(strained, shares, span):
    actual = sorted(build_period_schedule(strained, shares, span).collect())
    assert [row.place for row in actual] == list(range(sum(shares)))
    assert [row.number for row in actual] == list(
        earliest_deadline_first(shares, sum(shares))
    )
    for stream_index, share in enumerate(shares):
        assert [row.turn for row in actual if row.number == stream_index] == list(
            range(share)
        )


def test_converts_weights_to_integer_shares():
    assert to_integer_shares({"a": 0.2, "b": 0.5, None: 0.3}) == {
        "b": 5,
        None: 3,
        "a": 2,
    }
    assert to_integer_shares({"a": 1 / 3, "b": 2 / 3}) == {"b": 2, "a": 1}
    for weights in ({"a": -1}, {"a": math.nan}, {"a": 1, "b": math.pi}):
        with pytest.raises(ValueError):
            to_integer_shares(weights)


def test_explicit_weights_apply_until_a_source_exhausts_its_epochs(strained):
    sources = (
        ["web"] * 300 + ["books"] * 10 + [None] * 30 + ["forum"] * 30 + ["spam"] * 5
    )
    docs = documents(
        strained, [(n, "text", source) for n, source in enumerate(sources)]
    )
    weights = {"web": 5, "books": 3, None: 2, "spam": 0}
    schedule = mix_sources(docs, weights, size=lit(1), block_size=2, epochs=3).collect()
    expected = [
        ["web", "books", None][n] for n in earliest_deadline_first([5, 3, 2], 51)
    ]
    assert assert_proportionate(schedule) == expected
    doc_counts = Counter(
        row.document.doc_id for row in schedule if row.slot is not None
    )
    assert {doc_counts[n] for n in range(300, 310)} == {3}
    assert len(schedule) == 3 * len(sources)


def test_edge_case_rows_are_packed_into_full_blocks(strained):
    rows = make_edge_case_rows()
    docs = documents(strained, rows)
    schedule = mix_sources(docs, block_size=1000).collect()
    assert_proportionate(schedule)
    assert sum(row.length for row in schedule) == sum(
        max(len(row[1] or ""), 1) for row in rows
    )
    assert Counter(row.document[:3] for row in schedule if row.start == 0) == Counter(
        rows
    )
    end_offsets = defaultdict(int)
    for row in sorted(schedule, key=lambda row: (row.block, row.offset)):
        assert 1000 * row.block + row.offset == end_offsets[row.stream]
        end_offsets[row.stream] += row.length
    assert Counter(
        mix_sources(docs.repartition(5), block_size=1000).collect()
    ) == Counter(schedule)


def test_default_weights_cap_only_oversized_source(spark):
    sources = ["hot"] * 700 + ["a"] * 100 + ["b"] * 150 + [None] * 50
    docs = documents(spark, [(n, "x" * 10, source) for n, source in enumerate(sources)])
    mixed_df = mixed_documents(mix_sources(docs, block_size=100))
    source_order = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns
    assert Counter(source_order[:550]) == {"hot": 250, "a": 100, "b": 150, None: 50}
    assert Counter(source_order[:110]) == {"hot": 50, "a": 20, "b": 30, None: 10}
    assert source_order[550:] == ["hot"] * 10


def test_oversized_null_source_is_capped_in_every_epoch(spark):
    small_sources = [f"site{n}" for n in range(2000)]
    docs = documents(
        spark,
        [(n, "x", source) for n, source in enumerate(small_sources + [None] * 1000)],
    )
    mixed_df = mixed_documents(
        mix_sources(docs, block_size=10, epochs=2, carry=["source"])
    )
    assert Counter(row.source for row in mixed_df.collect()) == Counter(
        (small_sources + [None] * 150) * 2
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_many_small_sources_are_fully_retained_under_skew(spark, hot):
    small_sources = [f"site{n}" for n in range(2000)] * 2
    medium_sources = [f"press{n}" for n in range(20)] * 100
    sources = [hot] * 3000 + medium_sources + small_sources
    docs = documents(spark, [(n, "x" * 10, source) for n, source in enumerate(sources)])
    mixed_df = mixed_documents(mix_sources(docs, block_size=100, carry=["source"]))
    source_order = [row.source for row in mixed_df.collect()]
    assert sum(source != hot for source in source_order) == 6000
    assert Counter(source_order[:6450]) == Counter(
        [hot] * 450 + medium_sources + small_sources
    )
    assert source_order.count(hot) < 1000


def test_sources_below_cap_are_fully_retained_regardless_of_block_count(strained):
    counts = {f"site{n}": 50 + 37 * n % 601 for n in range(70)} | {None: 1}
    sources = Counter(counts | {"hot": 3000}).elements()
    docs = documents(strained, [(n, "x", source) for n, source in enumerate(sources)])
    schedule = mix_sources(docs, block_size=1, carry=["source"]).collect()
    scheduled_counts = Counter(
        row.document.source for row in schedule if row.slot is not None
    )
    hot_count = scheduled_counts.pop("hot")
    assert (
        scheduled_counts.total() == sum(counts.values()) and scheduled_counts == counts
    )
    assert 0 <= hot_count - 0.05 * len(schedule) < 2
    assert_proportionate(schedule)


def test_nothing_is_scheduled_without_documents(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    missing_source_df = mix_sources(
        documents(spark, [(1, "text", "b")]), {"a": 2, "b": 1}
    )
    assert [row.slot for row in missing_source_df.collect()] == [None]


def test_corpus_is_mixed_without_python_udfs(spark, medium_feeds):
    mixture_df = source_mixture(spark, medium_feeds)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(mixture_df)
    )
    assert_proportionate(schedule := mixture_df.collect())
    assert (
        len({row.doc_id for row in schedule})
        == read_corpus(spark, medium_feeds).count()
    )
