from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from depotlens.operators.audit import primary_key_violations
from depotlens.operators.grouping import (
    SUMS_SCHEMA,
    collect_sums,
    concat_sorted_by_group,
    subgroup_consistency,
)
from depotlens.operators.joins import lookup
from depotlens.operators.sequences import choose_split_points, with_predecessors
from depotlens.operators.updates import update_by_key
from depotlens.schema import TABLES
from depotlens.sources.workspace import materialize
from tests.plain import to_multiset, make_df


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def lopsided(strained):
    """Return a skewed DataFrame: a third of the rows have key 7 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return materialize(strained.range(6000).selectExpr("id", key_expr))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, lopsided, how):
    values = [(None, "none"), (7, "again"), *((key, str(key)) for key in range(300))]
    lookup_df = make_df(strained, "key int, value string", values)
    salted_df = lookup(lopsided, lookup_df, "key", how, spread_by="id")
    assert to_multiset(salted_df) == to_multiset(lopsided.join(lookup_df, "key", how))


def test_lookup_balances_hot_and_null_keys_across_partitions(strained, lopsided):
    lookup_df = strained.range(500).selectExpr("id AS key", "id AS value")
    assert largest_partition_fraction(lopsided.join(lookup_df, "key", "left")) > 0.38
    assert (
        largest_partition_fraction(
            lookup(lopsided, lookup_df, "key", "left", spread_by="id")
        )
        < 0.28
    )
    derived_df = lopsided.distinct()
    joined_df = lookup(
        derived_df, lookup_df, "key", "left", spread_by="id", skewed_like=lopsided
    )
    assert largest_partition_fraction(joined_df) < 0.28


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_lookup_prefilters_large_table_with_semi_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    batch_df = make_df(
        session, "id bigint, key bigint", [(1, 5), (2, 5), (3, None), (4, -1)]
    )
    lookup_df = session.range(100_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(batch_df, lookup_df, "key", how, spread_by="id")
    assert "LeftSemi" in joined_df._jdf.queryExecution().simpleString()
    assert to_multiset(joined_df) == to_multiset(batch_df.join(lookup_df, "key", how))


def test_splitting_long_sequence_preserves_predecessors(strained):
    rng = random.Random(0)
    keys = (rng.choice([1, 1, 1, rng.randrange(200)]) for _ in range(3000))
    rows = [(key, rng.randrange(3), event_id) for event_id, key in enumerate(keys)]
    events_df = make_df(strained, "key bigint, day int, id bigint", rows)
    split_points = choose_split_points(events_df, "key", ["day", "id"])
    pairs_df = with_predecessors(events_df, "key", ["day", "id"], ["id"], split_points)
    expected = {(b[2], a[2]): 1 for a, b in pairwise(sorted(rows)) if a[0] == b[0]}
    assert to_multiset(pairs_df.select("id", "previous.id")) == expected
    assert len(split_points) > 10
    assert largest_partition_fraction(pairs_df) < 0.5


def test_concat_sorts_by_code_point_and_preserves_duplicates(strained):
    names = ["b", "B", "Bo", "Bolt", "Bolt", "B ", " ", "🚚", "～", "a, b"]
    rows = [(1, name) for name in [*names, "", None]] + [(2, ""), (None, "x")]
    result_df = concat_sorted_by_group(
        make_df(strained, "owner int, name string", rows), ["owner"], "name"
    )
    assert set(to_multiset(result_df)) == {
        (1, 12, ", ".join(sorted(names))),
        (2, 1, None),
        (None, 1, "x"),
    }


def test_subgroups_are_weighted_equally_regardless_of_size(spark):
    rows = [(1, "a", 0), (1, "a", 2), (1, "a", 4), (1, None, 8), (2, "a", 5)]
    df = make_df(spark, "key int, part string, value int", rows)
    summary_df = subgroup_consistency(df, "key", "part", "value")
    assert set(to_multiset(summary_df)) == {
        (1, 2, 6.0, 3.0, 5.0),
        (2, 1, 0.0, 0.0, 5.0),
    }


def test_collect_sums_accumulates_across_batches(strained):
    partials = [(n % 3, 2, np.array([n, 1.0]).tobytes()) for n in range(300)]
    counts, totals = collect_sums(
        make_df(strained, SUMS_SCHEMA, partials), keys=4, width=2
    )
    assert counts.tolist() == [200, 200, 200, 0]
    assert totals.tolist() == [[sum(range(key, 300, 3)), 100] for key in range(3)] + [
        [0, 0]
    ]


def test_update_by_key_raises_on_duplicate_update_keys(spark):
    target_df = make_df(spark, "id int, value int", [(1, 10)])
    updates_df = make_df(spark, "id int, value int", [(1, 11), (1, 12)])
    with pytest.raises(PySparkException, match="several updates for id 1"):
        update_by_key(target_df, updates_df, "id").collect()


def test_primary_key_audit_distinguishes_rows_differing_only_in_nulls(spark):
    spec = TABLES["user_questions"]
    vectors = [None, [], [None], [1.0, None], [None, 1.0], [None, 1.0]]
    rows = [(1, None, vector) for vector in vectors] + [
        (2, "a", None),
        (None, "a", None),
    ]
    violations_df = primary_key_violations(
        {spec.name: make_df(spark, spec.ddl, rows)}, [spec]
    )
    assert set(to_multiset(violations_df)) == {
        (spec.name, 1, 6, 5),
        (spec.name, None, 1, 1),
    }
    no_violations_df = primary_key_violations(
        {spec.name: make_df(spark, spec.ddl, rows[5:7])}, [spec]
    )
    assert no_violations_df.dtypes == violations_df.dtypes
    assert no_violations_df.isEmpty()


def test_concat_merges_common_prefix_names_across_ranges_and_batches(strained):
    names = [f"Part {n * 7919 % 600}{'zé😀～'[n % 4]}" for n in range(900)]
    rows = [(1, name) for name in [*names, None, ""]] + [(None, "Part 1"), (2, None)]
    result_df = concat_sorted_by_group(
        make_df(strained, "owner int, name string", rows), ["owner"], "name"
    )
    expected = {(1, 902, ", ".join(sorted(names))), (None, 1, "Part 1"), (2, 1, None)}
    assert set(map(tuple, result_df.collect())) == expected
