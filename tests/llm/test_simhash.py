from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from depotlens.llm.queries import read_corpus, simhash_groups
from depotlens.llm.simhash import (
    SimHash,
    close_pairs,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)

UINT64_MODULUS = 1 << 64


def reference_simhash(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def brute_force_groups(fingerprints, radius=2):
    fingerprints = set(fingerprints)
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)


def expected_groups(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = brute_force_groups(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        member_ids = (
            i for i, other in fingerprints if i is not None and other in groups[value]
        )
        yield doc_id, value, min(member_ids, default=None)


def generate_fingerprint_clusters(seed, num_clusters, cluster_size, bits=range(64)):
    """Generate distinct fingerprints within a small Hamming distance of random cluster centres."""
    rng = random.Random(seed)
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
            for _ in range(cluster_size)
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_close_pairs_match_brute_force_hamming_distance(radius):
    fingerprints = generate_fingerprint_clusters(radius, 2, 150) * 2
    ends = np.repeat([1, 64, 70, len(fingerprints)], [1, 63, 6, len(fingerprints) - 70])
    assert set(zip(*close_pairs(np.array(fingerprints, np.uint64), ends, radius))) == {
        (i, j)
        for i, end in enumerate(ends)
        for j in range(i + 1, end)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    }


@pytest.mark.parametrize("settings", [SimHash(max_bucket=20), SimHash(radius=3)])
def test_splitting_oversized_buckets_preserves_connected_components(strained, settings):
    fingerprints = set(
        generate_fingerprint_clusters(1, 3, 100)
        + generate_fingerprint_clusters(2, 1, 400, range(0, 64, 2))
    )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges = fingerprint_links(
        table(strained, list(zip(signed)), "v bigint"), settings
    ).collect()
    actual = reference_components(
        fingerprints,
        ((src % UINT64_MODULUS, dst % UINT64_MODULUS) for src, dst in edges),
    )
    assert actual == brute_force_groups(fingerprints, settings.radius)


@pytest.fixture(scope="module")
def rows():
    base_text = generate_prose(7, 1500)
    return make_edge_case_rows() + [
        (100 + n, f"{base_text} {generate_prose(n, n)}") for n in range(40)
    ]


def test_groups_match_brute_force_on_edge_cases(strained, rows):
    actual = near_duplicate_groups(documents(strained, rows)).collect()
    assert Counter(
        (i, value % UINT64_MODULUS, component_id) for i, value, component_id in actual
    ) == Counter(expected_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 3


def test_deduplication_keeps_one_row_per_group(strained, rows):
    docs = documents(strained, rows)
    deduplicated_df = drop_near_duplicates(docs)
    groups = brute_force_groups(reference_simhash(row[1]) for row in rows)
    canonical_ids = {
        groups[value]: component_id for _, value, component_id in expected_groups(rows)
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        canonical_ids.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_corpus_groups_match_brute_force(spark, medium_feeds):
    docs = read_corpus(spark, medium_feeds).select("doc_id", "text").collect()
    assert set(map(tuple, simhash_groups(spark, medium_feeds).collect())) == {
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(docs)
    }
