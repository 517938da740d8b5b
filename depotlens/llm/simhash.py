"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``radius`` match on
two of any ``radius + 2`` bands, so they share a bucket for some pair of bands (Manku et al., 2007).
Oversized buckets are split recursively on the remaining unmasked bits, which bounds the bucket
size without missing any matching pair.

Within buckets, each block of 64 fingerprints is transposed so that word ``b`` holds bit ``b`` of
each. One XOR per bit plane then updates 64 distances stored in carry-save counters, and a block
is pruned as soon as all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, xxhash64

from depotlens.graph.components import connected_components, spanning_stars
from depotlens.llm.texts import as_bytes, map_texts
from depotlens.operators.joins import lookup, union_all
from depotlens.sources.workspace import delete_materialized, materialize

_LANES = 64
_PLANES_PER_CHECK = 8
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEY = ["mask", "key"]
_NO_LANES = np.uint64(0)
_ALL_LANES = ~np.uint64(0)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle, XXH64 seed, and maximum Hamming distance for a match.

    ``max_bucket`` limits the comparisons per fingerprint and does not affect the result.
    """

    shingle_words: int = 3
    seed: int = 42
    radius: int = 2
    max_bucket: int = 8192


def fingerprint(text_col: Column | str, config: SimHash = SimHash()) -> Column:
    """Compute a bigint SimHash, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    Text with too few words forms a single shingle, and null or blank text hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text, config) for text in as_bytes(texts))
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text_col, fingerprint_batch, "bigint")


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Every row is returned, including duplicates. Only ``doc_id`` and ``text`` are read. Blank texts
    all have fingerprint zero and so share a group. Rows with a null id are matched like any other,
    and a group with only null ids has a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", config).alias("fingerprint"))
    )
    return _with_representative(fingerprints, "doc_id", config).selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Null ids sort last, and ties on id are broken by a hash of the text.
    Rows with the same id and text are deduplicated.
    """
    member = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    member = member.cast("struct<unnamed: boolean, doc_id: bigint, version: bigint>")
    fingerprints = docs.select(
        member.alias("member"), fingerprint("text", config).alias("fingerprint")
    )
    representatives = _group_fingerprints(
        materialize(fingerprints), "member", config
    ).filter("member = leader")
    return (
        docs.select(struct("*").alias("doc"), member.alias("member"))
        .join(representatives.select("member"), "member", "left_semi")
        .dropDuplicates(["member"])
        .select("doc.*")
    )


def fingerprint_links(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return edges with the same connectivity as all distinct fingerprint pairs within the radius."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, bucket_ends in _iter_complete_buckets(batches):
            left, right = close_pairs(
                hashes.view(np.uint64), bucket_ends, config.radius
            )
            yield spanning_stars(
                pa.table({"one": hashes[left], "other": hashes[right]})
            )

    return (
        union_all(_bounded_buckets(fingerprints.toDF("fingerprint"), config))
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
        .mapInArrow(find_edges, "vertex bigint, centre bigint")
        .filter("vertex != centre")
    )


def close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < bucket_ends[i]`` of fingerprints within the Hamming radius."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).reshape(-1, _LANES, 64)
    planes = (
        np.packbits(blocks.transpose(2, 0, 1), bitorder="little")
        .view("<u8")
        .reshape(64, -1)
    )
    probes = np.arange(len(fingerprints))
    starts = probes + 1
    pairs = [np.empty((2, 0), np.int64)]
    while (has_candidates := starts < bucket_ends[probes]).any():
        probes = probes[has_candidates]
        starts = starts[has_candidates]
        block = starts // _LANES
        n_unused = np.maximum(_LANES * (block + 1) - bucket_ends[probes], 0).astype(
            np.uint64
        )
        lanes = (
            _ALL_LANES << (starts % _LANES).astype(np.uint64) & _ALL_LANES >> n_unused
        )
        matched, lanes = _match_lanes_within_radius(
            fingerprints[probes], planes, block, lanes, radius
        )
        hits, lane = np.nonzero(_unpack_bits(lanes))
        pairs.append([probes[matched[hits]], _LANES * block[matched[hits]] + lane])
        starts = _LANES * (block + 1)
    left, right = np.concatenate(pairs, axis=1)
    return left, right


def _match_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes that match any of their block's ``lanes``, and the match masks."""
    # Offset the counters so that a lane overflows exactly when its distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    offset = (1 << n_digits) - 1 - radius
    initial = [
        _ALL_LANES if offset >> digit & 1 else _NO_LANES for digit in range(n_digits)
    ]
    counters = np.repeat(np.array(initial)[:, None], len(probes), axis=1)
    active = np.arange(len(probes))
    for start in range(0, 64, _PLANES_PER_CHECK):
        bits = np.arange(start, start + _PLANES_PER_CHECK, dtype=np.uint64)[:, None]
        probe_planes = (probes[active] >> bits & np.uint64(1)) * _ALL_LANES
        differences = (
            planes[start : start + _PLANES_PER_CHECK, blocks[active]] ^ probe_planes
        )
        for left, right in zip(differences[::2], differences[1::2]):
            # Add two planes at once with a carry-save adder, then propagate the carry upwards.
            partial_sum = left ^ right
            carry = left & right | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            lanes = lanes & ~carry
        has_candidates = lanes != 0
        active = active[has_candidates]
        lanes = lanes[has_candidates]
        counters = counters[:, has_candidates]
        if not len(active):
            break
    return active, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    raw_bytes = words.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, 64)


def _fingerprint(text: bytes, config: SimHash) -> bytes:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    width = min(config.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(config.seed))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        votes += 2 * _unpack_bits(batch).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(batch)
    return np.packbits(votes > 0, bitorder="little").tobytes()


def _with_representative(
    fingerprints: DataFrame, id_col: str, config: SimHash
) -> DataFrame:
    representatives = _group_fingerprints(fingerprints, id_col, config).select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, representatives, "fingerprint", spread_by=id_col)


def _group_fingerprints(
    fingerprints: DataFrame, id_col: str, config: SimHash
) -> DataFrame:
    """Return each distinct fingerprint with its minimum id and its group's minimum (``leader``)."""
    min_ids = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias(id_col))
    )
    edges = materialize(fingerprint_links(min_ids.select("fingerprint"), config))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(components.join(min_ids, "fingerprint"))
    delete_materialized(edges)
    representatives = members.groupBy("component").agg(F.min(id_col).alias("leader"))
    assignments = lookup(
        members.drop(id_col), representatives, "component", spread_by="fingerprint"
    )
    return min_ids.join(assignments, "fingerprint", "left").select(
        "fingerprint", id_col, coalesce("leader", id_col).alias("leader")
    )


def _bounded_buckets(fingerprints: DataFrame, config: SimHash) -> Iterator[DataFrame]:
    """Assign fingerprints to bounded buckets, identified by ``mask`` and the masked bits (``key``)."""
    df, masks = fingerprints.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        map_entries = ", ".join(
            f"{mask}L, {_refine_mask_sql(mask, config.radius)}" for mask in masks
        )
        df = df.selectExpr("fingerprint", f"explode(map({map_entries})[mask]) AS mask")
        df = df.withColumn("key", expr("fingerprint & mask"))
        if masks != [0]:
            df = materialize(df.distinct())
        sizes = df.groupBy(_BUCKET_KEY).count()
        oversized = materialize(
            sizes.filter(col("count") > _effective_max_bucket(config)).drop("count")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            yield lookup(
                df, oversized, _BUCKET_KEY, "left_anti", spread_by="fingerprint"
            )
            df = lookup(
                df, oversized, _BUCKET_KEY, "left_semi", spread_by="fingerprint"
            )
    yield df


def _effective_max_bucket(config: SimHash) -> int:
    """Return ``max_bucket``, raised if needed so that oversized buckets have a free bit per band."""
    return max(config.max_bucket, 2 << config.radius)


def _refine_mask_sql(mask: int, radius: int) -> str:
    """Build a SQL array extending ``mask`` with each pair of ``radius + 2`` bands of its free bits."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    # Interleave the bands so that the first planes compared can distinguish a bucket's members.
    bands = [sum(free_bits[band :: radius + 2]) for band in range(radius + 2)]
    refined = [
        mask % (1 << 64) | left | right for left, right in combinations(bands, 2)
    ]
    return f"array({', '.join(f'{value}L' for value in np.array(refined, np.uint64).view(np.int64))})"


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches into complete buckets, yielding fingerprints and their bucket ends."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch[name].to_numpy() for name in (*_BUCKET_KEY, "fingerprint")]]
        )
        ends = np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        if len(ends):
            yield buffer[2, : ends[-1]], np.repeat(ends, np.diff(ends, prepend=0))
            buffer = buffer[:, ends[-1] :]
    if size := buffer.shape[1]:
        yield buffer[2], np.full(size, size)
