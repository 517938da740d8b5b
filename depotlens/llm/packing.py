"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes that are packed independently. This
takes one balanced shuffle regardless of source skew or duplicates, and each group is a random
sample of the corpus. Only documents longer than a sequence are split (Ding et al., 2024).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from depotlens.llm.texts import (
    unflatten,
    expand_counts,
    sizes_to_offsets,
    sanitize_text,
)
from depotlens.llm.tokens import DocumentEncoder
from depotlens.operators.partitioning import (
    MAX_HOT_VALUES,
    salt_bucket,
    shuffle_partitions,
)

SEQUENCE_LENGTH = 2048
GROUP_BYTES = 4 << 20

# Add a fixed per-row overhead so that groups of empty documents are also bounded in size.
_ROW_BYTES = "(octet_length(text) + 16L)"
_ROW_HASH = "xxhash64(doc_id, text)"
_SEQUENCES_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<
    doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    literal_specials: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack the token ids into sequences.

    Each sequence has a ``sequence_id``, an unpadded token count ``n_tokens``, and ``ids`` encoded
    as little-endian uint32. The ids are padded to ``length`` unless ``n_tokens`` is a power of two.
    Each entry in ``pieces`` describes a document slice: its ``start`` and ``length``, the
    document's total ``doc_tokens``, and the slice's ``offset`` in the sequence. The result depends
    on the rows and the seed, but not on the input partitioning.

    Null text is treated as empty and produces only the end id. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Pieces of equal length are ordered by ``doc_id``.
    Other columns are ignored, and empty input produces no sequences.
    """
    encoder = DocumentEncoder(
        docs.sparkSession, tokenizer_file, end_id, literal_specials
    )
    df = docs.select(col("doc_id").cast("bigint"), sanitize_text("text").alias("text"))
    total_bytes, hot_hashes = _measure_size_and_skew(df, group_bytes)
    n_groups = total_bytes // group_bytes + 1

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        group = group.take(expand_counts(group["copies"].to_numpy())[0])
        return _pack_group(key[0].as_py(), group, encoder, length, pad_id)

    # Assign groups to partitions round-robin, since hash partitioning would skew the tasks.
    return (
        _split_repeated_rows(df, hot_hashes, group_bytes)
        .withColumn(
            "group",
            salt_bucket([f"{seed:d}", "doc_id", "text", "first_copy"], n_groups),
        )
        .repartitionById(min(n_groups, shuffle_partitions(docs.sparkSession)), "group")
        .groupBy("group")
        .applyInArrow(pack, _SEQUENCES_SCHEMA)
    )


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids`` and their checksum."""
    id_slice = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", id_slice
    )
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def first_fit(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Assign each item, in order, to the first bin it fits in and return the bin indices.

    Bins are the leaves of a tournament tree whose nodes store the maximum remaining capacity in
    their subtree, so each placement takes one descent and at most one ascent (Johnson, 1974).
    """
    n_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    max_free = [capacity] * (2 * n_leaves)
    bins = np.empty(len(sizes), np.int64)
    for item, size in enumerate(sizes):
        node = 1
        while node < n_leaves:
            node = 2 * node + (max_free[2 * node] < size)
        bins[item] = node - n_leaves
        max_free[node] -= size
        while node > 1 and max_free[node // 2] > (
            new_max := max(max_free[node], max_free[node ^ 1])
        ):
            node //= 2
            max_free[node] = new_max
    return bins


def _measure_size_and_skew(df: DataFrame, group_bytes: int) -> tuple[int, list[int]]:
    """Return the total size in bytes and the hashes of rows whose duplicates overflow a group."""
    sizes = df.selectExpr(f"{_ROW_HASH} AS row", f"{_ROW_BYTES} AS bytes").rollup("row")
    sizes = sizes.agg(F.sum("bytes").alias("bytes"), count("*").alias("copies"))
    skewed = sizes.filter(f"row IS NULL OR copies > 1 AND bytes > {group_bytes}").drop(
        "copies"
    )
    # The rollup's grand total has a null hash and sorts first.
    bytes_by_hash = dict(skewed.orderBy(desc("bytes"), "row").take(MAX_HOT_VALUES + 1))
    return bytes_by_hash.pop(None, 0), list(bytes_by_hash)


def _split_repeated_rows(
    df: DataFrame, hot_hashes: list[int], group_bytes: int
) -> DataFrame:
    """Collapse hot rows into bounded chunks with a ``copies`` count. Other rows get a count of 1."""
    is_hot = expr(_ROW_HASH).isin(hot_hashes)
    chunk_size = f"greatest({group_bytes} div (8 * {_ROW_BYTES}), 1)"
    hot_chunks = (
        df.filter(is_hot)
        .groupBy("doc_id", "text")
        .count()
        .withColumn(
            "first_copy", expr(f"explode(sequence(0L, count - 1, {chunk_size}))")
        )
        .selectExpr(
            "doc_id",
            "text",
            "first_copy",
            f"least({chunk_size}, count - first_copy) AS copies",
        )
    )
    return hot_chunks.union(df.filter(~is_hot).selectExpr("*", "0L", "1L"))


def _pack_group(
    group_id: int, docs: pa.Table, encoder: DocumentEncoder, length: int, pad_id: int
) -> pa.Table:
    ids, doc_tokens = encoder.encode(docs["text"].combine_chunks())
    doc_idx, piece_idx = expand_counts(-(-doc_tokens // length))
    sizes = np.minimum(doc_tokens[doc_idx] - piece_idx * length, length)
    size_order = np.argsort(-sizes, kind="stable")
    bins = first_fit(sizes[size_order].tolist(), length)

    bin_order = size_order[np.argsort(bins, kind="stable")]
    doc_idx = doc_idx[bin_order]
    starts = piece_idx[bin_order] * length
    sizes = sizes[bin_order]
    bins.sort()
    piece_bounds = sizes_to_offsets(np.bincount(bins))
    token_offsets = sizes_to_offsets(sizes)
    offsets = token_offsets[:-1] - token_offsets[piece_bounds[bins]]
    n_tokens = np.diff(token_offsets[piece_bounds])
    bounds = sizes_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, length)
    )

    packed = np.full(bounds[-1], pad_id, "<u4")
    src_starts = sizes_to_offsets(doc_tokens)[doc_idx] + starts
    dst_starts = bounds[bins] + offsets
    for src, dst, size in zip(src_starts.tolist(), dst_starts.tolist(), sizes.tolist()):
        packed[dst : dst + size] = ids[src : src + size]
    pieces = pa.record_batch(
        {
            "doc_id": docs["doc_id"].combine_chunks().take(doc_idx),
            "start": starts,
            "length": sizes,
            "doc_tokens": doc_tokens[doc_idx],
            "offset": offsets,
        }
    )
    return pa.table(
        {
            "sequence_id": (group_id << 32) + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "ids": unflatten(packed, bounds).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(piece_bounds, pieces.to_struct_array()),
        }
    )
