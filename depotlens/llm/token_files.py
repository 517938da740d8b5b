"""Read and write a corpus as binary files of token ids, with Elias-Fano document boundaries.

Each file is one shard that a trainer can memory-map. The layout is little-endian:

1. a header (``_HEADER_FORMAT``);
2. each document's offset in the token id array, then the array's length, Elias-Fano encoded;
3. the document ids relative to the first one, Elias-Fano encoded;
4. the token ids of all documents, 16 bits each if the vocabulary fits, otherwise 32;
5. a line feed.

Shards are stored under ``part=P/end=E/``, where ``P`` is the document id range partition and ``E``
is that partition's cumulative token count at the end of the shard. A directory listing is
therefore enough to compute every shard's offset in the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from depotlens.llm import elias_fano
from depotlens.llm.texts import unflatten, flatten, sizes_to_offsets, sanitize_text
from depotlens.llm.tokens import DocumentEncoder

SHARD_TOKENS = 1 << 22

_MAGIC = b"TOKEF1"
# Magic bytes, bytes per token, number of leading documents with a null id, first non-null id.
_HEADER_FORMAT = "<6sHQq"
_WRITE_CONF = {
    # Limit memory use: the JVM and the Python worker each buffer the current and next batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Without this, a task sorts all its shards by partition directory before writing any.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class TokenShard:
    """Random-access reader for the documents in one shard, backed by bytes or a memory map."""

    def __init__(self, buffer: bytes | memoryview):
        magic, bytes_per_token, self._unnamed, self._first_id = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        self.boundaries = elias_fano.EliasFano(buffer, struct.calcsize(_HEADER_FORMAT))
        self._doc_ids = elias_fano.EliasFano(buffer, self.boundaries.end)
        num_tokens = int(self.boundaries.take([len(self)])[0])
        self.ids = np.frombuffer(
            buffer, f"<u{bytes_per_token}", num_tokens, self._doc_ids.end
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in the shard."""
        start, end = self.boundaries.take([position, position + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._doc_ids.take(np.arange(len(self._doc_ids))).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    literal_specials: bool = False,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write in ascending ``doc_id`` order.

    ``path`` must not exist. A shard is closed after the document that brings it to
    ``shard_tokens``, so documents never span shards. A null text is treated as empty and produces
    only ``end_id``. Rows are not deduplicated. Null ids sort first, and ties are broken by text
    hash. Other columns are ignored, and empty input produces a directory with no shards.
    """
    encoder = DocumentEncoder(
        docs.sparkSession, tokenizer_file, end_id, literal_specials
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        end_offset = 0
        for shard in _fill_shards(batches, encoder, shard_tokens):
            end_offset += int(shard["n_tokens"].to_numpy().sum())
            content = _serialize(shard, encoder.dtype.itemsize)
            yield pa.record_batch(
                {"part": [partition_id], "end": [end_offset], "content": [content]}
            )

    sort_keys = ["doc_id", xxhash64("text")]
    files = (
        docs.select(col("doc_id").cast("bigint"), sanitize_text("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, "part bigint, end bigint, content binary")
    )
    # The text writer copies bytes verbatim, and Spark's output committer makes task retries safe.
    writer = files.withColumn("content", col("content").cast("string")).write
    with _settings(docs.sparkSession, _WRITE_CONF):
        writer.partitionBy("part", "end").text(path, compression="none", lineSep="\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token offset in the whole corpus. ``ids`` holds little-endian uint32 values.
    """
    files = spark.read.format("binaryFile").load(path)
    if "part" not in files.columns and files.isEmpty():
        files = files.withColumns({"part": lit(0), "end": lit(0)})
    # This reads only the partition columns and produces one row per write task.
    partition_sizes = files.groupBy("part").agg(F.max("end").alias("tokens"))
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    with_offsets = files.join(
        broadcast(partition_sizes.select("part", partition_offset.alias("before"))),
        "part",
    )
    return with_offsets.selectExpr("before + end AS end", "content").mapInArrow(
        _to_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _fill_shards(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[pa.Table]:
    buffered, tokens_needed = [], shard_tokens
    for batch in batches:
        ids, counts = encoder.encode(batch["text"])
        pending = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "ids": unflatten(ids, sizes_to_offsets(counts)),
            }
        )
        while (offsets := sizes_to_offsets(pending["n_tokens"].to_numpy()))[
            -1
        ] >= tokens_needed:
            split_index = int(np.searchsorted(offsets, tokens_needed))
            yield pa.Table.from_batches([*buffered, pending[:split_index]])
            buffered = []
            tokens_needed = shard_tokens
            pending = pending[split_index:]
        buffered.append(pending)
        tokens_needed -= offsets[-1]
    if tokens_needed < shard_tokens:
        yield pa.Table.from_batches(buffered)


def _serialize(shard: pa.Table, bytes_per_token: int) -> bytes:
    non_null_ids = shard["doc_id"].drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    return b"".join(
        [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                bytes_per_token,
                shard["doc_id"].null_count,
                first_id,
            ),
            elias_fano.encode(sizes_to_offsets(shard["n_tokens"].to_numpy())),
            elias_fano.encode((non_null_ids - first_id).view(np.uint64)),
            *(flatten(chunk)[0].data for chunk in shard["ids"].chunks),
        ]
    )


def _to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for end_offset, content in zip(batch["end"].to_numpy(), batch["content"]):
            shard = TokenShard(memoryview(content.as_buffer()))
            bounds = shard.boundaries.take(np.arange(len(shard) + 1)).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(),
                    "start": end_offset - bounds[-1] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": unflatten(shard.ids.astype("<u4"), bounds).cast(pa.binary()),
                }
            )
