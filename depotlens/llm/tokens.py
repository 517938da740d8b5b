"""Tokenize text using a ``tokenizers`` file, caching the token ids of repeated words.

A tokenizer that pre-tokenizes on word boundaries encodes a word the same way in any context. Texts
are therefore split only where the tokenizer is guaranteed to split, and each worker caches the ids
of the resulting pieces. The output is identical to tokenizing the whole text.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from depotlens.llm.texts import byte_lookup_table, chunks, unflatten, flatten
from depotlens.sources.files import Location

_CHUNK_BYTES = 4 << 20
_REMEMBERED_BYTES = 64 << 20
_PIECES_PER_CALL = 512
_KNOWN = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

_LETTER = 1
_VISIBLE = 2
_TWO_BYTE_LEAD = 4
_STOP = 8
# UTF-8 lead bytes 0xC3 to 0xDF cover U+00C0 to U+07FF, a range that contains no whitespace.
_KINDS = (
    _LETTER * byte_lookup_table(string.ascii_letters.encode())
    + _VISIBLE * byte_lookup_table(range(0x21, 0x7F))
    + _TWO_BYTE_LEAD * byte_lookup_table(range(0xC3, 0xE0))
    + _STOP * byte_lookup_table(b".,;:!?")
).astype(np.uint8)

# Tokenizer pipeline steps known to give the same result on a whole text as on its pieces.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class DocumentEncoder:
    """Encodes whole texts without adding special tokens, and appends ``end_id`` to each.

    With ``literal_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        literal_specials: bool = False,
    ):
        definition = Location(spark, tokenizer_file).read_text()
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._literal_specials = literal_specials
        self._splits_at_words = _splits_at_words(json.loads(definition))
        # Each worker reuses its copy of a broadcast value, so the cache persists across tasks.
        self._memory = spark.sparkContext.broadcast(
            SimpleNamespace(
                definition=definition, tokenizer=None, known=_KNOWN.empty_table()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        encoded_chunks = [
            self._encode_chunk(texts[rows]) for rows in chunks(texts, _CHUNK_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*encoded_chunks))
        return ids, counts

    def _encode_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        is_boundary = (
            _safe_word_boundaries(data)
            if self._splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = unflatten(data, bounds).dictionary_encode()
        ids, piece_offsets = flatten(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        doc_offsets = (
            piece_offsets[np.searchsorted(bounds, offsets)] // self.dtype.itemsize
        )
        return (
            np.insert(ids.view(self.dtype), doc_offsets[1:], self._end_id),
            np.diff(doc_offsets) + 1,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return token ids for distinct ``pieces``. If the cache is full, evict all others."""
        cache = self._memory.value
        match_indices = pc.index_in(cache.known["piece"], value_set=pieces)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_entries = pa.table(
            [pieces.take(misses), self._tokenize(pieces.take(misses))], schema=_KNOWN
        )
        used_entries = pa.concat_tables(
            [cache.known.filter(match_indices.is_valid()), new_entries]
        )
        is_full = cache.known.nbytes > _REMEMBERED_BYTES
        cache.known = (
            used_entries if is_full else pa.concat_tables([cache.known, new_entries])
        )
        return (
            used_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hits, misses)))
        )

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for batch in batched(texts, _PIECES_PER_CALL):
            for encoding in self._tokenizer().encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return unflatten(np.array(ids, self.dtype), np.array(offsets))

    def _tokenizer(self) -> Tokenizer:
        cache = self._memory.value
        if cache.tokenizer is None:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache.tokenizer = Tokenizer.from_str(cache.definition)
            cache.tokenizer.no_truncation()
            cache.tokenizer.no_padding()
            cache.tokenizer.encode_special_tokens = self._literal_specials
        return cache.tokenizer


def _safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a word pre-tokenizer splits regardless of context."""
    flags = np.concatenate(
        [np.zeros(2, np.uint8), _KINDS.take(data), np.zeros(1, np.uint8)]
    )
    prev2_flags = flags[:-3]
    prev_flags = flags[1:-2]
    curr_flags = flags[2:-1]
    next_flags = flags[3:]
    after_visible = (prev_flags & _VISIBLE | prev2_flags & _TWO_BYTE_LEAD) != 0
    line_end = after_visible & (data == ord("\n"))
    word_end = after_visible & (data == ord(" ")) | (prev_flags & _LETTER != 0) & (
        curr_flags & _STOP != 0
    )
    is_boundary = np.append(word_end | line_end, False)
    is_boundary[1:] |= line_end & (next_flags & (_VISIBLE | _TWO_BYTE_LEAD) != 0)
    return is_boundary


def _splits_at_words(definition: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def matches_any(step: dict, supported: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in supported)

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        inner_boundaries = _safe_word_boundaries(
            np.frombuffer(content.encode(), np.uint8)
        )[1:-1]
        context_dependent = any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        return not (
            context_dependent or inner_boundaries.any() or content != content.strip()
        )

    normalizers = get_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(matches_any(step, _LOCAL_NORMALIZERS) for step in normalizers)
        and any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(map(is_split_safe, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )
