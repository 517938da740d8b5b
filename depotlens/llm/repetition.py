"""Repetition-based quality rules, computed with a word-level suffix array of each text.

Suffixes that start with the same words are adjacent in the suffix array and form an interval
whose longest common prefix (LCP) is a repeated passage. The deepest interval containing a suffix
gives the longest repeat starting there, so these spans cover exactly the maximal repeats
(Abouelhoda et al., 2004). Each text is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from depotlens.llm.texts import (
    WHITESPACE,
    byte_lookup_table,
    flatten,
    map_texts,
    sizes_to_offsets,
    split_words,
)

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "repeat_chars": "bigint",
    "longest_repeat": "bigint",
    "repeat_spans": "array<struct<start: bigint, end: bigint>>",
}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for detecting repeats and rejecting repetitive text."""

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 100


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags, computed over each full text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts markup characters, and ``n_dup_lines`` non-blank lines that duplicate an
    earlier line. A repeat is a passage of at least ``min_repeat_words`` words that occurs more
    than once, including overlaps. ``repeat_spans`` is the union of all occurrences, as zero-based,
    half-open code point ranges. These contain ``n_repeat_words`` words with ``repeat_chars`` code
    points, and ``covered_fraction`` is ``repeat_chars / word_chars``. ``longest_repeat`` is
    measured in words.

    ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` requires
    passing that check and the limits on covered fraction and longest repeat.

    Null text is treated as empty, so its metrics are zero and it fails. Every row is evaluated,
    including duplicates, regardless of its other columns. Existing columns with the names above
    are overwritten. Memory usage is linear in the length of the longest text.
    """
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = map_texts(
        text_col,
        lambda t: _compute_metrics(t, rules.min_repeat_words),
        f"struct<{fields}>",
    )
    covered_fraction = metrics["repeat_chars"] / greatest(metrics["word_chars"], lit(1))
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        metrics["longest_repeat"] <= rules.max_longest_repeat
    )
    return docs.withColumns(
        {
            **{name: metrics[name] for name in _METRIC_TYPES},
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The last symbol must be unique."""
    order = np.argsort(symbols)
    keys, ranks = symbols[order], np.empty_like(order)
    tied, prefix_len = np.arange(len(order)), 1
    while len(tied):
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.r_[is_group_start[1:], True])]
        suffixes = order[tied]
        keys = ranks[suffixes] * len(order) + ranks[suffixes + prefix_len]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_len = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_len,
        )
    return order


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    order = suffix_array(symbols)
    lcp = _compute_permuted_lcp(symbols, order)[order]
    longest = np.empty_like(order)
    longest[order] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return longest


def _compute_permuted_lcp(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``order``, indexed by text position.

    If a pair also matches one symbol to the left, its LCP ends where the longer pair's does. Only
    irreducible pairs are compared, in O(n log n) total time (Kärkkäinen et al., 2009).
    """
    positions = np.arange(len(order))
    previous = np.empty_like(order)
    previous[order] = np.roll(order, 1)
    needs_scan = (symbols == symbols[previous]) & (
        symbols[positions - 1] != symbols[previous - 1]
    )
    needs_scan[order[0]] = False
    active = np.flatnonzero(needs_scan)
    ends = positions.copy()
    width = 1
    while len(active):
        width = min(2 * width, len(order) // len(active))
        suffix_idx = ends[active, None] + np.arange(width)
        previous_idx = suffix_idx + (previous[active] - active)[:, None]
        matches = symbols.take(suffix_idx, mode="clip") == symbols.take(
            previous_idx, mode="clip"
        )
        all_match = matches.all(axis=1)
        ends[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
    return np.maximum.accumulate(ends) - positions


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    data, offsets = flatten(texts)
    words = split_words(data, offsets)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    # Each text has its own alphabet and end sentinel, so one suffix array covers the whole chunk.
    alphabet_size = len(words.vocabulary) + 1
    n_words = sum_per_text(None)
    symbols = np.repeat(np.arange(len(texts)) * alphabet_size, n_words + 1)
    positions = np.arange(len(words.codes))
    symbols[positions + words.owners] += words.codes + 1
    lengths = longest_repeats(symbols)[positions + words.owners]
    lengths[lengths < min_repeat_words] = 0
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.owners, lengths)

    in_repeat = np.maximum.accumulate(positions + lengths) > positions
    span_doc_idx = np.where(in_repeat, words.owners, -1)
    is_span_start = in_repeat & (np.diff(span_doc_idx, prepend=-1) != 0)
    is_span_end = in_repeat & (np.diff(span_doc_idx, append=-1) != 0)
    doc_starts = to_char_offsets(offsets)[words.owners]
    starts = to_char_offsets(words.starts) - doc_starts
    ends = to_char_offsets(words.ends) - doc_starts
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], ends[is_span_end]], ["start", "end"]
    )
    metrics = {
        "n_words": n_words,
        "word_chars": sum_per_text(ends - starts),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOLS.take(data)), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": sum_per_text(in_repeat),
        "repeat_chars": sum_per_text((ends - starts) * in_repeat),
        "longest_repeat": longest,
        "repeat_spans": pa.ListArray.from_arrays(
            sizes_to_offsets(sum_per_text(is_span_start)), spans
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim(lines, WHITESPACE), "")
    doc_idx = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_idx = np.unique(doc_idx * len(codes) + codes, return_index=True)
    return np.bincount(np.delete(doc_idx, first_idx), minlength=len(texts))
