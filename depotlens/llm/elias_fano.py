"""Elias-Fano encoding of sorted integers: random access at about ``2 + log2(mean gap)`` bits each.

The low bits of each value are bit-packed. Its high bits plus its index give the position of a set
bit in a bitmap, so reading value ``i`` means finding the ``i``-th set bit. This *select* operation
starts from a 32-bit sample and popcounts word by word (Vigna, "Quasi-succinct indices", 2013).
"""

from __future__ import annotations

import struct

import numpy as np

ONES_PER_SAMPLE = 128
# Header fields: value count, low bits per value, and bitmap length in words.
_HEADER_FORMAT = "<III4x"
_ONE = np.uint64(1)


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**30 non-decreasing unsigned 64-bit values as word-aligned bytes."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not descend")
    low_width = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    bit_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
        len(values)
    )
    bitmap = _to_word_aligned_bytes(
        np.packbits(np.bincount(bit_positions), bitorder="little")
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(values), low_width, len(bitmap) // 8),
            _to_word_aligned_bytes(np.packbits(bits[:, :low_width], bitorder="little")),
            bitmap,
            _to_word_aligned_bytes(bit_positions[::ONES_PER_SAMPLE].astype("<u4")),
        ]
    )


class EliasFano:
    """A zero-copy view of the output of ``encode``, from ``offset`` to ``end`` in a buffer."""

    def __init__(self, buffer: bytes | memoryview, offset: int = 0):
        self._count, self._width, bitmap_words = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        low_words = -(-self._count * self._width // 64)
        sample_words = -(-self._count // (2 * ONES_PER_SAMPLE))
        offset += struct.calcsize(_HEADER_FORMAT)
        words = np.frombuffer(
            buffer, "<u8", low_words + bitmap_words + sample_words, offset
        )
        self._lows, self._bitmap, samples = np.split(
            words, [low_words, low_words + bitmap_words]
        )
        self._samples = samples.view("<u4")
        self.end = offset + words.nbytes

    def __len__(self) -> int:
        return self._count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self._count)).any():
            raise IndexError(f"there are {self._count} values")
        high_bits = (self._select(positions) - positions).astype(np.uint64)
        return (
            high_bits << np.uint64(self._width) | self._low_bits(positions)
            if self._width
            else high_bits
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        word_indices, shifts = np.divmod(positions * self._width, 64)
        shifts = shifts.astype(np.uint64)
        next_word_bits = (
            self._lows.take(word_indices + 1, mode="clip")
            << _ONE
            << (np.uint64(63) - shifts)
        )
        return (self._lows[word_indices] >> shifts | next_word_bits) & np.uint64(
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        sample_indices, to_skip = np.divmod(ranks, ONES_PER_SAMPLE)
        word_indices, shifts = np.divmod(
            self._samples[sample_indices].astype(np.int64), 64
        )
        words = (
            self._bitmap[word_indices]
            >> shifts.astype(np.uint64)
            << shifts.astype(np.uint64)
        )
        active = np.arange(len(ranks))
        while len(active := active[np.bitwise_count(words[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(words[active])
            word_indices[active] += 1
            words[active] = self._bitmap[word_indices[active]]
        bit_positions = 64 * word_indices
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(words & np.uint64((1 << half_width) - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip -= lower_popcount * in_upper_half
            bit_positions += half_width * in_upper_half
            words[in_upper_half] >>= np.uint64(half_width)
        return bit_positions


def _to_word_aligned_bytes(array: np.ndarray) -> bytes:
    return array.tobytes() + bytes(-array.nbytes % 8)
