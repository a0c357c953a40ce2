"""Elias-Fano encoding: store n sorted integers spanning a range u in about 2 + log2(u / n) bits each.

The low bits of all values are packed contiguously. The high bits of value i are stored as a set bit at position
``high + i`` of a bit vector, so decoding them is a *select* query: finding the i-th set bit.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, first value, number of low bits, and the word counts of the two bit vectors.
HEADER_FORMAT = "<qqqqq"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
BLOCK_WORDS = 8


@dataclass(frozen=True)
class EliasFano:
    count: int
    first: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    # Select directory: a 32-bit count of the set bits before each 512-bit block of ``highs``.
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-decreasing 64-bit integers. Duplicates, negative values and empty input are supported."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not descend")
        count = len(values)
        first, last = (int(values[0]), int(values[-1])) if count else (0, 0)
        offsets = (values - first).astype("<u8")
        low_bits = max(0, ((last - first) // max(count, 1)).bit_length() - 1)
        lows = np.unpackbits(
            offsets.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :low_bits]
        high_bitmap = np.zeros(((last - first) >> low_bits) + count, bool)
        high_bitmap[(offsets >> low_bits).astype(np.int64) + np.arange(count)] = True
        highs = _pack_words(
            high_bitmap, BLOCK_WORDS * (len(high_bitmap) // (64 * BLOCK_WORDS) + 1)
        )
        popcounts = np.bitwise_count(highs).reshape(-1, BLOCK_WORDS).sum(axis=1)
        directory = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            count,
            first,
            low_bits,
            _pack_words(lows.ravel(), lows.size // 64 + 2),
            highs,
            directory,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, first, low_bits, num_low_words, num_high_words = struct.unpack_from(
            HEADER_FORMAT, data
        )
        words = np.frombuffer(data, "<u8", num_low_words + num_high_words, HEADER_BYTES)
        directory = np.frombuffer(
            data, "<u4", num_high_words // BLOCK_WORDS, HEADER_BYTES + words.nbytes
        )
        return cls(
            count,
            first,
            low_bits,
            words[:num_low_words],
            words[num_low_words:],
            directory,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            HEADER_FORMAT,
            self.count,
            self.first,
            self.low_bits,
            len(self.lows),
            len(self.highs),
        )
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.ones_before.tobytes()
        )

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes without decoding the rest."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        word_idx, shift = np.divmod((indexes * self.low_bits).astype(np.uint64), 64)
        lows = (
            self.lows[word_idx] >> shift | self.lows[word_idx + 1] << 1 << (63 - shift)
        ) & ((1 << self.low_bits) - 1)
        highs = (self._select(indexes) - indexes).astype(np.uint64)
        return (highs << self.low_bits | lows).astype(np.int64) + self.first

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, searching by block, then word, then bit."""
        block_idx = (
            np.searchsorted(self.ones_before, ranks.astype(np.uint32), side="right") - 1
        )
        popcounts = np.bitwise_count(self.highs.reshape(-1, BLOCK_WORDS)[block_idx])
        word_idx, ranks = _locate_ranks(popcounts, ranks - self.ones_before[block_idx])
        word_idx += block_idx * BLOCK_WORDS
        bit_idx, _ = _locate_ranks(
            np.unpackbits(
                self.highs[word_idx].view(np.uint8), bitorder="little"
            ).reshape(-1, 64),
            ranks,
        )
        return 64 * word_idx + bit_idx


def _locate_ranks(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of popcounts, return the column containing the set bit of the given rank, and its rank within it."""
    is_before = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (popcounts * is_before).sum(
        axis=1, dtype=np.int64
    )


def _pack_words(bits: np.ndarray, num_words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * num_words - len(packed))).view("<u8")
