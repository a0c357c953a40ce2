"""Ragged array helpers for use inside tasks. Sequences are stored as a flat array of values plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses tens of bytes of memory per input byte, so batches are split into slices of about this size.
SLICE_BYTES = 2 << 20


def slice_by_bytes(
    strings: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split non-null strings into row slices of about ``target_bytes`` each. Individual strings are never split."""
    ends = np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64)
    split_points = [
        0,
        *(np.flatnonzero(np.diff(ends // target_bytes)) + 1).tolist(),
        len(strings),
    ]
    return (slice(start, end) for start, end in pairwise(split_points) if end > start)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], target_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def sliding_window_reduce(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each window of ``window_size`` consecutive values with ``np.minimum`` or ``np.maximum``."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = ufunc(values[:-step], values[step:])
        span = span + step
    return values


def split_words(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null strings on ASCII whitespace. Return the flattened words and each string's offsets."""
    word_lists = pc.ascii_split_whitespace(strings)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and each string's offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def serialise_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each sequence of token ids as a binary value of little-endian unsigned 32-bit integers."""
    offsets_buffer = pa.array(4 * offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.asarray(ids, "<u4"))],
    )
