"""Convert vectors between Arrow batches and NumPy arrays.

A vector column is either *packed* (binary, consecutive big-endian doubles) or a list of numbers.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_DTYPE = np.dtype(">f8")


def flatten(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all vectors and the ``len(vectors) + 1`` offsets that delimit them."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_list(vectors.type):
        offsets = vectors.offsets.to_numpy()
        return np.asarray(vectors.flatten(), np.float64), offsets - offsets[0]
    if pa.types.is_large_binary(vectors.type):
        vectors = vectors.cast(pa.binary())
    _, offsets_buffer, data_buffer = vectors.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(vectors) + 1, 4 * vectors.offset
    )
    values = np.frombuffer(
        data_buffer or b"", PACKED_DTYPE, (offsets[-1] - offsets[0]) // 8, offsets[0]
    )
    return values, (offsets - offsets[0]) // 8


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector. The vectors must be non-null and of equal length."""
    values, offsets = flatten(vectors)
    if np.ptp(np.diff(offsets)):
        raise ValueError("the vectors of one group differ in length")
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_list_array(
    values: np.ndarray, offsets: np.ndarray, nulls: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.astype(np.float64), mask=nulls
    )


def to_packed_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((8 * offsets).astype(np.int32)),
        pa.py_buffer(values.astype(PACKED_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def drop_null_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter out rows whose ``vector`` is null and yield the non-empty batches."""
    for batch in batches:
        if batch["vector"].null_count:
            batch = batch.filter(batch["vector"].is_valid())
        if batch.num_rows:
            yield batch


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. The keys must be non-null."""
    is_group_start = np.zeros(batch.num_rows, bool)
    is_group_start[:1] = True
    for key in keys:
        is_group_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_group_start)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of batch slices per key. The input must be sorted by ``keys``."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    [*find_group_starts(batch, keys), len(batch)]
                )
            )

    return (
        group
        for _, group in groupby(
            iter_slices(), key=lambda batch: [batch[key][0].as_py() for key in keys]
        )
    )


def compress_block(ids: pa.Array, points: np.ndarray) -> bytes:
    """Serialise points and their IDs as an LZ4-compressed Arrow IPC stream.

    Descriptors are mostly zeros, so they compress about tenfold.
    """
    block = pa.record_batch(
        {
            "id": ids,
            "point": pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]),
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def decompress_block(compressed: pa.Buffer) -> tuple[pa.Array, np.ndarray]:
    block = pa.ipc.open_stream(
        compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return block["id"], block["point"].flatten().to_numpy().reshape(len(block), -1)
