"""Squared Euclidean distances.

Every exact function here sums the squared differences in the same order, so results for a given pair of
vectors are bit-identical. Tie-breaking and strict distance comparisons depend on that.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vitrine.kernels.batches import flatten, to_list_array

# Values and query rows per chunk, sized so that temporary arrays fit in the CPU cache.
CHUNK_VALUES = 1 << 15
CHUNK_ROWS = 256


def squared_row_norms(differences: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each vector along the last axis."""
    rows = differences.reshape(-1, differences.shape[-1])
    return np.einsum("ij,ij->i", rows, rows).reshape(differences.shape[:-1])


def distances_to_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the squared distance matrix, with one row per centre and one column per point."""
    step = max(1, CHUNK_VALUES // centres.size)
    chunks = [
        squared_row_norms(points[i : i + step] - centres[:, None])
        for i in range(0, len(points), step)
    ]
    return np.concatenate(chunks, axis=1)


def paired_distances(
    left: pa.Array, left_indices: np.ndarray, right: pa.Array, right_indices: np.ndarray
) -> np.ndarray:
    """Compute squared distances between the given rows of two vector columns. Dimensions may vary between pairs."""
    left_values, left_offsets = flatten(left)
    right_values, right_offsets = flatten(right)
    left_starts = left_offsets[left_indices]
    right_starts = right_offsets[right_indices]
    lengths = left_offsets[left_indices + 1] - left_starts
    if not np.array_equal(lengths, right_offsets[right_indices + 1] - right_starts):
        raise ValueError("a vector and its centre differ in length")
    sq_distances = np.empty(len(lengths))
    for length in np.unique(lengths):
        # The window at a vector's start offset is that vector, so rows are gathered without copying the rest.
        left_view = sliding_window_view(left_values, length)
        right_view = sliding_window_view(right_values, length)
        pairs = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            pairs, min(len(pairs), 1 + len(pairs) * int(length) // CHUNK_VALUES)
        ):
            sq_distances[chunk] = squared_row_norms(
                left_view[left_starts[chunk]] - right_view[right_starts[chunk]]
            )
    return sq_distances


def distances_to_centre_lists(
    vectors: pa.Array, centre_lists: pa.ListArray, list_indices: np.ndarray
) -> pa.Array:
    """Compute, for each vector, the list of squared distances to the centres in its row of ``centre_lists``."""
    offsets = centre_lists.offsets.to_numpy()
    counts = offsets[list_indices + 1] - offsets[list_indices]
    output_offsets = np.append(0, counts.cumsum())
    centre_indices = np.arange(output_offsets[-1]) + (
        offsets[list_indices] - output_offsets[:-1]
    ).repeat(counts)
    vector_indices = np.arange(len(vectors)).repeat(counts)
    return to_list_array(
        paired_distances(vectors, vector_indices, centre_lists.values, centre_indices),
        output_offsets,
    )


def find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest targets, nearest first.

    Neighbours are selected with a matrix product; their distances are then computed exactly.
    """
    k = min(k, len(targets))
    # Shift the origin to one of the targets to avoid precision loss from a large common offset.
    shifted = targets - targets[0]
    half_norms = np.einsum("ij,ij->i", shifted, shifted) / 2
    indices, sq_distances = [], []
    for start in range(0, len(queries), CHUNK_ROWS):
        chunk = queries[start : start + CHUNK_ROWS]
        scores = (targets[0] - chunk) @ shifted.T
        scores += half_norms
        indices.append(_k_smallest_indices(scores, k))
        sq_distances.append(
            squared_row_norms(targets[indices[-1]] - chunk[:, None]).reshape(-1, k)
        )
    indices = np.concatenate(indices)
    sq_distances = np.concatenate(sq_distances)
    order = np.lexsort((indices, sq_distances))
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        sq_distances, order, axis=1
    )


def _k_smallest_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest scores.

    For small ``k``, repeated argmin scans are faster than a partial sort.
    """
    if k > 8:
        return scores.argpartition(k - 1, axis=1)[:, :k]
    indices = np.empty((len(scores), k), np.intp)
    for rank in range(k):
        indices[:, rank] = scores.argmin(axis=1)
        scores[np.arange(len(scores)), indices[:, rank]] = np.inf
    return indices
