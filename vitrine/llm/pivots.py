"""Index unit vectors by their ranked nearest reference points, or *pivots* (Tellez, Chavez and Navarro, 2011).

Similar vectors rank the pivots in roughly the same order, so they co-occur in the inverted list of one of their
nearest pivots and share many of the others.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vitrine.llm.vector_index import normalise_vectors

SIGNATURE_LENGTH = 32
PIVOT_DTYPE = np.dtype("<u2")
# Maximum number of scores or counts held in memory at once.
BLOCK_VALUES = 1 << 21
TUNING_VECTORS = 2048


class Pivots(NamedTuple):
    """Pivot ``points``, the number of inverted ``lists`` per vector, and the minimum pivot overlap for candidates."""

    points: np.ndarray
    lists: int = 1
    least_shared: int = 1

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        length = min(SIGNATURE_LENGTH, len(self.points))
        signatures = np.empty((len(unit_vectors), length), PIVOT_DTYPE)
        for rows in row_blocks(len(unit_vectors), len(self.points)):
            scores = unit_vectors[rows] @ self.points.T
            nearest = np.argpartition(scores, -length, axis=1)[:, -length:]
            order = np.argsort(
                -np.take_along_axis(scores, nearest, axis=1), axis=1, kind="stable"
            )
            signatures[rows] = np.take_along_axis(nearest, order, axis=1)
        return signatures


class InvertedLists:
    """Inverted index from each pivot to the signatures containing it, limited to entries in the ``counted`` mask."""

    def __init__(self, signatures: np.ndarray, counted: np.ndarray | bool = True):
        pivots = np.unique(signatures)
        self._list_of = np.zeros(int(pivots[-1]) + 2, np.int32)
        self._list_of[pivots] = np.arange(1, len(pivots) + 1)
        self._holders = np.zeros((len(pivots) + 1, len(signatures)), np.uint8)
        self._holders[
            self._list_of[signatures], np.arange(len(signatures))[:, None]
        ] = counted

    def shared_with(self, signatures: np.ndarray) -> np.ndarray:
        """Count the pivots that each query signature shares with each indexed signature."""
        counts = np.zeros((len(signatures), self._holders.shape[1]), np.uint8)
        for list_ids in self._list_of.take(signatures.T, mode="clip"):
            counts += self._holders[list_ids]
        return counts


def row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    block_size = max(1, BLOCK_VALUES // num_columns)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def choose_pivot_count(num_vectors: int) -> int:
    """Return a pivot count that balances the cost of computing signatures against scanning the inverted lists."""
    return min(4 * math.isqrt(num_vectors), np.iinfo(PIVOT_DTYPE).max)


def fit_pivots(
    sample: np.ndarray, num_pivots: int, threshold: float, recall: float
) -> Pivots:
    """Select up to ``num_pivots`` pivots from a shuffled sample of unit vectors and tune the search on the rest.

    The search is tuned to reach the target ``recall`` on two sets of pairs: those found in the sample by brute
    force, and synthetic pairs exactly at the similarity threshold, where matches are hardest to find.
    """
    num_pivots = min(num_pivots, len(sample) // 2)
    if not num_pivots:
        return Pivots(normalise_vectors(np.ones((1, sample.shape[1]))))
    pivots = Pivots(_merge_near_duplicates(sample[:num_pivots], threshold))
    tuning_set = sample[num_pivots:][:TUNING_VECTORS]
    signatures = pivots.signatures(tuning_set)
    pair_indices = np.argwhere(np.triu(tuning_set @ tuning_set.T >= threshold, 1))
    observed_pairs = signatures[
        pair_indices[:: len(pair_indices) // (4 * TUNING_VECTORS) + 1].T
    ]
    anchors = tuning_set.repeat(
        max(1, min(TUNING_VECTORS // len(tuning_set), BLOCK_VALUES // tuning_set.size)),
        axis=0,
    )
    synthetic_pairs = pivots.signatures(anchors), pivots.signatures(
        _perturb_vectors(anchors, threshold)
    )
    list_counts, min_overlaps = zip(
        *(
            _tune_search_params(*pairs, recall)
            for pairs in (observed_pairs, synthetic_pairs)
            if len(pairs[0])
        )
    )
    return Pivots(pivots.points, max(list_counts), min(min_overlaps))


def _merge_near_duplicates(points: np.ndarray, threshold: float) -> np.ndarray:
    """Merge near duplicates into their centroid: they would rank arbitrarily, and the centroid represents the cluster."""
    similarity_masks = (
        points[rows] @ points.T >= min(threshold, 0.999)
        for rows in row_blocks(len(points), len(points))
    )
    sums = np.zeros_like(points)
    np.add.at(
        sums, np.concatenate([mask.argmax(axis=1) for mask in similarity_masks]), points
    )
    return normalise_vectors(sums[sums.any(axis=1)])


def _perturb_vectors(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector to the given cosine similarity with the original, along a direction in which the data varies."""
    rng = np.random.default_rng(0)
    directions = (
        rng.permutation(unit_vectors)
        - rng.permutation(unit_vectors)
        + rng.normal(0, 1e-3, unit_vectors.shape)
    )
    directions -= (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-30)
    return normalise_vectors(
        cosine * unit_vectors + math.sqrt(1 - cosine**2) * directions
    )


def _tune_search_params(
    left_signatures: np.ndarray, right_signatures: np.ndarray, recall: float
) -> tuple[int, int]:
    """Return the lowest list count and highest overlap threshold that each cause at most half the allowed misses."""
    matches = left_signatures[:, :, None] == right_signatures[:, None, :]
    ranks = np.arange(1, left_signatures.shape[1] + 1, dtype=np.uint8)
    depths = np.where(matches, np.maximum.outer(ranks, ranks), ranks[-1]).min(
        axis=(1, 2)
    )
    max_misses = int(len(left_signatures) * (1 - recall) / 2)
    return int(np.sort(depths)[-1 - max_misses]), int(
        np.sort(matches.sum(axis=(1, 2)))[max_misses]
    )
