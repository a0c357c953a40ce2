"""Cosine nearest-neighbour search with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first d of D dimensions give an unbiased estimate of a squared distance. Within each
probed list the dimensions are read block by block. After each block a hypothesis test prunes candidates whose
estimate significantly exceeds the query's k-th best distance. The remaining candidates are scored exactly.
Each query's nearest lists are scanned first, and the resulting distance bounds the scan of its other lists.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.vector_index import (
    VECTORS_PER_BATCH,
    IndexCell,
    VectorIndex,
    build_index,
    cosine_similarities,
    count_by_dimension,
    normalise_vectors,
    slice_batches,
    filter_by_dimension,
    pack_arrays,
    to_rows,
    unpack_arrays,
    filter_valid_vectors,
)
from vitrine.operators.ranking import first_per_key, lot, top_per_key
from vitrine.operators.staging import stage_with_stats, stage

logger = logging.getLogger(__name__)

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, list int, score double"
ROUTED_QUERIES_SCHEMA = "cell long, queries array<binary>"
# Allows for rounding error in single-precision distances between unit vectors.
DISTANCE_TOLERANCE = 1e-5
# Below this fraction of active pairs, gathering them is cheaper than multiplying the full blocks.
SPARSE_FRACTION = 1 / 32
# Each query probes enough lists to cover this many times k rows, even if the target recall needs fewer.
MIN_CANDIDATES = 32
PAIRS_PER_BATCH = 8192


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and ``search`` them. Both inputs need ``vec_id`` and ``embedding``; other columns are ignored.

    Cosine similarity requires equal dimensions, so a separate index is built for each query dimension.
    """
    indexes = (
        build_index(filter_by_dimension(vectors, dimension))
        for dimension in count_by_dimension(queries)
    )
    if results := [search(index, queries, k, recall) for index in indexes if index]:
        return reduce(DataFrame.union, results)
    return vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double"
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    confidence: float = 2.1,
    trial_queries: int = 256,
) -> DataFrame:
    """Return each query's k nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Up to ``trial_queries`` queries are first run by brute force. Every query then probes the number of lists
    needed to reach the target ``recall`` on that sample. A higher ``confidence`` prunes candidates later.

    A query never matches its own id. Ties are broken by the smaller id, and if there are fewer than k candidates
    all are returned. Vectors that are null, zero, non-finite or of a different dimension from the index are
    ignored, as are rows with a null id. Queries are deduplicated by id, keeping the smallest vector; duplicate
    index rows remain separate candidates. Empty ``queries`` give an empty result.
    """
    staged_queries = stage_with_stats(
        first_per_key(
            filter_valid_vectors(filter_by_dimension(queries, index.dimension)),
            ["vec_id"],
            ["embedding"],
        )
    )
    num_probes = _estimate_num_probes(
        index,
        staged_queries.rows.orderBy(lot("vec_id")).limit(trial_queries).toArrow(),
        k,
        recall,
    )
    unbounded_queries = staged_queries.rows.withColumn("radius", F.lit(math.inf))
    first_pass = stage(
        _rank_top_k(
            _scan(
                index,
                unbounded_queries,
                staged_queries.count,
                range(0, 1),
                k,
                confidence,
            ),
            k,
        )
    )
    radii = first_pass.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "greatest(2 - 2 * score, 0) AS radius"
    )
    bounded_queries = staged_queries.rows.join(radii, "vec_id", "left").fillna(
        {"radius": math.inf}
    )
    second_pass = _scan(
        index,
        bounded_queries,
        staged_queries.count,
        range(1, num_probes),
        k,
        confidence,
    )
    return _rank_top_k(first_pass.drop("rank").union(second_pass), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _scan(
    index: VectorIndex,
    queries: DataFrame,
    num_queries: int,
    probe_range: range,
    k: int,
    confidence: float,
) -> DataFrame:
    """Return each query's top k rows per cell within its ``radius``, scanning the lists ranked in ``probe_range``.

    Queries are routed in blocks of bounded size, and only to the cells they probe. If the blocks are small enough
    to broadcast, the cells are not shuffled. Otherwise each cell is shuffled once and sorted before its blocks.
    """
    geometry = index.geometry
    list_bounds = index.list_bounds
    cell_rows = index.cell_rows
    cell_starts = range(0, list_bounds[-1], cell_rows)

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, radii, vectors = (
                batch["vec_id"].to_numpy(),
                batch["radius"].to_numpy(),
                to_rows(batch["embedding"]),
            )
            ranks = _compute_probe_ranks(
                vectors, geometry.value[1], np.diff(list_bounds), MIN_CANDIDATES * k
            )
            probe_mask = (probe_range.start <= ranks) & (ranks < probe_range.stop)
            for cell, start in enumerate(cell_starts):
                list_ids = np.flatnonzero(
                    (list_bounds[:-1] < start + cell_rows) & (list_bounds[1:] > start)
                )
                if (query_mask := probe_mask[:, list_ids].any(axis=1)).any():
                    block = [
                        list_ids,
                        *(
                            values[query_mask]
                            for values in (ids, radii, vectors, probe_mask[:, list_ids])
                        ),
                    ]
                    yield pa.record_batch(
                        {"cell": [cell], "queries": [[pack_arrays(block)]]}
                    )

    def search_cell(cell: IndexCell, block: pa.Scalar) -> pa.RecordBatch:
        list_ids, ids, radii, vectors, probe_mask = unpack_arrays(block)
        top_k = TopKAccumulator(cell, ids, vectors, k, radii)
        rotated = normalise_vectors(vectors) @ geometry.value[0]
        for list_id, rows in _iter_list_chunks(cell):
            if len(
                query_indices := np.flatnonzero(
                    probe_mask[:, np.searchsorted(list_ids, list_id)]
                )
            ):
                thresholds = (
                    top_k.radius[query_indices]
                    * _compute_pruning_thresholds(
                        rotated.shape, vectors.shape[1], confidence
                    )[:, None]
                )
                top_k.offer(
                    query_indices,
                    rows,
                    partial_scan(
                        rotated[:, query_indices], cell.blocks[:, rows], thresholds
                    ),
                )
        return top_k.found()

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["cell"], batch["members"], batch["queries"])
        )
        for _, group in groupby(rows, lambda row: row[0]):
            cell = None
            for _, members, blocks in group:
                cell = IndexCell(*unpack_arrays(members)) if members.is_valid else cell
                if cell and blocks.is_valid:
                    yield from (search_cell(cell, block) for block in blocks)

    partitioned_queries = queries.repartition(
        max(1, math.ceil(num_queries / VECTORS_PER_BATCH))
    )
    routed_queries = stage_with_stats(
        partitioned_queries.mapInArrow(route_queries, ROUTED_QUERIES_SCHEMA)
    )
    if routed_queries.broadcastable:
        by_cell = routed_queries.rows.groupBy("cell").agg(
            F.flatten(F.collect_list("queries")).alias("queries")
        )
        return index.cells.join(F.broadcast(by_cell), "cell").mapInArrow(
            scan_partition, NEIGHBOUR_SCHEMA
        )
    cells_and_queries = index.cells.unionByName(
        routed_queries.rows, allowMissingColumns=True
    )
    by_cell = cells_and_queries.repartitionById(
        len(cell_starts), F.col("cell").cast("int")
    )
    return by_cell.sortWithinPartitions("cell", F.isnull("members")).mapInArrow(
        scan_partition, NEIGHBOUR_SCHEMA
    )


def partial_scan(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Sum squared distances over dimension blocks. Return infinity where a partial sum exceeds its block's threshold."""
    distances = np.zeros((queries.shape[1], candidates.shape[1]), np.float32)
    is_active = np.ones(distances.shape, bool)
    for query_block, candidate_block, threshold in zip(queries, candidates, thresholds):
        if np.count_nonzero(is_active) > SPARSE_FRACTION * is_active.size:
            distances += (
                (query_block * query_block).sum(axis=1)[:, None]
                + (candidate_block * candidate_block).sum(axis=1)
                - 2 * query_block @ candidate_block.T
            )
        else:
            rows, columns = np.nonzero(is_active)
            if not len(rows):
                break
            distances[rows, columns] += np.square(
                query_block[rows] - candidate_block[columns]
            ).sum(axis=1)
        is_active &= distances <= threshold[:, None] + DISTANCE_TOLERANCE
    return np.where(is_active, distances, np.inf)


class TopKAccumulator:
    """Tracks each query's top k rows in a cell. ``radius`` bounds the squared distance of any better candidate."""

    def __init__(
        self,
        cell: IndexCell,
        ids: np.ndarray,
        query_vectors: np.ndarray,
        k: int,
        radius: np.ndarray | float = np.inf,
    ):
        self.cell = cell
        self.ids = ids
        self.originals = query_vectors
        self.k = k
        self.radius = np.full(len(ids), radius)
        self.query = np.zeros(0, int)
        self.row = np.zeros(0, int)
        self.score = np.zeros(0)

    def offer(
        self, query_indices: np.ndarray, rows: slice, distances: np.ndarray
    ) -> None:
        """Compute exact scores for the rows whose approximate ``distances`` could put them in the top k."""
        has_candidates = distances.min(axis=1) < np.inf
        query_indices = query_indices[has_candidates]
        distances = distances[has_candidates]
        distances[self.ids[query_indices, None] == self.cell.ids[rows]] = np.inf
        kth = min(self.k, distances.shape[1]) - 1
        cutoff = (
            np.minimum(
                np.partition(distances, kth, axis=1)[:, kth], self.radius[query_indices]
            )
            + DISTANCE_TOLERANCE
        )
        queries, columns = np.nonzero(
            (distances <= cutoff[:, None]) & (distances < np.inf)
        )
        for i in range(0, len(queries), PAIRS_PER_BATCH):
            self._add(
                query_indices[queries[i : i + PAIRS_PER_BATCH]],
                rows.start + columns[i : i + PAIRS_PER_BATCH],
            )

    def found(self) -> pa.RecordBatch:
        columns = [
            self.ids[self.query],
            self.cell.ids[self.row],
            self.cell.lists[self.row],
            self.score,
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "list", "score"])

    def _add(self, query: np.ndarray, row: np.ndarray) -> None:
        score = np.append(
            self.score,
            cosine_similarities(self.originals[query], self.cell.originals[row]),
        )
        query = np.append(self.query, query)
        row = np.append(self.row, row)
        order = np.lexsort([self.cell.ids[row], -score, query])
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kth = order[rank == self.k - 1]
        top_k = order[rank < self.k]
        self.radius[query[kth]] = np.clip(
            2 - 2 * score[kth], 0, self.radius[query[kth]]
        )
        self.query, self.row, self.score = query[top_k], row[top_k], score[top_k]


def _compute_pruning_thresholds(
    stack_shape: tuple[int, ...], dimension: int, confidence: float
) -> np.ndarray:
    """Return, for each block, the multiple of the radius that a partial distance must exceed to prune a candidate."""
    dims_scanned = np.minimum(
        stack_shape[2] * np.arange(1, stack_shape[0] + 1), dimension
    )
    return np.minimum(
        dims_scanned / dimension * (1 + confidence / np.sqrt(dims_scanned)) ** 2, 1
    )


def _iter_list_chunks(cell: IndexCell) -> Iterator[tuple[int, slice]]:
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(cell.lists)) + 1), len(cell.lists)]
    ):
        for offset in range(start, end, VECTORS_PER_BATCH):
            yield cell.lists[start], slice(offset, min(offset + VECTORS_PER_BATCH, end))


def _compute_probe_order(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(
        -(normalise_vectors(queries).astype(np.float64) @ centres.T),
        axis=1,
        kind="stable",
    )


def _compute_probe_ranks(
    queries: np.ndarray, centres: np.ndarray, list_sizes: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return each list's rank in each query's probe order. All lists needed to reach ``min_rows`` get rank 0."""
    order = _compute_probe_order(queries, centres)
    is_first_pass = np.cumsum(list_sizes[order], axis=1) - list_sizes[order] < min_rows
    ranks = np.zeros(order.shape, np.int32)
    np.put_along_axis(
        ranks, order, np.where(is_first_pass, 0, np.arange(len(centres))), axis=1
    )
    return ranks


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    ).withColumnRenamed("place", "rank")


def _estimate_num_probes(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many lists to probe for the target ``recall``, using a brute-force search of the sample queries."""
    if not len(sample):
        return 1
    sample = sample.sort_by("vec_id")
    ids = sample["vec_id"].to_numpy()
    vectors = to_rows(sample["embedding"])

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in (
            IndexCell(*unpack_arrays(members))
            for batch in batches
            for members in batch["members"]
        ):
            top_k = TopKAccumulator(cell, ids, vectors, k)
            for rows in (
                slice(i, i + VECTORS_PER_BATCH)
                for i in range(0, len(cell.ids), VECTORS_PER_BATCH)
            ):
                similarities = (
                    normalise_vectors(vectors)
                    @ normalise_vectors(cell.originals[rows]).T
                )
                top_k.offer(np.arange(len(ids)), rows, 2 - 2 * similarities)
            yield top_k.found()

    ground_truth = _rank_top_k(
        index.cells.mapInArrow(brute_force_search, NEIGHBOUR_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return 1
    ranks = np.argsort(_compute_probe_order(vectors, index.geometry.value[1]), axis=1)
    probes_needed = (
        ranks[
            np.searchsorted(ids, ground_truth["query_id"].to_numpy()),
            ground_truth["list"].to_numpy(),
        ]
        + 1
    )
    num_probes = int(np.quantile(probes_needed, recall, method="higher"))
    logger.info(
        "probing %d of %d lists: recall %.3f on trial",
        num_probes,
        ranks.shape[1],
        np.mean(probes_needed <= num_probes),
    )
    return num_probes
