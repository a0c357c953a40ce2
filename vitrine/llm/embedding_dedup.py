"""Detect near-duplicate embeddings using a pivot-permutation index (see ``pivots``).

1. Compute each vector's signature of nearest pivots, and collapse exact duplicates into one entry with a count.
2. Add each entry, without its vector, to the inverted lists of its first few pivots. Long lists are split into
   chunks, and each pair of chunks forms a *tile* of bounded size.
3. Within a tile, select entries that share enough pivots as candidates. Vectors are fetched only for candidates.
4. Verify candidates by cosine similarity. A tile emits one count and one link per entry rather than every pair.

Vectors within half the threshold angle of their nearest pivot form that pivot's *core*, and are all linked by the
triangle inequality. They are counted without being compared, so a dense cluster of near duplicates takes linear time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import string_bytes
from vitrine.llm.components import connected_components
from vitrine.llm.pivots import (
    PIVOT_DTYPE,
    TUNING_VECTORS,
    InvertedLists,
    Pivots,
    fit_pivots,
    choose_pivot_count,
    row_blocks,
)
from vitrine.llm.vector_index import (
    cosine_similarities,
    normalise_vectors,
    slice_batches,
    is_valid_vector,
    to_rows,
)
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.ranking import lot
from vitrine.operators.staging import stage_with_stats, stage

LIST_KEYS = ["dimension", "list"]
TILE_KEYS = [*LIST_KEYS, "low", "high"]
SIGNATURE_SCHEMA = "digest binary, vec_id long, dimension int, core int, signature binary, lists array<int>"
NO_CORE = -1
# Cosine similarities this close to the threshold are recomputed from the original vectors.
ROUNDING_TOLERANCE = 1e-9


def embedding_classes(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_values: int = 1 << 23,
    chunk_rows: int = 2048,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``
    (whether that id is its own).

    Rows are linked if their double-precision cosine similarity is at least ``threshold``, with no false positives.
    The index is tuned to achieve ``recall`` for pairs exactly at the threshold, and recall is higher for closer
    pairs. Only pivot fitting uses a sample, of at most about ``sample_values`` vector elements; every row is indexed,
    and lists, candidates and links are uncapped. ``chunk_rows`` bounds task memory and does not affect the result.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, and the rest are linked
    only to vectors of the same dimension. Rows with a null id are never linked and are kept. Identical vectors and
    duplicate rows are always linked, and linked rows with the same id belong to the same component. Extra columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be above 0 and at most 1")
    hashed_vectors = vectors.select(
        F.col("vec_id").cast("long"), "embedding"
    ).withColumn("digest", _embedding_digest())
    valid_vectors = hashed_vectors.filter(is_valid_vector()).withColumn(
        "dimension", F.array_size("embedding")
    )
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _fit_pivots_by_dimension(valid_vectors, threshold, recall, sample_values)
    )

    signatures = valid_vectors.mapInArrow(
        partial(_compute_signatures, pivots=pivots, threshold=threshold),
        SIGNATURE_SCHEMA,
    )
    representative = F.min(F.struct(*signatures.drop("digest").columns)).alias("first")
    deduplicated = signatures.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    entries = stage(deduplicated.select("digest", "copies", "first.*"))

    tiled = _assign_tiles(entries, chunk_rows)
    candidates = stage(
        tiled.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: _retrieve_candidates(tile, pivots), tiled.schema
        )
    )
    candidate_vectors = (
        semi_join(valid_vectors, candidates, ["digest"])
        .select("digest", "embedding")
        .dropDuplicates(["digest"])
    )
    verified = (
        candidates.join(candidate_vectors.hint("merge"), "digest")
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, pivots, threshold),
            "digest binary, links long, node long, root long",
        )
    )
    links = stage(
        verified.unionByName(_get_guaranteed_links(entries)).filter("links > 0")
    )

    link_counts = links.groupBy("digest", "node").agg(F.sum("links").alias("n_links"))
    linked_entries = lookup_join(
        link_counts, connected_components(links), ["node"], "left"
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return lookup_join(
        hashed_vectors.select("vec_id", "digest"), linked_entries, ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def drop_embedding_duplicates(vectors: DataFrame, **settings) -> DataFrame:
    """Drop the rows whose ids ``embedding_classes`` marks as duplicates, keeping all columns."""
    duplicate_ids = (
        embedding_classes(vectors, **settings)
        .filter("NOT kept")
        .select("vec_id")
        .distinct()
    )
    wrapped = vectors.select(F.col("vec_id").cast("long"), F.struct("*").alias("row"))
    return lookup_join(
        wrapped, duplicate_ids, ["vec_id"], "left_anti", spread_by=["vec_id"]
    ).select("row.*")


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null for invalid rows."""
    hash_halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0")
        for seed in range(2)
    )
    return F.when(is_valid_vector(), F.unhex(F.concat(*hash_halves)))


def _fit_pivots_by_dimension(
    valid_vectors: DataFrame, threshold: float, recall: float, sample_values: int
) -> dict[int, Pivots]:
    """Fit pivots for each embedding dimension on a uniform sample of the distinct vectors."""
    distinct_counts = dict(
        valid_vectors.groupBy("dimension")
        .agg(F.approx_count_distinct("digest"))
        .collect()
    )
    if not distinct_counts:
        return {}
    sample_sizes = {
        dim: min(count, choose_pivot_count(count) + TUNING_VECTORS)
        for dim, count in distinct_counts.items()
    }
    budget_scale = min(
        1, sample_values / sum(dim * size for dim, size in sample_sizes.items())
    )
    fractions = F.map_from_arrays(
        F.lit(list(sample_sizes)),
        F.lit(
            [
                budget_scale * sample_sizes[dim] / distinct_counts[dim]
                for dim in sample_sizes
            ]
        ),
    )
    sampled_vectors = valid_vectors.filter(
        lot("digest") <= fractions[F.col("dimension")]
    ).dropDuplicates(["digest"])
    sample = sampled_vectors.toArrow().sort_by("digest")
    pivots_by_dim = {}
    for dim, count in distinct_counts.items():
        embeddings = sample["embedding"].filter(sample["dimension"].to_numpy() == dim)
        unit_vectors = (
            normalise_vectors(to_rows(embeddings))
            if len(embeddings)
            else np.zeros((0, dim))
        )
        pivots_by_dim[dim] = fit_pivots(
            unit_vectors, choose_pivot_count(count), threshold, recall
        )
    return pivots_by_dim


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], pivots: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    for batch in slice_batches(batches):
        dims = batch["dimension"].to_numpy()
        for dim in np.unique(dims):
            rows, dim_pivots = batch.filter(dims == dim), pivots.value[dim]
            vectors = to_rows(rows["embedding"])
            signatures = dim_pivots.signatures(normalise_vectors(vectors))
            list_ids = signatures[:, : dim_pivots.lists].astype(np.int32)
            new_columns = {
                "core": np.where(
                    cosine_similarities(vectors, dim_pivots.points[list_ids[:, 0]])
                    >= half_angle_cosine,
                    list_ids[:, 0],
                    NO_CORE,
                ),
                "signature": [signature.tobytes() for signature in signatures],
                "lists": pa.ListArray.from_arrays(
                    dim_pivots.lists * np.arange(len(rows) + 1), list_ids.ravel()
                ),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("digest", "vec_id", "dimension")}
                | new_columns
            )


def _assign_tiles(entries: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign each entry to a ``chunk`` in each of its inverted lists, and replicate it to all of that chunk's tiles.

    A core with more than ``chunk_rows`` entries in a list is recorded as that list's dense cluster (``crowd``). It is
    assigned dedicated chunks at the end of the list, which are not paired with each other.
    """
    postings = entries.withColumn("list", F.explode("lists")).drop("lists")
    largest_core = F.max(
        F.when(
            (F.col("core") != NO_CORE) & (F.col("count") > chunk_rows),
            F.struct("count", "core"),
        )
    )
    core_sizes_by_list = (
        postings.groupBy(*LIST_KEYS, "core").count().groupBy(*LIST_KEYS)
    )
    long_lists = stage_with_stats(
        core_sizes_by_list.agg(
            F.sum("count").alias("size"), largest_core.alias("largest")
        )
        .filter(F.col("size") > chunk_rows)
        .selectExpr(
            *LIST_KEYS,
            "largest.core AS crowd",
            f"int(ceil(coalesce(largest.count, 0) / {chunk_rows})) AS crowded",
            f"int(ceil((size - coalesce(largest.count, 0)) / {chunk_rows})) AS mixed",
        )
    )
    digest_hash = F.hash("digest")
    chunk = F.when(
        F.col("core") == F.col("crowd"), F.col("mixed") + F.pmod(digest_hash, "crowded")
    )
    return (
        lookup_join(postings, long_lists, LIST_KEYS, "left", spread_by=["digest"])
        .fillna({"mixed": 1, "crowded": 0})
        .filter("mixed > 0")
        .withColumn(
            "chunk", chunk.otherwise(F.pmod(digest_hash, F.greatest("mixed", F.lit(1))))
        )
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, mixed + if(chunk < mixed, crowded, 0) - 1))"),
        )
        .selectExpr(
            *postings.columns,
            "chunk",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
        )
    )


def _get_guaranteed_links(entries: DataFrame) -> DataFrame:
    """Link each entry, without comparison, to the other rows in its core, or to its exact duplicates if it has no core."""
    by_core = entries.filter(F.col("core") != NO_CORE).groupBy("dimension", "core")
    core_stats = by_core.agg(
        F.sum("copies").alias("rows"), F.min("vec_id").alias("least")
    )
    return lookup_join(
        entries, core_stats, ["dimension", "core"], "left", spread_by=["digest"]
    ).selectExpr(
        "digest",
        "coalesce(rows, copies) - 1 AS links",
        "vec_id AS node",
        "coalesce(least, vec_id) AS root",
    )


def _candidates(
    tile: pa.Table, pivots: Broadcast
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indexes, column indexes and candidate mask for each block of a tile's pair matrix.

    A pair that shares several inverted lists is a candidate only in the one with the lowest id, so it is counted once.
    """
    dim, list_id, low_chunk, high_chunk = (tile[name][0].as_py() for name in TILE_KEYS)
    chunks = tile["chunk"].to_numpy()
    cores = tile["core"].to_numpy()
    dim_pivots = pivots.value[dim]
    left = np.flatnonzero(chunks == low_chunk)
    right = np.flatnonzero(chunks == high_chunk)
    if not len(right):
        return
    signatures = (
        string_bytes(tile["signature"].combine_chunks())[0]
        .view(PIVOT_DTYPE)
        .reshape(len(tile), -1)
    )
    list_ids = signatures[:, : dim_pivots.lists]
    pivot_index = InvertedLists(signatures[right])
    lower_list_index = InvertedLists(list_ids[right], list_ids[right] < list_id)
    for block in row_blocks(len(left), len(right)):
        rows = left[block]
        pair_mask = pivot_index.shared_with(signatures[rows]) >= dim_pivots.least_shared
        pair_mask &= lower_list_index.shared_with(list_ids[rows]) == 0
        pair_mask &= (cores[rows, None] != cores[right]) | (cores[right] == NO_CORE)
        yield rows, right, (
            pair_mask & (rows[:, None] < right)
            if low_chunk == high_chunk
            else pair_mask
        )


def _retrieve_candidates(tile: pa.Table, pivots: Broadcast) -> pa.Table:
    """Filter a tile to the entries that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for rows, columns, pair_mask in _candidates(tile, pivots):
        is_candidate[rows] |= pair_mask.any(axis=1)
        is_candidate[columns] |= pair_mask.any(axis=0)
    return tile.filter(is_candidate)


def _verify_candidates(tile: pa.Table, pivots: Broadcast, threshold: float) -> pa.Table:
    """Verify a tile's candidates; return each entry's linked row count (``links``) and smallest connected id (``root``)."""
    tile = tile.sort_by("vec_id")
    vectors = to_rows(tile["embedding"])
    copy_counts = tile["copies"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    unit_vectors = normalise_vectors(vectors, np.float64)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, pair_mask in _candidates(tile, pivots):
        scores = unit_vectors[rows] @ unit_vectors[columns].T
        borderline = np.nonzero(
            pair_mask & (abs(scores - threshold) < ROUNDING_TOLERANCE)
        )
        for block in row_blocks(len(borderline[0]), vectors.shape[1]):
            left = borderline[0][block]
            right = borderline[1][block]
            scores[left, right] = cosine_similarities(
                vectors[rows[left]], vectors[columns[right]]
            )
        pair_mask &= scores >= threshold
        link_counts[rows] += pair_mask @ copy_counts[columns]
        link_counts[columns] += copy_counts[rows] @ pair_mask
        left, right = np.nonzero(pair_mask & (roots[rows, None] != roots[columns]))
        roots = _merge_components(roots, rows[left], columns[right])
    return pa.table(
        {
            "digest": tile["digest"],
            "links": link_counts,
            "node": ids,
            "root": ids[roots],
        }
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return the smallest index in each entry's component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
