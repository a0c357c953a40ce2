"""An inverted-file (IVF) index of randomly rotated unit vectors, stored in column blocks.

The inverted lists are concatenated and split into *cells* of bounded size, one row per cell. Small adjacent
lists share a cell and large lists span several, so no task has to load an entire list.
"""

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import lengths_to_offsets
from vitrine.operators.ranking import lot
from vitrine.operators.staging import stage

VECTORS_PER_BATCH = 1024
TRAINING_PASSES = 8
SAMPLE_PER_LIST = 16


@dataclass(frozen=True)
class VectorIndex:
    """The index ``cells``, the broadcast rotation matrix and centroids, and the row offsets of each inverted list."""

    cells: DataFrame
    geometry: Broadcast
    dimension: int
    list_bounds: np.ndarray
    cell_rows: int


class IndexCell(NamedTuple):
    """A cell's vectors, sorted by inverted list. ``blocks[b]`` holds column block b of every rotated vector."""

    lists: np.ndarray
    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray


def is_valid_vector() -> Column:
    """Return a predicate for rows with a non-null id and a non-zero vector of finite, non-null values."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from the rows that satisfy ``is_valid_vector``."""
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_valid_vector()
    )


def filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.filter(F.array_size("embedding") == dimension)


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count valid vectors by dimension. The size of the collected result is bounded by the largest dimension."""
    return dict(
        sorted(
            filter_valid_vectors(vectors)
            .groupBy(F.array_size("embedding"))
            .count()
            .collect()
        )
    )


def build_index(
    vectors: DataFrame,
    block_columns: int = 16,
    sample_values: int = 1 << 22,
    cell_values: int = 1 << 21,
    seed: int = 0,
) -> VectorIndex | None:
    """Index all valid vectors, or return None if there are none. They must all have the same dimension.

    Centroids are fitted on a uniform sample of at most ``sample_values`` scalar values. Each cell holds
    up to roughly ``cell_values`` scalar values.
    """
    spark = vectors.sparkSession
    if not (dimension_counts := count_by_dimension(vectors)):
        return None
    if len(dimension_counts) > 1:
        raise ValueError(
            f"an index holds vectors of one length, but these have {len(dimension_counts)} different ones"
        )
    [(dimension, count)], valid_df = dimension_counts.items(), filter_valid_vectors(
        vectors
    )

    sample_size = max(1, sample_values // dimension)
    sample = (
        valid_df.filter(lot("vec_id", seed) * count <= sample_size)
        .limit(sample_size)
        .toArrow()
    )
    sample = (sample if len(sample) else valid_df.limit(1).toArrow()).sort_by("vec_id")
    rng = np.random.default_rng(seed)
    num_lists = max(1, min(math.isqrt(count), len(sample) // SAMPLE_PER_LIST))
    centroids = _fit_centres(
        normalise_vectors(to_rows(sample["embedding"])), num_lists, rng
    )
    geometry = spark.sparkContext.broadcast(
        (_random_rotation(dimension, block_columns, rng), centroids)
    )

    @F.arrow_udf("int")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        similarities = (
            normalise_vectors(to_rows(batch)) @ geometry.value[1].T
            for batch in slice_batches([embeddings])
        )
        return pa.array(
            np.concatenate(
                [np.zeros(0, int), *(scores.argmax(axis=1) for scores in similarities)]
            ),
            pa.int32(),
        )

    def build_cell(members: pa.Table) -> pa.Table:
        members = members.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        originals = to_rows(members["embedding"])
        blocks = normalise_vectors(originals) @ geometry.value[0]
        cell = IndexCell(
            members["list"].to_numpy(), members["vec_id"].to_numpy(), originals, blocks
        )
        return pa.table({"cell": members["cell"][:1], "members": [pack_arrays(cell)]})

    with_list_df = valid_df.withColumn("list", find_nearest_list("embedding"))
    list_sizes = dict(with_list_df.groupBy("list").count().collect())
    offsets = lengths_to_offsets(
        np.array([list_sizes.get(list_id, 0) for list_id in range(num_lists)])
    )
    cell_rows = max(
        1,
        min(
            cell_values // dimension,
            math.ceil(count / (2 * spark.sparkContext.defaultParallelism)),
        ),
    )
    offsets_col = F.split(F.lit(" ".join(map(str, offsets))), " ").cast("array<long>")
    start = F.get(offsets_col, "list")
    end = F.get(offsets_col, F.col("list") + 1)
    with_cell_df = with_list_df.withColumn(
        "cell",
        ((start + F.pmod(F.xxhash64("vec_id"), end - start)) / cell_rows).cast("int"),
    )
    partitioned_df = with_cell_df.repartitionById(math.ceil(count / cell_rows), "cell")
    cells = stage(
        partitioned_df.groupBy("cell").applyInArrow(
            build_cell, "cell int, members binary"
        )
    )
    return VectorIndex(cells, geometry, dimension, offsets, cell_rows)


def slice_batches(batches: Iterable) -> Iterator:
    """Split Arrow batches or arrays into slices small enough to compare with all centroids at once."""
    return (
        batch[offset : offset + VECTORS_PER_BATCH]
        for batch in batches
        for offset in range(0, len(batch), VECTORS_PER_BATCH)
    )


def to_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector, preserving their dtype."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def normalise_vectors(vectors: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(dtype)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpack_arrays(packed: pa.Scalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(packed.as_py())).values())


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares in range without changing cosine similarity."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _random_rotation(
    dimension: int, block_columns: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate a random orthogonal matrix as a stack of column blocks, zero-padding the last block."""
    matrix = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    padded = np.pad(matrix, ((0, 0), (0, -dimension % block_columns))).astype(
        np.float32
    )
    return np.stack(np.split(padded, padded.shape[1] // block_columns, axis=1))


def _fit_centres(
    sample: np.ndarray, num_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with spherical k-means. The centroid of an empty cluster is left unchanged."""
    centroids = sample[rng.choice(len(sample), num_lists, replace=False)]
    for _ in range(TRAINING_PASSES):
        sums = np.zeros_like(centroids)
        for batch in slice_batches([sample]):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        update_mask = sums.any(axis=1)
        centroids[update_mask] = normalise_vectors(sums[update_mask])
    return centroids
