"""Compute distances from points to the cluster centres of their group.

*Points* have the key columns, an ``id`` and a ``vector`` (packed or an array). Every operator skips points
with a null vector, so counting points per key never requires decoding the vectors.
*Centres* have the key columns, a ``cluster_id`` and a ``centre``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.functions.vectors import array_argmin
from vitrine.kernels.batches import find_group_starts, drop_null_vectors
from vitrine.kernels.distances import distances_to_centre_lists
from vitrine.operators.joins import SALT_COLUMN, salt_hot_keys
from vitrine.operators.staging import stage_with_stats
from vitrine.schemas import VECTOR

KEYWORD_KEY = ("keyword",)


def collect_centre_lists(
    centres: DataFrame, keys: Sequence[str] = KEYWORD_KEY
) -> DataFrame:
    """Aggregate to one row per group, with its k ``cluster_ids`` and ``centres`` sorted by id."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster_id", "centre")))
    return centres.groupBy(*keys).agg(
        ordered["cluster_id"].alias("cluster_ids"), ordered["centre"].alias("centres")
    )


def with_distances(
    points: DataFrame,
    centre_lists: DataFrame,
    keys: Sequence[str] = KEYWORD_KEY,
    keep_vector: bool = False,
) -> DataFrame:
    """Join points to the output of ``collect_centre_lists``, replacing the centres with ``squared_distances``.

    Each point remains one row, so choosing its nearest centre needs no shuffle. If the lists fit within the
    broadcast limit, each Python worker receives the centres once and a point carries only its list id.
    Otherwise points are shuffled by key with hot keys salted, and one copy of each list is sorted before its points.
    """
    staged = stage_with_stats(
        centre_lists.withColumn("list_no", F.monotonically_increasing_id())
    )
    point_cols = [
        name
        for name in points.columns
        if name not in keys and (keep_vector or name != "vector")
    ]
    list_cols = [
        name for name in centre_lists.columns if name not in (*keys, "centres")
    ]
    fields = [
        *(points.schema[name] for name in (*keys, *point_cols)),
        *(centre_lists.schema[name] for name in list_cols),
    ]
    schema = StructType([*fields, StructField("squared_distances", VECTOR)])
    output_cols = schema.names

    if staged.broadcastable:
        lookup_table = (
            staged.rows.select("list_no", "centres").toArrow().sort_by("list_no")
        )
        sc = points.sparkSession.sparkContext
        broadcast_centres = sc.broadcast(
            (
                lookup_table["list_no"].to_numpy(),
                lookup_table["centres"].combine_chunks(),
            )
        )

        def compute_from_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            list_ids, centres = broadcast_centres.value
            for batch in drop_null_vectors(batches):
                list_indices = list_ids.searchsorted(batch["list_no"].to_numpy())
                squared_distances = distances_to_centre_lists(
                    batch["vector"], centres, list_indices
                )
                yield batch.select(output_cols[:-1]).append_column(
                    "squared_distances", squared_distances
                )

        return points.join(
            F.broadcast(staged.rows.drop("centres")), list(keys)
        ).mapInArrow(compute_from_broadcast, schema)

    def compute_from_sorted(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, point_indices, list_indices in _pair_points_with_lists(
            batches, [*keys, SALT_COLUMN]
        ):
            squared_distances = distances_to_centre_lists(
                batch["vector"].take(point_indices), batch["centres"], list_indices
            )
            arrays = [
                batch[name].take(list_indices if name in list_cols else point_indices)
                for name in output_cols[:-1]
            ]
            yield pa.record_batch([*arrays, squared_distances], output_cols)

    salted_points, replicated_lists = salt_hot_keys(
        points.dropna(subset=list(keys)),
        staged.rows.dropna(subset=list(keys)),
        keys,
        ["id"],
    )
    return (
        salted_points.unionByName(replicated_lists, allowMissingColumns=True)
        .repartition(*keys, SALT_COLUMN)
        .sortWithinPartitions(*keys, SALT_COLUMN, F.isnull("list_no"))
        .mapInArrow(compute_from_sorted, schema)
    )


def _pair_points_with_lists(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch with the row indices of its (point, list) pairs. A key's lists must precede its points."""
    carryover_lists = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover_lists, batch])
        is_list, has_vector = (
            np.asarray(batch[name].is_valid()) for name in ("list_no", "vector")
        )
        starts = find_group_starts(batch, keys)
        list_counts = np.add.reduceat(is_list.astype(int), starts)
        sizes = np.diff(starts, append=len(batch))
        carryover_lists = [batch[starts[-1] : starts[-1] + list_counts[-1]]]
        if len(
            indices := np.arange(len(batch)).repeat(
                list_counts.repeat(sizes) * has_vector
            )
        ):
            yield batch, indices, starts.repeat(sizes)[indices] + np.arange(
                len(indices)
            ) - indices.searchsorted(indices)


def choose_nearest(distances: DataFrame) -> DataFrame:
    """Reduce ``with_distances`` output to the nearest ``cluster_id``, its ``cluster_index`` and ``squared_distance``."""
    nearest_index = array_argmin("squared_distances")
    nearest_cols = {
        "cluster_id": F.get("cluster_ids", nearest_index),
        "cluster_index": nearest_index,
        "squared_distance": F.array_min("squared_distances"),
    }
    return distances.withColumns(nearest_cols).drop("cluster_ids", "squared_distances")


def assign(
    points: DataFrame,
    centres: DataFrame,
    keys: Sequence[str] = KEYWORD_KEY,
    keep_vector: bool = False,
) -> DataFrame:
    """Assign each point to its group's nearest centre, breaking ties by lowest id. Groups without centres are dropped."""
    return choose_nearest(
        with_distances(points, collect_centre_lists(centres, keys), keys, keep_vector)
    )


def distances_to_all_centres(
    points: DataFrame, centres: DataFrame, keys: Sequence[str] = KEYWORD_KEY
) -> DataFrame:
    """Return one narrow row per (point, centre) pair in each group; ``is_nearest`` flags the point's nearest centre."""
    distances = with_distances(points, collect_centre_lists(centres, keys), keys)
    return (
        distances.withColumn("_nearest", array_argmin("squared_distances"))
        .select(
            "*", F.posexplode("squared_distances").alias("_index", "squared_distance")
        )
        .withColumn("cluster_id", F.get("cluster_ids", F.col("_index")))
        .withColumn("is_nearest", F.col("_index") == F.col("_nearest"))
        .drop("_index", "_nearest", "cluster_ids", "squared_distances")
    )
