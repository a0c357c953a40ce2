"""Approximate nearest neighbour search within groups, avoiding all-pairs comparison in large groups.

Each group's targets are indexed in a tree of *cells*, where oversized cells are recursively split by k-means.
Queries run a beam search from their group's root. The beam width is calibrated per group: a sample of its
queries is also searched exhaustively, and the smallest width that reaches the target recall is used. The search is
exact for groups whose root needs no split. Results depend on ``SearchSettings``, not on any session limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.codec import fingerprint
from vitrine.kernels.batches import group_batches_by_key, to_matrix, drop_null_vectors
from vitrine.kernels.distances import find_k_nearest
from vitrine.kernels.lloyd import KMeans
from vitrine.operators import kmeans
from vitrine.operators.joins import SALT_COLUMN, lookup_join, semi_join
from vitrine.operators.ranking import lot, sample_per_key, top_per_key
from vitrine.operators.staging import StagedTable, stage_with_stats, stage
from vitrine.schemas import BINARY, DOUBLE, INT, STRING, struct_schema
from vitrine.session import rows_per_task, shuffle_partitions

# Target number of result rows per output batch.
MATCHES_PER_BATCH = 20_000
# Minimum query shards per task. Shards are hash-partitioned, so several per task are needed to balance the load.
SHARDS_PER_TASK = 4

MATCH_SCHEMA = struct_schema(
    id=STRING,
    width=INT,
    place=INT,
    match_id=STRING,
    squared_distance=DOUBLE,
    vector=BINARY,
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for an approximate nearest neighbour search.

    Attributes:
        slack, recall: Roughly a fraction ``recall`` of the results are within ``slack`` times the true distance.
        cell_rows: Cells with more targets than this are split, using a uniform sample of about this size.
        fan_out: Maximum number of children per cell.
        trial_queries: Number of queries per group searched exhaustively to estimate recall.
    """

    slack: float = 1.1
    recall: float = 0.97
    cell_rows: int = 8192
    fan_out: int = 256
    trial_queries: int = 256


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    key: str,
    count: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's ``count`` approximate nearest targets with the same ``key``, or all if there are fewer.

    Both inputs are points with string keys, unique string ids and packed vectors.

    Returns:
        The query's ``id``, the 1-based rank ``place``, the target's ``match_id`` and the exact ``squared_distance``.
    """
    root_cell = F.concat(F.lit("/"), key).alias("cell")
    queries, targets = (
        df.select(root_cell, "id", "vector") for df in (queries, targets)
    )
    tree = CellTree(targets, count, settings)
    return tree.search(tree.with_widths(queries)).select(
        "id", "place", "match_id", "squared_distance"
    )


class CellTree:
    """Hierarchical k-means index of each group's targets. Roots are named ``/<key>``, children ``<number>.<parent>``."""

    def __init__(self, targets: DataFrame, count: int, settings: SearchSettings):
        self.count, self.settings = count, settings
        # One entry per level: the cells split at that level and the centres of their children.
        self.levels: list[tuple[StagedTable, DataFrame]] = []
        pending = targets
        self.leaves = targets.limit(0)
        prev_stats = None
        # Stop if a level makes no progress: the remaining cells contain vectors too similar to separate.
        while (
            oversized := _find_oversized_cells(pending, settings.cell_rows)
        ).count and (oversized.count, oversized.figures) != prev_stats:
            self.leaves = self.leaves.unionByName(
                lookup_join(pending, oversized, ["cell"], "left_anti", ["id"])
            )
            pending = semi_join(pending, oversized, ["cell"])
            prev_stats = (oversized.count, oversized.figures)
            if not self.levels:
                # Keep at most ``count`` duplicates of a vector: no result needs more, and no split can separate them.
                hashed = (
                    stage(pending).dropna().withColumn("digest", fingerprint("vector"))
                )
                pending = stage(
                    top_per_key(hashed, ["cell", "digest"], ["id"], count).drop(
                        "digest", "place"
                    )
                )
            children = _fit_children(pending, settings)
            assigned = _find_nearest_in_cell(
                pending.withColumn("width", F.lit(1)), children
            )
            pending = stage(
                assigned.select(F.col("match_id").alias("cell"), "id", "vector")
            )
            non_empty_cells = pending.select(F.col("cell").alias("id"))
            self.levels.append(
                (oversized, stage(semi_join(children, non_empty_cells, ["id"])))
            )
        self.leaves = self.leaves.unionByName(pending)

    def search(self, queries: DataFrame) -> DataFrame:
        """Find matches by beam search from each query's root ``cell``, keeping its ``width`` nearest cells per level."""
        beam = queries.withColumn("squared_distance", F.lit(0.0))
        for depth, (split_cells, children) in enumerate(self.levels):
            expanded = _find_nearest_in_cell(
                semi_join(beam, split_cells, ["cell"]), children
            )
            at_leaves = lookup_join(beam, split_cells, ["cell"], "left_anti", ["id"])
            beam = at_leaves.unionByName(
                expanded.withColumnRenamed("match_id", "cell").drop("place")
            )
            if depth:
                rank = F.row_number().over(
                    Window.partitionBy("id", "width").orderBy(
                        "squared_distance", "cell"
                    )
                )
                beam = (
                    beam.withColumn("place", rank)
                    .filter("place <= width")
                    .drop("place")
                )
            beam = stage(beam)
        matches = _find_nearest_in_cell(beam, self.leaves, self.count).drop("vector")
        if not self.levels:
            return matches
        return top_per_key(
            matches, ["id", "width"], ["squared_distance", "match_id"], self.count
        )

    def with_widths(self, queries: DataFrame) -> DataFrame:
        """Add the smallest beam ``width`` at which sampled queries of the same root ``cell`` reach the target recall."""
        if not self.levels:
            return queries.withColumn("width", F.lit(1))
        root_cell = F.regexp_extract("cell", "(?s)/.*", 0).alias("cell")
        # Start at ``count``, since each cell yields at least one match, and double until all the root's leaves are covered.
        exponents_sql = f"sequence(0, greatest(0, ceil(log2(count / {self.count}))))"
        candidate_widths = F.expr(
            f"transform({exponents_sql}, step -> int({self.count} * pow(2, step)))"
        )
        leaf_counts = (
            self.leaves.select("cell")
            .distinct()
            .groupBy(root_cell)
            .count()
            .filter("count > 1")
        )
        widths_by_root = leaf_counts.select("cell", candidate_widths.alias("widths"))
        multi_leaf_queries = lookup_join(
            queries.dropna(), widths_by_root, ["cell"], spread_by=["id"]
        )
        sample_queries = stage(
            sample_per_key(multi_leaf_queries, "cell", self.settings.trial_queries)
        )
        matches = self.search(
            sample_queries.withColumn("width", F.explode("widths")).drop("widths")
        )
        ground_truth = F.min("squared_distance").over(Window.partitionBy("id", "place"))
        min_sufficient_width = F.min(
            F.when(F.col("recall") >= self.settings.recall, F.col("width"))
        )
        calibrated_widths = (
            matches.withColumn(
                "is_close",
                F.col("squared_distance") <= self.settings.slack**2 * ground_truth,
            )
            .join(sample_queries.select("id", "cell"), "id")
            .groupBy("cell", "width")
            .agg(F.avg(F.col("is_close").cast("int")).alias("recall"))
            .groupBy("cell")
            .agg(F.coalesce(min_sufficient_width, F.max("width")).alias("width"))
        )
        return lookup_join(queries, calibrated_widths, ["cell"], "left", ["id"]).fillna(
            {"width": 1}
        )


def _find_oversized_cells(targets: DataFrame, max_rows: int) -> StagedTable:
    return stage_with_stats(
        targets.groupBy("cell").count().filter(F.col("count") > max_rows),
        targets=F.sum("count"),
    )


def _fit_children(targets: DataFrame, settings: SearchSettings) -> DataFrame:
    """Fit centres that split each cell into children of about ``cell_rows / 4`` rows, returned as targets in that cell.

    Sampling is done map-side, so only the sample is shuffled by cell.
    """
    with_counts = lookup_join(
        targets, targets.groupBy("cell").count(), ["cell"], spread_by=["id"]
    )
    sample = stage(
        with_counts.filter(
            lot(F.struct("cell", "id")) * F.col("count") <= settings.cell_rows
        )
    )
    initial_centres = (
        top_per_key(sample, ["cell"], [F.xxhash64("id")], settings.fan_out)
        .filter(F.col("place") <= F.ceil(4 * F.col("count") / settings.cell_rows))
        .select(
            "cell", F.col("place").alias("cluster_id"), F.col("vector").alias("centre")
        )
    )
    clusters = kmeans.explode_clusters(
        kmeans.fit(sample, "cell", KMeans(max_iterations=3), initial_centres)
    )
    return clusters.select(
        "cell",
        F.concat_ws(".", "cluster_id", "cell").alias("id"),
        F.col("centre").alias("vector"),
    )


def _salt_hot_cells(
    queries: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the queries of hot cells to balance load across tasks, and replicate the cell's targets to each shard."""
    spark = queries.sparkSession
    query_counts = stage_with_stats(
        queries.groupBy("cell").count(), queries=F.sum("count")
    )
    shard_size = math.ceil(
        (query_counts.figures["queries"] or 1)
        / (SHARDS_PER_TASK * shuffle_partitions(spark))
    )
    required_shards = F.ceil(
        F.col("count") / min(shard_size, rows_per_task(spark))
    ).alias("shards")
    hot_cells = stage_with_stats(
        query_counts.rows.select("cell", required_shards).filter("shards > 1")
    )
    queries, targets = (
        lookup_join(df, hot_cells, ["cell"], "left", ["id"])
        for df in (queries, targets)
    )
    num_shards = F.coalesce("shards", F.lit(1))
    return (
        queries.withColumn(SALT_COLUMN, F.pmod(F.xxhash64("id"), num_shards)).drop(
            "shards"
        ),
        targets.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_shards - 1))
        ).drop("shards"),
    )


def _find_nearest_in_cell(
    queries: DataFrame, targets: DataFrame, count: int | None = None
) -> DataFrame:
    """Find each query's ``count`` nearest targets in its cell.

    If ``count`` is omitted, find the ``width`` nearest and include the query's vector.
    Each task holds one cell's targets in memory at a time and streams through its queries.
    """
    queries, targets = _salt_hot_cells(
        queries.select("cell", "id", "width", "vector"), targets
    )
    partitioned = (
        queries.unionByName(targets, allowMissingColumns=True)
        .repartition(shuffle_partitions(queries.sparkSession), "cell", SALT_COLUMN)
        .sortWithinPartitions("cell", SALT_COLUMN, F.asc_nulls_first("width"), "id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_batches in group_batches_by_key(
            drop_null_vectors(batches), ["cell", SALT_COLUMN]
        ):
            yield from _search_cell(cell_batches, count)

    return partitioned.mapInArrow(search_partition, MATCH_SCHEMA)


def _search_cell(
    batches: Iterator[pa.RecordBatch], count: int | None
) -> Iterator[pa.RecordBatch]:
    """Search one cell exhaustively. Target rows have a null ``width`` and must precede the query rows."""
    target_batches = []
    target_ids = None
    targets = None
    for batch in batches:
        num_targets = batch["width"].null_count
        if num_targets:
            target_batches.append(batch[:num_targets])
        if num_targets == len(batch) or not target_batches:
            continue
        if targets is None:
            cell = pa.concat_batches(target_batches)
            target_ids = cell["id"]
            targets = to_matrix(cell["vector"])
        k_per_row = (
            np.full(len(batch), count)
            if count
            else batch["width"].fill_null(0).to_numpy()
        )
        chunk_size = max(1, MATCHES_PER_BATCH // min(k_per_row.max(), len(targets)))
        for offset in range(num_targets, len(batch), chunk_size):
            queries = batch[offset : offset + chunk_size]
            match_indices, squared_distances = find_k_nearest(
                to_matrix(queries["vector"]), targets, k_per_row.max()
            )
            rows, ranks = np.nonzero(
                np.arange(match_indices.shape[1])
                < k_per_row[offset : offset + chunk_size, None]
            )
            yield pa.record_batch(
                {
                    "id": queries["id"].take(rows),
                    "width": queries["width"].take(rows),
                    "place": pa.array(ranks + 1, pa.int32()),
                    "match_id": target_ids.take(match_indices[rows, ranks]),
                    "squared_distance": squared_distances[rows, ranks],
                    "vector": (
                        pa.nulls(len(rows), pa.binary())
                        if count
                        else queries["vector"].take(rows)
                    ),
                }
            )
