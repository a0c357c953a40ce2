"""Individual k-means steps as standalone jobs, for inspecting or repairing the current batch."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.codec import fingerprint, unpack
from vitrine.functions.vectors import distance, divide
from vitrine.kernels.lloyd import DEFAULT_FACTOR, SEEDING_FACTORS, TOLERANCE, KMeans
from vitrine.operators import kmeans
from vitrine.operators.nearest import assign, distances_to_all_centres
from vitrine.operators.points import image_points
from vitrine.operators.ranking import running_sum
from vitrine.operators.snapshots import (
    to_centres,
    current_centres,
    current_clusters,
    read_recent_batches,
)
from vitrine.operators.staging import stage
from vitrine.operators.vector_sums import sum_vectors
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table

__all__ = [
    "assign_images",
    "nearest_image_per_centre",
    "kmeans_single_round",
    "seeding_weights",
    "seed_keyword_centres",
    "extend_centres",
    "find_empty_clusters",
    "repair_empty_clusters",
]

logger = logging.getLogger(__name__)

CLUSTER_KEY = ["keyword", "cluster_id"]


def read_points_and_centres(
    spark: SparkSession, source: Source, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the stored images as points, and each keyword's current centres."""
    points = image_points(read_table(spark, source, "images"), *extra_columns)
    return points, current_centres(read_recent_batches(spark, source))


def assign_images(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write each image's nearest current cluster and its distance to the ``assignments`` table."""
    assigned = assign(*read_points_and_centres(spark, source)).select(
        "id",
        "keyword",
        "cluster_id",
        "cluster_index",
        F.sqrt("squared_distance").alias("distance"),
    )
    table = Store(spark, out_dir).assignments
    table.assign_all(assigned)
    return table.read().select(assigned.columns)


def nearest_image_per_centre(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute representatives by finding each current centre's nearest image, overall and among its own members."""
    clusters = current_clusters(read_recent_batches(spark, source))
    candidate = F.struct("squared_distance", "id")
    nearest = (
        distances_to_all_centres(
            image_points(read_table(spark, source, "images")), to_centres(clusters)
        )
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.min(candidate).alias("overall"),
            F.min(F.when(F.col("is_nearest"), candidate)).alias("own"),
        )
    )
    return nearest.join(clusters, CLUSTER_KEY).select(
        *CLUSTER_KEY,
        F.col("overall.id").alias("nearest_id"),
        F.sqrt("overall.squared_distance").alias("nearest_distance"),
        F.col("own.id").alias("member_id"),
        F.sqrt("own.squared_distance").alias("member_distance"),
        (F.col("overall.id") != F.col("nearest_point")).alias("changed"),
    )


def kmeans_single_round(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run one Lloyd iteration from the current centres and report which have converged.

    Writes ``assigned_points``, ``new_centres`` and, per keyword, the count of converged centres in ``convergence``.
    """
    store = Store(spark, out_dir)
    points, centres = read_points_and_centres(spark, source)
    assigned = store.publish(
        "assigned_points", assign(points, centres, keep_vector=True)
    )
    sums = sum_vectors(
        assigned.selectExpr(*CLUSTER_KEY, "1L AS cardinality", "vector"), CLUSTER_KEY
    )
    new_centres = store.publish(
        "new_centres",
        sums.join(centres, CLUSTER_KEY)
        .withColumn("new_center", divide("vector", F.col("cardinality")))
        .select(
            *CLUSTER_KEY,
            "cardinality",
            "new_center",
            distance("new_center", unpack("centre")).alias("shift"),
        )
        .withColumn("converged", F.col("shift") < tolerance),
    )
    keyword_counts = new_centres.groupBy("keyword").agg(
        F.count("*").alias("cluster_count"),
        F.count_if("converged").alias("converged_count"),
    )
    _, totals = store.log("convergence").write_and_count(
        keyword_counts,
        converged=F.sum("converged_count"),
        clusters=F.sum("cluster_count"),
    )
    logger.info(
        "%d of %d centres have settled",
        totals["converged"] or 0,
        totals["clusters"] or 0,
    )
    return new_centres


def seeding_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each image's k-means++ sampling weight for the next centre, with running and total sums in id order."""
    assigned = assign(*read_points_and_centres(spark, source))
    weights = assigned.select(
        "id", "keyword", F.col("squared_distance").alias("weight")
    ).filter("weight > 0")
    return running_sum(weights, ["keyword"], ["id"], F.col("weight")).selectExpr(
        "id",
        "keyword",
        "weight",
        "through AS running_weight",
        "overall AS total_weight",
    )


def seed_keyword_centres(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    factors: tuple[float, ...] = SEEDING_FACTORS,
) -> DataFrame:
    """Select k well-separated seed images per keyword, starting with its lowest id, and write ``starting_centres``."""
    points = image_points(read_table(spark, source, "images"))
    seeds = kmeans.seed_centres(points, "keyword", KMeans(k=k, factors=factors))
    return Store(spark, out_dir).publish("starting_centres", _format_seeds(seeds))


def extend_centres(
    spark: SparkSession, source: Source, k: int = 5, factor: float = DEFAULT_FACTOR
) -> DataFrame:
    """Seed additional centres until each keyword has k, and return only the new ones."""
    points, centres = read_points_and_centres(spark, source)
    centre_stats = centres.groupBy("keyword").agg(
        F.max("cluster_id").alias("last"), F.count("*").alias("size")
    )
    new_ids = F.sequence(
        F.col("last") + 1, (F.col("last") + k - F.col("size")).cast("int")
    )
    initial_centres = kmeans.with_empty_slots(
        centres, "keyword", centre_stats.filter(F.col("size") < k), new_ids
    )
    return _format_seeds(
        kmeans.seed_centres(
            points, "keyword", KMeans(factors=(factor,)), initial_centres
        )
    )


def find_empty_clusters(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """List the clusters without images, each with a reason: ``absent`` from the batch, ``duplicate`` or ``no_members``."""
    points, centres = read_points_and_centres(spark, source)
    canonical_id = F.min("cluster_id").over(
        Window.partitionBy("keyword", fingerprint("centre"))
    )
    reason = F.when(F.isnull("centre"), "absent").when(
        canonical_id < F.col("cluster_id"), "duplicate"
    )
    return (
        kmeans.pad_to_k_slots(centres, "keyword", k)
        .select(*CLUSTER_KEY, reason.otherwise("no_members").alias("reason"))
        .join(_non_empty_clusters(points, centres), CLUSTER_KEY, "left_anti")
    )


def repair_empty_clusters(
    spark: SparkSession, source: Source, k: int = 3, factor: float = DEFAULT_FACTOR
) -> DataFrame:
    """Keep the centres of non-empty clusters, and reseed every other cluster id in 1..k from the images."""
    points, centres = read_points_and_centres(spark, source)
    valid_centres = stage(
        centres.join(_non_empty_clusters(points, centres), CLUSTER_KEY, "left_semi")
    )
    seeds = kmeans.seed_centres(
        points,
        "keyword",
        KMeans(factors=(factor,)),
        kmeans.pad_to_k_slots(valid_centres, "keyword", k),
    )
    repaired = valid_centres.unionByName(seeds, allowMissingColumns=True)
    return repaired.select(
        *CLUSTER_KEY, unpack("centre").alias("cluster_center"), "seed_id"
    )


def _non_empty_clusters(points: DataFrame, centres: DataFrame) -> DataFrame:
    return assign(points, centres).select(CLUSTER_KEY).distinct()


def _format_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.select(
        *CLUSTER_KEY,
        F.col("seed_id").alias("id"),
        unpack("centre").alias("cluster_center"),
        F.col("seed_weight").alias("total_weight"),
    )
