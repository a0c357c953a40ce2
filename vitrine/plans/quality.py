"""Cluster quality and stability reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.vectors import array_argmin, squared_distance
from vitrine.kernels.lloyd import TOLERANCE
from vitrine.operators.joins import lookup_join
from vitrine.operators.nearest import (
    assign,
    collect_centre_lists,
    distances_to_all_centres,
    with_distances,
)
from vitrine.operators.points import image_points
from vitrine.operators.ranking import running_max, top_per_key
from vitrine.operators.snapshots import BATCH_KEY, to_centres
from vitrine.operators.staging import stage
from vitrine.plans.steps import CLUSTER_KEY, read_points_and_centres
from vitrine.sinks.speed_table import KEY_COLUMNS, decode_state, latest_speed_rows
from vitrine.sources.tables import Source, read_table

__all__ = [
    "batch_convergence_report",
    "cluster_quality",
    "cluster_outliers",
    "cluster_migration",
    "approx_distance_quantiles",
    "rank_served_members",
]


def batch_convergence_report(
    spark: SparkSession, source: Source, k: int = 3, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report how far the centres shifted between consecutive batches, and whether at least k of them converged."""
    centres = to_centres(read_table(spark, source, "batch_clusters"))
    versions = running_max(
        centres.select(*BATCH_KEY).distinct(),
        ["keyword"],
        ["batch_version"],
        F.col("batch_version"),
    )
    version_pairs = versions.selectExpr(
        *BATCH_KEY, "before AS previous_version"
    ).dropna()
    previous_centres = centres.selectExpr(
        "keyword",
        "batch_version AS previous_version",
        "cluster_id",
        "centre AS old_centre",
    )
    return (
        version_pairs.join(centres, list(BATCH_KEY))
        .join(previous_centres, ["keyword", "previous_version", "cluster_id"], "left")
        .withColumn("shift", F.sqrt(squared_distance("centre", "old_centre")))
        .groupBy(*BATCH_KEY, "previous_version")
        .agg(
            F.count("shift").cast("int").alias("paired"),
            F.count_if(F.col("shift") < tolerance).cast("int").alias("converged_count"),
            F.max("shift").alias("max_shift"),
        )
        .withColumn("settled", F.col("converged_count") >= k)
    )


def cluster_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost, distance statistics and simplified silhouette of every stored batch on the current images."""
    centres_by_batch = collect_centre_lists(
        to_centres(read_table(spark, source, "batch_clusters")), BATCH_KEY
    )
    image_distances = with_distances(
        image_points(read_table(spark, source, "images")), centres_by_batch
    )
    sorted_distances = F.sort_array("squared_distances")
    nearest, second_nearest = (F.sqrt(F.get(sorted_distances, i)) for i in (0, 1))
    point_metrics = {
        "squared": F.get(sorted_distances, 0),
        "margin": F.when(second_nearest == 0, 0.0).otherwise(
            F.try_divide(second_nearest - nearest, second_nearest)
        ),
    }
    return (
        image_distances.withColumns(point_metrics)
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("image_count"),
            F.sum("squared").alias("cost"),
            F.avg(F.sqrt("squared")).alias("mean_distance"),
            F.sqrt(F.max("squared")).alias("max_distance"),
            F.avg("margin").alias("silhouette"),
        )
    )


def cluster_outliers(
    spark: SparkSession, source: Source, ratio: float = 2.0
) -> DataFrame:
    """Find outlier images, whose squared distance exceeds ``ratio`` times their cluster's mean."""
    assigned = stage(assign(*read_points_and_centres(spark, source)))
    means = assigned.groupBy(*CLUSTER_KEY).agg(
        F.avg("squared_distance").alias("cluster_mean_squared")
    )
    return (
        lookup_join(assigned, means, CLUSTER_KEY, spread_by=["id"])
        .filter(F.col("squared_distance") > ratio * F.col("cluster_mean_squared"))
        .select("id", *CLUSTER_KEY, "squared_distance", "cluster_mean_squared")
    )


def cluster_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count images per (old cluster, new cluster) pair between each keyword's previous and current batch."""
    batches = collect_centre_lists(
        to_centres(read_table(spark, source, "batch_clusters")), BATCH_KEY
    )
    new_batch, old_batch = (
        F.max(F.when(F.col("place") == rank, F.struct("cluster_ids", "centres")))
        for rank in (1, 2)
    )
    # Concatenate both batches' centres so each image is read and joined only once.
    combined_centres = (
        top_per_key(batches, ["keyword"], [F.desc("batch_version")], 2)
        .groupBy("keyword")
        .agg(
            old_batch["cluster_ids"].alias("old_ids"),
            new_batch["cluster_ids"].alias("new_ids"),
            F.concat(old_batch["centres"], new_batch["centres"]).alias("centres"),
        )
        .dropna()
    )
    old_distances = F.slice("squared_distances", 1, F.array_size("old_ids"))
    new_distances = F.slice(
        "squared_distances", F.array_size("old_ids") + 1, F.array_size("new_ids")
    )
    transitions = (
        with_distances(
            image_points(read_table(spark, source, "images")), combined_centres
        )
        .groupBy(
            "keyword",
            F.get("old_ids", array_argmin(old_distances)).alias("old_cluster_id"),
            F.get("new_ids", array_argmin(new_distances)).alias("new_cluster_id"),
        )
        .agg(F.count("*").alias("image_count"))
    )
    old_cluster_size = F.sum("image_count").over(
        Window.partitionBy("keyword", "old_cluster_id")
    )
    return transitions.withColumn("share", F.col("image_count") / old_cluster_size)


def approx_distance_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate each cluster's median, 90th and 99th percentile radius, to a rank error of 1 / ``accuracy``."""
    quantiles = F.percentile_approx(
        F.sqrt("squared_distance"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        assign(*read_points_and_centres(spark, source))
        .groupBy(*CLUSTER_KEY)
        .agg(F.count("*").alias("cardinality"), quantiles.alias("radii"))
        .selectExpr(
            *CLUSTER_KEY,
            "cardinality",
            "radii[0] AS p50",
            "radii[1] AS p90",
            "radii[2] AS p99"
        )
    )


def rank_served_members(spark: SparkSession, source: Source) -> DataFrame:
    """For each currently served image, count the stored images that are closer to its cluster's centre."""
    state = decode_state(latest_speed_rows(read_table(spark, source, "speed_writes")))
    served = stage(
        state.select(
            *KEY_COLUMNS,
            "member_id",
            "centre",
            squared_distance("member", "centre").alias("to_beat")
        )
    )
    centres = served.withColumn("cluster_id", F.struct("cluster_index", "to_beat"))
    candidate_stats = (
        distances_to_all_centres(
            image_points(read_table(spark, source, "images")), centres
        )
        .groupBy("keyword", "cluster_id.cluster_index")
        .agg(
            F.expr("count_if(squared_distance < cluster_id.to_beat) AS nearer"),
            F.sqrt(F.min("squared_distance")).alias("best_distance"),
        )
    )
    return served.join(candidate_stats, KEY_COLUMNS, "left").selectExpr(
        *KEY_COLUMNS,
        "member_id",
        "sqrt(to_beat) AS member_distance",
        "coalesce(nearer, 0) AS nearer_images",
        "best_distance"
    )
