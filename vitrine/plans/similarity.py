"""Similarity search for images near a centre, a representative or a new image."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import fingerprint, pack
from vitrine.operators.joins import lookup_join
from vitrine.operators.nearest import assign, distances_to_all_centres
from vitrine.operators.neighbours import SearchSettings, nearest_neighbours
from vitrine.operators.points import (
    as_one_group,
    images_with_descriptors,
    event_points,
    image_points,
)
from vitrine.operators.ranking import top_per_key
from vitrine.operators.snapshots import (
    current_centres,
    current_clusters,
    read_recent_batches,
    with_representative,
)
from vitrine.operators.staging import stage
from vitrine.plans.steps import CLUSTER_KEY, read_points_and_centres
from vitrine.sources.tables import Source, read_table

__all__ = [
    "top_images_per_cluster",
    "similar_images_to_representatives",
    "approx_similar_images",
    "approx_keyword_suggestions",
]

NEAREST_FIRST = ["squared_distance", "id"]
DISTANCE_EXPR = "sqrt(squared_distance) AS distance"


def top_images_per_cluster(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the ``count`` members of each current cluster nearest to its centre, deduplicated by image path."""
    points, centres = read_points_and_centres(spark, source, "image_path")
    distinct_photos = (
        assign(points.filter(F.col("image_path").isNotNull()), centres)
        .groupBy(*CLUSTER_KEY, "image_path")
        .agg(F.min(F.struct(*NEAREST_FIRST)).alias("first"))
        .select(*CLUSTER_KEY, "image_path", "first.*")
    )
    ranked = top_per_key(distinct_photos, CLUSTER_KEY, NEAREST_FIRST, count)
    return ranked.selectExpr(*CLUSTER_KEY, "place", "id", "image_path", DISTANCE_EXPR)


def similar_images_to_representatives(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each current representative's ``count`` nearest images with the same keyword, excluding itself."""
    images = read_table(spark, source, "images")
    clusters = current_clusters(read_recent_batches(spark, source)).drop(
        "cluster_center"
    )
    representatives = (
        with_representative(clusters, source)
        .filter("member IS NOT NULL AND member_keyword = keyword")
        .selectExpr(
            "keyword",
            "struct(cluster_id, nearest_point) AS cluster_id",
            "member AS centre",
        )
    )
    candidates = distances_to_all_centres(image_points(images), representatives).select(
        "keyword", "cluster_id.*", *NEAREST_FIRST
    )
    ranked = top_per_key(
        candidates.filter("id != nearest_point"), CLUSTER_KEY, NEAREST_FIRST, count
    )
    return ranked.selectExpr(*CLUSTER_KEY, "place", "id", DISTANCE_EXPR)


def approx_similar_images(
    spark: SparkSession,
    source: Source,
    count: int = 3,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each feature event's approximate nearest neighbours among stored images with the same keyword."""
    valid_events = event_points(read_table(spark, source, "feature_events"))
    events = stage(
        valid_events.select("keyword", "id", pack("vector").alias("vector")).distinct()
    )
    matches = nearest_neighbours(
        events,
        image_points(read_table(spark, source, "images")),
        "keyword",
        count,
        search,
    )
    return matches.join(events.select("id", "keyword"), "id").selectExpr(
        "id AS event_id", "place", "keyword", "match_id AS image_id", DISTANCE_EXPR
    )


def approx_keyword_suggestions(
    spark: SparkSession, source: Source, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Suggest a keyword for each image without one, using the approximate nearest centre across all keywords."""
    unlabelled = images_with_descriptors(
        read_table(spark, source, "images").filter(F.isnull("keyword"))
    )
    images = stage(
        unlabelled.select("id", "vector", fingerprint("vector").alias("digest"))
    )
    distinct_vectors = stage(
        images.selectExpr("digest AS id", "vector").dropDuplicates(["id"])
    )
    centres = current_centres(read_recent_batches(spark, source)).selectExpr(
        "concat(cluster_id, ':', keyword) AS id", "centre AS vector"
    )
    suggestions = nearest_neighbours(
        as_one_group(distinct_vectors), as_one_group(centres), "group", 1, search
    ).selectExpr(
        "id AS digest",
        "split(match_id, ':', 2)[1] AS suggested_keyword",
        "int(split(match_id, ':', 2)[0]) AS cluster_id",
        DISTANCE_EXPR,
    )
    return lookup_join(images.drop("vector"), suggestions, ["digest"]).drop("digest")
