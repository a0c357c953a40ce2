"""Consistency checks between the tables and the image directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import decode_descriptor
from vitrine.operators.joins import selective_left_join
from vitrine.operators.snapshots import (
    current_clusters,
    read_recent_batches,
    with_cluster_index,
)
from vitrine.sinks.image_table import filter_data_cells
from vitrine.sinks.speed_table import KEY_COLUMNS, latest_speed_rows
from vitrine.sources.tables import Source, read_file_metadata, read_table

__all__ = ["audit_image_store", "audit_representatives"]


def audit_image_store(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing files referenced by an image or a pending cell, and orphan files with no references."""
    image_paths = (
        read_table(spark, source, "images")
        .selectExpr("image_path AS file_path", "id")
        .dropna()
    )
    cells = filter_data_cells(read_table(spark, source, "image_cells")).filter(
        F.col("qualifier") == "image_path"
    )
    reference_counts = (
        image_paths.union(cells.select("cell_value", "row_key"))
        .distinct()
        .groupBy("file_path")
        .count()
    )
    files = read_file_metadata(spark, source).selectExpr(
        "file_path", "size_bytes AS size"
    )
    return (
        reference_counts.join(files, "file_path", "full")
        .filter("count IS NULL OR size IS NULL")
        .selectExpr(
            "file_path",
            "if(count IS NULL, 'orphan_file', 'missing_file') AS problem",
            "coalesce(count, 0) AS image_count",
            "bigint(size) AS size_bytes",
        )
    )


def audit_representatives(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each batch and speed layer representative references a valid image with the same keyword."""
    batch = with_cluster_index(current_clusters(read_recent_batches(spark, source)))
    speed = latest_speed_rows(read_table(spark, source, "speed_writes"))
    members = batch.selectExpr(
        "'batch' AS layer", *KEY_COLUMNS, "nearest_point AS member_id"
    ).union(speed.selectExpr("'speed'", *KEY_COLUMNS, "cluster_nearest_member_id"))
    images = read_table(spark, source, "images").selectExpr(
        "id AS member_id", "keyword AS image_keyword", "image_path", "features"
    )
    files = read_file_metadata(spark, source).selectExpr(
        "file_path AS image_path", "true AS is_stored"
    )

    def validate_features(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "is_sound", decode_descriptor("features").isNotNull()
        ).drop("features")

    verdict = (
        F.when(F.isnull("is_sound"), "no_image")
        .when(~F.col("image_keyword").eqNullSafe(F.col("keyword")), "other_keyword")
        .when(~F.col("is_sound"), "bad_features")
        .when(F.isnull("is_stored"), "no_file")
        .otherwise("ok")
    )
    joined = selective_left_join(
        selective_left_join(members, images, "member_id", validate_features),
        files,
        "image_path",
    )
    return joined.select("layer", *KEY_COLUMNS, "member_id", verdict.alias("verdict"))
