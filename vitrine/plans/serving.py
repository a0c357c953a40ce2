"""Serving layer: the keyword index and the current image for each cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.operators.snapshots import BATCH_KEY, read_recent_batches
from vitrine.sinks.speed_table import KEY_COLUMNS, latest_speed_rows
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, lookup_rows, follow, read_table

__all__ = ["serve_keyword_index", "serve_gallery", "serve_image_requests"]

PICTURE_COLUMNS = ["member_id", "image_path", "size_bytes", "sha256"]


def serve_keyword_index(spark: SparkSession, source: Source) -> DataFrame:
    """List the keywords that have clusters, with the version and cluster count of their latest batch."""
    batches = read_recent_batches(spark, source).groupBy(*BATCH_KEY).count()
    return batches.groupBy("keyword").agg(
        F.max("batch_version").alias("batch_version"),
        F.max_by("count", "batch_version").cast("int").alias("cluster_count"),
    )


def serve_gallery(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the front page with one tile per current cluster. The ``gallery`` table also holds the image bytes."""
    tiles = serve_keyword_index(spark, source).selectExpr(
        "keyword", "explode(sequence(0, cluster_count - 1)) AS cluster_index"
    )
    gallery = _with_pictures(
        tiles.join(_read_current_members(spark, source), KEY_COLUMNS, "left"), source
    )
    return (
        Store(spark, out_dir)
        .publish("gallery", gallery)
        .select(*KEY_COLUMNS, *PICTURE_COLUMNS)
    )


def serve_image_requests(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build responses for a log of image requests. The ``responses`` table also holds each response's bytes.

    Images are looked up once per cluster, not once per request.
    """
    requests = read_table(spark, source, "image_requests")
    requested_members = _read_current_members(spark, source).join(
        requests.select(KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    )
    status = (
        F.when(F.isnull("keyword") | F.isnull("cluster_index"), 400)
        .when(F.isnull("sha256"), 404)
        .otherwise(200)
    )
    responses = lookup_join(
        requests,
        _with_pictures(requested_members, source),
        KEY_COLUMNS,
        "left",
        spread_by=["request_id"],
    ).select("request_id", status.alias("http_status"), *PICTURE_COLUMNS, "content")
    return Store(spark, out_dir).publish("responses", responses).drop("content")


def cluster_picture(
    spark: SparkSession, source: Source, keyword: str, cluster_index: int
) -> bytes | None:
    """Return the bytes of a cluster's current image, or None. Uses a key lookup on each of the three tables."""
    clusters = latest_speed_rows(lookup_rows(spark, source, "speed_writes", [keyword]))
    member_id = first_value(
        clusters.filter(F.col("cluster_index") == cluster_index),
        "cluster_nearest_member_id",
    )
    path = first_value(lookup_rows(spark, source, "images", [member_id]), "image_path")
    return first_value(lookup_rows(spark, source, "image_files", [path]), "content")


def first_value(rows: DataFrame, column: str) -> object:
    """Return the value of ``column`` in the first row, or None if there are no rows."""
    return next((row[0] for row in rows.select(column).take(1)), None)


def _read_current_members(spark: SparkSession, source: Source) -> DataFrame:
    latest_rows = latest_speed_rows(read_table(spark, source, "speed_writes"))
    return latest_rows.select(
        *KEY_COLUMNS, F.col("cluster_nearest_member_id").alias("member_id")
    )


def _with_pictures(members: DataFrame, source: Source) -> DataFrame:
    """Left join members to their image rows by ``member_id``, then to their files. Unmatched rows get nulls."""
    paths = follow(members, "member_id", source, "images", _select_image_paths)
    metadata_columns = {
        "size_bytes": F.octet_length("content").cast("long"),
        "sha256": F.sha2("content", 256),
    }
    pictures = follow(
        paths,
        "image_path",
        source,
        "image_files",
        lambda files: files.withColumns(metadata_columns),
    )
    return pictures.drop("modified_at")


def _select_image_paths(images: DataFrame) -> DataFrame:
    return images.filter(F.col("image_path").isNotNull()).select(
        "member_id", "image_path"
    )
