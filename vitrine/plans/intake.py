"""Reports on archived statuses: keyword matches, photos and drop-off at each ingestion step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import image_path, is_well_formed_url
from vitrine.operators.joins import lookup_join
from vitrine.operators.photos import (
    keyword_photos,
    keyword_statuses,
    match_keywords,
    photo_entries,
    make_recorded_downloader,
    fetch_responses,
    with_response,
)
from vitrine.operators.pictures import with_shape
from vitrine.operators.ranking import top_per_key
from vitrine.operators.staging import stage
from vitrine.sources.tables import Source, read_table

__all__ = [
    "match_tracked_keywords",
    "flatten_photo_urls",
    "derive_image_paths",
    "ingest_funnel",
    "most_shared_photos",
]


def match_tracked_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each status with every tracked keyword that appears in its text as a whole word."""
    statuses, keywords = _read_inputs(spark, source)
    matches = match_keywords(
        statuses.select("status_id", "created_at", "text"), keywords
    )
    return matches.select("status_id", "keyword", "created_at").distinct()


def flatten_photo_urls(spark: SparkSession, source: Source) -> DataFrame:
    """List the photo entries in both media lists of each status."""
    return photo_entries(read_table(spark, source, "statuses")).distinct()


def derive_image_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each photo's storage path (null for a malformed URL) and count the URLs that share it."""
    photos = (
        keyword_photos(*_read_inputs(spark, source))
        .select("keyword", "image_url")
        .distinct()
    )
    path = F.when(is_well_formed_url("image_url"), image_path("keyword", "image_url"))
    photo_paths = stage(photos.withColumn("image_path", path))
    collisions = photo_paths.dropna().groupBy("image_path").count().filter("count > 1")
    url_count = F.when(F.col("image_path").isNotNull(), F.coalesce("count", F.lit(1)))
    return lookup_join(photo_paths, collisions, ["image_path"], "left").select(
        "keyword", "image_url", "image_path", url_count.alias("urls_sharing")
    )


def ingest_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count records per tracked keyword at each ingestion step, from matched status to decodable image."""
    statuses, keywords = _read_inputs(spark, source)
    matches = _deduplicate_matches(keyword_statuses(statuses, keywords))
    match_counts = matches.groupBy("keyword").agg(
        F.count("*").alias("status_count"),
        F.count_if(F.array_size("photos") > 0).alias("photo_statuses"),
        F.sum(F.array_size("photos")).alias("photo_entries"),
    )
    photos = stage(
        matches.select("keyword", F.explode("photos").alias("image_url")).distinct()
    )
    responses = fetch_responses(
        photos, make_recorded_downloader(read_table(spark, source, "remote_media"))
    )
    downloads = with_response(photos, with_shape(responses))
    download_counts = downloads.groupBy("keyword").agg(
        F.count("*").alias("distinct_urls"),
        F.count_if(F.isnull("reason")).alias("downloaded"),
        F.count("shape").alias("decodable"),
    )
    return (
        keywords.join(match_counts, "keyword", "left")
        .join(download_counts, "keyword", "left")
        .fillna(0)
    )


def most_shared_photos(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """List each keyword's most reposted photos, whose duplicates bias the cluster centres."""
    matches = _deduplicate_matches(
        keyword_statuses(*_read_inputs(spark, source)).filter(
            F.array_size("photos") > 0
        )
    )
    share_counts = (
        matches.select(
            "keyword", F.explode(F.array_distinct("photos")).alias("image_url")
        )
        .groupBy("keyword", "image_url")
        .agg(F.count("*").alias("status_count"))
    )
    return (
        top_per_key(
            share_counts, ["keyword"], [F.desc("status_count"), "image_url"], count
        )
        .join(matches.groupBy("keyword").count(), "keyword")
        .selectExpr(
            "keyword",
            "place",
            "image_url",
            "status_count",
            "status_count / count AS share",
        )
    )


def _read_inputs(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "statuses"), read_table(
        spark, source, "tracked_keywords"
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate statuses after keyword matching to avoid shuffling their text."""
    return stage(
        matches.select("status_id", "keyword", "photos").distinct().drop("status_id")
    )
