"""Streaming metrics for input volume and drift from the batch cluster centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import unpack
from vitrine.functions.times import utc_hour
from vitrine.functions.vectors import distance, divide
from vitrine.operators.nearest import assign
from vitrine.operators.photos import keyword_photos, match_keywords, photo_urls
from vitrine.operators.points import event_points
from vitrine.operators.snapshots import BATCH_KEY, current_centres, read_recent_batches
from vitrine.operators.staging import stage
from vitrine.operators.vector_sums import sum_vectors
from vitrine.schemas import DOUBLE, INT, LONG, STRING, VECTOR, struct_schema
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table
from vitrine.streaming.runner import (
    Pace,
    deduplicate_stream,
    run_streaming_aggregation,
    run_stream,
)

__all__ = [
    "stream_hourly_photo_counts",
    "stream_approx_distinct_photos",
    "stream_cluster_drift",
]

EVENT_SUMS_SCHEMA = struct_schema(
    keyword=STRING,
    batch_version=LONG,
    cluster_id=INT,
    event_count=LONG,
    distances=DOUBLE,
    vector=VECTOR,
)


def stream_hourly_photo_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count matching statuses and their photos per keyword and UTC hour, and write them to ``hourly_counts``."""
    photo_count = F.array_size(F.array_distinct(photo_urls()))
    statuses = pace.read(spark, source, "statuses").select(
        "status_id", "created_at", "text", photo_count.alias("photos")
    )
    matches = match_keywords(statuses, read_table(spark, source, "tracked_keywords"))
    # Match before deduplicating, so that no text is shuffled and only matches are kept in the state store.
    counts = (
        deduplicate_stream(
            matches.withColumn("mention", F.concat_ws(" ", "status_id", "keyword")),
            "mention",
        )
        .groupBy("keyword", utc_hour("created_at").alias("hour_start"))
        .agg(
            F.count("*").alias("status_count"),
            F.count_if(F.col("photos") > 0).alias("photo_statuses"),
            F.sum("photos").alias("photo_count"),
        )
    )
    return run_streaming_aggregation(
        "hourly_counts", counts, ["keyword", "hour_start"], Store(spark, out_dir), pace
    )


def stream_approx_distinct_photos(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    precision: int = 12,
) -> DataFrame:
    """Estimate the number of distinct photos per keyword, and write it to ``distinct_photos``.

    Each keyword's state is one HyperLogLog sketch of 2 ** ``precision`` bytes; 12 gives a relative error of about 1.6%.
    """
    photos = keyword_photos(
        pace.read(spark, source, "statuses"),
        read_table(spark, source, "tracked_keywords"),
    )
    # Hash the URLs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("image_url"), precision)
    estimates = photos.groupBy("keyword").agg(
        F.hll_sketch_estimate(sketch).alias("distinct_photos"),
        F.max("created_at").alias("last_seen"),
    )
    return run_streaming_aggregation(
        "distinct_photos", estimates, ["keyword"], Store(spark, out_dir), pace
    )


def stream_cluster_drift(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track the distance between each cluster's centre and the mean vector of its streamed images.

    A large drift indicates that a new batch run is needed. Once that batch is published, its metrics start from zero.
    """
    store = Store(spark, out_dir)
    keys = [*BATCH_KEY, "cluster_id"]
    sums = store.stream_table("event_sums", EVENT_SUMS_SCHEMA, keys)

    def update_sums(events: DataFrame, batch_id: int) -> None:
        latest_centres = current_centres(read_recent_batches(spark, source))
        centres = latest_centres.withColumn(
            "cluster_id", F.struct("batch_version", "cluster_id")
        )
        events = stage(events)
        assigned = assign(events, centres, keep_vector=True).selectExpr(
            "keyword",
            "cluster_id.*",
            "1L AS event_count",
            "sqrt(squared_distance) AS distances",
            "vector",
        )
        previous_sums = sums.read_matching(events).drop("revision")
        sums.revise(sum_vectors(assigned.unionByName(previous_sums), keys), batch_id)

    events = event_points(pace.read(spark, source, "feature_events"))
    run_stream("event_sums", deduplicate_stream(events, "id"), update_sums, store, pace)
    return (
        current_centres(read_recent_batches(spark, source))
        .join(sums.read(), keys, "left")
        .withColumn("stream_mean", divide("vector", F.col("event_count")))
        .select(
            "keyword",
            "cluster_id",
            F.coalesce("event_count", F.lit(0)).alias("event_count"),
            "stream_mean",
            distance("stream_mean", unpack("centre")).alias("drift"),
            (F.col("distances") / F.col("event_count")).alias("mean_distance"),
        )
    )
