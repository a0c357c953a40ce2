"""Query the batch history for current batches, point-in-time versions and batches not yet loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.codec import decode_descriptor
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranking import highest_per_key
from vitrine.sources.tables import Source, follow, locate, read_table

BATCH_KEY = ("keyword", "batch_version")
DAY_MILLIS = 86_400_000


def read_recent_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Read cluster rows that include at least each keyword's latest batch. Store sources skip older history."""
    location = locate(source, "batch_clusters")
    return read_table(
        spark,
        {"batch_clusters": getattr(location, "read_recent", location)},
        "batch_clusters",
    )


def current_clusters(batches: DataFrame) -> DataFrame:
    """Return the rows of each keyword's latest batch version."""
    return highest_per_key(batches, ["keyword"], "batch_version")


def to_centres(clusters: DataFrame) -> DataFrame:
    """Convert cluster rows to the *centres* schema used by the vector operators."""
    return clusters.select(
        *BATCH_KEY, "cluster_id", F.col("cluster_center").alias("centre")
    )


def current_centres(batches: DataFrame) -> DataFrame:
    return to_centres(current_clusters(batches))


def with_cluster_index(clusters: DataFrame) -> DataFrame:
    """Add a contiguous 0-based ``cluster_index`` within each batch, ordered by cluster id."""
    window = Window.partitionBy(*BATCH_KEY).orderBy("cluster_id")
    return clusters.withColumn("cluster_index", F.row_number().over(window) - 1)


def with_representative(clusters: DataFrame, source: Source) -> DataFrame:
    """Add the packed vector ``member`` and the ``member_keyword`` of each cluster's ``nearest_point``.

    The vector is null if that image is missing or has no valid descriptor.
    """
    member_cols = F.col("keyword").alias("member_keyword"), decode_descriptor(
        "features"
    ).alias("member")
    return follow(
        clusters,
        "nearest_point",
        source,
        "images",
        lambda df: df.select("nearest_point", *member_cols),
    )


def snapshot_state(clusters: DataFrame, source: Source) -> DataFrame:
    """Build the speed layer's initial state from batch clusters (see ``members``)."""
    return as_state(with_representative(with_cluster_index(clusters), source))


def as_state(clusters: DataFrame) -> DataFrame:
    """Like ``snapshot_state``, for clusters that already have their index and representative."""
    return clusters.select(
        *BATCH_KEY,
        "cluster_index",
        F.col("cluster_center").alias("centre"),
        F.when(F.col("member").isNotNull(), F.col("nearest_point")).alias("member_id"),
        "member",
        F.lit(None).cast("timestamp").alias("member_emitted_at"),
    )


def find_stale_keywords(batches: DataFrame, speed_rows: DataFrame) -> DataFrame:
    """Return keywords whose speed layer ``seen_version`` is missing or older than their latest ``batch_version``."""
    seen_versions = speed_rows.select(
        "keyword", F.col("batch_version").alias("seen_version")
    )
    return (
        batches.select(*BATCH_KEY)
        .unionByName(seen_versions, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            F.max("batch_version").alias("batch_version"),
            F.max("seen_version").alias("seen_version"),
        )
        .filter(
            "batch_version IS NOT NULL AND (seen_version IS NULL OR seen_version < batch_version)"
        )
    )


def with_effective_batch(events: DataFrame, batches: DataFrame) -> DataFrame:
    """As-of join: add the latest ``batch_version`` of the event's keyword at or before ``emitted_at``, or null.

    Uses an equi-join on keyword and day, so each event is compared only with that day's versions
    and the latest earlier one.
    """
    events = events.withColumn("day", F.floor(F.unix_millis("emitted_at") / DAY_MILLIS))
    batch_days = batches.select(
        *BATCH_KEY, F.floor(F.col("batch_version") / DAY_MILLIS).alias("day")
    )
    earlier_days = (
        Window.partitionBy("keyword")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions_by_day = (
        batch_days.unionByName(
            events.selectExpr("keyword", "day", "true AS has_events"),
            allowMissingColumns=True,
        )
        .distinct()
        .groupBy("keyword", "day")
        .agg(
            F.collect_list("batch_version").alias("versions"),
            F.max("has_events").alias("has_events"),
        )
        .withColumn(
            "versions",
            F.array_append(
                "versions", F.max(F.array_max("versions")).over(earlier_days)
            ),
        )
        .filter("has_events")
    )
    effective_version = F.array_max(
        F.filter("versions", lambda version: version <= F.unix_millis("emitted_at"))
    )
    joined = lookup_join(
        events,
        versions_by_day.drop("has_events"),
        ["keyword", "day"],
        "left",
        spread_by=["id"],
    )
    return joined.withColumn("batch_version", effective_version).drop("day", "versions")
