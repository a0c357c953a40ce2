"""Stream new batch snapshots into the speed table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.functions.codec import unpack
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.members import STATE_KEY, with_member_distance
from vitrine.operators.snapshots import (
    BATCH_KEY,
    as_state,
    with_cluster_index,
    with_representative,
)
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import BINARY, INT, TABLE_SCHEMAS
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table
from vitrine.streaming.runner import Pace, run_stream

__all__ = ["stream_snapshot_feed"]

BY_CLUSTER = [*BATCH_KEY, "cluster_id"]
FEED_SCHEMA = StructType(
    [
        *TABLE_SCHEMAS["batch_clusters"],
        StructField("member", BINARY),
        StructField("cluster_index", INT),
    ]
)


def stream_snapshot_feed(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream the clusters table and replace a keyword's speed writes whenever a newer batch arrives.

    Returns the clusters of all such batches, which are stored in the ``snapshot_feed`` table. A batch that spans
    micro-batches is reindexed as rows arrive. A batch that arrives after a newer one is written to the feed but not
    the speed table, and duplicate rows are ignored. Earlier batches are read only if they receive more rows.
    Batches from a store arrive atomically, and only after they are published.
    """
    store = Store(spark, out_dir)
    speed_writes = read_table(spark, source, "speed_writes")
    feed = store.dated_table("snapshot_feed", FEED_SCHEMA, BY_CLUSTER, "batch_version")
    seen_versions = stage_with_stats(
        speed_writes.groupBy("keyword").agg(F.max("batch_version").alias("seen"))
    )
    store.speed.take_in(speed_writes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if feed.has(batch_id):
            return
        newer_rows = lookup_join(
            batch_df.distinct(), seen_versions, ["keyword"], "left"
        ).filter("seen IS NULL OR batch_version > seen")
        incoming = stage_with_stats(
            newer_rows.drop("seen"), oldest=F.min("batch_version")
        )
        recent_rows = feed.read_since(incoming.figures["oldest"], incoming)
        existing = stage(
            semi_join(recent_rows, incoming, BATCH_KEY).drop(
                "revision", "cluster_index"
            )
        )
        added = with_representative(
            incoming.rows.join(existing, BY_CLUSTER, "left_anti"), source
        ).drop("member_keyword")
        batches = stage(
            with_cluster_index(
                added.unionByName(existing.join(added, list(BATCH_KEY), "left_semi"))
            )
        )
        store.speed.replace_keywords(
            stage(as_state(store.speed.ahead_of_table(batches)))
        )
        feed.revise(batches, batch_id)

    run_stream(
        "snapshot_feed",
        pace.read(spark, source, "batch_clusters"),
        process_batch,
        store,
        pace,
    )
    clusters = with_member_distance(as_state(feed.read()))
    latest_versions = (
        feed.read().groupBy("keyword").agg(F.max("batch_version").alias("newest"))
    )
    return lookup_join(
        clusters, latest_versions, ["keyword"], spread_by=STATE_KEY
    ).select(
        *STATE_KEY,
        unpack("centre").alias("cluster_centroid"),
        "member_id",
        "distance",
        F.expr("batch_version = newest AS is_current"),
    )
