"""Update cluster centres incrementally from daily feature events, without reading the stored images."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import pack, unpack
from vitrine.functions.times import utc_day
from vitrine.functions.vectors import divide, squared_distance
from vitrine.operators.nearest import assign
from vitrine.operators.points import event_points
from vitrine.operators.snapshots import current_centres, read_recent_batches
from vitrine.operators.staging import stage_with_stats
from vitrine.operators.vector_sums import sum_vectors
from vitrine.schemas import BINARY, INT, LONG, STRING, struct_schema
from vitrine.session import new_temp_path
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table

__all__ = ["incremental_centre_updates"]

CLUSTER_KEY = ["keyword", "cluster_id"]
# ``vector`` is the sum of the initial centre and the cluster's events, so division rounding errors do not accumulate.
DAILY_STATE_SCHEMA = struct_schema(
    keyword=STRING, cluster_id=INT, event_count=LONG, vector=BINARY, centre=BINARY
)


def incremental_centre_updates(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Update each current centre to the mean of its initial value and assigned events, one UTC day at a time.

    Each day's state is checkpointed under a digest of the initial centres and all events so far. Later runs
    reuse these checkpoints and recompute only from the first day with a late-arriving event.
    """
    store = Store(spark, out_dir)
    initial = stage_with_stats(
        current_centres(read_recent_batches(spark, source)),
        digest=F.expr("bit_xor(xxhash64(*))"),
    )
    state = initial.rows.selectExpr(
        *CLUSTER_KEY, "0L AS event_count", "centre AS vector", "centre"
    )

    events = event_points(read_table(spark, source, "feature_events")).withColumn(
        "day", utc_day("emitted_at")
    )
    daily_digests = (
        events.groupBy("day").agg(F.expr("bit_xor(DISTINCT xxhash64(id))")).collect()
    )
    running_hash = hashlib.sha256(str(initial.figures["digest"]).encode())
    partitioned_events = None
    for day, digest in sorted(daily_digests):
        running_hash.update(f"{day} {digest}".encode())
        checkpoint = store.log(
            f"daily_centres/{day}-{running_hash.hexdigest()[:12]}", DAILY_STATE_SCHEMA
        )
        if not checkpoint.commits():
            partitioned_events = partitioned_events or _partition_by_day(
                events.filter(F.col("day") >= day)
            )
            checkpoint.write(
                _learn(state, partitioned_events.filter(F.col("day") == day))
            )
        state = checkpoint.read_latest()

    shift = F.sqrt(squared_distance("centre", "start"))
    return state.join(
        initial.rows.withColumnRenamed("centre", "start"), CLUSTER_KEY
    ).select(
        *CLUSTER_KEY,
        "event_count",
        unpack("centre").alias("cluster_center"),
        shift.alias("shift"),
    )


def _partition_by_day(events: DataFrame) -> DataFrame:
    """Deduplicate events into a temporary table partitioned by day, so each daily pass reads only one partition."""
    spark = events.sparkSession
    temp_path = new_temp_path(events.sparkSession)
    packed_events = events.select(
        "keyword", "id", pack("vector").alias("vector"), "day"
    )
    packed_events.distinct().write.partitionBy("day").parquet(temp_path)
    return spark.read.schema(packed_events.schema).parquet(temp_path)


def _learn(state: DataFrame, events: DataFrame) -> DataFrame:
    assigned = assign(events, state, keep_vector=True).selectExpr(
        *CLUSTER_KEY, "1L AS event_count", "vector"
    )
    sums = sum_vectors(state.drop("centre").unionByName(assigned), CLUSTER_KEY)
    return sums.withColumns(
        {
            "vector": pack("vector"),
            "centre": pack(divide("vector", F.col("event_count") + 1)),
        }
    )
