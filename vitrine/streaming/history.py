"""Streaming jobs that join each event to the batch version in effect at its event time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import pack
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.members import (
    STATE_KEY,
    label_events,
    update_nearest_members,
    with_member_distance,
)
from vitrine.operators.nearest import assign
from vitrine.operators.points import event_error_reason, event_points
from vitrine.operators.snapshots import (
    BATCH_KEY,
    to_centres,
    current_clusters,
    snapshot_state,
    with_effective_batch,
)
from vitrine.operators.staging import StagedTable, stage_with_stats, stage
from vitrine.schemas import (
    BINARY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    struct_schema,
)
from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sinks.upserts import DatePartitionedTable, UpsertTable
from vitrine.sources.tables import Source, read_table
from vitrine.streaming.runner import Pace, deduplicate_stream, run_stream

__all__ = ["stream_assign_events", "stream_snapshot_override"]

OUTCOME_SCHEMA = struct_schema(
    id=STRING,
    keyword=STRING,
    outcome=STRING,
    batch_version=LONG,
    cluster_index=INT,
    distance=DOUBLE,
)
EVENT_SCHEMA = struct_schema(
    keyword=STRING, id=STRING, emitted_at=TIMESTAMP, emitted_ms=LONG, vector=BINARY
)
LATEST_VERSION_SCHEMA = struct_schema(keyword=STRING, newest=LONG)
STATE_SCHEMA = struct_schema(
    keyword=STRING,
    batch_version=LONG,
    cluster_index=INT,
    centre=BINARY,
    member_id=STRING,
    member=BINARY,
    member_emitted_at=TIMESTAMP,
    event_count=LONG,
)


def stream_assign_events(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Write each event's cluster to ``event_assignments``, and quarantine events that are invalid or have no batch."""
    store = Store(spark, out_dir)
    assignments = store.stream_output("event_assignments", OUTCOME_SCHEMA)

    def assign_batch(events: DataFrame, batch_id: int) -> None:
        batches = read_table(spark, source, "batch_clusters")
        outcome = F.when(F.col("reason").isNotNull(), "invalid").when(
            F.isnull("batch_version"), "no_snapshot"
        )
        versioned_events = with_effective_batch(stage(events), batches).withColumn(
            "outcome", outcome.otherwise("assigned")
        )
        rejected = versioned_events.filter("outcome != 'assigned'").select(
            "id", "keyword", "emitted_at", "outcome", "reason"
        )
        store.set_aside_batch("event_assignments", rejected, batch_id)
        points = versioned_events.filter("outcome = 'assigned'").withColumnRenamed(
            "features", "vector"
        )
        assigned = assign(
            points, to_centres(semi_join(batches, points, BATCH_KEY)), BATCH_KEY
        )
        assignments.append(
            assigned.withColumn("distance", F.sqrt("squared_distance")).to(
                OUTCOME_SCHEMA
            ),
            batch_id,
        )

    events = pace.read(spark, source, "feature_events").withColumn(
        "reason", event_error_reason()
    )
    run_stream(
        "event_assignments", deduplicate_stream(events, "id"), assign_batch, store, pace
    )
    return assignments.read().union(
        store.rejected("event_assignments", OUTCOME_SCHEMA).read()
    )


def stream_snapshot_override(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream batches and events together: a batch replaces its keyword's state, and later events update that state.

    Returns the clusters of every batch after applying its events. The current clusters are in the speed table.
    """
    store = Store(spark, out_dir)
    history = BatchHistory(source, store)
    events = event_points(pace.read(spark, source, "feature_events")).withColumn(
        "vector", pack("vector")
    )
    stream = deduplicate_stream(events, "id").unionByName(
        pace.read(spark, source, "batch_clusters"), allowMissingColumns=True
    )
    run_stream("batch_history", stream, history, store, pace)

    states = with_member_distance(history.states.read())
    return lookup_join(
        states, history.newest.read(), ["keyword"], spread_by=STATE_KEY
    ).selectExpr(
        *STATE_KEY,
        "event_count",
        "member_id",
        "distance",
        "batch_version = newest AS is_current"
    )


class BatchHistory:
    """Maintains the cluster state of every batch from a stream of cluster rows and events that may be out of order.

    Events normally update the state incrementally. When a batch arrives late, events in its validity period must be
    reassigned from the previous batch, so events are logged and those of both batches are replayed. Events, batches
    and states are partitioned by day, and a micro-batch only reads back to the batch in effect at its earliest row.
    """

    def __init__(self, source: Source, store: Store):
        self.source = source
        self.store = store
        cluster_key = [*BATCH_KEY, "cluster_id"]
        self.batches = store.dated_table(
            "history/batches",
            TABLE_SCHEMAS["batch_clusters"],
            cluster_key,
            "batch_version",
        )
        self.events = store.dated_table(
            "history/events", EVENT_SCHEMA, ["id"], "emitted_ms"
        )
        self.states = store.dated_table(
            "history/states", STATE_SCHEMA, STATE_KEY, "batch_version"
        )
        self.newest = UpsertTable(
            store.spark,
            store.path("history/newest"),
            LATEST_VERSION_SCHEMA,
            _get_latest_versions,
        )

    def __call__(self, micro_batch: DataFrame, batch_id: int) -> None:
        timestamped = micro_batch.withColumn("emitted_ms", F.unix_millis("emitted_at"))
        staged = stage_with_stats(timestamped, clusters=F.count("cluster_id"))
        if self.states.has(batch_id):
            return
        events = staged.rows.filter("id IS NOT NULL").select(EVENT_SCHEMA.names)
        clusters = (
            staged.rows.filter("id IS NULL")
            .select(TABLE_SCHEMAS["batch_clusters"].names)
            .distinct()
        )
        start_times = self._in_force_before(staged.rows)
        run_concurrently(
            lambda: self.events.revise(events, batch_id),
            lambda: self.batches.revise(clusters, batch_id),
            lambda: self.newest.upsert(
                clusters.withColumnRenamed("batch_version", "newest")
            ),
        )

        state = _read_since(self.states, start_times)
        if staged.figures["clusters"]:
            initial_state, replay_events = self._start_over(
                clusters, start_times, batch_id
            )
            state, events = self.states.merge(
                state.unionByName(initial_state)
            ), events.unionByName(replay_events)
        state = stage(state)

        labelled = stage(label_events(with_effective_batch(events, state), state))
        updated_state = stage(
            update_nearest_members(state, labelled)
            .join(labelled.groupBy(*STATE_KEY).count(), STATE_KEY, "left")
            .withColumn("event_count", F.expr("event_count + coalesce(count, 0)"))
        )
        self.store.speed.replace_keywords(current_clusters(updated_state))
        self.states.revise(updated_state, batch_id)

    def _in_force_before(self, micro_batch: DataFrame) -> StagedTable:
        """Return the start time (``since``) of the batch in effect before each keyword's earliest new row, if any.

        This is almost always the latest batch, so earlier versions are looked up only for keywords with late rows.
        """
        lookup_time = F.coalesce(
            "emitted_ms", F.try_subtract("batch_version", F.lit(1)), "batch_version"
        )
        earliest = micro_batch.groupBy("keyword").agg(
            F.min(lookup_time).alias("earliest")
        )
        is_late = F.col("newest") > F.col("earliest")
        joined = earliest.join(
            self.newest.read_matching(micro_batch), "keyword", "left"
        )
        keywords = stage_with_stats(joined, late=F.count_if(is_late))
        candidates = keywords.rows
        if keywords.figures["late"]:
            versions = self.batches.read_matching(
                candidates.filter(is_late)
            ).selectExpr("keyword", "batch_version AS newest")
            candidates = candidates.unionByName(
                lookup_join(versions, candidates.drop("newest"), ["keyword"])
            )
        return _starts(
            candidates,
            F.coalesce(F.max(F.when(~is_late, F.col("newest"))), F.min("earliest")),
        )

    def _start_over(
        self, clusters: DataFrame, start_times: StagedTable, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the initial state of the batches affected by new cluster rows, and the logged events to replay.

        The batch preceding a keyword's first new batch is affected only if some of its events must be reassigned.
        """
        batches = stage(_read_since(self.batches, start_times))
        first_new = _starts(clusters, F.min("batch_version"))
        reassigned = (
            _read_since(self.events, first_new, batch_id)
            .selectExpr("keyword", "true AS gives_up")
            .distinct()
        )
        versions = lookup_join(
            lookup_join(batches.select(*BATCH_KEY), first_new, ["keyword"]),
            reassigned,
            ["keyword"],
            "left",
        )
        previous_version = F.max(
            F.when(
                F.col("gives_up") & (F.col("batch_version") < F.col("since")),
                F.col("batch_version"),
            )
        )
        replay_starts = _starts(versions, F.coalesce(previous_version, F.min("since")))
        initial_state = snapshot_state(
            lookup_join(batches, replay_starts, ["keyword"]).filter(
                "batch_version >= since"
            ),
            self.source,
        )
        return (
            initial_state.withColumns(
                {"event_count": F.lit(0), "revision": F.lit(batch_id)}
            ),
            _read_since(self.events, replay_starts, batch_id).select(
                EVENT_SCHEMA.names
            ),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("keyword").agg(F.max("newest").alias("newest"))


def _starts(df: DataFrame, start_time: Column) -> StagedTable:
    return stage_with_stats(
        df.groupBy("keyword").agg(start_time.alias("since")), least=F.min("since")
    )


def _read_since(
    table: DatePartitionedTable,
    start_times: StagedTable,
    before_revision: int | None = None,
) -> DataFrame:
    """Read each keyword's rows from its start time onwards. The earliest start time is pushed down to the scan."""
    df = table.read_since(start_times.figures["least"], start_times, before_revision)
    return (
        lookup_join(df, start_times, ["keyword"])
        .filter(F.col(table.dated_by) >= F.col("since"))
        .drop("since")
    )
