"""The speed layer: between batch runs, a streamed image replaces a cluster's member if it is nearer the centroid."""

import threading
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import unpack
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.operators.joins import semi_join
from vitrine.operators.members import (
    STATE_KEY,
    as_candidates,
    label_events,
    find_member_changes,
    update_nearest_members,
    with_member_distance,
)
from vitrine.operators.photos import Downloader
from vitrine.operators.pictures import Extractor
from vitrine.operators.points import event_points, invalid_events
from vitrine.operators.ranking import highest_per_key
from vitrine.operators.snapshots import (
    BATCH_KEY,
    current_clusters,
    read_recent_batches,
    with_cluster_index,
)
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    struct_schema,
)
from vitrine.session import run_concurrently
from vitrine.sinks.cluster_table import ClusterTable
from vitrine.sinks.speed_table import KEY_COLUMNS, latest_speed_rows
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, locate, read_table, with_table_overrides
from vitrine.streaming.ingest import StatusIngestor
from vitrine.streaming.runner import BatchHandler, Pace, run_streams

__all__ = [
    "stream_speed_clusters",
    "stream_resume_speed_state",
    "stream_member_changes",
    "speed_layer_end_to_end",
]

MEMBER_CHANGE_SCHEMA = struct_schema(
    keyword=STRING,
    batch_version=LONG,
    cluster_index=INT,
    squared_distance=DOUBLE,
    emitted_at=TIMESTAMP,
    id=STRING,
    previous_id=STRING,
)

# Callback that receives the state of a micro-batch's keywords, its labelled events, and its batch ID.
Observer = Callable[[DataFrame, DataFrame, int], None]


class SpeedLayer:
    """Keeps the store's speed table up to date. That table is its only state, so it is safe to stop at any time.

    If ``source`` is set, newer batches are loaded from it before each micro-batch and while the stream is idle.
    After the initial load its clusters table is read incrementally: new commits for a store, or new files for
    a directory. The observer is called for each micro-batch before the speed table is updated.
    """

    def __init__(
        self, store: Store, source: Source | None, observer: Observer | None = None
    ):
        self.store = store
        self.source = source
        self.observe = observer
        # Load position in the clusters table: the last commit number loaded, or the set of loaded files.
        self._seen: int | set[str] | None = None
        self._writing = threading.RLock()

    def run(
        self, name: str, stream_df: DataFrame, handler: BatchHandler, pace: Pace
    ) -> None:
        """Run a stream whose handler calls ``absorb``."""
        run_streams(
            {name: (stream_df, handler)},
            self.store,
            pace,
            each_interval=self.load_batches,
        )
        if self._seen is None:
            self.load_batches()

    def load_batches(self) -> None:
        if self.source is None:
            return
        with self._writing:
            position, new_clusters_df = self._look_for_batches()
            if new_clusters_df is not None:
                self.store.speed.load_arrivals(self.source, new_clusters_df)
            elif position != self._seen or position == set():
                self.store.speed.load_due_batches(self.source)
            else:
                return
            self.after_loading()
            self._seen = position

    def after_loading(self) -> None:
        """Hook called whenever new batches may have replaced rows in the speed table."""

    def absorb(self, events_df: DataFrame, batch_id: int) -> None:
        with self._writing:
            self.load_batches()
            self.offer(events_df, batch_id)

    def offer(self, events_df: DataFrame, batch_id: int | None = None) -> None:
        """Evaluate event points as candidate cluster members, and write all clusters of the affected keywords."""
        state = stage_with_stats(self.store.speed.state(events_df))
        if state.count:
            labelled_df = label_events(events_df, state.rows)
            if self.observe:
                labelled_df = stage(labelled_df)
                self.observe(state.rows, labelled_df, batch_id)
            self.store.speed.write_state(self.improved(state.rows, labelled_df))

    def improved(self, state_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
        return update_nearest_members(state_df, labelled_df)

    def follow_events(self, source: Source, pace: Pace, reading: str = "") -> DataFrame:
        """Process the feature event stream and return the resulting state with member distances.

        ``reading`` is a suffix for the stream name. A new suffix replays the stream from the first event.
        """

        def process_batch(events_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                lambda: self.store.set_aside_batch(
                    f"events{reading}", invalid_events(events_df), batch_id
                ),
                lambda: self.absorb(event_points(events_df), batch_id),
            )

        self.run(
            f"speed{reading}",
            pace.read(self.store.spark, source, "feature_events"),
            process_batch,
            pace,
        )
        return with_member_distance(self.store.speed.state())

    def _look_for_batches(self) -> tuple[int | set[str], DataFrame | None]:
        """Return the clusters table's latest position, and its new rows if any can be read incrementally."""
        spark = self.store.spark
        location = locate(self.source, "batch_clusters")
        if isinstance(location, ClusterTable):
            if not isinstance(self._seen, int):
                return location.log.next_number() - 1, None
            commits = location.log.commits(after=self._seen)
            return (
                (commits[-1].number, location.log.read(commits))
                if commits
                else (self._seen, None)
            )
        # A callable source may transform its files arbitrarily, so its table is checked in full each time.
        files = (
            set()
            if callable(location)
            else set(read_table(spark, self.source, "batch_clusters").inputFiles())
        )
        new_files = files - self._seen if self._seen else None
        return files, (
            spark.read.schema(TABLE_SCHEMAS["batch_clusters"]).parquet(
                *map(unquote, new_files)
            )
            if new_files
            else None
        )


def stream_speed_clusters(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load each keyword's latest batch and update its cluster members from the feature stream."""
    state_df = SpeedLayer(Store(spark, out_dir), source).follow_events(source, pace)
    centroid = unpack("centre").alias("cluster_centroid")
    return state_df.select(
        *KEY_COLUMNS,
        "batch_version",
        centroid,
        "member_id",
        "distance",
        "from_snapshot",
    )


def stream_resume_speed_state(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Restore the state from a stopped layer's speed writes, then process the event backlog."""
    store = Store(spark, out_dir)
    if store.speed.is_empty():
        latest_df = latest_speed_rows(read_table(spark, source, "speed_writes"))
        store.speed.upsert_merged(
            highest_per_key(latest_df, ["keyword"], "batch_version")
        )
    state_df = SpeedLayer(store, source=None).follow_events(source, pace)
    return state_df.selectExpr(
        *KEY_COLUMNS,
        "batch_version",
        "member_id",
        "distance",
        "NOT from_snapshot AS replaced",
    )


def stream_member_changes(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Run the speed layer and record in ``member_changes`` each event that became a member, by event time.

    A late event can invalidate later entries, so each affected keyword's entries are rewritten as a new revision.
    The entries are seeded with the batch's original members, which are excluded from the result.
    """
    store = Store(spark, out_dir)
    change_feed = store.stream_table(
        "member_changes",
        MEMBER_CHANGE_SCHEMA,
        [*STATE_KEY, "emitted_at", "id"],
        replace_by=BATCH_KEY,
    )

    def update_change_feed(
        state_df: DataFrame, labelled_df: DataFrame, batch_id: int
    ) -> None:
        existing_df = semi_join(
            change_feed.read_matching(state_df), state_df, BATCH_KEY
        ).drop("previous_id", "revision")
        candidates_df = (
            as_candidates(state_df)
            .unionByName(existing_df)
            .unionByName(labelled_df.drop("vector"))
        )
        change_feed.revise(find_member_changes(candidates_df), batch_id)

    SpeedLayer(store, source, update_change_feed).follow_events(source, pace)
    changes_df = change_feed.read().filter(F.col("emitted_at").isNotNull())
    return changes_df.selectExpr(
        "id",
        *KEY_COLUMNS,
        "emitted_at",
        "sqrt(squared_distance) AS distance",
        "previous_id",
    )


def speed_layer_end_to_end(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    keywords: Sequence[str] | None = None,
    extractor: Extractor = block_colour_histogram,
    downloader: Downloader | None = None,
    formats: Sequence[str] = ("png",),
) -> DataFrame:
    """Run the full streaming pipeline, from statuses to the speed table, and return a summary per keyword.

    ``keywords`` overrides the source's tracked keywords table. Features are extracted from images in the given
    ``formats``; include jpeg, gif and bmp as well for a typical photo feed.
    """
    if keywords is not None:
        keywords_df = spark.createDataFrame(
            [(keyword,) for keyword in set(keywords)], TABLE_SCHEMAS["tracked_keywords"]
        )
        source = with_table_overrides(source, tracked_keywords=lambda: keywords_df)
    store = Store(spark, out_dir)
    layer = SpeedLayer(store, source)
    ingestor = StatusIngestor(
        source, store, downloader, extractor, formats, layer.absorb
    )
    layer.run("intake", pace.read(spark, source, "statuses"), ingestor, pace)

    image_counts_df = (
        ingestor.ledger.read()
        .groupBy("keyword")
        .agg(
            F.count("*").alias("images_added"),
            F.count_if("is_described").alias("images_described"),
        )
    )
    member = F.struct(
        "cluster_index",
        F.coalesce("cluster_nearest_member_id", "nearest_point").alias("id"),
    )
    members_df = (
        with_cluster_index(current_clusters(read_recent_batches(spark, source)))
        .join(store.speed.read(), [*KEY_COLUMNS, "batch_version"], "left")
        .groupBy("keyword")
        .agg(F.sort_array(F.collect_list(member))["id"].alias("member_ids"))
    )
    return (
        read_table(spark, source, "tracked_keywords")
        .join(image_counts_df, "keyword", "left")
        .join(members_df, "keyword", "left")
        .fillna(0)
        .withColumn("member_ids", F.coalesce("member_ids", F.array()))
        .selectExpr(
            "keyword",
            "images_added",
            "images_described",
            "array_size(member_ids) AS speed_rows",
            "member_ids",
        )
    )
