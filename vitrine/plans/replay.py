"""Point-in-time replay of batches, streamed images and requests to reconstruct the serving history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.members import (
    STATE_KEY,
    as_candidates,
    label_events,
    find_member_changes,
)
from vitrine.operators.points import event_points
from vitrine.operators.ranking import as_of_join, first_per_key, highest_per_key
from vitrine.operators.snapshots import BATCH_KEY, snapshot_state, with_effective_batch
from vitrine.operators.staging import stage
from vitrine.plans.serving import first_value
from vitrine.schemas import INT, LONG, STRING, TIMESTAMP, struct_schema
from vitrine.session import run_concurrently
from vitrine.sinks.image_table import filter_data_cells
from vitrine.sinks.store import Store
from vitrine.sinks.upserts import StreamTable
from vitrine.sources.tables import Source, lookup_rows, read_table

__all__ = ["replay_serving_history"]

# Clusters without a member still get a row, so the table also records which batch was in effect.
SHOWN_MEMBERS_SCHEMA = struct_schema(
    keyword=STRING,
    batch_version=LONG,
    cluster_index=INT,
    shown_from=TIMESTAMP,
    member_id=STRING,
)
# Paths from the image table are valid from the start, represented by a null ``known_from``.
MEMBER_PATHS_SCHEMA = struct_schema(
    member_id=STRING, known_from=TIMESTAMP, image_path=STRING
)

# The largest absolute value, in epoch milliseconds, that a timestamp can hold.
MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1000


def replay_serving_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Reconstruct the live system's response to each image request.

    The effective batch, the member nearest to the centre given the events so far, and that member's path are all
    resolved as of the request time. The ``replayed_responses`` table also holds each response's bytes. The history
    is persisted in ``shown_members``, ``member_paths`` and the store's files, which ``picture_shown_at`` queries.
    """
    store = Store(spark, out_dir)
    batches = read_table(spark, source, "batch_clusters")
    members = stage(_build_shown_members(batches, source))
    paths = stage(_build_member_paths(members, source))
    files = stage(
        lookup_rows(
            spark, source, "image_files", paths.selectExpr("image_path AS file_path")
        )
    )

    def replay_requests() -> DataFrame:
        requests = read_table(spark, source, "image_requests").withColumnsRenamed(
            {"request_id": "id", "requested_at": "emitted_at"}
        )
        with_batch = with_effective_batch(requests, batches).withColumnsRenamed(
            {"id": "request_id", "emitted_at": "time"}
        )
        with_member = as_of_join(
            with_batch,
            members.withColumnRenamed("shown_from", "time"),
            STATE_KEY,
            "request_id",
        )
        with_path = as_of_join(
            with_member,
            paths.withColumnRenamed("known_from", "time"),
            ["member_id"],
            "request_id",
        )
        pictures = files.selectExpr(
            "file_path AS image_path", "sha2(content, 256) AS sha256", "content"
        )
        status = F.when(F.isnull("keyword") | F.isnull("cluster_index"), 400).when(
            F.isnull("sha256"), 404
        )
        responses = lookup_join(
            with_path, pictures, ["image_path"], "left", spread_by=["request_id"]
        ).select(
            "request_id",
            status.otherwise(200).alias("http_status"),
            "batch_version",
            "member_id",
            *pictures.columns
        )
        return store.publish("replayed_responses", responses).drop("content")

    def write_history() -> None:
        store.files.take_in({"image_files": lambda: files})
        for table, rows in (
            (_path_table(store), paths),
            (_member_table(store), members),
        ):
            table.revise(rows, table.log.next_number())

    return run_concurrently(replay_requests, write_history)[0]


def picture_shown_at(
    spark: SparkSession, out_dir: str, keyword: str, cluster_index: int, as_of: datetime
) -> bytes | None:
    """Return the image bytes served for a cluster at ``as_of``, or None. Uses a key lookup on each table."""
    store = Store(spark, out_dir)
    member_history = (
        _member_table(store)
        .read_matching([keyword])
        .filter(F.col("shown_from") <= as_of)
    )
    cluster_history = highest_per_key(
        member_history, ["keyword"], "batch_version"
    ).filter(F.col("cluster_index") == cluster_index)
    member_id = first_value(cluster_history.orderBy(F.desc("shown_from")), "member_id")
    path_history = (
        _path_table(store)
        .read_matching([member_id])
        .filter(F.coalesce(F.col("known_from") <= as_of, F.lit(True)))
    )
    path = first_value(path_history.orderBy(F.desc("known_from")), "image_path")
    return first_value(store.files.read_matching([path]), "content")


def _member_table(store: Store) -> StreamTable:
    return store.stream_table(
        "shown_members",
        SHOWN_MEMBERS_SCHEMA,
        [*STATE_KEY, "shown_from"],
        replace_by=BATCH_KEY,
    )


def _path_table(store: Store) -> StreamTable:
    return store.stream_table(
        "member_paths",
        MEMBER_PATHS_SCHEMA,
        ["member_id", "known_from"],
        replace_by=["member_id"],
    )


def _batch_start() -> Column:
    return F.timestamp_millis(
        F.greatest(
            F.least("batch_version", F.lit(MAX_TIMESTAMP_MILLIS)),
            F.lit(-MAX_TIMESTAMP_MILLIS),
        )
    )


def _build_shown_members(batches: DataFrame, source: Source) -> DataFrame:
    state = stage(snapshot_state(batches, source))
    events = with_effective_batch(
        event_points(read_table(batches.sparkSession, source, "feature_events")),
        batches,
    )
    changes = find_member_changes(
        as_candidates(state).unionByName(label_events(events, state).drop("vector"))
    )
    timestamped = changes.unionByName(
        state.select(STATE_KEY), allowMissingColumns=True
    ).withColumn("shown_from", F.coalesce("emitted_at", _batch_start()))
    nearest = first_per_key(
        timestamped, [*STATE_KEY, "shown_from"], [F.asc_nulls_last("squared_distance")]
    )
    return nearest.selectExpr(*STATE_KEY, "shown_from", "id AS member_id")


def _build_member_paths(members: DataFrame, source: Source) -> DataFrame:
    spark = members.sparkSession
    member_ids = members.selectExpr("member_id AS id").distinct()
    stored_paths = stage(
        lookup_rows(spark, source, "images", member_ids)
        .select("id", "image_path")
        .dropna()
    )
    cells = filter_data_cells(read_table(spark, source, "image_cells")).filter(
        F.col("qualifier") == "image_path"
    )
    pending_paths = (
        semi_join(
            cells.withColumnRenamed("row_key", "id"),
            member_ids.join(stored_paths, "id", "left_anti"),
            ["id"],
        )
        .groupBy("id", F.col("written_at").alias("known_from"))
        .agg(F.max("cell_value").alias("image_path"))
    )
    return pending_paths.unionByName(
        stored_paths, allowMissingColumns=True
    ).withColumnRenamed("id", "member_id")
