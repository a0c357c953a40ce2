"""Streaming feature extraction and cluster assignment for photo files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import unpack
from vitrine.functions.text import image_id
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.operators.joins import lookup_join
from vitrine.operators.members import update_nearest_members
from vitrine.operators.nearest import assign
from vitrine.operators.pictures import Extractor, extract_photo_descriptors
from vitrine.operators.ranking import first_per_key
from vitrine.operators.snapshots import current_centres, read_recent_batches
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.plans.photo_import import as_images, register
from vitrine.schemas import BINARY, LONG, STRING, TIMESTAMP, struct_schema
from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, follow
from vitrine.streaming.runner import Pace
from vitrine.streaming.speed import SpeedLayer

__all__ = ["stream_photo_representatives"]

STREAMED_PHOTO_SCHEMA = struct_schema(
    keyword=STRING, file_path=STRING, modified_at=TIMESTAMP, vector=BINARY
)
OFFERED_BATCH_SCHEMA = struct_schema(keyword=STRING, batch_version=LONG, clusters=LONG)


def stream_photo_representatives(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    extractor: Extractor = block_colour_histogram,
) -> DataFrame:
    """Extract features from streamed JPEG, GIF, BMP and PNG photos and update each cluster's nearest member.

    Returns each valid photo with its cluster in the keyword's latest batch and an ``is_member`` flag. Distance ties
    go to the batch's original member, then the earliest photo, then the lowest file path.
    Photos are stored as images so the gallery can display them; files that cannot be decoded or have no keyword are
    quarantined. When a new batch arrives, all photos for its keyword are re-evaluated against it.
    """
    store = Store(spark, out_dir)
    layer = PhotoSpeedLayer(store, source, extractor)
    layer.run("photos", pace.read(spark, source, "photo_files"), layer.take_in, pace)

    photos = layer.photos.read().drop("revision")
    centres = stage(current_centres(read_recent_batches(spark, source)))
    assigned = assign(
        photos.withColumnRenamed("file_path", "id"), centres, keep_vector=True
    )
    unassigned = lookup_join(
        photos,
        centres.select("keyword").distinct(),
        ["keyword"],
        "left_anti",
        ["file_path"],
    )
    all_photos = assigned.withColumnRenamed("id", "file_path").unionByName(
        unassigned, allowMissingColumns=True
    )
    streamed_members = store.speed.state().filter(
        F.col("member_emitted_at").isNotNull()
    )
    members = streamed_members.selectExpr(
        "member_id", "cluster_index", "true AS is_member"
    )
    photos_with_ids = all_photos.withColumn(
        "member_id", image_id("keyword", "file_path")
    )
    return lookup_join(
        photos_with_ids, members, ["member_id", "cluster_index"], "left", ["file_path"]
    ).select(
        "file_path",
        "keyword",
        unpack("vector").alias("features"),
        "cluster_id",
        F.sqrt("squared_distance").alias("distance"),
        F.col("is_member").isNotNull().alias("is_member"),
    )


class PhotoSpeedLayer(SpeedLayer):
    """Speed layer for photo files. Every write is an upsert, so micro-batches can be replayed safely."""

    def __init__(self, store: Store, source: Source, extractor: Extractor):
        super().__init__(store, source)
        self.extractor = extractor
        self.photos = store.stream_table(
            "streamed_photos", STREAMED_PHOTO_SCHEMA, ["keyword", "file_path"]
        )
        self.offered = store.stream_table(
            "offered_batches", OFFERED_BATCH_SCHEMA, ["keyword"]
        )

    def take_in(self, files: DataFrame, batch_id: int) -> None:
        # Stage the file contents once. Only the write to the file table reads them again.
        descriptors, _ = run_concurrently(
            lambda: stage(as_images(extract_photo_descriptors(files, self.extractor))),
            self.load_batches,
        )
        valid_photos = descriptors.filter(F.isnull("reason"))
        latest_photos = stage(
            first_per_key(
                valid_photos.drop("content"),
                ["file_path"],
                [F.desc("modified_at"), "vector"],
            )
        )
        run_concurrently(
            lambda: self.store.set_aside_batch(
                "streamed_photos", descriptors["file_path", "reason"].dropna(), batch_id
            ),
            lambda: register(latest_photos, valid_photos, self.store),
            lambda: self.photos.revise(latest_photos, batch_id),
        )
        self.absorb(_to_events(latest_photos), batch_id)

    def after_loading(self) -> None:
        """Replay previously ingested photos against new or changed batches."""
        loaded_batches = (
            self.store.speed.read()
            .groupBy("keyword")
            .agg(F.max("batch_version"), F.count("*"))
        )
        pending = stage_with_stats(
            loaded_batches.toDF(*OFFERED_BATCH_SCHEMA.names).subtract(
                self.offered.read().select(OFFERED_BATCH_SCHEMA.names)
            )
        )
        if pending.count:
            if not self.photos.is_empty():
                self.offer(stage(_to_events(self.photos.read_matching(pending))))
            self.offered.revise(pending.rows, self.offered.log.next_number())

    def improved(self, state: DataFrame, labelled_events: DataFrame) -> DataFrame:
        """Update the nearest members, temporarily using image paths as member IDs so that ties break by path."""
        image_source = {"images": self.store.images}
        with_paths = follow(
            state,
            "member_id",
            image_source,
            "images",
            lambda df: df.select("member_id", "image_path"),
        )
        state_by_path = with_paths.withColumns(
            {"held_id": F.col("member_id"), "member_id": F.col("image_path")}
        )
        is_unchanged = F.col("member_id").eqNullSafe(F.col("image_path"))
        member_id = F.when(is_unchanged, F.col("held_id")).otherwise(
            image_id("keyword", "member_id")
        )
        return (
            update_nearest_members(state_by_path, labelled_events)
            .withColumn("member_id", member_id)
            .select(state.columns)
        )


def _to_events(photos: DataFrame) -> DataFrame:
    return photos.selectExpr(
        "keyword", "file_path AS id", "modified_at AS emitted_at", "vector"
    )
