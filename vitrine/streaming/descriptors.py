"""Feature extraction: compute descriptors for registered downloads and write descriptors to the image table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import encode, pack, unpack
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.operators.pictures import Extractor, extract_stored_descriptors
from vitrine.operators.points import feature_error_reason
from vitrine.schemas import BINARY, STRING, TIMESTAMP, struct_schema
from vitrine.session import run_concurrently
from vitrine.sinks.image_table import (
    get_latest_paths,
    pivot_cells_to_timestamped_rows,
    add_write_timestamps,
)
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source
from vitrine.streaming.runner import Pace, run_stream, run_streams

__all__ = ["stream_describe_downloads", "stream_feature_writer"]

DESCRIPTOR_SCHEMA = struct_schema(
    id=STRING, written_at=TIMESTAMP, image_path=STRING, vector=BINARY
)


def stream_describe_downloads(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    extractor: Extractor = block_colour_histogram,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Extract features from each image file as its path cell arrives, and write them to the image table.

    Cells no newer than the one already processed are skipped. Missing and corrupt files are quarantined,
    which also clears any features extracted from an earlier path. Only plain 8-bit PNGs are accepted,
    unless ``formats`` is given.
    """
    store = Store(spark, out_dir)
    descriptor_table = store.stream_table("descriptions", DESCRIPTOR_SCHEMA, ["id"])

    def extract_features(cells: DataFrame, batch_id: int) -> None:
        paths = get_latest_paths(cells)
        processed = descriptor_table.read_matching(paths).selectExpr(
            "id", "struct(written_at, image_path) AS known"
        )
        new_paths = paths.join(processed, "id", "left").filter(
            "known IS NULL OR known < struct(written_at, image_path)"
        )
        descriptors = extract_stored_descriptors(
            new_paths.drop("known"), source, extractor, formats
        )
        features = descriptors.select("id", encode("vector").alias("features"))
        failed = descriptors.select("id", "image_path", "reason").dropna()
        run_concurrently(
            lambda: store.set_aside_batch("descriptions", failed, batch_id),
            lambda: store.images.set_features(features, F.current_timestamp()),
        )
        descriptor_table.revise(descriptors, batch_id)

    run_stream(
        "descriptions",
        pace.read(spark, source, "image_cells"),
        extract_features,
        store,
        pace,
    )
    valid_descriptors = descriptor_table.read().filter(F.col("vector").isNotNull())
    return valid_descriptors.select(
        "id", "image_path", unpack("vector").alias("features")
    )


def stream_feature_writer(
    spark: SparkSession, source: Source, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert two concurrent streams into the image table: keywords and paths from cells, and features from events."""
    store = Store(spark, out_dir)

    def write_downloads(cells: DataFrame, batch_id: int) -> None:
        store.images.upsert_merged(
            pivot_cells_to_timestamped_rows(cells, ["keyword", "image_path"])
        )

    def write_features(events: DataFrame, batch_id: int) -> None:
        validated = events.withColumn("reason", feature_error_reason())
        store.set_aside_batch(
            "feature_writes", validated.filter(F.col("reason").isNotNull()), batch_id
        )
        valid_events = validated.filter(F.isnull("reason")).select(
            "id", "emitted_at", encode(pack("features")).alias("features")
        )
        store.images.upsert(add_write_timestamps(valid_events, "emitted_at"))

    streams = {
        "download_writes": (pace.read(spark, source, "image_cells"), write_downloads),
        "feature_writes": (pace.read(spark, source, "feature_events"), write_features),
    }
    run_streams(streams, store, pace)
    return store.images.read().drop("updated_at")
