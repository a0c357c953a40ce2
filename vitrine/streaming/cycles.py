"""End-to-end jobs that run ingestion, the batch layer, the speed layer and gallery serving in sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.folders import glob_paths, touch
from vitrine.functions.codec import unpack
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.kernels.lloyd import KMeans
from vitrine.operators.joins import selective_left_join
from vitrine.operators.photos import Downloader
from vitrine.operators.pictures import Extractor
from vitrine.operators.points import image_points
from vitrine.plans.batch import run_batch
from vitrine.plans.serving import serve_gallery
from vitrine.schemas import LONG, STRING, struct_schema
from vitrine.sinks.image_table import get_latest_paths
from vitrine.sinks.speed_table import KEY_COLUMNS
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table, with_table_overrides
from vitrine.streaming.ingest import StatusIngestor
from vitrine.streaming.runner import Pace, run_stream
from vitrine.streaming.speed import SpeedLayer

__all__ = ["batch_speed_serve_cycle", "cold_start_gallery"]


def batch_speed_serve_cycle(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    k: int = 3,
) -> DataFrame:
    """Cluster the stored images, update the nearest members from the feature stream, and return the rows to serve.

    Each layer reads the previous layer's output. Every cycle publishes a new batch and replays all events
    against it, except that an interrupted cycle resumes with the batch it had already published.
    """
    store = Store(spark, out_dir)
    images = read_table(spark, source, "images")
    cycle_id = len(glob_paths(spark, store.path("cycles/finished-*")))
    batch_log = store.log(
        "cycles/batches", struct_schema(keyword=STRING, image_count=LONG)
    )
    if not batch_log.find(cycle_id):
        clusters = run_batch(image_points(images), store, KMeans(k=k))
        batch_log.write(clusters.select("keyword", "image_count").distinct(), cycle_id)
    speed_layer = SpeedLayer(
        store, with_table_overrides(source, batch_clusters=store.clusters)
    )
    state = speed_layer.follow_events(source, pace, reading=f"-cycle-{cycle_id}")
    touch(spark, store.path(f"cycles/finished-{cycle_id}"))

    image_counts = batch_log.read_latest()
    pending_paths = get_latest_paths(read_table(spark, source, "image_cells"))
    return (
        selective_left_join(
            state.drop("member"),
            images.selectExpr("id AS member_id", "image_path"),
            "member_id",
        )
        .join(
            pending_paths.selectExpr("id AS member_id", "image_path AS pending_path"),
            "member_id",
            "left",
        )
        .join(image_counts, "keyword")
        .withColumns(
            {
                "cluster_centroid": unpack("centre"),
                "image_path": F.coalesce("image_path", "pending_path"),
            }
        )
        .select(
            *KEY_COLUMNS,
            "image_count",
            "cluster_centroid",
            "member_id",
            "distance",
            "from_snapshot",
            "image_path",
        )
    )


def cold_start_gallery(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    k: int = 3,
    extractor: Extractor = block_colour_histogram,
    downloader: Downloader | None = None,
) -> DataFrame:
    """Bootstrap the system from a status archive: store the photos, extract features, cluster and publish the gallery.

    Photos may be JPEG, GIF, BMP or PNG. Returns the gallery with each cluster's size. All four tables and the
    ingestion checkpoint remain in ``out_dir``, so the streaming layer can take over without rereading the archive.
    """
    store = Store(spark, out_dir)
    pace = Pace(files_per_batch)
    ingestor = StatusIngestor(source, store, downloader, extractor)
    run_stream("intake", pace.read(spark, source, "statuses"), ingestor, store, pace)
    store.images.compact()
    clusters = run_batch(image_points(store.images.read()), store, KMeans(k=k))
    store.speed.load_due_batches(store.as_source())
    cluster_sizes = clusters.selectExpr(
        "keyword", "cluster_id - 1 AS cluster_index", "cardinality", "image_count"
    )
    return serve_gallery(spark, store.as_source(), store.root).join(
        cluster_sizes, KEY_COLUMNS
    )
