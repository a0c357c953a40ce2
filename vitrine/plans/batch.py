"""The batch layer: cluster each keyword's images and publish the centres with their nearest images."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import decode_descriptor, encode, unpack
from vitrine.functions.text import image_id, extract_path_keyword
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.kernels.lloyd import DEFAULT_FACTOR, KMeans
from vitrine.operators import kmeans
from vitrine.operators.joins import semi_join
from vitrine.operators.nearest import assign
from vitrine.operators.pictures import Extractor, extract_descriptors
from vitrine.operators.points import decode_images, image_points
from vitrine.operators.snapshots import current_centres
from vitrine.operators.staging import stage
from vitrine.session import run_concurrently
from vitrine.sinks.image_table import (
    compute_row_changes,
    pivot_cells_to_timestamped_rows,
    add_write_timestamps,
)
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table

__all__ = [
    "batch_cluster_images",
    "batch_recluster_warm_start",
    "recluster_changed_keywords",
    "rebuild_from_image_files",
]

logger = logging.getLogger(__name__)


def batch_cluster_images(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster every keyword's images from scratch and publish the result as a new batch.

    Images with no features yet are skipped, other invalid images are quarantined with a reason, and cluster
    assignments are written to ``assignments``. An interrupted job resumes from its saved centres when rerun.
    """
    store = Store(spark, out_dir)
    images = read_table(spark, source, "images")
    validated = decode_images(images.filter(F.col("features").isNotNull()))
    points = validated.filter(F.isnull("reason")).selectExpr(
        "keyword", "id", "packed AS vector"
    )
    clusters, _ = run_concurrently(
        lambda: run_batch(points, store, KMeans(k=k, seed=seed), with_assignments=True),
        lambda: store.set_aside(
            "images", validated.filter(F.col("reason").isNotNull()).drop("packed")
        ),
    )
    return clusters.select(
        "keyword",
        "cluster_id",
        "cluster_center",
        "nearest_point",
        "cardinality",
        "image_count",
    )


def batch_recluster_warm_start(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    factor: float = DEFAULT_FACTOR,
) -> DataFrame:
    """Recluster the current images, starting from each keyword's latest centres, and publish a new batch.

    Cluster ids are preserved. An empty cluster is reseeded by weighted sampling at ``factor`` of the total
    weight. The source's batches are first imported into the store's clusters table, so keywords without
    valid images keep their latest batch.
    """
    store = Store(spark, out_dir)
    store.clusters.take_in(read_table(spark, source, "batch_clusters"))
    return run_batch(
        image_points(read_table(spark, source, "images")),
        store,
        KMeans(factors=(factor,), apply_last_move=True),
        start=current_centres(store.clusters.read()),
    ).select(
        "keyword",
        "cluster_id",
        "cluster_center",
        "cardinality",
        "nearest_distance",
        "nearest_point",
    )


def recluster_changed_keywords(
    spark: SparkSession, source: Source, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Upsert the pending cells, then recluster only the keywords with added, removed or updated images."""
    store = Store(spark, out_dir)
    images = read_table(spark, source, "images")
    updates = stage(
        pivot_cells_to_timestamped_rows(read_table(spark, source, "image_cells"))
    )
    store.images.take_in(images)
    store.images.upsert_merged(updates)

    changed_rows = compute_row_changes(images, updates).filter(
        "NOT (keyword <=> before.keyword AND features <=> before.features)"
    )
    keyword_exprs = [
        F.when(
            decode_descriptor(f"{prefix}features").isNotNull(),
            F.col(f"{prefix}keyword"),
        )
        for prefix in ("before.", "")
    ]
    changed_keywords = changed_rows.select(
        F.explode(F.array(*keyword_exprs)).alias("keyword")
    )

    points = semi_join(image_points(store.images.read()), changed_keywords, ["keyword"])
    clusters = run_batch(points, store, KMeans(k=k))
    return clusters.select(
        "keyword",
        "cluster_id",
        "image_count",
        "cardinality",
        "cluster_center",
        "nearest_point",
    )


def rebuild_from_image_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    extractor: Extractor = block_colour_histogram,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the image table and publish a new batch using only the image files.

    Intended for use after losing the tables or changing the extractor, so it overwrites the store's image table.
    An image's keyword is its directory name. Only plain 8-bit PNGs are accepted unless ``formats`` is set.
    """
    store = Store(spark, out_dir)
    files = read_table(spark, source, "image_files").withColumn(
        "keyword", extract_path_keyword("file_path")
    )
    files = files.filter(F.col("keyword").isNotNull()).withColumn(
        "id", image_id("keyword", "file_path")
    )
    descriptors = stage(extract_descriptors(files, extractor, formats))
    store.set_aside(
        "pictures",
        descriptors.filter(F.isnull("vector")).selectExpr(
            "file_path", "'undecodable' AS reason"
        ),
    )

    valid_images = descriptors.filter(F.col("vector").isNotNull())
    image_rows = valid_images.withColumns(
        {"image_path": F.col("file_path"), "features": encode("vector")}
    )
    store.images.replace_all(add_write_timestamps(image_rows, F.current_timestamp()))

    paths = valid_images.selectExpr("id AS nearest_point", "file_path AS nearest_path")
    return (
        run_batch(valid_images, store, KMeans(k=k))
        .join(paths, "nearest_point")
        .select(
            "keyword",
            "cluster_id",
            "image_count",
            "cardinality",
            "cluster_center",
            "nearest_path",
        )
    )


def run_batch(
    points: DataFrame,
    store: Store,
    settings: KMeans,
    start: DataFrame | None = None,
    with_assignments: bool = False,
) -> DataFrame:
    """Cluster image points by keyword, publish the batch as the final write, and return its clusters."""
    progress_dir = store.progress_dir(store.clusters.log, settings)
    clusters = kmeans.explode_clusters(
        kmeans.fit(points, "keyword", settings, start, progress_dir)
    )
    version = store.clusters.next_version()
    if with_assignments:
        assigned = assign(points, clusters).withColumn(
            "distance", F.sqrt("squared_distance")
        )
        store.assignments.assign_all(
            assigned.withColumn("batch_version", F.lit(version))
        )
    store.clusters.publish(clusters, version)
    logger.info("published batch %d in %s", version, store.clusters.log.path)
    return clusters.select(
        "keyword",
        "cluster_id",
        "cardinality",
        unpack("centre").alias("cluster_center"),
        F.col("nearest_id").alias("nearest_point"),
        F.sqrt("nearest_squared").alias("nearest_distance"),
        F.col("point_count").alias("image_count"),
    )
