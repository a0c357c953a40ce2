"""Import a folder of photo files into a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.codec import encode, unpack
from vitrine.functions.text import image_id, extract_path_keyword
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.operators.joins import lookup_join
from vitrine.operators.nearest import assign
from vitrine.operators.pictures import (
    PHOTO_SCHEMA,
    Extractor,
    extract_photo_descriptors,
)
from vitrine.operators.snapshots import current_centres, read_recent_batches
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import LONG, STRING, struct_schema
from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sinks.upserts import StreamTable
from vitrine.sources.files import PictureFolder
from vitrine.sources.tables import Source, lookup_rows, locate, read_table

__all__ = ["import_photo_folder"]

IMPORTED_PHOTO_SCHEMA = StructType(
    [*struct_schema(file_path=STRING, version=LONG), *PHOTO_SCHEMA]
)


def import_photo_folder(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    extractor: Extractor = block_colour_histogram,
) -> DataFrame:
    """Extract descriptors from JPEG, GIF, BMP and PNG photos, store them, and assign each to a cluster of its keyword.

    Returns one row per file in ``photo_files``. The format is detected from the content, and the keyword comes from
    the folder. Files that cannot be decoded or have no keyword are quarantined. Cluster assignments for the rest are
    upserted into ``assignments``.

    Later runs decode and store only new or changed files, so they must use the same extractor. They assign only
    those files and the photos whose keyword has new centres. For an ``PictureFolder``, changes are detected from file
    size and modification time, so unchanged files are never opened.
    """
    store = Store(spark, out_dir)
    location = locate(source, "photo_files")
    import_table = store.stream_table(
        "imported_photos", IMPORTED_PHOTO_SCHEMA, ["file_path"]
    )
    if isinstance(location, PictureFolder):
        version = F.xxhash64("modified_at", F.octet_length("content").cast(LONG))
        listing = location.manifest.select(
            "file_path", F.xxhash64("modified_at", "size").alias("version")
        )
    else:
        version = F.xxhash64("content")
        listing = read_table(spark, source, "photo_files").select(
            "file_path", version.alias("version")
        )

    if import_table.is_empty():
        _import_files(
            read_table(spark, source, "photo_files").withColumn("version", version),
            extractor,
            store,
            import_table,
        )
    elif (
        changed := stage_with_stats(
            listing.subtract(import_table.read().select(listing.columns))
        )
    ).count:
        files = lookup_rows(spark, source, "photo_files", changed)
        _import_files(
            files.withColumn("version", version), extractor, store, import_table
        )

    photos = as_images(
        import_table.read().join(listing.select("file_path"), "file_path", "left_semi")
    )
    run_concurrently(
        lambda: store.set_aside(
            "photos", photos.select("file_path", "reason").dropna()
        ),
        lambda: _assign_outdated(
            photos,
            current_centres(read_recent_batches(spark, source)),
            store,
            import_table,
        ),
    )
    return photos.join(
        store.assignments.read().select("id", "cluster_id"), "id", "left"
    ).select(
        "file_path",
        "keyword",
        "format",
        "width",
        "height",
        unpack("vector").alias("features"),
        "cluster_id",
    )


def as_images(photos: DataFrame) -> DataFrame:
    """Add ``keyword``, ``id`` and a rejection ``reason`` (null if valid) to photo descriptor rows."""
    reason = F.when(F.isnull("format"), "undecodable").when(
        F.isnull("keyword"), "no_keyword"
    )
    with_keyword = photos.withColumn("keyword", extract_path_keyword("file_path"))
    return with_keyword.withColumns(
        {"id": image_id("keyword", "file_path"), "reason": reason}
    )


def register(photos: DataFrame, files: DataFrame, store: Store) -> None:
    """Upsert photos, one per id, as of ``modified_at``. Files are written second so they never appear orphaned."""
    images = photos.withColumns(
        {"image_path": F.col("file_path"), "features": encode("vector")}
    )
    store.images.set_columns(images, "modified_at")
    store.files.upsert(files)


def _import_files(
    files: DataFrame, extractor: Extractor, store: Store, import_table: StreamTable
) -> None:
    """Decode and store photos. The import table is updated last, so an interrupted run can safely be retried."""
    now = F.current_timestamp()
    photos = stage(
        as_images(extract_photo_descriptors(files, extractor)).withColumn(
            "modified_at", now
        )
    )
    valid_photos = photos.filter(F.isnull("reason"))
    register(valid_photos, valid_photos, store)
    if not import_table.is_empty():
        store.images.set_features(
            photos.filter(F.isnull("vector")).withColumn("features", encode("vector")),
            now,
        )
    import_table.revise(photos, import_table.log.next_number())


def _assign_outdated(
    photos: DataFrame, centres: DataFrame, store: Store, import_table: StreamTable
) -> None:
    """Assign photos whose file version or centres don't match the stored ``basis`` hash, reading only their vectors."""
    centres = stage(centres)
    batch_hashes = centres.groupBy("keyword").agg(
        F.expr("bit_xor(xxhash64(batch_version, cluster_id, centre)) AS batch")
    )
    basis_hash = F.when(
        F.isnull("reason") & F.col("batch").isNotNull(), F.xxhash64("version", "batch")
    )
    expected = lookup_join(
        photos.drop("vector"), batch_hashes, ["keyword"], "left", spread_by=["id"]
    )
    stored = store.assignments.read().selectExpr(
        "id", "basis AS stored", "true AS is_stored"
    )
    compared = expected.select("file_path", "id", basis_hash.alias("basis")).join(
        stored, "id", "left"
    )
    outdated = stage_with_stats(
        compared.filter("if(basis IS NULL, is_stored, NOT basis <=> stored)")
    )
    if outdated.count:
        points = as_images(import_table.read_matching(outdated)).select(
            "keyword", "id", "vector"
        )
        versioned_centres = centres.withColumn(
            "cluster_id", F.struct("cluster_id", "batch_version")
        )
        assigned = assign(points, versioned_centres).selectExpr(
            "keyword",
            "id",
            "cluster_id.*",
            "cluster_index",
            "sqrt(squared_distance) AS distance",
        )
        store.assignments.assign_some(outdated.rows.join(assigned, "id", "left"))
