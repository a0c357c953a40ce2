"""Jobs that extract descriptors from images, encode and decode them, and validate them before clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import (
    decode,
    decode_descriptor,
    encode,
    fingerprint,
    pack,
    unpack,
)
from vitrine.functions.vectors import divide
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.kernels.edge_colours import edge_colour_histogram
from vitrine.operators.nearest import assign
from vitrine.operators.pictures import (
    Extractor,
    extract_descriptors,
    extract_photo_descriptors,
    extract_stored_descriptors,
    with_shape,
)
from vitrine.operators.points import decode_images, embedding_points, image_points
from vitrine.operators.staging import stage, with_column_once
from vitrine.operators.vector_sums import sum_vectors
from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sources.files import read_image_folder
from vitrine.sources.tables import Source, read_table

__all__ = [
    "scan_image_files",
    "extract_colour_descriptors",
    "extract_edge_colour_descriptors",
    "backfill_missing_features",
    "import_feature_vectors",
    "export_feature_vectors",
    "check_vector_dimensions",
    "keyword_feature_profile",
]


def scan_image_files(spark: SparkSession, source: Source) -> DataFrame:
    """Report each stored file's size and digest, whether it is a decodable image, and if so its shape."""
    files = read_table(spark, source, "image_files").selectExpr(
        "file_path",
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
        "content",
    )
    return with_shape(files).selectExpr(
        "* EXCEPT (shape)", "shape IS NOT NULL AS decodable", "shape.*"
    )


def scan_picture_folder(spark: SparkSession, path: str) -> DataFrame:
    """Run ``scan_image_files`` on a directory of image files."""
    return scan_image_files(
        spark, {"image_files": lambda: read_image_folder(spark, path)}
    )


def extract_colour_descriptors(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    extractor: Extractor = block_colour_histogram,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Extract a descriptor from every stored image, using the block colour histogram by default.

    Undecodable files are counted and quarantined. Only plain 8-bit PNGs are accepted unless ``formats`` is set.
    """
    store = Store(spark, out_dir)
    files = read_table(spark, source, "image_files")
    descriptors = store.publish(
        "descriptors",
        extract_descriptors(files.select("file_path", "content"), extractor, formats),
    )
    store.set_aside(
        "pictures",
        descriptors.filter(F.isnull("vector")).selectExpr(
            "file_path", "'undecodable' AS reason"
        ),
    )
    return descriptors.filter(F.col("vector").isNotNull()).select(
        "file_path", unpack("vector").alias("features")
    )


def extract_edge_colour_descriptors(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the 144-bin colour and edge directivity descriptor (CEDD) from every stored image."""
    return extract_colour_descriptors(
        spark, source, out_dir, edge_colour_histogram, formats
    )


def extract_folder_descriptors(
    spark: SparkSession, path: str, extractor: Extractor = block_colour_histogram
) -> DataFrame:
    """Extract descriptors from the JPEG, GIF, BMP and PNG images in a directory, without storing anything."""
    descriptors = extract_photo_descriptors(
        read_image_folder(spark, path), extractor
    ).dropna(subset="vector")
    return descriptors.select("file_path", unpack("vector").alias("features"))


def backfill_missing_features(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    extractor: Extractor = block_colour_histogram,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill features from the image files, updating only images that have no valid descriptor.

    The source's rows are first imported into the store's image table. Only plain 8-bit PNGs are
    accepted unless ``formats`` is set.
    """
    store = Store(spark, out_dir)
    images = read_table(spark, source, "images")
    validated = with_column_once(
        images, "is_sound", decode_descriptor("features").isNotNull()
    )
    to_backfill = validated.filter(~F.col("is_sound")).select(
        "id", "image_path", "updated_at"
    )
    descriptors = extract_stored_descriptors(to_backfill, source, extractor, formats)

    store.images.take_in(images)
    updates = descriptors.filter(F.isnull("reason")).select(
        "id", "updated_at", encode("vector").alias("features")
    )
    store.images.set_columns(
        updates, F.greatest(F.current_timestamp(), F.col("updated_at"))
    )
    outcome = F.coalesce("reason", F.lit("filled"))
    return descriptors.select(
        "id", outcome.alias("outcome"), unpack("vector").alias("features")
    )


def import_feature_vectors(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Decode the image table into the typed ``features`` table and quarantine invalid rows with their outcome."""
    store = Store(spark, out_dir)
    size = F.octet_length("packed")
    validated = decode_images(read_table(spark, source, "images")).withColumns(
        {
            "outcome": F.coalesce("reason", F.lit("ok")),
            "dimension": F.when(size % 8 == 0, (size / 8).cast("int")),
        }
    )
    columns = ["id", "keyword", "outcome", "dimension"]
    accepted = validated.filter(F.isnull("reason")).select(
        *columns, unpack("packed").alias("features")
    )
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        *columns, F.col("features").alias("encoded")
    )
    published, quarantined = run_concurrently(
        lambda: store.publish("features", accepted),
        lambda: store.set_aside("features", rejected),
    )
    return published.unionByName(quarantined.drop("encoded"), allowMissingColumns=True)


def export_feature_vectors(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Encode external embeddings in the image table's format and write them to ``encoded_features``."""
    encoded = embedding_points(read_table(spark, source, "embeddings")).select(
        F.col("id").alias("vec_id"),
        F.array_size("vector").alias("dimension"),
        encode(pack("vector")).alias("features"),
    )
    return Store(spark, out_dir).publish("encoded_features", encoded)


def check_vector_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Count dimension mismatches per keyword, using the vector with the lowest id as the reference."""
    images = read_table(spark, source, "images").dropna(subset=["keyword", "features"])
    counts_by_length = (
        with_column_once(images, "bytes", F.octet_length(decode("features")))
        .filter("bytes > 0 AND bytes % 8 = 0")
        .groupBy("keyword", F.expr("int(bytes / 8) AS length"))
        .agg(F.count("*").alias("vectors"), F.min("id").alias("first_id"))
    )
    return counts_by_length.groupBy("keyword").agg(
        F.sum("vectors").alias("vector_count"),
        F.min_by("length", "first_id").alias("dimension"),
        F.min("length").alias("min_dimension"),
        F.max("length").alias("max_dimension"),
        (F.sum("vectors") - F.min_by("vectors", "first_id")).alias("mismatches"),
    )


def keyword_feature_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each keyword's images: valid and distinct vector counts, mean vector and scatter.

    Scatter (the sum of squared distances to the mean) is computed in a second pass, which avoids
    losing precision by subtracting two large sums.
    """
    points = image_points(read_table(spark, source, "images"))
    sums = sum_vectors(
        points.selectExpr("keyword", "1L AS usable_count", "vector"), ["keyword"]
    )
    means = stage(
        sums.withColumn("mean_vector", divide("vector", F.col("usable_count"))).drop(
            "vector"
        )
    )
    centres = means.select(
        "keyword", F.lit(1).alias("cluster_id"), pack("mean_vector").alias("centre")
    )
    scatter_stats = (
        assign(points.withColumn("digest", fingerprint("vector")), centres)
        .groupBy("keyword")
        .agg(
            F.count_distinct("digest").alias("distinct_vectors"),
            F.sum("squared_distance").alias("scatter"),
        )
        .withColumn(
            "scatter",
            F.when(F.col("distinct_vectors") == 1, 0.0).otherwise(F.col("scatter")),
        )
    )
    return (
        points.groupBy("keyword")
        .agg(F.count("*").alias("image_count"))
        .join(means, "keyword", "left")
        .join(scatter_stats, "keyword", "left")
        .fillna(0, ["usable_count", "distinct_vectors"])
        .select(
            "keyword",
            "image_count",
            "usable_count",
            "distinct_vectors",
            "mean_vector",
            "scatter",
        )
    )
