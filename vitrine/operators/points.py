"""Convert input tables to the *points* schema used by the vector operators: key, ``id`` and ``vector``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.codec import decode, decode_descriptor, get_descriptor_error
from vitrine.functions.point_lines import parse_point, remove_non_printable
from vitrine.functions.vectors import all_finite
from vitrine.operators.staging import stage, with_column_once
from vitrine.schemas import DESCRIPTOR_LENGTH, VECTOR


def image_points(images: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert images that have a keyword to points. The vector is null unless the features are a valid descriptor."""
    with_keyword = images.filter(F.col("keyword").isNotNull())
    return with_keyword.select(
        "keyword", "id", *extra_cols, decode_descriptor("features").alias("vector")
    )


def images_with_descriptors(images: DataFrame) -> DataFrame:
    """Return only the images with a valid descriptor, with or without a keyword."""
    decoded = with_column_once(
        images.filter(F.col("features").isNotNull()),
        "vector",
        decode_descriptor("features"),
    )
    return decoded.filter(F.col("vector").isNotNull()).select("keyword", "id", "vector")


def validate_images(images: DataFrame) -> DataFrame:
    """Add ``packed`` (the decoded bytes) and ``reason`` (why the image cannot be clustered, or null if valid)."""
    reason = F.coalesce(
        get_descriptor_error("features", "packed"),
        F.when(F.isnull("keyword"), "no_keyword"),
    )
    return with_column_once(
        with_column_once(images, "packed", decode("features")), "reason", reason
    )


def decode_images(images: DataFrame) -> DataFrame:
    """Stage the result of ``validate_images`` so that decoding runs once. Only invalid rows keep ``features``."""
    return stage(
        validate_images(images).withColumn(
            "features", F.when(F.col("reason").isNotNull(), F.col("features"))
        )
    )


def feature_error_reason() -> Column:
    """Return the reason an event's features are not a valid descriptor, or null if they are valid."""
    return (
        F.when(F.isnull("features"), "missing")
        .when(F.array_size("features") != DESCRIPTOR_LENGTH, "wrong_dimension")
        .when(~all_finite("features"), "not_finite")
    )


def event_error_reason() -> Column:
    """Return the reason a feature event cannot be assigned to a cluster, or null if it is valid."""
    return feature_error_reason().when(F.isnull("keyword"), "no_keyword")


def event_points(events: DataFrame) -> DataFrame:
    """Convert valid feature events to points, keeping ``emitted_at``."""
    return events.filter(event_error_reason().isNull()).select(
        "keyword", "id", "emitted_at", F.col("features").alias("vector")
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the feature events that fail validation, with a ``reason`` column."""
    return events.withColumn("reason", event_error_reason()).filter(
        F.col("reason").isNotNull()
    )


def line_points(lines: DataFrame, dimension: int = 2) -> DataFrame:
    """Parse text lines into points, using the line number as ``id``.

    The vector is null unless the line is a point of the given dimension.
    """
    point = parse_point(remove_non_printable("line"))
    vector = F.when(F.array_size(point) == dimension, point)
    return lines.select(
        "file_name", F.col("line_no").alias("id"), "line", vector.alias("vector")
    )


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """Convert embeddings to double-precision points, dropping empty vectors and those with non-finite values."""
    points = embeddings.select(
        "label",
        F.col("vec_id").alias("id"),
        F.col("embedding").cast(VECTOR).alias("vector"),
    )
    return points.filter((F.array_size("vector") > 0) & all_finite("vector"))


def as_one_group(points: DataFrame) -> DataFrame:
    """Add a constant ``group`` key to all points. Unlike a plain literal, it still allows hash joins."""
    return with_column_once(points, "group", F.lit("all"))
