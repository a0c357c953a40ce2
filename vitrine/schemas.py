"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DESCRIPTOR_LENGTH = 144

BINARY = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(DOUBLE)


def struct_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MEDIA_LIST = ArrayType(struct_schema(type=STRING, url=STRING))

TABLE_SCHEMAS = {
    "tracked_keywords": struct_schema(keyword=STRING),
    "statuses": struct_schema(
        status_id=LONG,
        created_at=TIMESTAMP,
        text=STRING,
        extended_media=MEDIA_LIST,
        media=MEDIA_LIST,
    ),
    "remote_media": struct_schema(url=STRING, http_status=INT, content=BINARY),
    "image_files": struct_schema(
        file_path=STRING, modified_at=TIMESTAMP, content=BINARY
    ),
    "photo_files": struct_schema(
        file_path=STRING, modified_at=TIMESTAMP, content=BINARY
    ),
    "images": struct_schema(
        id=STRING,
        keyword=STRING,
        image_path=STRING,
        features=STRING,
        updated_at=TIMESTAMP,
    ),
    "image_cells": struct_schema(
        row_key=STRING,
        column_family=STRING,
        qualifier=STRING,
        written_at=TIMESTAMP,
        cell_value=STRING,
    ),
    "feature_events": struct_schema(
        id=STRING, keyword=STRING, features=VECTOR, emitted_at=TIMESTAMP
    ),
    "batch_clusters": struct_schema(
        keyword=STRING,
        cluster_id=INT,
        batch_version=LONG,
        cluster_center=BINARY,
        nearest_point=STRING,
    ),
    "speed_writes": struct_schema(
        keyword=STRING,
        cluster_index=INT,
        written_at=TIMESTAMP,
        batch_version=LONG,
        cluster_centroid=STRING,
        cluster_nearest_member=STRING,
        cluster_nearest_member_id=STRING,
    ),
    "image_requests": struct_schema(
        request_id=LONG, requested_at=TIMESTAMP, keyword=STRING, cluster_index=INT
    ),
    "point_lines": struct_schema(file_name=STRING, line_no=LONG, line=STRING),
    "centroid_lines": struct_schema(file_name=STRING, line_no=LONG, line=STRING),
    "embeddings": struct_schema(
        vec_id=LONG, embedding=ArrayType(FloatType()), label=INT
    ),
}
