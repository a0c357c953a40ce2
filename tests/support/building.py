"""Helpers for building small test input tables."""

import base64
import os
import struct
import time
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.schemas import DESCRIPTOR_LENGTH, TABLE_SCHEMAS

START = datetime(2025, 3, 22, tzinfo=UTC)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def version(hours: float) -> int:
    return int(at(hours).timestamp() * 1000)


def descriptor(*leading: float) -> list[float]:
    """Build a descriptor from the leading values, zero-padded to DESCRIPTOR_LENGTH."""
    return [*map(float, leading), *[0.0] * (DESCRIPTOR_LENGTH - len(leading))]


def packed(values) -> bytes:
    return struct.pack(f">{len(values)}d", *values)


def encoded(values) -> str:
    return base64.b64encode(packed(values)).decode()


def make_image_row(image_id, keyword, *leading, path=None, hours=0):
    return image_id, keyword, path, encoded(descriptor(*leading)), at(hours)


def make_cluster_row(keyword, cluster_id, hours, nearest_point, *leading):
    return (
        keyword,
        cluster_id,
        version(hours),
        packed(descriptor(*leading)),
        nearest_point,
    )


def event(event_id, keyword, hours, *leading):
    return event_id, keyword, descriptor(*leading), at(hours)


def cell(row_key, qualifier, hours, value, family="data"):
    return row_key, family, qualifier, at(hours), value


def make_speed_write_row(keyword, index, hours, batch_hours, centre, member, member_id):
    vectors = encoded(descriptor(*centre)), encoded(descriptor(*member))
    return keyword, index, at(hours), version(batch_hours), *vectors, member_id


def status(status_id, hours, text, *urls):
    return (
        status_id,
        at(hours),
        text,
        [{"type": "photo", "url": url} for url in urls],
        None,
    )


def chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def predict_filter_byte(row_filter: int, left: int, up: int, upper_left: int) -> int:
    """Return the byte value predicted by a PNG row filter."""
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[row_filter]


def png(pixels, filters=(0,), extra=b"", depth=8, interlace=0) -> bytes:
    """Encode rows of 1-, 3- or 4-channel pixels as a PNG, cycling through the row filters."""
    channels = len(pixels[0][0])
    prev_row = [0] * (len(pixels[0]) + 1) * channels
    data = bytearray()
    for y, row in enumerate(pixels):
        samples = [0] * channels + [int(sample) for pixel in row for sample in pixel]
        data.append(row_filter := filters[y % len(filters)])
        for i in range(channels, len(samples)):
            data.append(
                (
                    samples[i]
                    - predict_filter_byte(
                        row_filter,
                        samples[i - channels],
                        prev_row[i],
                        prev_row[i - channels],
                    )
                )
                % 256
            )
        prev_row = samples
    header = struct.pack(
        ">IIBBBBB",
        len(pixels[0]),
        len(pixels),
        depth,
        {1: 0, 3: 2, 4: 6}[channels],
        0,
        0,
        interlace,
    )
    compressed = zlib.compress(data)
    body = chunk(b"IDAT", compressed[:5]) + chunk(b"IDAT", compressed[5:])
    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", header)
        + extra
        + body
        + chunk(b"IEND", b"")
    )


def make_solid_png(*colour: int, side: int = 6) -> bytes:
    return png([[colour] * side] * side)


def make_palette_png(*colour: int) -> bytes:
    """Build a 1x1 indexed PNG with a single-colour palette."""
    header = struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)
    data = zlib.compress(bytes(2))
    chunks = {b"IHDR": header, b"PLTE": bytes(colour), b"IDAT": data, b"IEND": b""}
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunk(*item) for item in chunks.items())


def bmp(red: int, green: int, blue: int) -> bytes:
    """Build a 1x1 BMP image."""
    headers = (
        struct.pack("<2sIII", b"BM", 58, 0, 54)
        + struct.pack("<IiiHH", 40, 1, 1, 1, 24)
        + bytes(24)
    )
    return headers + bytes([blue, green, red, 0])


def gif(*colour: int) -> bytes:
    """Build a 1x1 GIF image."""
    screen_header = struct.pack("<HHBBB", 1, 1, 0x80, 0, 0)
    frame_header = struct.pack("<cHHHHB", b",", 0, 0, 1, 1, 0)
    return (
        b"GIF89a"
        + screen_header
        + bytes(colour)
        + bytes(3)
        + frame_header
        + b"\x02\x02\x44\x01\x00;"
    )


def to_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or ["*"]))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def append_rows(folder, **tables) -> str:
    """Append one Parquet file to each named table. Streams read a table's files in the order they were added."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        file_path = table_dir / f"part-{file_index:03}.parquet"
        pq.write_table(to_arrow_table(rows, TABLE_SCHEMAS[name]), file_path)
        os.utime(file_path, (time.time() + file_index,) * 2)
    return str(folder)
