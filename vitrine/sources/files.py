"""Read folders of images and text point files into their table schemas.

Spark's file sources list a folder on the driver, skip empty files and names that begin with '.' or '_', and
fail on some other names. Instead, executors list the folder into a manifest and then read the files it contains.
"""

import math
import os
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import cached_property, partial, reduce
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.folders import resolve_arrow_path, qualify_path
from vitrine.functions.text import IMAGE_ROOT
from vitrine.operators.joins import lookup_join
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import (
    BINARY,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    struct_schema,
)
from vitrine.session import get_max_partition_bytes, get_partition_count
from vitrine.sources.tables import LookupKeys, filter_by_keys

# `name` is the readable relative path and `location` is the full path as raw bytes. `size` is null for folders.
FILE_ENTRY_SCHEMA = struct_schema(
    name=STRING, location=BINARY, size=LONG, modified_at=TIMESTAMP
)
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 << 20
# Compression codecs for text files, by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


class PictureFolder:
    """A table of the files in a folder that is mapped to ``/images``. The folder is listed once, on first use.

    A file that is missing at read time fails the job, unless ``spark.sql.files.ignoreMissingFiles`` is set.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)

    @cached_property
    def manifest(self) -> DataFrame:
        """The file listing, with the ``FILE_ENTRY_SCHEMA`` columns plus ``file_path``."""
        return list_files(self.spark, self.path).withColumn(
            "file_path", F.concat(F.lit(IMAGE_ROOT), "name")
        )

    def is_empty(self) -> bool:
        return self.manifest.isEmpty()

    def listing(self) -> DataFrame:
        return self.manifest.selectExpr(
            "file_path", "modified_at", "size AS size_bytes"
        )

    def read(self) -> DataFrame:
        return self._contents(self.manifest)

    def read_matching(self, lookup_keys: LookupKeys) -> DataFrame:
        """Read the files whose paths are in ``lookup_keys``, without opening any others."""
        return self._contents(filter_by_keys(self.manifest, lookup_keys, "file_path"))

    def stream(self, options: dict) -> DataFrame:
        raise ValueError(
            f"{self.path} is a folder of pictures, and cannot be read as a stream"
        )

    def _contents(self, entries: DataFrame) -> DataFrame:
        skip_missing = (
            self.spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() == "true"
        )
        read_partition = partial(
            _read_contents, root=self.path, skip_missing=skip_missing
        )
        return _repartition_by_size(entries, "location").mapInArrow(
            read_partition, TABLE_SCHEMAS["image_files"]
        )


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_path``, ``modified_at`` and ``content`` of every file under a folder mapped to ``/images``."""
    return PictureFolder(spark, path).read()


def read_point_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or every file under a folder, as rows of ``file_name``, ``line_no`` and ``line``.

    Large files are read in splits, unless they are compressed. Lines are numbered within each split and then offset
    by the line counts of the preceding splits, so numbering never requires a task to see a whole file.
    """
    is_compressed = F.col("name").rlike(rf"\.({'|'.join(CODECS)})\z")
    splits = (
        list_files(spark, path)
        .where("size > 0")
        .withColumn(
            "step",
            F.when(is_compressed, F.col("size")).otherwise(
                get_max_partition_bytes(spark)
            ),
        )
        .withColumn("split", F.expr("explode(sequence(0L, size - 1, step))"))
        .selectExpr("name", "location", "split", "least(step, size - split) AS size")
    )
    read_partition = partial(_read_lines, root=qualify_path(spark, path))
    schema = "file_name string, split long, place long, line binary"
    lines = stage(
        _repartition_by_size(splits, "location", "split").mapInArrow(
            read_partition, schema
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    line_offsets = (
        lines.groupBy("file_name", "split")
        .count()
        .withColumn("shift", cumulative_count - F.col("count"))
    )
    return lookup_join(
        lines, line_offsets, ["file_name", "split"], spread_by=["place"]
    ).selectExpr(
        "file_name", "shift + place AS line_no", "make_valid_utf8(string(line)) AS line"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively as ``FILE_ENTRY_SCHEMA`` rows, skipping Hadoop checksums. Each level is listed in parallel."""
    list_level = partial(_list_folders, root=qualify_path(spark, path))
    folders = spark.range(1, numPartitions=1).select(
        F.lit(None).cast(BINARY).alias("location")
    )
    files_by_level = []
    while True:
        level = stage_with_stats(
            folders.mapInArrow(list_level, FILE_ENTRY_SCHEMA),
            folders=F.count_if(F.isnull("size")),
        )
        files_by_level.append(level.rows.where("size IS NOT NULL"))
        if not (folder_count := level.figures["folders"]):
            return reduce(DataFrame.union, files_by_level)
        num_partitions = min(folder_count, get_partition_count(spark, folder_count))
        folders = (
            level.rows.where("size IS NULL")
            .select("location")
            .repartition(num_partitions, "location")
        )


def _repartition_by_size(entries: DataFrame, *key: str) -> DataFrame:
    """Repartition entries by ``key``, choosing the partition count from their total size and row count."""
    spark = entries.sparkSession
    staged = stage_with_stats(entries, size=F.sum("size"))
    size_partitions = math.ceil(
        (staged.figures["size"] or 0) / get_max_partition_bytes(spark)
    )
    return staged.rows.repartition(
        max(
            1,
            min(
                staged.count,
                max(size_partitions, get_partition_count(spark, staged.count)),
            ),
        ),
        *key,
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_folders(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, root_path = resolve_arrow_path(root)
    if (root_info := fs.get_file_info(root_path)).type == FileType.NotFound:
        raise FileNotFoundError(root)

    def make_entry(path: str, size: int | None, modified_at: datetime | None) -> dict:
        name = os.fsencode(
            root_info.base_name
            if root_info.is_file
            else path.removeprefix(root_path).lstrip("/")
        )
        return dict(
            zip(
                FILE_ENTRY_SCHEMA.names,
                (
                    name.decode(errors="backslashreplace"),
                    os.fsencode(path),
                    size,
                    modified_at,
                ),
            )
        )

    folders = (
        os.fsdecode(folder["location"] or root_path) for folder in _rows(batches)
    )
    children = (child for path in folders for child in _iter_children(fs, path))
    entries = (
        make_entry(*info)
        for info in (
            [(root_path, root_info.size, root_info.mtime)]
            if root_info.is_file
            else children
        )
    )
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(FILE_ENTRY_SCHEMA))


def _iter_children(
    fs: FileSystem, folder: str
) -> Iterator[tuple[str, int | None, datetime | None]]:
    """Yield the path, size and modification time of each entry in a folder. Local folders are scanned lazily."""
    if not isinstance(fs, LocalFileSystem):
        children = fs.get_file_info(FileSelector(folder, allow_not_found=True))
        yield from ((info.path, info.size, info.mtime) for info in children)
        return
    with os.scandir(folder) as children:
        for child in children:
            if child.is_symlink() and _is_broken_or_cyclic_link(child.path):
                continue
            is_checksum = child.name[0] + child.name[-4:] == "..crc" and os.path.isfile(
                f"{folder}/{child.name[1:-4]}"
            )
            if child.is_dir():
                yield child.path, None, None
            elif child.is_file() and not is_checksum:
                yield child.path, child.stat().st_size, datetime.fromtimestamp(
                    child.stat().st_mtime, UTC
                )


def _is_broken_or_cyclic_link(link: str) -> bool:
    """Return whether a symlink is broken or points to one of its ancestors, which would cause infinite traversal."""
    return not os.path.exists(link) or any(
        os.path.samefile(link, ancestor) for ancestor in Path(link).parents
    )


def _open(fs: FileSystem, location: bytes) -> pa.NativeFile:
    """Open a file for reading. Local files use Python's ``open``, because Arrow rejects paths that are not valid UTF-8."""
    if isinstance(fs, LocalFileSystem):
        return pa.PythonFile(open(location, "rb"), "r")
    return fs.open_input_file(os.fsdecode(location))


def _read_contents(
    batches: Iterable[pa.RecordBatch], root: str, skip_missing: bool
) -> Iterator[pa.RecordBatch]:
    (fs, _), schema, buffer, buffered_bytes = (
        resolve_arrow_path(root),
        to_arrow_schema(TABLE_SCHEMAS["image_files"]),
        [],
        0,
    )
    for entry in _rows(batches):
        try:
            with _open(fs, entry["location"]) as file:
                buffer.append(entry | {"content": file.read()})
        except FileNotFoundError:
            if not skip_missing:
                raise
        if (buffered_bytes := buffered_bytes + entry["size"]) > BYTES_PER_BATCH or len(
            buffer
        ) == ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_lines(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_arrow_path(root)
    for name, location, start, size in map(dict.values, _rows(batches)):
        with _open(fs, location) as file:
            codec, line_count = "." in name and CODECS.get(name.rpartition(".")[2]), 0
            split = (
                (pa.CompressedInputStream(file, codec), 0, math.inf)
                if codec
                else (file, start, start + size)
            )
            for lines in filter(None, _read_lines_in_range(*split)):
                line_numbers, line_count = line_count + 1 + np.arange(
                    len(lines)
                ), line_count + len(lines)
                constant_columns = {
                    "file_name": pa.repeat(name, len(lines)),
                    "split": pa.repeat(start, len(lines)),
                }
                yield pa.record_batch(
                    constant_columns
                    | {"place": line_numbers, "line": pa.array(lines, pa.binary())}
                )


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: float
) -> Iterator[list[bytes]]:
    """Yield chunks of the lines that begin in the byte range ``[start, end)``."""
    offset = max(start - 1, 0)
    remainder = b""
    lines_to_skip = int(start > 0)
    if offset:
        file.seek(offset)
    while offset < end:
        block = file.read(min(max(end - offset, len(remainder), 4096), BYTES_PER_BATCH))
        if not block:
            yield [remainder][lines_to_skip:] if remainder else []
            return
        data = remainder + block
        final_newline = (
            data.find(b"\n", end - offset - 1) if end - offset <= len(data) else -1
        )
        if consumed_bytes := 1 + (
            final_newline if final_newline >= 0 else data.rfind(b"\n")
        ):
            yield data[: consumed_bytes - 1].split(b"\n")[lines_to_skip:]
            lines_to_skip = 0
        offset = offset + consumed_bytes
        remainder = data[consumed_bytes:]
