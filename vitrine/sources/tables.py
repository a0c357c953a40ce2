"""Batch reads, streaming reads and key lookups for the input tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.folders import is_file
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.staging import StagedTable, stage_with_stats
from vitrine.schemas import TABLE_SCHEMAS

# The keys to look up: a table containing the key column, or a short list of values.
LookupKeys = DataFrame | StagedTable | Sequence[str]
# Maximum number of Parquet files in a pruned scan. If the keys span more files, the whole table is joined.
CHOSEN_FILES = 50_000


class StoredTable(Protocol):
    """A table in a store that supports key lookups without merging or scanning all its rows."""

    def is_empty(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def read_matching(self, wanted: LookupKeys) -> DataFrame: ...

    def stream(self, options: dict) -> DataFrame:
        """Stream rows as they are added, using the given Spark file source options."""


class FallbackLocation(NamedTuple):
    table: StoredTable
    otherwise: "Location"


# A Parquet file or folder, a function that reads the table from somewhere else, or a stored table.
Location = str | Callable[[], DataFrame] | StoredTable | FallbackLocation
# A folder that holds each table as <name>.parquet, or a mapping from table name to location.
Source = str | Mapping[str, Location]


def locate(source: Source, name: str) -> Location:
    if not isinstance(source, Mapping):
        return f"{source}/{name}.parquet"
    if name not in source:
        raise LookupError(f"no location was given for the table {name}")
    location = source[name]
    while isinstance(location, FallbackLocation):
        location = location.otherwise if location.table.is_empty() else location.table
    return location


def is_stored(location: Location) -> bool:
    return not isinstance(location, str) and not callable(location)


def with_table_overrides(source: Source, **overrides: Location) -> Source:
    """Return a copy of the source with the given table locations overridden."""
    locations = (
        source
        if isinstance(source, Mapping)
        else {name: locate(source, name) for name in TABLE_SCHEMAS}
    )
    return {**locations, **overrides}


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    location = locate(source, name)
    if isinstance(location, str):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)
    return (location() if callable(location) else location.read()).to(
        TABLE_SCHEMAS[name]
    )


def lookup_rows(
    spark: SparkSession, source: Source, name: str, wanted: LookupKeys
) -> DataFrame:
    """Return the rows whose key, the table's first column, is in ``wanted``.

    For a plain folder of Parquet files with image content, the keys are first joined against the key column alone.
    Images are then read only from the files that contain a match.
    """
    location = locate(source, name)
    key = TABLE_SCHEMAS[name].names[0]
    if is_stored(location):
        return location.read_matching(wanted).to(TABLE_SCHEMAS[name])
    df = read_table(spark, source, name)
    if (
        isinstance(location, str)
        and "content" in df.columns
        and not is_file(spark, location)
    ):
        wanted = (
            stage_with_stats(wanted.select(key).distinct())
            if isinstance(wanted, DataFrame)
            else wanted
        )
        df = _prune_files_by_key(df, wanted, key)
    return filter_by_keys(df, wanted, key)


def _prune_files_by_key(scan: DataFrame, wanted: LookupKeys, key: str) -> DataFrame:
    """Prune a scan to the files that contain a key in ``wanted``. Spark applies path filters before opening any file."""
    hash_expr = "xxhash64(_metadata.file_path)"
    matched_files = (
        filter_by_keys(scan.selectExpr(key, f"{hash_expr} AS file"), wanted, key)
        .select("file")
        .distinct()
    )
    hash_literals = [
        f"{path_hash}L"
        for (path_hash,) in matched_files.limit(CHOSEN_FILES + 1).collect()
    ]
    if len(hash_literals) > CHOSEN_FILES:
        return scan
    return scan.filter(
        f"{hash_expr} IN ({', '.join(hash_literals)})" if hash_literals else "false"
    )


def read_file_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Read each image's ``file_path``, ``modified_at`` and ``size_bytes``. Stores and folders do not open the images."""
    if hasattr(location := locate(source, "image_files"), "listing"):
        return location.listing()
    size = F.octet_length("content").cast("long").alias("size_bytes")
    return read_table(spark, source, "image_files").select(
        "file_path", "modified_at", size
    )


def filter_by_keys(df: DataFrame, wanted: LookupKeys, key: str) -> DataFrame:
    return (
        df.filter(F.col(key).isin(*wanted))
        if isinstance(wanted, Sequence)
        else semi_join(df, wanted, [key])
    )


def follow(
    df: DataFrame,
    join_column: str,
    source: Source,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join ``join_column`` to the key of a large table, reading only the matching rows of that table.

    ``transform`` receives each matching row once, with its key renamed to ``join_column``, and selects the columns to add.
    """
    key = TABLE_SCHEMAS[name].names[0]
    staged = stage_with_stats(df)
    lookup_keys = StagedTable(
        staged.rows.select(F.col(join_column).alias(key)),
        staged.count,
        staged.size_bytes,
    )
    matches = lookup_rows(df.sparkSession, source, name, lookup_keys).withColumnRenamed(
        key, join_column
    )
    return lookup_join(staged.rows, transform(matches), [join_column], "left")


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. Files added to its folder arrive in later micro-batches.

    A callable location must return a streaming DataFrame, such as one parsed from a message queue.
    """
    location = locate(source, name)
    if callable(location):
        stream = location().to(TABLE_SCHEMAS[name])
        if not stream.isStreaming:
            raise ValueError(
                f"the table {name} is read as a stream, but its location gives a batch"
            )
        return stream
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    if not isinstance(location, str):
        return location.stream(options)
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    parent, slash, basename = location.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(f"{parent}{slash}{{{basename}}}")
    )
