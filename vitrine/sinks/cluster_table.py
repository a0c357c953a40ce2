"""The clusters table: the batch history, plus a separate snapshot of the current batches."""

import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from vitrine.folders import (
    resolve_arrow_path,
    make_folder,
    glob_paths,
    create_file_atomically,
    qualify_path,
    delete_owned_path,
)
from vitrine.operators.joins import lookup_join
from vitrine.operators.snapshots import current_clusters
from vitrine.operators.staging import stage_with_stats
from vitrine.schemas import LONG, TABLE_SCHEMAS
from vitrine.session import get_partition_count
from vitrine.sinks.commits import COMMIT_GLOB, Commit, CommitLog
from vitrine.sources.tables import LookupKeys, filter_by_keys

CLUSTER_SCHEMA = StructType(
    [*TABLE_SCHEMAS["batch_clusters"], StructField("cardinality", LONG)]
)
KEY_COLUMNS = ["keyword", "cluster_id", "batch_version"]

# Paths of the pointer files written by this process, keyed by commit name.
_pointers_made_here: dict[str, str] = {}


class ClusterTable:
    """An append-only table of batches. A keyword missing from a batch keeps its previous one. The directories are:

    - ``log``: one commit per published version.
    - ``current``: a snapshot of each keyword's latest batch as of the log commit with the same number. Readers
      union it with later commits, so it can safely lag behind after an interrupted run.
    - ``pointers``: a small manifest for each completed commit, listing its files. Streams read these, so they
      receive each batch atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path, CLUSTER_SCHEMA)
        self.current = CommitLog(spark, f"{path}_current", CLUSTER_SCHEMA)
        self.pointers = f"{path}_published"

    def is_empty(self) -> bool:
        return not self.log.latest()

    def read(self) -> DataFrame:
        return self._rows(self.log.commits())

    def read_matching(self, lookup_keys: LookupKeys) -> DataFrame:
        return filter_by_keys(self.read(), lookup_keys, "keyword")

    def read_recent(self) -> DataFrame:
        """Read rows that include each keyword's latest batch. The row count does not grow with the history."""
        if not (snapshot := self.current.latest()):
            return self.read()
        return self.log.read([snapshot]).union(
            self._rows(self.log.commits(after=snapshot.number))
        )

    def stream(self, options: dict) -> DataFrame:
        """Stream batches as they are published. A per-trigger file limit counts whole commits."""
        self._announce()
        part_files = self.spark.readStream.options(
            **options, ignoreMissingFiles=True
        ).text(self.pointers)
        read_parts = partial(
            _read_part_files, folder=qualify_path(self.spark, self.log.path)
        )
        return part_files.repartition(
            get_partition_count(self.spark, 0), "value"
        ).mapInArrow(read_parts, TABLE_SCHEMAS["batch_clusters"])

    def take_in(self, batches: DataFrame) -> None:
        """Ingest missing rows from another clusters table, skipping those whose keyword has a newer batch here."""
        if not self.is_empty():
            existing_keys = self.read_recent().select(KEY_COLUMNS)
            latest_versions = existing_keys.groupBy("keyword").agg(
                F.max("batch_version").alias("newest")
            )
            candidates = lookup_join(
                batches, latest_versions, ["keyword"], "left"
            ).where("newest IS NULL OR batch_version >= newest")
            missing = stage_with_stats(
                candidates.join(existing_keys, KEY_COLUMNS, "left_anti")
            )
            if not missing.count:
                return self._catch_up()
            batches = missing.rows
        self._add(batches)

    def next_version(self) -> int:
        """Return the time in epoch milliseconds or the highest stored version plus one, whichever is greater."""
        max_version = (
            None
            if self.is_empty()
            else self.read_recent().agg(F.max("batch_version")).first()[0]
        )
        return max(time.time_ns() // 1_000_000, (max_version or 0) + 1)

    def publish(self, clusters: DataFrame, version: int | None = None) -> None:
        """Append the output of ``kmeans.explode_clusters`` as one batch, atomically for both readers and streams."""
        batch = clusters.select(
            "keyword",
            "cluster_id",
            F.lit(version or self.next_version()).cast(LONG).alias("batch_version"),
            F.col("centre").alias("cluster_center"),
            F.col("nearest_id").alias("nearest_point"),
            "cardinality",
        )
        self._add(batch)

    def forget_history(self) -> None:
        """Compact the table to each keyword's latest batch. An already compacted table is left unchanged."""
        self._catch_up()
        commits = self.log.commits()
        latest_batches = current_clusters(self.read_recent())
        if len(commits) > 1 or commits and _has_multiple_batches(self.read()):
            self.log.replace(commits, _sorted(latest_batches))
            self._announce()

    def stale_pointers(self) -> list[str]:
        """Return the paths of pointers to superseded or deleted commits. No stream needs them."""
        pointers = self._pointers()
        active_names = {commit.name for commit in self.log.commits()}
        return [
            pointer.path for pointer in pointers if pointer.name not in active_names
        ]

    def _add(self, batches: DataFrame) -> None:
        self.log.save(_sorted(batches))
        self._catch_up()

    def _catch_up(self) -> None:
        """Sync the pointers and the snapshot with the latest commit. A single-commit table needs no snapshot."""
        self._announce()
        if (latest := self.log.latest()) and latest.number >= max(
            1, self.current.next_number()
        ):
            self.current.save(
                _sorted(current_clusters(self.read_recent())), latest.number
            )
        self.current.keep_latest()

    def _announce(self) -> None:
        make_folder(self.spark, self.pointers)
        published_names = {pointer.name for pointer in self._pointers()}
        commits = self.log.commits()
        for commit in commits:
            if commit.name not in published_names:
                file_names = (
                    path.rpartition("/")[2]
                    for path in glob_paths(self.spark, f"{commit.path}/*.parquet")
                )
                pointer = f"{self.pointers}/{commit.name}"
                if create_file_atomically(
                    self.spark,
                    pointer,
                    "".join(f"{commit.name}/{name}\n" for name in file_names).encode(),
                ):
                    _pointers_made_here[commit.name] = pointer
        for name in published_names - {commit.name for commit in commits}:
            if pointer := _pointers_made_here.pop(name, None):
                delete_owned_path(self.spark, pointer)

    def _pointers(self) -> list[Commit]:
        return list(
            map(Commit.at, glob_paths(self.spark, f"{self.pointers}/{COMMIT_GLOB}"))
        )

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        """Read commits, deduplicating when a compacted commit overlaps earlier ones not yet marked as superseded."""
        df = self.log.read(commits)
        return (
            df.dropDuplicates(KEY_COLUMNS)
            if any(commit.level for commit in commits[1:])
            else df
        )


def _has_multiple_batches(batches: DataFrame) -> bool:
    """Return whether any keyword has more than one batch. Rows with a null version count as a separate batch."""
    has_multiple = F.expr(
        "min(batch_version) < max(batch_version) OR count(batch_version) BETWEEN 1 AND count(*) - 1"
    )
    return (
        not batches.groupBy("keyword")
        .agg(has_multiple.alias("several"))
        .where("several")
        .isEmpty()
    )


def _sorted(batches: DataFrame) -> DataFrameWriter:
    return (
        batches.to(CLUSTER_SCHEMA)
        .sortWithinPartitions("batch_version", "keyword")
        .write.format("parquet")
    )


def _read_part_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from the listed files. Expired files are skipped, as a later commit supersedes them."""
    (filesystem, path), schema = resolve_arrow_path(folder), to_arrow_schema(
        TABLE_SCHEMAS["batch_clusters"]
    )
    for name in (name for batch in batches for name in batch["value"].to_pylist()):
        with suppress(FileNotFoundError), filesystem.open_input_file(
            f"{path}/{name}"
        ) as file:
            yield from (
                record_batch.cast(schema)
                for record_batch in pq.ParquetFile(file).iter_batches(
                    4096, columns=schema.names
                )
            )
