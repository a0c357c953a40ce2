"""The layout of an output directory."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.folders import glob_paths, touch
from vitrine.session import new_temp_path
from vitrine.sinks.assignment_table import AssignmentTable
from vitrine.sinks.cluster_table import ClusterTable
from vitrine.sinks.commits import (
    COMMIT_GLOB,
    SUCCESS_MARKER,
    SUPERSEDED_MARKER,
    CommitLog,
    has_expired,
)
from vitrine.sinks.file_table import FileTable
from vitrine.sinks.image_table import ImageTable
from vitrine.sinks.point_files import PointFiles
from vitrine.sinks.speed_table import SpeedTable
from vitrine.sinks.stream_output import StreamOutput
from vitrine.sinks.upserts import DatePartitionedTable, StreamTable
from vitrine.sources.tables import Source, FallbackLocation, with_table_overrides

logger = logging.getLogger(__name__)


class Store:
    """The shared tables and job-specific outputs under one root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_temp_path(spark)
        self.is_named = bool(root)
        self.images = ImageTable(spark, self.path("images"))
        self.files = FileTable(spark, self.path("image_files"))
        self.clusters = ClusterTable(spark, self.path("clusters"))
        self.speed = SpeedTable(spark, self.path("speed"))
        self.assignments = AssignmentTable(spark, self.path("assignments"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def as_source(self, fallback: Source | None = None) -> Source:
        """Expose the stored tables as a source for downstream jobs, using ``fallback`` for missing or empty tables."""
        stored = {
            "images": self.images,
            "image_files": self.files,
            "batch_clusters": self.clusters,
            "speed_writes": self.speed,
        }
        defaults = with_table_overrides(fallback or {})
        return (
            defaults
            | stored
            | {
                name: FallbackLocation(stored[name], defaults[name])
                for name in stored.keys() & defaults.keys()
            }
        )

    def log(self, name: str, schema: StructType | None = None) -> CommitLog:
        return CommitLog(self.spark, self.path(name), schema)

    def stream_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        replace_by: Sequence[str] = (),
    ) -> StreamTable:
        return StreamTable(self.spark, self.path(name), schema, keys, replace_by)

    def dated_table(
        self, name: str, schema: StructType, keys: Sequence[str], dated_by: str
    ) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(name), schema, keys, dated_by)

    def stream_output(
        self, name: str, schema: StructType | None = None
    ) -> StreamOutput:
        return StreamOutput(self.spark, self.path(name), schema)

    def point_files(self, name: str) -> PointFiles:
        return PointFiles(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of an output, superseding earlier versions, and return the stored rows."""
        stored = self.log(name).write(df)
        self.log(name).keep_latest()
        return stored

    def progress_dir(self, output: CommitLog, settings: object) -> str | None:
        """Return the checkpoint directory for the next version of ``output``.

        The path is stable across restarts, and changes once that version is written or the settings change.
        Returns None for a store without an explicit root, because no later run could find it.
        """
        if not self.is_named:
            return None
        settings_hash = hashlib.sha256(repr(settings).encode()).hexdigest()[:12]
        return self.path(
            f"progress{output.path.removeprefix(self.root)}/{output.next_number()}-{settings_hash}"
        )

    def rejected(
        self, name: str, schema: StructType | None = None
    ) -> CommitLog | StreamOutput:
        """Return the output that holds the rows rejected by a job or stream."""
        stream_output = self.stream_output(f"rejected/{name}", schema)
        return (
            stream_output
            if stream_output.exists()
            else self.log(f"rejected/{name}", schema)
        )

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Write a run's rejected rows, replacing the previous run's. Log their count and return them."""
        log = self.log(f"rejected/{name}")
        stored, metrics = log.write_and_count(df, count=F.count("*"))
        log.keep_latest()
        logger.info("%d rows set aside in %s", metrics["count"], log.path)
        return stored

    def set_aside_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch's rejected rows."""
        self.stream_output(f"rejected/{name}").append(df, batch_id)

    def retire(self, immediately: bool = False) -> None:
        """Mark the checkpoints of finished runs as superseded, and run ``CommitLog.retire`` on every output."""
        for checkpoint_dir in glob_paths(self.spark, self.path("progress/*/*")):
            *_, output, name = checkpoint_dir.split("/")
            if int(name.partition("-")[0]) < self.log(output).next_number():
                touch(self.spark, f"{checkpoint_dir}/{SUPERSEDED_MARKER}")
        for log_path in {
            marker.rsplit("/", 2)[0]
            for marker in self._in_outputs(f"{COMMIT_GLOB}/{SUPERSEDED_MARKER}")
        }:
            CommitLog(self.spark, log_path).retire(immediately)

    def expired(self) -> list[str]:
        """List the directories and pointers, from any run, that readers no longer need and are safe to delete.

        These are superseded data and interrupted writes that are past the retention period.
        """
        markers = self._in_outputs(f"*/{SUPERSEDED_MARKER}")
        finalized = {
            marker.rpartition("/")[0]
            for marker in markers + self._in_outputs(f"{COMMIT_GLOB}/{SUCCESS_MARKER}")
        }
        pointers = glob_paths(self.spark, f"{self.clusters.pointers}/*")
        incomplete = set(self._in_outputs(COMMIT_GLOB)).difference(finalized, pointers)
        expired_paths = (
            path.removesuffix(f"/{SUPERSEDED_MARKER}")
            for path in (*markers, *incomplete)
            if has_expired(self.spark, path)
        )
        return sorted([*expired_paths, *self.clusters.stale_pointers()])

    def _in_outputs(self, pattern: str) -> list[str]:
        return glob_paths(self.spark, self.path(f"{{*,*/*}}/{pattern}"))
