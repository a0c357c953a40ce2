"""Crash-safe outputs on plain files.

Each write goes to a new subdirectory, a *commit*, which becomes visible once Spark writes its ``_SUCCESS`` marker.
An interrupted write is never read and a completed one is never modified or renamed, so this is also safe on
object stores.

A commit that is no longer needed gets a ``_SUPERSEDED`` marker, and *expires* once that marker is older than the
retention period. A run deletes only the expired commits it wrote itself. Those from earlier runs are only listed.
"""

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from vitrine.folders import exists, glob_paths, modified_at, delete_owned_path, touch
from vitrine.session import retention_seconds

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_MARKER = "_SUPERSEDED"
COMMIT_GLOB = "[0-9]" * 8 + "*-[0-9]*-" + "[0-9a-f]" * 12 + "*"

# Paths of the commits written by this process and not yet deleted, keyed by unique commit name.
_made_here: dict[str, str] = {}


class Commit(NamedTuple):
    """A directory named ``<number>-<level>-<unique suffix>``, where the level counts rounds of compaction."""

    number: int
    level: int
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, level, _ = path.rpartition("/")[2].split("-")
        return cls(int(number), int(level), path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class CommitLog:
    """A directory of numbered commits, read either all together or as successive snapshots."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folders(self) -> list[Commit]:
        """List all commits, complete or not, oldest first. Uses one directory listing and checks no markers."""
        return sorted(
            map(Commit.at, glob_paths(self.spark, f"{self.path}/{COMMIT_GLOB}"))
        )

    def commits(self, after: int | None = None) -> list[Commit]:
        """List the active commits, oldest first. Commits numbered up to ``after`` are skipped without inspection."""
        names = (
            ["*"]
            if after is None
            else [commit.name for commit in self.folders() if commit.number > after]
        )
        if not names:
            return []
        folder_glob = "{" + ",".join(names) + "}"
        superseded = set(self._marked(SUPERSEDED_MARKER, folder_glob))
        return [
            commit
            for commit in self._marked(SUCCESS_MARKER, folder_glob)
            if commit not in superseded
        ]

    def latest(self) -> Commit | None:
        """Return the latest completed commit, whether or not it is superseded."""
        completed = (
            commit
            for commit in reversed(self.folders())
            if exists(self.spark, f"{commit.path}/{SUCCESS_MARKER}")
        )
        return next(completed, None)

    def superseded(self) -> list[Commit]:
        return self._marked(SUPERSEDED_MARKER)

    def find(self, number: int) -> Commit | None:
        return next(iter(self._marked(SUCCESS_MARKER, f"{number:08}-*")), None)

    def next_number(self) -> int:
        return latest.number + 1 if (latest := self.latest()) else 0

    def save(
        self, writer: DataFrameWriter, number: int | None = None, suffix: str = ""
    ) -> Commit:
        """Save a writer's output as a commit whose name ends in ``suffix``.

        Writes are idempotent per commit number, so a replayed micro-batch or a resumed step is a no-op.
        """
        if number is None:
            return self._save(writer, self.next_number(), 0, suffix)
        return self.find(number) or self._save(writer, number, 0, suffix)

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Commit a DataFrame as Parquet and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.save(df.write.format("parquet"), number).path
        )

    def write_and_count(
        self, df: DataFrame, number: int | None = None, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``write``, but also return the given aggregate metrics, computed in the same pass."""
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        if number is not None and self.find(number):
            stored = self.write(df, number)
            return stored, stored.agg(*aggregates).first().asDict()
        observation = Observation()
        return self.write(df.observe(observation, *aggregates), number), observation.get

    def replace(self, commits: Sequence[Commit], writer: DataFrameWriter) -> None:
        """Save a writer's output as a commit that replaces the given ones, then mark those as superseded."""
        self._save(
            writer, commits[-1].number, 1 + max(commit.level for commit in commits), ""
        )
        self.supersede(commits)

    def keep_latest(self) -> None:
        self.supersede(self.commits()[:-1])

    def supersede(self, commits: Sequence[Commit]) -> None:
        """Mark commits as superseded. In-flight readers have the retention period to finish."""
        for commit in commits:
            touch(self.spark, f"{commit.path}/{SUPERSEDED_MARKER}")
        if commits:
            self.retire()

    def retire(self, force: bool = False) -> None:
        """Delete this run's expired superseded commits. ``force`` ignores retention and assumes no active readers."""
        for commit in self.superseded():
            if commit.name in _made_here and (
                force or has_expired(self.spark, f"{commit.path}/{SUPERSEDED_MARKER}")
            ):
                self.discard(commit)

    def discard(self, commit: Commit) -> bool:
        """Delete a commit immediately if this run wrote it, and return whether it was deleted."""
        if path := _made_here.pop(commit.name, None):
            delete_owned_path(self.spark, f"{path}/{SUCCESS_MARKER}")
            delete_owned_path(self.spark, path)
        return bool(path)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all active ones by default. Reading zero commits requires the log's schema."""
        paths = [
            commit.path for commit in (self.commits() if commits is None else commits)
        ]
        if self.schema is None:
            return self.spark.read.parquet(*paths)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        # The optimiser eliminates joins with a DataFrame that it knows to be empty.
        return df if paths else df.filter("false")

    def read_latest(self) -> DataFrame:
        return self.read([latest] if (latest := self.latest()) else [])

    def _save(
        self, writer: DataFrameWriter, number: int, level: int, suffix: str
    ) -> Commit:
        commit = Commit(
            number,
            level,
            f"{self.path}/{number:08}-{level}-{uuid.uuid4().hex[:12]}{suffix}",
        )
        _made_here[commit.name] = commit.path
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            commit.path
        )
        return commit

    def _marked(self, marker: str, folders: str = "*") -> list[Commit]:
        marker_paths = glob_paths(self.spark, f"{self.path}/{folders}/{marker}")
        return sorted(
            Commit.at(path.removesuffix(f"/{marker}")) for path in marker_paths
        )


def has_expired(spark: SparkSession, path: str) -> bool:
    """Return whether the retention period has elapsed since a marker or directory was last modified."""
    return modified_at(spark, path) + retention_seconds(spark) <= time.time()
