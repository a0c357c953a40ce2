"""Keyed tables whose upsert and lookup costs scale with the affected rows rather than the table size.

Each upsert is appended as a commit, sorted by key, and commits are merged on read. Compaction sorts rows
by key hash and partitions them by hash bucket. Lookups push their keys down to the Parquet scan, which
prunes the other buckets, files and pages, so only the matching rows are merged.
"""

import math
import zlib
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.operators.joins import semi_join
from vitrine.operators.ranking import first_per_key, highest_per_key
from vitrine.operators.snapshots import DAY_MILLIS
from vitrine.operators.staging import StagedTable
from vitrine.schemas import LONG, struct_schema
from vitrine.session import IN_FILTER_THRESHOLD
from vitrine.sinks.commits import Commit, CommitLog
from vitrine.sources.tables import LookupKeys

# The slot column holds the key's CRC32 hash, whose high bits select one of 16 buckets.
BUCKET_SHIFT = 28
# Maximum rows per Parquet page. A page is the smallest unit that a key lookup reads.
PAGE_ROWS = 1024
# Above this many keys the pushdown filter gets too large, so a semi join is used instead.
PUSHED_KEYS = 5000
MAX_IN_LISTS = 25
# Name suffix for commits that may contain duplicate keys.
UNMERGED_SUFFIX = "_unmerged"


class UpsertTable:
    """A merge-on-read table that ``merge`` reduces to one row per key. The first column is the leading key column.

    ``merge`` must be order-independent and unaffected by duplicate rows. This makes replays, concurrent writers
    and interrupted compactions safe.
    """

    # Compact this many commits at one level into a single commit at the next. This keeps the commit count
    # low for long-running streams, and each row is rewritten only once per level.
    compact_after = 32
    partitioned_by = "bucket"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.log = CommitLog(spark, path, schema)
        self.merge = merge
        self.key = schema.names[0]

    def is_empty(self) -> bool:
        return not self.log.next_number()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert the rows atomically. An interrupted write applies none of them."""
        self.upsert_merged(self.merge(rows.to(self.log.schema)))

    def upsert_merged(self, rows: DataFrame, commit_number: int | None = None) -> None:
        """Upsert already merged rows without a shuffle."""
        self._add(rows, commit_number)

    def append(self, rows: DataFrame) -> None:
        """Upsert arbitrary rows without a shuffle. They are stored as is and merged on read."""
        self._add(rows, suffix=UNMERGED_SUFFIX)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the table with merged rows. If interrupted, old rows may remain visible until it is retried."""
        previous_commits = self.log.commits()
        self.log.save(self._sorted(rows))
        self.log.supersede(previous_commits)

    def replace(self, commits: Sequence[Commit], rows: DataFrame) -> None:
        """Replace the given commits with merged rows, partitioned and sorted for key lookups."""
        if not commits:
            return self.upsert_merged(rows)
        hashed_df = rows.withColumn("slot", F.crc32(F.col(self.key).cast("string")))
        sort_cols = self.partitioned_by, "slot"
        # Including the row hash lets a hot key be split across range partitions.
        partitioned_df = hashed_df.withColumn(
            sort_cols[0], self._partition()
        ).repartitionByRange(*sort_cols, F.xxhash64(*rows.columns))
        self.log.replace(
            commits,
            _create_parquet_writer(
                partitioned_df.sortWithinPartitions(*sort_cols)
            ).partitionBy(self.partitioned_by),
        )

    def compact(self) -> None:
        """Rewrite the table as a single commit without superseded rows, so reads need no shuffle."""
        if _needs_merge(commits := self.log.commits()):
            self.replace(commits, self.merged(commits))

    def read(self) -> DataFrame:
        return self.present(self.merged(self.log.commits()))

    def read_matching(self, lookup_keys: LookupKeys) -> DataFrame:
        """Return the rows whose leading key is in ``lookup_keys``."""
        return self.present(self.merged(self.log.commits(), lookup_keys))

    def stream(self, options: dict) -> DataFrame:
        raise ValueError(
            f"{self.log.path} is changed by upserts, and cannot be read as a stream"
        )

    def present(self, merged_df: DataFrame) -> DataFrame:
        """Convert merged rows to the form returned to readers."""
        return merged_df

    def merged(
        self, commits: Sequence[Commit], lookup_keys: LookupKeys | None = None
    ) -> DataFrame:
        rows = self.unmerged(commits, lookup_keys)
        return self.merge(rows) if _needs_merge(commits) else rows

    def unmerged(
        self,
        commits: Sequence[Commit],
        lookup_keys: LookupKeys | None = None,
        partition_filter: str = "true",
    ) -> DataFrame:
        """Read the commits without merging, optionally filtered to ``lookup_keys``."""
        if lookup_keys is None or not commits:
            return self._scan(commits, partition_filter)
        key_values = (
            lookup_keys
            if isinstance(lookup_keys, Sequence)
            else self._some_keys(lookup_keys)
        )
        if len(key_values) > PUSHED_KEYS and key_values is not lookup_keys:
            return semi_join(
                self._scan(commits, partition_filter), lookup_keys, [self.key]
            )
        return self._scan(
            commits,
            partition_filter,
            [str(value).encode() for value in key_values if value is not None],
        )

    def _add(
        self, rows: DataFrame, commit_number: int | None = None, suffix: str = ""
    ) -> None:
        self.log.save(self._sorted(rows), commit_number, suffix)
        commits = self.log.commits()
        for level in {commit.level for commit in commits}:
            level_commits = [commit for commit in commits if commit.level == level]
            if len(level_commits) >= self.compact_after:
                self.replace(level_commits, self.merged(level_commits))

    def _sorted(self, rows: DataFrame) -> DataFrameWriter:
        return _create_parquet_writer(
            rows.to(self.log.schema).sortWithinPartitions(self.key)
        )

    def _some_keys(self, lookup_keys: DataFrame | StagedTable) -> list:
        """Collect up to ``PUSHED_KEYS + 1`` distinct keys, enough to tell if the pushdown limit is exceeded."""
        keys_df = (
            lookup_keys.rows if isinstance(lookup_keys, StagedTable) else lookup_keys
        )
        return [
            value
            for (value,) in keys_df.select(self.key)
            .distinct()
            .limit(PUSHED_KEYS + 1)
            .collect()
        ]

    def _scan(
        self,
        commits: Sequence[Commit],
        partition_filter: str,
        keys: Sequence[bytes] | None = None,
    ) -> DataFrame:
        columns = self.log.schema.names
        layout_schema = struct_schema(slot=LONG, **{self.partitioned_by: LONG})
        reader = self.log.spark.read.schema(
            StructType([*self.log.schema, *layout_schema])
        )
        uncompacted_df = self.log.read(
            [commit for commit in commits if not commit.level]
        )
        compacted_dfs = [
            reader.parquet(commit.path).filter(partition_filter)
            for commit in commits
            if commit.level
        ]
        if keys is None:
            return reduce(
                DataFrame.union,
                (df.select(columns) for df in compacted_dfs),
                uncompacted_df,
            )
        slot_filter = self._in_slots(set(map(zlib.crc32, keys)))
        candidates_df = reduce(
            DataFrame.union,
            (df.filter(slot_filter).select(columns) for df in compacted_dfs),
            uncompacted_df,
        )
        return candidates_df.filter(
            self._is_any(self.key, {f"string(X'{key.hex()}')" for key in keys})
        )

    def _is_any(self, column: str, values: set) -> Column:
        """Build an OR of IN lists, since Parquet skips pages by individual value only for lists within a threshold."""
        chunk_size = max(
            1,
            int(self.log.spark.conf.get(IN_FILTER_THRESHOLD)),
            math.ceil(len(values) / MAX_IN_LISTS),
        )
        literals = list(map(str, sorted(values)))
        in_lists = (
            ", ".join(literals[offset : offset + chunk_size])
            for offset in range(0, len(literals), chunk_size)
        )
        return F.expr(
            " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists) or "false"
        )

    def _partition(self) -> Column:
        return F.shiftright("slot", BUCKET_SHIFT)

    def _in_slots(self, slots: set[int]) -> Column:
        return self._is_any("slot", slots) & self._is_any(
            "bucket", {slot >> BUCKET_SHIFT for slot in slots}
        )


class StreamTable(UpsertTable):
    """A table written by a single stream. Each micro-batch is upserted exactly once, and the latest revision wins.

    If ``replace_by``, a prefix of ``keys``, is set, a revision replaces all earlier rows with the same prefix.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        replace_by: Sequence[str] = (),
    ):
        merge = partial(_get_latest_revisions, keys=keys, replace_by=replace_by)
        super().__init__(
            spark, path, StructType([*schema, StructField("revision", LONG)]), merge
        )

    def has(self, batch_id: int) -> bool:
        return self.log.find(batch_id) is not None

    def revise(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's rows, one per key, unless that micro-batch is already committed."""
        self.upsert_merged(rows.withColumn("revision", F.lit(batch_id)), batch_id)


class DatePartitionedTable(StreamTable):
    """A history table optimized for reading recent data. Compaction partitions it by day.

    ``dated_by`` names a column of epoch milliseconds, which must be the same for all revisions of a key.
    """

    partitioned_by = "day"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        dated_by: str,
    ):
        super().__init__(spark, path, schema, keys)
        self.dated_by = dated_by

    def read_since(
        self,
        start: int | None,
        lookup_keys: LookupKeys,
        before_revision: int | None = None,
    ) -> DataFrame:
        """Return matching rows from ``start`` on, skipping earlier days and commits. Empty if ``start`` is None."""
        commits = [] if start is None else self.log.commits()
        rows = self.unmerged(
            commits, lookup_keys, f"day >= {(start or 0) // DAY_MILLIS}"
        )
        rows = rows.filter(F.col(self.dated_by) >= start)
        if before_revision is not None:
            rows = rows.filter(F.col("revision") < before_revision)
        return self.merge(rows) if _needs_merge(commits) else rows

    def _partition(self) -> Column:
        return F.floor(F.col(self.dated_by) / DAY_MILLIS)

    def _in_slots(self, slots: set[int]) -> Column:
        return self._is_any("slot", slots)


def _needs_merge(commits: Sequence[Commit]) -> bool:
    return len(commits) > 1 or any(
        commit.name.endswith(UNMERGED_SUFFIX) for commit in commits
    )


def _create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )


def _get_latest_revisions(
    rows: DataFrame, keys: Sequence[str], replace_by: Sequence[str]
) -> DataFrame:
    if replace_by:
        rows = highest_per_key(rows, replace_by, "revision")
    return first_per_key(rows, keys, [F.desc("revision")])
