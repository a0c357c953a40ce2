"""The image table, whose columns are updated independently by different writers.

Each column is stored as a *timestamped value*: the struct (written_at, is_cell, value). Conflicts resolve to the
greatest struct: the latest write, then a cell over a loaded value, then the greatest value. The result is
independent of write order, and writing one column never affects the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.staging import stage_with_stats
from vitrine.schemas import STRING, TABLE_SCHEMAS, TIMESTAMP, struct_schema
from vitrine.sinks.upserts import UpsertTable

DATA_FAMILY = "data"
COLUMNS = ("keyword", "image_path", "features")

TIMESTAMPED_VALUE_SCHEMA = struct_schema(
    written_at=TIMESTAMP, is_cell=BooleanType(), value=STRING
)
TIMESTAMPED_ROW_SCHEMA = struct_schema(
    id=STRING, **dict.fromkeys(COLUMNS, TIMESTAMPED_VALUE_SCHEMA), updated_at=TIMESTAMP
)


def filter_data_cells(cells: DataFrame) -> DataFrame:
    """Return the non-null cells in the image table's column family."""
    return cells.filter(
        (F.col("column_family") == DATA_FAMILY) & F.col("cell_value").isNotNull()
    )


def get_latest_paths(cells: DataFrame) -> DataFrame:
    """Return the ``id``, ``written_at`` and ``image_path`` of each row's latest path cell."""
    latest = F.max(F.struct("written_at", F.col("cell_value").alias("image_path")))
    paths = filter_data_cells(cells).filter(F.col("qualifier") == "image_path")
    return (
        paths.groupBy(F.col("row_key").alias("id"))
        .agg(latest.alias("cell"))
        .select("id", "cell.*")
    )


def add_write_timestamps(
    df: DataFrame, timestamp: Column | str, is_cell: bool = True
) -> DataFrame:
    """Convert the table's columns to timestamped values. Missing columns and nulls are not written."""
    df = df.withColumn(
        "updated_at", F.col(timestamp) if isinstance(timestamp, str) else timestamp
    )

    def to_timestamped_value(name: str) -> Column:
        value = F.col(name) if name in df.columns else F.lit(None).cast(STRING)
        return (
            F.when(value.isNotNull(), F.struct("updated_at", F.lit(is_cell), value))
            .cast(TIMESTAMPED_VALUE_SCHEMA)
            .alias(name)
        )

    return df.select("id", *map(to_timestamped_value, COLUMNS), "updated_at")


def images_to_timestamped_rows(images: DataFrame) -> DataFrame:
    return add_write_timestamps(images, "updated_at", is_cell=False)


def pivot_cells_to_timestamped_rows(
    cells: DataFrame, qualifiers: Sequence[str] = ("id", *COLUMNS)
) -> DataFrame:
    """Pivot the cells with the given qualifiers into one timestamped row per row key."""
    return newest_stamps(map_cells_to_timestamped_rows(cells, qualifiers))


def map_cells_to_timestamped_rows(
    cells: DataFrame, qualifiers: Sequence[str] = ("id", *COLUMNS)
) -> DataFrame:
    values = (
        F.when(F.col("qualifier") == name, F.col("cell_value")).alias(name)
        for name in COLUMNS
    )
    matching_cells = filter_data_cells(cells).filter(
        F.col("qualifier").isin(*qualifiers)
    )
    return add_write_timestamps(
        matching_cells.select(F.col("row_key").alias("id"), "written_at", *values),
        "written_at",
    )


def newest_stamps(stamped: DataFrame) -> DataFrame:
    return stamped.groupBy("id").agg(
        *(F.max(name).alias(name) for name in (*COLUMNS, "updated_at"))
    )


def merge_timestamped_rows(base: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge two DataFrames of timestamped rows, each unique by id.

    The ``before`` struct holds the base row's values without timestamps, and is null for a new id.
    """
    joined = base.alias("base").join(writes.alias("writes"), "id", "full")
    merged = (
        F.greatest(f"base.{name}", f"writes.{name}").alias(name)
        for name in (*COLUMNS, "updated_at")
    )
    before = F.struct(*(F.col(f"base.{name}.value").alias(name) for name in COLUMNS))
    return joined.select(
        "id",
        *merged,
        F.when(F.col("base.updated_at").isNotNull(), before).alias("before"),
    )


def drop_write_timestamps(stamped: DataFrame) -> DataFrame:
    return stamped.withColumns({name: F.col(f"{name}.value") for name in COLUMNS})


def compute_row_changes(images: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply timestamped writes and return the affected rows as plain values, with their old values in ``before``."""
    return drop_write_timestamps(
        merge_timestamped_rows(
            images_to_timestamped_rows(semi_join(images, writes, ["id"])), writes
        )
    )


class ImageTable(UpsertTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TIMESTAMPED_ROW_SCHEMA, newest_stamps)

    def take_in(self, images: DataFrame) -> None:
        """Upsert the rows of another image table, skipping those that would change nothing."""
        if (changes := self._news(images_to_timestamped_rows(images))) is not None:
            self.upsert_merged(changes)

    def take_in_cells(self, cells: DataFrame) -> None:
        """Ingest a cell log with all its versions. A compacted table is left untouched if nothing would change.

        Cells are compared with the stored rows only if that could avoid a merge, which drops stale versions anyway.
        """
        stamped = map_cells_to_timestamped_rows(cells)
        any_not_null = " OR ".join(
            f"{name} IS NOT NULL" for name in (*COLUMNS, "updated_at")
        )
        writes = stamped.filter(f"id IS NOT NULL AND ({any_not_null})")
        if self._is_sure_to_merge(writes):
            self.append(writes)
        elif (changes := self._news(stamped)) is not None:
            self.append(changes)

    def set_columns(self, df: DataFrame, timestamp: Column | str) -> None:
        """Write the columns present in ``df`` as of ``timestamp``. Ids must be unique."""
        self.upsert_merged(add_write_timestamps(df, timestamp))

    def set_features(self, df: DataFrame, timestamp: Column) -> None:
        """Write ``features`` as of ``timestamp``. Here a null clears earlier features, but does not create an image."""
        features = F.struct(timestamp, F.lit(True), "features").cast(
            TIMESTAMPED_VALUE_SCHEMA
        )
        self.upsert_merged(
            df.select("id", features.alias("features"), timestamp.alias("updated_at"))
        )

    def read(self) -> DataFrame:
        """Read the rows as plain values. The oldest commit holds most, and is not shuffled if later writes are few."""
        commits = self.log.commits()
        df = self.merged(commits[:1])
        if later_commits := commits[1:]:
            updated_ids = stage_with_stats(
                self.unmerged(later_commits).select("id").distinct()
            )
            if updated_ids.broadcastable:
                merged = merge_timestamped_rows(
                    semi_join(df, updated_ids, ["id"]), self.merged(later_commits)
                )
                df = lookup_join(df, updated_ids, ["id"], "left_anti").unionByName(
                    merged.drop("before")
                )
            else:
                df = merge_timestamped_rows(df, self.merged(later_commits))
        return self.present(df)

    def present(self, merged: DataFrame) -> DataFrame:
        """Drop timestamps and rows that only clear features. Readers that query by path or keyword skip that column."""
        has_value = " OR ".join(f"{name}.value IS NOT NULL" for name in COLUMNS)
        return drop_write_timestamps(
            merged.filter(f"{has_value} OR features IS NULL")
        ).select(TABLE_SCHEMAS["images"].names)

    def _is_sure_to_merge(self, writes: DataFrame) -> bool:
        """Return whether the table has multiple commits, or only an initial load that is older than some write."""
        commits = self.log.commits()
        if len(commits) != 1 or commits[0].level:
            return len(commits) > 1
        (latest_micros,) = (
            self.unmerged(commits).agg(F.unix_micros(F.max("updated_at"))).first()
        )
        return not writes.filter(
            F.col("updated_at") > F.timestamp_micros(F.lit(latest_micros))
        ).isEmpty()

    def _news(self, stamped: DataFrame) -> DataFrame | None:
        """Return the timestamped rows that would change the table, or None. Row hashes avoid most full comparisons."""
        if not (commits := self.log.commits()):
            return stamped
        row_hash = F.xxhash64(*COLUMNS, "updated_at").alias("digest")
        unmatched = stage_with_stats(
            stamped.select("id", row_hash).subtract(
                self.unmerged(commits).select("id", row_hash)
            )
        )
        if not unmatched.count:
            return None
        stored = self.merged(commits, unmatched).select(
            "id", F.struct("*").alias("stored")
        )
        is_newer = (
            f"coalesce({name} > stored.{name}, {name} IS NOT NULL)"
            for name in (*COLUMNS, "updated_at")
        )
        joined = lookup_join(
            semi_join(stamped, unmatched, ["id"]), stored, ["id"], "left"
        )
        changes = stage_with_stats(joined.filter(" OR ".join(is_newer)).drop("stored"))
        return changes.rows if changes.count else None
