"""The speed table: the centroid and currently displayed image for each keyword and cluster index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.functions.codec import encode
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.ranking import first_per_key
from vitrine.operators.snapshots import (
    BATCH_KEY,
    current_clusters,
    find_stale_keywords,
    read_recent_batches,
    snapshot_state,
)
from vitrine.operators.staging import StagedTable, stage_with_stats, stage
from vitrine.schemas import TABLE_SCHEMAS, TIMESTAMP
from vitrine.sinks.upserts import UpsertTable
from vitrine.sources.tables import Source, LookupKeys

KEY_COLUMNS = ["keyword", "cluster_index"]
SPEED_SCHEMA = StructType(
    [*TABLE_SCHEMAS["speed_writes"], StructField("member_emitted_at", TIMESTAMP)]
)


def latest_speed_rows(writes: DataFrame) -> DataFrame:
    """Return the latest write for each cluster."""
    return first_per_key(writes, KEY_COLUMNS, [F.desc("written_at")])


def decode_state(df: DataFrame) -> DataFrame:
    """Decode speed rows into state rows, with binary ``centre`` and ``member`` columns and a ``member_id``."""
    decoded = {
        "centre": F.unbase64("cluster_centroid"),
        "member": F.unbase64("cluster_nearest_member"),
    }
    renamed = df.withColumnRenamed("cluster_nearest_member_id", "member_id")
    return renamed.withColumns(decoded).drop(
        "cluster_centroid", "cluster_nearest_member"
    )


class SpeedTable(UpsertTable):
    """A last-write-wins table of clusters. A write with a null centroid is a tombstone that deletes the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SPEED_SCHEMA, latest_speed_rows)

    def present(self, merged: DataFrame) -> DataFrame:
        return merged.filter(F.col("cluster_centroid").isNotNull())

    def state(self, keywords: LookupKeys | None = None) -> DataFrame:
        """Return the decoded rows, optionally restricted to the given keywords."""
        return decode_state(
            self.read() if keywords is None else self.read_matching(keywords)
        )

    def take_in(self, writes: DataFrame) -> None:
        """Ingest a write log, skipping writes that are not newer than their cluster's stored row."""
        if commits := self.log.commits():
            stored = self.merged(commits).select(
                *KEY_COLUMNS, F.col("written_at").alias("stored_at")
            )
            newer = stage_with_stats(
                lookup_join(writes, stored, KEY_COLUMNS, "left").filter(
                    "stored_at IS NULL OR stored_at < written_at"
                )
            )
            if not newer.count:
                return
            writes = newer.rows
        self.append(writes)

    def write_state(self, state: DataFrame) -> None:
        """Upsert changed rows of ``state()``, timestamped after the rows they replace regardless of clock skew."""
        stored_columns = {
            "written_at": F.expr(
                "greatest(current_timestamp(), written_at + INTERVAL 1 MICROSECOND)"
            ),
            "cluster_centroid": encode("centre"),
            "cluster_nearest_member": encode("member"),
            "cluster_nearest_member_id": F.col("member_id"),
        }
        self.upsert_merged(state.withColumns(stored_columns))

    def replace_keywords(self, state: DataFrame) -> None:
        """Replace all rows for the state's keywords in one commit, deleting cluster indexes absent from the state."""
        existing = self.merged(self.log.commits(), state)
        self.write_state(
            state.join(existing.select(*KEY_COLUMNS, "written_at"), KEY_COLUMNS, "full")
        )

    def ahead_of_table(self, clusters: DataFrame) -> DataFrame:
        """Return each keyword's latest batch in ``clusters`` if the table has an older batch or fewer rows of it."""
        progress = F.struct(
            F.max("batch_version").alias("version"), F.count("*").alias("size")
        )
        loaded = (
            self.read_matching(clusters)
            .groupBy("keyword")
            .agg(progress.alias("loaded"))
        )
        batch_size = F.count("*").over(Window.partitionBy("keyword"))
        latest = (
            current_clusters(clusters)
            .withColumn("size", batch_size)
            .join(loaded, "keyword", "left")
        )
        return latest.filter(
            "loaded IS NULL OR struct(batch_version AS version, size) > loaded"
        ).drop("loaded", "size")

    def load_due_batches(self, source: Source) -> StagedTable:
        """Overwrite stale keywords with the source's newer batches, and return those keywords."""
        batches = read_recent_batches(self.log.spark, source)
        stale_keywords = stage_with_stats(
            find_stale_keywords(batches, self.read()).select(*BATCH_KEY)
        )
        if stale_keywords.count:
            self.replace_keywords(
                snapshot_state(semi_join(batches, stale_keywords, BATCH_KEY), source)
            )
        return stale_keywords

    def load_arrivals(self, source: Source, new_rows: DataFrame) -> None:
        """Load the source batches that ``new_rows`` belong to, without reading earlier batches or other keywords."""
        latest = new_rows.groupBy("keyword").agg(
            F.max("batch_version").alias("batch_version")
        )
        latest = stage_with_stats(latest, oldest=F.min("batch_version"))
        is_recent = F.col("batch_version") >= latest.figures["oldest"]
        recent = read_recent_batches(self.log.spark, source).filter(is_recent)
        self.replace_keywords(
            snapshot_state(
                self.ahead_of_table(stage(semi_join(recent, latest, BATCH_KEY))), source
            )
        )
