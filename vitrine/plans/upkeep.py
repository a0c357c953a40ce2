"""Table maintenance: apply write logs and load new batches into the speed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import unpack, unpack_each
from vitrine.operators.joins import lookup_join
from vitrine.operators.snapshots import (
    BATCH_KEY,
    current_clusters,
    find_stale_keywords,
    read_recent_batches,
    with_representative,
)
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.session import run_concurrently
from vitrine.sinks.image_table import (
    COLUMNS,
    filter_data_cells,
    compute_row_changes,
    pivot_cells_to_timestamped_rows,
)
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table

__all__ = [
    "latest_image_cells",
    "merge_image_cells",
    "upsert_speed_table",
    "build_cluster_snapshots",
    "find_due_snapshots",
    "refresh_speed_table",
]


def latest_image_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Compact the cell log to the latest value and version count per row key and qualifier."""
    versions = (
        filter_data_cells(read_table(spark, source, "image_cells"))
        .drop("column_family")
        .distinct()
    )
    return (
        versions.groupBy("row_key", "qualifier")
        .agg(
            F.max(F.struct("written_at", "cell_value")).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select(
            "row_key", "qualifier", "newest.cell_value", "newest.written_at", "versions"
        )
    )


def merge_image_cells(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge pending cells into the store's copy of the image table, and return each row with its merge action."""
    table = Store(spark, out_dir).images
    images = read_table(spark, source, "images")
    writes = stage(
        pivot_cells_to_timestamped_rows(read_table(spark, source, "image_cells"))
    )
    action = F.when(F.isnull("before"), "inserted").when(
        F.col("before") != F.struct(*COLUMNS), "updated"
    )

    def merge() -> DataFrame:
        table.take_in(images)
        table.upsert_merged(writes)
        return table.read()

    merged, changes = run_concurrently(
        merge,
        lambda: stage_with_stats(
            compute_row_changes(images, writes).select("id", action.alias("action"))
        ),
    )
    return lookup_join(merged, changes, ["id"], "left", spread_by=["id"]).fillna(
        {"action": "unchanged"}
    )


def upsert_speed_table(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert a log of speed writes into the store's speed table, and return each cluster's current row."""
    table = Store(spark, out_dir).speed
    table.upsert(read_table(spark, source, "speed_writes"))
    return table.state().select(
        "keyword",
        "cluster_index",
        F.concat("keyword", F.col("cluster_index").cast("string")).alias("row_key"),
        "written_at",
        "batch_version",
        unpack("centre").alias("cluster_centroid"),
        unpack("member").alias("cluster_nearest_member"),
        "member_id",
    )


def build_cluster_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each keyword's latest batch into one record: its centres, representatives and their vectors."""
    clusters = current_clusters(read_recent_batches(spark, source))
    entries = F.sort_array(
        F.collect_list(
            F.struct("cluster_id", "cluster_center", "nearest_point", "member")
        )
    )
    return (
        with_representative(clusters, source)
        .groupBy(*BATCH_KEY)
        .agg(entries.alias("entries"))
        .select(
            *BATCH_KEY,
            unpack_each("entries.cluster_center").alias("cluster_centers"),
            F.col("entries.nearest_point").alias("cluster_nearest_point_ids"),
            unpack_each("entries.member").alias("cluster_nearest_points"),
        )
    )


def find_due_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """List the keywords whose latest batch the speed layer has not loaded, and how many batches it is behind."""
    batches = read_table(spark, source, "batch_clusters")
    stale_keywords = find_stale_keywords(
        batches, read_table(spark, source, "speed_writes")
    )
    versions = batches.selectExpr("keyword", "batch_version AS version").distinct()
    return (
        lookup_join(versions, stale_keywords, ["keyword"])
        .filter("seen_version IS NULL OR version > seen_version")
        .groupBy(*BATCH_KEY, "seen_version")
        .agg(F.count("*").cast("int").alias("batches_behind"))
    )


def refresh_speed_table(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Reload the speed table rows of keywords that have a newer batch, leaving all other rows unchanged."""
    table = Store(spark, out_dir).speed
    table.upsert(read_table(spark, source, "speed_writes"))
    refreshed_keywords = table.load_due_batches(source)
    speed_rows = table.read().withColumnRenamed("batch_version", "version")
    return lookup_join(speed_rows, refreshed_keywords, ["keyword"], "left").selectExpr(
        "keyword",
        "cluster_index",
        "version AS batch_version",
        "cluster_centroid",
        "cluster_nearest_member",
        "cluster_nearest_member_id",
        "batch_version IS NOT NULL AS refreshed",
    )
