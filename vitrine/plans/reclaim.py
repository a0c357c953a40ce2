"""Compact and garbage-collect a store to reclaim space held by obsolete data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table, with_table_overrides

__all__ = ["reclaim_store_space"]

logger = logging.getLogger(__name__)


def reclaim_store_space(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    max_dead_ratio: float = 0.0,
    skip_retention: bool = False,
) -> DataFrame:
    """Remove superseded batches, overwritten rows and orphaned image files from a store, and list what remains.

    The store first ingests the tables the source provides, including their history. Image files are rewritten only
    from small packs and packs whose fraction of dead data exceeds ``max_dead_ratio``. Every table stays readable
    throughout, a rerun completes an interrupted run, and a store without dead rows is not written to.

    Commits that held dead rows are marked as superseded and expire after the retention period. Those written by this
    run are deleted once expired, or immediately if the store was empty or ``skip_retention`` is set. Only set it if
    nothing else is reading the store. Commits from earlier runs are never deleted: ``Store.expired`` lists them for
    your retention job.
    """
    store = Store(spark, out_dir)
    source_tables = with_table_overrides(source).keys()
    was_empty = all(table.is_empty() for table in store.as_source().values())

    def compact_clusters() -> None:
        if "batch_clusters" in source_tables:
            store.clusters.take_in(read_table(spark, source, "batch_clusters"))
        store.clusters.forget_history()

    def compact_speed_table() -> None:
        if "speed_writes" in source_tables:
            store.speed.take_in(read_table(spark, source, "speed_writes"))
        store.speed.compact()

    def compact_images_and_files() -> None:
        if "images" in source_tables:
            store.images.take_in(read_table(spark, source, "images"))
        if "image_cells" in source_tables:
            store.images.take_in_cells(read_table(spark, source, "image_cells"))
        store.images.compact()
        if "image_files" in source_tables:
            referenced_paths = store.images.read().selectExpr("image_path AS file_path")
            # Don't re-ingest orphaned files that an earlier run has already removed.
            store.files.take_in(
                source, None if store.files.is_empty() else referenced_paths
            )
        store.files.keep_only(store.images, max_dead_ratio)

    run_concurrently(
        compact_clusters,
        compact_speed_table,
        compact_images_and_files,
        store.assignments.compact,
    )
    store.retire(skip_retention or was_empty)
    logger.info("%d expired paths are left in %s", len(store.expired()), store.root)
    return (
        store.clusters.read()
        .selectExpr(
            "'clusters' AS table_name",
            "keyword AS row_key",
            "cluster_id AS slot",
            "nearest_point AS target",
        )
        .union(
            store.speed.read().selectExpr(
                "'speed'", "keyword", "cluster_index", "cluster_nearest_member_id"
            )
        )
        .union(store.images.read().selectExpr("'images'", "id", "0", "image_path"))
        .union(
            store.files.read().selectExpr(
                "'files'", "file_path", "0", "sha2(content, 256)"
            )
        )
    )
