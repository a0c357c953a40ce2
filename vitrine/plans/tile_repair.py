"""Gallery tile repair: give every cluster a representative image that can be displayed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import decode_descriptor
from vitrine.functions.vectors import squared_distance
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.nearest import distances_to_all_centres
from vitrine.operators.pictures import extract_photo_descriptors
from vitrine.operators.points import image_points
from vitrine.operators.ranking import first_per_key, top_per_key
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.session import run_concurrently
from vitrine.sinks.speed_table import KEY_COLUMNS
from vitrine.sinks.store import Store
from vitrine.sources.tables import (
    Source,
    lookup_rows,
    follow,
    is_stored,
    locate,
    read_table,
    with_table_overrides,
)

__all__ = ["repair_gallery_tiles"]

NEAREST_FIRST = ["squared_distance", "id"]
# Number of next-nearest candidates to check per tile on each attempt. A final attempt checks all remaining ones.
CANDIDATES_PER_ATTEMPT = (4, 32, 256, 1000, 1000, 1000)


def repair_gallery_tiles(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Replace each non-displayable member in the speed table with its keyword's nearest displayable image.

    An image is displayable if it has the cluster's keyword, a valid descriptor, and a complete JPEG, GIF, BMP or
    PNG file. A displayable member is ``kept`` regardless of its distance. A cluster whose keyword has no such image
    is marked ``unmendable`` and left unchanged. Only the ``replaced`` rows are written to the store's speed table.
    The ``repaired_tiles`` table also holds each image's bytes.

    Image files are looked up by key, nearest first, and only as needed. A plain file table does not support key
    lookups, so it is ingested into the store first.
    """
    store = Store(spark, out_dir)
    ingest_tasks = [
        lambda: store.speed.take_in(read_table(spark, source, "speed_writes"))
    ]
    if not is_stored(files := locate(source, "image_files")):
        ingest_tasks.append(lambda: store.files.take_in(source))
    run_concurrently(*ingest_tasks)
    source = with_table_overrides(
        source, image_files=files if is_stored(files) else store.files
    )

    state = store.speed.state()
    tiles = stage_with_stats(
        _with_pictures(state, source), broken=F.count_if(F.isnull("content"))
    )
    result = tiles.rows.withColumn(
        "action", F.when(F.isnull("content"), "unmendable").otherwise("kept")
    )
    if tiles.figures["broken"]:
        broken_tiles = (
            tiles.rows.filter(F.isnull("content"))
            .select(state.columns)
            .drop("member_id")
        )
        replacements = _find_nearest_displayable(
            broken_tiles, source
        ).withColumnRenamed("id", "member_id")
        if (
            replaced := stage_with_stats(
                _with_pictures(broken_tiles.join(replacements, KEY_COLUMNS), source)
            )
        ).count:
            store.speed.write_state(
                replaced.rows.withColumn(
                    "member_emitted_at", F.lit(None).cast("timestamp")
                )
            )
            unchanged = lookup_join(
                result,
                replaced.rows.select(KEY_COLUMNS),
                KEY_COLUMNS,
                "left_anti",
                spread_by=KEY_COLUMNS,
            )
            result = unchanged.unionByName(
                replaced.rows.withColumn("action", F.lit("replaced"))
            )
    display_exprs = {
        "member_id": F.col("member_id"),
        "distance": F.sqrt(squared_distance("member", "centre")),
        "image_path": F.col("image_path"),
        "sha256": F.sha2("content", 256),
        "content": F.col("content"),
    }
    columns = (
        F.when(F.col("content").isNotNull(), expr).alias(name)
        for name, expr in display_exprs.items()
    )
    return store.publish(
        "repaired_tiles", result.select(*KEY_COLUMNS, "action", *columns)
    ).drop("content")


def _with_pictures(tiles: DataFrame, source: Source) -> DataFrame:
    """Add each tile's member vector and path from the image table, plus its ``content`` if it is displayable."""
    member_columns = (
        F.col("keyword").alias("member_keyword"),
        "image_path",
        decode_descriptor("features").alias("member"),
    )
    members = follow(
        tiles.drop("member"),
        "member_id",
        source,
        "images",
        lambda df: df.select("member_id", *member_columns),
    )
    is_valid = (F.col("member_keyword") == F.col("keyword")) & F.col(
        "member"
    ).isNotNull()
    paths = members.withColumn(
        "image_path", F.when(is_valid, F.col("image_path"))
    ).drop("member_keyword")
    return follow(paths, "image_path", source, "image_files", _filter_valid_pictures)


def _filter_valid_pictures(files: DataFrame) -> DataFrame:
    checked = extract_photo_descriptors(
        files.select("image_path", "content"), extractor=None
    )
    return checked.filter(F.col("format").isNotNull()).select("image_path", "content")


def _find_nearest_displayable(tiles: DataFrame, source: Source) -> DataFrame:
    """Return the ``id`` of each tile's nearest displayable image, if there is one."""
    spark = tiles.sparkSession
    images = image_points(
        read_table(spark, source, "images").filter(F.col("image_path").isNotNull()),
        "image_path",
    )
    distances = distances_to_all_centres(
        images, tiles.selectExpr("keyword", "cluster_index AS cluster_id", "centre")
    )
    # Deduplicate by file so a reposted photo is checked once. Only the nearest image per file can be selected.
    by_file = distances.withColumnRenamed("cluster_id", "cluster_index").groupBy(
        *KEY_COLUMNS, "image_path"
    )
    remaining = stage_with_stats(
        by_file.agg(F.min(F.struct(*NEAREST_FIRST)).alias("best")).select(
            *KEY_COLUMNS, "image_path", "best.*"
        )
    )

    matches = [remaining.rows.limit(0)]
    limits = iter(CANDIDATES_PER_ATTEMPT)
    while remaining.count:
        limit = next(limits, None)
        candidates = (
            stage(
                top_per_key(remaining.rows, KEY_COLUMNS, NEAREST_FIRST, limit).drop(
                    "place"
                )
            )
            if limit
            else remaining.rows
        )
        files = lookup_rows(
            spark,
            source,
            "image_files",
            candidates.selectExpr("image_path AS file_path"),
        )
        displayable = semi_join(
            candidates,
            _filter_valid_pictures(files.withColumnRenamed("file_path", "image_path")),
            ["image_path"],
        )
        matches.append(stage(first_per_key(displayable, KEY_COLUMNS, NEAREST_FIRST)))
        unmatched_by_tile = candidates.join(
            matches[-1], KEY_COLUMNS, "left_anti"
        ).groupBy(*KEY_COLUMNS)
        last_checked = unmatched_by_tile.agg(
            F.max(F.struct(*NEAREST_FIRST)).alias("reach")
        )
        remaining = stage_with_stats(
            lookup_join(remaining.rows, last_checked, KEY_COLUMNS)
            .filter(F.struct(*NEAREST_FIRST) > F.col("reach"))
            .drop("reach")
        )
    return reduce(DataFrame.unionByName, matches).select(*KEY_COLUMNS, "id")
