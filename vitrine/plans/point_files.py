"""Standalone clustering of text point files, with each file clustered independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.codec import pack, unpack
from vitrine.functions.point_lines import (
    EMPTY_CLUSTER_TAG,
    format_point,
    parse_point,
    parse_tag,
    remove_non_printable,
)
from vitrine.kernels.lloyd import DEFAULT_FACTOR, SEEDING_FACTORS, KMeans
from vitrine.operators import kmeans
from vitrine.operators.joins import lookup_join
from vitrine.operators.nearest import assign
from vitrine.operators.points import image_points, line_points
from vitrine.operators.ranking import running_sum
from vitrine.operators.staging import stage
from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sources.files import read_point_folder
from vitrine.sources.tables import Source, read_table

__all__ = [
    "parse_point_lines",
    "cluster_point_files",
    "seed_and_allocate_point_files",
    "repair_centroid_files",
    "resume_point_file_clustering",
    "export_keyword_point_files",
]


def parse_point_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse each line into a point of any dimension and a tag. Malformed lines are counted and quarantined."""
    store = Store(spark, out_dir)
    text = remove_non_printable("line")
    lines = read_table(spark, source, "point_lines").withColumns(
        {"point": parse_point(text), "tag": parse_tag(text)}
    )
    parsed = store.publish(
        "parsed_lines", lines.withColumn("dimension", F.array_size("point"))
    )
    store.set_aside(
        "lines",
        parsed.filter(F.isnull("dimension")).select("file_name", "line_no", "line"),
    )
    return parsed.select("file_name", "line_no", "point", "dimension", "tag")


def parse_point_folder(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``parse_point_lines`` on a text file or a folder of text files."""
    return parse_point_lines(
        spark, {"point_lines": lambda: read_point_folder(spark, path)}, out_dir
    )


def cluster_point_files(
    spark: SparkSession, source: Source, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Fit k centres to each file of 2-D points, and write the centres and cluster-tagged points as text."""
    clusters = _cluster_lines(
        read_table(spark, source, "point_lines"), Store(spark, out_dir), KMeans(k=k)
    )
    return _with_xy(clusters, "point").select(
        "file_name", "cluster_index", "x", "y", "cardinality", "point_count"
    )


def cluster_point_folder(
    spark: SparkSession,
    name: str,
    path: str,
    out_dir: str | None = None,
    k: int = 3,
    dimension: int = 2,
    pooled: bool = False,
) -> DataFrame:
    """Cluster the text files at ``path`` and write the results under ``name``.

    Files are clustered independently unless ``pooled`` is set, which combines them into one dataset called ``name``.
    """
    lines = read_point_folder(spark, path)
    if pooled:
        numbered = running_sum(
            lines.withColumn("name", F.lit(name)),
            ["name"],
            ["file_name", "line_no"],
            F.lit(1),
        )
        lines = numbered.selectExpr("name AS file_name", "through AS line_no", "line")
    store = Store(spark, Store(spark, out_dir).path(name))
    clusters = _cluster_lines(lines, store, KMeans(k=k), dimension)
    return clusters.selectExpr(
        "file_name", "cluster_index", "point AS centre", "cardinality", "point_count"
    )


def seed_and_allocate_point_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    factors: tuple[float, ...] = SEEDING_FACTORS,
) -> DataFrame:
    """Seed k initial centres per file, tag each point with its nearest centre, and write both as text."""
    store = Store(spark, out_dir)
    points = _parse_points(read_table(spark, source, "point_lines"), store)
    seeds = kmeans.seed_centres(points, "file_name", KMeans(k=k, factors=factors))
    seed_flags = seeds.selectExpr("file_name", "seed_id AS id", "true AS is_centre")
    tagged, _ = run_concurrently(
        lambda: _write_tagged(points, seeds, store),
        lambda: _write_centres(seeds, store),
    )
    return _with_xy(
        lookup_join(tagged, seed_flags, ["file_name", "id"], "left"), "vector"
    ).selectExpr(
        "file_name",
        "id AS line_no",
        "x",
        "y",
        "cluster_index",
        "is_centre IS NOT NULL AS is_centre",
    )


def repair_centroid_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    factor: float = DEFAULT_FACTOR,
) -> DataFrame:
    """Repair and rewrite the centroid files left by interrupted runs.

    Lines that are malformed, truncated or tagged as an empty cluster are dropped. Replacements are then seeded from
    the points until each file has k centres again.
    """
    centroid_lines = read_table(spark, source, "centroid_lines")
    valid_centres = _parse_stored_centres(
        centroid_lines.filter(F.col("line").contains(";"))
    )
    renumbered = running_sum(valid_centres, ["file_name"], ["id"], F.lit(1)).withColumn(
        "cluster_id", F.col("through").cast("int")
    )

    slots = (
        centroid_lines.select("file_name")
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {k})) AS cluster_id")
    )
    initial_centres = slots.join(renumbered, ["file_name", "cluster_id"], "left")
    points = line_points(read_table(spark, source, "point_lines"))
    seeds = kmeans.seed_centres(
        points, "file_name", KMeans(factors=(factor,)), initial_centres
    )

    columns = ["file_name", "cluster_id", "centre"]
    repaired = renumbered.select(columns).unionByName(
        seeds.select(*columns, "seed_id"), allowMissingColumns=True
    )
    centres = _write_centres(stage(repaired), Store(spark, out_dir))
    return _with_xy(centres, "point").selectExpr(
        "file_name", "cluster_index", "x", "y", "seed_id AS point_line_no"
    )


def resume_point_file_clustering(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    factor: float = DEFAULT_FACTOR,
) -> DataFrame:
    """Resume interrupted runs, iterating from each saved centroid file until its centres converge.

    Centres are checkpointed after every iteration, so this job can itself be interrupted and rerun.
    """
    stored_centres = _parse_stored_centres(
        read_table(spark, source, "centroid_lines").filter(
            F.col("line_no").between(1, k)
        )
    )
    clusters = _cluster_lines(
        read_table(spark, source, "point_lines"),
        Store(spark, out_dir),
        KMeans(k=k, factors=(factor,), apply_last_move=True),
        start=kmeans.pad_to_k_slots(
            stored_centres.withColumn("cluster_id", F.col("id").cast("int")),
            "file_name",
            k,
        ),
        split_above=0,
        passes_per_save=1,
    )
    return _with_xy(clusters, "point").selectExpr(
        "file_name", "cluster_id AS centre_no", "x", "y", "cardinality"
    )


def export_keyword_point_files(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write each keyword's descriptors as text point files, and return the points read back from them."""
    files = Store(spark, out_dir).point_files("keyword_points")
    files.write(
        image_points(read_table(spark, source, "images")),
        "keyword",
        format_point(unpack("vector")),
        "id",
    )
    return files.read().select(
        F.col("name").alias("keyword"), parse_point("line").alias("point")
    )


def _cluster_lines(
    lines: DataFrame, store: Store, settings: KMeans, dimension: int = 2, **fit_kwargs
) -> DataFrame:
    points = _parse_points(lines, store, dimension)
    progress_dir = store.progress_dir(store.log("cluster_sizes"), settings)
    clusters = kmeans.explode_clusters(
        kmeans.fit(
            points, "file_name", settings, progress_dir=progress_dir, **fit_kwargs
        )
    )
    _, centres = run_concurrently(
        lambda: _write_tagged(points, clusters, store),
        lambda: _write_centres(clusters, store),
    )
    sizes = centres.select(
        "file_name",
        "cluster_id",
        "cluster_index",
        "point",
        "cardinality",
        "point_count",
    )
    return store.publish("cluster_sizes", sizes)


def _parse_points(lines: DataFrame, store: Store, dimension: int = 2) -> DataFrame:
    """Parse the lines once, quarantine the invalid ones, and return the valid points."""
    parsed = stage(
        line_points(lines, dimension).withColumn(
            "line", F.when(F.isnull("vector"), F.col("line"))
        )
    )
    store.set_aside(
        "lines",
        parsed.filter(F.isnull("vector")).selectExpr(
            "file_name", "id AS line_no", "line"
        ),
    )
    return parsed.filter(F.col("vector").isNotNull()).drop("line")


def _parse_stored_centres(centroid_lines: DataFrame) -> DataFrame:
    """Parse centres from centroid files, skipping lines that are malformed or tagged as an empty cluster."""
    candidate_lines = centroid_lines.filter(
        ~remove_non_printable("line").endswith(f";{EMPTY_CLUSTER_TAG}")
    )
    points = line_points(candidate_lines).filter(F.col("vector").isNotNull())
    return points.select("file_name", "id", pack("vector").alias("centre"))


def _write_tagged(points: DataFrame, clusters: DataFrame, store: Store) -> DataFrame:
    """Write each point as a line tagged with its cluster index, and return the tagged points."""
    tagged = assign(points, clusters, ["file_name"], keep_vector=True)
    line = format_point(F.col("vector"), F.col("cluster_index"))
    store.point_files("tagged_points").write(
        tagged, "file_name", line, "id", counted=points
    )
    return tagged


def _write_centres(clusters: DataFrame, store: Store) -> DataFrame:
    """Write centroid files, whose lines end in ';', and return the clusters with ``point`` and ``cluster_index``."""
    centres = clusters.withColumns(
        {"point": unpack("centre"), "cluster_index": F.col("cluster_id") - 1}
    )
    store.point_files("centres").write(
        centres, "file_name", format_point(F.col("point"), F.lit("")), "cluster_id"
    )
    return centres


def _with_xy(df: DataFrame, point_col: str) -> DataFrame:
    return df.withColumns({"x": F.col(point_col)[0], "y": F.col(point_col)[1]})
