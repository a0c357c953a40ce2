"""K-means variants: k sweeps, random restarts, sampled fits, a global model and embedding clustering."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.codec import unpack, unpack_each
from vitrine.functions.vectors import divide, squared_distance
from vitrine.kernels.lloyd import KMeans
from vitrine.operators import kmeans
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.nearest import assign
from vitrine.operators.points import (
    as_one_group,
    images_with_descriptors,
    embedding_points,
    image_points,
)
from vitrine.operators.ranking import sample_per_key
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.operators.vector_sums import sum_vectors
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table

__all__ = [
    "cluster_count_sweep",
    "best_of_restarts",
    "approx_sampled_clustering",
    "cluster_whole_collection",
    "cluster_embeddings_by_label",
]

logger = logging.getLogger(__name__)

# A sampled fit is accepted if its cost is at most ratio * (cost around its clusters' own means) + margin.
SAMPLE_COST_RATIO, SAMPLE_COST_MARGIN = 1.2, 0.01


def cluster_count_sweep(
    spark: SparkSession, source: Source, max_k: int = 6
) -> DataFrame:
    """Fit 1 to ``max_k`` centres per keyword and report each cost, to help choose the number of clusters.

    Each fit is warm-started from the previous one plus a newly sampled centre, so the cost never rises with k.
    """
    models = kmeans.fit(
        image_points(read_table(spark, source, "images")),
        "keyword",
        KMeans(k=1, grow_to=max_k),
    )
    return _summarise(models).selectExpr(
        "keyword", "run AS k", "image_count", "centres", "cost"
    )


def best_of_restarts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    runs: int = 5,
) -> DataFrame:
    """Cluster each keyword with several random initialisations, and publish its lowest-cost run as a new batch."""
    store = Store(spark, out_dir)
    settings = KMeans(k=k, runs=runs)
    points = image_points(read_table(spark, source, "images"))
    models = kmeans.fit(
        points,
        "keyword",
        settings,
        None,
        store.progress_dir(store.clusters.log, settings),
    )
    # Round to 12 significant digits so runs that found the same clusters tie regardless of summation order.
    ranked = models.withColumn(
        "cost", F.format_string("%.11e", "cost").cast("double")
    ).withColumn(
        "is_best",
        F.row_number().over(Window.partitionBy("keyword").orderBy("cost", "run")) == 1,
    )
    store.clusters.publish(kmeans.explode_clusters(ranked.filter("is_best")))
    return _summarise(ranked).selectExpr(
        "keyword", "run AS run_no", "image_count", "centres", "cost", "is_best"
    )


def approx_sampled_clustering(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 3,
    sample_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Fit each keyword's centres on a uniform sample for speed, then score them on all its images.

    If a fit's cost exceeds 1.2 times the cost around its cluster means, fitting continues on all the keyword's
    images. Those keywords are listed with both costs in the ``poor_samples`` table.
    """
    images = read_table(spark, source, "images").filter(F.col("keyword").isNotNull())
    sample = stage(
        sample_per_key(images_with_descriptors(images), "keyword", sample_size, seed)
    )
    models = kmeans.fit(sample, "keyword", KMeans(k=k, seed=seed))
    is_poor_fit = (
        F.col("cost") > SAMPLE_COST_RATIO * F.col("cost_at_means") + SAMPLE_COST_MARGIN
    )
    scored = stage_with_stats(
        _score_models(image_points(images), models), poor=F.count_if(is_poor_fit)
    )
    fits = scored.rows
    report = scored.rows.filter(is_poor_fit).select("keyword", "cost", "cost_at_means")
    poor_fits = Store(spark, out_dir).publish("poor_samples", report)
    if scored.figures["poor"]:
        logger.warning(
            "the samples of %d keywords were not enough", scored.figures["poor"]
        )
        points = semi_join(image_points(images), poor_fits, ["keyword"])
        settings = KMeans(k=k, seed=seed, apply_last_move=True)
        refitted = kmeans.fit(
            points, "keyword", settings, kmeans.explode_clusters(models)
        )
        fits = fits.filter(~is_poor_fit).unionByName(_score_models(points, refitted))
    return fits.join(
        models.selectExpr("keyword", "int(point_count) AS sample_size"), "keyword"
    ).select(
        "keyword",
        "image_count",
        "sample_size",
        unpack_each("centres").alias("centres"),
        "cardinalities",
        "cost",
    )


def cluster_whole_collection(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    k: int = 16,
    min_gain: float = 0.004,
) -> DataFrame:
    """Find k visual themes across all keywords, and write the themes and each image's assignment.

    The initial centres are sampled from all images. Iteration stops once the next step's relative cost
    reduction would be at most ``min_gain``.
    """
    store = Store(spark, out_dir)
    settings = KMeans(k=k, min_gain=min_gain, tolerance=0.0)
    points = as_one_group(image_points(read_table(spark, source, "images")))
    progress_dir = store.progress_dir(store.log("themes"), settings)
    clusters = kmeans.explode_clusters(
        kmeans.fit(points, "group", settings, None, progress_dir, split_above=0)
    )

    assignments = store.publish(
        "image_themes",
        assign(points, clusters, ["group"]).select("id", "keyword", "cluster_id"),
    )
    keyword_counts = assignments.groupBy("cluster_id").agg(
        F.count_distinct("keyword").alias("keyword_count")
    )
    themes = clusters.join(keyword_counts, "cluster_id").select(
        "cluster_id",
        unpack("centre").alias("cluster_center"),
        "cardinality",
        "keyword_count",
        "cost",
        F.col("nearest_id").alias("nearest_point"),
        F.col("point_count").alias("image_count"),
    )
    return store.publish("themes", themes)


def cluster_embeddings_by_label(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Cluster dense vectors by label, using only those with the same dimension as the label's first vector."""
    vectors = embedding_points(
        read_table(spark, source, "embeddings").filter(F.col("label").isNotNull())
    )
    dimensions = vectors.groupBy("label").agg(
        F.min_by(F.array_size("vector"), "id").alias("dimension")
    )
    points = lookup_join(vectors, dimensions, ["label"], spread_by=["id"]).filter(
        "array_size(vector) = dimension"
    )
    return kmeans.explode_clusters(kmeans.fit(points, "label", KMeans(k=k))).select(
        "label",
        "cluster_id",
        F.expr("int(octet_length(centre) / 8) AS dimension"),
        F.col("point_count").alias("vector_count"),
        unpack("centre").alias("cluster_center"),
        "cardinality",
        F.col("nearest_id").alias("nearest_vec_id"),
    )


def _score_models(points: DataFrame, models: DataFrame) -> DataFrame:
    """Score each keyword's centres on all its points, returning ``cardinalities``, ``cost`` and ``cost_at_means``."""
    keys = ["keyword", "cluster_id"]
    clusters = kmeans.explode_clusters(models).select(*keys, "centre")
    assignments = assign(points, clusters, keep_vector=True)
    sums = sum_vectors(
        assignments.selectExpr(
            *keys, "1L AS images", "squared_distance AS cost", "vector"
        ),
        keys,
    )
    # Cost around the centre exceeds cost around the mean by image count * squared distance from mean to centre.
    excess_cost = F.col("images") * squared_distance(
        divide("vector", F.col("images")), "centre"
    )
    sorted_clusters = F.sort_array(
        F.collect_list(F.struct("cluster_id", "images", "centre"))
    )
    return (
        sums.join(clusters, keys)
        .withColumn("excess", excess_cost)
        .groupBy("keyword")
        .agg(
            F.sum("images").alias("image_count"),
            sorted_clusters["centre"].alias("centres"),
            sorted_clusters["images"].alias("cardinalities"),
            F.sum("cost").alias("cost"),
            F.sum(F.greatest(F.col("cost") - F.col("excess"), F.lit(0.0))).alias(
                "cost_at_means"
            ),
        )
    )


def _summarise(models: DataFrame) -> DataFrame:
    return models.withColumnRenamed("point_count", "image_count").withColumn(
        "centres", unpack_each("clusters.centre")
    )
