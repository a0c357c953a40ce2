"""Grouped k-means: fit a separate model for every group in a DataFrame.

Groups are counted first. A group within the per-task row limit is shuffled once and fitted in a single
task. A larger group is split into blocks distributed across the cluster, and each step runs as a
Spark pass (see ``blocks``). Both paths apply the same algorithm to every point, so the limit does not
affect the result.

Each model is checkpointed with a digest of its group's points. An interrupted job reuses the models whose
digest still matches, so it can be resumed even after its input has changed.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from vitrine.kernels.batches import group_batches_by_key, to_matrix
from vitrine.kernels.lloyd import DONE, DRAW, MOVE, KMeans, Model, Tally
from vitrine.operators.blocks import fit_in_passes
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.ranking import first_per_key
from vitrine.operators.staging import stage_with_stats
from vitrine.schemas import BINARY, DOUBLE, INT, LONG, STRING, struct_schema
from vitrine.session import new_temp_path, rows_per_task, get_partition_count
from vitrine.sinks.commits import CommitLog

# Single-task groups are checkpointed in buckets of roughly this many times the row limit per core.
TASKS_PER_BUCKET = 4
MAX_BUCKETS = 64
MODELS_PER_BATCH = 500


def fit(
    points: DataFrame,
    key: str,
    settings: KMeans = KMeans(),
    start: DataFrame | None = None,
    progress_dir: str | None = None,
    split_above: int | None = None,
    passes_per_save: int = 3,
) -> DataFrame:
    """Cluster each group's points, and return one model per group and run.

    Args:
        points: Rows with a non-null ``key``, an ``id`` that orders points within a group, and a ``vector``.
        start: Initial centres as rows of ``key``, ``cluster_id`` and a packed ``centre`` (null for an empty
            slot). If given, only these groups are clustered. Otherwise every group samples ``settings.k`` seeds.
        progress_dir: Checkpoint directory for finished groups and the intermediate centres of split groups.
            Rerunning with the same directory and settings reuses the work on unchanged groups and fits new ones.
            A changed group warm-starts from its saved centres, unless ``start`` or ``factors`` fix its initialisation.
        split_above: Overrides the session's per-task row limit. Use 0 to fit every group in distributed passes.
        passes_per_save: Checkpoint interval, i.e. the maximum number of passes lost on interruption.

    Returns:
        ``key``, ``run``, ``iterations``, ``point_count``, the total ``cost`` and the ``clusters`` array.
    """
    spark = points.sparkSession
    checkpoint_dir = progress_dir or new_temp_path(spark)
    row_limit = rows_per_task(spark) if split_above is None else split_above
    points = points.select(F.col(key).alias("key"), "id", "vector")
    schema = _model_schema(points.schema["key"].dataType, points.schema["id"].dataType)
    finished_log = CommitLog(spark, f"{checkpoint_dir}/finished", schema)
    pass_log = CommitLog(spark, f"{checkpoint_dir}/passes", struct_schema(model=schema))

    groups = _count_groups(
        points,
        start.withColumnRenamed(key, "key") if start else None,
        settings,
        bool(progress_dir),
    )
    saved = None
    if progress_dir and (finished_log.commits() or pass_log.commits()):
        saved = finished_log.read().unionByName(pass_log.read().select("model.*"))
        completed = (
            finished_log.read()
            .select("key", "digest", F.lit(True).alias("is_done"))
            .distinct()
        )
        groups = groups.join(completed, ["key", "digest"], "left").withColumn(
            "slots", F.expr("if(is_done, null, slots)")
        )

    is_large = F.col("count") > row_limit
    needs_fit = F.col("slots").isNotNull()
    is_single_task = needs_fit & ~is_large
    is_split = needs_fit & is_large
    filters = {"whole": is_single_task, "split": is_split, "all": F.lit(True)}
    staged = stage_with_stats(
        groups,
        **{name: F.sum(F.when(cond, F.col("count"))) for name, cond in filters.items()},
    )
    groups, row_counts = staged.rows, staged.figures
    get_models = partial(
        _resume_or_init_models,
        saved=saved,
        settings=settings,
        schema=schema,
        is_open=not (start or settings.factors),
    )

    if row_counts["whole"]:
        excluded_keys = groups.where(~is_single_task).select("key")
        subset = (
            points
            if row_counts["whole"] == row_counts["all"]
            else lookup_join(points, excluded_keys, ["key"], "left_anti", ["id"])
        )
        for bucket_points, in_bucket, bucket_size in _split_into_buckets(
            subset, row_counts["whole"]
        ):
            models = get_models(groups.where(is_single_task & in_bucket))
            finished_log.write(
                _fit_in_tasks(
                    bucket_points,
                    models,
                    settings,
                    get_partition_count(spark, bucket_size),
                )
            )
    if row_counts["split"]:
        split_groups = groups.where(is_split)
        subset = (
            points
            if row_counts["split"] == row_counts["all"]
            else semi_join(points, split_groups, ["key"])
        )
        finished_log.write(
            fit_in_passes(
                subset,
                row_counts["split"],
                get_models(split_groups),
                settings,
                pass_log.path,
                passes_per_save,
            )
        )

    results = (
        finished_log.read()
        if saved is None
        else finished_log.read().join(groups, ["key", "digest"], "left_semi")
    )
    if settings.grow_to:
        # Drop runs that found no new point to add, since they duplicate the previous run.
        results = results.where(f"run = 1 OR size(clusters) = {settings.k} + run - 1")
    return results.select(
        F.col("key").alias(key),
        "run",
        "iterations",
        F.expr(
            "aggregate(clusters.cardinality, 0L, (total, part) -> total + part) AS point_count"
        ),
        F.expr(
            "aggregate(sort_array(clusters.cost), 0D, (total, part) -> total + part) AS cost"
        ),
        "clusters",
    )


def seed_centres(
    points: DataFrame, key: str, settings: KMeans, start: DataFrame | None = None
) -> DataFrame:
    """Seed each group's empty slots by weighted sampling, without running any k-means iterations.

    Returns the sampled centres in ``explode_clusters`` format, with the point's ``seed_id`` and the draw's ``seed_weight``.
    """
    clusters = explode_clusters(
        fit(points, key, replace(settings, max_iterations=0), start)
    )
    return clusters.where(F.col("seed_id").isNotNull())


def explode_clusters(models: DataFrame) -> DataFrame:
    """Return one row per cluster with ``cluster_id``, ``centre``, ``cardinality``, ``cost`` and the group's point
    nearest the centre (``nearest_id``, ``nearest_squared``), along with the model's other columns.
    """
    return models.drop("cost").select("*", F.inline("clusters")).drop("clusters")


def with_empty_slots(
    centres: DataFrame, key: str, groups: DataFrame, cluster_ids: Column
) -> DataFrame:
    """Build ``start`` rows from the centres plus an empty slot for each id in each group's ``cluster_ids`` array."""
    empty_slots = groups.select(key, F.explode(cluster_ids).alias("cluster_id"))
    return centres.select(key, "cluster_id", "centre").unionByName(
        empty_slots, allowMissingColumns=True
    )


def pad_to_k_slots(centres: DataFrame, key: str, k: int) -> DataFrame:
    """Build ``start`` rows from the centres plus an empty slot for each id in 1..k missing from their group."""
    existing_ids = centres.groupBy(key).agg(F.collect_set("cluster_id").alias("taken"))
    return with_empty_slots(
        centres,
        key,
        existing_ids,
        F.array_except(F.sequence(F.lit(1), F.lit(k)), "taken"),
    )


def _model_schema(key: DataType, id_type: DataType) -> StructType:
    cluster_type = struct_schema(
        cluster_id=INT,
        centre=BINARY,
        cardinality=LONG,
        cost=DOUBLE,
        nearest_squared=DOUBLE,
        nearest_id=id_type,
        seed_id=id_type,
        seed_weight=DOUBLE,
    )
    clusters_type = ArrayType(cluster_type)
    return struct_schema(
        key=key,
        run=INT,
        step=STRING,
        clusters=clusters_type,
        previous=clusters_type,
        iterations=INT,
        draws=INT,
        digest=LONG,
    )


def _count_groups(
    points: DataFrame, start: DataFrame | None, settings: KMeans, with_digest: bool
) -> DataFrame:
    """Return each group's row ``count``, ``digest`` and initial ``slots`` (null if it needs no fitting)."""
    content_hash = F.bit_xor(F.xxhash64("id", "vector")) if with_digest else F.lit(0)
    groups = points.groupBy("key").agg(
        F.count("*").alias("count"), content_hash.alias("digest")
    )
    if start is None:
        empty_slot_sql = "struct(n AS cluster_id, binary(null) AS centre)"
        groups = groups.withColumn(
            "slots",
            F.expr(f"transform(sequence(1, {settings.k}), n -> {empty_slot_sql})"),
        )
    else:
        slots = start.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("cluster_id", "centre"))).alias(
                "slots"
            )
        )
        if not settings.max_iterations:
            slots = slots.where("exists(slots, slot -> slot.centre IS NULL)")
        groups = groups.join(slots.hint("merge"), "key", "left")
    return groups.withColumn("digest", F.xxhash64("digest", "count", "slots"))


def _split_into_buckets(
    points: DataFrame, count: int
) -> Iterator[tuple[DataFrame, Column, int]]:
    """Bucket points by key hash, yielding each bucket's points, key predicate and approximate row count.

    The points are first written partitioned by bucket, so each bucket scans only its own partition.
    """
    spark = points.sparkSession
    rows_per_bucket = (
        TASKS_PER_BUCKET * spark.sparkContext.defaultParallelism * rows_per_task(spark)
    )
    if (num_buckets := min(MAX_BUCKETS, math.ceil(count / rows_per_bucket))) == 1:
        yield points, F.lit(True), count
        return
    bucket_col = F.pmod(F.xxhash64("key"), F.lit(num_buckets))
    temp_path = new_temp_path(spark)
    bucketed = points.withColumn("bucket", bucket_col)
    bucketed.write.partitionBy("bucket").parquet(temp_path)
    partitioned = spark.read.schema(bucketed.schema).parquet(temp_path)
    for bucket_id in range(num_buckets):
        yield partitioned.where(F.col("bucket") == bucket_id).drop(
            "bucket"
        ), bucket_col == bucket_id, count // num_buckets


def _resume_or_init_models(
    groups: DataFrame,
    *,
    saved: DataFrame | None,
    settings: KMeans,
    schema: StructType,
    is_open: bool,
) -> DataFrame:
    """Return a model per group and run: the most advanced checkpoint if the group is unchanged, else a new model."""
    runs = groups.withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.lit(settings.runs)))
    )
    if saved is None:
        return _init_models(runs, settings, schema)
    progress_order = [
        F.col("step") != DONE,
        F.desc("iterations"),
        F.desc("draws"),
        F.xxhash64("step", "clusters"),
    ]
    unchanged_models = first_per_key(
        saved.join(groups, ["key", "digest"], "left_semi"),
        ["key", "run"],
        progress_order,
    )
    runs = runs.join(unchanged_models, "key", "left_anti")
    if is_open:
        centre_sql = (
            "get(filter(clusters, kept -> kept.cluster_id = slot.cluster_id), 0).centre"
        )
        slots = F.expr(
            f"transform(slots, slot -> struct(slot.cluster_id AS cluster_id, {centre_sql} AS centre))"
        )
        stale_models = first_per_key(saved, ["key", "run"], progress_order).select(
            "key", "run", "clusters"
        )
        runs = runs.join(stale_models, ["key", "run"], "left").withColumn(
            "slots", slots
        )
    return _init_models(runs, settings, schema).unionByName(unchanged_models)


def _init_models(runs: DataFrame, settings: KMeans, schema: StructType) -> DataFrame:
    """Build initial models. Supplied centres are updated first; empty slots are then reseeded like empty clusters."""
    has_centres = F.expr("exists(slots, slot -> slot.centre IS NOT NULL)")
    step = F.when(has_centres & (settings.max_iterations > 0), MOVE).otherwise(DRAW)
    initial_clusters_sql = "transform(slots, slot -> struct(slot.cluster_id, slot.centre, 0, null, null, null, null, null))"
    clusters_type = schema["clusters"].dataType
    return runs.select(
        "key",
        "run",
        step.alias("step"),
        F.expr(initial_clusters_sql).cast(clusters_type).alias("clusters"),
        F.array().cast(clusters_type).alias("previous"),
        F.lit(0).alias("iterations"),
        F.lit(0).alias("draws"),
        "digest",
    )


def _fit_in_tasks(
    points: DataFrame, models: DataFrame, settings: KMeans, num_partitions: int
) -> DataFrame:
    """Partition models and points by key, models first, and fit each partition's groups sequentially.

    Sorting the union lets many small groups share an Arrow batch, whereas a cogroup would create one per group.
    """
    return (
        points.unionByName(
            models.select("key", F.struct("*").alias("model")), allowMissingColumns=True
        )
        .repartition(num_partitions, "key")
        .sortWithinPartitions("key", F.asc_nulls_first("id"))
        .mapInArrow(
            partial(
                _fit_groups, settings=settings, schema=to_arrow_schema(models.schema)
            ),
            models.schema,
        )
    )


def _fit_groups(
    batches: Iterator[pa.RecordBatch], *, settings: KMeans, schema: pa.Schema
):
    fitted_rows = []
    for group_batches in group_batches_by_key(batches, ["key"]):
        first_batch = next(group_batches)
        if not first_batch["id"].null_count:
            raise RuntimeError(
                f"the group {first_batch['key'][0]} has appeared since the points were counted; stage them"
            )
        group = pa.Table.from_batches([first_batch, *group_batches])
        models = map(
            Model.from_row, group["model"][: group["id"].null_count].to_pylist()
        )
        points = group.select(["id", "vector"]).filter(group["vector"].is_valid())
        if len(points):
            fitted_rows += [
                model.to_row() for model in _fit_group(points, models, settings)
            ]
        if len(fitted_rows) >= MODELS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(fitted_rows, schema)
            fitted_rows = []
    yield pa.RecordBatch.from_pylist(fitted_rows, schema)


def _fit_group(
    group: pa.Table, models: Iterator[Model], settings: KMeans
) -> Iterator[Model]:
    ids = group["id"]
    points = to_matrix(group["vector"])
    pending = list(models)
    while pending:
        model = pending.pop()
        while model.step != DONE:
            if model.step == DRAW:
                cumulative_weights = model.running_weights(points)
                seed_index = cumulative_weights.searchsorted(
                    model.factor(settings) * cumulative_weights[-1]
                )
                model.place(
                    ids[seed_index].as_py(),
                    points[seed_index],
                    cumulative_weights[-1],
                    settings,
                )
            else:
                model.move(Tally.of(ids, points, model.centres()), settings)
        pending += model.successors(settings)
        yield model
