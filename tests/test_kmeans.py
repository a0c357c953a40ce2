from dataclasses import replace

import numpy as np
import pytest
from pyspark.mllib.clustering import KMeans as LibraryKMeans
from pyspark.mllib.clustering import KMeansModel
from pyspark.sql import functions as F

from tests.support.building import create_df, packed, collect_sorted_tuples
from tests.support.checking import assert_same_rows
from tests.support.running import Stopped, stopping
from vitrine.functions.codec import unpack
from vitrine.kernels.lloyd import KMeans
from vitrine.operators import blocks, kmeans
from vitrine.sinks.commits import CommitLog

BLOBS = np.random.default_rng(0).normal(size=(240, 2)) + np.tile(
    [[0, 0], [7, 0], [0, 7]], (80, 1)
)
RESULT_COLUMNS = [
    "run",
    "cluster_id",
    "cardinality",
    "nearest_id",
    "seed_id",
    "iterations",
    "cost",
    "point",
]


def create_points_df(spark, vectors):
    rows = [
        ("k", point_id, None if vector is None else list(map(float, vector)))
        for point_id, vector in enumerate(vectors)
    ]
    return create_df(spark, rows, "key string, id int, vector array<double>")


def create_initial_centres_df(spark, *centres):
    rows = [
        ("k", cluster_id, packed(centre))
        for cluster_id, centre in enumerate(centres, 1)
    ]
    return create_df(spark, rows, "key string, cluster_id int, centre binary")


def collect_clusters(models_df, *columns):
    return collect_sorted_tuples(
        kmeans.explode_clusters(models_df).withColumn("point", unpack("centre")),
        *columns or RESULT_COLUMNS,
    )


def test_fit_is_invariant_to_group_splitting_and_row_order(spark):
    points_df = create_points_df(spark, BLOBS)
    settings = KMeans(runs=2)
    expected = collect_clusters(kmeans.fit(points_df, "key", settings))
    assert (
        collect_clusters(
            kmeans.fit(points_df.orderBy(F.desc("id")).repartition(5), "key", settings)
        )
        == expected
    )
    assert_same_rows(
        collect_clusters(kmeans.fit(points_df, "key", settings, split_above=0)),
        expected,
    )


def test_split_group_fit_is_bitwise_reproducible(spark):
    points_df = create_points_df(spark, BLOBS)
    initial_centres_df = create_initial_centres_df(spark, *BLOBS[:3])
    first_df, second_df = (
        kmeans.fit(df, "key", start=initial_centres_df, split_above=0)
        for df in (points_df, points_df.repartition(3))
    )
    assert collect_clusters(first_df) == collect_clusters(second_df)


def test_converges_despite_float_overflow(spark):
    points_df = create_points_df(
        spark, [[0], [1], [1.7e308], [1.6e308], [1.7e308], [-1.7e308], [-1e200]]
    )
    model = kmeans.fit(points_df, "key", KMeans(max_iterations=50)).first()
    assert model.iterations < 50 and model.point_count == 7


def test_matches_mllib_with_same_initial_centres(spark):
    initial_centres = BLOBS[[0, 3, 6]]
    models_df = kmeans.fit(
        create_points_df(spark, BLOBS),
        "key",
        KMeans(apply_last_move=True),
        create_initial_centres_df(spark, *initial_centres),
    )
    mllib_model = LibraryKMeans.train(
        spark.sparkContext.parallelize(BLOBS, 2),
        3,
        initialModel=KMeansModel(initial_centres),
    )
    assert np.allclose(
        [point for _, point in collect_clusters(models_df, "cluster_id", "point")],
        mllib_model.centers,
    )


def test_cost_decreases_each_iteration_up_to_max_iterations(spark):
    points_df = create_points_df(spark, BLOBS)
    initial_centres_df = create_initial_centres_df(spark, *BLOBS[[0, 3, 6]])
    models = [
        kmeans.fit(
            points_df, "key", KMeans(max_iterations=limit), initial_centres_df
        ).first()
        for limit in (1, 2, 3)
    ]
    assert [model.iterations for model in models] == [1, 2, 3]
    assert models[0].cost > models[1].cost > models[2].cost


def test_seed_sampling_is_weighted_by_squared_distance(spark):
    points_df = create_points_df(spark, [[0], [0], [1], [3]])
    seeds_df = kmeans.seed_centres(points_df, "key", KMeans(k=2, runs=1000))
    seed_counts = dict(seeds_df.groupBy("seed_id").count().collect())
    assert (
        seed_counts.keys() == {0, 2, 3}
        and seed_counts[0] == 1000
        and 70 <= seed_counts[2] <= 130
    )


@pytest.mark.parametrize("split_above", [None, 0])
def test_empty_cluster_is_reseeded_or_dropped(spark, split_above):
    # In floating point, 3 * 0.1 / 3 != 0.1: a naive mean would leave nonzero sampling weight and reseed forever.
    points_df = create_points_df(spark, [[0.1], None, [0.1], [0.1], [0.7]])
    settings = KMeans(factors=(0.37,), apply_last_move=True, max_iterations=9)
    models_df = kmeans.fit(
        points_df,
        "key",
        settings,
        create_initial_centres_df(spark, [5], [6], [7]),
        split_above=split_above,
    )
    assert collect_clusters(models_df, "point", "cardinality", "iterations < 9") == [
        ([0.1], 3, True),
        ([0.7], 1, True),
    ]


@pytest.mark.parametrize("split_above", [None, 0])
def test_group_with_only_null_vectors_produces_no_model(spark, split_above):
    assert (
        kmeans.fit(
            create_points_df(spark, [None, None]), "key", split_above=split_above
        ).count()
        == 0
    )


def test_outliers_in_split_group_form_separate_clusters(spark, tight_limits):
    points_df = create_points_df(spark, [[0]] * 300 + [[5], [9]])
    assert collect_clusters(kmeans.fit(points_df, "key"), "point", "cardinality") == [
        ([0], 300),
        ([5], 1),
        ([9], 1),
    ]


def test_committed_buckets_of_small_groups_survive_job_failure(
    spark, out, tight_limits, monkeypatch
):
    row_count = 3 * 24 * spark.sparkContext.defaultParallelism
    points_df = spark.range(row_count).selectExpr(
        "id div 4 AS key", "id", "array(double(id)) AS vector"
    )
    monkeypatch.setattr(kmeans, "TASKS_PER_BUCKET", 1)
    with stopping(lambda path: True), pytest.raises(Stopped):
        kmeans.fit(points_df, "key", progress_dir=out)
    commit_log = CommitLog(spark, f"{out}/finished")
    assert 0 < commit_log.read().count() < row_count / 4
    assert collect_clusters(
        kmeans.fit(points_df, "key", progress_dir=out)
    ) == collect_clusters(kmeans.fit(points_df, "key"))
    assert commit_log.read().count() == row_count / 4


@pytest.mark.parametrize("split_above", [None, 0])
def test_changed_group_warm_starts_unless_initial_centres_are_given(
    spark, out, split_above
):
    original_df = create_points_df(spark, [[0], [10]])
    updated_df = create_points_df(spark, [[11], [9], [1]])

    def fit_and_refit(subdir: str, initial_centres_df=None):
        for points_df in (original_df, updated_df):
            models_df = kmeans.fit(
                points_df,
                "key",
                KMeans(k=2),
                initial_centres_df,
                f"{out}/{subdir}",
                split_above,
            )
        return collect_clusters(models_df, "cluster_id", "point", "cardinality")

    assert fit_and_refit("open") == [(1, [1], 1), (2, [10], 2)]
    assert fit_and_refit("given", create_initial_centres_df(spark, [12], [2])) == [
        (1, [10], 2),
        (2, [1], 1),
    ]


def test_failed_run_resumes_from_checkpointed_centres(spark, out, monkeypatch):
    points_df = create_points_df(spark, BLOBS)
    initial_centres_df = create_initial_centres_df(spark, *BLOBS[[0, 3, 6]])
    settings = KMeans()
    expected = collect_clusters(
        kmeans.fit(points_df, "key", settings, initial_centres_df)
    )
    pass_calls = []
    original_run_pass = blocks.run_pass
    monkeypatch.setattr(
        blocks,
        "run_pass",
        lambda *args: pass_calls.append(1) or original_run_pass(*args),
    )

    with stopping(lambda path: len(pass_calls) == 2), pytest.raises(Stopped):
        kmeans.fit(
            points_df,
            "key",
            settings,
            initial_centres_df,
            out,
            split_above=0,
            passes_per_save=1,
        )
    resumed_df = kmeans.fit(
        points_df,
        "key",
        settings,
        initial_centres_df,
        out,
        split_above=0,
        passes_per_save=1,
    )
    assert_same_rows(collect_clusters(resumed_df), expected)
    assert len(pass_calls) == resumed_df.first().iterations


def test_cache_eviction_does_not_change_result(spark, monkeypatch):
    points_df = create_points_df(spark, BLOBS)
    settings = KMeans(max_iterations=0)
    original_run_pass = blocks.run_pass

    def unpersist_and_run_pass(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_run_pass(*args)

    monkeypatch.setattr(blocks, "run_pass", unpersist_and_run_pass)
    split_models_df = kmeans.fit(
        points_df, "key", settings, split_above=0, passes_per_save=1
    )
    assert collect_clusters(split_models_df) == collect_clusters(
        kmeans.fit(points_df, "key", settings)
    )


def test_large_group_is_split_into_balanced_blocks(spark):
    points_df = spark.range(4000).selectExpr(
        "'hot' AS key", "id", "array(double(id)) AS vector"
    )
    first_ids = [
        first_id
        for (first_id,) in collect_sorted_tuples(
            blocks.split_into_blocks(points_df, 4000, 8), "first_id"
        )
    ]
    assert len(first_ids) == 8 and np.diff([*first_ids, 4000]).max() < 700


@pytest.mark.parametrize(
    "wrong",
    [{"k": 0}, {"factors": (0.0,)}, {"factors": (1.5,)}, {"runs": 2, "grow_to": 4}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        replace(KMeans(), **wrong)
