"""Tests for the general-purpose operators on a skewed table with one hot key."""

from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.building import create_df, packed, collect_sorted_tuples
from tests.support.running import get_executed_plan
from vitrine.operators.joins import SALT_COLUMN, lookup_join, salt_hot_keys
from vitrine.operators.nearest import assign
from vitrine.operators.neighbours import SearchSettings, nearest_neighbours
from vitrine.operators.ranking import running_sum, sample_per_key, top_per_key
from vitrine.operators.staging import stage_with_stats
from vitrine.operators.vector_sums import sum_vectors
from vitrine.session import BROADCAST_BYTES, ROWS_PER_TASK, ensure_checkpoint_dir

SKEWED_ROWS = [("hot" if n % 4 else f"k{n % 28}", n) for n in range(400)]


@pytest.fixture
def facts(spark):
    return create_df(spark, SKEWED_ROWS, "key string, id long")


@pytest.fixture
def dimension(spark):
    return create_df(
        spark,
        [("hot", "a"), ("hot", "b"), ("k0", "c"), ("unused", "d")],
        "key string, value string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(facts, dimension, either_limits, how):
    facts = facts.union(facts.withColumn("key", F.lit(None)))
    assert collect_sorted_tuples(
        lookup_join(facts, dimension, ["key"], how)
    ) == collect_sorted_tuples(facts.join(dimension, "key", how))


def test_dimension_is_broadcast_only_within_size_threshold(facts, dimension, configure):
    size_bytes = stage_with_stats(dimension).size_bytes
    configure({BROADCAST_BYTES: size_bytes})
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts, dimension, ["key"])
    )
    configure({BROADCAST_BYTES: size_bytes - 1})
    assert "Broadcast" not in get_executed_plan(lookup_join(facts, dimension, ["key"]))


def test_size_estimate_includes_nested_values(spark):
    schema = "nested array<struct<blob: binary, numbers: array<double>>>"
    staged = stage_with_stats(
        create_df(
            spark,
            [([{"blob": bytes(5000), "numbers": [0.0] * 500}] * 2,), (None,)],
            schema,
        )
    )
    assert staged.count == 2 and 18_000 <= staged.size_bytes < 18_200


def test_salting_splits_only_hot_key(facts, dimension, configure):
    configure({ROWS_PER_TASK: 60})
    salted_df, replicated_df = salt_hot_keys(facts, dimension, ["key"])
    bucket_sizes = Counter(collect_sorted_tuples(salted_df, "key", SALT_COLUMN))
    assert max(bucket_sizes.values()) <= 60
    assert {salt for key, salt in bucket_sizes if key != "hot"} == {0}
    assert (
        Counter(key for (key,) in collect_sorted_tuples(replicated_df, "key"))["k0"]
        == 1
    )


def test_running_sums(facts, either_limits):
    actual = collect_sorted_tuples(
        running_sum(facts, ["key"], ["id"], F.col("id")),
        "key",
        "id",
        "before",
        "through",
        "overall",
    )
    expected = []
    for key in sorted({key for key, _ in SKEWED_ROWS}):
        ids = [n for row_key, n in SKEWED_ROWS if row_key == key]
        cumulative_sums = list(accumulate(ids))
        expected += [
            (key, *row, cumulative_sums[-1])
            for row in zip(ids, [None, *cumulative_sums], cumulative_sums)
        ]
    assert actual == expected


def test_top_per_key_limits_rows_before_shuffle(facts):
    post_shuffle_plan, _, pre_shuffle_plan = get_executed_plan(
        top_per_key(facts, ["key"], ["id"], 3)
    ).partition("Exchange")
    assert (
        "WindowGroupLimit" in post_shuffle_plan
        and "WindowGroupLimit" in pre_shuffle_plan
    )


def test_sampling_is_uniform_and_independent_of_partitioning(facts):
    sample = collect_sorted_tuples(sample_per_key(facts, "key", 100))
    assert sample == collect_sorted_tuples(
        sample_per_key(facts.repartition(3), "key", 100)
    )
    hot_key_ids = [n for key, n in sample if key == "hot"]
    assert (
        len(hot_key_ids) == 100
        and len(sample) == 200
        and 35 <= sum(n < 200 for n in hot_key_ids) <= 65
    )


def test_vector_sums(facts, either_limits):
    vectors_df = facts.selectExpr(
        "key", "1L AS n", "if(id = 1, null, array(double(id), 0.5D)) AS vector"
    )
    ids_by_key = {
        key: [n for row_key, n in SKEWED_ROWS if row_key == key and n != 1]
        for key, _ in SKEWED_ROWS
    }
    assert collect_sorted_tuples(sum_vectors(vectors_df, ["key"])) == sorted(
        (key, len(ids), [sum(ids), len(ids) / 2]) for key, ids in ids_by_key.items()
    )


def test_assign_breaks_ties_by_lowest_id_and_supports_per_group_dimensions(
    spark, either_limits
):
    points = [
        ("a", 1, [1.0]),
        ("a", 2, [1.5]),
        ("a", 3, None),
        ("b", 4, [3.0, 4.0]),
        ("no centres", 5, [0.0]),
    ]
    centres = [("a", 9, packed([2])), ("a", 4, packed([0])), ("b", 1, packed([0, 0]))]
    assignments_df = assign(
        create_df(spark, points, "keyword string, id int, vector array<double>"),
        create_df(spark, centres, "keyword string, cluster_id int, centre binary"),
    )
    expected = [(1, 4, 0, 1.0), (2, 9, 1, 0.25), (4, 1, 0, 25.0)]
    assert (
        collect_sorted_tuples(
            assignments_df, "id", "cluster_id", "cluster_index", "squared_distance"
        )
        == expected
    )


def test_queries_for_small_group_are_distributed_across_partitions(spark, facts):
    points_df = facts.select(
        F.lit("all").alias("key"),
        F.col("id").cast("string"),
        F.lit(packed([0])).alias("vector"),
    )
    neighbours_df = nearest_neighbours(points_df, points_df.limit(3), "key", 1)
    partition_sizes = Counter(
        collect_sorted_tuples(neighbours_df, "spark_partition_id()")
    )
    assert (
        sum(partition_sizes.values()) == len(SKEWED_ROWS)
        and max(partition_sizes.values()) < len(SKEWED_ROWS) / 3
    )


def test_cell_splitting_terminates_on_indistinguishable_vectors(spark):
    rows = [("k", str(i), packed([i * 1e-200])) for i in range(20)]
    points_df = create_df(spark, rows, "key string, id string, vector binary")
    assert (
        nearest_neighbours(
            points_df, points_df, "key", 1, SearchSettings(cell_rows=8)
        ).count()
        == 20
    )


def test_nearest_neighbours_are_accurate_in_large_unclustered_group(spark):
    rng = np.random.default_rng(1)
    targets = rng.normal(size=(3000, 12))
    queries = rng.normal(size=(600, 12))
    targets[:1000] = queries[:50] = targets[0]
    schema = "key string, id string, vector binary"
    input_rows = (
        [("k", str(i), packed(vector)) for i, vector in enumerate(vectors)]
        for vectors in (queries, targets)
    )
    neighbours_df = nearest_neighbours(
        *(create_df(spark, rows, schema) for rows in input_rows),
        "key",
        3,
        SearchSettings(cell_rows=100),
    )
    query_ids, target_ids, ranks, reported_sq_distances = zip(
        *collect_sorted_tuples(
            neighbours_df, "int(id)", "int(match_id)", "place - 1", "squared_distance"
        )
    )

    exact_sq_distances = np.square(queries[:, None] - targets).sum(axis=2)
    assert (
        len(set(zip(query_ids, target_ids)))
        == len(reported_sq_distances)
        == 3 * len(queries)
    )
    assert np.allclose(reported_sq_distances, exact_sq_distances[query_ids, target_ids])
    assert (
        np.mean(
            reported_sq_distances
            <= 1.21 * np.sort(exact_sq_distances, axis=1)[query_ids, ranks]
        )
        > 0.93
    )


def test_non_local_master_requires_shared_checkpoint_dir():
    spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark)
    spark.conf.get.return_value = "hdfs:///shared"
    assert ensure_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
