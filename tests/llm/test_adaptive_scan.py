import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from vitrine.llm.adaptive_scan import nearest_neighbours, partial_scan, search
from vitrine.llm.corpus import read
from vitrine.llm.queries import embedding_neighbours
from vitrine.llm.vector_index import IndexCell, build_index, unpack_arrays


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def check_and_compute_recall(
    results, ids: np.ndarray, vectors: np.ndarray, query_ids
) -> float:
    """Validate the scores and ranking of each query's neighbours, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        scores = dict(
            zip(ids.tolist(), unit_vectors @ unit_vectors[ids == query_id][0])
        )
        del scores[query_id]
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for _, vec_id, score in neighbours
        )
        hits += sum(
            score >= sorted(scores.values())[-5] - 1e-12 for _, _, score in neighbours
        )
    return hits / (5 * len(query_ids))


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings_df = (
        read(spark, sample_dir, "embeddings").select("vec_id", "embedding").dropna()
    )
    ids, vectors = map(np.array, zip(*embeddings_df.collect()))
    neighbours_df = embedding_neighbours(spark, sample_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        check_and_compute_recall(
            neighbours_df.collect(), ids, vectors, ids[ids % 50 == 0].tolist()
        )
        >= 0.9
    )


@pytest.mark.parametrize("pull", [0, 3])
def test_recall_with_held_out_queries_and_skewed_inverted_list(
    spark, either_limits, pull
):
    rng = np.random.default_rng(pull)
    vectors = (
        rng.normal(size=(3000, 40))
        + pull * rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    )
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, sample_values=40 * 800, cell_values=40 * 150)
    cells = [
        IndexCell(*unpack_arrays(members))
        for members in index.cells.toArrow()["members"]
    ]
    assert sorted(np.concatenate([cell.ids for cell in cells])) == list(range(3000))
    assert max(len(cell.ids) for cell in cells) < 225

    results = search(
        index, embeddings_df.filter("vec_id % 7 = 0"), trial_queries=100
    ).collect()
    assert (
        check_and_compute_recall(results, np.arange(3000), vectors, range(0, 3000, 7))
        >= 0.9
    )
    assert [row.vec_id for row in sorted(results) if row.query_id == 21] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_prunes_candidates_by_partial_distance():
    queries = np.zeros((2, 1, 1), np.float32)
    candidates = np.array([[[1], [3], [1]], [[1], [0], [9]]], np.float32)
    assert partial_scan(queries, candidates, np.array([[4.0], [20.0]])).tolist() == [
        [2, math.inf, math.inf]
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (1, [1e200, 0.0]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, -1.0),
    ]


def test_queries_only_match_vectors_of_same_dimension(spark):
    vectors_2d = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]]
    vectors_3d = [[0.0, 0.0, 1.0], [0.0, 0.0, -3.0]]
    df = table(spark, enumerate(vectors_2d + vectors_3d))
    queries_df = table(spark, [(0, vectors_2d[0]), (3, vectors_3d[0]), (9, [1.0])])
    assert sorted(nearest_neighbours(df, queries_df).collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
        (3, 1, 4, -1.0),
    ]
    with pytest.raises(ValueError, match="one length"):
        build_index(df)


@pytest.mark.parametrize(
    "vectors, queries", [([], []), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    assert nearest_neighbours(table(spark, vectors), table(spark, queries)).isEmpty()
