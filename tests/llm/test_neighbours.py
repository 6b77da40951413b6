"""Tests for vantage-point tree search against brute-force k-nearest neighbours."""

import numpy as np
import pytest

from bucketframe.llm import neighbours, queries
from bucketframe.llm.neighbours import VantagePointIndex
from tests.llm.corpora import make_corpus_df
from tests.support import assert_same_rows, read_rows, collect_rows


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        nearest = sorted(
            (float(np.sqrt(((vector - query) ** 2).sum())), vec_id)
            for vec_id, vector in candidates.items()
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


def test_exact_search_handles_ties_and_invalid_vectors(spark):
    grid = np.random.default_rng(1).integers(1, 7, (900, 3)).astype(float).tolist()
    valid_vectors = dict(enumerate(grid + [[2.0, 2.0, 2.0]] * 300 + [[1.0], [3.0]]))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [1.0, float("-inf"), 1.0],
    ]
    vectors_df = make_corpus_df(
        spark,
        "embeddings",
        [
            *valid_vectors.items(),
            (0, valid_vectors[0]),
            (None, valid_vectors[0]),
            *zip(range(2000, 2600, 100), invalid_vectors),
        ],
    )

    index = VantagePointIndex.build(vectors_df, shard_size=150)
    neighbours_df = index.search(
        vectors_df.where("vec_id % 20 = 0"), 10, block_values=100
    )
    assert_same_rows(
        neighbours_df, brute_force_knn(valid_vectors, range(0, 1201, 20), 10)
    )


def test_approximate_search_stays_within_relax_factor(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(3000, 5)).astype(np.float32).tolist()
        )
    )
    vectors_df = make_corpus_df(spark, "embeddings", vectors.items())
    index = VantagePointIndex.build(vectors_df)

    actual = sorted(
        collect_rows(index.search(vectors_df.where("vec_id < 50"), 5, relax=4.0))
    )
    ratios = [
        row[3] / exact_row[3]
        for row, exact_row in zip(
            actual, brute_force_knn(vectors, range(50), 5), strict=True
        )
    ]
    assert 1.001 < max(ratios) <= 4 and min(ratios) == pytest.approx(1)
    with pytest.raises(ValueError):
        index.search(vectors_df, relax=0.5)


def test_exact_search_prunes_most_distance_computations_on_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    points = 30 * rng.normal(size=(40, 32))[rng.integers(40, size=4000)] + rng.normal(
        size=(4000, 32)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_corpus_df(spark, "embeddings", vectors.items())
    index = VantagePointIndex.build(vectors_df, shard_size=100)
    n_distances = spark.sparkContext.accumulator(0)

    def spy_distances(targets, point):
        distances = np.sqrt(np.square(targets - point).sum(axis=-1))
        n_distances.add(distances.size)
        return distances

    monkeypatch.setattr(neighbours, "_distances", spy_distances)
    assert_same_rows(
        index.search(vectors_df.where("vec_id < 20")),
        brute_force_knn(vectors, range(20), 10),
    )
    assert 20 * 100 < n_distances.value < 0.1 * 20 * len(vectors)


def test_report_meets_recall_target(spark, data_dir):
    vectors = dict(read_rows(data_dir, "embeddings", "vec_id", "embedding"))
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
    }
    actual = {
        (row[0], row[2])
        for row in collect_rows(queries.nearest_embeddings(spark, data_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
