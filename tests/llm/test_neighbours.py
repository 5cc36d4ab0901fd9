"""Check LSH forest nearest-neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemill.llm.forest import LSHForest
from coursemill.llm.neighbours import find_nearest_neighbours
from tests.llm.support import SCHEMAS, create_df, add_conflicting_columns
from tests.support.compare import assert_rows


def table(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, SCHEMAS["embeddings"]), "id vector shard rank score"
    )


def generate_clustered_vectors(rng, count):
    centres = rng.normal(size=(50, 24))
    return centres[rng.integers(50, size=count)] + rng.normal(0, 0.2, (count, 24))


@pytest.mark.parametrize("spread_of_norms", [0, 1])
def test_recall_is_high_and_scores_are_exact(spark, spread_of_norms):
    rng = np.random.default_rng(0)
    norms = np.exp(spread_of_norms * rng.normal(size=(2_000, 1)))
    vectors = (
        (rng.normal(size=(2_000, 32)) * norms).astype(np.float32).astype(np.float64)
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    options = {"k": 10, "shard_rows": 700, "block_queries": 80, "sample_queries": 60}
    neighbours = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 10 = 0"), **options
    )
    neighbours = neighbours.orderBy("query_id", "rank").collect()
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert [row[:2] for row in neighbours] == [
        (q, rank) for q in range(0, 2_000, 10) for rank in range(1, 11)
    ]
    scores = np.array([row.score for row in neighbours])
    assert scores == pytest.approx(
        [dot_products[row.query_id, row.vec_id] for row in neighbours], rel=1e-12
    )
    assert (np.diff(scores.reshape(-1, 10)) <= 0).all()
    expected_ids = np.argsort(-dot_products)[:, :10]
    assert (
        np.mean([row.vec_id in expected_ids[row.query_id] for row in neighbours]) >= 0.9
    )
    assert neighbours[0].sampled_recall >= 0.95


def test_small_candidate_set_contains_neighbours_in_clustered_data():
    vectors = generate_clustered_vectors(np.random.default_rng(1), 5_000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = LSHForest(vectors, trees=16, seed=0)
    for query, descent in zip(vectors, forest.descend(vectors[:20])):
        nearest = np.argsort(-(vectors @ query))[:10]
        candidates = forest.ascend(
            descent, forest.entries_needed(descent, nearest).max(), 1
        )
        assert set(nearest) <= set(candidates) and len(candidates) < 250


def test_breaks_ties_by_smallest_id_among_many_identical_vectors(spark):
    embeddings_df = table(spark, [(vec_id, [0.5, -1.5, 2.0]) for vec_id in range(500)])
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 1"), k=3, shard_rows=100
    )
    assert_rows(
        neighbours_df.drop("sampled_recall"),
        [(1, 1, 0, 6.5), (1, 2, 2, 6.5), (1, 3, 3, 6.5)],
    )


def test_ranking_uses_double_precision(spark):
    rng = np.random.default_rng(2)
    vectors = 1e60 * (rng.normal(size=16) + rng.normal(0, 1e-8, (300, 16)))
    embeddings_df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0"), k=5
    )
    expected_ids = 1 + np.argsort(-(vectors[1:] @ vectors[0]))[:5]
    assert_rows(
        neighbours_df.select("rank", "vec_id"),
        enumerate(expected_ids.tolist(), start=1),
    )


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [1.0, 9.0]),
    ]
    rows += [
        (4, [1.0, 1.0, 1.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    rows = table(spark, rows)
    neighbours_df = find_nearest_neighbours(
        rows, rows.where(~F.col("vec_id").isin(2, 3))
    )
    assert_rows(neighbours_df.drop("sampled_recall"), [(1, 1, 3, 2.0), (1, 2, 2, -1.0)])


def test_returns_no_rows_when_either_input_is_empty(spark):
    embeddings_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert find_nearest_neighbours(embeddings_df, empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, embeddings_df).collect() == []
