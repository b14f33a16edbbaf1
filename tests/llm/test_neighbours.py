"""Test projection-forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tenderlens.llm import queries
from tenderlens.llm.neighbours import ForestSearchConfig, nearest_neighbours
from tenderlens.llm.projection_forest import Forest
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_clashing_columns
from tests.plans import assert_scalable_plan

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_step: int, k: int = 5
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query_id in range(0, len(vectors), query_step):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def search(spark, vectors: np.ndarray, query_step: int, **config_kwargs):
    embeddings = make_df(spark, SCHEMA, enumerate(vectors.tolist())).repartition(4)
    return nearest_neighbours(
        embeddings,
        embeddings.filter(f"vec_id % {query_step} = 0"),
        5,
        ForestSearchConfig(**config_kwargs),
    )


def recall(neighbours, ground_truth: list[tuple]) -> float:
    pairs = {(row.query_id, row.vec_id) for row in neighbours.collect()}
    return np.mean(
        [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
    )


def test_meets_recall_target_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 48))
    neighbours = search(spark, vectors, 10, calibration_queries=100)
    assert 0.9 <= recall(neighbours, brute_force_neighbours(vectors, 10)) < 1


def test_clustered_vectors_need_few_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (6000, 32)
    )
    neighbours = search(spark, vectors, 20, leaves_per_query=8)
    assert recall(neighbours, brute_force_neighbours(vectors, 20)) >= 0.9


def test_recall_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    ground_truth = brute_force_neighbours(np.array([row.embedding for row in rows]), 50)
    assert recall(queries.nearest_embeddings(spark, sample_dir), ground_truth) >= 0.9


def test_splits_skewed_data_into_blocks_and_breaks_ties_by_lowest_id(spark, at_scale):
    vectors = np.random.default_rng(3).normal(size=(300, 9))
    vectors[::3] = vectors[0]
    neighbours = search(
        spark, vectors, 5, leaves_per_query=1000, block_rows=16, block_queries=25
    )
    assert_scalable_plan(neighbours)
    assert_same_rows(neighbours, brute_force_neighbours(vectors, 5))


def test_deduplicates_rows_across_blocks(spark, at_scale):
    vectors = np.random.default_rng(6).normal(size=(40, 4))
    embeddings = list(enumerate(vectors.tolist()))
    embeddings = make_df(spark, SCHEMA, embeddings + embeddings[:2] * 30)
    config = ForestSearchConfig(leaves_per_query=1000, block_rows=16, block_queries=16)
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 2 = 0"), 5, config
    )
    assert_same_rows(neighbours, brute_force_neighbours(vectors, 2))


def test_traversal_starts_at_query_leaves_and_visits_all_leaves():
    vectors = np.random.default_rng(4).normal(size=(512, 8))
    forest = Forest.grow(vectors, n_trees=3, depth=4, seed=0)
    leaves = forest.leaves(vectors)
    assert set(np.bincount(leaves.ravel())) == {32}
    visited = list(forest.visit(vectors[0]))
    assert visited[:3] == list(leaves[0]) and sorted(visited) == list(range(48))


def test_search_continues_until_enough_candidates_are_found(spark):
    vectors = np.random.default_rng(5).normal(size=(7, 3))
    assert search(spark, vectors, 1, leaves_per_query=1).count() == 7 * 5


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e300, 4e300]),
        (2, [-1e-300, 0.0]),
        (1, [0.0, 1.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    embeddings = make_df(
        spark,
        SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    embeddings = with_clashing_columns(embeddings, ["leaf", "score", "query_id"])
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(neighbours, [(0, 1, 1, 0.6), (0, 2, 2, -1.0)])


@pytest.mark.parametrize("n_rows, n_queries", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_without_candidates_or_queries(spark, n_rows, n_queries):
    embeddings, query_embeddings = (
        make_df(spark, SCHEMA, [(0, [1.0])] * n) for n in (n_rows, n_queries)
    )
    assert nearest_neighbours(embeddings, query_embeddings).collect() == []
