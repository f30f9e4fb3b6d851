"""Tests for nearest-neighbour search on random vectors, checked against brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from cadresync.llm.kd_tree import KdTree
from cadresync.llm.neighbours import (
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
    measure_recall,
    find_nearest_neighbours,
)
from cadresync.llm.queries import embedding_neighbours
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import to_multiset, create_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(
    points: np.ndarray, query_ids: range
) -> dict[tuple[int, int], float]:
    distances_by_query = {
        query_id: np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        for query_id in query_ids
    }
    return {
        (query_id, int(vec_id)): distances[vec_id]
        for query_id, distances in distances_by_query.items()
        for vec_id in np.argsort(distances)[1:11]
    }


@pytest.mark.parametrize("count", [1, 40, 257, 5000])
def test_kd_tree_returns_all_points_sorted_by_distance(count):
    points = np.random.default_rng(count).integers(0, 9, (count, 4)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points).nearest_first(points[0] + 0.5))
    )
    expected = ((points - points[0] - 0.5) ** 2).sum(axis=1)
    assert sorted(indices) == list(range(count))
    assert np.array_equal(distances, np.sort(expected)) and np.array_equal(
        distances, expected[indices]
    )


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (2, 10)] == pytest.approx(
        [5.991, 18.307], abs=1e-3
    )


def test_search_terminates_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 32)), 50, axis=0) + rng.normal(
        scale=0.05, size=(10_000, 32)
    )
    original_nearest_first = KdTree.nearest_first
    visited = []

    def nearest_first_spy(tree, query):
        for indices, distances in original_nearest_first(tree, query):
            visited.extend(indices)
            yield indices, distances

    monkeypatch.setattr(KdTree, "nearest_first", nearest_first_spy)
    ids, _ = ProjectedIndex(np.arange(len(points)), points, SearchConfig()).nearest(
        0, points[0]
    )
    assert {(0, vec_id) for vec_id in ids} == exact_neighbours(points, range(1)).keys()
    assert len(visited) < 300


def test_recall_is_high_on_unclustered_vectors_and_exact_at_full_confidence(spark):
    points = np.random.default_rng(2).normal(size=(6000, 48)).astype(np.float32)
    vectors_df = create_dataframe(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id < 60")
    expected = exact_neighbours(points, range(60))
    config = SearchConfig(shard_vectors=2500, block_queries=25)
    actual = {
        (row.query_id, row.vec_id)
        for row in find_nearest_neighbours(vectors_df, queries_df, config).collect()
    }
    assert len(actual) == len(expected)
    assert (
        0.9
        <= len(actual & expected.keys()) / len(expected)
        == measure_recall(vectors_df, queries_df, config)
    )
    exact_rows = find_nearest_neighbours(
        vectors_df, queries_df, replace(config, confidence=1)
    ).collect()
    assert {
        (row.query_id, row.vec_id): row.distance for row in exact_rows
    } == pytest.approx(expected, rel=1e-12)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = create_dataframe(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(3000)], VECTOR_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 2"),
        SearchConfig(k=3, shard_vectors=1000),
    )
    assert to_multiset(result_df) == to_multiset(
        [(2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 3, 0.0)]
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        *[(10, [1.0, 0.0])] * 2,
        (11, [4.0, 4.0]),
        (11, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, rows, VECTOR_SCHEMA), "shard", "distance"
    )
    assert to_multiset(find_nearest_neighbours(vectors_df, vectors_df)) == to_multiset(
        [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]
    )
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()


def test_embedding_query_finds_neighbours_of_every_hundredth_vector(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = exact_neighbours(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 100)
    )
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in embedding_neighbours(spark, sample_dir).collect()
    }
    true_positives = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(true_positives) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in true_positives
    )
