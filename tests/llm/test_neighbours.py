"""Nearest-neighbour search has high recall, exact distances and deterministic ordering."""

import math

import numpy as np
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.definitions import NEAREST_NEIGHBOURS_SQL
from ledgerloom.llm.kd_tree import KdTree
from ledgerloom.llm.neighbours import IndexSettings, find_nearest_neighbours
from ledgerloom.llm.projected_search import (
    PartitionIndex,
    Projection,
    chi_square_quantile,
)
from ledgerloom.operators.literals import create_literal_df
from tests.llm.corpora import run_sql
from tests.rows import collect_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, large_source):
    exact = run_sql(NEAREST_NEIGHBOURS_SQL, large_source).to_pylist()
    expected = {(row["query_id"], row["vec_id"]): row["score"] for row in exact}
    ranked = collect_tuples(jobs.embedding_neighbours(spark, large_source))
    actual = {(query_id, vec_id): score for query_id, _, vec_id, score in ranked}
    assert [rank for _, rank, *_ in ranked] == list(range(1, 11)) * (
        len(expected) // 10
    )
    assert len(actual.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair])
        for pair in actual.keys() & expected.keys()
    )


def test_duplicate_vectors_across_partitions_break_ties_by_smallest_id(strained_spark):
    vectors = np.random.default_rng(9).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = create_literal_df(
        strained_spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    settings = IndexSettings(piece_bytes=20_000, min_cells=2, sample_vectors=200)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id IN (3, 600)"), 2, settings
    )
    assert collect_tuples(result_df) == [
        (3, 1, 0, 0),
        (3, 2, 6, 0),
        (600, 1, 0, 0),
        (600, 2, 3, 0),
    ]


def test_returns_k_neighbours_per_query_despite_early_stopping(spark):
    vectors = np.random.default_rng(9).normal(size=(300, 8))
    df = create_literal_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = find_nearest_neighbours(
        df, df, 5, IndexSettings(recall=0.5, min_cells=2)
    )
    assert result_df.select("query_id", "vec_id").distinct().count() == 300 * 5


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid = [
        (-100, [1, 0]),
        (2, [1, 2]),
        (2, [1, 2]),
        (1, [1, -2]),
        (3, [4, 4]),
        (3, [0, 1]),
    ]
    invalid = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf], [1, 2, 3]]
    df = create_literal_df(
        spark, [*valid, *enumerate(invalid, 100), (None, [1, 1])], EMBEDDING_SCHEMA
    )
    df = df.selectExpr(
        "*", "'extra' AS piece", "'extra' AS limit", "'extra' AS distance"
    )
    result_df = find_nearest_neighbours(df, df.filter("abs(vec_id) >= 100"))
    assert collect_tuples(result_df) == [
        (-100, 1, 1, 2),
        (-100, 2, 2, 2),
        (-100, 3, 3, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], EMBEDDING_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()


def test_early_stopping_prunes_most_candidates_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(10)
    verified_counts = []
    verify = PartitionIndex._verify
    vectors = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    monkeypatch.setattr(
        PartitionIndex,
        "_verify",
        lambda *args: verified_counts.append(args[1].size) or verify(*args),
    )
    query_ids = np.arange(0, 5000, 50)
    index = PartitionIndex(np.arange(5000), vectors, Projection.draw(32, 16, 0.98, 0))

    queries, neighbour_ids, _ = index.search(
        query_ids, vectors[query_ids], np.full(100, np.inf), 10
    )

    nearest = np.linalg.norm(vectors[query_ids, None] - vectors, axis=2).argsort(
        axis=1
    )[:, 1:11]
    assert (
        np.mean(
            [
                vec_id in nearest[query // 50]
                for query, vec_id in zip(queries, neighbour_ids)
            ]
        )
        >= 0.95
    )
    assert sum(verified_counts) < 0.1 * 100 * 5000


@pytest.mark.parametrize("offset", [0, 1e9])
def test_ties_and_duplicates_match_brute_force_even_with_large_offset(offset):
    rng = np.random.default_rng(12)
    vectors = rng.integers(0, 5, (3000, 4)) + float(offset)
    ids = rng.permutation(3000)
    vectors[::3] = vectors[0]
    index = PartitionIndex(ids, vectors, Projection.draw(4, 16, 1 - 1e-9, 0))

    _, neighbour_ids, distances = index.search(
        ids[:200], vectors[:200], np.full(200, np.inf), 10
    )

    exact = np.linalg.norm(vectors[:200, None] - vectors, axis=2)
    np.fill_diagonal(exact, np.inf)
    nearest = np.lexsort((np.broadcast_to(ids, exact.shape), exact))[:, :10]
    assert neighbour_ids.tolist() == ids[nearest].ravel().tolist()
    assert (
        distances.tolist()
        == np.take_along_axis(exact, nearest, axis=1).ravel().tolist()
    )


def test_partition_index_deduplicates_identical_vectors():
    index = PartitionIndex(
        np.arange(50_000), np.ones((50_000, 4)), Projection.draw(4, 16, 0.98, 0)
    )
    _, neighbour_ids, _ = index.search(np.array([1]), np.ones((1, 4)), np.zeros(1), 3)
    assert (index.leaves, neighbour_ids.tolist()) == (1, [0, 2, 3])


def test_kd_tree_returns_every_leaf_with_a_point_within_radius():
    points = np.random.default_rng(11).integers(0, 9, (500, 3)).astype(float)
    tree, leaves = KdTree.fit(points, 32)
    for centre in points[:40] + 0.25:
        _, candidates, lower_bounds = tree.leaves_within(centre[None], np.array([4.0]))
        min_sq_dists = np.array(
            [np.square(points[leaf] - centre).sum(axis=1).min() for leaf in leaves]
        )
        assert (
            set(np.flatnonzero(min_sq_dists <= 4)) <= set(candidates) < set(range(32))
        )
        assert (lower_bounds <= min_sq_dists[candidates]).all() and (
            np.diff(lower_bounds) >= 0
        ).all()


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.000, abs=1e-3)
