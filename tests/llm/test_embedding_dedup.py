"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from labelmill.cluster import create_local_dataframe
from labelmill.llm.embedding_dedup import LshSearch, find_embedding_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_components, with_colliding_columns


def vectors(spark, rows):
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_skewed_cluster_chains_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))
    dense = centroids[0] + 0.2 * rng.normal(size=(130, 32))
    scattered = centroids[1:].repeat(4, axis=0) + 0.33 * rng.normal(size=(236, 32))
    matrix = rng.permutation(
        np.vstack([dense, scattered, scattered[:20], dense[:1].repeat(14, axis=0)])
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()
    ]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    assert_same_rows(
        find_embedding_duplicates(vectors_df, recall=0.99999, cell_rows=25), expected
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=20),
        (1, [1.0, 0, 0, 0]),
        (2, [9.0, 3, 3, 1]),
        (3, [1e300, 0, 0, 0]),
        (4, [-1.0, 0, 0, 0]),
        (5, [1.0, 0]),
        (5, [1.0, 0]),
        (None, [1.0, 0, 0, 0]),
    ]
    expected = [
        *((i, 0, i, True) for i in (*range(20, 32), 4, None)),
        *((i, 2, 1, i == 1) for i in (1, 2, 3)),
        *[(5, 1, 5, True)] * 2,
    ]
    assert_same_rows(find_embedding_duplicates(vectors(spark, rows)), expected)


def test_empty_input(spark):
    assert find_embedding_duplicates(vectors(spark, [])).isEmpty()


def test_collision_counts_match_brute_force():
    search = LshSearch(1, 0.9, 0.99, 40, 10, 1)
    queries, points = np.random.default_rng(1).normal(size=(2, 40, 130))
    collisions = np.abs(queries[:, :, None] - points[:, None, :]) <= search.half_window
    assert np.array_equal(
        search.count_collisions(queries, points), collisions.sum(axis=0)
    )


@pytest.mark.parametrize("rows", [100, 10**5, 10**9])
def test_meets_target_recall_at_similarity_threshold(rows):
    search = LshSearch(rows, 0.9, 0.95, 64, 1024, 3)
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(1000, 64, 2)))[0]
    a = bases[:, :, 0]
    b = bases @ [0.9, math.sqrt(1 - 0.81)]
    cells = [
        np.array(search.cells(pa.array(side.tolist())).to_pylist()) for side in (a, b)
    ]
    projections = np.random.default_rng(4).normal(size=(64, 64))
    is_candidate = (
        search.count_collisions(projections @ a.T, projections @ b.T)
        >= search.min_collisions
    )
    assert np.mean((cells[0] == cells[1]).any(axis=1) & is_candidate.diagonal()) >= 0.94
    assert is_candidate.sum() - is_candidate.trace() < 10


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        LshSearch(1, 0.9, 1.0, 64, 1024, 1)
