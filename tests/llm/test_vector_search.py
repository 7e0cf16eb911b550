"""Tests for Hilbert keys and Hilbert curve nearest neighbour search, against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from goalmouth.llm.hilbert import hilbert_keys
from goalmouth.llm.queries import similar_embeddings
from goalmouth.llm.vector_search import choose_block_size, find_nearest_neighbours
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, also asserting that ranks, ordering and exact scores are correct."""
    rows, hits = collect_sorted_rows(result), 0
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, 11)))
    for i, query_id in enumerate(query_ids):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = math.inf
        neighbours = [
            (score, vec_id) for _, _, vec_id, score in rows[10 * i : 10 * i + 10]
        ]
        assert neighbours == sorted(
            (distances[vec_id], vec_id) for _, vec_id in neighbours
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & {*np.argsort(distances, stable=True)[:10]}
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("axes", "side"), [(1, 256), (2, 256), (3, 16), (5, 4)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)))
    curve_indices = [int.from_bytes(key.tobytes()) for key in hilbert_keys(cells)]
    assert sorted(curve_indices) == list(range(side**axes))
    assert (
        np.abs(np.diff(cells[np.argsort(curve_indices)], axis=0)).sum(axis=1) == 1
    ).all()


def test_small_window_achieves_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 1, (150, 32))[np.arange(3_000) % 150]
    points += rng.normal(0, 0.03, points.shape)
    vectors = create_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 49 = 0"), window=20, block_size=64
    )
    assert compute_recall(result, points, range(0, 3_000, 49)) > 0.97
    large_block_result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 49 = 0"), window=20
    )
    assert collect_sorted_rows(large_block_result) == collect_sorted_rows(result)


def test_block_size_grows_with_window_up_to_task_limit():
    assert [choose_block_size(window, 64) for window in (0, 40_000, 10**9)] == [
        1024,
        10_000,
        32_768,
    ]
    assert choose_block_size(10**9, 1024) == 2048


def test_window_calibrated_on_sample_generalises_to_all_queries(spark):
    points = np.random.default_rng(1).normal(0, 1, (3_000, 12))
    points[::3] = points[0]
    vectors = create_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 5 = 0"), sample_size=100
    )
    assert compute_recall(result, points, range(0, 3_000, 5)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (2, [5.0, 4.0]),
        (3, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows += [*enumerate(invalid_vectors, 4), (None, [1.0, 2.0])]
    vectors = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    result = find_nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (1, 2, 3)"))
    assert collect_sorted_rows(result) == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 5.0),
        (0, 3, 2, 5.0),
    ]


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    one_row_df = create_df(spark, VECTORS_SCHEMA, [(0, [1.0])])
    for vectors, queries in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        result = find_nearest_neighbours(vectors, queries)
        assert (
            result.columns == ["query_id", "rank", "vec_id", "score"]
            and result.isEmpty()
        )


def test_query_meets_recall_target(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    points = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            similar_embeddings(spark, sample_dir), points, range(0, len(rows), 100)
        )
        >= 0.9
    )
