"""Test nearest neighbor search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wreckon.llm import queries
from wreckon.llm.dimension_scan import (
    VectorBlock,
    split_column_blocks,
    find_candidate_pairs,
)
from wreckon.llm.neighbors import measure_recall, nearest_neighbors
from wreckon.llm.vector_index import build_index
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table


def table(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def brute_force_neighbors(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple]:
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float32).astype(np.float64)
    expected = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[ids == query_id]) ** 2).sum(axis=1))
        nearest = sorted(
            (distance, neighbor_id)
            for distance, neighbor_id in zip(distances, ids)
            if neighbor_id != query_id
        )[:k]
        expected += [
            (query_id, rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(nearest, 1)
        ]
    return expected


def compute_recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def crowd() -> dict[int, list[float]]:
    """Generate clustered vectors, a third of them identical, whose dimension is not a multiple of the block width."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 50))[rng.integers(40, size=3000)] + 0.6 * rng.normal(
        size=(3000, 50)
    )
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = queries.approximate_neighbors(spark, data_dir).collect()
    assert (
        len(actual) == 50
        and compute_recall(actual, brute_force_neighbors(vectors, range(0, 500, 100)))
        >= 0.9
    )
    for query_id, _, neighbor_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbor_id]), rel=1e-14
        )


def test_skewed_inverted_list_is_split_into_blocks_and_fully_searched(spark, crowd):
    df = table(spark, crowd.items())
    index = build_index(df, sample_rows=1000, block_values=64 * 50)
    query_df = df.filter("vec_id % 10 = 0")
    block_sizes = [
        size for (size,) in index.blocks.select(F.length("ids") / 8).collect()
    ]
    assert sum(block_sizes) == 3000 and max(block_sizes) < 100 < 1000 <= max(
        index.list_sizes.values()
    )
    assert index.probes < len(index.layout.centroids) / 2

    expected = brute_force_neighbors(crowd, range(0, 3000, 10))
    assert (
        sorted(
            map(
                tuple,
                nearest_neighbors(
                    index, query_df, probes=999, margin=math.inf
                ).collect(),
            )
        )
        == expected
    )
    recall = compute_recall(nearest_neighbors(index, query_df).collect(), expected)
    assert recall >= 0.95 and measure_recall(index, query_df) == pytest.approx(recall)


def test_candidate_is_pruned_on_leading_dimensions():
    far_early, far_late, near = np.zeros((3, 64))
    far_early[0], far_late[-1], near[:] = 0.9, 1.1, 0.1
    points = np.array([far_early, far_late, near])
    origin = np.zeros((1, 64))
    vectors = VectorBlock(np.arange(3), points, split_column_blocks(points, 16))
    query = VectorBlock(np.array([9]), origin, split_column_blocks(origin, 16))
    assert find_candidate_pairs(query, vectors, np.ones(1), margin=2.1)[1].tolist() == [
        2
    ]
    assert find_candidate_pairs(query, vectors, np.ones(1), margin=math.inf)[
        1
    ].tolist() == [0, 2]


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        5: [1.0, 1.0],
        3: [1.0, -1.0],
        4: [1.0, 0.0],
        9: [3e38, -3e38],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            (5, [1.0, 1.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 100),
        ],
    )
    df = df.withColumns(
        {
            name: F.lit("mine")
            for name in ("id", "vector", "rank", "list_id", "distance")
        }
    )
    actual = nearest_neighbors(build_index(df), df).collect()
    assert sorted(map(tuple, actual)) == brute_force_neighbors(
        valid_vectors, sorted(valid_vectors)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_empty_result_when_no_neighbors_exist(spark, rows):
    assert (
        nearest_neighbors(build_index(table(spark, rows)), table(spark, rows)).collect()
        == []
    )
