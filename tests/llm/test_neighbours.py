"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import neighbours
from tallymill.llm.neighbours import nearest_neighbours
from tallymill.sources.tables import literal_table
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    return literal_table(spark, rows, "vec_id bigint, embedding array<float>")


def test_recall_with_varying_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEGMENT_VECTORS", 400)
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 64)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 80))[rng.integers(40, size=6000)] + rng.normal(
        size=(6000, 80)
    )
    points = (points * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32)
    points[4000:] = points[4000]
    embeddings_df = create_embeddings_df(
        spark, list(enumerate(points.tolist()))
    ).withColumn("list", lit("x"))
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        k=10,
        audited_queries=100,
    )

    rows, hits = collect_sorted_rows(result_df), 0
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 6000, 20) for r in range(1, 11)
    ]
    for start in range(0, len(rows), 10):
        query_id, top_k = rows[start][0], rows[start : start + 10]
        scores = (points.astype(float) * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row[3] for row in top_k] == pytest.approx(
            [scores[row[2]] for row in top_k], 1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
        hits += len(
            {row[2] for row in top_k} & set(np.argsort(-scores, kind="stable")[:10])
        )
    assert hits / len(rows) >= 0.93
    assert rows[0][4] >= 0.95


@pytest.mark.parametrize("outliers", [1, 4])
def test_outlier_query_returns_k_neighbours(spark, monkeypatch, outliers):
    # One inverted list per axis: two hold tight clusters, three are empty, one holds the outliers.
    centroids = np.eye(6, dtype=np.float32)
    monkeypatch.setattr(
        neighbours, "spherical_k_means", lambda points, count: centroids
    )
    points = centroids[[5] * outliers + [0, 1] * 300]
    points += np.random.default_rng(0).normal(0, 0.01, points.shape)
    embeddings_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    rows = collect_sorted_rows(
        nearest_neighbours(embeddings_df, embeddings_df, audited_queries=50)
    )
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(len(points)) for r in range(1, 21)
    ]
    assert len({(row[0], row[2]) for row in rows if row[0] != row[2]}) == len(rows)


def test_matches_only_vectors_of_same_dimension(spark):
    rows_2d = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, -1.0])]
    rows_3d = [(3, [1.0, 1.0, 1.0]), (4, [1.0, 2.0, 3.0])]
    embeddings_df = create_embeddings_df(spark, [*rows_2d, *rows_3d, (0, [-1.0])])
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2)")
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score", "recall"]
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 3.0, 1.0),
        (0, 2, 1, 2.0, 1.0),
        (3, 1, 4, 6.0, 1.0),
        (4, 1, 3, 6.0, 1.0),
    ]


def test_pruning_thresholds_match_target_error_rate():
    squares = np.random.default_rng(0).normal(size=(50_000, 80)) ** 2
    first, second, last = neighbours._compute_pruning_thresholds(80, 0.02)
    for n_dims, threshold in ((32, first), (64, second)):
        exceeded = squares[:, :n_dims].sum(axis=1) > threshold * squares.sum(axis=1)
        assert exceeded.mean() == pytest.approx(0.02, abs=0.003)
    assert last == 1


def test_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0, 1.0),
        (0, 2, 3, 2.0, 1.0),
        (0, 3, 1, -1.0, 1.0),
    ]


@pytest.mark.parametrize(("stored", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, stored, asked):
    input_dfs = (
        create_embeddings_df(spark, [(0, [1.0])] * count) for count in (stored, asked)
    )
    assert nearest_neighbours(*input_dfs).collect() == []
