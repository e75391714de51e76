"""Tests for near-duplicate embedding detection against an all-pairs comparison."""

import math

import numpy as np
from pyspark.sql.functions import lit

from tallymill.llm import vector_duplicates
from tallymill.llm.hnsw import build_graph
from tallymill.llm.vector_duplicates import find_near_duplicates
from tallymill.llm.vectors import normalise_rows
from tallymill.sources.tables import literal_table
from tests.llm.samples import find_connected_components
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    return literal_table(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )


def test_wider_beam_improves_recall():
    rng = np.random.default_rng(0)
    points = normalise_rows(rng.normal(size=(3000, 48))).astype(np.float32)
    queries = normalise_rows(points + 0.04 * rng.normal(size=points.shape)).astype(
        np.float32
    )
    graph = build_graph(points)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20]
    narrow_recall, wide_recall = (
        graph.within(queries, 0.9, beam_width).diagonal().mean()
        for beam_width in (2, 48)
    )
    assert narrow_recall < 0.99 < wide_recall


def test_links_across_shards_with_many_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 32))
    points[500:1000] = points[:500] + rng.uniform(0.1, 0.5, (500, 1)) * points[500:1000]
    points[1000:] = points[0] + 0.2 * points[1000:]
    points[1400:] = 3 * points[1400]
    points = points.astype(np.float32)
    labels = (np.arange(1500) % 10 == 9).astype(int)
    embeddings_df = create_embeddings_df(
        spark, list(zip(range(1500), points.tolist(), labels.tolist()))
    )
    result_df = find_near_duplicates(
        embeddings_df.withColumn("scope", lit("x")), 0.93, "label", 0.99
    )

    unit_vectors = normalise_rows(points.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(1500, dtype=bool)
    )
    components = find_connected_components(1500, zip(*np.nonzero(np.triu(adjacency))))
    ids, n_links, component_ids, is_representative = map(
        np.array, zip(*collect_sorted_rows(result_df))
    )
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.99 * adjacency.sum()
    assert all(component_ids[i] in component for i, component in enumerate(components))
    assert (
        np.mean(component_ids == [min(component) for component in components]) >= 0.99
    )
    assert (is_representative == (ids == component_ids)).all()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *((vec_id, [1.0, 0.0], 1) for vec_id in (None, 2, 2)),
        (3, [5.0, 0.1], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 8)),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(create_embeddings_df(spark, rows), within="label")
    ) == [
        *((None, 3, 2, False), (2, 3, 2, True), (2, 3, 2, True), (3, 3, 2, False)),
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 20)),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(create_embeddings_df(spark, [])).collect() == []
