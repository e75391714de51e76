"""Near-duplicate detection for embeddings, using HNSW graphs.

After exact deduplication, each group's vectors are hash-partitioned into shards of bounded size,
with one graph per shard. Every vector queries every shard in its group. Each task searches a pair
of shards in both directions, widening the beam until recall against brute force meets the target.
Candidate pairs are verified in double precision and then grouped into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tallymill.llm.arrays import sizes_to_offsets, from_binary, to_binary
from tallymill.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    summarize_edges,
    with_components,
)
from tallymill.llm.hnsw import MAX_LINKS, HnswGraph, build_graph
from tallymill.llm.vectors import (
    normalise_rows_stable,
    is_valid_vector,
    paired_dot_products,
    to_matrix,
    normalise_rows,
)
from tallymill.operators.joins import join_to_parent
from tallymill.sources.scratch import materialize

SHARD_VECTORS = 6000
_INITIAL_BEAM_WIDTH = 16
_RECALL_SAMPLE_SIZE = 128
# Graph search uses single precision, so relax the threshold slightly to allow for rounding.
_MARGIN = 1e-4


def find_near_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.93,
    within: str | None = None,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their cosine similarity is at least ``cosine`` and they have the same
    value in the ``within`` column, if given. There are no false positives. Each link is searched
    for from both ends, and every search must reach ``min_recall`` on sample queries. ``n_links``
    counts the other directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for rows with that id.

    A row has no links if its ``within`` value is null, or if its vector is null, empty, zero, or
    has a null or non-finite element. Vectors of different lengths are never linked. Identical
    vectors and duplicate rows are linked to each other. A row with a null id is still matched,
    but is kept only if no row in its component has an id.
    """
    scope = lit(0) if within is None else col(within)
    vector = col("embedding")
    fingerprint = concat_ws(
        " ", *(xxhash64(lit(seed), scope, vector) for seed in (0, 1))
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        scope.alias("scope"),
        vector,
        when(scope.isNotNull() & is_valid_vector(vector), fingerprint).alias(
            "fingerprint"
        ),
    )
    distinct = (
        rows.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint", "scope", array_size(vector).alias("length"))
        .agg(
            first(vector).alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    edge_summaries = _search_shards(_build_shards(nodes), cosine, min_recall)
    return with_components(
        rows.select("vec_id", "fingerprint"), nodes, edge_summaries, "vec_id"
    ).select(
        "vec_id",
        "n_links",
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _build_shards(nodes: DataFrame) -> DataFrame:
    """Shard the nodes, adding ``shard``, the group's count of ``shards``, and HNSW ``links``."""

    def build_index(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by("fingerprint")
        layers = build_graph(_get_unit_embeddings(ordered).astype(np.float32)).layers
        node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.vstack(layers)[np.argsort(node_idx, kind="stable")].astype(np.int32)
        offsets = sizes_to_offsets(np.bincount(node_idx)) * 2 * MAX_LINKS
        return ordered.append_column("links", to_binary(links.ravel(), offsets))

    group_keys = ["scope", "length"]
    group_sizes = materialize(
        nodes.groupBy(*group_keys).count().filter(col("count") > 1)
    )
    n_shards = ceil(col("count") / SHARD_VECTORS)
    sharded = join_to_parent(nodes, group_sizes, group_keys).select(
        *group_keys,
        n_shards.alias("shards"),
        pmod(xxhash64("fingerprint"), n_shards).alias("shard"),
        *("fingerprint", "node", "copies", "embedding"),
    )
    schema = sharded.withColumn("links", lit(b"")).schema.toNullable()
    return sharded.groupBy(*group_keys, "shard").applyInArrow(build_index, schema)


def _search_shards(graphs: DataFrame, cosine: float, min_recall: float) -> DataFrame:
    """Return edge summaries for each shard and for each pair of shards in the same group."""

    def search_pair(rows: pa.Table) -> pa.Table:
        ordered = rows.sort_by([("shard", "ascending"), ("fingerprint", "ascending")])
        split = np.searchsorted(ordered["shard"], ordered["shard"][0].as_py(), "right")
        left = ordered[:split]
        right = ordered[split:] if split < ordered.num_rows else left
        left_vectors = _get_unit_embeddings(left)
        right_vectors = _get_unit_embeddings(right)
        matches = _search_with_recall_target(right, left_vectors, cosine, min_recall)
        matches |= (
            matches
            if right is left
            else _search_with_recall_target(left, right_vectors, cosine, min_recall)
        ).T
        for row in np.flatnonzero(matches.any(axis=1)):
            columns = np.flatnonzero(matches[row])
            similarities = paired_dot_products(
                left_vectors, np.full(len(columns), row), right_vectors, columns
            )
            matches[row, columns] = similarities >= cosine
        return summarize_edges(matches, left, right)

    replicated = graphs.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    pair = sort_array(array("shard", "other")).alias("pair")
    return replicated.groupBy("scope", "length", pair).applyInArrow(
        search_pair, EDGE_SUMMARY_SCHEMA
    )


def _search_with_recall_target(
    shard: pa.Table, queries: np.ndarray, cosine: float, min_recall: float
) -> np.ndarray:
    """Return a mask of each query's neighbours, using the narrowest beam meeting ``min_recall``."""
    graph, queries = _deserialize_graph(shard), queries.astype(np.float32)
    # Few queries have neighbours, so also measure recall on synthetic points near the threshold.
    probes = _perturb_to_cosine(graph.points[-_RECALL_SAMPLE_SIZE:], cosine)
    samples = [queries[-_RECALL_SAMPLE_SIZE:], probes]
    threshold, beam_width = cosine - _MARGIN, _INITIAL_BEAM_WIDTH
    while any(
        _measure_recall(graph, sample, threshold, beam_width) < min_recall
        for sample in samples
    ):
        if beam_width >= len(graph.points):
            # A wider beam cannot help if the graph is disconnected, so fall back to a full scan.
            return np.vstack([graph.points @ query >= threshold for query in queries])
        beam_width *= 2
    return graph.within(queries, threshold, beam_width)


def _measure_recall(
    graph: HnswGraph, queries: np.ndarray, cosine: float, beam_width: int
) -> float:
    """Return the graph's mean recall over queries that have at least one true neighbour."""
    truth = queries @ graph.points.T >= cosine
    has_match = truth.any(axis=1)
    hits = graph.within(queries[has_match], cosine, beam_width) & truth[has_match]
    return (
        (hits.sum(axis=1) / truth[has_match].sum(axis=1)).mean()
        if has_match.any()
        else 1.0
    )


def _perturb_to_cosine(points: np.ndarray, cosine: float) -> np.ndarray:
    """Randomly rotate each unit vector so that its similarity to the original is ``cosine``."""
    noise = np.random.default_rng(0).standard_normal(points.shape, np.float32)
    orthogonal = normalise_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + (1 - cosine**2) ** 0.5 * orthogonal


def _get_unit_embeddings(shard: pa.Table) -> np.ndarray:
    return normalise_rows_stable(to_matrix(shard["embedding"]).astype(np.float64))


def _deserialize_graph(shard: pa.Table) -> HnswGraph:
    values, offsets = from_binary(shard["links"], np.int32)
    links = values.reshape(-1, 2 * MAX_LINKS).astype(np.int64)
    row_offsets = offsets // (2 * MAX_LINKS)
    n_layers = np.diff(row_offsets)
    layers = [
        links[row_offsets[:-1][n_layers > level] + level]
        for level in range(n_layers[0])
    ]
    return HnswGraph(_get_unit_embeddings(shard).astype(np.float32), layers)
