"""Group duplicates from verified edges without enumerating all pairs in a large group.

Exact duplicates are collapsed into one *node*. Each task compares two bounded sets of nodes and
emits, for each matched node, its edge count and one *root* it is connected to. Connected components
are then computed with the alternating large-star/small-star algorithm (Kiveris et al., 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    zeroifnull,
)

from tallymill.operators.joins import join_to_parent
from tallymill.sources.scratch import materialize

EDGE_SUMMARY_SCHEMA = "node bigint, n_links bigint, root bigint"


def summarize_edges(adjacency: np.ndarray, left: pa.Table, right: pa.Table) -> pa.Table:
    """Summarize the ``adjacency`` matrix of ``left`` by ``right`` as ``EDGE_SUMMARY_SCHEMA`` rows.

    Both tables need ``node`` and ``copies`` columns. To summarize the edges within one table, pass
    it as both arguments with a symmetric matrix.
    """
    if left is right:
        np.fill_diagonal(adjacency, True)
    nodes = [side["node"].to_numpy() for side in (left, right)]
    copies = [side["copies"].to_numpy() for side in (left, right)]
    degrees = [
        np.einsum("ij,j->i", adjacency, copies[1]),
        np.einsum("ij,i->j", adjacency, copies[0]),
    ]
    if left is right:
        degrees = [degrees[0] - copies[0], np.zeros_like(degrees[1])]
    roots = [np.full(len(side), -1) for side in nodes]
    for start in np.flatnonzero(degrees[0]):
        rows = [start] if roots[0][start] < 0 else []
        while len(rows):
            roots[0][rows] = nodes[0][start]
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (roots[1] < 0))
            roots[1][columns] = nodes[0][start]
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (roots[0] < 0))
    node, n_links, root = map(np.concatenate, (nodes, degrees, roots))
    return pa.table({"node": node, "n_links": n_links, "root": root}).filter(
        n_links > 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``.

    ``component`` is the smallest reachable node. Self-loops and edges with a null endpoint are
    ignored. The number of iterations is logarithmic, even for long chains. Each iteration only
    aggregates minima and joins them back, so no task holds a node's full adjacency list.
    """
    current_edges = _canonicalize_edges(edges, "a", "b")
    while True:
        current_edges = materialize(current_edges.distinct())
        endpoints = current_edges.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("least"),
                ((F.min("low") < col("node")) & (count("*") > 1)).alias("is_relay"),
            )
        )
        if nodes.filter("is_relay").isEmpty():
            return nodes.select("node", col("least").alias("component"))
        # Large-star: connect each node's larger neighbours to its neighbourhood's minimum.
        large_star = join_to_parent(
            current_edges, nodes.select(col("node").alias("low"), "least"), ["low"]
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = large_star.groupBy("high").agg(F.min("least").alias("lowest"))
        small_star = join_to_parent(
            large_star, min_neighbours, ["high"], skewed_like=current_edges
        )
        current_edges = _canonicalize_edges(small_star, "least", "lowest").union(
            _canonicalize_edges(min_neighbours, "high", "lowest")
        )


def with_components(
    df: DataFrame, nodes: DataFrame, edge_summaries: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links``, ``component`` and ``component_id`` (the smallest reachable id) to each row.

    ``df`` has a ``fingerprint`` shared by exact duplicates, which is null for rows that cannot
    match. ``nodes`` maps each fingerprint to its ``node``, ``copies`` and ``first_id``.
    ``component`` distinguishes groups even when ids are not unique, and is null for unmatched rows.
    """
    edge_summaries = materialize(edge_summaries)
    edges = edge_summaries.select(col("node").alias("a"), col("root").alias("b"))
    degrees = edge_summaries.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    matched_nodes = materialize(
        nodes.join(connected_components(edges).join(degrees, "node"), "node", "left")
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "node").alias("component"),
            (zeroifnull("to_others") + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    component_ids = matched_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    components = materialize(
        join_to_parent(matched_nodes.drop("first_id"), component_ids, ["component"])
    )
    candidates = df.filter(isnotnull("fingerprint"))
    joined = join_to_parent(
        candidates, components, ["fingerprint"], "left"
    ).unionByName(df.filter(isnull("fingerprint")), allowMissingColumns=True)
    return joined.withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", id_column),
        }
    )


def _canonicalize_edges(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    valid_edges = edges.filter(col(src_column) != col(dst_column))
    return valid_edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
