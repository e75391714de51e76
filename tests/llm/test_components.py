"""Tests for connected components."""

import random

from tallymill.llm.components import connected_components
from tallymill.sources.tables import literal_table
from tests.llm.samples import find_connected_components


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(120, 299)),
        *(tuple(rng.sample(range(300, 500), 2)) for _ in range(90)),
    ]
    edges_df = literal_table(
        spark, [*edges, *edges, (600, 600), (601, None)], "a bigint, b bigint"
    )
    components = find_connected_components(500, edges)
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, min(component))
        for node, component in enumerate(components)
        if len(component) > 1
    ]
