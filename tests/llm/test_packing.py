"""Tests for packing documents into sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymill.llm import packing
from tallymill.sources.tables import literal_table


def create_token_ids_df(spark, rows):
    encoded_rows = [
        (doc_id, ids if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return literal_table(spark, encoded_rows, "doc_id bigint, ids binary")


def test_differencing_matches_textbook_example():
    assert sorted(
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=30), st.integers(1, 8))
def test_differencing_matches_reference(lengths, n_bins):
    partials = [
        (-size, i, [0] * (n_bins - 1) + [size]) for i, size in enumerate(lengths)
    ]
    while len(partials) > 1:
        (_, i, left_loads), (_, _, right_loads), *partials = sorted(partials)
        loads = sorted(a + b for a, b in zip(left_loads, reversed(right_loads)))
        partials.append((loads[0] - loads[-1], i, loads))
    bins = packing.partition_by_differencing(lengths, n_bins)
    assert sorted(load for load, _ in bins) == [load for load in partials[0][2] if load]
    assert all(load == sum(lengths[i] for i in members) for load, members in bins)
    assert sorted(i for _, members in bins for i in members) == list(
        range(len(lengths))
    )


def test_every_token_is_packed_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 100_000)
    rng = random.Random(0)
    rows = [
        (n, rng.choices(range(1, 70_000), k=rng.randrange(300))) for n in range(600)
    ]
    rows += [
        (700, None),
        (701, []),
        (702, [5] * 127),
        (703, [6] * 100_000),
        (None, [7]),
        rows[1],
    ]
    docs_df = create_token_ids_df(spark, rows).withColumns(
        {"start": lit("ignored"), "part": lit(None)}
    )
    chunks = packing.pack_sequences(docs_df, capacity=128, end_id=9).collect()

    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, chunk.start + i, token)
        for chunk in chunks
        for i, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist())
    )
    rows_with_eos = [(doc_id, [*(ids or []), 9]) for doc_id, ids in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in rows_with_eos
        for i, token in enumerate(ids)
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, len(chunk.ids)) == (
            sequence_lengths[chunk.sequence_id],
            4 * chunk.length,
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 128
    assert packed_tokens.total() / (128 * len(sequence_lengths)) > 0.98


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.5, 100), (0.02, 63)])
def test_documents_are_split_only_to_reduce_padding(spark, max_padding, sequences):
    docs_df = create_token_ids_df(spark, [(n, [1] * 79) for n in range(100)])
    chunks = packing.pack_sequences(
        docs_df, capacity=128, max_padding=max_padding
    ).collect()
    assert len({chunk.sequence_id for chunk in chunks}) in (sequences, sequences + 1)
    assert (len(chunks) == 100) == (max_padding == 0.5)


@pytest.mark.parametrize(
    ("ids", "expected"), [([1, 2, 3], [1, 2, 3, 0]), ([1, 2], [1, 2, 0, 7, 7, 7, 7, 7])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, ids, expected):
    chunks_df = packing.pack_sequences(
        create_token_ids_df(spark, [(1, ids)]), capacity=8
    )
    (sequence,) = packing.assemble_sequences(chunks_df, capacity=8, pad_id=7).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.n_tokens, sequence.offsets) == (len(ids) + 1, [0])


def test_empty_table(spark):
    assert (
        packing.assemble_sequences(
            packing.pack_sequences(create_token_ids_df(spark, []))
        ).collect()
        == []
    )
