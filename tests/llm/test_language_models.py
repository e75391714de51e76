"""Tests for the context tree and unigram models against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, sha2

from tallymill.llm.context_tree import train_context_tree
from tallymill.llm.unigram import train_unigram_model
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import get_physical_plan, collect_sorted_rows

TRAINING_ROWS = [*EDGE_CASE_ROWS[:-1], *((n, generate_text(n, 15)) for n in range(4))]
SCORING_ROWS = [
    *EDGE_CASE_ROWS[:-1],
    (1, generate_text(100, 12)),
    (2, generate_text(101, 6, "east")),
]


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context, bit) for each bit of the normalised text."""
    stream = (
        bytes(depth - 1) + b"\n" + " ".join(words_of(text, lower=True)).encode() + b"\n"
    )
    for pos in range(depth, len(stream)):
        bits = f"{stream[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], stream[pos - depth : pos][::-1], int(
                bits[bit_index]
            )


def log_weighted(events):
    """Recursively compute the log of the weighted probability of (context, bit) events."""
    bit_counts, node_log_prob = [0, 0], 0.0
    for _, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return node_log_prob
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    children_log_prob = sum(map(log_weighted, children.values()))
    return (
        max(node_log_prob, children_log_prob)
        + math.log1p(math.exp(-abs(node_log_prob - children_log_prob)))
        - math.log(2)
    )


@pytest.mark.parametrize("depth", [4, 5])
def test_context_tree_scores_match_reference(spark, small_bundles, depth):
    events_by_prefix = defaultdict(list)
    for _, text in TRAINING_ROWS:
        for prefix, context, bit in extract_bit_contexts(text, depth):
            events_by_prefix[prefix].append((context, bit))
    base_log_probs = defaultdict(
        float,
        {prefix: log_weighted(events) for prefix, events in events_by_prefix.items()},
    )

    model = train_context_tree(create_documents_df(spark, TRAINING_ROWS), depth)
    conflicting_columns = {
        "copy": col("text"),
        "n_bytes": lit("replaced"),
        "bundle": lit("kept"),
    }
    scores = model.score(
        create_documents_df(spark, SCORING_ROWS).withColumns(conflicting_columns)
    ).collect()
    assert Counter((row.doc_id, row["copy"]) for row in scores) == Counter(SCORING_ROWS)
    for row in scores:
        bit_contexts = list(extract_bit_contexts(row["copy"], depth))
        log_probs = (
            log_weighted([*events_by_prefix[prefix], event]) - base_log_probs[prefix]
            for prefix, *event in bit_contexts
        )
        expected = sum(log_probs)
        assert row.log10_probability == pytest.approx(expected / math.log(10), rel=1e-6)
        assert row.bits_per_byte == pytest.approx(
            -expected / math.log(2) / row.n_bytes, rel=1e-6
        )
        assert (row.n_bytes, row.bundle) == (len(bit_contexts) // 8, "kept")


def test_untrained_context_tree_scores_eight_bits_per_byte(spark):
    model = train_context_tree(create_documents_df(spark, []))
    (row,) = model.score(create_documents_df(spark, [(1, "word " * 200_000)])).collect()
    assert (row.n_bytes, row.bits_per_byte) == (1_000_000, 8.0)
    assert model.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("training", [TRAINING_ROWS, []])
def test_unigram_scores(spark, small_bundles, training):
    counts = Counter(
        token for _, text in training for token in [*words_of(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    model = train_unigram_model(create_documents_df(spark, training))
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    scores = model.score(
        create_documents_df(spark, SCORING_ROWS).withColumn("copy", col("text"))
    ).collect()
    assert len(scores) == len(SCORING_ROWS)
    for row in scores:
        token_counts = [
            counts[token] for token in [*words_of(row["copy"], lower=True), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        expected = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert row.log10_probability == pytest.approx(expected)


@pytest.mark.parametrize("train", [train_context_tree, train_unigram_model])
def test_repartitions_only_unevenly_partitioned_input(
    spark, small_bundles, tmp_path, train
):
    cores = spark.sparkContext.defaultParallelism
    text = sha2(col("id").cast("string"), 256).alias("text")
    docs_df = spark.range(0, 200 * cores, 1, cores).select(
        col("id").alias("doc_id"), text
    )
    docs_df.write.parquet(f"{tmp_path}/even")
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/single")
    model = train(create_documents_df(spark, TRAINING_ROWS))
    even_df, single_file_df = (
        model.score(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("even", "single")
    )
    assert "REPARTITION_BY_NUM" not in get_physical_plan(even_df)
    assert ("REPARTITION_BY_NUM" in get_physical_plan(single_file_df)) == (cores > 2)
    scores = [
        dict(collect_sorted_rows(df, "doc_id", "log10_probability"))
        for df in (even_df, single_file_df)
    ]
    assert len(scores[0]) == 200 * cores and scores[0] == pytest.approx(scores[1])
