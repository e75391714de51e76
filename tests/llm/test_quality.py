"""Tests for the nearest-neighbour quality classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.quality import QualityClassifier, train_quality_classifier
from tallymill.sources.tables import literal_table
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text

# Transformations that turn clean text into synthetic low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(12)),
)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


def test_scores_held_out_documents_and_edge_cases(spark):
    true_labels = {n: int(n % 4 > 0) for n in range(400)}
    rows = [
        (
            n,
            (
                generate_text(n, 60)
                if true_labels[n]
                else TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
            ),
        )
        for n in true_labels
    ]
    long_corrupted_text = (
        generate_text(1, 200) + " " + TEXT_CORRUPTIONS[0](generate_text(2, 100_000))
    )
    docs_df = create_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (800, long_corrupted_text), (801, rows[1][1])]
    )
    edge_case_labels = [
        (None, 0),
        (1, None),
        (1, 1),
        (900, 0),
        (904, 0),
        (904, 1),
        (5555, 0),
    ]
    labels_df = labels(spark, [*list(true_labels.items())[:300], *edge_case_labels])

    model = train_quality_classifier(docs_df, labels_df, max_examples=250)
    assert 200 < len(model.examples) <= 250
    scored_df = model.score(docs_df.withColumn("score", lit("replaced"))).select(
        "doc_id", "score"
    )
    scored_rows = scored_df.collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS) + 2
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert all((scores[n] >= 0.7) == true_labels[n] for n in range(300, 400))
    assert scores[900] == scores[901] == scores[902] == 0
    assert scores[800] < 0.3
    assert scores[801] == pytest.approx(scores[1])


def test_votes_are_weighted_by_similarity_and_include_ties():
    examples = np.array(
        [[1, 0], [0.6, 0.8], [0.6, -0.8], [0.1, 0.995], [-1, 0]], np.float32
    )
    model = QualityClassifier(
        np.ones(2), np.eye(2), examples, np.array([1.0, 0, 1, 0, 0])
    )
    (score,) = model._vote(np.array([[1.0, 0]]), neighbours=2, sharpness=2)
    assert score == pytest.approx((1 + 0.36) / (1 + 2 * 0.36))


def test_untrained_classifier_gives_non_empty_text_max_score(spark):
    model = train_quality_classifier(create_documents_df(spark, []), labels(spark, []))
    scored_df = model.score(create_documents_df(spark, [(1, "some words"), (2, None)]))
    assert dict(scored_df.select("doc_id", "score").collect()) == {1: 1.0, 2: 0.0}
    assert model.score(create_documents_df(spark, [])).collect() == []
