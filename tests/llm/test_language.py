"""Tests for nearest-centroid language identification."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import keep_known_languages
from tallymill.llm.language import train_language_identifier
from tallymill.sources.tables import literal_table
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text


def examples(spark, rows):
    return literal_table(spark, rows, "text string, lang string")


def make_near_duplicates(count, language, separator=" "):
    """Yield labeled copies of one text, each with one word replaced by a unique token."""
    words = generate_text(5000, 80, language).split()
    for n in range(count):
        yield separator.join(
            [*words[: n % 80], f"edit{n}", *words[n % 80 + 1 :]]
        ), language


def test_handles_held_out_texts_unknown_languages_and_edge_cases(spark):
    train_rows = [
        *((generate_text(n, 80, "north"), "north") for n in range(300)),
        *((generate_text(n, 80, "south"), "south") for n in range(20)),
        *((generate_text(n, 80, "east"), None) for n in range(20)),
        (None, "null"),
        ("12 34", "digits"),
    ]
    model = train_language_identifier(
        examples(spark, train_rows), max_examples=50, centroids=3
    )
    assert model.languages.tolist() == ["north"] * 3 + ["south"] * 3

    labels = {n: ("north", "south")[n % 2] for n in range(60)}
    rows = [
        (n, generate_text(1000 + n, 2 + 3 * n, language))
        for n, language in labels.items()
    ]
    mostly_south = (
        generate_text(1, 500, "north") + " " + generate_text(2, 100_000, "south")
    )
    extra_rows = [
        (70, generate_text(5, 80, "east")),
        (71, "1 + 2 … 😀"),
        (72, mostly_south),
    ]
    docs_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS, *extra_rows])
    predictions = (
        model.identify(docs_df.withColumn("rejected", lit("replaced")))
        .drop("text")
        .collect()
    )
    actual = {row.doc_id: (row.lang_pred, row.rejected) for row in predictions}
    assert len(predictions) == len(rows) + len(EDGE_CASE_ROWS) + 3
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(actual[n] == (language, False) for n, language in labels.items())
    assert actual[70] in {("north", True), ("south", True)}
    assert actual[71] == actual[900] == actual[901] == actual[902] == ("und", True)
    assert actual[72] == ("south", False)


def test_learns_language_with_only_duplicate_examples(spark):
    train_rows = [(generate_text(0, 80, "north"), "north")] * 5000 + [
        (generate_text(0, 80, "south"), "south")
    ]
    model = train_language_identifier(examples(spark, train_rows), max_examples=5)
    assert model.languages.tolist() == ["north", "south"]


def test_keeps_clean_documents_despite_minority_language_near_duplicates(spark):
    clean_rows = [(generate_text(n, 4 + n % 80, "north"), "north") for n in range(900)]
    clean_rows += [(generate_text(n, 4 + n % 80, "south"), "south") for n in range(100)]
    docs_df = examples(spark, [*clean_rows, *make_near_duplicates(500, "south")])
    assert (
        set(clean_rows)
        - set(map(tuple, keep_known_languages(spark, docs_df, "").collect()))
        == set()
    )


@pytest.mark.parametrize("gap", [" ", ""])
def test_training_counts_near_duplicates_once(spark, gap):
    clean_rows = [(generate_text(n, 80).replace(" ", gap), "north") for n in range(40)]
    near_duplicates = list(make_near_duplicates(4000, "north", gap))
    near_dup_model, exact_dup_model = (
        train_language_identifier(
            examples(spark, clean_rows + duplicates), max_examples=30
        )
        for duplicates in (near_duplicates, near_duplicates[:1] * len(near_duplicates))
    )
    assert near_dup_model.half_lengths[0] == pytest.approx(
        exact_dup_model.half_lengths[0], rel=0.1
    )


def test_rejects_short_texts_in_unknown_language(spark):
    model = train_language_identifier(
        examples(spark, [(generate_text(n, 80), "north") for n in range(50)])
    )
    # Real languages have far more n-grams than synthetic ones, so half_lengths is much larger.
    model = replace(model, half_lengths=np.full(len(model.languages), 1000.0))
    docs_df = create_documents_df(
        spark, [(0, "я"), *((n, generate_text(n, n, "east")) for n in range(1, 10))]
    )
    assert [row.rejected for row in model.identify(docs_df).collect()] == [True] * 10


def test_breaks_language_ties_alphabetically(spark):
    model = train_language_identifier(
        examples(spark, [("same words", "b"), ("same words", "a")])
    )
    assert (
        model.identify(create_documents_df(spark, [(1, "same")])).first().lang_pred
        == "a"
    )


def test_predicts_undetermined_without_training_examples(spark):
    model = train_language_identifier(examples(spark, []))
    predictions_df = model.identify(create_documents_df(spark, [(1, "words")]))
    assert tuple(predictions_df.first()) == (1, "words", "und", 0.0, True)
    assert model.identify(create_documents_df(spark, [])).collect() == []
