"""Tests for duplicate span removal against a brute-force n-gram count."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallymill.llm.repeats import remove_duplicate_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    sort_null_safe,
    generate_text,
    words_of,
)
from tests.support import settings


def make_corpus(length):
    rng = random.Random(0)
    passage = generate_text(0, 3 * length)
    variants = [replace_random_words(passage, n % 9, n % 3) for n in range(60)]
    texts = [
        *(
            f"{generate_text(10 + n, n)} {text}\n{generate_text(99 + n, 9)}"
            for n, text in enumerate(variants)
        ),
        *(f"a{n} {generate_text(1, length - 1)} b{n}" for n in range(3)),
        *(f"c{n} {generate_text(2, length)} d{n}" for n in range(2)),
        *(
            " ".join(rng.choices("xy", [12, 1], k=rng.randrange(4 * length)))
            for _ in range(40)
        ),
        f"{generate_text(3, length)} between {generate_text(3, length)}",
        "loop " * length,
        "echo " * (length + 1),
        passage.upper(),
        passage.replace(" ", " \t"),
        f"{generate_text(4, 60_000)} {passage}",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_remove_repeats(rows, length):
    words_per_doc = [words_of(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_positions = {
            i for start in starts for i in range(start, start + length)
        }
        yield doc_id, [
            w for i, w in enumerate(words) if i not in removed_positions
        ], len(words), len(removed_positions)


@pytest.mark.parametrize(("length", "anchor"), [(35, 8), (7, 2), (3, 8)])
def test_span_removal_matches_brute_force(spark, small_bundles, length, anchor):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        result_rows = remove_duplicate_spans(
            create_documents_df(spark, make_corpus(length)), length, anchor
        ).collect()
    assert sort_null_safe(
        (doc_id, words_of(text), n_words, n_removed)
        for doc_id, text, n_words, n_removed in result_rows
    ) == sort_null_safe(brute_force_remove_repeats(make_corpus(length), length))


def test_preserves_remaining_text_and_passthrough_columns(spark, as_on_a_cluster):
    rows = [
        (1, " Keep\tthis. a b\nc d  And\n\nthis "),
        (2, "a b c d"),
        (3, "x\ny "),
        (4, None),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"start": lit("kept"), "n_words": lit("gone")}
    )
    assert sort_null_safe(remove_duplicate_spans(docs_df, min_words=4).collect()) == [
        (1, "kept", " Keep\tthis. And\n\nthis ", 8, 4),
        (2, "kept", "", 4, 4),
        (3, "kept", "x\ny ", 2, 0),
        (4, "kept", None, 0, 0),
    ]


def test_empty_table(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).collect() == []
