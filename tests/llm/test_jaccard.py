"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import jaccard
from tallymill.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_connected_components,
    create_documents_df,
    replace_random_words,
    sort_null_safe,
    generate_text,
    words_of,
)


def make_corpus():
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 20_000)
    texts = [
        *(replace_random_words(base_text, n, n % 5) for n in range(150)),
        *(" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(150)),
        *(
            " ".join(generate_text(2, 400).split()[4 * n : 4 * n + 100])
            for n in range(12)
        ),
        *(generate_text(3, 40) + " " + generate_text(100 + n, n) for n in range(40)),
        base_text.upper().replace(" ", "\n "),
        long_text,
        replace_random_words(long_text, 0, 100),
        " ".join(map(str, range(12))),
        " ".join(map(str, range(11))),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


def brute_force_clusters(rows, similarity):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text, lower=True)
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + similarity.words]) for i in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= similarity.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    for i, component in enumerate(find_connected_components(len(rows), edges)):
        doc_ids = [
            rows[member][0] for member in component if rows[member][0] is not None
        ]
        yield rows[i][0], len(shingle_sets[i]), min(doc_ids, default=None), degrees[i]


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 90), SimilarityConfig()])
def test_join_matches_brute_force(spark, small_bundles, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", 4000)
    docs_df = create_documents_df(spark, make_corpus()).withColumn(
        "n_links", lit("ignored")
    )
    actual = jaccard_join(docs_df, similarity).collect()
    assert sort_null_safe(actual) == sort_null_safe(
        brute_force_clusters(make_corpus(), similarity)
    )


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = random.Random(percent)
    similarity = SimilarityConfig(1, percent)
    for _ in range(1500):
        levels, size = rng.sample(range(1, 16), rng.randint(1, 4)), rng.randint(1, 90)
        union = [rng.choice(levels) << 60 | rng.getrandbits(60) for _ in range(size)]
        if rng.random() < 0.5:
            union.sort(reverse=True)
        overlap = similarity.least_overlap(len(union))
        split_index = rng.choice([overlap, rng.randint(overlap, len(union))])
        left_signatures, right_signatures = (
            jaccard._generate_signatures(
                np.array(sorted(tokens), np.uint64), len(tokens), similarity
            )[1]
            for tokens in (union[:split_index], union[:overlap] + union[split_index:])
        )
        assert set(left_signatures) & set(right_signatures)


def test_deduplication_keeps_one_row_per_cluster(spark):
    base_text = generate_text(0, 200)
    rows = [
        (7, base_text),
        (3, replace_random_words(base_text, 0, 1)),
        (None, base_text),
        (8, generate_text(1, 200)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"component": lit("a"), "slot": lit("b")}
    )
    expected = {(*row, "a", "b") for row in rows if row[1] != base_text}
    assert sort_null_safe(drop_near_duplicates(docs_df).collect()) == sort_null_safe(
        expected
    )


def test_deduplication_matches_brute_force_with_oversized_buckets(
    spark, small_bundles, monkeypatch
):
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", 1000)
    rows = make_corpus()
    clusters = brute_force_clusters(rows, SimilarityConfig())
    expected = {
        row
        for row, (doc_id, _, min_doc_id, _) in zip(rows, clusters, strict=True)
        if doc_id == min_doc_id
    }
    assert sort_null_safe(
        drop_near_duplicates(create_documents_df(spark, rows)).collect()
    ) == sort_null_safe(expected)


def test_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
