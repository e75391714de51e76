"""Job tests on the sample tables, checked against SQL, reference libraries and held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallymill.llm import jobs
from tests.support import assert_matches_spec, collect_by_key


def read_column_by_id(data_dir, table, column, id_column="doc_id"):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[id_column], columns[column]))


def hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (jobs.group_similar_documents, "similar_documents"),
        (jobs.measure_repeats, "repeated_words"),
    ],
)
def test_job_matches_sql_spec(spark, sample_dir, job, spec):
    assert_matches_spec(job(spark, sample_dir), spec, sample_dir)


def test_language_model_fits_only_on_training_split(spark, tiny_dir):
    rows = jobs.score_language_model(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(tiny_dir, "documents", "text")
    )
    assert all(row.held_out == (hash_bucket(row.doc_id, 5) == 1) for row in rows)
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in rows)
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = collect_by_key(jobs.score_quality(spark, sample_dir), "doc_id")
    assert all(
        row.held_out == (hash_bucket(doc_id, 4) == 2) for doc_id, row in rows.items()
    )
    is_correct = [
        rows[doc_id].predicted == label
        for doc_id, label in labels.items()
        if rows[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.97


def test_language_identifier_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    rows = collect_by_key(jobs.identify_languages(spark, sample_dir), "doc_id")
    assert all(
        row.held_out == (hash_bucket(doc_id, 3) == 1) for doc_id, row in rows.items()
    )
    is_correct = [
        rows[doc_id].lang_pred == lang
        for doc_id, lang in languages.items()
        if rows[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_token_digests_and_packed_chunks_match_reference(
    spark, tiny_dir, tokenizer_dir
):
    texts = read_column_by_id(tiny_dir, "documents", "text")
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    assert sorted(map(tuple, jobs.round_trip_tokens(spark, tiny_dir).collect())) == [
        (
            doc_id,
            len(ids) - 1,
            sha256(ids[:-1]).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in sorted(ids_by_doc.items())
    ]
    chunks = jobs.pack_documents(spark, tiny_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens / (1024 * len({chunk.sequence_id for chunk in chunks})) > 0.98


def test_embedding_search_recall_and_clustering(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding", "vec_id")
    matrix = np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    scores = matrix @ matrix.T - 9 * np.eye(len(matrix))
    expected = {
        (q, v) for q in range(0, len(matrix), 20) for v in np.argsort(-scores[q])[:20]
    }
    actual = set(
        collect_by_key(jobs.search_embeddings(spark, sample_dir), "query_id", "vec_id")
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)
    clusters = collect_by_key(
        jobs.group_similar_embeddings(spark, sample_dir), "vec_id"
    )
    assert all(
        clusters[vec_id].n_links <= np.sum(scores[vec_id] > 0.92) for vec_id in vectors
    )
