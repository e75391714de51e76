"""Pipeline tests on a synthetic corpus with low-quality text, duplicates and a shared passage."""

import pytest

import corpus_pipeline
from tallymill.sources.tables import literal_table
from tests.llm.samples import replace_random_words, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def write_tables(spark, data_dir, documents, labels):
    rows = [
        (doc_id, text, lang, None, len(text or ""), "own")
        for doc_id, text, lang in documents
    ]
    literal_table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = literal_table(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 150) for n in range(60)}
    corrupted_texts = {
        n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(60, 90)
    }
    passage = generate_text(1000, 60)
    documents = [
        *(
            (doc_id, text, "north")
            for doc_id, text in (clean_texts | corrupted_texts).items()
        ),
        (90, None, "north"),
        (91, "", None),
        (92, generate_text(92, 150, "east"), None),
        (93, replace_random_words(clean_texts[1], 0, 2), "north"),
        (2, clean_texts[2], "north"),
        (94, f"{passage}\n{generate_text(94, 150)}", None),
        (95, passage, "north"),
        (None, generate_text(96, 30_000), "north"),
    ]
    labels = [
        (doc_id, int(doc_id in clean_texts))
        for doc_id in clean_texts | corrupted_texts
        if doc_id % 3
    ]
    data_dir = write_tables(spark, tmp_path, documents, labels)
    chunks = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    rows_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.read.parquet(f"{data_dir}/out/{name}")
        assert docs_df.schema == literal_table(spark, [], SCHEMA).schema
        rows_by_stage[name] = docs_df.collect()
    assert [
        {row.doc_id for row in rows} - {*clean_texts, None}
        for rows in rows_by_stage.values()
    ] == [
        {92, 93, 94, 95},
        {93, 94, 95},
        {94, 95},
        {94},
    ]
    final_rows = rows_by_stage["repeated_passages"]
    expected = clean_texts | {
        94: generate_text(94, 150),
        None: generate_text(96, 30_000),
    }
    assert len(final_rows) == len(expected)
    assert {row.doc_id: row.text for row in final_rows} == expected
    assert all((row.n_chars, row.score) == (len(row.text), "own") for row in final_rows)
    assert {chunk.doc_id for chunk in chunks} == set(expected)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, tmp_path, stage):
    data_dir = write_tables(spark, tmp_path, [], [])
    assert (
        stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        ).collect()
        == []
    )
