"""Tests that batches stay balanced and row locations stay stable across inputs and file splits."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm.bundles import BatchedCorpus
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, sort_null_safe
from tests.support import settings


def read_stored_docs(df, data_dir, file_format="parquet"):
    df.write.format(file_format).save(f"{data_dir}/docs")
    return (
        df.sparkSession.read.format(file_format)
        .schema(df.schema)
        .load(f"{data_dir}/docs")
    )


def scan_doc_locations(corpus):
    def add_locations(batch):
        num_rows = batch.rows.num_rows
        return batch.with_columns(
            {"bundle": np.full(num_rows, batch.id), "slot": np.arange(num_rows)}
        )

    return corpus.scan(
        add_locations, "doc_id bigint, text string, bundle bigint, slot int"
    )


def test_duplicate_rows_do_not_skew_batches(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    docs_df = read_stored_docs(
        create_documents_df(spark, [(1, "the same row")] * 500 * num_cores).coalesce(1),
        tmp_path,
    )
    batch_sizes = [
        row["count"]
        for row in scan_doc_locations(BatchedCorpus(docs_df))
        .groupBy("bundle")
        .count()
        .collect()
    ]
    assert sum(batch_sizes) == 500 * num_cores
    assert max(batch_sizes) < 650


def test_duplicate_locations_are_stable_when_input_splits_change(spark, tmp_path):
    duplicates_df = (
        spark.range(0, 3000, 1, 5).toDF("doc_id").withColumn("text", lit("a"))
    )
    corpus = BatchedCorpus(read_stored_docs(duplicates_df, tmp_path))
    first_scan = sort_null_safe(scan_doc_locations(corpus).collect())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        assert sort_null_safe(scan_doc_locations(corpus).collect()) == first_scan
    assert len({row[2:] for row in first_scan}) == 3000


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_handles_column_name_collisions_across_file_formats(spark, tmp_path, kind):
    colliding_columns = dict.fromkeys(
        ["_metadata", "row", "file", "index", "at"], lit("own")
    )
    docs_df = read_stored_docs(
        create_documents_df(spark, EDGE_CASE_ROWS).withColumns(colliding_columns),
        tmp_path,
        kind,
    )
    actual_df = scan_doc_locations(BatchedCorpus(docs_df.alias("docs"))).select(
        "doc_id", "text"
    )
    assert sort_null_safe(actual_df.collect()) == sort_null_safe(EDGE_CASE_ROWS)


def test_unknown_batch_id_fails_the_job(spark):
    unmatched_df = spark.range(1).select(col("id").alias("bundle"))
    joined_df = BatchedCorpus(create_documents_df(spark, [(1, "a")])).meet(
        unmatched_df, lambda batch, _: batch.with_columns({}), "doc_id bigint"
    )
    with pytest.raises(Exception, match="changed between two readings"):
        joined_df.collect()
