"""Fold assignment uses one sort, and training aggregates rows with the same categorical levels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymill.model import logistic
from tallymill.model.classes import assign_stratified_folds
from tallymill.model.features import FeatureSpace, ScalingParams
from tallymill.sources.tables import literal_table
from tests.support import get_physical_plan, collect_sorted_rows, settings


def create_packed_records(spark, size):
    """Pack 600 numbered rows, assigned round-robin to the last three of ``size`` feature slots."""
    feature_space = FeatureSpace(
        {"n": ScalingParams(0.0, 0.0, 1.0)}, {"kind": "a"}, None, size
    )
    design_df = spark.range(600, numPartitions=1).select(
        (col("id") % 2).alias("label"),
        lit(0.1).alias("weight"),
        col("id").cast("double").alias("z_n"),
        (size - 1 - col("id") % 3).alias("slot_kind"),
    )
    chunks = [
        row.run
        for row in logistic._pack_record_chunks(design_df, feature_space).collect()
    ]
    return np.frombuffer(b"".join(chunks), logistic._build_record_dtype(1, 1, size))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_folds_follow_key_order_across_partitions_and_are_reread_without_shuffle(spark):
    rows = [(key, [0, 0, 0, 0, 1, 1, None][key % 7]) for key in range(500)]
    df = literal_table(spark, [*reversed(rows), (None, 0)], "key int, y int")
    folds_df = assign_stratified_folds(df, "y", ["key"], 5)
    assert "Window" not in get_physical_plan(
        folds_df
    ) and ") Exchange" not in get_physical_plan(folds_df)
    expected, label_counts = {}, Counter()
    for key, label in [(None, 0), *rows]:
        expected[key] = label_counts[label] % 5 + 1
        label_counts[label] += 1
    assert Counter(collect_sorted_rows(folds_df, "key", "fold")) == Counter(
        expected.items()
    )


@pytest.mark.parametrize("size", [4, 257, 70_000])
def test_rows_with_same_categorical_levels_are_contiguous(spark, size):
    evaluated_batch = logistic._evaluate_batch(
        np.zeros(size + 1), create_packed_records(spark, size)
    )
    assert evaluated_batch.slots.tolist() == [[size - 3, size - 2, size - 1]]
    assert evaluated_batch.bounds.tolist() == [0, 200, 400, 600]


def test_chunked_sort_preserves_each_row_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_SORTED_BYTES", 4000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        records = create_packed_records(spark, 4)
    assert len(logistic._evaluate_batch(np.zeros(5), records).slots[0]) == 5 * 3
    columns = (
        records["numbers"][:, 0],
        records["label"],
        records["weight"],
        records["slots"][:, 0],
    )
    assert sorted(zip(*columns, strict=True)) == [
        (n, n % 2, 0.1, 3 - n % 3) for n in range(600)
    ]
