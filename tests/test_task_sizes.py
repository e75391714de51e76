"""Task counts for aggregating, joining and ranking large tables scale with the input size."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymill.operators import bulk_load, constraints, joins, sizing
from tallymill.plans.academic import audits, listings, schema
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize
from tests.campus import course, offering, student, write_academic_tables
from tests.support import (
    assert_matches_spec,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def tasks(spark, monkeypatch, as_on_a_cluster):
    """Patch size estimates to require more tasks than Spark's defaults; return the task count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions) + 1
    monkeypatch.setattr(
        sizing, "source_bytes", lambda df: num_tasks * sizing.TASK_BYTES
    )
    return num_tasks


def get_shuffle_partition_counts(df, first_key):
    """Return the partition count of each hash shuffle whose leading key matches ``first_key``."""
    partition_counts = re.findall(
        rf"hashpartitioning\({first_key}#.*?, (\d+)\)", get_physical_plan(df)
    )
    return [int(count) for count in partition_counts]


def test_count_by_key_matches_group_by_and_preaggregates_hot_keys(spark, tasks):
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 700)
    df = materialize(spark.range(3000).withColumn("key", key))
    counts_df = joins.count_by_key(df, ["key"], "rows", {"id": F.min})
    assert tasks in get_shuffle_partition_counts(
        counts_df, "key"
    ) and "Union" in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        df.groupBy("key").agg(F.min("id"), F.count("*"))
    )


def test_task_count_scales_with_known_input_size(spark):
    base_count, scaled_count = (
        sizing.task_count(spark.range(num_rows)) for num_rows in (1 << 30, 10 << 30)
    )
    assert scaled_count == 10 * base_count
    assert sizing.task_count(spark.range(10)) is None
    assert (
        sizing.task_count(spark.sparkContext.parallelize([(1,)]).toDF("id int")) is None
    )


def test_enrollment_history_partitions_scale_with_input_size(spark, messy_dir, tasks):
    history_df = listings.student_enrollment_history(spark, messy_dir)
    assert min(get_shuffle_partition_counts(history_df, "student_id")) >= tasks
    assert min(get_shuffle_partition_counts(history_df, "offering_id")) >= tasks
    assert_matches_spec(history_df, "student_enrollment_history", messy_dir)


@pytest.mark.parametrize(("hot_key_rows", "spare_partitions"), [(300, 0), (50_000, 3)])
def test_enrollment_history_shuffles_enrollments_twice(
    spark, tiny_dir, tasks, monkeypatch, hot_key_rows, spare_partitions
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    with settings(spark, {"spark.sql.shuffle.partitions": tasks + spare_partitions}):
        history_df = listings.student_enrollment_history(spark, tiny_dir)
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput .*", get_physical_plan(history_df)
        )
        assert sum("enrolled_at" in columns for columns in shuffle_inputs) == 2
        assert_matches_spec(history_df, "student_enrollment_history", tiny_dir)


def test_enrollment_history_handles_null_keys_and_duplicate_ids(spark, tmp_path, tasks):
    key_pairs = [(1, 1)] * 4 + [
        (1, 2),
        (1, 2),
        (1, 3),
        (1, 9),
        (1, None),
        (9, 1),
        (None, 1),
    ]
    enrollments = [
        {"student_id": student_id, "offering_id": offering_id}
        for student_id, offering_id in key_pairs
    ]
    data_dir = write_academic_tables(
        spark,
        tmp_path,
        students=[student("S1", id=1), student("S1", id=1), student(None, id=2)],
        courses=[course(None) | {"id": 1}],
        course_offerings=[
            offering("C1", id=offering_id, course_id=1) for offering_id in (1, 2, 2)
        ]
        + [{"id": 3}],
        enrollments=[*enrollments, enrollments[0] | {"status": ""}, {}],
    )
    history_df = listings.student_enrollment_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df, "student_id", "history.offering_id", "history.status"
    ) == [
        *[(1, [1, 1, 2, 2], [None, "", None, None])] * 2,
        (2, [], []),
    ]


def test_enrollment_history_is_empty_for_empty_input(spark, empty_dir, tasks):
    assert listings.student_enrollment_history(spark, empty_dir).isEmpty()


def test_transcript_range_partitions_scale_with_input_size(spark, messy_dir, tasks):
    transcripts_df = listings.student_transcripts(spark, messy_dir)
    assert len(transcripts_df.inputFiles()) >= tasks
    assert_matches_spec(transcripts_df, "student_transcripts", messy_dir)


def test_extract_validation_partitions_scale_with_input_size(
    spark, messy_dir, tasks, monkeypatch
):
    tables = schema.read_tables(spark, messy_dir, schema.TABLES)
    parent_tables = {name: tables[name] for name in ("students", "course_offerings")}
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(max(get_shuffle_partition_counts(df, "student_id")))
        return materialize(df)

    monkeypatch.setattr(bulk_load, "materialize", record_partition_count)
    monkeypatch.setattr(bulk_load, "measured", record_partition_count)
    validated_df = bulk_load.validate_extract(
        tables["enrollments"], schema.ENROLLMENTS, parent_tables
    )
    assert partition_counts == [tasks, tasks]
    assert min(get_shuffle_partition_counts(validated_df, "student_id")) >= tasks
    monkeypatch.undo()
    baseline_df = bulk_load.validate_extract(
        tables["enrollments"], schema.ENROLLMENTS, parent_tables
    )
    assert collect_sorted_rows(validated_df) == collect_sorted_rows(baseline_df)


def test_rejections_are_counted_from_quarantine_with_one_file_per_task(spark, tasks):
    fields = [constraints.Field("seat", "bigint"), constraints.Field("guest", "bigint")]
    rules = [constraints.TableRules("seats", fields, unique=[["seat"]])]
    seats_df = spark.range(1000).select(
        (col("id") % 800).alias("seat"), col("id").alias("guest")
    )
    output = Output(spark)
    bulk_load.load_tables(
        {"seats": materialize(seats_df.union(seats_df))}, rules, output
    )
    assert len(output.read("seats_rejected").inputFiles()) == tasks
    assert collect_sorted_rows(bulk_load.count_rejections(rules, output)) == [
        ("seats", "any", "*", 400),
        ("seats", "unique", "seat", 400),
    ]


def test_duplicate_key_audit_partitions_scale_with_input_size(
    spark, messy_dir, tasks, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50_000)
    duplicates_df = audits.duplicate_keys(spark, messy_dir)
    assert set(get_shuffle_partition_counts(duplicates_df, r"\w+")) == {tasks}
    assert_matches_spec(duplicates_df, "duplicate_keys", messy_dir)
