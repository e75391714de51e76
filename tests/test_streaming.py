"""Streaming output is unaffected by batching, failures and replays. All test data is synthetic."""

import re
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, nullif, when

from tallymill.operators.joins import anti_join, prefilter_by_keys
from tallymill.operators.merge import MergeResult
from tallymill.plans.academic import schema as academic
from tallymill.plans.census import income
from tallymill.plans.census.schema import read_files
from tallymill.plans.sales.records import read_records
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize, shared_folder
from tallymill.specs import spec_sql
from tallymill.streaming import academic as academic_streams
from tallymill.streaming import census as census_streams
from tallymill.streaming import runner
from tallymill.streaming import sales as sales_streams
from tallymill.streaming.runner import publish_batches, read_inbox, replay
from tests.campus import (
    classroom,
    course,
    enrollment,
    with_sequence_numbers,
    offering,
    student,
    write_academic_tables,
)
from tests.dense_model import DenseModel
from tests.support import (
    assert_matches_spec,
    assert_same_table,
    collect_by_key,
    crash_on_write,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    create_df_from_records,
)


def run_with_failure_and_replay(spark, start, deliveries, failing_table, base_dir):
    """Stream two deliveries, failing and retrying the second both mid-write and after publish."""
    inbox = str(base_dir / "inbox")
    output_dir = str(base_dir / "out")

    def run_stream():
        start(spark, inbox, output_dir).awaitTermination()

    first_df, second_df = deliveries
    first_df.write.parquet(inbox)
    run_stream()
    second_df.write.mode("append").parquet(inbox)
    with crash_on_write(failing_table):
        run_stream()
    assert Output(spark, output_dir).last_batch == 0

    original_publish = Output.publish

    def publish_and_crash(output, batch=None):
        original_publish(output, batch)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Output, "publish", publish_and_crash)
        run_stream()
    run_stream()
    return Output(spark, output_dir)


def split_by_condition(df, condition):
    return df.where(condition), df.where(~condition)


@pytest.mark.parametrize(
    ("start", "read", "tables"),
    [
        (
            sales_streams.start_validation,
            read_records,
            ["valid_sales", "rejected_sales"],
        ),
        (sales_streams.start_month_totals, read_records, ["month_category_totals"]),
        (
            census_streams.start_ingest,
            read_files,
            ["clean", "refused_files", "malformed_lines", "rejected_rows"],
        ),
    ],
)
def test_failures_and_late_data_do_not_affect_output(
    spark, messy_dir, tmp_path, start, read, tables
):
    source_df = read(spark, messy_dir)
    newest_first = split_by_condition(source_df, dayofmonth("received_at") > 10)
    recovered = run_with_failure_and_replay(
        spark, start, newest_first, tables[0], tmp_path
    )
    baseline = replay(source_df, "received_at", start, deliveries=1)
    for name in tables:
        assert_same_table(recovered.read(name).toArrow(), baseline.read(name).toArrow())


def test_replay_delivers_every_row_once_and_in_order(spark):
    times = [
        "0001-01-01 00:00:00",
        "2026-03-08 02:30:00.000001",
        "9999-12-31 23:59:59.999999",
    ]
    df = spark.createDataFrame([(time,) for time in times * 2], "at string")

    def record_batch(batch_df, output):
        output.append("seen", batch_df.withColumn("batch", lit(output.last_batch + 1)))

    def start(session, inbox, output_dir):
        return publish_batches(
            read_inbox(session, inbox, "at timestamp_ntz"), output_dir, record_batch
        )

    seen_df = replay(df.select(df.at.cast("timestamp_ntz")), "at", start).read("seen")
    assert collect_sorted_rows(seen_df, "batch", seen_df.at.cast("string")) == sorted(
        [*enumerate(times)] * 2
    )


def test_enrollments_are_merged_and_quarantined_once(spark, messy_dir, tmp_path):
    inserts_df = academic.read_inserts(spark, messy_dir)
    start = partial(academic_streams.start_enrollment_merge, data_dir=messy_dir)
    deliveries = split_by_condition(inserts_df, col("seq") < 700)
    recovered = run_with_failure_and_replay(
        spark, start, deliveries, "rejected_inserts", tmp_path
    )
    baseline = replay(inserts_df, "seq", start, deliveries=1)
    for name in ("enrollments", "rejected_inserts"):
        assert collect_sorted_rows(recovered.read(name)) == collect_sorted_rows(
            baseline.read(name)
        )


def test_inserts_are_held_until_parent_rows_arrive(spark, tmp_path):
    early_inserts = [
        enrollment("S2", "C2"),
        offering("C2", room_no="2"),
        offering("C1", section_no=2, room_no="never"),
        enrollment("never"),
        enrollment("S2", status="nonsense"),
        student("S3", department_code="unknown"),
        student("S4"),
    ]
    late_inserts = [
        student("S2"),
        course("C2"),
        classroom("2"),
        enrollment("S2", "C2", status="CANCELLED"),
    ]
    deliveries = [
        create_df_from_records(spark, academic.INSERTS_SCHEMA, rows)
        for rows in (
            with_sequence_numbers(early_inserts),
            with_sequence_numbers(late_inserts, first=11),
        )
    ]
    start = partial(
        academic_streams.start_load,
        data_dir=write_academic_tables(spark, tmp_path / "in"),
    )
    output = run_with_failure_and_replay(
        spark, start, deliveries, "held_inserts", tmp_path
    )
    assert collect_sorted_rows(output.read("students"), "id", "student_no") == [
        (1, "S1"),
        (2, "S4"),
        (3, "S2"),
    ]
    assert collect_sorted_rows(
        output.read("course_offerings"), "id", "classroom_id"
    ) == [(1, None), (2, 2)]
    assert collect_sorted_rows(
        output.read("enrollments"), "student_id", "offering_id", "status"
    ) == [(3, 2, "ENROLLED")]
    assert collect_sorted_rows(output.read("rejected_inserts"), "seq") == [(5,), (6,)]
    held_rows = collect_sorted_rows(output.read("held_inserts"), "seq", "reason")
    assert held_rows == [(3, "awaits(classroom_id)"), (4, "awaits(student_id)")]

    academic_streams.release_held_inserts(spark, output.root)
    final_output = Output(spark, output.root)
    assert final_output.read("held_inserts").isEmpty()
    assert collect_sorted_rows(
        final_output.read("course_offerings"), "id", "classroom_id"
    )[2] == (3, None)
    assert collect_sorted_rows(final_output.read("rejected_inserts"), "seq") == [
        (4,),
        (5,),
        (6,),
    ]


def test_key_rejected_for_duplicate_email_is_skipped_in_later_batch(spark, tmp_path):
    inserts = [student("S2", email="S1@example.org"), student("S2")]
    data_dir = write_academic_tables(spark, tmp_path, inserts)
    start = partial(academic_streams.start_load, data_dir=data_dir)
    output = replay(academic.read_inserts(spark, data_dir), "seq", start, deliveries=2)
    assert output.last_batch == 1
    assert collect_sorted_rows(output.read("students"), "student_no") == [("S1",)]
    assert collect_sorted_rows(output.read("batch_counts"), "skipped", "rejected") == [
        (0, 1),
        (1, 0),
    ]
    assert not list(Path(urlparse(shared_folder(spark)).path).glob("rdd-*"))


def test_backlog_is_processed_in_order_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    for row_id in range(3):
        spark.range(row_id, row_id + 1, 1, 1).write.mode("append").parquet(inbox)

    def record_batch(batch_df, output):
        output.append("seen", batch_df.withColumn("batch", lit(output.last_batch + 1)))

    publish_batches(
        read_inbox(spark, inbox, "id bigint"), output_dir, record_batch
    ).awaitTermination()
    assert collect_sorted_rows(Output(spark, output_dir).read("seen")) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_prefilter_reduces_history_when_batch_is_too_large_to_broadcast(
    spark, as_on_a_cluster
):
    history_df = materialize(spark.range(100_000))
    batch_df = materialize(
        spark.range(0, 100_000, 100, 1).select(col("id").cast("int"))
    )
    filtered_df = prefilter_by_keys(history_df, batch_df, ["id"])
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)
    filtered_rows = set(collect_sorted_rows(filtered_df))
    assert (
        filtered_rows >= set(collect_sorted_rows(batch_df))
        and len(filtered_rows) < 3000
    )


def test_prefilter_hashes_history_keys_once_without_string_cast(spark, as_on_a_cluster):
    history_df = materialize(spark.range(100_000))
    plan = get_physical_plan(
        prefilter_by_keys(
            history_df, materialize(spark.range(0, 100_000, 100, 1)), ["id"]
        )
    )
    history_key = re.search(r"id#\d+L", get_physical_plan(history_df)).group()
    assert plan.count(f"xxhash64({history_key},") == 1 and "as string" not in plan


def test_prefilter_preserves_duplicates_and_null_key_join_semantics(
    spark, as_on_a_cluster
):
    number_col = nullif(col("id") % 50_000, lit(7))
    text_col = when(col("id") % 10 > 0, (col("id") % 10).cast("string"))
    join_keys = ["number", "text"]
    columns = [number_col.alias("number"), text_col.alias("text")]
    history_df = materialize(spark.range(100_000).select(columns))
    batch_df = spark.range(-20, 20).select(columns)
    filtered_df = prefilter_by_keys(history_df, batch_df, join_keys)
    assert filtered_df.columns == join_keys and filtered_df.count() < 10_000
    assert collect_sorted_rows(
        filtered_df.join(batch_df, join_keys)
    ) == collect_sorted_rows(history_df.join(batch_df, join_keys))
    assert collect_sorted_rows(
        anti_join(batch_df, history_df, join_keys)
    ) == collect_sorted_rows(batch_df.join(history_df, join_keys, "anti"))
    assert prefilter_by_keys(history_df, batch_df.limit(0), join_keys).isEmpty()


def test_large_batch_is_filtered_before_quarantine_shuffle(spark, as_on_a_cluster):
    seq = nullif(col("id") % 50_000, lit(100)).alias("seq")
    inserts_df = materialize(spark.range(100_000).select(seq, col("id").alias("value")))
    outcome = when(col("value") % 100 == 0, "rejected").otherwise("inserted")
    outcomes_df = inserts_df.select(
        "seq", outcome.alias("outcome"), lit("check").alias("reason")
    )
    recorded_df = inserts_df.where("seq < 1000 OR seq IS NULL")
    rejected_df = MergeResult({}, outcomes_df).with_outcome(
        inserts_df, "rejected", recorded_df
    )
    plan = get_physical_plan(rejected_df)
    assert re.search(r"Exchange .*\n.*Project .*\n.*BroadcastHashJoin", plan)
    assert len(re.findall(r"\) Exchange\nInput .*value", plan)) == 1
    expected_df = inserts_df.join(
        outcomes_df.where("outcome = 'rejected'").drop("outcome"), "seq"
    )
    assert_same_table(
        rejected_df.toArrow(), expected_df.join(recorded_df, "seq", "anti").toArrow()
    )
    assert MergeResult({}, outcomes_df).with_outcome(inserts_df, "held").isEmpty()


def test_streaming_load_matches_batch_load(spark, sample_dir):
    audit_df = academic_streams.replay_load(spark, sample_dir)
    assert_matches_spec(
        audit_df.drop("held_to_the_end"), "incremental_load_audit", sample_dir
    )
    tables_with_held_rows = collect_sorted_rows(
        audit_df.where("held_to_the_end > 0"), "table_name"
    )
    assert tables_with_held_rows == [
        ("advisors",),
        ("course_offerings",),
        ("enrollments",),
    ]


def test_streaming_scores_match_reference_model(spark, tiny_dir):
    lines = run_sql(spec_sql("loaded_lines"), tiny_dir).to_pandas()
    model = DenseModel(run_sql(spec_sql("clean_records"), tiny_dir).to_pandas())
    expected = model.probabilities(lines.set_index(["file_name", "line_no"]))
    actual = collect_by_key(
        census_streams.replay_scoring(spark, tiny_dir), "file_name", "line_no"
    )
    assert {key: row.probability for key, row in actual.items()} == pytest.approx(
        expected.to_dict(), abs=1e-6
    )


def test_scoring_reuses_original_model_after_restart(spark, messy_dir, tmp_path):
    model_dir = str(tmp_path / "models")
    source_df = read_files(spark, messy_dir)
    income.load_or_train_model(spark, messy_dir, model_dir)
    model_dirs = iter([model_dir])

    def start(*args):
        return census_streams.start_scoring(
            *args, next(model_dirs, str(tmp_path / "gone"))
        )

    deliveries = split_by_condition(source_df, dayofmonth("received_at") > 10)
    recovered = run_with_failure_and_replay(
        spark, start, deliveries, "predictions", tmp_path
    )
    baseline = replay(
        source_df,
        "received_at",
        partial(census_streams.start_scoring, model_dir=model_dir),
    )
    assert collect_sorted_rows(recovered.read("predictions")) == collect_sorted_rows(
        baseline.read("predictions")
    )


def test_stream_with_trigger_interval_keeps_running(spark, messy_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()
    query = sales_streams.start_month_totals(
        spark, str(inbox), output_dir, "100 milliseconds"
    )
    counts = []
    try:
        for _ in range(2):
            read_records(spark, messy_dir).coalesce(1).write.mode("append").parquet(
                str(inbox)
            )
            query.processAllAvailable()
            totals_df = Output(spark, output_dir).read("month_category_totals")
            counts.append(totals_df.agg(F.sum("sale_count")).first()[0])
    finally:
        query.stop()
    assert counts[1] == 2 * counts[0] > 0
