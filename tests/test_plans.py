"""Tests that query plans avoid unnecessary reads and shuffles, including for large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tallymill.operators import cleaning, inserts, ranking
from tallymill.plans.academic import dry_runs, listings, schema, statistics
from tallymill.plans.census import files, profiles
from tallymill.plans.census.cleaning import clean
from tallymill.plans.census.schema import RULES, read_records
from tallymill.plans.sales import reports
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize
from tests.campus import enrollment, student, write_academic_tables
from tests.support import get_physical_plan, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        name
        for read_schema in read_schemas
        for name in re.findall(r"(\w+):", read_schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        dry_runs.score_conversion,
        dry_runs.column_defaults,
        statistics.letter_grades,
        reports.high_value_records,
        reports.validation_errors,
        reports.top_amounts,
        files.manifest_check,
        files.file_integrity,
        files.shape_check,
        files.malformed_lines,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, tiny_dir, query):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert "Exchange" not in get_physical_plan(query(spark, tiny_dir))


@pytest.mark.parametrize(
    "query", [reports.high_value_records, reports.validation_errors]
)
def test_json_is_parsed_once_with_python_fallback_only_on_failure(
    spark, tiny_dir, query
):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert (plan.count("parseJson(concat"), plan.count("parseJson")) == (1, 2)
    assert re.findall(r"second_json_parse\((CASE WHEN \w+)", plan) == [
        "CASE WHEN isnull"
    ]


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (files.manifest_check, "file_name manifest"),
        (profiles.unexpected_labels, "row_no income"),
        (reports.top_amounts, "record_no body"),
        (
            dry_runs.enrollment_keys,
            "seq target student_no course_code academic_year semester section_no id course_id",
        ),
        (
            statistics.student_grade_summary,
            "student_id offering_id enrolled_at status score id student_no course_id credits",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, query, needed):
    assert get_scanned_columns(get_physical_plan(query(spark, tiny_dir))) == set(
        needed.split()
    )


def test_enrollment_validation_prunes_unused_lookup_columns(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    insert_rows = [
        enrollment(student_no) for student_no in ("S1", "S1", "S2", None)
    ] + [enrollment("S1", None)]
    students = [
        student(student_no, id=i)
        for i, student_no in enumerate(["S1", "S2", "S2", None])
    ]
    data_dir = write_academic_tables(spark, tmp_path, insert_rows, students=students)
    tables = schema.read_tables(spark, data_dir, schema.TABLES)
    monkeypatch.setattr(inserts, "measured", capture_plan)
    inserts_df = schema.read_inserts(spark, data_dir)
    validated_df = inserts.validate_inserts(
        inserts_df, schema.ENROLLMENTS_TARGET, tables
    )
    assert collect_sorted_rows(validated_df, "seq", "outcome", "reason") == [
        (1, "inserted", None),
        (2, "skipped", "unique(student_id,offering_id)"),
        (3, "rejected", "ambiguous(student); required(student_id)"),
        (4, "rejected", "required(student_id)"),
        (5, "rejected", "required(offering_id)"),
    ]
    key_columns = "id student_no course_code academic_year semester section_no"
    value_columns = "seq target omitted received_at enrolled_at status score"
    assert get_scanned_columns(*plans) == {*key_columns.split(), *value_columns.split()}


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (listings.enrolled_students_of_year, "EqualTo(year_level,3)"),
        (dry_runs.offering_keys, "EqualTo(target,course_offerings)"),
        (statistics.course_grade_analysis, "EqualTo(status,COMPLETED)"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, query, condition):
    assert condition in get_physical_plan(query(spark, tiny_dir))


def test_hash_collisions_are_not_counted_as_duplicates(spark, messy_dir, monkeypatch):
    records_df = read_records(spark, messy_dir)
    expected = collect_sorted_rows(cleaning.check_readiness(records_df, RULES))
    monkeypatch.setattr(cleaning, "row_hash", lambda fields: F.hash("sex"))
    assert (
        collect_sorted_rows(cleaning.check_readiness_by_hash(records_df, RULES))
        == expected
    )
    assert ("no_duplicates", 0, True) not in expected


def test_cleaning_reports_do_not_rescan_raw_table(spark, tiny_dir, monkeypatch):
    outputs_scanning_raw = set()
    original_append = Output.append

    def spy_append(output, name, df):
        if any("census_records" in path for path in df.inputFiles()):
            outputs_scanning_raw.add(name)
        return original_append(output, name, df)

    monkeypatch.setattr(Output, "append", spy_append)
    clean(spark, tiny_dir)
    assert outputs_scanning_raw == {"clean", "rejected_rows"}


def test_ranking_materializes_only_large_rosters_and_excludes_names(
    spark, tiny_dir, monkeypatch
):
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.append(set(df.columns))
        return materialize(df)

    monkeypatch.setattr(ranking, "materialize", spy_materialize)
    large_table_result = collect_sorted_rows(listings.offering_rosters(spark, tiny_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert (
            collect_sorted_rows(listings.offering_rosters(spark, tiny_dir))
            == large_table_result
        )
    assert materialized_columns == [{"offering_id", "student_id", "_range"}]
