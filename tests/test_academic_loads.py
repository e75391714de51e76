"""Tests for the academic loads: output tables, idempotency and crash recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallymill.errors import RuleViolation
from tallymill.operators import constraints
from tallymill.plans.academic import loads, schema
from tallymill.sources.outputs import Output
from tallymill.sources.tables import literal_table
from tests.campus import (
    NOW,
    classroom,
    course,
    enrollment,
    offering,
    professor,
    student,
    write_academic_tables,
)
from tests.support import collect_by_key, crash_on_write, collect_sorted_rows

TABLE_NAMES = [table.name for table in schema.TABLES]


def read_published_tables(spark, output_dir):
    output = Output(spark, str(output_dir))
    return {
        name: collect_sorted_rows(output.read(name))
        for name in TABLE_NAMES
        if name in output
    }


def assert_constraints_hold(output):
    tables = {name: output.read(name) for name in TABLE_NAMES}
    assert (
        constraints.null_violations(tables, schema.TABLES)
        .filter("NOT passed")
        .isEmpty()
    )
    assert (
        constraints.identity_audit(tables, schema.TABLES).filter("NOT passed").isEmpty()
    )
    assert (
        constraints.length_violations(tables, schema.TABLES)
        .filter("too_long_rows > 0")
        .isEmpty()
    )
    for audit in (
        constraints.check_violations,
        constraints.duplicate_keys,
        constraints.orphan_keys,
    ):
        assert audit(tables, schema.TABLES).isEmpty()


def test_topological_sort_orders_parent_tables_first():
    levels = [
        {table.name for table in level}
        for level in constraints.sort_tables_topologically(schema.TABLES)
    ]
    assert levels == [
        {"departments", "classrooms"},
        {"students", "professors", "courses"},
        {"advisors", "course_offerings"},
        {"enrollments"},
    ]


def test_identity_audit_finds_null_and_duplicate_ids(spark):
    ids_df = literal_table(spark, [(4,), (4,), (4,), (9,), (None,)], "id bigint")
    audit_df = constraints.identity_audit({"departments": ids_df}, [schema.DEPARTMENTS])
    assert collect_sorted_rows(audit_df) == [("departments", 5, 1, 2, 4, 9, False)]


def test_loaded_and_merged_tables_satisfy_all_constraints(spark, messy_dir, tmp_path):
    initial_summary = collect_by_key(
        loads.initial_load(spark, messy_dir, str(tmp_path)), "table_name"
    )
    incremental_summary = collect_by_key(
        loads.incremental_load(spark, messy_dir, str(tmp_path)), "table_name"
    )
    output = Output(spark, str(tmp_path))
    assert_constraints_hold(output)
    for table in schema.TABLES:
        name = table.name
        assert output.read(name).dtypes == literal_table(spark, [], table.schema).dtypes
        assert (
            output.read(f"{name}_rejected").count()
            == initial_summary[name].rejected_rows
            > 0
        )
        assert (
            incremental_summary[name].rows_before
            == initial_summary[name].loaded_rows
            > 0
        )


def test_quarantine_lists_every_violated_constraint(spark, tmp_path):
    students = [
        student("S1", id=1, year_level=5),
        student("S1", id=2, email="other", name=None),
        student("S3", id=3, department_id=7),
    ]
    advisors = [{"student_id": 1, "professor_id": 1, "assigned_at": date(2026, 3, 1)}]
    data_dir = write_academic_tables(
        spark, tmp_path / "in", students=students, advisors=advisors * 2
    )
    loads.initial_load(spark, data_dir, str(tmp_path / "out"))
    output = Output(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(output.read("students_rejected"), "id", "reason") == [
        (1, "check(year_level)"),
        (2, "required(name); unique(student_no)"),
        (3, "parent(department_id)"),
    ]
    assert collect_sorted_rows(
        output.read("advisors_rejected"), "copies", "reason"
    ) == [(2, "parent(student_id)")]


def test_strict_loads_publish_only_when_all_rows_are_valid(spark, tmp_path):
    valid_snapshot_dir = write_academic_tables(
        spark, tmp_path / "sound", inserts=[student("S2"), enrollment("S9")]
    )
    invalid_snapshot_dir = write_academic_tables(
        spark, tmp_path / "broken", enrollments=[{"student_id": 1}]
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(RuleViolation, match="enrollments"):
        loads.initial_load(spark, invalid_snapshot_dir, output_dir, strict=True)
    assert read_published_tables(spark, output_dir) == {}

    loads.initial_load(spark, valid_snapshot_dir, output_dir, strict=True)
    tables_before = read_published_tables(spark, output_dir)
    with pytest.raises(RuleViolation, match=r"required\(student_id\)"):
        loads.incremental_load(spark, valid_snapshot_dir, output_dir, strict=True)
    assert (
        read_published_tables(spark, output_dir) == tables_before
        and len(tables_before) == 8
    )


def test_resolves_foreign_keys_to_late_arriving_parents(spark, tmp_path):
    inserts = [
        enrollment("S2", "C2", omitted=["status", "enrolled_at"], status="nonsense"),
        offering(
            "C2", "P2", room_no="2", omitted=["section_no", "capacity"], section_no=9
        ),
        classroom("2"),
        course("C2"),
        professor("P2"),
        student("S2"),
    ]
    data_dir = write_academic_tables(spark, tmp_path / "in", inserts)
    loads.incremental_load(spark, data_dir, str(tmp_path / "out"))
    tables = read_published_tables(spark, tmp_path / "out")
    assert tables["enrollments"] == [(2, 2, NOW.date(), "ENROLLED", None)]
    assert tables["course_offerings"][1] == (2, 2, 2, 2, 2026, 2, 1, 30, None)
    assert [row[-1] for row in tables["students"]] == [datetime(2026, 3, 1), NOW]


def test_generated_ids_do_not_collide_with_orphaned_foreign_keys(spark, tmp_path):
    orphans = [
        {"student_id": student_id, "offering_id": 1} for student_id in (2, 5, 2**63 - 1)
    ]
    inserts = [student("S2"), enrollment("S2")]
    data_dir = write_academic_tables(
        spark, tmp_path / "in", inserts, enrollments=orphans
    )
    loads.incremental_load(spark, data_dir, str(tmp_path / "out"))
    output = Output(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(output.read("students"), "id", "student_no") == [
        (1, "S1"),
        (6, "S2"),
    ]
    assert output.read("enrollments").filter("student_id = 6").count() == 1


def test_incremental_load_is_atomic_and_idempotent(spark, messy_dir, tmp_path):
    baseline_dir = str(tmp_path / "straight")
    interrupted_dir = str(tmp_path / "interrupted")
    loads.incremental_load(spark, messy_dir, baseline_dir)
    with crash_on_write("rejected_inserts"):
        loads.incremental_load(spark, messy_dir, interrupted_dir)
    assert read_published_tables(spark, interrupted_dir) == {}

    first_summary_df = loads.incremental_load(spark, messy_dir, interrupted_dir)
    second_summary_df = loads.incremental_load(spark, messy_dir, interrupted_dir)
    assert second_summary_df.filter("inserted > 0").isEmpty()
    assert read_published_tables(spark, interrupted_dir) == read_published_tables(
        spark, baseline_dir
    )
    quarantined = collect_by_key(
        Output(spark, interrupted_dir).read("rejected_inserts"), "seq"
    )
    assert len(quarantined) == first_summary_df.agg(F.sum("rejected")).first()[0]


def test_initial_load_can_be_restarted_after_crash(spark, messy_dir, tmp_path):
    with crash_on_write("enrollments"):
        loads.initial_load(spark, messy_dir, str(tmp_path))
    assert read_published_tables(spark, tmp_path) == {}
    loads.initial_load(spark, messy_dir, str(tmp_path))
    tables_after_restart = read_published_tables(spark, tmp_path)
    loads.initial_load(spark, messy_dir, str(tmp_path))
    assert read_published_tables(spark, tmp_path) == tables_after_restart


@pytest.mark.parametrize(
    "merge", [loads.merge_students, loads.merge_advisors, loads.merge_enrollments]
)
def test_merge_is_idempotent(spark, messy_dir, tmp_path, merge):
    def merge_and_read_output():
        merge(spark, messy_dir, str(tmp_path))
        quarantine_df = Output(spark, str(tmp_path)).read("rejected_inserts")
        return read_published_tables(spark, tmp_path), collect_sorted_rows(
            quarantine_df, "seq", "reason"
        )

    tables, rejected = merge_and_read_output()
    assert merge_and_read_output() == (tables, rejected)
    assert rejected and all(reason for _, reason in rejected)
