"""Tests for formatted report cells and rejection counts, using hand-computed synthetic data."""

from datetime import date

from tallymill.operators.cells import format_cells
from tallymill.plans.academic import loads
from tallymill.plans.census import reports
from tallymill.plans.census.schema import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    RECORDS_TABLE,
    RECORDS_SCHEMA,
)
from tallymill.sources.tables import literal_table
from tests.campus import classroom, student, write_academic_tables
from tests.support import collect_sorted_rows, write_table


def test_cells_are_formatted_by_column_type(spark):
    rows = [("a", 12345, -1234.5, "1e-07"), ("b", None, -0.00001, None)]
    df = literal_table(spark, rows, "name string, n bigint, x double, note string")
    assert collect_sorted_rows(format_cells(df, "name", ["n", "x", "note"])) == [
        ("a", "n", "12,345"),
        ("a", "note", "1e-07"),
        ("a", "x", "-1,234.5000"),
        ("b", "n", ""),
        ("b", "note", ""),
        ("b", "x", "-0.0000"),
    ]


def test_report_has_one_cell_per_metric(spark, tmp_path):
    defaults = dict.fromkeys(NUMERIC_FIELDS, 1000) | dict.fromkeys(
        CATEGORICAL_FIELDS, "a"
    )
    people = [
        (10, "<=50K", None),
        (20, "<=50K", "a"),
        (30, ">50K", "a"),
        (40, ">50K", "a"),
    ]
    rows = [
        defaults
        | {
            "row_no": row_no,
            "hours_per_week": hours,
            "income": income,
            "workclass": workclass,
        }
        for row_no, (hours, income, workclass) in enumerate(people)
    ]
    data_dir = write_table(spark, tmp_path, RECORDS_TABLE, RECORDS_SCHEMA, rows)
    cells = {
        row[:3]: row[3]
        for row in collect_sorted_rows(reports.report_cells(spark, data_dir))
    }
    expected = {
        ("missing", "workclass", "missing_count"): "1",
        ("missing", "workclass", "missing_percent"): "25.0000",
        ("classes", ">50K", "share_percent"): "50.0000",
        ("means", "<=50K", "mean_capital_gain"): "1,000.0000",
        ("statistics", "hours_per_week", "std"): "12.9100",
        ("statistics", "hours_per_week", "q1"): "17.5000",
        ("correlation", "hours_per_week", "correlation"): "0.8944",
        ("correlation", "age", "correlation"): "",
        ("test", "hours_per_week", "t_statistic"): "2.8284",
        ("test", "hours_per_week", "p_value_text"): "0.105573",
        ("test", "hours_per_week", "effect_size"): "large",
    }
    assert {key: cells[key] for key in expected} == expected
    assert len(cells) == 2 + 4 + 8 + 30 + 6 + 7


def test_rejected_row_is_counted_for_each_violated_rule(spark, tmp_path):
    advisor_row = {"student_id": 2, "professor_id": 1, "assigned_at": date(2026, 3, 1)}
    data_dir = write_academic_tables(
        spark,
        tmp_path,
        classrooms=[classroom("1") | {"id": 1}, classroom("1") | {"id": 2}],
        students=[student("S1", id=1), student("S2", id=2, status="X" * 21)],
        advisors=[advisor_row, advisor_row, advisor_row | {"assigned_at": None}],
    )
    counts = collect_sorted_rows(loads.rejection_reasons(spark, data_dir))
    assert [row for row in counts if row[-1]] == [
        ("advisors", "any", "*", 2),
        ("advisors", "reference", "student_id", 2),
        ("advisors", "required", "assigned_at", 1),
        ("advisors", "unique", "student_id", 2),
        ("classrooms", "any", "*", 1),
        ("classrooms", "unique", "building,room_no", 1),
        ("students", "any", "*", 1),
        ("students", "check", "status", 1),
        ("students", "length", "status", 1),
    ]
    assert [row[1:] for row in counts if not row[-1]] == [("any", "*", 0)] * 5
