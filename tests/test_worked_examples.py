"""Check each rule's edge cases against hand-calculated results. All test data is synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallymill.plans.academic import dry_runs, listings, statistics
from tallymill.plans.census import files
from tallymill.plans.census import reports as census_reports
from tallymill.plans.census.schema import FILES_SCHEMA
from tallymill.plans.sales import reports as sales_reports
from tests.campus import (
    classroom,
    course,
    enrollment,
    offering,
    professor,
    student,
    write_academic_tables,
)
from tests.support import collect_sorted_rows, write_table
from tests.test_census_jobs import make_respondent, write_records
from tests.test_sales_jobs import make_sale, write_sales

INPUT_SCORES = ["100.004", "100.005", "999.995", "-0.004", "94.99", None]


def make_enrollment(student_id, offering_id, status, score=None):
    keys = {"student_id": student_id, "offering_id": offering_id}
    return enrollment(None, status=status, score=score and Decimal(score), **keys)


@pytest.fixture(scope="module")
def campus(spark, tmp_path_factory):
    inserts = [
        *(enrollment("S1", score=score and Decimal(score)) for score in INPUT_SCORES),
        enrollment("S0", status="CANCELLED", omitted=["status", "enrolled_at"]),
        enrollment("S1", "C9", status=None),
        enrollment("S1", section_no=7),
        offering("C1", room_no="1"),
        offering("C1", room_no="2"),
        offering("C2", "P9"),
        student("S1"),
        student("S5", email="S1@example.org"),
        student("S5"),
        student("S6", email="s1@example.org"),
        student("S7", year_level=5),
        student("S7", department_code="d1"),
    ]
    students = [
        student("S1", year_level=3),
        student("S0", year_level=3, status="enrolled"),
        student(None),
        student("S0", year_level=3, department_id=9),
    ]
    offerings = [
        offering("C1", course_id=1, professor_id=1, classroom_id=1, capacity=2),
        offering("C2", course_id=2, professor_id=1, capacity=0),
        offering("C1", course_id=1, professor_id=1, semester=1, capacity=4),
        offering("C9", course_id=9, professor_id=1),
    ]
    entity_tables = {
        "students": students,
        "professors": [professor("P1"), professor("P2")],
        "classrooms": [classroom("1"), classroom("2"), classroom("2")],
        "courses": [course("C1"), course("C2") | {"credits": 1}],
        "course_offerings": offerings,
    }
    advisor_pairs = [(2, 1), (1, 1), (1, 1), (9, 1), (4, 9)]
    return write_academic_tables(
        spark,
        tmp_path_factory.mktemp("campus"),
        inserts,
        advisors=[{"student_id": s, "professor_id": p} for s, p in advisor_pairs],
        enrollments=[
            make_enrollment(1, 1, "COMPLETED", "95"),
            make_enrollment(1, 1, "COMPLETED", "95"),
            make_enrollment(1, 2, "COMPLETED", "55"),
            make_enrollment(1, 3, "CANCELLED", "0"),
            make_enrollment(2, 1, "COMPLETED", "94.99"),
            make_enrollment(4, 1, "ENROLLED"),
            make_enrollment(9, 1, None, "100.01"),
        ],
        **{
            name: [r | {"id": n} for n, r in enumerate(rows, 1)]
            for name, rows in entity_tables.items()
        },
    )


ACADEMIC_CASES = [
    (listings.students_by_department, "student_id position", [(1, 2), (2, 1), (3, 3)]),
    (
        listings.enrolled_students_of_year,
        "student_id department_name",
        [(1, "Test"), (4, None)],
    ),
    (
        listings.offerings_by_term,
        "offering_id semester position room_no",
        [(1, 2, 1, "1"), (2, 2, 2, None), (3, 1, 1, None)],
    ),
    (
        listings.courses_by_professor,
        "professor_id course_id offering_ids term_count",
        [(1, 1, [1, 3], 2), (1, 2, [2], 1)],
    ),
    (
        listings.advisees_by_professor,
        "professor_id student_ids",
        [(1, [1, 2]), (2, [])],
    ),
    (
        listings.advisee_rosters,
        "professor_id student_id position",
        [(1, 1, 1), (1, 2, 2)],
    ),
    (
        listings.student_enrollment_history,
        "student_id history.offering_id",
        [(1, [3, 1, 2]), (2, [1]), (3, []), (4, [1])],
    ),
    (
        listings.student_transcripts,
        "student_id position offering_id",
        [(1, 1, 3), (1, 2, 1), (1, 3, 2), (2, 1, 1), (4, 1, 1)],
    ),
    (
        listings.offering_rosters,
        "offering_id student_id position roster_size",
        [(1, 1, 1, 3), (1, 2, 2, 3), (1, 4, 3, 3), (2, 1, 1, 1)],
    ),
    (
        listings.enrollment_details,
        "student_id offering_id room_no",
        [
            (1, 1, "1"),
            (1, 1, "1"),
            (1, 2, None),
            (1, 3, None),
            (2, 1, "1"),
            (4, 1, "1"),
        ],
    ),
    (
        statistics.letter_grades,
        "double(score_or_zero) grade",
        [
            (0, None),
            (0, "F"),
            (55, "F"),
            (94.99, "A0"),
            (95, "A+"),
            (95, "A+"),
            (100.01, None),
        ],
    ),
    (
        statistics.course_grade_analysis,
        "course_id grade result_count share_percent mean_score",
        [(1, "A+", 1, 50, 95), (1, "A0", 1, 50, 94.99), (2, "F", 1, 100, 55)],
    ),
    (
        statistics.student_grade_summary,
        "student_id result_count total_credits round(weighted_mean_score,6)",
        [(1, 2, 4, 85), (2, 1, 3, 94.99), (3, 0, 0, None), (4, 0, 0, None)],
    ),
    (
        statistics.offering_enrollment_totals,
        "offering_id enrolled completed cancelled other_status fill_rate over_capacity",
        [
            (1, 1, 2, 0, 1, 1.5, True),
            (2, 0, 1, 0, 0, None, None),
            (3, 0, 0, 1, 0, 0, False),
            (4, 0, 0, 0, 0, 0, False),
        ],
    ),
    (
        statistics.department_statistics,
        "student_count enrolled_students students_without_advisor students_without_enrollment "
        "enrollment_count round(mean_score,4)",
        [(3, 2, 1, 1, 4, 81.6633)],
    ),
    (
        dry_runs.score_conversion,
        "seq double(stored_score) outcome",
        [
            (1, 100, "rounded"),
            (2, 100.01, "out_of_range"),
            (3, None, "overflow"),
            (4, 0, "rounded"),
            (5, 94.99, "exact"),
            *((seq, None, "no_score") for seq in (6, 7, 8, 9)),
        ],
    ),
    (
        dry_runs.enrollment_keys,
        "seq student_id offering_id outcome",
        [
            *((seq, 1, 1, "resolved") for seq in (1, 2, 3, 4, 5, 6)),
            (7, None, 1, "ambiguous_student"),
            (8, 1, None, "unknown_course"),
            (9, 1, None, "unknown_offering"),
        ],
    ),
    (
        dry_runs.offering_keys,
        "seq course_id professor_id classroom_id outcome",
        [
            (10, 1, 1, 1, "resolved"),
            (11, 1, 1, None, "ambiguous"),
            (12, 2, None, None, "unmatched"),
        ],
    ),
    (
        dry_runs.student_outcomes,
        "seq outcome",
        [
            (13, "skipped"),
            (14, "email_clash"),
            (15, "skipped"),
            (16, "inserted"),
            (17, "invalid"),
            (18, "bad_department"),
        ],
    ),
]


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    ACADEMIC_CASES,
    ids=[query.__name__ for query, _, _ in ACADEMIC_CASES],
)
def test_academic_query_returns_expected_rows(spark, campus, query, columns, expected):
    assert (
        collect_sorted_rows(query(spark, campus).selectExpr(*columns.split()))
        == expected
    )


def test_defaults_apply_only_to_omitted_columns(spark, campus):
    defaults_df = dry_runs.column_defaults(spark, campus).filter(col("seq").isin(7, 8))
    assert collect_sorted_rows(defaults_df.drop("target")) == [
        (7, "enrolled_at", "default", "2026-08-31"),
        (7, "status", "default", "ENROLLED"),
        (8, "enrolled_at", "given", "2026-03-01"),
        (8, "status", "explicit_null", None),
    ]


def test_sales_reports_handle_ties_ordering_and_1000_threshold(spark, tmp_path):
    input_sales = [
        (1000, "z"),
        (999.99, "a"),
        (1000.01, "m"),
        (-5, "m"),
        ("7", "a"),
        (1000, "b"),
    ]
    data_dir = write_sales(spark, tmp_path, [make_sale(*row) for row in input_sales])
    assert collect_sorted_rows(sales_reports.region_ranking(spark, data_dir)) == [
        ("a", 1, 2, 3, True),
        ("b", 1, 6, 4, False),
        ("m", 2, 3, 1, True),
        ("z", 1, 1, 2, True),
    ]
    amounts = collect_sorted_rows(
        sales_reports.category_amount_lists(spark, data_dir), "position", "amount"
    )
    assert amounts == [(1, 1000), (2, 999.99), (3, 1000.01), (4, -5), (5, 1000)]
    totals = collect_sorted_rows(
        sales_reports.region_totals(spark, data_dir), "region", "total_amount"
    )
    assert totals == [("b", 1000), ("m", 1000.01), ("z", 1000)]
    assert collect_sorted_rows(
        sales_reports.high_value_records(spark, data_dir), "record_no"
    ) == [(3,)]


def test_census_rates_handle_minimum_group_size_and_ties(spark, tmp_path):
    def make_group(name, education_num, size, high_income_count):
        values = {"workclass": name, "education": name, "education_num": education_num}
        incomes = [">50K"] * high_income_count + ["<=50K"] * (size - high_income_count)
        return [
            make_respondent(fnlwgt=n, income=income, **values)
            for n, income in enumerate(incomes)
        ]

    rows = [
        *make_group("few", 1, 99, 0) * 2,
        *make_group("just", 2, 100, 25),
        *make_group("ample", 3, 200, 50),
    ]
    data_dir = write_records(spark, tmp_path, rows)
    assert collect_sorted_rows(census_reports.workclass_rates(spark, data_dir)) == [
        ("ample", 200, True, 25, 1),
        ("few", 99, False, None, None),
        ("just", 100, True, 25, 2),
    ]
    assert collect_sorted_rows(census_reports.education_rates(spark, data_dir)) == [
        ("ample", 3, 3, 200, 50, 25, False),
        ("few", 1, 1, 99, 0, 0, False),
        ("just", 2, 2, 100, 25, 25, True),
    ]


def test_shape_check_validates_row_and_column_counts_against_manifest(spark, tmp_path):
    content = "a" + ",a" * 14 + "\n ?, \r\n\nshort,line\n"
    input_files = [
        (content, 2, 15),
        (content, 4, 14),
        (content, 2, 14),
        ("", "0", 15),
        (None, 0, 15),
    ]
    records = [
        {
            "file_name": str(index),
            "content": text,
            "manifest": json.dumps(
                {"expected_rows": num_rows, "expected_columns": num_columns}
            ),
        }
        for index, (text, num_rows, num_columns) in enumerate(input_files)
    ]
    data_dir = write_table(spark, tmp_path, "census_files", FILES_SCHEMA, records)
    assert collect_sorted_rows(files.shape_check(spark, data_dir)) == [
        ("0", "ok", 2, 1),
        ("1", "row_mismatch", 2, 1),
        ("2", "column_mismatch", 2, 1),
        ("3", "unchecked", 0, 0),
        ("4", "unchecked", None, None),
    ]
