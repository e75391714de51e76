"""Synthetic university data: one row per parent table, plus factories for valid inserts."""

from datetime import date, datetime

from tallymill.plans.academic import schema
from tests.support import write_table

NOW = datetime(2026, 8, 31, 23, 59)
_DAY = date(2026, 3, 1)
_SECTION = {"academic_year": 2026, "semester": 2, "section_no": 1}
_DEPARTMENT_DEFAULTS = {"department_code": "D1", "department_id": 1, "name": "Test"}


def student(number, **overrides):
    values = {"student_no": number, "email": f"{number}@example.org", "year_level": 1}
    dates = {"admission_date": _DAY, "created_at": datetime(2026, 3, 1)}
    return (
        {"target": "students", "status": "ENROLLED"}
        | _DEPARTMENT_DEFAULTS
        | values
        | dates
        | overrides
    )


def professor(number):
    values = {
        "professor_no": number,
        "email": f"{number}@example.org",
        "hire_date": _DAY,
    }
    return {"target": "professors"} | _DEPARTMENT_DEFAULTS | values


def course(code):
    return {
        "target": "courses",
        "course_code": code,
        "credits": 3,
    } | _DEPARTMENT_DEFAULTS


def classroom(room_no):
    return {
        "target": "classrooms",
        "building": "Main",
        "room_no": room_no,
        "capacity": 40,
    }


def offering(code, professor_no="P1", **overrides):
    values = {
        "course_code": code,
        "professor_no": professor_no,
        "building": "Main",
        "capacity": 9,
    }
    return {"target": "course_offerings"} | _SECTION | values | overrides


def enrollment(student_no, code="C1", **overrides):
    values = {"student_no": student_no, "course_code": code, "enrolled_at": _DAY}
    return (
        {"target": "enrollments", "status": "ENROLLED"} | _SECTION | values | overrides
    )


def with_sequence_numbers(inserts, first=1):
    """Return the inserts with ``seq`` and ``received_at`` added."""
    return [
        row | {"seq": seq, "received_at": NOW} for seq, row in enumerate(inserts, first)
    ]


def write_academic_tables(spark, folder, inserts=(), **overrides):
    """Write the eight academic tables and the inserts; ``overrides`` replaces rows by table."""
    primary_key = {"id": 1}
    rows_by_table = {
        "departments": [primary_key | {"code": "D1", "name": "Test"}],
        "classrooms": [primary_key | classroom("1")],
        "professors": [primary_key | professor("P1")],
        "students": [primary_key | student("S1")],
        "courses": [primary_key | course("C1")],
        "course_offerings": [primary_key | offering("C1", course_id=1, professor_id=1)],
    } | overrides
    for table in schema.TABLES:
        write_table(
            spark, folder, table.name, table.schema, rows_by_table.get(table.name, [])
        )
    return write_table(
        spark,
        folder,
        "academic_inserts",
        schema.INSERTS_SCHEMA,
        with_sequence_numbers(inserts),
    )
