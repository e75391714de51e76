"""Schemas, constraints, foreign key lookups and insert targets for the eight academic tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.constraints import Field, TableRules
from tallymill.operators.inserts import ForeignKeyLookup, InsertTarget
from tallymill.session import run_concurrently
from tallymill.sources.tables import read_table

_ID = Field("id", "bigint", required=True)
_NAME = Field("name", "string", required=True, max_length=100)
_EMAIL = Field("email", "string", required=True, max_length=200)
_PHONE = Field("phone", "string", max_length=20)
_DEPARTMENT_ID = Field("department_id", "bigint", required=True, parent="departments")
_STUDENT_ID = Field("student_id", "bigint", required=True, parent="students")
_PROFESSOR_ID = Field("professor_id", "bigint", required=True, parent="professors")
# Use the date the insert was received instead of the current date, so reruns are deterministic.
_TODAY = "CAST(received_at AS date)"

DEPARTMENTS = TableRules(
    "departments",
    [
        _ID,
        Field("code", "string", required=True, max_length=10),
        _NAME,
        Field("office_phone", "string", max_length=20),
    ],
    unique=[["code"], ["name"]],
)

CLASSROOMS = TableRules(
    "classrooms",
    [
        _ID,
        Field("building", "string", required=True, max_length=100),
        Field("room_no", "string", required=True, max_length=20),
        Field("capacity", "smallint", required=True, check="capacity > 0"),
    ],
    unique=[["building", "room_no"]],
)

PROFESSORS = TableRules(
    "professors",
    [
        _ID,
        Field("professor_no", "string", required=True, max_length=20),
        _DEPARTMENT_ID,
        _NAME,
        _EMAIL,
        _PHONE,
        Field("hire_date", "date", required=True),
    ],
    unique=[["professor_no"], ["email"]],
)

STUDENTS = TableRules(
    "students",
    [
        _ID,
        Field("student_no", "string", required=True, max_length=20),
        _DEPARTMENT_ID,
        _NAME,
        _EMAIL,
        _PHONE,
        Field("birth_date", "date"),
        Field(
            "year_level", "smallint", required=True, check="year_level BETWEEN 1 AND 4"
        ),
        Field(
            "status",
            "string",
            required=True,
            max_length=20,
            check="status IN ('ENROLLED', 'LEAVE', 'GRADUATED')",
            default="'ENROLLED'",
        ),
        Field("admission_date", "date", required=True),
        Field("created_at", "timestamp_ntz", required=True),
    ],
    unique=[["student_no"], ["email"]],
)

ADVISORS = TableRules(
    "advisors",
    [
        _STUDENT_ID,
        _PROFESSOR_ID,
        Field("assigned_at", "date", required=True, default=_TODAY),
    ],
    unique=[["student_id"]],
)

COURSES = TableRules(
    "courses",
    [
        _ID,
        Field("course_code", "string", required=True, max_length=20),
        _DEPARTMENT_ID,
        _NAME,
        Field("credits", "smallint", required=True, check="credits BETWEEN 1 AND 6"),
        Field("description", "string", max_length=500),
    ],
    unique=[["course_code"]],
)

COURSE_OFFERINGS = TableRules(
    "course_offerings",
    [
        _ID,
        Field("course_id", "bigint", required=True, parent="courses"),
        _PROFESSOR_ID,
        Field("classroom_id", "bigint", parent="classrooms"),
        Field(
            "academic_year", "smallint", required=True, check="academic_year >= 2000"
        ),
        Field("semester", "smallint", required=True, check="semester IN (1, 2)"),
        Field(
            "section_no", "smallint", required=True, check="section_no > 0", default="1"
        ),
        Field(
            "capacity", "smallint", required=True, check="capacity > 0", default="30"
        ),
        Field("schedule_info", "string", max_length=100),
    ],
    unique=[["course_id", "academic_year", "semester", "section_no"]],
)

ENROLLMENTS = TableRules(
    "enrollments",
    [
        _STUDENT_ID,
        Field("offering_id", "bigint", required=True, parent="course_offerings"),
        Field("enrolled_at", "date", required=True, default=_TODAY),
        Field(
            "status",
            "string",
            required=True,
            max_length=20,
            check="status IN ('ENROLLED', 'CANCELLED', 'COMPLETED')",
            default="'ENROLLED'",
        ),
        Field("score", "decimal(5,2)", check="score BETWEEN 0 AND 100"),
    ],
    unique=[["student_id", "offering_id"]],
)

TABLES = [
    DEPARTMENTS,
    CLASSROOMS,
    PROFESSORS,
    STUDENTS,
    ADVISORS,
    COURSES,
    COURSE_OFFERINGS,
    ENROLLMENTS,
]

INSERTS_SCHEMA = """
    seq bigint, received_at timestamp_ntz, target string, omitted array<string>,
    student_no string, professor_no string, course_code string, department_code string,
    building string, room_no string, name string, email string, phone string, birth_date date,
    year_level smallint, status string, admission_date date, hire_date date, assigned_at date,
    credits smallint, description string, academic_year smallint, semester smallint,
    section_no smallint, capacity smallint, schedule_info string, enrolled_at date,
    score decimal(9,4)
"""

DEPARTMENT_LOOKUP = ForeignKeyLookup(
    "department", "departments", {"department_code": "code"}
)
STUDENT_LOOKUP = ForeignKeyLookup("student", "students", {"student_no": "student_no"})
PROFESSOR_LOOKUP = ForeignKeyLookup(
    "professor", "professors", {"professor_no": "professor_no"}
)
COURSE_LOOKUP = ForeignKeyLookup("course", "courses", {"course_code": "course_code"})
CLASSROOM_LOOKUP = ForeignKeyLookup(
    "classroom", "classrooms", {"building": "building", "room_no": "room_no"}
)
OFFERING_LOOKUP = ForeignKeyLookup(
    "offering", "course_offerings", {name: name for name in COURSE_OFFERINGS.unique[0]}
)

STUDENTS_TARGET = InsertTarget(
    STUDENTS, [DEPARTMENT_LOOKUP], computed={"created_at": "received_at"}
)
PROFESSORS_TARGET = InsertTarget(PROFESSORS, [DEPARTMENT_LOOKUP])
ADVISORS_TARGET = InsertTarget(ADVISORS, [STUDENT_LOOKUP, PROFESSOR_LOOKUP])
COURSES_TARGET = InsertTarget(COURSES, [DEPARTMENT_LOOKUP])
CLASSROOMS_TARGET = InsertTarget(CLASSROOMS)
OFFERINGS_TARGET = InsertTarget(
    COURSE_OFFERINGS, [COURSE_LOOKUP, PROFESSOR_LOOKUP, CLASSROOM_LOOKUP]
)
ENROLLMENTS_TARGET = InsertTarget(
    ENROLLMENTS,
    [STUDENT_LOOKUP, COURSE_LOOKUP, OFFERING_LOOKUP],
    computed={"score": "round(score, 2)"},
)

TARGETS = [
    STUDENTS_TARGET,
    PROFESSORS_TARGET,
    ADVISORS_TARGET,
    COURSES_TARGET,
    CLASSROOMS_TARGET,
    OFFERINGS_TARGET,
    ENROLLMENTS_TARGET,
]


def read(
    spark: SparkSession, data_dir: str, table: TableRules, verify: bool = False
) -> DataFrame:
    """Read one academic table as stored."""
    return read_table(spark, data_dir, table.name, table.schema, verify)


def read_inserts(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read the pending inserts received after the extracts were taken."""
    return read_table(spark, data_dir, "academic_inserts", INSERTS_SCHEMA, verify)


def read_tables(
    spark: SparkSession, data_dir: str, tables: list[TableRules], verify: bool = False
) -> dict[str, DataFrame]:
    """Read academic tables concurrently and return them keyed by table name."""
    readers = {
        table.name: partial(read, spark, data_dir, table, verify) for table in tables
    }
    return run_concurrently(spark, readers)


def get_parent_tables(target: InsertTarget) -> list[TableRules]:
    """Return the parent tables referenced by a target's foreign key lookups."""
    names = {lookup.parent for lookup in target.lookups}
    return [table for table in TABLES if table.name in names]
