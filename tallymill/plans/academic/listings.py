"""Enrollment, teaching and advising reports. Source values are returned unmodified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    sort_array,
    struct,
    when,
)

from tallymill.functions.logic import all_not_null
from tallymill.operators.joins import count_by_key, join_distinct, join_to_parent
from tallymill.operators.ranking import with_position
from tallymill.operators.sizing import (
    repartition_by_keys,
    is_small,
    join_task_count,
    task_count,
)
from tallymill.plans.academic.views import AcademicTables

_TERM_COLUMNS = ["academic_year", "semester"]
_STUDENT_COLUMNS = ["student_no", "student_name"]
_PROFESSOR_COLUMNS = ["professor_no", "professor_name"]
_COURSE_COLUMNS = ["course_code", "course_name", "credits"]
_STAFFING_COLUMNS = ["professor_name", "building", "room_no"]
_HISTORY_ENTRY_COLUMNS = [
    *_TERM_COLUMNS,
    "course_code",
    "offering_id",
    "enrolled_at",
    "status",
    "score",
]


def students_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each department's students, regardless of status, ranked by student number."""
    tables = AcademicTables(spark, data_dir)
    students = tables.students(
        *_STUDENT_COLUMNS, "year_level", "status", "department_id"
    )
    order = [asc_nulls_last("student_no"), "student_id"]
    ranked = with_position(students, ["department_id"], order)
    return join_to_parent(ranked, tables.departments(), ["department_id"]).select(
        *students.columns, "department_code", "department_name", "position"
    )


def enrolled_students_of_year(
    spark: SparkSession, data_dir: str, year_level: int = 3
) -> DataFrame:
    """List the currently enrolled students in a year level, with their department if known."""
    tables = AcademicTables(spark, data_dir)
    columns = [*_STUDENT_COLUMNS, "email", "admission_date"]
    students = tables.students(
        *columns, "status", "year_level", "department_id"
    ).filter((col("status") == "ENROLLED") & (col("year_level") == year_level))
    joined = join_to_parent(students, tables.departments(), ["department_id"], "left")
    return joined.select("student_id", *columns, "department_name")


def offerings_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each term's offerings with their schedule, classroom and professor.

    Offerings are ranked by course code and section within each term.
    """
    offerings = _join_offering_details(AcademicTables(spark, data_dir), "left").filter(
        all_not_null(_TERM_COLUMNS)
    )
    columns = [
        *_COURSE_COLUMNS,
        "section_no",
        "capacity",
        "schedule_info",
        *_STAFFING_COLUMNS,
    ]
    order = [asc_nulls_last("course_code"), asc_nulls_last("section_no"), "offering_id"]
    ranked = with_position(
        offerings.select("offering_id", *_TERM_COLUMNS, *columns), _TERM_COLUMNS, order
    )
    return ranked.select("offering_id", *_TERM_COLUMNS, "position", *columns)


def courses_by_professor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each professor's courses, with their offerings and distinct term count."""
    tables = AcademicTables(spark, data_dir)
    term = when(all_not_null(_TERM_COLUMNS), struct(*_TERM_COLUMNS))
    aggregates = {
        "offering_count": count("*"),
        "offering_ids": _sorted_list("offering_id"),
        "term_count": array_size(collect_set(term)).cast("bigint"),
    }
    course_stats = (
        tables.offerings()
        .groupBy("professor_id", "course_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    joined = join_to_parent(
        course_stats, tables.professors(*_PROFESSOR_COLUMNS), ["professor_id"]
    )
    return join_to_parent(joined, tables.courses(), ["course_id"]).select(
        "professor_id",
        "course_id",
        *_PROFESSOR_COLUMNS,
        "course_code",
        "course_name",
        *aggregates
    )


def advisees_by_professor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per professor, with an array of their advisees' student ids.

    Each array must fit in a single task's memory; ``advisee_rosters`` has no such limit.
    """
    tables = AcademicTables(spark, data_dir)
    advisee_ids = (
        _advisees(tables)
        .groupBy("professor_id")
        .agg(_sorted_list("student_id").alias("ids"))
    )
    professors = tables.professors(*_PROFESSOR_COLUMNS)
    return professors.join(advisee_ids, "professor_id", "left").select(
        *professors.columns,
        *_size_and_array_columns("ids", "advisee_count", "student_ids")
    )


def advisee_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered row per professor and advisee. Scales to any number of advisees."""
    tables = AcademicTables(spark, data_dir)
    advisees = join_to_parent(
        _advisees(tables), tables.professors(), ["professor_id"], "left_semi"
    )
    ranked = with_position(
        advisees, ["professor_id"], ["student_id"], size="advisee_count"
    )
    return ranked.select("professor_id", "student_id", "position", "advisee_count")


def student_enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student, with an array of their distinct enrollments in term order.

    Each array must fit in a single task's memory; ``student_transcripts`` has no such limit.
    """
    tables = AcademicTables(spark, data_dir)
    entries = _sorted_list(struct(*_HISTORY_ENTRY_COLUMNS)).alias("entries")
    tasks = join_task_count(tables.enrollments(), tables.students())
    by_student = repartition_by_keys(
        _history_entries(tables, tasks), tasks, "student_id"
    )
    histories = by_student.groupBy("student_id").agg(entries)
    students = repartition_by_keys(
        tables.students(*_STUDENT_COLUMNS), tasks, "student_id"
    )
    return students.join(histories, "student_id", "left").select(
        *students.columns,
        *_size_and_array_columns("entries", "enrollment_count", "history")
    )


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and distinct enrollment, numbered in term order."""
    tables = AcademicTables(spark, data_dir)
    tasks = task_count(tables.enrollments(), tables.students())
    entries = _history_entries(tables, tasks)
    return with_position(
        entries,
        ["student_id"],
        _HISTORY_ENTRY_COLUMNS,
        size="enrollment_count",
        tasks=tasks,
    )


def offering_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offering's numbered, deduplicated roster of enrolled and completed students.

    Only the ids are ranked; the names are joined afterwards.
    """
    tables = AcademicTables(spark, data_dir)
    active = tables.enrollments().filter(col("status").isin("ENROLLED", "COMPLETED"))
    roster = active.select("offering_id", "student_id").distinct()
    roster = join_to_parent(
        roster, tables.offerings(), ["offering_id"], "left_semi", skewed_like=active
    )
    roster = join_to_parent(
        roster, tables.students(), ["student_id"], "left_semi", skewed_like=active
    )
    ranked = with_position(roster, ["offering_id"], ["student_id"], size="roster_size")
    joined = join_to_parent(
        ranked, tables.students(*_STUDENT_COLUMNS), ["student_id"], skewed_like=active
    )
    return joined.select(
        "offering_id", "student_id", *_STUDENT_COLUMNS, "position", "roster_size"
    )


def enrollment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrollment to its student, offering, course, professor and optional classroom.

    The offering details are joined first, so the largest table goes through only two joins.
    """
    tables = AcademicTables(spark, data_dir)
    columns = [*_TERM_COLUMNS, "section_no", *_COURSE_COLUMNS, *_STAFFING_COLUMNS]
    offerings = _join_offering_details(tables, "inner").select("offering_id", *columns)
    enrollments = tables.enrollments()
    details = join_to_parent(
        enrollments, tables.students(*_STUDENT_COLUMNS), ["student_id"]
    )
    details = join_to_parent(
        details, offerings, ["offering_id"], skewed_like=enrollments
    )
    return details.select(*enrollments.columns, *_STUDENT_COLUMNS, *columns)


def _join_offering_details(
    tables: AcademicTables, professor_join_type: str
) -> DataFrame:
    """Join offerings to their course, professor and classroom. The classroom is always optional."""
    offerings = tables.offerings_with_course(*_COURSE_COLUMNS)
    professors = tables.professors("professor_name")
    joined = join_to_parent(
        offerings, professors, ["professor_id"], professor_join_type
    )
    return join_to_parent(joined, tables.classrooms(), ["classroom_id"], "left")


def _advisees(tables: AcademicTables) -> DataFrame:
    pairs = (
        tables.advisors()
        .filter(isnotnull("professor_id"))
        .drop("assigned_at")
        .distinct()
    )
    return join_to_parent(pairs, tables.students(), ["student_id"], "left_semi")


def _history_entries(tables: AcademicTables, tasks: int | None) -> DataFrame:
    """Return the distinct enrollments whose student, offering and course exist.

    Students are joined last, so a later aggregation by student can reuse the join's partitioning.
    """
    enrollments = tables.enrollments()
    offerings = tables.offerings_with_course("course_code")
    with_student = enrollments.filter(isnotnull("student_id"))
    with_offering = join_distinct(with_student, offerings, ["offering_id"])
    students, how = tables.students(), "left_semi"
    if not (is_small(students) or is_small(with_offering)):
        # Spark would push a semi join down the plan, where it needs an extra shuffle.
        student_ids = count_by_key(students, ["student_id"], "copies").drop("copies")
        students = student_ids.hint("shuffle_hash")
        how = "inner"
    entries = join_to_parent(
        with_offering, students, ["student_id"], how, with_student, tasks
    )
    return entries.select("student_id", *_HISTORY_ENTRY_COLUMNS)


def _sorted_list(element: Column | str) -> Column:
    return sort_array(collect_list(element))


def _size_and_array_columns(
    column: str, size_alias: str, array_alias: str
) -> list[Column]:
    elements = coalesce(column, array())
    return [
        array_size(elements).cast("bigint").alias(size_alias),
        elements.alias(array_alias),
    ]
