"""Grades, enrollment totals and department statistics.

Enrollments are deduplicated on all columns before aggregation; rows that differ are all counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tallymill.functions.logic import first_matching_label
from tallymill.functions.numbers import percent, safe_divide
from tallymill.operators.joins import join_to_parent
from tallymill.plans.academic.views import AcademicTables

# Minimum score for each letter grade.
GRADE_THRESHOLDS = {
    "A+": 95,
    "A0": 90,
    "B+": 85,
    "B0": 80,
    "C+": 75,
    "C0": 70,
    "D+": 65,
    "D0": 60,
    "F": 0,
}
MAX_SCORE = 100


def letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a letter grade to each enrollment. Null scores display as 0 but get no grade."""
    enrollments = AcademicTables(spark, data_dir).enrollments().drop("enrolled_at")
    display_score = coalesce("score", lit(0).cast("decimal(5,2)"))
    return enrollments.withColumns({"score_or_zero": display_score, "grade": _grade()})


def course_grade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result count, share of the course total and mean score per course and grade."""
    tables = AcademicTables(spark, data_dir)
    # Pre-aggregate so that even the largest offering contributes at most nine rows to the join.
    per_offering = (
        _get_graded_enrollments(tables.enrollments())
        .groupBy("offering_id", _grade().alias("grade"))
        .agg(
            count("*").alias("results"),
            F.sum(_score_in_hundredths()).alias("hundredths"),
        )
    )
    per_course = (
        join_to_parent(
            per_offering, tables.offerings_with_course("course_code"), ["offering_id"]
        )
        .groupBy("course_id", "grade", "course_code")
        .agg(
            F.sum("results").alias("result_count"),
            F.sum("hundredths").alias("hundredths"),
        )
    )
    result_count = col("result_count")
    course_total = F.sum(result_count).over(Window.partitionBy("course_id"))
    return per_course.withColumns(
        {
            "share_percent": percent(result_count, course_total),
            "mean_score": _mean_score(col("hundredths"), result_count),
        }
    ).drop("hundredths")


def student_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's result count, credits and weighted mean over valid-credit courses."""
    tables = AcademicTables(spark, data_dir)
    weight = col("credits")
    valid_offerings = tables.offerings_with_course("credits").filter(
        weight.between(1, 6)
    )
    aggregates = {
        "result_count": count("*"),
        "total_credits": F.sum(weight),
        "weighted_mean_score": _mean_score(
            F.sum(_score_in_hundredths() * weight), F.sum(weight)
        ),
    }
    enrollments = tables.enrollments()
    results = join_to_parent(
        _get_graded_enrollments(enrollments),
        valid_offerings,
        ["offering_id"],
        skewed_like=enrollments,
    )
    totals = results.groupBy("student_id").agg(*_alias_aggregates(aggregates))
    summary = tables.students("student_no").join(totals, "student_id", "left")
    return summary.fillna(0, ["result_count", "total_credits"])


def offering_enrollment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each offering's enrollments by status and compare active enrollments to capacity."""
    tables = AcademicTables(spark, data_dir)
    status = col("status")
    known_statuses = ["ENROLLED", "COMPLETED", "CANCELLED"]
    counts = {name.lower(): count_if(status == name) for name in known_statuses}
    counts["other_status"] = count("*") - count_if(status.isin(known_statuses))
    totals = (
        tables.enrollments()
        .distinct()
        .groupBy("offering_id")
        .agg(*_alias_aggregates(counts))
    )

    offerings = tables.offerings().select(
        "offering_id", "academic_year", "semester", "capacity"
    )
    capacity = when(col("capacity") > 0, col("capacity"))
    active_count = col("enrolled") + col("completed")
    return (
        offerings.join(totals, "offering_id", "left")
        .fillna(0, list(counts))
        .withColumns(
            {
                "fill_rate": safe_divide(active_count, capacity),
                "over_capacity": active_count > capacity,
            }
        )
    )


def department_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head counts, advisor coverage, student enrollments and mean score per department."""
    tables = AcademicTables(spark, data_dir)
    graded_score = when(_is_graded(), _score_in_hundredths())
    per_student = (
        tables.enrollments()
        .distinct()
        .groupBy("student_id")
        .agg(
            *_alias_aggregates(
                {
                    "taken": count("*"),
                    "results": count(graded_score),
                    "points": F.sum(graded_score),
                }
            )
        )
    )
    advised_students = (
        tables.advisors().select("student_id", lit(True).alias("is_advised")).distinct()
    )
    student_counts = {
        "enrolled_students": count_if(col("status") == "ENROLLED"),
        "students_without_advisor": count_if(isnull("is_advised")),
        "students_without_enrollment": count_if(isnull("taken")),
        "enrollment_count": F.sum("taken"),
    }
    student_stats = (
        tables.students("department_id", "status")
        .join(per_student, "student_id", "left")
        .join(advised_students, "student_id", "left")
        .groupBy("department_id")
        .agg(
            count("*").alias("student_count"),
            *_alias_aggregates(student_counts),
            _mean_score(F.sum("points"), F.sum("results")).alias("mean_score"),
        )
    )
    professor_counts = _count_by_department(
        tables.professors("department_id"), "professor_count"
    )
    course_counts = _count_by_department(tables.courses(), "course_count")
    statistics = (
        tables.departments()
        .join(student_stats, "department_id", "left")
        .join(professor_counts, "department_id", "left")
        .join(course_counts, "department_id", "left")
    )
    count_columns = [
        "student_count",
        "professor_count",
        "course_count",
        *student_counts,
    ]
    return statistics.fillna(0, count_columns).select(
        "department_id", "department_code", *count_columns, "mean_score"
    )


def _grade() -> Column:
    """Map a 0-100 score to a letter grade. Grades are derived, not stored, to stay consistent."""
    score = col("score")
    grade = first_matching_label(
        {letter: score >= min_score for letter, min_score in GRADE_THRESHOLDS.items()}
    )
    return when(score <= MAX_SCORE, grade)


def _is_graded() -> Column:
    return (col("status") == "COMPLETED") & col("score").between(0, MAX_SCORE)


def _get_graded_enrollments(enrollments: DataFrame) -> DataFrame:
    return enrollments.filter(_is_graded()).distinct()


def _score_in_hundredths() -> Column:
    """Scale the score to a bigint so that sums stay exact and avoid overflow on large inputs."""
    return (col("score") * 100).cast("bigint")


def _mean_score(total_hundredths: Column, total_weight: Column) -> Column:
    return safe_divide(total_hundredths, total_weight * 100)


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _count_by_department(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("department_id").agg(count("*").alias(name))
