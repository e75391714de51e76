"""Dry runs of each merge step on the pending inserts. No data is modified.

Foreign keys are resolved against the existing tables only, not against other pending inserts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from tallymill.functions.logic import any_of, first_matching_label
from tallymill.operators.constraints import unique_violation_label
from tallymill.operators.inserts import (
    INSERTED,
    REJECTED,
    SKIPPED,
    InsertTarget,
    filter_by_target,
    validate_inserts,
    resolve,
    trace_defaults,
)
from tallymill.plans.academic import schema


def score_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each incoming score casts to ``decimal(5,2)``, checking range after rounding."""
    target = schema.ENROLLMENTS_TARGET
    raw = col("score")
    stored = expr(target.computed["score"]).try_cast("decimal(5,2)")
    outcomes = {
        "no_score": raw.isNull(),
        "overflow": stored.isNull(),
        "out_of_range": ~stored.between(0, 100),
        "rounded": stored != raw,
    }
    return filter_by_target(schema.read_inserts(spark, data_dir), target).select(
        "seq",
        raw.alias("raw_score"),
        stored.alias("stored_score"),
        first_matching_label(outcomes, otherwise="exact").alias("outcome"),
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each insert uses a column default, an explicit value or an explicit null."""
    return trace_defaults(schema.read_inserts(spark, data_dir), schema.TARGETS)


def student_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming student as inserted, skipped (duplicate) or rejected, by reason."""
    tables = schema.read_tables(spark, data_dir, [schema.STUDENTS, schema.DEPARTMENTS])
    validated = validate_inserts(
        schema.read_inserts(spark, data_dir), schema.STUDENTS_TARGET, tables
    )
    outcomes = {
        "bad_department": isnull("department_id"),
        "email_clash": col("reason") == unique_violation_label(["email"]),
        "invalid": col("outcome") == REJECTED,
        SKIPPED: col("outcome") == SKIPPED,
    }
    return validated.select(
        "seq", "student_no", first_matching_label(outcomes, INSERTED).alias("outcome")
    )


def offering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the course, professor and optional classroom ids of each incoming offering."""
    outcomes = {
        "ambiguous": any_of(
            lookup.is_ambiguous for lookup in schema.OFFERINGS_TARGET.lookups
        ),
        "unmatched": schema.COURSE_LOOKUP.is_unknown
        | schema.PROFESSOR_LOOKUP.is_unknown,
    }
    outcome = first_matching_label(outcomes, otherwise="resolved").alias("outcome")
    resolved = _resolve_inserts(spark, data_dir, schema.OFFERINGS_TARGET)
    return resolved.select("seq", "course_id", "professor_id", "classroom_id", outcome)


def enrollment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incoming enrollment's student and offering, or report the first failed lookup.

    An inner join would silently drop the unresolved rows.
    """
    outcomes = {}
    for lookup in schema.ENROLLMENTS_TARGET.lookups:
        outcomes[f"unknown_{lookup.subject}"] = lookup.is_unknown
        outcomes[f"ambiguous_{lookup.subject}"] = lookup.is_ambiguous
    outcome = first_matching_label(outcomes, otherwise="resolved").alias("outcome")
    resolved = _resolve_inserts(spark, data_dir, schema.ENROLLMENTS_TARGET)
    return resolved.select("seq", "student_id", "offering_id", outcome)


def _resolve_inserts(
    spark: SparkSession, data_dir: str, target: InsertTarget
) -> DataFrame:
    parents = schema.read_tables(spark, data_dir, schema.get_parent_tables(target))
    inserts = filter_by_target(schema.read_inserts(spark, data_dir), target)
    return resolve(inserts, target.lookups, parents)
