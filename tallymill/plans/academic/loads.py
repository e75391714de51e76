"""Jobs that write the academic tables.

Each job publishes all of its tables atomically, so it can be safely interrupted and rerun at any
point. With ``strict``, a row that would be quarantined fails the job instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.bulk_load import count_rejections, load_tables
from tallymill.operators.inserts import INSERTED, REJECTED, SKIPPED, InsertTarget
from tallymill.operators.merge import (
    MergeResult,
    count_outcomes,
    build_merge_audit,
    merge_inserts,
    get_or_create_working_copies,
)
from tallymill.plans.academic import schema
from tallymill.sources.outputs import Output, publishing


def initial_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the eight extracts, enforcing all constraints, and return the row count audit."""
    extracts = schema.read_tables(spark, data_dir, schema.TABLES, verify=True)
    with publishing(spark, output_dir) as output:
        return output.replace(
            "load_audit", load_tables(extracts, schema.TABLES, output, strict)
        )


def rejection_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load and count quarantined rows by table and violated constraint."""
    extracts = schema.read_tables(spark, data_dir, schema.TABLES, verify=True)
    with publishing(spark, output_dir) as output:
        output.replace("load_audit", load_tables(extracts, schema.TABLES, output))
        return output.replace(
            "rejection_reasons", count_rejections(schema.TABLES, output)
        )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the inserts into the seven target tables and return the audit for all eight tables.

    Uses the tables already published in ``output_dir``, falling back to copies of the extracts.
    """
    extracts = schema.read_tables(spark, data_dir, schema.TABLES, verify=True)
    inserts = schema.read_inserts(spark, data_dir, verify=True)
    with publishing(spark, output_dir) as output:
        before = get_or_create_working_copies(output, extracts, extracts)
        merged = merge_inserts(inserts, schema.TARGETS, before, output, strict)
        counts = count_outcomes(merged.verdicts, [INSERTED, SKIPPED, REJECTED])
        return output.replace(
            "merge_audit", build_merge_audit(before, [counts], output)
        )


def merge_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert the students whose number and email are new; return them with their generated ids."""
    columns = [
        "id",
        "department_id",
        "name",
        "email",
        "year_level",
        "status",
        "admission_date",
    ]
    with publishing(spark, output_dir) as output:
        _, merged = _merge_into_copy(data_dir, schema.STUDENTS_TARGET, output, strict)
        accepted = merged.with_outcome(schema.read_inserts(spark, data_dir), INSERTED)
        added = merged.added["students"].join(
            accepted.select("student_no", "seq"), "student_no"
        )
        return output.replace(
            "newest_students", added.select("student_no", "seq", *columns)
        )


def merge_advisors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert advisors for students who have none; return the full table with ``is_new``."""
    with publishing(spark, output_dir) as output:
        before, merged = _merge_into_copy(
            data_dir, schema.ADVISORS_TARGET, output, strict
        )
    return _union_with_new_flag(before, merged.added["advisors"])


def merge_enrollments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new (student, offering) pairs; return the full table with ``is_new``."""
    with publishing(spark, output_dir) as output:
        before, merged = _merge_into_copy(
            data_dir, schema.ENROLLMENTS_TARGET, output, strict
        )
    return _union_with_new_flag(before, merged.added["enrollments"])


def _merge_into_copy(
    data_dir: str, target: InsertTarget, output: Output, strict: bool
) -> tuple[DataFrame, MergeResult]:
    """Merge one target's inserts; return the pre-merge table and the merge result."""
    rules = [target.table, *schema.get_parent_tables(target)]
    extracts = schema.read_tables(output.spark, data_dir, rules, verify=True)
    inserts = schema.read_inserts(output.spark, data_dir, verify=True)
    tables = get_or_create_working_copies(output, extracts, [target.name])
    return tables[target.name], merge_inserts(inserts, [target], tables, output, strict)


def _union_with_new_flag(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
