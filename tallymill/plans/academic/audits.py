"""Read-only constraint checks on the academic tables before loading."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import constraints
from tallymill.plans.academic.schema import TABLES, read_tables


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column, including columns with none."""
    return constraints.null_violations(read_tables(spark, data_dir, TABLES), TABLES)


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each string column's length limit, longest value and rows exceeding the limit."""
    rules = [
        table for table in TABLES if any(field.max_length for field in table.fields)
    ]
    return constraints.length_violations(read_tables(spark, data_dir, rules), rules)


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that violate a range or allowed-values check, with the rows affected."""
    rules = [table for table in TABLES if any(field.check for field in table.fields)]
    return constraints.check_violations(read_tables(spark, data_dir, rules), rules)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated unique key values and how many distinct rows share each one."""
    return constraints.duplicate_keys(read_tables(spark, data_dir, TABLES), TABLES)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values that are missing from their parent tables."""
    return constraints.orphan_keys(read_tables(spark, data_dir, TABLES), TABLES)


def identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's ``id`` is a valid primary key, as the load jobs assume."""
    rules = [table for table in TABLES if table.has_identity]
    return constraints.identity_audit(read_tables(spark, data_dir, rules), rules)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the eight tables, ordered by table name."""
    return constraints.row_counts(read_tables(spark, data_dir, TABLES)).orderBy(
        "table_name"
    )
