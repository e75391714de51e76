"""Data profiling of the raw census records, before trimming, null filling and deduplication."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import cleaning, profile
from tallymill.operators.correlation import correlate
from tallymill.operators.distribution import QUARTILES
from tallymill.plans.census.schema import FIELDS, NUMERIC_FIELDS, RULES, read_records


def structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's type, non-null count and first five values."""
    return profile.structure_summary(read_records(spark, data_dir), FIELDS, "row_no")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each field that has any, and in total across all fields."""
    return profile.missing_summary(read_records(spark, data_dir), FIELDS)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, comparing all 15 fields."""
    return profile.duplicate_summary(read_records(spark, data_dir), FIELDS)


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find income values that are missing or match neither class."""
    return cleaning.find_unexpected_labels(
        read_records(spark, data_dir), RULES, "row_no"
    )


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for each pair of numeric fields, over rows where both are non-null."""
    return correlate(
        read_records(spark, data_dir), list(combinations(NUMERIC_FIELDS, 2))
    )


def approximate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric field's quartiles in one scan, with a rank error of at most 0.1%."""
    probabilities = list(QUARTILES.values())
    return profile.approximate_quantiles(
        read_records(spark, data_dir), NUMERIC_FIELDS, probabilities
    )


def approximate_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's distinct count and the number of distinct rows in one scan."""
    return profile.approximate_distinct(read_records(spark, data_dir), FIELDS)
