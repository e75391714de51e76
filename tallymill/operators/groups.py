"""Compute shares, means and rates per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tallymill.functions.numbers import percent, safe_divide, round_half_even
from tallymill.operators.profile import cast_for_sum


def compute_value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count``, ``share_percent`` and ``is_minority`` (< 50%) per non-null value."""
    counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("row_count"))
    )
    row_count = col("row_count")
    total = col("_total")
    return counts.withColumn("_total", counts.agg(F.sum(row_count)).scalar()).select(
        column,
        row_count,
        round_half_even(percent(row_count, total)).alias("share_percent"),
        (2 * row_count < total).alias("is_minority"),
    )


def compute_group_means(
    df: DataFrame, group_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and each ``mean_<column>`` per group, rounded to two decimals."""
    means = {
        name: safe_divide(F.sum(cast_for_sum(df, name)), count(name))
        for name in columns
    }
    return df.groupBy(*group_columns).agg(
        count("*").alias("row_count"),
        *(round_half_even(mean).alias(f"mean_{name}") for name, mean in means.items()),
    )


def compute_flag_rates(
    df: DataFrame, group_columns: Sequence[str], flag_column: str
) -> DataFrame:
    """Return each group's ``row_count`` and the count and percentage of 1s in a binary flag."""
    row_count = count("*")
    flagged_count = F.sum(flag_column)
    return df.groupBy(*group_columns).agg(
        row_count.alias("row_count"),
        flagged_count.alias("flagged"),
        percent(flagged_count, row_count).alias("percent"),
    )
