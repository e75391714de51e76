"""Compute exact moments, quantiles and box plot statistics.

Statistics are computed from ``counts``: one row per group and distinct non-null ``value``, with its
``row_count`` (see ``profile.value_counts``). Spark's exact ``percentile`` would collect all
distinct values of a group in one task; here they stay distributed across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    first,
    floor,
    isnotnull,
    sqrt,
    when,
    zeroifnull,
)

from tallymill.functions.numbers import safe_divide, round_half_even
from tallymill.operators.joins import join_to_parent
from tallymill.operators.profile import pad_missing_columns, cast_for_sum, value_counts
from tallymill.operators.ranking import with_running_total
from tallymill.operators.sizing import measured
from tallymill.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
WHISKER_IQR_MULTIPLIER = 1.5


def compute_distribution(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute non-null value counts for numeric columns and materialize them for reuse."""
    return materialize(value_counts(df, columns, by).filter(isnotnull("value")))


def compute_moments(counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, ``mean``, ``minimum``, ``maximum`` and ``squared_deviations``.

    Returns one row per group. Deviations from the mean are summed in a second pass to avoid
    precision loss on large values, and are exactly 0 for a constant group.
    """
    weight = col("row_count")
    mean = safe_divide(F.sum(cast_for_sum(counts, "value") * weight), F.sum(weight))
    means = counts.groupBy(*group_columns).agg(mean.alias("mean"))
    deviation = col("value") - col("mean")
    sum_of_squares = when(
        F.min("value") < F.max("value"), F.sum(deviation * deviation * weight)
    )
    return (
        join_to_parent(counts, measured(means), group_columns)
        .groupBy(*group_columns)
        .agg(
            F.sum(weight).alias("value_count"),
            first("mean").alias("mean"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            sum_of_squares.otherwise(0.0).alias("squared_deviations"),
        )
    )


def sample_stddev() -> Column:
    """Return the sample standard deviation from ``compute_moments``, or null for a single value."""
    return sqrt(safe_divide(col("squared_deviations"), col("value_count") - 1))


def compute_quantiles(
    counts: DataFrame, group_columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute group quantiles, one column per probability p, interpolated at rank p * (n - 1)."""
    cumulative_counts = with_running_total(
        counts,
        group_columns,
        ["value"],
        col("row_count"),
        "_rows_so_far",
        total="_rows",
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("_rows_so_far") > rank, col("value"))).cast("double")

    def quantile(probability: float) -> Column:
        rank = (col("_rows") - 1) * probability
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + (upper - lower) * first(rank - floor(rank))

    return cumulative_counts.groupBy(*group_columns).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def numeric_summary(
    df: DataFrame, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return each numeric column's count and rounded mean, stddev, min, max and exact quartiles."""
    counts = compute_distribution(df, columns)
    group_columns = ["column_name"]
    summary = compute_moments(counts, group_columns).join(
        compute_quantiles(counts, group_columns, QUARTILES), group_columns
    )
    stat_columns = ["mean", "std", "minimum", *QUARTILES, "maximum"]
    return pad_missing_columns(
        summary.withColumn("std", sample_stddev()), columns
    ).select(
        "column_name",
        zeroifnull("value_count").alias("value_count"),
        *(round_half_even(col(name), decimals).alias(name) for name in stat_columns),
    )


def box_plot_statistics(counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (min and max within the fences) and outlier counts per group."""
    value = col("value")
    row_count = col("row_count")
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_low = value < col("q1") - fence_offset
    is_high = value > col("q3") + fence_offset
    inlier_value = when(~is_low & ~is_high, value)
    return (
        join_to_parent(
            counts,
            measured(compute_quantiles(counts, group_columns, QUARTILES)),
            group_columns,
        )
        .groupBy(*group_columns)
        .agg(
            F.sum(row_count).alias("row_count"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            F.sum(when(is_low, row_count).otherwise(0)).alias("low_outliers"),
            F.sum(when(is_high, row_count).otherwise(0)).alias("high_outliers"),
        )
    )
