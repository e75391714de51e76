"""Compute histograms and density curves on an axis shared by all groups.

Both functions take per-group value ``counts`` for one column (see
``distribution.compute_distribution``).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    exp,
    explode,
    first,
    floor,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from tallymill.functions.inference import flush_to_zero
from tallymill.operators.distribution import compute_moments, sample_stddev
from tallymill.operators.joins import join_to_parent
from tallymill.operators.sizing import measured

# Values within 1/200 of a bandwidth are replaced by their mean. The error is second order: at
# most 0.5% of the density at any point, even 38 bandwidths out, where a double underflows.
CELLS_PER_BANDWIDTH = 200


def histogram(counts: DataFrame, group_column: str, num_bins: int) -> DataFrame:
    """Return the edges, row count, ``probability`` and ``density`` per group and ``bin``.

    Equal-width bins span the range of all groups, padded by 0.5 on each side if it is a single
    value. Each bin includes its lower edge, and the last also includes its upper edge. Empty bins
    are kept, and each group is normalized independently.
    """
    low, high = _get_value_range(counts)
    start, span = (low - 0.5, 1.0) if low == high else (float(low), float(high - low))
    bin_counts = counts.groupBy(
        group_column, _bin_index(low, high, num_bins).alias("bin")
    ).agg(F.sum("row_count").alias("row_count"))
    per_group = bin_counts.groupBy(group_column).agg(
        map_from_entries(collect_list(struct("bin", "row_count"))).alias("by_bin"),
        F.sum("row_count").alias("group_rows"),
    )
    index = col("bin")
    row_count = zeroifnull(try_element_at("by_bin", index))
    return per_group.withColumn("bin", _explode_indexes(num_bins)).select(
        group_column,
        "bin",
        (start + index * span / num_bins).alias("lower_edge"),
        (start + (index + 1) * span / num_bins).alias("upper_edge"),
        row_count.alias("row_count"),
        (row_count / col("group_rows")).alias("probability"),
        (row_count / col("group_rows") / (span / num_bins)).alias("density"),
    )


def density_curve(
    counts: DataFrame, group_column: str, num_points: int, exact: bool = True
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at ``x`` per group and ``grid_index``.

    Bandwidths follow Scott's rule. Cost scales with distinct values times grid points; for
    high-cardinality columns, ``exact=False`` merges nearby values first. Groups with fewer than
    two distinct values are omitted.
    """
    low, high = _get_value_range(counts)
    bandwidths = (
        compute_moments(counts, [group_column])
        .filter(col("squared_deviations") > 0)
        .select(
            group_column,
            "value_count",
            (sample_stddev() * F.pow("value_count", -0.2)).alias("h"),
        )
    )
    kernels = join_to_parent(counts, measured(bandwidths), [group_column]).select(
        group_column,
        "h",
        col("value").cast("double").alias("centre"),
        (col("row_count") / col("value_count")).alias("mass"),
    )
    if not exact:
        kernels = _merge_nearby_kernels(kernels, group_column)

    x = float(low) + col("grid_index") * float(high - low) / (num_points - 1)
    z = (x - col("centre")) / col("h")
    weighted_pdf = col("mass") / (col("h") * math.sqrt(2 * math.pi)) * exp(-0.5 * z * z)
    return (
        kernels.withColumn("grid_index", _explode_indexes(num_points))
        .groupBy(group_column, "grid_index")
        .agg(x.alias("x"), flush_to_zero(F.sum(weighted_pdf)).alias("density"))
    )


def _get_value_range(counts: DataFrame) -> tuple[float, float]:
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    return (0, 0) if low is None else (low, high)


def _explode_indexes(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _bin_index(low: float, high: float, num_bins: int) -> Column:
    if low == high:
        index = lit(num_bins // 2)
    elif isinstance(low, int):
        # Use integer arithmetic so that a value on a bin edge never rounds into the previous bin.
        offset = col("value").cast("decimal(20,0)") - low
        span = lit(high).cast("decimal(20,0)") - low
        index = call_function("div", offset * num_bins, span)
    else:
        index = floor((col("value") - low) * num_bins / (high - low))
    return least(index, lit(num_bins - 1)).cast("int")


def _merge_nearby_kernels(kernels: DataFrame, group_column: str) -> DataFrame:
    cell = rint(col("centre") / col("h") * CELLS_PER_BANDWIDTH)
    return kernels.groupBy(group_column, cell.alias("cell")).agg(
        first("h").alias("h"),
        (F.sum(col("centre") * col("mass")) / F.sum("mass")).alias("centre"),
        F.sum("mass").alias("mass"),
    )
