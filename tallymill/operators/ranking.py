"""Row numbers and running totals for groups of any size.

A window function sorts each group in a single task. These operators first split the rows into
range partitions of roughly equal size, so a large group spans many partitions. Each partition is
ranked independently, then offset by the group's total in the preceding partitions. A table small
enough to broadcast is treated as a single range without repartitioning.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallymill.operators.sizing import is_small, task_count
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import literal_table

Order = Sequence[str | Column]


def with_running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column,
    name: str,
    total: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the per-group running total of ``weight``, including the current row, as column ``name``.

    ``order_by`` must have no ties within a group, and ``weight`` must be an integer. ``total``
    names an optional column for the group total. Null is treated as a regular group key. Pass a
    ``task_count`` as ``tasks`` to set the number of range partitions; otherwise Spark chooses it.
    """
    window = Window.partitionBy(*group_by, "_range").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: F.sum(weight).over(running_window) + zeroifnull("_before")}
    if total is not None:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums[total] = F.sum(weight).over(full_window) + zeroifnull("_elsewhere")
    partitioned = _with_range_offsets(rows, group_by, order_by, weight, tasks)
    return partitioned.withColumns(sums).select(*rows.columns, *sums)


def with_position(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    name: str = "position",
    size: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. ``size`` names an optional column for the group size."""
    return with_running_total(rows, group_by, order_by, lit(1), name, size, tasks)


def with_position_in_few_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, name: str = "position"
) -> DataFrame:
    """Add row numbers like ``with_position``, in one shuffle, for a small number of groups.

    The rows are materialized with an increasing ID within each sorted range partition, so the
    result is cheap to reread. A small table of offsets per range and group converts the IDs to
    row numbers.
    """
    sort_keys = [*group_by, *order_by]
    tasks = task_count(rows)
    repartition_args = sort_keys if tasks is None else [tasks, *sort_keys]
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    partitioned = rows.repartitionByRange(*repartition_args).sortWithinPartitions(
        *sort_keys
    )
    indexed = materialize(partitioned.withColumns(id_cols)).withColumn(
        "_group", struct(*group_by)
    )
    range_stats = indexed.groupBy("_range", "_group").agg(
        F.count("*").alias("_own"), F.max("_place").alias("_last")
    )
    last_position = F.sum("_own").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = range_stats.select(
        "_range", "_group", (last_position - col("_last")).alias("_shift")
    )
    with_offsets = indexed.join(broadcast(materialize(offsets)), ["_range", "_group"])
    return with_offsets.select(
        *rows.columns, (col("_place") + col("_shift")).alias(name)
    )


def top(rows: DataFrame, count: int, keys: Order) -> DataFrame:
    """Return the first ``count`` rows in ascending ``keys`` order, with an int ``position``.

    Negate a numeric key to sort descending. Each task emits only its local top rows.
    """
    top_rows = rows.orderBy(*keys).limit(count)
    entry = struct(struct(*keys).alias("keys"), struct(*rows.columns).alias("row"))
    ranked = top_rows.select(posexplode(sort_array(collect_list(entry))))
    return ranked.select("col.row.*", (col("pos") + 1).alias("position"))


def _with_range_offsets(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column,
    tasks: int | None,
) -> DataFrame:
    """Add each row's range ID and its group's total weight in preceding and in all other ranges."""
    zero_offsets = dict.fromkeys(["_before", "_elsewhere"], lit(0))
    if group_by and is_small(rows):
        return rows.withColumns({"_range": lit(0), **zero_offsets})
    repartition_args = (
        [*group_by, *order_by] if tasks is None else [tasks, *group_by, *order_by]
    )
    partitioned = materialize(
        rows.repartitionByRange(*repartition_args).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_count = len(partitioned.inputFiles())
    if range_count <= 1:
        return partitioned.withColumns(zero_offsets)
    if group_by:
        # Struct equality is null-safe for fields, so one equi-join also matches null group keys.
        partitioned = partitioned.withColumn("_group", struct(*group_by))
        offsets = _spanning_group_offsets(partitioned, weight)
        join_keys = ["_range", "_group"]
    else:
        offsets = _range_offsets(partitioned, weight)
        join_keys = ["_range"]
    # Only a range's first and last groups can span ranges, so at most two rows per range are broadcast.
    return partitioned.repartitionById(range_count, "_range").join(
        broadcast(offsets), join_keys, "left"
    )


def _spanning_group_offsets(partitioned: DataFrame, weight: Column) -> DataFrame:
    subtotals = partitioned.groupBy("_group", "_range").agg(F.sum(weight).alias("_own"))
    group_window = Window.partitionBy("_group")
    return subtotals.select(
        "_range",
        "_group",
        (F.sum("_own").over(group_window.orderBy("_range")) - col("_own")).alias(
            "_before"
        ),
        (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
        F.count("*").over(group_window).alias("_ranges"),
    ).filter(col("_ranges") > 1)


def _range_offsets(partitioned: DataFrame, weight: Column) -> DataFrame:
    subtotals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect()))
    *offsets, total = accumulate(subtotals.values(), initial=0)
    rows = [
        (range_id, offset, total - subtotals[range_id])
        for range_id, offset in zip(subtotals, offsets, strict=True)
    ]
    return literal_table(
        partitioned.sparkSession, rows, "_range int, _before bigint, _elsewhere bigint"
    )
