"""Size estimates for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallymill.sources.scratch import materialize

# Target on-disk bytes per sort or aggregation task. Narrow rows take about 50x more space in a
# hash table than in Parquet, which Spark's own partition sizing does not account for.
TASK_BYTES = 4 << 20


def source_bytes(frame: DataFrame) -> int:
    """Return the total on-disk size of a DataFrame's source tables."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimate_size_bytes(sources.apply(i)) for i in range(sources.size()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's size estimate is within the session's ``autoBroadcastJoinThreshold``."""
    estimate = _estimate_size_bytes(frame._jdf.queryExecution().optimizedPlan())
    return estimate <= _get_sql_conf(frame).autoBroadcastJoinThreshold()


def is_small(frame: DataFrame) -> bool:
    """Check if a DataFrame, or its source tables combined, fit within the broadcast threshold.

    The two sizes differ for a join, which Spark estimates as the product of its input sizes.
    """
    threshold = _get_sql_conf(frame).autoBroadcastJoinThreshold()
    return source_bytes(frame) <= threshold or fits_broadcast(frame)


def measured(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to get accurate size statistics, unless it is known to be small.

    Use this for results that are likely much smaller than their sources. If the result is small
    enough, a join can then broadcast it without first shuffling the other side.
    """
    return frame if is_small(frame) else materialize(frame)


def repartition_across_cores(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a moderately sized input evenly across all cores before expensive per-row work.

    With less than one full split per core, a single large file or row group would keep one core
    busy while the others sit idle. Larger or streaming inputs are returned without a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = cores * _get_sql_conf(frame).filesMaxPartitionBytes()
    if frame.isStreaming or source_bytes(frame) >= threshold_bytes:
        return frame
    return frame.repartition(cores, *unique_key)


def is_evenly_split(frame: DataFrame) -> bool:
    """Check that no input partition of a stored table exceeds twice the average rows per core."""
    partition_counts = frame.groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return not total_rows or max_rows * cores <= 2 * total_rows


def task_count(*frames: DataFrame) -> int | None:
    """Return the task count at ``TASK_BYTES`` of input each, or None if one per core is enough."""
    tasks = sum(map(source_bytes, frames)) // TASK_BYTES
    context = frames[0].sparkSession.sparkContext
    # Sources that are not file-based have no known size.
    is_size_known = tasks < _get_sql_conf(frames[0]).defaultSizeInBytes() // TASK_BYTES
    return tasks if is_size_known and tasks > context.defaultParallelism else None


def join_task_count(*frames: DataFrame) -> int | None:
    """Return a ``task_count`` that a join will preserve.

    Spark would raise a lower count to the configured number of shuffle partitions.
    """
    tasks = task_count(*frames)
    return (
        None
        if tasks is None
        else max(tasks, _get_sql_conf(frames[0]).numShufflePartitions())
    )


def repartition_by_keys(frame: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, unless ``tasks`` is None.

    A subsequent join or aggregation on the same keys reuses the partitioning.
    """
    return frame if tasks is None else frame.repartition(tasks, *keys)


def _get_sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
