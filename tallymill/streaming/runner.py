"""Shared streaming utilities: file source, micro-batch publishing and table replay."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.sizing import source_bytes
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import scratch_folder, short_lived_tables

REPLAY_DELIVERIES = 3
MAX_BATCH_BYTES = 1 << 30


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream.

    Each micro-batch reads the oldest unprocessed files, up to ``MAX_BATCH_BYTES`` but at least one
    file. A backlog is therefore processed in order, in batches that stay small relative to the
    tables they are merged into.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(inbox)


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, Output], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that atomically publishes the output of ``write_batch`` for each micro-batch.

    The batch ID is committed with the data. If Spark retries an already published batch after a
    crash, it is skipped, giving exactly-once writes to every table. The query triggers every
    ``interval`` (such as ``"1 minute"``), or, if unset, processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = Output(batch_df.sparkSession, output_dir)
        if batch_id <= output.last_batch:
            # A stateful query must still consume the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables(output.spark):
            write_batch(batch_df, output)
        output.compact()
        output.publish(batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def replay(
    df: DataFrame,
    order_column: str,
    start: Callable[[SparkSession, str, str], StreamingQuery],
    deliveries: int = REPLAY_DELIVERIES,
) -> Output:
    """Replay a DataFrame through a stream in ascending ``order_column`` and return the output.

    Rows are written unchanged to a new inbox in chunks of roughly equal size. After each chunk,
    ``start(spark, inbox, output_dir)`` resumes the stream from its checkpoint, so chunks are
    always processed in order. ``order_column`` must not contain nulls.
    """
    spark = df.sparkSession
    inbox = scratch_folder(spark, "inbox")
    output_dir = scratch_folder(spark, "output")
    # Files within a chunk are unordered, so each chunk should fit well within one micro-batch.
    input_bytes = source_bytes(df) if df.inputFiles() else 0
    deliveries = max(deliveries, 4 * input_bytes // MAX_BATCH_BYTES)
    for predicate in _build_range_predicates(df, order_column, deliveries):
        df.filter(predicate).write.mode("append").parquet(inbox)
        start(spark, inbox, output_dir).awaitTermination()
    return Output(spark, output_dir)


def _build_range_predicates(df: DataFrame, column: str, count: int) -> list[Column]:
    """Build predicates that split ``df`` into at most ``count`` ascending ranges of ``column``."""
    fractions = [step / count for step in range(1, count + 1)]
    approx_quantiles = percentile_approx(
        column, fractions, accuracy=max(100, 10 * count)
    )
    # Collect the bounds as strings to avoid time zone conversion in Python.
    (bounds,) = df.agg(approx_quantiles.cast("array<string>")).first()
    data_type = df.schema[column].dataType
    split_points = [
        lit(bound).cast(data_type) for bound in dict.fromkeys((bounds or [])[:-1])
    ]
    is_above = [lit(True), *(col(column) > point for point in split_points), lit(False)]
    return [
        above_lower & ~above_upper for above_lower, above_upper in pairwise(is_above)
    ]
