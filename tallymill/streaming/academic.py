"""Streaming jobs that merge incoming inserts into the academic tables.

Inserts are expected to arrive in ``seq`` order: the tables are insert-only, so only the first
valid row received for each key is inserted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.inserts import HELD, INSERTED, REJECTED, SKIPPED
from tallymill.operators.merge import (
    count_outcomes,
    build_merge_audit,
    merge_inserts,
    get_or_create_working_copies,
)
from tallymill.plans.academic import schema
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.scratch import materialize
from tallymill.streaming.runner import publish_batches, read_inbox, replay

HELD_INSERTS = "held_inserts"
BATCH_COUNTS = "batch_counts"

_FINAL_OUTCOMES = [INSERTED, SKIPPED, REJECTED]


def start_enrollment_merge(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    data_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming enrollments into a copy of the table in ``data_dir``.

    Parent tables are re-read from ``data_dir`` for each micro-batch. Invalid rows are written to
    ``rejected_inserts``.
    """
    target = schema.ENROLLMENTS_TARGET

    def merge_batch(batch_df: DataFrame, output: Output) -> None:
        required_tables = [target.table, *schema.get_parent_tables(target)]
        source_tables = schema.read_tables(output.spark, data_dir, required_tables)
        tables = get_or_create_working_copies(output, source_tables, [target.name])
        merge_inserts(batch_df, [target], tables, output)

    stream_df = read_inbox(spark, inbox, schema.INSERTS_SCHEMA)
    return publish_batches(stream_df, output_dir, merge_batch, interval)


def start_load(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    data_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming inserts into copies of all the tables in ``data_dir``, assigning new IDs.

    A row whose only error is a missing parent that could still arrive is stored in ``held_inserts``
    and retried in every micro-batch. ``batch_counts`` records each batch's final outcome counts.
    """

    def merge_batch(batch_df: DataFrame, output: Output) -> None:
        if HELD_INSERTS in output:
            batch_df = batch_df.unionByName(output.read(HELD_INSERTS).drop("reason"))
        else:
            source_tables = schema.read_tables(
                output.spark, data_dir, schema.TABLES, verify=True
            )
            get_or_create_working_copies(output, source_tables, source_tables)
        _merge_all(materialize(batch_df), output, hold_orphans=True)

    stream_df = read_inbox(spark, inbox, schema.INSERTS_SCHEMA)
    return publish_batches(stream_df, output_dir, merge_batch, interval)


def release_held_inserts(spark: SparkSession, output_dir: str) -> None:
    """Process a stopped stream's held rows as a batch load would, without waiting for parents.

    An offering whose classroom never arrived is inserted without one; other orphans are rejected.
    """
    with publishing(spark, output_dir) as output:
        _merge_all(output.read(HELD_INSERTS).drop("reason"), output, hold_orphans=False)


def replay_enrollment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored inserts in ``seq`` order and return the newly inserted enrollments."""
    start_query = partial(start_enrollment_merge, data_dir=data_dir)
    output = replay(schema.read_inserts(spark, data_dir), "seq", start_query)
    _base_path, *appended_paths = output.paths("enrollments")
    return spark.read.schema(schema.ENROLLMENTS.schema).parquet(*appended_paths)


def replay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored inserts in ``seq`` order, release held rows, and return a per-table audit.

    ``held_to_the_end`` is the number of counted rows that were still held when the input ended.
    """
    start_query = partial(start_load, data_dir=data_dir)
    stream_output = replay(schema.read_inserts(spark, data_dir), "seq", start_query)
    held_counts = stream_output.read(HELD_INSERTS).select(
        col("target").alias("table_name"), lit(1).alias("held_to_the_end")
    )
    release_held_inserts(spark, stream_output.root)
    final_output = Output(spark, stream_output.root)
    counts = [final_output.read(BATCH_COUNTS), held_counts]
    return build_merge_audit(
        schema.read_tables(spark, data_dir, schema.TABLES), counts, final_output
    )


def _merge_all(inserts: DataFrame, output: Output, hold_orphans: bool) -> None:
    tables = {table.name: output.read(table.name) for table in schema.TABLES}
    merge_result = merge_inserts(
        inserts, schema.TARGETS, tables, output, hold_orphans=hold_orphans, resumed=True
    )
    tasks = {
        "held": lambda: output.replace(
            HELD_INSERTS, merge_result.with_outcome(inserts, HELD)
        ),
        "counts": lambda: output.append(
            BATCH_COUNTS, count_outcomes(merge_result.verdicts, _FINAL_OUTCOMES)
        ),
    }
    run_concurrently(output.spark, tasks)
