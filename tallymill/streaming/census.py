"""Structured Streaming jobs for incoming census files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.logic import any_of, first_matching_label
from tallymill.operators import cleaning, delimited, manifests
from tallymill.operators.delimited import LINE_KEY
from tallymill.operators.joins import anti_join
from tallymill.operators.reshape import union_with_label
from tallymill.operators.sizing import repartition_across_cores
from tallymill.plans.census import income, training
from tallymill.plans.census.schema import (
    FIELDS,
    FILES_SCHEMA,
    LAYOUT,
    RULES,
    read_files,
)
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.streaming.runner import publish_batches, read_inbox, replay


def start_ingest(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Verify, parse and clean each file, then append new rows to ``clean``.

    Rows are deduplicated against the output table rather than streaming state, so duplicates are
    dropped however late they arrive. Invalid input goes to ``refused_files``, ``malformed_lines``
    and ``rejected_rows``.
    """

    def ingest_batch(files_df: DataFrame, output: Output) -> None:
        verified_df = materialize(
            manifests.verify_files(
                repartition_across_cores(files_df, "file_name"), LAYOUT
            )
        )
        is_valid_file = col("status") == manifests.OK
        lines_df = delimited.split_lines(verified_df.filter(is_valid_file))
        is_rejected = any_of(RULES.faults().values())
        parsed_df = materialize(
            delimited.parse_lines(lines_df, LAYOUT, keep_line=is_rejected)
        )
        well_formed_df = parsed_df.filter(isnull("reason")).select(
            *LINE_KEY, *FIELDS, "line"
        )
        new_rows_df = (
            _fill_nulls(cleaning.filter_valid_rows(well_formed_df, RULES))
            .select(FIELDS)
            .distinct()
        )
        if "clean" in output:
            new_rows_df = anti_join(new_rows_df, output.read("clean"), FIELDS)
        output.append_all(
            {
                "clean": cleaning.with_binary_label(new_rows_df, RULES),
                "refused_files": verified_df.filter(~is_valid_file).drop("content"),
                "malformed_lines": delimited.select_malformed(parsed_df, LAYOUT),
                "rejected_rows": cleaning.rejected_rows(well_formed_df, RULES),
            }
        )

    return publish_batches(
        read_inbox(spark, inbox, FILES_SCHEMA), output_dir, ingest_batch, interval
    )


def read_quarantine(output: Output) -> DataFrame:
    """Return the files, lines and rows quarantined by ``start_ingest``.

    The columns are ``(file_name, line_no, kind, reason, line)``. A rejected file appears as a
    single row with line number 0 and a null line.
    """
    is_missing_value = col("reason").startswith("required")
    rejection_reason = first_matching_label(
        {"missing_value": is_missing_value}, otherwise="unexpected_label"
    )
    file_level_columns = {
        "line_no": lit(0).cast("bigint"),
        "reason": col("status"),
        "line": lit(None).cast("string"),
    }
    dfs_by_kind = {
        "refused_file": output.read("refused_files").withColumns(file_level_columns),
        "malformed_line": output.read("malformed_lines"),
        "rejected_row": output.read("rejected_rows").withColumn(
            "reason", rejection_reason
        ),
    }
    projected_dfs = {
        kind: df.select(*LINE_KEY, "reason", "line") for kind, df in dfs_by_kind.items()
    }
    return union_with_label(projected_dfs, "kind").select(
        *LINE_KEY, "kind", "reason", "line"
    )


def start_scoring(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    model_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every well-formed line and append to ``predictions``, skipping manifest validation.

    The first run snapshots the model published in ``model_dir``, so restarts use the same model
    even if it has since been retrained.
    """
    if training.MODEL not in Output(spark, output_dir):
        with publishing(spark, output_dir) as stream_output:
            training.load_model(spark, model_dir).save(
                stream_output.export_path(training.MODEL)
            )
    model = training.load_model(spark, output_dir)

    def score_batch(files_df: DataFrame, output: Output) -> None:
        parsed_df = delimited.parse_lines(delimited.split_lines(files_df), LAYOUT)
        scored_df = model.predict(
            _fill_nulls(delimited.select_well_formed(parsed_df, LAYOUT))
        )
        output.append(
            "predictions", scored_df.select(*LINE_KEY, "probability", "prediction")
        )

    return publish_batches(
        read_inbox(spark, inbox, FILES_SCHEMA), output_dir, score_batch, interval
    )


def replay_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored files in arrival order and return the clean table."""
    return replay(read_files(spark, data_dir), "received_at", start_ingest).read(
        "clean"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored files in arrival order and return the quarantined files and lines."""
    return read_quarantine(
        replay(read_files(spark, data_dir), "received_at", start_ingest)
    )


def replay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored respondents, replay the stored files and return the predictions."""
    model_dir = scratch_folder(spark, "model")
    income.load_or_train_model(spark, data_dir, model_dir)
    start_query = partial(start_scoring, model_dir=model_dir)
    return replay(read_files(spark, data_dir), "received_at", start_query).read(
        "predictions"
    )


def _fill_nulls(loaded: DataFrame) -> DataFrame:
    # String values were already trimmed during parsing.
    return loaded.fillna(dict(RULES.fills))
