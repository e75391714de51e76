"""Validation and ingestion of census input files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from tallymill.functions.text import split_and_trim
from tallymill.operators import delimited, manifests
from tallymill.operators.delimited import LINE_KEY, MALFORMED_COLUMNS
from tallymill.operators.guards import require_no_violations
from tallymill.operators.reconcile import reconcile
from tallymill.operators.reshape import with_columns_once
from tallymill.operators.sizing import repartition_across_cores
from tallymill.plans.census.schema import FIELDS, LAYOUT, read_files
from tallymill.sources.deliveries import (
    inspect_text_files,
    read_digests,
    read_lines,
    read_text_files,
)
from tallymill.sources.outputs import Output, publishing


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manifest is a JSON object with the four required keys and return their values."""
    return manifests.read_manifests(read_files(spark, data_dir))


def file_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's byte size and SHA-256 against its manifest."""
    return manifests.check_integrity(read_files(spark, data_dir))


def check_folder_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each file ``NAME`` of a folder has the size and hash in ``NAME.manifest.json``."""
    return manifests.check_integrity(read_digests(spark, folder))


def shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's rows and columns against its manifest."""
    return manifests.check_shape(
        repartition_across_cores(read_files(spark, data_dir), "file_name"), LAYOUT
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail to parse, with the reason and the invalid fields."""
    return delimited.find_malformed(
        delimited.split_lines(read_files(spark, data_dir)), LAYOUT
    )


def load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the well-formed lines of all files as a typed table, and quarantine the others."""
    lines = delimited.split_lines(read_files(spark, data_dir, verify=True))
    with publishing(spark, output_dir) as output:
        return _write_lines(lines, output)


def load_csv_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write a folder's UTF-8 files of any size as a typed table, and quarantine malformed lines.

    Lines with invalid UTF-8 are also quarantined. Read failures are listed in ``unreadable_files``.
    """
    with publishing(spark, output_dir) as output:
        text_files = read_text_files(spark, folder)
        output.replace("unreadable_files", text_files.unreadable)
        return _write_lines(text_files.lines, output)


def load_deliveries(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    strict: bool = False,
    expected_files: Sequence[str] = (),
) -> DataFrame:
    """Recursively load a folder's UTF-8 files, regardless of name, and report each file's status.

    Writes typed rows to ``loaded`` and other lines to ``malformed_lines``. Files that are
    ``undecodable``, ``unreadable`` or ``missing`` are skipped and listed in ``refused_files``, or
    fail the job in ``strict`` mode. Returns ``deliveries``, with the size, hash, status, first
    undecodable line, and loaded and malformed line counts for each relative path.
    """
    with publishing(spark, output_dir) as output:
        inspected = inspect_text_files(spark, folder, expected_files)
        text_files = read_lines(inspected.filter(isnull("problem")), folder)
        read_failures = text_files.unreadable.withColumnRenamed("detail", "lost")
        status = when(isnotnull("lost"), "unreadable").otherwise(col("problem"))
        file_status = inspected.join(read_failures, "file_name", "left").select(
            "file_name",
            col("size").alias("size_bytes"),
            "sha256",
            coalesce(status, lit("loaded")).alias("status"),
            "first_bad_line",
            coalesce("detail", "lost").alias("detail"),
        )
        rejected_files = output.replace(
            "refused_files", file_status.filter(col("status") != "loaded")
        )
        if strict:
            require_no_violations(
                rejected_files, "a census file cannot be read", ["file_name"]
            )
        _write_lines(text_files.lines, output)
        return output.replace(
            "deliveries", _with_written_lines(file_status.drop("detail"), output)
        )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile null, row and duplicate counts between two common ways of parsing the same files.

    Load A trims before matching the null token and drops all-null rows. Load B matches the token
    as exactly a space and a question mark, trims afterwards, and drops rows with a null age.
    The results differ for files that have no space after their commas.
    """
    lines = delimited.split_lines(read_files(spark, data_dir), line_end="\r?\n")
    lines = lines.filter(array_size(split("line", ",")) == len(FIELDS))
    early_trim_rows = delimited.split_fields(lines, LAYOUT).select(FIELDS)
    return reconcile(early_trim_rows, _load_with_late_trim(lines))


def _load_with_late_trim(lines: DataFrame) -> DataFrame:
    line = col("line")
    null_tokens = ("", f" {LAYOUT.null_token}")
    tokenized = with_columns_once(
        lines, {"sent": split(line, ","), "trimmed": split_and_trim(line)}
    )
    fields = [
        when(~get("sent", index).isin(*null_tokens), get("trimmed", index)).alias(name)
        for index, name in enumerate(FIELDS)
    ]
    return tokenized.select(fields).filter(isnotnull("age"))


def _write_lines(lines: DataFrame, output: Output) -> DataFrame:
    parsed = delimited.with_bad_fields(delimited.parse_lines(lines, LAYOUT), LAYOUT)
    target_table = when(isnull("reason"), "loaded").otherwise("malformed_lines")
    columns_by_table = {
        "loaded": [*LINE_KEY, *FIELDS],
        "malformed_lines": MALFORMED_COLUMNS,
    }
    output.replace_routed(parsed, target_table, columns_by_table)
    return output.read("loaded")


def _with_written_lines(files: DataFrame, output: Output) -> DataFrame:
    for table, count_column in {
        "loaded": "loaded_rows",
        "malformed_lines": "malformed_lines",
    }.items():
        counts = (
            output.read(table).groupBy("file_name").agg(count("*").alias(count_column))
        )
        files = files.join(counts, "file_name", "left").fillna(0, [count_column])
    return files
