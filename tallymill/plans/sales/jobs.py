"""Sales jobs. Each publishes its output atomically, overwriting the previous run."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    nullifzero,
    when,
)

from tallymill.errors import VerificationFailed
from tallymill.functions.logic import first_matching_label
from tallymill.operators.guards import require_no_violations
from tallymill.operators.joins import join_to_parent
from tallymill.operators.reconcile import find_mismatches
from tallymill.operators.reshape import aggregate_to_rows, union_with_label
from tallymill.operators.sizing import measured
from tallymill.plans.sales import figures, records
from tallymill.plans.sales.reports import all_sales
from tallymill.session import run_concurrently
from tallymill.sources.deliveries import read_json_arrays
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import literal_table, read_csv, write_csv, write_json

logger = logging.getLogger(__name__)

VALID_CSV_SCHEMA = "month string, region string, amount double, category string"
SUMMARY_SCHEMA = "section string, name string, month string, value double"
_SUMMARY_KEY = ["section", "name", "month"]


def load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load stored records, all-or-nothing per source file; return each file's status."""
    with publishing(spark, output_dir) as output:
        _load_valid_files(records.read_records(spark, data_dir, verify=True), output)
    return output.read("file_status")


def load_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    expected_files: Sequence[str] = (),
) -> DataFrame:
    """Load a folder of JSON array files, all-or-nothing per file; return each file's status.

    Missing, unreadable, undecodable and non-array files are reported without blocking the others.
    """
    with publishing(spark, output_dir) as output:
        arrays = read_json_arrays(spark, folder, expected_files)
        _write_unreadable(arrays.files, output)
        _load_valid_files(records.elements_to_records(arrays.elements), output)
        zero_record_files_df = arrays.files.filter(col("records") == 0).select(
            "source_file",
            "records",
            coalesce("problem", lit("ok")).alias("status"),
            lit(None).cast("bigint").alias("first_bad_position"),
        )
        output.append("file_status", zero_record_files_df)
    return output.read("file_status")


def load_arrays(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    strict: bool = False,
    expected_files: Sequence[str] = (),
) -> DataFrame:
    """Load JSON arrays of any size record by record; return each written record's ``outcome``.

    Well-formed records go to ``sales`` and the rest to ``rejected_records``, both with their
    source file and ``position`` in it. Missing, unreadable, undecodable, malformed and non-array
    files are skipped, with the reason recorded in ``file_status``. If ``strict`` is set, any such
    file or malformed record fails the job.
    """
    key_cols = ["source_file", "position"]
    value_cols = ["region", "category", "month", "amount"]
    with publishing(spark, output_dir) as output:
        arrays = read_json_arrays(spark, folder, expected_files)
        files_df = arrays.files.withColumnRenamed("problem", "status").fillna(
            "ok", ["status"]
        )
        rejected_files_df = output.replace("file_status", files_df).filter(
            col("status") != "ok"
        )
        if strict:
            require_no_violations(
                rejected_files_df, "a sales file cannot be read", ["source_file"]
            )
        raw = arrays.elements.withColumn("record_no", col("place") + 1)
        checked_df = records.check_structure(raw).withColumnRenamed(
            "record_no", "position"
        )
        is_well_formed = isnull("error")
        body = when(~is_well_formed, col("body")).alias("body")
        output.replace_routed(
            checked_df.select(*key_cols, *value_cols, "error", "fields", body),
            when(is_well_formed, "sales").otherwise("rejected_records"),
            {
                "sales": [*key_cols, *value_cols],
                "rejected_records": [*key_cols, "error", "fields", "body"],
            },
        )
        rejected_df = output.read("rejected_records").select(
            *key_cols, col("error").alias("outcome")
        )
        if strict:
            require_no_violations(
                rejected_df, "a sales record has a wrong structure", key_cols
            )
    accepted_df = output.read("sales").select(
        *key_cols, lit("accepted").alias("outcome"), *value_cols
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def month_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the totals per month and category as rows and as a map per month; return the rows."""
    with publishing(spark, output_dir) as output:
        totals_df = figures.month_category_totals(all_sales(spark, data_dir))
        written_df = output.replace("month_category_totals", totals_df)
        output.replace("category_totals_by_month", figures.nest_by_month(written_df))
    return written_df


def summarise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write all summaries for the stored sales records. See ``summarise_records``."""
    raw = records.read_records(spark, data_dir, verify=True)
    with publishing(spark, output_dir) as output:
        return summarise_records(raw, output, strict, expected)


def summarise_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    strict: bool = False,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write all summaries for a folder of JSON array files, quarantining unreadable files."""
    with publishing(spark, output_dir) as output:
        arrays = read_json_arrays(spark, folder)
        unreadable_df = _write_unreadable(arrays.files, output)
        if strict:
            require_no_violations(
                unreadable_df, "a sales file cannot be read", ["source_file"]
            )
        raw = records.elements_to_records(arrays.elements)
        return summarise_records(raw, output, strict, expected)


def summarise_records(
    raw: DataFrame,
    output: Output,
    strict: bool = False,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write each sales summary as a table; return their union as ``(section, name, month, value)``.

    Malformed records are quarantined first, or fail the job if ``strict`` is set. If ``expected``
    is given, the sections it contains must match the results or nothing is published.
    """
    checked_df = materialize(records.check_structure(raw).drop("body"))
    if strict:
        errors_df = records.locate_structure_errors(checked_df, checked_df)
        require_no_violations(
            errors_df, "a sales record has a wrong structure", ["record_no"]
        )
    sales_df = records.well_formed_sales(checked_df)
    tables = output.replace_all(
        {
            "rejected_records": lambda: records.locate_structure_errors(
                checked_df, checked_df
            ),
            "region_totals": lambda: figures.large_sale_totals(sales_df),
            "region_ranking": lambda: figures.region_ranking(sales_df),
            "category_totals": lambda: figures.aggregate_totals(sales_df, "category"),
            "month_category_totals": lambda: figures.aggregate_totals(
                sales_df, "month", "category"
            ),
            "top_amounts": lambda: figures.get_top_sales(sales_df),
            "record_counts": lambda: _record_counts(checked_df),
        }
    )
    summary_df = _union_summaries(tables)
    if expected is not None:
        actual_df = summary_df.join(
            expected.select("section").distinct(), "section", "left_semi"
        )
        mismatches_df = find_mismatches(
            actual_df, expected.fillna("", ["month"]), _SUMMARY_KEY, "value"
        )
        require_no_violations(
            mismatches_df,
            "a figure is not as expected",
            _SUMMARY_KEY,
            VerificationFailed,
        )
    return summary_df


def validate_and_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid records as CSV and rejected records as JSON; read back and return the CSV.

    Invalid records do not fail the job, but a row count mismatch on reading the CSV back does. The
    ``valid_sales`` and ``validation_errors`` directories are overwritten on each run.
    """
    raw = records.read_records(spark, data_dir, verify=True)
    with publishing(spark, output_dir) as output:
        valid_count, rejected_count = _export(
            materialize(records.validate(raw)), output
        ).first()
        logger.info(
            "%d sales records are valid, %d rejected", valid_count, rejected_count
        )
        if (actual_count := read_valid_sales(output).count()) != valid_count:
            raise VerificationFailed(
                f"{valid_count} sales were written, but {actual_count} came back"
            )
    return read_valid_sales(output)


def read_valid_sales(output: Output) -> DataFrame:
    """Read the CSV from ``validate_and_export``; if missing, log an error and return no rows."""
    try:
        (csv_dir,) = output.paths("valid_sales")
        return read_csv(output.spark, csv_dir, VALID_CSV_SCHEMA)
    except FileNotFoundError as exc:
        logger.error("the CSV of valid sales is missing: %s", exc)
        return literal_table(output.spark, [], VALID_CSV_SCHEMA)


def _export(validated_df: DataFrame, output: Output) -> DataFrame:
    """Write the CSV and JSON exports and the ``validation_counts`` table; return the counts."""
    valid_df = records.valid_sales(validated_df).select(
        "month", "region", "amount", nullif("category", lit("")).alias("category")
    )
    rejected_df = records.rejections(validated_df).toDF("row", "error")
    counts_df = validated_df.agg(
        count_if("is_valid").alias("valid"),
        count_if(~col("is_valid")).alias("rejected"),
    )
    steps = {
        "csv": lambda: write_csv(valid_df, output.fixed_export_path("valid_sales")),
        "json": lambda: write_json(
            rejected_df, output.fixed_export_path("validation_errors")
        ),
        "counts": lambda: output.replace("validation_counts", counts_df),
    }
    return run_concurrently(output.spark, steps)["counts"]


def _write_unreadable(files_df: DataFrame, output: Output) -> DataFrame:
    return output.replace(
        "unreadable_files", files_df.filter(isnotnull("problem")).drop("records")
    )


def _load_valid_files(raw: DataFrame, output: Output) -> None:
    columns = [*records.SALE_COLUMNS, "source_file", "error"]
    checked_df = materialize(records.check_structure(raw).select(columns))
    status_df = output.replace("file_status", _file_status(checked_df))
    rejected_files_df = status_df.filter(col("status") != "ok")
    accepted_df = join_to_parent(
        checked_df.drop("error"), rejected_files_df, ["source_file"], "left_anti"
    )
    output.replace("sales", accepted_df)


def _file_status(checked_df: DataFrame) -> DataFrame:
    """Compute each file's status. Invalid JSON takes precedence as it masks all the file's records.

    ``first_bad_position`` counts records up to and including the failing one, which avoids a sort.
    """
    error = col("error")
    record_no = col("record_no")
    first_errors_df = (
        checked_df.filter(error.isNotNull())
        .groupBy("source_file")
        .agg(
            F.min(when(error == "bad_json", record_no)).alias("bad_json"),
            F.min(record_no).alias("bad_record"),
        )
    )
    status_conditions = {name: isnotnull(name) for name in ("bad_json", "bad_record")}
    first_bad_position = count_if(record_no <= coalesce(*status_conditions))
    return (
        join_to_parent(checked_df, measured(first_errors_df), ["source_file"], "left")
        .groupBy(
            "source_file",
            first_matching_label(status_conditions, otherwise="ok").alias("status"),
        )
        .agg(
            count("*").alias("records"),
            nullifzero(first_bad_position).alias("first_bad_position"),
        )
        .select("source_file", "records", "status", "first_bad_position")
    )


def _record_counts(checked_df: DataFrame) -> DataFrame:
    is_accepted = isnull("error")
    conditions = {
        "accepted": is_accepted,
        "rejected": ~is_accepted,
        f"above_{records.HIGH_VALUE_THRESHOLD}": is_accepted
        & (col("amount") > records.HIGH_VALUE_THRESHOLD),
    }
    counts = (
        {"name": name, "records": count_if(condition)}
        for name, condition in conditions.items()
    )
    return aggregate_to_rows(checked_df, counts)


def _union_summaries(tables: dict[str, DataFrame]) -> DataFrame:
    def build_section(
        table: str, name_col: str, value_col: str, month: Column | None = None
    ) -> DataFrame:
        return tables[table].select(
            col(name_col).cast("string").alias("name"),
            (lit("") if month is None else month).alias("month"),
            col(value_col).cast("double").alias("value"),
        )

    monthly_df = build_section(
        "month_category_totals", "category", "total_amount", col("month")
    )
    sections = {
        "region_total": build_section("region_totals", "region", "total_amount"),
        "region_count": build_section("region_ranking", "region", "sale_count"),
        "category_count": build_section("category_totals", "category", "sale_count"),
        "month_category_total": monthly_df,
        "top_amount": build_section("top_amounts", "record_no", "amount"),
        "records": build_section("record_counts", "name", "records"),
    }
    return union_with_label(sections, "section")
