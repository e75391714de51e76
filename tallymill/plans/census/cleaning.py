"""Census cleaning jobs that fill nulls either before or after deduplication.

The order matters when two rows differ only by a null versus a literal ``Unknown``: filling first
merges them, while deduplicating first keeps both.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallymill.errors import VerificationFailed
from tallymill.operators import cleaning, guards, profile
from tallymill.operators.reshape import union_with_label
from tallymill.plans.census.schema import (
    FIELDS,
    LABEL,
    RECORDS_TABLE,
    ROW_KEY,
    RULES,
    read_records,
)
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_with_inferred_schema, single_row_table


def clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the stored census records, filling nulls first; publish and return the clean table."""
    with publishing(spark, output_dir) as output:
        return write_clean(
            read_records(spark, data_dir, verify=True), ROW_KEY, output, strict
        )


def clean_dedupe_first(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the stored census records, deduplicating first; publish and return the clean table."""
    raw = read_records(spark, data_dir, verify=True)
    with publishing(spark, output_dir) as output:
        return write_clean_dedupe_first(raw, ROW_KEY, output, strict)


def readiness(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the data quality checks required for analysis on the ``raw`` and ``clean`` stages.

    The stored table must have exactly the expected columns. In ``strict`` mode, raise if a check
    still fails after cleaning.
    """
    stored = read_with_inferred_schema(spark, data_dir, RECORDS_TABLE)
    guards.require_exact_columns(stored, [*ROW_KEY, *FIELDS], RECORDS_TABLE)
    raw = read_records(spark, data_dir)
    clean_checks = cleaning.check_readiness(cleaning.clean(raw, RULES, ROW_KEY), RULES)
    if strict:
        clean_checks = materialize(clean_checks)
        _require_checks_pass(clean_checks)
    return union_with_label(
        {"raw": cleaning.check_readiness(raw, RULES), "clean": clean_checks}, "stage"
    )


def write_clean(
    raw: DataFrame, key: Sequence[str], output: Output, strict: bool
) -> DataFrame:
    """Trim, fill nulls, reject invalid rows and deduplicate, then write and validate ``clean``.

    Also writes ``rejected_rows``, ``missing_values``, ``row_counts`` and ``readiness``. In
    ``strict`` mode, raises on any rejected row. Raw counts are observed while writing the rejects.
    """
    guards.require_columns(raw, [*key, *FIELDS], "the census table")
    guards.require_non_empty(raw, "the census table")
    if strict:
        invalid_rows = cleaning.rejected_rows(raw, RULES)
        guards.require_no_violations(
            invalid_rows, "a census row cannot be cleaned", key
        )
    observation = Observation()
    rejected = cleaning.rejected_rows(
        raw.observe(observation, *profile.non_null_counts(FIELDS)), RULES
    )
    tables = {"clean": cleaning.clean(raw, RULES, key), "rejected_rows": rejected}
    cleaned = output.replace_all(tables)["clean"]
    guards.require_exact_columns(cleaned, [*key, *FIELDS, LABEL], "the clean table")
    reports = {
        "missing_values": _missing_values(observation.get, cleaned),
        "row_counts": _row_counts(observation.get, output),
        "readiness": cleaning.check_readiness_by_hash(cleaned, RULES),
    }
    _require_checks_pass(output.replace_all(reports)["readiness"])
    return cleaned


def write_clean_dedupe_first(
    raw: DataFrame, key: Sequence[str], output: Output, strict: bool
) -> DataFrame:
    """Trim, deduplicate, fill nulls, reject invalid rows; write ``clean`` with ``equal_after_fill``.

    Also writes ``rejected_rows``, ``missing_values`` and ``row_counts``, which includes
    ``remaining_duplicates``. In ``strict`` mode, raises on any rejected row or remaining duplicate.
    """
    guards.require_columns(raw, [*key, *FIELDS], "the census table")
    deduplicated = materialize(
        cleaning.deduplicate_keep_first(
            cleaning.trim_string_columns(raw, FIELDS), FIELDS, key
        )
    )
    written = output.replace_all(
        {
            "clean": cleaning.fill_and_flag_duplicates(deduplicated, RULES),
            "rejected_rows": cleaning.rejected_rows(deduplicated, RULES),
        }
    )
    cleaned = written["clean"]
    duplicates = cleaned.filter("equal_after_fill")
    if strict:
        guards.require_no_violations(
            written["rejected_rows"], "a census row cannot be cleaned", key
        )
        guards.require_no_violations(duplicates, "rows are equal after filling", key)
    remaining_duplicates = (
        profile.duplicate_summary(duplicates, FIELDS).select("surplus_rows").scalar()
    )
    raw_counts = raw.agg(*profile.non_null_counts(FIELDS)).first().asDict()
    counts = _row_counts(raw_counts, output).withColumn(
        "remaining_duplicates", remaining_duplicates
    )
    output.replace_all(
        {"missing_values": _missing_values(raw_counts, cleaned), "row_counts": counts}
    )
    return cleaned


def _require_checks_pass(checks: DataFrame) -> None:
    failed = checks.filter(~col("passed"))
    guards.require_no_violations(
        failed, "the clean table fails a check", ["check_name"], VerificationFailed
    )


def _missing_values(raw_counts: Mapping[str, int], cleaned: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in raw_counts)
    counts = single_row_table(cleaned.sparkSession, raw_counts, schema)
    summaries = {
        "raw": profile.missing_summary_from_counts(counts, FIELDS),
        "clean": profile.missing_summary(cleaned, FIELDS),
    }
    return union_with_label(summaries, "stage")


def _row_counts(raw_counts: Mapping[str, int], output: Output) -> DataFrame:
    """Return a single-row breakdown of ``loaded_rows`` into rejected, duplicate and clean rows."""
    table_names = ("rejected_rows", "clean")
    labelled = union_with_label(
        {name: output.read(name).select() for name in table_names}, "table"
    )
    rejected_count, clean_count = (
        count_if(col("table") == name) for name in table_names
    )
    loaded_count = lit(raw_counts["total_rows"]).cast("bigint")
    return labelled.agg(
        loaded_count.alias("loaded_rows"),
        rejected_count.alias("rejected_rows"),
        (loaded_count - rejected_count - clean_count).alias("duplicate_rows"),
        clean_count.alias("clean_rows"),
    )
