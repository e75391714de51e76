"""Full and basic census analysis pipelines, from input files to a saved classifier.

The files are parsed and cleaned once. All report tables, chart data and the model are then
computed from the persisted clean table and published together.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, isnotnull, when, zeroifnull

from tallymill.operators import delimited, manifests, profile
from tallymill.operators.cleaning import with_binary_label
from tallymill.operators.delimited import LINE_KEY
from tallymill.operators.guards import require_no_violations
from tallymill.operators.joins import join_to_parent
from tallymill.operators.sizing import repartition_across_cores
from tallymill.plans.census import cleaning, figures, training
from tallymill.plans.census.schema import (
    HIGH_INCOME,
    LAYOUT,
    LOW_INCOME,
    RULES,
    read_files,
)
from tallymill.session import run_concurrently
from tallymill.sources.deliveries import read_digests, read_text_files
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import single_row_table

Reports = Mapping[str, Callable[[DataFrame], DataFrame]]

_COMMON_REPORTS: Reports = {
    "numeric_summary": figures.numeric_summary,
    "correlation_matrix": figures.correlation_matrix,
    "correlation_ranking": figures.correlation_ranking,
    "class_distribution": figures.class_distribution,
    "age_histogram": figures.age_histogram,
    "age_curve": figures.age_curve,
}
FULL_REPORTS: Reports = {
    **_COMMON_REPORTS,
    "hours_test": figures.hours_test,
    "effect_sizes": figures.effect_sizes,
    "categorical_summary": figures.categorical_summary,
    "class_means": figures.class_means,
    "box_statistics": figures.box_statistics,
    "education_histogram": figures.education_histogram,
    "workclass_rates": figures.workclass_rates,
}
BASIC_REPORTS: Reports = {
    **_COMMON_REPORTS,
    "hours_test": partial(figures.hours_test, allow_constant=True),
    "frequencies": figures.frequencies,
    "education_rates": figures.education_rates,
}

_FULL_SUMMARY_SCHEMA = """
    files_used bigint, files_refused bigint, loaded_rows bigint, missing_cells bigint,
    rejected_rows bigint, duplicate_rows bigint, clean_rows bigint, high_income_percent double,
    strongest_feature string, hours_t double, hours_d double,
    test_rows bigint, accuracy double, f1 double, roc_auc double
"""
_BASIC_SUMMARY_SCHEMA = """
    loaded_rows bigint, missing_cells bigint, duplicate_rows bigint, rejected_rows bigint,
    clean_rows bigint, remaining_duplicates bigint, top_education string,
    top_education_percent double, mean_age_low double, mean_age_high double, hours_t double,
    test_rows bigint, accuracy double, f1 double
"""


def full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Verify, load, clean and analyse the stored census files, and train the classifier."""
    files = repartition_across_cores(
        read_files(spark, data_dir, verify=True), "file_name"
    )
    with publishing(spark, output_dir) as output:
        return analyse_verified_files(files, output, strict)


def run_full_analysis(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """The full analysis of a folder of census files, each with a ``NAME.manifest.json``."""
    with publishing(spark, output_dir) as output:
        parsed = _parse(read_text_files(spark, folder).lines)
        counts = parsed.groupBy("file_name").count()
        files = read_digests(spark, folder).join(counts, "file_name", "left")
        row_count = when(isnotnull("actual_size"), zeroifnull("count"))
        verified = manifests.verify_files(
            files.withColumn("actual_rows", row_count), LAYOUT
        )
        accepted_files = _write_verification_results(verified, output, strict).filter(
            _is_accepted()
        )
        return _analyse_accepted_lines(
            join_to_parent(parsed, accepted_files, ["file_name"], "left_semi"),
            output,
            strict,
        )


def basic_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the basic analysis on the stored census files, ignoring their manifests."""
    lines = delimited.split_lines(read_files(spark, data_dir, verify=True))
    with publishing(spark, output_dir) as output:
        return analyse_lines(lines, output)


def run_basic_analysis(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Run the basic analysis on a folder of UTF-8 census files of any size."""
    with publishing(spark, output_dir) as output:
        text_files = read_text_files(spark, folder)
        output.replace("unreadable_files", text_files.unreadable)
        return analyse_lines(text_files.lines, output)


def analyse_verified_files(
    files: DataFrame, output: Output, strict: bool = False
) -> DataFrame:
    """Analyse the files that match their manifests and return the single-row ``summary``.

    Nulls are filled before deduplication. Rejected files, malformed lines and rejected rows are
    quarantined, or fail the job in ``strict`` mode. ``hours_t`` is high income minus low income.
    """
    verified = materialize(manifests.verify_files(files, LAYOUT))
    _write_verification_results(verified.drop("content"), output, strict)
    return _analyse_accepted_lines(
        _parse(delimited.split_lines(verified.filter(_is_accepted()))), output, strict
    )


def _analyse_accepted_lines(
    parsed: DataFrame, output: Output, strict: bool
) -> DataFrame:
    file_status = output.read("file_status")
    is_accepted = _is_accepted()
    loaded = _load_and_quarantine(parsed, output)
    if strict:
        require_no_violations(
            output.read("malformed_lines"), "a line is malformed", LINE_KEY
        )
    clean = cleaning.write_clean(loaded, LINE_KEY, output, strict)
    metadata = {
        "files_hash": profile.fingerprint(
            file_status.filter(is_accepted), ["actual_sha256"]
        )
    }
    metrics = _write_reports_and_model(clean, FULL_REPORTS, output, metadata)

    high_income_percent = 100 * col("n_high") / (col("n_low") + col("n_high"))
    summary_parts = [
        file_status.agg(
            count_if(is_accepted).alias("files_used"),
            count_if(~is_accepted).alias("files_refused"),
        ),
        output.read("hours_test").select(
            high_income_percent.alias("high_income_percent"),
            col("t_statistic").alias("hours_t"),
        ),
        output.read("effect_sizes")
        .filter(col("feature") == "hours_per_week")
        .select(col("cohens_d").alias("hours_d")),
        output.read("correlation_ranking")
        .filter("is_strongest")
        .select(col("feature").alias("strongest_feature")),
    ]
    return _write_summary(summary_parts, metrics, _FULL_SUMMARY_SCHEMA, output)


def analyse_lines(lines: DataFrame, output: Output) -> DataFrame:
    """Analyse census lines without manifests and return the single-row ``summary``.

    Rows are deduplicated before nulls are filled. ``hours_t`` is low income minus high income.
    """
    loaded = _load_and_quarantine(_parse(lines), output)
    deduplicated = cleaning.write_clean_dedupe_first(
        loaded, LINE_KEY, output, strict=False
    )
    clean = with_binary_label(deduplicated, RULES)
    metrics = _write_reports_and_model(clean, BASIC_REPORTS, output)

    income, age = col("income"), col("age")
    summary_parts = [
        clean.agg(
            avg(when(income == LOW_INCOME, age)).alias("mean_age_low"),
            avg(when(income == HIGH_INCOME, age)).alias("mean_age_high"),
        ),
        output.read("hours_test").select((-col("t_statistic")).alias("hours_t")),
        output.read("education_rates")
        .filter("is_highest")
        .select(
            col("education").alias("top_education"),
            col("high_income_percent").alias("top_education_percent"),
        ),
    ]
    return _write_summary(summary_parts, metrics, _BASIC_SUMMARY_SCHEMA, output)


def _is_accepted() -> Column:
    return col("status") == manifests.OK


def _write_verification_results(
    verified: DataFrame, output: Output, strict: bool
) -> DataFrame:
    file_status = output.replace("file_status", verified)
    if strict:
        require_no_violations(
            file_status.filter(~_is_accepted()),
            "a file contradicts its manifest",
            ["file_name"],
        )
    return file_status


def _parse(lines: DataFrame) -> DataFrame:
    return materialize(delimited.parse_lines(lines, LAYOUT))


def _load_and_quarantine(parsed: DataFrame, output: Output) -> DataFrame:
    """Quarantine the malformed lines, and return the typed rows."""
    output.replace("malformed_lines", delimited.select_malformed(parsed, LAYOUT))
    return delimited.select_well_formed(parsed, LAYOUT)


def _write_reports_and_model(
    clean: DataFrame,
    reports: Reports,
    output: Output,
    metadata: Mapping[str, str] | None = None,
) -> dict[str, object]:
    tables = {name: partial(report, clean) for name, report in reports.items()}
    tasks = {
        "reports": lambda: output.replace_all(tables),
        "model": lambda: training.write_model(clean, LINE_KEY, output, metadata),
    }
    return run_concurrently(output.spark, tasks)["model"]


def _write_summary(
    summary_parts: list[DataFrame],
    metrics: dict[str, object],
    schema: str,
    output: Output,
) -> DataFrame:
    """Write the single-row ``summary_parts``, cleaning counts and model metrics as one row."""
    missing_cells = (
        output.read("missing_values")
        .filter((col("stage") == "raw") & (col("column_name") == profile.ALL_COLUMNS))
        .select(col("missing_count").alias("missing_cells"))
    )
    record = dict(metrics)
    for part in [output.read("row_counts"), missing_cells, *summary_parts]:
        record |= part.first().asDict()
    return output.replace("summary", single_row_table(output.spark, record, schema))
