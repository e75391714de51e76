"""Tests for census job outputs and input validation, using synthetic respondents."""

import json
from pathlib import Path

import pytest

from tallymill.errors import RuleViolation, SchemaMismatch, VerificationFailed
from tallymill.operators.cleaning import clean
from tallymill.plans.census import analysis, cleaning, files, schema
from tallymill.sources.outputs import Output
from tests.support import (
    assert_matches_spec,
    collect_by_key,
    collect_sorted_rows,
    write_table,
)


def make_respondent(**overrides):
    return (
        dict.fromkeys(schema.NUMERIC_FIELDS, 1)
        | dict.fromkeys(schema.TEXT_FIELDS, "<=50K")
        | overrides
    )


def write_records(spark, data_dir, rows, schema_ddl=schema.RECORDS_SCHEMA):
    records = [row | {"row_no": row_no} for row_no, row in enumerate(rows, start=1)]
    return write_table(spark, data_dir, "census_records", schema_ddl, records)


@pytest.fixture
def twins_dir(spark, tmp_path):
    rows = [
        make_respondent(occupation=None),
        make_respondent(occupation="Unknown"),
        make_respondent(occupation=" Unknown"),
        make_respondent(income=">50K"),
    ]
    return write_records(spark, tmp_path / "twins", rows)


@pytest.fixture(scope="module")
def messy_folder(spark, messy_dir, tmp_path_factory):
    """Write the messy dataset's raw files and manifests to a temporary directory."""
    input_dir = tmp_path_factory.mktemp("deliveries")
    for name, _, content, manifest in schema.read_files(spark, messy_dir).collect():
        for file_name, text in {
            name: content,
            f"{name}.manifest.json": manifest,
        }.items():
            if text is not None:
                (input_dir / file_name).write_bytes(text.encode())
    return str(input_dir)


class TestCleaning:
    def test_result_depends_on_order_of_null_filling_and_deduplication(
        self, spark, twins_dir, tmp_path
    ):
        assert collect_sorted_rows(
            cleaning.clean(spark, twins_dir, strict=True), "row_no"
        ) == [(1,), (4,)]
        dedupe_first_df = cleaning.clean_dedupe_first(spark, twins_dir, str(tmp_path))
        assert collect_sorted_rows(dedupe_first_df, "row_no", "equal_after_fill") == [
            (1, True),
            (2, True),
            (4, False),
        ]
        assert collect_sorted_rows(Output(spark, str(tmp_path)).read("row_counts")) == [
            (4, 0, 1, 3, 1)
        ]
        with pytest.raises(RuleViolation, match="equal after filling"):
            cleaning.clean_dedupe_first(spark, twins_dir, strict=True)

    def test_rejected_rows_and_reports_are_written(self, spark, tmp_path):
        rows = [
            make_respondent(),
            make_respondent(income=">50K"),
            make_respondent(age=None, income=">50K."),
        ]
        data_dir = write_records(spark, tmp_path / "in", rows)
        with pytest.raises(RuleViolation):
            cleaning.clean(spark, data_dir, str(tmp_path), strict=True)
        cleaning.clean(spark, data_dir, str(tmp_path))
        output = Output(spark, str(tmp_path))
        assert collect_sorted_rows(output.read("rejected_rows"), "reason") == [
            ("required(age); check(income)",)
        ]
        assert collect_sorted_rows(output.read("row_counts")) == [(3, 1, 0, 2)]
        missing_counts = collect_sorted_rows(
            output.read("missing_values"), "stage", "column_name", "missing_count"
        )
        assert missing_counts == [("clean", "*", 0), ("raw", "*", 1), ("raw", "age", 1)]

    def test_cleaning_is_idempotent(self, spark, messy_dir):
        clean_df = schema.read_clean(spark, messy_dir)
        assert collect_sorted_rows(
            clean(clean_df, schema.RULES, schema.ROW_KEY)
        ) == collect_sorted_rows(clean_df)

    def test_missing_columns_raise_schema_mismatch(self, spark, tmp_path):
        schema_ddl = schema.RECORDS_SCHEMA.replace("workclass", "employer").replace(
            "sex", "gender"
        )
        with pytest.raises(SchemaMismatch, match="sex, workclass$"):
            cleaning.clean(
                spark, write_records(spark, tmp_path, [make_respondent()], schema_ddl)
            )

    def test_readiness_rejects_unexpected_columns(self, spark, tmp_path):
        schema_ddl = f"{schema.RECORDS_SCHEMA}, remark string"
        with pytest.raises(SchemaMismatch, match="unexpected columns: remark$"):
            cleaning.readiness(
                spark, write_records(spark, tmp_path, [make_respondent()], schema_ddl)
            )

    def test_single_class_dataset_fails_verification(self, spark, tmp_path):
        data_dir = write_records(spark, tmp_path, [make_respondent()])
        with pytest.raises(VerificationFailed, match="both_classes"):
            cleaning.clean(spark, data_dir)
        with pytest.raises(VerificationFailed, match="both_classes"):
            cleaning.readiness(spark, data_dir, strict=True)


class TestFolders:
    def test_load_csv_folder_matches_spec(
        self, spark, messy_dir, messy_folder, tmp_path
    ):
        loaded_df = files.load_csv_folder(spark, messy_folder, str(tmp_path))
        assert_matches_spec(loaded_df, "loaded_lines", messy_dir)
        malformed_df = Output(spark, str(tmp_path)).read("malformed_lines")
        assert_matches_spec(malformed_df, "malformed_lines", messy_dir)

    def test_full_analysis_writes_every_table(
        self, spark, messy_dir, messy_folder, tmp_path
    ):
        summary_df = analysis.run_full_analysis(spark, messy_folder, str(tmp_path))
        assert_matches_spec(
            summary_df.drop("accuracy", "f1", "roc_auc"),
            "full_analysis_figures",
            messy_dir,
        )
        output = Output(spark, str(tmp_path))
        for name in [
            *analysis.FULL_REPORTS,
            "file_status",
            "malformed_lines",
            "rejected_rows",
        ]:
            assert not output.read(name).isEmpty()
        metadata = json.loads(Path(*output.paths("model"), "metadata.json").read_text())
        assert metadata["files_hash"] != metadata["data_hash"]
        assert metadata["metrics"]["roc_auc"] == summary_df.first().roc_auc

    def test_basic_analysis_writes_every_table(
        self, spark, messy_dir, messy_folder, tmp_path
    ):
        summary_df = analysis.run_basic_analysis(spark, messy_folder, str(tmp_path))
        assert_matches_spec(
            summary_df.drop("accuracy", "f1"), "basic_analysis_figures", messy_dir
        )
        output = Output(spark, str(tmp_path))
        for name in [*analysis.BASIC_REPORTS, "malformed_lines", "rejected_rows"]:
            assert not output.read(name).isEmpty()
        clean_lines = collect_by_key(output.read("clean"), "file_name", "line_no")
        assert len(clean_lines) == summary_df.first().clean_rows

    def test_strict_analysis_fails_on_manifest_mismatch(
        self, spark, messy_folder, tmp_path
    ):
        with pytest.raises(RuleViolation, match="manifest"):
            analysis.run_full_analysis(spark, messy_folder, str(tmp_path), strict=True)
        assert "file_status" not in Output(spark, str(tmp_path))


def test_full_analysis_model_meets_holdout_metric_thresholds(spark, sample_dir):
    summary = analysis.full_analysis(spark, sample_dir).first()
    assert summary.roc_auc > 0.8 and summary.accuracy > 0.7 and summary.f1 > 0.5
