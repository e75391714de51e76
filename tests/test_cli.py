"""Tests for CLI commands and exit codes."""

import pytest

from tallymill.cli import build_parser, main
from tallymill.plans.academic import listings
from tallymill.sources.outputs import Output
from tests.support import assert_matches_spec

pytestmark = pytest.mark.usefixtures("spark")


def test_optional_parameters_become_flags():
    args = build_parser().parse_args(
        ["academic", "enrolled-students-of-year", "in", "--year-level", "2"]
    )
    assert args.command is listings.enrolled_students_of_year
    assert (args.data_dir, args.year_level) == ("in", 2)


def test_report_is_printed_and_saved(spark, tiny_dir, tmp_path, capsys):
    assert main(["sales", "top-amounts", tiny_dir, "--save", str(tmp_path)]) == 0
    assert "record_no" in capsys.readouterr().out
    assert_matches_spec(
        Output(spark, str(tmp_path)).read("top_amounts"), "top_amounts", tiny_dir
    )


def test_stream_processes_all_available_input(spark, messy_dir, tmp_path):
    input_path = f"{messy_dir}/sales_records.parquet"
    assert main(["sales", "start-month-totals", input_path, str(tmp_path)]) == 0
    totals_df = Output(spark, str(tmp_path)).read("month_category_totals")
    assert_matches_spec(totals_df, "final_month_totals", messy_dir)


def test_expected_values_are_read_from_csv(tiny_dir, tmp_path, caplog):
    expected_path = tmp_path / "expected.csv"
    expected_path.write_text("section,name,month,value\nrecords,accepted,,-1\n")
    assert main(["sales", "summarise", tiny_dir, "--expected", str(expected_path)]) == 1
    assert "VerificationFailed" in caplog.text


def test_invalid_data_exits_with_1_and_logs_error(messy_dir, caplog):
    assert main(["census", "full-analysis", messy_dir, "--strict"]) == 1
    assert "a file contradicts its manifest" in caplog.text


def test_missing_input_exits_with_1_and_logs_error(tmp_path, caplog):
    assert main(["census", "basic-analysis", str(tmp_path)]) == 1
    assert "census_files.parquet" in caplog.text
