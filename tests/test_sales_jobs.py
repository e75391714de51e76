"""Tests for sales job outputs and error handling. All records, valid or not, are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tallymill.errors import RuleViolation, VerificationFailed
from tallymill.plans.sales import jobs, records, reports
from tallymill.sources.outputs import Output
from tallymill.sources.tables import literal_table
from tests.support import collect_sorted_rows, write_table


def make_sale(amount=1500, region="서울", category="전자", month="2024-01"):
    return {"month": month, "region": region, "amount": amount, "category": category}


def write_sales(spark, data_dir, sales):
    ingestion_metadata = {"source_file": "a.json", "received_at": datetime(2026, 1, 1)}
    rows = [
        ingestion_metadata | {"record_no": record_no, "body": json.dumps(body)}
        for record_no, body in enumerate(sales, start=1)
    ]
    return write_table(spark, data_dir, "sales_records", records.RECORDS_SCHEMA, rows)


def read_exported_lines(output, name):
    part_files = Path(output.root, name).rglob("part-*")
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_validation_exports_csv_and_json_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.validate_and_export(
        spark, write_sales(spark, tmp_path / "old", [make_sale(1), None]), output_dir
    )
    valid_sales = [
        make_sale(),
        make_sale(800, "부산", "의류"),
        make_sale(1200, month="2024-02"),
        make_sale(950, "대구", None),
    ]
    data_dir = write_sales(
        spark,
        tmp_path / "new",
        [*valid_sales, make_sale(month=" "), make_sale(region=""), make_sale(0)],
    )
    assert collect_sorted_rows(
        jobs.validate_and_export(spark, data_dir, output_dir)
    ) == sorted(tuple(row.values()) for row in valid_sales)

    output = Output(spark, output_dir)
    assert collect_sorted_rows(output.read("validation_counts")) == [(4, 3)]
    csv_lines = set(read_exported_lines(output, "valid_sales"))
    assert csv_lines > {"month,region,amount,category", "2024-01,대구,950.0,"}
    rejected_records = map(json.loads, read_exported_lines(output, "validation_errors"))
    assert {record["row"]: record["error"] for record in rejected_records} == {
        5: [{"field": "month", "code": "value_error", "input_value": '" "'}],
        6: [{"field": "region", "code": "string_too_short", "input_value": '""'}],
        7: [{"field": "amount", "code": "greater_than", "input_value": "0"}],
    }


def test_validation_errors_include_input_value(spark, tmp_path):
    bodies = [make_sale(True, None), [1], {"month": "m", "region": "r"}]
    errors_df = reports.validation_errors(spark, write_sales(spark, tmp_path, bodies))
    assert collect_sorted_rows(errors_df) == [
        (1, "amount", "float_type", "true"),
        (1, "region", "string_type", "null"),
        (2, "body", "model_type", "[1]"),
        (3, "amount", "missing", '{"month": "m", "region": "r"}'),
    ]


def test_missing_csv_is_logged_and_read_as_empty(spark, tmp_path, caplog):
    output = Output(spark, str(tmp_path))
    output.export_path("valid_sales")
    assert jobs.read_valid_sales(output).count() == 0
    assert "missing" in caplog.text


def test_month_totals_are_also_written_as_maps(spark, tmp_path):
    sales = [
        make_sale(10),
        make_sale(-4),
        make_sale(3, category="의류"),
        make_sale(1, month="2024-02"),
    ]
    jobs.month_totals(
        spark, write_sales(spark, tmp_path / "in", sales), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        Output(spark, str(tmp_path / "out")).read("category_totals_by_month")
    ) == [
        ("2024-01", {"전자": 6.0, "의류": 3.0}),
        ("2024-02", {"전자": 1.0}),
    ]


class TestSummary:
    @pytest.fixture
    def data_dir(self, spark, tmp_path):
        sales = [
            make_sale(1000),
            make_sale("9"),
            make_sale(999),
            None,
            make_sale(2000, "부산"),
        ]
        return write_sales(spark, tmp_path / "in", sales)

    @staticmethod
    def region_totals(spark, totals):
        rows = [
            ("region_total", region, None, total) for region, total in totals.items()
        ]
        return literal_table(spark, rows, jobs.SUMMARY_SCHEMA)

    def test_invalid_records_are_quarantined(self, spark, data_dir, tmp_path):
        expected_df = self.region_totals(spark, {"서울": 1000.0, "부산": 2000.0})
        jobs.summarise(spark, data_dir, str(tmp_path), expected=expected_df)
        rejected_df = Output(spark, str(tmp_path)).read("rejected_records")
        assert collect_sorted_rows(rejected_df, "position", "error") == [
            (2, "bad_amount"),
            (4, "not_object"),
        ]

    def test_strict_mode_fails_on_first_invalid_record(self, spark, data_dir):
        with pytest.raises(RuleViolation, match="'position': 2, 'error': 'bad_amount'"):
            jobs.summarise(spark, data_dir, strict=True)

    @pytest.mark.parametrize(
        "totals", [{"서울": 1999.0, "부산": 2000.0}, {"서울": 1000.0}]
    )
    def test_mismatched_totals_are_not_published(
        self, spark, data_dir, tmp_path, totals
    ):
        with pytest.raises(VerificationFailed):
            jobs.summarise(
                spark,
                data_dir,
                str(tmp_path),
                expected=self.region_totals(spark, totals),
            )
        assert "region_totals" not in Output(spark, str(tmp_path))


class TestFolders:
    @pytest.fixture
    def folder(self, tmp_path):
        files = {
            "a": [make_sale(1), make_sale(2)],
            "b": [make_sale(4), make_sale(8, " ")],
            "c": [],
            "d": make_sale(16),
        }
        (tmp_path / "in").mkdir()
        for name, content in files.items():
            (tmp_path / "in" / f"{name}.json").write_text(json.dumps(content, indent=2))
        return str(tmp_path / "in")

    def test_each_file_loads_atomically(self, spark, folder, tmp_path):
        assert collect_sorted_rows(
            jobs.load_folder(spark, folder, str(tmp_path), ["e.json"])
        ) == [
            ("a.json", 2, "ok", None),
            ("b.json", 2, "bad_record", 2),
            ("c.json", 0, "ok", None),
            ("d.json", 0, "not_array", None),
            ("e.json", 0, "missing", None),
        ]
        assert collect_sorted_rows(
            Output(spark, str(tmp_path)).read("sales"), "amount"
        ) == [(1.0,), (2.0,)]

    def test_summary_includes_all_valid_records(self, spark, folder, tmp_path):
        summary_df = jobs.summarise_folder(spark, folder, str(tmp_path))
        assert collect_sorted_rows(
            summary_df.filter("month = '2024-01'"), "name", "value"
        ) == [("전자", 7.0)]
        unreadable_df = Output(spark, str(tmp_path)).read("unreadable_files")
        assert collect_sorted_rows(unreadable_df) == [("d.json", "not_array", None)]
        with pytest.raises(RuleViolation, match="d.json"):
            jobs.summarise_folder(spark, folder, strict=True)

    def test_loads_json_array_larger_than_128_mb(self, spark, tmp_path):
        body = json.dumps(make_sale() | {"memo": "x" * 10_000})
        (tmp_path / "large.json").write_text(f"[{','.join([body] * 14_000)}]")
        status_df = jobs.load_folder(spark, str(tmp_path))
        assert collect_sorted_rows(status_df) == [("large.json", 14_000, "ok", None)]
