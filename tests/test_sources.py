"""Tests for raw file ingestion, exports and output publishing. All file contents are synthetic."""

import hashlib
import io
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallymill.errors import ConcurrentPublish, SchemaMismatch
from tallymill.plans.census import files
from tallymill.session import run_concurrently
from tallymill.sources import deliveries, json_arrays, outputs, scratch
from tallymill.sources.deliveries import read_json_arrays, read_text_files
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.tables import literal_table, read_csv, read_table, write_csv
from tests.support import collect_by_key, collect_sorted_rows, write_table


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, monkeypatch):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}\r" for line_no in range(1, 3000)
    ]
    (tmp_path / "a b+c%.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "가.csv").write_text("only\n")
    (tmp_path / "가.csv.manifest.json").write_text("{}")
    monkeypatch.setattr(deliveries, "RANGE_BYTES", 9)
    actual = collect_sorted_rows(read_text_files(spark, str(tmp_path)).lines)
    expected = [
        ("a b+c%.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert actual == [*expected, ("가.csv", 1, "only")]


def test_files_are_validated_against_manifests(spark, tmp_path):
    def write_manifest(name, content):
        metadata = {
            "size_bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest().upper(),
        }
        manifest = json.dumps({**metadata, "expected_rows": 1, "expected_columns": 15})
        (tmp_path / f"{name}.manifest.json").write_text(manifest)

    received_files = {
        "ok": b"\xff\r\n",
        "empty": b"",
        "cut": b"a",
        "al+ter ed%": b"ax",
        "bare": b"a",
    }
    for name, content in received_files.items():
        (tmp_path / name).write_bytes(content)
    expected_files = {
        "ok": b"\xff\r\n",
        "empty": b"",
        "cut": b"ab",
        "al+ter ed%": b"ab",
        "lost": b"ab",
    }
    for name, content in expected_files.items():
        write_manifest(name, content)
    assert dict(
        collect_sorted_rows(
            files.check_folder_integrity(spark, str(tmp_path)), "file_name", "status"
        )
    ) == {
        "ok": "ok",
        "empty": "ok",
        "cut": "size_mismatch",
        "al+ter ed%": "hash_mismatch",
        "bare": "bad_manifest",
        "lost": "missing",
    }


def test_malformed_json_file_does_not_block_other_files(spark, tmp_path):
    contents = {
        "good.json": '[{"a": "가"}, null, 1.5]'.encode(),
        "none.json": b"[]",
        "empty.json": b"",
        "cut.json": b'[{"a": 1},',
        "two.json": b"[1] [2]",
        "object.json": b"{}",
        "korean.json": '["가"]'.encode("cp949"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result = read_json_arrays(spark, str(tmp_path), ["good.json", "lost.json"])
    status_by_file = collect_by_key(result.files, "source_file")
    assert {name: row.problem for name, row in status_by_file.items()} == {
        "good.json": None,
        "none.json": None,
        "empty.json": "bad_json",
        "cut.json": "bad_json",
        "two.json": "bad_json",
        "object.json": "not_array",
        "korean.json": "undecodable",
        "lost.json": "missing",
    }
    assert "line 1 column 11" in status_by_file["cut.json"].detail
    bodies = [json.loads(body) for _, _, body in collect_sorted_rows(result.elements)]
    assert bodies == [{"a": "가"}, None, 1.5]


@pytest.mark.parametrize("read_ahead", [1, 2, 7, 1000])
def test_json_array_parsing_is_independent_of_buffer_size(monkeypatch, read_ahead):
    monkeypatch.setattr(json_arrays, "READ_AHEAD", read_ahead)
    bodies = [
        '{"a": "],\\"[ and a longer text"}',
        "-12345.5e+10",
        "[[], {}]",
        "false",
    ] * 9
    text = " [\n" + " ,\n ".join(bodies) + "]\n"
    assert list(json_arrays.array_elements(io.StringIO(text))) == bodies
    for malformed_json in (text[:-2], text + "1", text[:200] + "\0" + text[200:]):
        with pytest.raises(json.JSONDecodeError) as exc_info:
            json.loads(malformed_json)
        location_pattern = (
            f"line {exc_info.value.lineno} column {exc_info.value.colno}$"
        )
        with pytest.raises(ValueError, match=location_pattern):
            list(json_arrays.array_elements(io.StringIO(malformed_json)))


def test_every_file_in_folder_is_loaded_or_reported(spark, tmp_path):
    line = "1,서울,1,a,1,a,a,a,a,a,1,1,1,a,a\n"
    file_names = [".hidden", "_b.csv", "day=1/a.csv", "day=2/a.csv", "late/deep/c.csv"]
    input_dir = tmp_path / "in 가"
    output_dir = str(tmp_path / "out")
    for num_blank_lines, name in enumerate(file_names):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(("\n" * num_blank_lines + line).encode())
    (input_dir / "day=1/a.csv.manifest.json").write_text(
        '{"size_bytes": 0, "sha256": "", "expected_rows": 1, "expected_columns": 15}'
    )
    (input_dir / "korean.csv").write_bytes(line.encode("cp949"))
    # On Linux, reading /proc/self/mem at offset 0 fails regardless of the user's permissions.
    (input_dir / "locked.json").symlink_to("/proc/self/mem")

    loaded_df = files.load_csv_folder(spark, str(input_dir), output_dir)
    assert collect_sorted_rows(loaded_df, "file_name", "line_no", "workclass") == [
        (name, line_no, "서울") for line_no, name in enumerate(file_names, start=1)
    ]
    output = Output(spark, output_dir)
    malformed_rows = collect_sorted_rows(
        output.read("malformed_lines"), "file_name", "line_no", "reason"
    )
    assert malformed_rows == [("korean.csv", 1, "undecodable")]
    assert collect_sorted_rows(output.read("unreadable_files"), "file_name") == [
        ("locked.json",)
    ]
    assert dict(
        collect_sorted_rows(
            files.check_folder_integrity(spark, str(input_dir)), "file_name", "status"
        )
    ) == {
        **dict.fromkeys([*file_names, "korean.csv"], "bad_manifest"),
        "day=1/a.csv": "size_mismatch",
        "locked.json": "unreadable",
    }
    assert collect_sorted_rows(
        read_json_arrays(spark, str(input_dir)).files, "source_file", "problem"
    ) == [
        ("day=1/a.csv.manifest.json", "not_array"),
        ("locked.json", "unreadable"),
    ]


def test_computes_checksum_of_2_gib_file(spark, tmp_path):
    with (tmp_path / "zeros").open("wb") as sparse_file:
        sparse_file.truncate(2**31)
    integrity_df = files.check_folder_integrity(spark, str(tmp_path))
    assert collect_sorted_rows(integrity_df, "actual_size", "actual_sha256") == [
        (2**31, "a7c744c13cc101ed66c29f672f92455547889cc586ce6d44fe76ae824958ea51")
    ]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    strings = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\r",
        "\n",
        " ",
        "\ta ",
        "#a",
    ]
    strings += ["\0", "a\0b", "\N{BYTE ORDER MARK}a", "가", "null", "first"]
    strings += ['"a"', "a\\", "x" * 100_000]
    schema = "first string, amount double, last string"
    rows = [(text, index / 3, text) for index, text in enumerate(strings)] + [
        ("a", float("inf"), None)
    ]
    df = literal_table(spark, rows, schema)
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), schema)
    ) == collect_sorted_rows(df)


def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path):
    data_dir = write_table(spark, tmp_path, "people", "id int", [{"id": 1}])
    with pytest.raises(SchemaMismatch, match="people lacks the columns: age, name$"):
        read_table(
            spark, data_dir, "people", "id int, name string, age int", verify=True
        )


class TestOutput:
    def test_writes_are_not_visible_until_published(self, spark, tmp_path):
        output = Output(spark, str(tmp_path))
        output.append_all({"a": spark.range(2), "b": spark.range(3)})
        assert "a" not in Output(spark, str(tmp_path))
        output.publish()
        assert [Output(spark, str(tmp_path)).read(name).count() for name in "ab"] == [
            2,
            3,
        ]

    def test_run_is_published_only_on_success(self, spark, tmp_path):
        with pytest.raises(ZeroDivisionError), publishing(
            spark, str(tmp_path)
        ) as output:
            output.append("a", spark.range(2))
            raise ZeroDivisionError
        with publishing(spark, str(tmp_path)) as output:
            output.append("a", scratch.materialize(spark.range(3)))
        assert Output(spark, str(tmp_path)).read("a").count() == 3

    def test_later_runs_append_or_replace(self, spark, tmp_path):
        for num_rows in (2, 3):
            output = Output(spark, str(tmp_path))
            assert output.append("log", spark.range(num_rows)).count() == num_rows
            output.replace("latest", spark.range(num_rows))
            output.publish()
        assert (output.read("log").count(), output.read("latest").count()) == (5, 3)

    def test_repeated_appends_are_compacted(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(outputs, "COMPACTED_FOLDERS", 3)
        for batch_id in range(11):
            with publishing(spark, str(tmp_path)) as output:
                output.append("log", spark.range(batch_id, batch_id + 1, 1, 1))
                output.compact()
        latest_output = Output(spark, str(tmp_path))
        assert len(latest_output.paths("log")) == 3
        assert collect_sorted_rows(latest_output.read("log")) == [
            (batch_id,) for batch_id in range(11)
        ]

    def test_append_rejects_schema_mismatch(self, spark):
        output = Output(spark)
        output.append("a", spark.range(1))
        with pytest.raises(SchemaMismatch):
            output.append("a", spark.range(1).toDF("other"))

    def test_concurrent_publish_rejects_second_writer(self, spark, tmp_path):
        first_writer = Output(spark, str(tmp_path))
        second_writer = Output(spark, str(tmp_path))
        first_writer.append("a", spark.range(1))
        second_writer.append("a", spark.range(5))
        first_writer.publish()
        with pytest.raises(ConcurrentPublish):
            second_writer.publish()
        assert Output(spark, str(tmp_path)).read("a").count() == 1


class TestScratch:
    def test_cluster_requires_checkpoint_dir(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

    def test_context_exit_deletes_only_scoped_tables(self, spark):
        def write_scratch_file():
            return Path(
                urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
            )

        unscoped_path = write_scratch_file()
        with scratch.short_lived_tables(spark):
            scoped_path = run_concurrently(spark, {"in a thread": write_scratch_file})[
                "in a thread"
            ]
            assert scoped_path.exists()
        assert unscoped_path.exists() and not scoped_path.exists()
        assert unscoped_path.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
