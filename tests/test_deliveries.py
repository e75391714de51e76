"""Tests for per-file ingestion of raw directories. All data, including corrupt files, is synthetic."""

import hashlib
import io
import json
import random

import pyarrow as pa
import pytest

from tallymill.errors import RuleViolation
from tallymill.plans.census import files
from tallymill.plans.sales import jobs
from tallymill.sources import deliveries, json_arrays
from tallymill.sources.json_arrays import RangeState
from tallymill.sources.outputs import Output
from tests.support import collect_by_key, collect_sorted_rows

CENSUS_CSV_LINE = "1,서울,1,a,1,a,a,a,a,a,1,1,1,a,a\n"
SALE_JSON_TEMPLATE = (
    '{"region": "서울", "category": "책", "month": "2026-01", "amount": %s}'
)
JSON_EDGE_CASES = [
    '{"a": "],\\"[가\\\\",\n "b": [1, {}]}',
    '"\\\\\\\\\\",😀"',
    "-1.5e3",
    "[[], [2, 3]]",
]


def cut_by_ranges(data, size):
    """Return the JSON array elements read from consecutive ranges of ``size`` bytes."""
    elements, in_string, depth = [], False, 0
    for start in range(0, max(len(data), 1), size):
        prefix = data[:start].decode(errors="replace")
        position = prefix.count("\n") + 1, len(prefix) - prefix.rfind("\n")
        state = RangeState(in_string, depth, *position)
        elements += json_arrays.iter_range_elements(
            pa.BufferReader(data), start, size, state
        )
        range_stats = json_arrays.measure_range(pa.BufferReader(data), start, size)
        depth += (
            range_stats.depth_if_inside if in_string else range_stats.depth_if_outside
        )
        in_string ^= range_stats.quotes % 2 == 1
    return elements


def get_result_or_error(parse_fn, *args):
    try:
        return list(parse_fn(*args))
    except ValueError as error:
        return repr(error)


def test_range_reader_matches_sequential_reader_elements_and_errors():
    rng = random.Random(5)
    valid_json = " [" + " ,\n".join(JSON_EDGE_CASES * 2) + "]\n"
    for size in range(1, 30):
        assert cut_by_ranges(valid_json.encode(), size) == JSON_EDGE_CASES * 2
    for _ in range(1500):
        index = rng.randrange(len(valid_json))
        text = (
            valid_json[:index]
            + rng.choice(["", *'{}[],"\\\n'])
            + valid_json[index + rng.randrange(2) :]
        )
        expected = get_result_or_error(json_arrays.array_elements, io.StringIO(text))
        assert (
            get_result_or_error(cut_by_ranges, text.encode(), rng.randrange(3, 40))
            == expected
        )


def test_load_arrays_preserves_order_across_byte_ranges(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    valid_records = ",\n".join(SALE_JSON_TEMPLATE % amount for amount in range(-1, 20))
    contents = {
        "sales.json": f"[{valid_records},{','.join(JSON_EDGE_CASES[:2])},{SALE_JSON_TEMPLATE % 'true'}]".encode(),
        "broken.json": f"[{valid_records},{SALE_JSON_TEMPLATE % 1},{SALE_JSON_TEMPLATE % '01'},{valid_records}]".encode(),
        "legacy.json": f"[?{valid_records}".encode() + '"가"]'.encode("cp949"),
        "object.json": f'{{"a": [{valid_records}], "b": 1}}'.encode(),
        "none.json": b"[ ]",
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    monkeypatch.setattr(deliveries, "RANGE_BYTES", 23)

    loaded_df = jobs.load_arrays(
        spark, str(input_dir), output_dir, expected_files=["lost.json"]
    )
    assert collect_sorted_rows(
        loaded_df, "position", "outcome", "region", "amount"
    ) == [
        *((amount + 2, "accepted", "서울", amount) for amount in range(-1, 20)),
        (22, "missing_keys", None, None),
        (23, "not_object", None, None),
        (24, "bad_amount", None, None),
    ]
    with pytest.raises(json.JSONDecodeError) as exc_info:
        json.loads(contents["broken.json"])
    expected_error = f"{exc_info.value.msg}: line {exc_info.value.lineno} column {exc_info.value.colno}"
    assert collect_sorted_rows(Output(spark, output_dir).read("file_status")) == [
        ("broken.json", "bad_json", expected_error, 0),
        ("legacy.json", "undecodable", "invalid start byte", 0),
        ("lost.json", "missing", None, 0),
        ("none.json", "ok", None, 0),
        ("object.json", "not_array", None, 0),
        ("sales.json", "ok", None, 24),
    ]


def test_strict_load_accepts_deep_nesting_and_fails_on_first_invalid_record(
    spark, tmp_path
):
    nested_json = '[{"]": ' * 30_000 + "1" + "}]" * 30_000
    (tmp_path / "a.json").write_text(
        "[" + SALE_JSON_TEMPLATE % f'1, "memo": {nested_json}' + ", 7, {}]"
    )
    with pytest.raises(RuleViolation, match="'position': 2, 'outcome': 'not_object'"):
        jobs.load_arrays(spark, str(tmp_path), strict=True)
    for malformed_json in (
        nested_json.replace("1", "1 1"),
        nested_json.replace("1}", "1]"),
        nested_json[:-1],
        "NaN",
    ):
        with pytest.raises(ValueError, match="line 1 column"):
            list(json_arrays.array_elements(io.StringIO(f"[{malformed_json}]")))


def test_load_deliveries_reports_status_of_every_file(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    contents = {
        "new/a.csv": f"{CENSUS_CSV_LINE}\n{CENSUS_CSV_LINE}cut,\N{REPLACEMENT CHARACTER}".encode(),
        "_late/old/a.csv": CENSUS_CSV_LINE.encode() * 2
        + CENSUS_CSV_LINE.encode("cp949") * 2,
        "cut.csv": (CENSUS_CSV_LINE + "서").encode()[:-1],
        "b.manifest.json": CENSUS_CSV_LINE.encode(),
        ".empty": b"",
    }
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    # On Linux, reading /proc/self/mem at offset 0 fails regardless of the user's permissions.
    (input_dir / "locked.csv").symlink_to("/proc/self/mem")
    monkeypatch.setattr(deliveries, "_CHUNK_BYTES", 4)

    report_df = files.load_deliveries(
        spark, str(input_dir), output_dir, expected_files=["lost.csv"]
    )
    stat_columns = ["first_bad_line", "loaded_rows", "malformed_lines"]
    assert collect_sorted_rows(report_df, "file_name", "status", *stat_columns) == [
        (".empty", "loaded", None, 0, 0),
        ("_late/old/a.csv", "undecodable", 3, 0, 0),
        ("b.manifest.json", "loaded", None, 1, 0),
        ("cut.csv", "undecodable", 2, 0, 0),
        ("locked.csv", "unreadable", None, 0, 0),
        ("lost.csv", "missing", None, 0, 0),
        ("new/a.csv", "loaded", None, 2, 1),
    ]
    report_by_file = collect_by_key(report_df, "file_name")
    output = Output(spark, output_dir)
    for name, content in contents.items():
        assert report_by_file[name].size_bytes == len(content)
        assert report_by_file[name].sha256 == hashlib.sha256(content).hexdigest()
    assert output.read("refused_files").count() == 4
    assert collect_sorted_rows(output.read("malformed_lines"), "line_no", "reason") == [
        (4, "field_count")
    ]


def test_strict_load_fails_on_undecodable_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(CENSUS_CSV_LINE.encode("cp949"))
    with pytest.raises(RuleViolation, match="undecodable"):
        files.load_deliveries(spark, str(tmp_path), strict=True)
