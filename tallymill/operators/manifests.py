"""Validation of delivered files against their senders' manifests.

All functions take a DataFrame of ``(file_name, content, manifest)``, where the content or manifest
is null if it was not delivered. Validation is row-level, so it needs no shuffle. Files measured
while being streamed provide ``actual_`` metrics and an ``unreadable`` flag instead of ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, lower, octet_length, sha2, when

from tallymill.functions.logic import all_matching_labels, any_of, first_matching_label
from tallymill.operators.delimited import RecordLayout, with_line_counts
from tallymill.operators.json_objects import (
    JsonField,
    is_json,
    is_object,
    with_json_fields,
)
from tallymill.operators.reshape import with_columns_once

# The keys that every manifest must have.
REQUIRED_KEYS = ("expected_columns", "expected_rows", "sha256", "size_bytes")
OK = "ok"

_COLUMNS, _ROWS, _SHA256, _SIZE = map(JsonField, REQUIRED_KEYS)


def read_manifests(files: DataFrame) -> DataFrame:
    """Parse each file's manifest into a ``status``, its ``missing_keys`` and, if valid, its values."""
    missing_key_conditions = {
        key: is_object() & JsonField(key).is_absent for key in REQUIRED_KEYS
    }
    status = first_matching_label(
        {
            "missing": isnull("manifest"),
            "bad_json": ~is_json(),
            "not_object": ~is_object(),
            "missing_keys": any_of(missing_key_conditions.values()),
        },
        otherwise=OK,
    )
    values = {
        "size_bytes": _SIZE.whole_number,
        "sha256": lower(_SHA256.text),
        "expected_rows": _ROWS.whole_number,
        "expected_columns": _COLUMNS.whole_number,
    }
    validated = _with_manifest_fields(files).withColumn("status", status)
    return validated.select(
        "file_name",
        "status",
        all_matching_labels(missing_key_conditions).alias("missing_keys"),
        *(
            when(col("status") == OK, value).alias(name)
            for name, value in values.items()
        ),
    )


def check_integrity(files: DataFrame) -> DataFrame:
    """Return each file's ``actual_size``, ``actual_sha256`` and first failed integrity check."""
    status = first_matching_label(_integrity_error_conditions(), otherwise=OK)
    return _with_manifest_fields(_with_digest(files)).select(
        "file_name", status.alias("status"), "actual_size", "actual_sha256"
    )


def check_shape(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return each file's ``actual_rows``, ``ragged_rows`` and first row or column count mismatch."""
    unchecked = isnull("content") | _ROWS.number.isNull() | _COLUMNS.number.isNull()
    status = first_matching_label(
        {"unchecked": unchecked, **_shape_error_conditions(layout)}, otherwise=OK
    )
    return _with_manifest_fields(with_line_counts(files, layout)).select(
        "file_name", status.alias("status"), "actual_rows", "ragged_rows"
    )


def verify_files(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the files with their content and a ``status``, ``ok`` if size, hash and shape match."""
    content_cols = [name for name in files.columns if name == "content"]
    with_metrics = _with_digest(_with_manifest_fields(files))
    if content_cols:
        with_metrics = with_line_counts(with_metrics, layout)
    status = first_matching_label(
        {**_integrity_error_conditions(), **_shape_error_conditions(layout)},
        otherwise=OK,
    )
    return with_columns_once(with_metrics, {"status": status}).select(
        "file_name",
        "status",
        "actual_size",
        "actual_sha256",
        "actual_rows",
        *content_cols,
    )


def _with_manifest_fields(files: DataFrame) -> DataFrame:
    return with_json_fields(files, "manifest", REQUIRED_KEYS)


def _with_digest(files: DataFrame) -> DataFrame:
    if "content" not in files.columns:
        return files
    return files.withColumns(
        {
            "unreadable": lit(False),
            "actual_size": octet_length("content").cast("bigint"),
            "actual_sha256": sha2("content", 256),
        }
    )


def _integrity_error_conditions() -> dict[str, Column]:
    return {
        "unreadable": col("unreadable"),
        "missing": isnull("actual_size"),
        "bad_manifest": any_of(JsonField(key).is_absent for key in REQUIRED_KEYS),
        "size_mismatch": ~_SIZE.number.eqNullSafe(col("actual_size")),
        "hash_mismatch": ~lower(_SHA256.text).eqNullSafe(col("actual_sha256")),
    }


def _shape_error_conditions(layout: RecordLayout) -> dict[str, Column]:
    return {
        "row_mismatch": ~_ROWS.number.eqNullSafe(col("actual_rows")),
        "column_mismatch": ~_COLUMNS.number.eqNullSafe(len(layout.fields)),
    }
