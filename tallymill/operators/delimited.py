"""Parse headerless, unquoted, comma-separated text files into typed rows.

Spark's CSV reader reports neither line numbers nor the cause of a parse error, and it trims only
blanks. Here a malformed line becomes a row with a reason, so it can be quarantined and traced.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    make_valid_utf8,
    posexplode,
    split,
    struct,
    when,
)

from tallymill.functions.logic import all_matching_labels, any_of, first_matching_label
from tallymill.functions.text import (
    WHITE_SPACE_PATTERN,
    null_if_in,
    parse_integer,
    split_and_trim,
)
from tallymill.operators.reshape import with_columns_once
from tallymill.operators.sizing import repartition_across_cores

LINE_KEY = ("file_name", "line_no")
MALFORMED_COLUMNS = (*LINE_KEY, "field_count", "reason", "bad_fields", "line")


@dataclass(frozen=True)
class RecordLayout:
    """A record's ordered fields, each ``bigint`` or ``string``, and its null token."""

    fields: Mapping[str, str]
    null_token: str = "?"

    @property
    def integers(self) -> list[str]:
        """The names of the integer fields."""
        return [
            name for name, data_type in self.fields.items() if data_type == "bigint"
        ]

    def is_blank(self, line: Column) -> Column:
        """Return whether every field of the line is empty or the null token."""
        whitespace = f"{WHITE_SPACE_PATTERN}*+"
        empty_field = f"{whitespace}(?:{re.escape(self.null_token)})?+{whitespace}"
        return line.rlike(rf"\A{empty_field}(?:,{empty_field})*+\z")

    def is_plainly_sound(self, line: Column) -> Column:
        """Return a fast check that accepts nearly all well-formed lines and no malformed ones."""
        integer_pattern = f" ?(?:[0-9]{{1,18}}+|{re.escape(self.null_token)})"
        patterns = (
            integer_pattern if name in self.integers else "[^,]*+"
            for name in self.fields
        )
        return line.rlike(rf"\A{','.join(patterns)}\z") & is_valid_utf8(line)


def split_lines(files: DataFrame, line_end: str = "\n") -> DataFrame:
    """Explode ``(file_name, content)`` into ``(file_name, line_no, line)``, numbered from 1."""
    lines = files.select("file_name", posexplode(split("content", line_end)))
    numbered = lines.select(
        "file_name",
        (col("pos") + 1).cast("bigint").alias("line_no"),
        col("col").alias("line"),
    )
    return repartition_across_cores(numbered, *LINE_KEY)


def with_line_counts(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add ``actual_rows`` (non-blank lines) and ``ragged_rows`` (wrong field count) per file."""
    rows = F.filter(split("content", "\n"), lambda line: ~layout.is_blank(line))
    ragged = F.filter(
        "_rows", lambda line: array_size(split(line, ",")) != len(layout.fields)
    )
    counts = {
        "actual_rows": array_size("_rows").cast("bigint"),
        "ragged_rows": array_size(ragged).cast("bigint"),
    }
    return files.withColumn("_rows", rows).withColumns(counts).drop("_rows")


def split_fields(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Split non-blank lines into one string column per layout field and add ``field_count``.

    Each field is trimmed, then set to null if it is empty or the null token.
    """
    string_columns = {
        name: null_if_in(get("_cells", index), ["", layout.null_token])
        for index, name in enumerate(layout.fields)
    }
    non_blank_df = lines.filter(~layout.is_blank(col("line")))
    split_df = with_columns_once(non_blank_df, {"_cells": split_and_trim(col("line"))})
    return split_df.withColumns(
        {"field_count": array_size("_cells"), **string_columns}
    ).drop("_cells")


def parse_lines(
    lines: DataFrame, layout: RecordLayout, keep_line: Column | bool = False
) -> DataFrame:
    """Parse non-blank lines into typed rows for ``select_well_formed`` and ``select_malformed``.

    The raw text is kept in ``line`` for malformed lines and those whose fields match ``keep_line``.
    """
    split_df = split_fields(lines, layout)
    int_columns = {name: col(f"_parsed_{name}") for name in layout.integers}
    parse_failures = {
        name: isnotnull(name) & value.isNull() for name, value in int_columns.items()
    }
    reason = first_matching_label(
        {
            "undecodable": ~is_valid_utf8("line"),
            "field_count": col("field_count") != len(layout.fields),
            "not_integer": any_of(parse_failures.values()),
        }
    )
    validated_df = split_df.withColumns(
        {f"_parsed_{name}": parse_integer(col(name)) for name in int_columns}
    ).withColumn("reason", reason)
    error_columns = {
        "reason": col("reason"),
        "line": when(isnotnull("reason") | keep_line, make_valid_utf8("line")),
        "unreadable": when(
            col("reason") == "not_integer",
            struct(
                *(condition.alias(name) for name, condition in parse_failures.items())
            ),
        ),
    }
    return with_columns_once(validated_df, error_columns).select(
        *LINE_KEY,
        *(int_columns.get(name, col(name)).alias(name) for name in layout.fields),
        "field_count",
        *error_columns,
    )


def select_well_formed(parsed: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the successfully parsed rows with their source file name and line number."""
    return parsed.filter(isnull("reason")).select(*LINE_KEY, *layout.fields)


def with_bad_fields(parsed: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add ``bad_fields`` to malformed lines, listing the integer fields that failed to parse."""
    names = all_matching_labels(
        {name: col("unreadable")[name] for name in layout.integers}
    )
    return parsed.withColumn("bad_fields", when(isnotnull("reason"), names)).drop(
        "unreadable"
    )


def select_malformed(parsed: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the lines that failed with ``undecodable``, ``field_count`` or ``not_integer``."""
    return with_bad_fields(parsed.filter(isnotnull("reason")), layout).select(
        *MALFORMED_COLUMNS
    )


def find_malformed(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Find malformed lines in raw input, parsing only those that fail the fast check."""
    candidates = lines.filter(~layout.is_plainly_sound(col("line")))
    return select_malformed(parse_lines(candidates, layout), layout)
