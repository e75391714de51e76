"""Test helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from tallymill.operators import joins
from tallymill.sources.outputs import Output
from tallymill.sources.tables import literal_table
from tallymill.specs import spec_sql


def create_df_from_records(spark, schema, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    column_names = literal_table(spark, [], schema).columns
    return literal_table(
        spark, [[row.get(name) for name in column_names] for row in records], schema
    )


def write_table(spark, data_dir, name, schema, records):
    """Write dicts as a Parquet input table under `data_dir` and return that directory."""
    create_df_from_records(spark, schema, records).coalesce(2).write.parquet(
        f"{data_dir}/{name}.parquet"
    )
    return str(data_dir)


def collect_sorted_rows(df, *columns):
    """Collect a small DataFrame as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def collect_by_key(df, *key_columns):
    """Collect a small DataFrame into a dict of rows, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_spec(df, spec, data_dir):
    """Assert that a DataFrame has the same columns and rows as the named SQL spec's result."""
    assert_same_table(df.toArrow(), run_sql(spec_sql(spec), data_dir))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def plans_of_large_tables(spark):
    """Force large-table plans on small inputs: no broadcasts, many range partitions, salted keys."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 3)
        patch.setattr(joins, "SAMPLE_SHARE", 1.0)
        yield


@contextmanager
def crash_on_write(table):
    """Simulate a crash right after `table` is written and assert that the enclosed job fails."""
    append = Output.append
    replace_routed = Output.replace_routed

    def append_and_crash(output, name, rows):
        written = append(output, name, rows)
        if name == table:
            raise RuntimeError("simulated crash")
        return written

    def route_and_crash(output, rows, route, tables):
        written = replace_routed(output, rows, route, tables)
        if table in tables:
            raise RuntimeError("simulated crash")
        return written

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Output, "append", append_and_crash)
        patch.setattr(Output, "replace_routed", route_and_crash)
        yield


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row):
    """Build a column-wise, nulls-first sort key with floats rounded to nine significant digits."""
    return [(0, 0) if value is None else (1, _to_comparable(value)) for value in row]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return repr(value) if isinstance(value, list | dict) else value
