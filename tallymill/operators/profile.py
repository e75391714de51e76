"""Data profiling: table structure, missing values, duplicates and value frequencies."""

import hashlib
from collections.abc import Mapping, Sequence
from itertools import accumulate, zip_longest

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    isnotnull,
    min_by,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType, StringType

from tallymill.functions.logic import row_hash, sum_of
from tallymill.functions.numbers import percent, round_half_even
from tallymill.operators.ranking import top, with_position
from tallymill.operators.reshape import aggregate_to_rows
from tallymill.sources.tables import literal_table

ALL_COLUMNS = "*"

# Theta sketches of 2^14 hashes: exact up to that many values, then with a standard error of 0.8%.
_THETA_SIZE_LOG2 = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000
# At or above this magnitude, multiple integers round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53
# Per-task sketches are first merged into this many groups so that no single task receives them all.
_SKETCH_GROUPS = 512


def numeric_columns(table: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the ``candidates`` that are numeric columns of the table."""
    return _columns_of_type(table, candidates, NumericType)


def text_columns(table: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the ``candidates`` that are string columns of the table."""
    return _columns_of_type(table, candidates, StringType)


def cast_for_sum(table: DataFrame, column: str) -> Column:
    """Cast a numeric column so that sums cannot overflow and integer sums stay exact."""
    is_integer = isinstance(table.schema[column].dataType, IntegralType)
    return col(column).cast("decimal(28,0)" if is_integer else "double")


def pad_missing_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from a summary keyed by ``column_name``."""
    names = literal_table(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names.join(summary, "column_name", "left")


def value_counts(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, value, row_count)`` for same-typed columns, including nulls.

    Most distribution statistics are computed from this result, which has one row per distinct
    value.
    """
    prefixed_cols = [col(name).alias(f"_value_of_{name}") for name in columns]
    value_cols = [col(f"_value_of_{name}").alias(name) for name in columns]
    unpivoted = table.select(*by, *prefixed_cols).unpivot(
        list(by), value_cols, "column_name", "value"
    )
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def most_frequent_value() -> Column:
    """Aggregate ``value_counts`` to the mode, breaking ties by the smallest value."""
    return min_by("value", struct(-col("row_count"), "value"))


def structure_summary(
    table: DataFrame, columns: Sequence[str], sort_key: str, preview_rows: int = 5
) -> DataFrame:
    """Return each column's position, kind, row counts and first values ordered by ``sort_key``."""
    kinds = dict.fromkeys(numeric_columns(table, columns), "numeric")
    counts = aggregate_to_rows(
        table,
        (
            {
                "column_name": name,
                "position": position,
                "kind": kinds.get(name, "text"),
                "total_rows": F.count("*"),
                "non_null_rows": F.count(name),
            }
            for position, name in enumerate(columns, start=1)
        ),
    )
    strings = array(*(col(name).cast("string") for name in columns)).alias("texts")
    head = (
        table.orderBy(sort_key)
        .limit(preview_rows)
        .agg(sort_array(collect_list(struct(sort_key, strings))))
    )
    first_values = transform(
        "_head", lambda row: element_at(row.texts, col("position"))
    )
    return counts.withColumn("_head", head.scalar()).select(
        *counts.columns, first_values.alias("first_values")
    )


def missing_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the columns that have nulls by null count, after a ``*`` total row at position 0."""
    return _missing_summary(
        table, F.count("*"), {name: F.count(name) for name in columns}
    )


def non_null_counts(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for ``total_rows`` and each column's non-null count, aliased to its name."""
    return [
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(name) for name in columns),
    ]


def missing_summary_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a ``missing_summary`` from ``non_null_counts`` collected while reading the table."""
    return _missing_summary(
        counts, F.sum("total_rows"), {name: F.sum(name) for name in columns}
    )


def _missing_summary(
    table: DataFrame, row_count: Column, non_nulls: Mapping[str, Column]
) -> DataFrame:
    null_counts = {name: row_count - count for name, count in non_nulls.items()}
    cell_counts = {
        ALL_COLUMNS: row_count * len(non_nulls),
        **dict.fromkeys(non_nulls, row_count),
    }
    null_counts[ALL_COLUMNS] = sum_of(null_counts.values())
    counts = aggregate_to_rows(
        table,
        (
            {
                "column_name": name,
                "missing_count": null_counts[name],
                "of": cell_counts[name],
            }
            for name in cell_counts
        ),
    )
    is_total = col("column_name") == ALL_COLUMNS
    missing_count = col("missing_count")
    order_by = [~is_total, -missing_count, "column_name"]
    return top(
        counts.filter(is_total | (missing_count > 0)), len(cell_counts), order_by
    ).select(
        "column_name",
        (col("position") - 1).alias("position"),
        "missing_count",
        round_half_even(percent(missing_count, col("of"))).alias("missing_percent"),
    )


def duplicate_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary that counts both surplus rows and all rows in duplicate groups."""
    group_size = col("_copies")
    group_counts = table.groupBy(*columns).agg(F.count("*").alias("_copies"))
    return group_counts.agg(
        zeroifnull(F.sum(group_size)).alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        zeroifnull(F.sum(group_size - 1)).alias("surplus_rows"),
        count_if(group_size > 1).alias("duplicate_groups"),
        zeroifnull(F.sum(when(group_size > 1, group_size))).alias("rows_in_groups"),
    )


def frequencies(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank each column's values, including null, by descending frequency."""
    group_by = [*by, "column_name"]
    order_by = [desc("row_count"), asc_nulls_last("value")]
    ranked = with_position(value_counts(table, columns, by), group_by, order_by)
    return ranked.select(*group_by, "position", "value", "row_count")


def categorical_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null count, cardinality and mode, highest cardinality first."""
    summary = (
        value_counts(table, columns)
        .filter(isnotnull("value"))
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            most_frequent_value().alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    padded = pad_missing_columns(summary, columns).fillna(0)
    ranked = top(padded, len(columns), [-col("distinct_count"), "column_name"])
    return ranked.select("column_name", "position", *summary.columns[1:])


def approximate_quantiles(
    table: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Estimate quantiles of integer columns with a relative rank error below 0.001.

    The error bound is guaranteed because Spark's algorithm is not randomized. This takes one scan
    without shuffling the rows, plus one scan for each quantile too large to be exact as a double.
    """
    metrics = (
        {
            "column_name": name,
            "value_count": F.count(name),
            "values": percentile_approx(
                col(name).cast("double"), list(fractions), _QUANTILE_ACCURACY
            ),
        }
        for name in columns
    )
    rows = []
    for name, count, values in aggregate_to_rows(table, metrics).collect():
        for fraction, value in zip_longest(fractions, values or []):
            if count and abs(value) >= _MAX_EXACT_DOUBLE_INT:
                value = _resolve_exact_quantile(table, name, value, fraction * count)
            rows.append((name, fraction, count, int(value) if count else None))
    schema = "column_name string, fraction double, value_count bigint, value bigint"
    return literal_table(table.sparkSession, rows, schema)


def approximate_distinct(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the distinct count of each column, and of full rows as ``*``, in one scan."""
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in columns}
    hashes[ALL_COLUMNS] = row_hash(columns)
    partial_aggs, final_aggs = [], []
    for i, (name, hashed) in enumerate(hashes.items()):
        partial_aggs.append(F.count(hashed).alias(f"count_{i}"))
        partial_aggs.append(
            theta_sketch_agg(hashed, _THETA_SIZE_LOG2).alias(f"sketch_{i}")
        )
        estimate = theta_sketch_estimate(
            theta_union_agg(f"sketch_{i}", _THETA_SIZE_LOG2)
        )
        count = zeroifnull(F.sum(f"count_{i}"))
        final_aggs.append(
            {"column_name": name, "value_count": count, "distinct_estimate": estimate}
        )
    return aggregate_to_rows(_sketch_groups(table).agg(*partial_aggs), final_aggs)


def fingerprint(table: DataFrame, columns: Sequence[str]) -> str:
    """Return a hex digest of the table's content, independent of row order and partitioning."""
    hash_sums = (
        F.sum(row_hash(columns, seed).cast("decimal(28,0)")) for seed in (1, 2)
    )
    totals = table.agg(F.count("*"), *hash_sums).first()
    return hashlib.sha256(",".join(map(str, [*columns, *totals])).encode()).hexdigest()


def _resolve_exact_quantile(
    table: DataFrame, column: str, rounded: float, rank: float
) -> int:
    """Return the stored integer nearest to ``rank`` of the up to 1,025 that round to ``rounded``."""
    as_double = col(column).cast("double")
    candidate = when(as_double == rounded, col(column)).alias("value")
    counts = (
        table.filter(as_double <= rounded)
        .groupBy(candidate)
        .count()
        .orderBy("value")
        .collect()
    )
    running_totals = accumulate(count for _, count in counts)
    at_or_above_rank = (
        value
        for (value, _), total in zip(counts, running_totals, strict=True)
        if total >= rank
    )
    return next(
        (value for value in at_or_above_rank if value is not None), counts[-1].value
    )


def _sketch_groups(table: DataFrame) -> GroupedData:
    return table.groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("_sketch_group"))


def _columns_of_type(
    table: DataFrame, candidates: Sequence[str], data_type: type
) -> list[str]:
    matching = {
        field.name for field in table.schema if isinstance(field.dataType, data_type)
    }
    return [name for name in candidates if name in matching]
