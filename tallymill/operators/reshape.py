"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    zeroifnull,
)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in frames.items()
    )


def combine_counts(frames: Iterable[DataFrame], key: str) -> DataFrame:
    """Sum all other columns across the DataFrames by ``key`` and sort by it. Null sums become 0."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
    sums = (
        zeroifnull(F.sum(name)).alias(name) for name in unioned.columns if name != key
    )
    return unioned.groupBy(key).agg(*sums).orderBy(key)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a Spark generator with one row per record. Values are columns or Python literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute one row per record of aggregates in a single pass, even if the input is empty."""
    return df.select(explode_records(records))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions that must be evaluated once per row.

    Spark inlines a derived column's expression into every filter on it. Generator output is not
    inlined, so the new columns are passed through a single-row generator.
    """
    unchanged_columns = [name for name in df.columns if name not in columns]
    generator = explode_records([{name: col(name) for name in columns}])
    return df.withColumns(dict(columns)).select(*unchanged_columns, generator)


def aggregate_to_map(
    df: DataFrame, group_cols: Sequence[str], key: str, value: str, name: str
) -> DataFrame:
    """Collect pre-aggregated rows into one map from ``key`` to ``value`` per group."""
    entries = sort_array(collect_list(struct(key, value)))
    return df.groupBy(*group_cols).agg(map_from_entries(entries).alias(name))
