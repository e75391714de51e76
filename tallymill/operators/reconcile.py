"""Reconcile two loads of the same data, or compare a result with its expected values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit

from tallymill.errors import SchemaMismatch
from tallymill.functions.logic import sum_of
from tallymill.operators.profile import ALL_COLUMNS
from tallymill.operators.reshape import aggregate_to_rows, union_with_label


def schema_differences(
    a: DataFrame, b: DataFrame
) -> dict[str, tuple[str | None, str | None]]:
    """Map each column whose type differs to both types, using None for a missing column."""
    types_a, types_b = dict(a.dtypes), dict(b.dtypes)
    type_pairs = {
        name: (types_a.get(name), types_b.get(name)) for name in types_a | types_b
    }
    return {name: types for name, types in type_pairs.items() if types[0] != types[1]}


def reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return ``(metric, column_name, value_a, value_b, agrees)`` for two same-schema tables.

    The metrics are ``missing`` (nulls per column and in total), ``rows``, ``duplicates`` and
    ``unmatched`` (rows left after matching identical rows one-to-one). A single shuffle counts
    each distinct row's occurrences in both tables, and all metrics are derived from those counts.
    """
    if differences := schema_differences(a, b):
        raise SchemaMismatch(f"the loads differ in their columns: {differences}")
    row_counts = (
        union_with_label({"a": a, "b": b}, "_side")
        .groupBy(*a.columns)
        .agg(*(count_if(col("_side") == side).alias(f"_in_{side}") for side in "ab"))
    )

    def build_metrics(
        own_count: Column, other_count: Column
    ) -> dict[tuple[str, str], Column]:
        null_counts = {
            name: F.sum(isnull(name).cast("int") * own_count) for name in a.columns
        }
        return {
            **{("missing", name): count for name, count in null_counts.items()},
            ("missing", ALL_COLUMNS): sum_of(null_counts.values()),
            ("rows", ALL_COLUMNS): F.sum(own_count),
            ("duplicates", ALL_COLUMNS): F.sum(greatest(own_count - 1, lit(0))),
            ("unmatched", ALL_COLUMNS): F.sum(
                greatest(own_count - other_count, lit(0))
            ),
        }

    count_a, count_b = col("_in_a"), col("_in_b")
    aggs_a = build_metrics(count_a, count_b)
    aggs_b = build_metrics(count_b, count_a)
    metrics = aggregate_to_rows(
        row_counts,
        (
            {
                "metric": key[0],
                "column_name": key[1],
                "value_a": aggs_a[key],
                "value_b": aggs_b[key],
            }
            for key in aggs_a
        ),
    ).fillna(0)
    has_unmatched = (col("metric") == "unmatched") & (col("value_a") > 0)
    return metrics.withColumn(
        "agrees", (col("value_a") == col("value_b")) & ~has_unmatched
    )


def find_mismatches(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    value: str,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return ``(*keys, actual, expected)`` for values that differ beyond a relative tolerance.

    A key present on only one side also counts as a mismatch.
    """
    actual_col = col("actual")
    expected_col = col("expected")
    joined = actual.select(*keys, col(value).alias("actual")).join(
        expected.select(*keys, col(value).alias("expected")), list(keys), "full"
    )
    is_close = F.abs(actual_col - expected_col) <= tolerance * greatest(
        F.abs(expected_col), lit(1.0)
    )
    return joined.filter(
        ~actual_col.eqNullSafe(expected_col) & ~is_close.eqNullSafe(True)
    )
