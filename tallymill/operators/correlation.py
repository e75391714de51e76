"""Compute Pearson correlations between columns in a single pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    isnull,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallymill.functions.logic import all_not_null
from tallymill.operators.ranking import top
from tallymill.operators.reshape import explode_records
from tallymill.sources.tables import literal_table


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``(var_x, var_y, pair_count, correlation)`` over rows where neither column is null.

    If either column is constant on those rows, the correlation is null and no error is raised.
    """
    observations = df.select(
        explode_records(
            {"pair": index, "x": col(x).cast("double"), "y": col(y).cast("double")}
            for index, (x, y) in enumerate(pairs)
        )
    )
    coefficient = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    correlations = (
        observations.filter(all_not_null(["x", "y"]))
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(_is_non_constant("x") & _is_non_constant("y"), coefficient).alias("r"),
        )
    )
    pair_names = literal_table(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, var_x string, var_y string",
    )
    r = col("r")
    is_perfect = (F.abs(r) > 1) | (col("var_x") == col("var_y"))
    return pair_names.join(correlations, "pair", "left").select(
        "var_x",
        "var_y",
        zeroifnull("pair_count").alias("pair_count"),
        when(is_perfect, signum(r)).otherwise(r).alias("correlation"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full matrix as ``(var_x, var_y, correlation)`` by mirroring its upper triangle."""
    upper_triangle = correlate(df, list(combinations_with_replacement(columns, 2)))
    cell = struct("var_x", "var_y")
    mirrored = struct(col("var_y").alias("var_x"), col("var_x").alias("var_y"))
    return upper_triangle.select(
        inline(array_distinct(array(cell, mirrored))), "correlation"
    )


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank features by absolute correlation with ``target`` and flag the strongest."""
    correlations = correlate(df, [(name, target) for name in features]).select(
        col("var_x").alias("feature"), "correlation"
    )
    sort_keys = [isnull("correlation"), -F.abs("correlation"), "feature"]
    ranked = top(correlations, len(features), sort_keys)
    return ranked.withColumn(
        "is_strongest", (col("position") == 1) & isnotnull("correlation")
    )


def _is_non_constant(column: str) -> Column:
    # Compare min and max, since rounding error can give a constant column a tiny positive variance.
    return F.min(column) < F.max(column)
