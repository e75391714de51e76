"""Row-wise helpers for combining conditions and columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum the terms, returning 0 if there are none."""
    return reduce(operator.add, terms, lit(0))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(isnotnull(name) for name in columns)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in order."""
    return array_compact(array(*(when(cond, label) for label, cond in cases.items())))


def concat_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Concatenate the labels of all true conditions, returning null if none is true."""
    labels = concat_ws("; ", *(when(cond, label) for label, cond in cases.items()))
    return when(any_of(cases.values()), labels)


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns that, unlike ``xxhash64``, depends on null positions."""
    names = list(columns)
    return xxhash64(lit(seed), *names, *(isnull(name) for name in names))
