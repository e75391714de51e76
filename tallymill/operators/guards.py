"""Fail-fast checks that stop a job with a descriptive error."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallymill.errors import DataError, InsufficientData, RuleViolation, SchemaMismatch


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise ``SchemaMismatch`` if any columns are missing, listing them in sorted order."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaMismatch(f"{table_name} lacks the columns: {', '.join(missing)}")


def require_exact_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaMismatch`` if the DataFrame has missing or unexpected columns."""
    expected = set(columns)
    require_columns(df, expected, table_name)
    unexpected = sorted(set(df.columns) - expected)
    if unexpected:
        raise SchemaMismatch(
            f"{table_name} has unexpected columns: {', '.join(unexpected)}"
        )


def require_non_empty(df: DataFrame, table_name: str = "the input") -> None:
    """Raise ``InsufficientData`` if the DataFrame is empty."""
    if df.isEmpty():
        raise InsufficientData(f"{table_name} has no rows")


def require_no_violations(
    violations: DataFrame,
    message: str,
    order_by: Iterable[str],
    error_class: type[DataError] = RuleViolation,
) -> None:
    """Raise ``error_class`` if there are any violations, reporting the first by ``order_by``."""
    first_violation = violations.orderBy(*order_by).first()
    if first_violation is not None:
        raise error_class(f"{message}: {first_violation.asDict(recursive=True)}")
