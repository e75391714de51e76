"""Clean and validate raw labelled rows for analysis."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.logic import any_of, concat_matching_labels, row_hash, sum_of
from tallymill.functions.text import trim
from tallymill.operators.profile import duplicate_summary, text_columns
from tallymill.operators.reshape import aggregate_to_rows
from tallymill.operators.sizing import measured


@dataclass(frozen=True)
class CleaningRules:
    """Rules for validating rows, filling nulls and deduplicating.

    Rows are compared on ``fields``. Nulls in the ``fills`` columns take the given value. A row is
    rejected if any other field is null or its ``label`` is not in ``classes`` (negative, positive).
    """

    fields: Sequence[str]
    fills: Mapping[str, str]
    label: str
    classes: tuple[str, str]

    @property
    def flag_column(self) -> str:
        """The name of the binary (0/1) label column."""
        return f"{self.label}_label"

    def faults(self) -> dict[str, Column]:
        """Map each rejection reason to its condition. Trimming and filling do not affect these."""
        required = [name for name in self.fields if name not in self.fills]
        violations = {f"required({name})": isnull(name) for name in required}
        label = col(self.label)
        violations[f"check({self.label})"] = label.isNotNull() & ~trim(label).isin(
            *self.classes
        )
        return violations


def trim_string_columns(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Trim Unicode whitespace from the string columns in ``fields``."""
    return rows.withColumns(
        {name: trim(col(name)) for name in text_columns(rows, fields)}
    )


def trim_and_fill(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Trim strings and fill nulls without dropping any rows."""
    return trim_string_columns(rows, rules.fields).fillna(dict(rules.fills))


def filter_valid_rows(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows that pass validation."""
    return rows.filter(~any_of(rules.faults().values()))


def rejected_rows(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows that fail validation, with their original values and a ``reason``."""
    violations = rules.faults()
    return rows.filter(any_of(violations.values())).withColumn(
        "reason", concat_matching_labels(violations)
    )


def deduplicate_keep_first(
    rows: DataFrame, fields: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``fields``, keeping the row with the lowest ``key``. Nulls compare equal.

    Partial aggregation collapses duplicates before the shuffle, however many there are.
    """
    if len(key) == 1:
        return (
            rows.groupBy(*fields).agg(F.min(key[0]).alias(key[0])).select(*key, *fields)
        )
    # min() over a struct forces a sort-based aggregation; a leading hash keeps the sort cheap.
    first_rows = rows.groupBy(row_hash(fields), *fields).agg(
        F.min(struct(*key)).alias("_first")
    )
    return first_rows.select("_first.*", *fields)


def with_binary_label(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add the binary (0/1) label column, with 1 for the positive class."""
    return rows.withColumn(
        rules.flag_column, (col(rules.label) == rules.classes[1]).cast("int")
    )


def clean(rows: DataFrame, rules: CleaningRules, key: Sequence[str]) -> DataFrame:
    """Drop invalid rows, trim strings, fill nulls, deduplicate and add the binary label."""
    filled = trim_and_fill(filter_valid_rows(rows, rules), rules)
    return with_binary_label(deduplicate_keep_first(filled, rules.fields, key), rules)


def fill_and_flag_duplicates(
    distinct_rows: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Fill nulls in valid, deduplicated rows and flag new duplicates as ``equal_after_fill``.

    Only rows containing a fill value can have become duplicates, so only those are shuffled. They
    differed only in which of the k fill columns were null, so a window has at most 2^k rows.
    """
    filled = filter_valid_rows(distinct_rows, rules).fillna(dict(rules.fills))
    has_fill_value = any_of(col(name) == value for name, value in rules.fills.items())
    is_duplicate = count("*").over(Window.partitionBy(*rules.fields)) > 1
    candidates = filled.filter(has_fill_value).withColumn(
        "equal_after_fill", is_duplicate
    )
    unaffected = filled.filter(~has_fill_value).withColumn(
        "equal_after_fill", lit(False)
    )
    return candidates.unionByName(unaffected)


def find_unexpected_labels(
    rows: DataFrame, rules: CleaningRules, key: str
) -> DataFrame:
    """Return the row count and lowest ``key`` for each null or unknown label, after trimming."""
    counts = rows.groupBy(trim(col(rules.label)).alias("value")).agg(
        count("*").alias("row_count"), F.min(key).alias(f"first_{key}")
    )
    value = col("value")
    return counts.filter(value.isNull() | ~value.isin(*rules.classes)).select(
        when(value.isNull(), "missing").otherwise("unexpected").alias("kind"),
        coalesce(value, lit("")).alias("value"),
        "row_count",
        f"first_{key}",
    )


def check_readiness(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return ``(check_name, violations, passed)`` for five quality checks sharing one shuffle."""
    distinct_rows = rows.groupBy(*rules.fields).agg(count("*").alias("_copies"))
    return _run_checks(
        distinct_rows, rules, col("_copies"), surplus=F.sum(col("_copies") - 1)
    )


def check_readiness_by_hash(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Run the ``check_readiness`` checks on a stored table expected to have few or no duplicates.

    Only a hash of each row is shuffled. Rows that share a hash are then compared in full.
    """
    hashed = rows.select(*rules.fields, row_hash(rules.fields).alias("_hash"))
    duplicate_hashes = measured(
        hashed.groupBy("_hash").count().filter(col("count") > 1)
    )
    candidates = hashed.join(duplicate_hashes, "_hash", "left_semi")
    duplicate_count = (
        duplicate_summary(candidates, rules.fields).select("surplus_rows").scalar()
    )
    return _run_checks(
        rows.withColumn("_surplus", duplicate_count), rules, lit(1), F.max("_surplus")
    )


def _run_checks(
    rows: DataFrame, rules: CleaningRules, row_weight: Column, surplus: Column
) -> DataFrame:
    label = col(rules.label)
    null_count = sum_of(isnull(name).cast("int") for name in rules.fields)
    violations = {
        "not_empty": (count("*") == 0).cast("bigint"),
        "no_nulls": F.sum(row_weight * null_count),
        "no_duplicates": surplus,
        "known_labels": F.sum(
            when(label.isin(*rules.classes), 0).otherwise(row_weight)
        ),
        "both_classes": sum_of(
            (count_if(label == name) == 0).cast("bigint") for name in rules.classes
        ),
    }
    checks = aggregate_to_rows(
        rows,
        (
            {"check_name": name, "violations": zeroifnull(n)}
            for name, n in violations.items()
        ),
    )
    return checks.withColumn("passed", col("violations") == 0)
