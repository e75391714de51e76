"""Define constraints on related tables and audit stored rows against them.

Constraints follow SQL semantics: nulls pass check and foreign key constraints, and a key containing
a null never violates uniqueness. Strings are compared exactly and measured in code points.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallymill.functions.logic import any_of, all_not_null
from tallymill.operators.joins import count_by_key
from tallymill.operators.reshape import (
    aggregate_to_rows,
    explode_records,
    union_with_label,
    union_all,
)

IDENTITY_COLUMN = "id"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` and ``default`` are Spark SQL expressions. For a foreign key, ``parent`` names the
    table whose ``id`` the column references.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    check: str | None = None
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableRules:
    """A table's fields and unique keys.

    A field named ``id`` is an auto-incrementing identity column, so loads assume it is unique.
    ``identity_audit`` verifies that assumption.
    """

    name: str
    fields: Sequence[Field]
    unique: Sequence[Sequence[str]]

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The declared schema as DDL."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def has_identity(self) -> bool:
        """Whether the table has an ``id`` identity column."""
        return IDENTITY_COLUMN in self.columns

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference a parent table."""
        return [field for field in self.fields if field.parent]

    def stored_columns(self) -> list[Column]:
        """Return the columns in schema order, cast to their declared types."""
        return [col(field.name).cast(field.type) for field in self.fields]

    def row_faults(self) -> dict[str, Column]:
        """Map each row-level constraint's label to its violation condition."""
        violations = {}
        for field in self.fields:
            if field.required:
                violations[f"required({field.name})"] = isnull(field.name)
            if field.max_length is not None:
                violations[f"length({field.name})"] = _is_too_long(field)
            if field.check:
                violations[f"check({field.name})"] = _fails_check(field)
        return violations


def unique_violation_label(key: Sequence[str]) -> str:
    """Return the label used for a unique key violation in quarantine tables."""
    return f"unique({','.join(key)})"


def sort_tables_topologically(rules: Iterable[TableRules]) -> list[list[TableRules]]:
    """Group tables into dependency levels, with each table's parents in earlier levels."""
    by_name = {table.name: table for table in rules}
    sorter = TopologicalSorter()
    for name, table in by_name.items():
        sorter.add(
            name,
            *(field.parent for field in table.foreign_keys if field.parent in by_name),
        )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([by_name[name] for name in ready])
        sorter.done(*ready)
    return levels


def deduplicate_with_counts(df: DataFrame, table: TableRules) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    if table.has_identity:
        return df.select(*table.columns, lit(1).cast("bigint").alias("copies"))
    return count_by_key(df, table.columns, "copies")


def row_counts(tables: Tables, count_column: str = "row_count") -> DataFrame:
    """Return each table's row count as ``(table_name, <count_column>)``."""
    counts = {
        name: df.agg(count("*").alias(count_column)) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def null_violations(tables: Tables, rules: Iterable[TableRules]) -> DataFrame:
    """Return ``total_rows``, ``null_rows`` and ``passed`` for each required column."""

    def build_metrics(field: Field) -> dict[str, object]:
        total = count("*")
        null_count = total - count(field.name)
        return {"column_name": field.name, "total_rows": total, "null_rows": null_count}

    required_fields = {
        table.name: [field for field in table.fields if field.required]
        for table in rules
    }
    counts = {
        name: aggregate_to_rows(tables[name], map(build_metrics, fields))
        for name, fields in required_fields.items()
        if fields
    }
    return union_with_label(counts, "table_name").withColumn(
        "passed", col("null_rows") == 0
    )


def length_violations(tables: Tables, rules: Iterable[TableRules]) -> DataFrame:
    """Return ``max_allowed``, ``longest`` and ``too_long_rows`` for each length-limited column."""

    def build_metrics(field: Field) -> dict[str, object]:
        return {
            "column_name": field.name,
            "max_allowed": field.max_length,
            "longest": F.max(char_length(field.name)),
            "too_long_rows": count_if(_is_too_long(field)),
        }

    max_length_fields = {
        table.name: [field for field in table.fields if field.max_length]
        for table in rules
    }
    lengths = {
        name: aggregate_to_rows(tables[name], map(build_metrics, fields))
        for name, fields in max_length_fields.items()
        if fields
    }
    return union_with_label(lengths, "table_name")


def check_violations(tables: Tables, rules: Iterable[TableRules]) -> DataFrame:
    """Return the ``row_count`` for each column and ``value`` that violates a check constraint."""

    def build_violation(field: Field) -> dict[str, object]:
        value = when(_fails_check(field), col(field.name).cast("string"))
        return {"column_name": field.name, "value": value}

    check_fields = {
        table.name: [field for field in table.fields if field.check] for table in rules
    }
    violations = {
        name: tables[name]
        .filter(any_of(map(_fails_check, fields)))
        .select(explode_records(map(build_violation, fields)))
        for name, fields in check_fields.items()
        if fields
    }
    return (
        union_with_label(violations, "table_name")
        .filter(isnotnull("value"))
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def duplicate_keys(tables: Tables, rules: Iterable[TableRules]) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` for each duplicated value of a unique key."""

    def find_duplicates(table: TableRules, key: Sequence[str]) -> DataFrame:
        non_null_df = tables[table.name].filter(all_not_null(key))
        distinct_df = deduplicate_with_counts(non_null_df, table).withColumnRenamed(
            "copies", "row_count"
        )
        return (
            count_by_key(
                distinct_df,
                key,
                "distinct_rows",
                {"row_count": F.sum},
                skewed_like=non_null_df,
            )
            .filter(col("row_count") > 1)
            .select(
                lit(table.name).alias("table_name"),
                lit(",".join(key)).alias("key_columns"),
                array(*(col(name).cast("string") for name in key)).alias("key_values"),
                "row_count",
                "distinct_rows",
            )
        )

    return union_all(
        find_duplicates(table, key) for table in rules for key in table.unique
    )


def orphan_keys(tables: Tables, rules: Iterable[TableRules]) -> DataFrame:
    """Return the ``row_count`` per foreign key and ``missing_id`` absent from the parent table."""

    def find_orphans(table: TableRules, field: Field) -> DataFrame:
        # Aggregate first so the join sees one row per id, however many child rows reference it.
        id_counts = (
            tables[table.name]
            .filter(isnotnull(field.name))
            .groupBy(col(field.name).alias(IDENTITY_COLUMN))
            .agg(count("*").alias("row_count"))
        )
        return id_counts.join(
            tables[field.parent].select(IDENTITY_COLUMN), IDENTITY_COLUMN, "left_anti"
        ).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            col(IDENTITY_COLUMN).alias("missing_id"),
            lit(field.parent).alias("parent_table"),
            "row_count",
        )

    return union_all(
        find_orphans(table, field) for table in rules for field in table.foreign_keys
    )


def identity_audit(tables: Tables, rules: Iterable[TableRules]) -> DataFrame:
    """Audit each ``id`` column as a primary key, reporting its range, nulls and duplicates."""

    def audit_ids(df: DataFrame) -> DataFrame:
        row_count = col("count")
        is_null = isnull(IDENTITY_COLUMN)
        id_counts = df.groupBy(IDENTITY_COLUMN).count()
        return id_counts.agg(
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(is_null, row_count))).alias("null_ids"),
            zeroifnull(F.sum(when(~is_null, row_count - 1))).alias("repeated_ids"),
            F.min(IDENTITY_COLUMN).alias("lowest_id"),
            F.max(IDENTITY_COLUMN).alias("highest_id"),
        )

    audits = {
        table.name: audit_ids(tables[table.name])
        for table in rules
        if table.has_identity
    }
    passed = (col("null_ids") == 0) & (col("repeated_ids") == 0)
    return union_with_label(audits, "table_name").withColumn("passed", passed)


def _is_too_long(field: Field) -> Column:
    return char_length(field.name) > field.max_length


def _fails_check(field: Field) -> Column:
    return ~expr(field.check)
