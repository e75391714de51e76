"""Initial bulk load of related tables from raw, unvalidated extracts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from tallymill.functions.logic import concat_matching_labels, all_not_null
from tallymill.operators.constraints import (
    IDENTITY_COLUMN,
    TableRules,
    Tables,
    deduplicate_with_counts,
    sort_tables_topologically,
    row_counts,
    unique_violation_label,
)
from tallymill.operators.guards import require_no_violations
from tallymill.operators.joins import count_by_key, join_to_parent
from tallymill.operators.reshape import combine_counts, union_with_label
from tallymill.operators.sizing import measured, task_count
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

# A quarantined row's reason lists labels such as ``unique(building,room_no)``.
_RULE_LABEL_PATTERN = r"(\w+)\(([^)]*)\)"


def load_tables(
    extracts: Tables, rules: Sequence[TableRules], output: Output, strict: bool = False
) -> DataFrame:
    """Write each table and its ``<table>_rejected`` quarantine table in dependency order.

    The caller is responsible for publishing. Child tables are validated against the loaded
    parents, so rejections cascade. With ``strict``, any rejected row raises an error. Returns each
    table's ``input_rows``, broken down into ``repeated_rows``, ``rejected_rows`` and
    ``loaded_rows``; the last is counted from the written output.
    """

    def load_table(table: TableRules) -> DataFrame:
        parents = {
            field.parent: output.read(field.parent) for field in table.foreign_keys
        }
        validated_df = validate_extract(extracts[table.name], table, parents)
        quarantine_table = _quarantine_table_name(table)
        target_table = when(isnull("reason"), table.name).otherwise(quarantine_table)
        columns = {table.name: table.columns, quarantine_table: validated_df.columns}
        validated_df = output.replace_routed(validated_df, target_table, columns)
        if strict:
            message = f"a row of {table.name} breaks a rule"
            require_no_violations(output.read(quarantine_table), message, table.columns)
        return validated_df.select("copies", "reason")

    results = {}
    for batch in sort_tables_topologically(rules):
        results |= run_concurrently(
            output.spark, {table.name: partial(load_table, table) for table in batch}
        )
    return _build_load_audit(results, output)


def validate_extract(
    extract: DataFrame, table: TableRules, parents: Tables
) -> DataFrame:
    """Deduplicate an extract, adding ``copies`` and a ``reason`` listing every violated rule.

    When distinct rows share a unique key, only the row with the lowest ``id`` passes that check.
    Tables without ids have no tiebreaker, so all conflicting rows fail.
    """
    deduped_df = deduplicate_with_counts(extract, table)
    if not table.has_identity:
        # Without ids, deduplication requires a shuffle; materialize so it only runs once.
        deduped_df = materialize(deduped_df)
    joined_df = deduped_df
    violations = table.row_faults()
    num_tasks = task_count(extract, *parents.values())
    for i, key in enumerate(table.unique):
        conflict_column = f"_holder_{i}"
        conflicts_df = measured(
            _find_conflicting_keys(deduped_df, table, key, conflict_column)
        )
        joined_df = join_to_parent(
            joined_df, conflicts_df, key, "left", skewed_like=extract, tasks=num_tasks
        )
        violates_unique = (
            col(conflict_column) != col(IDENTITY_COLUMN)
            if table.has_identity
            else isnotnull(conflict_column)
        )
        violations[unique_violation_label(key)] = violates_unique
    for field in table.foreign_keys:
        match_column = f"_found_{field.name}"
        parent_ids = parents[field.parent].select(
            col(IDENTITY_COLUMN).alias(field.name), lit(True).alias(match_column)
        )
        joined_df = join_to_parent(
            joined_df,
            parent_ids,
            [field.name],
            "left",
            skewed_like=extract,
            tasks=num_tasks,
        )
        violations[f"parent({field.name})"] = isnotnull(field.name) & isnull(
            match_column
        )
    return joined_df.select(
        *table.stored_columns(),
        "copies",
        concat_matching_labels(violations).alias("reason"),
    )


def count_rejections(rules: Sequence[TableRules], output: Output) -> DataFrame:
    """Count rows quarantined by ``load_tables`` as ``(table_name, rule, column_names, row_count)``.

    Each row is counted under every rule it violates, and once under the rule ``any``, which is
    listed even for tables without rejections.
    """
    rejected = {
        table.name: output.read(_quarantine_table_name(table)).select("reason")
        for table in rules
    }
    label = explode(regexp_extract_all("reason", lit(_RULE_LABEL_PATTERN), 0)).alias(
        "label"
    )
    labels_df = union_with_label(rejected, "table_name").select("table_name", label)
    rule_counts = labels_df.groupBy(
        "table_name",
        regexp_extract("label", _RULE_LABEL_PATTERN, 1).alias("rule"),
        regexp_extract("label", _RULE_LABEL_PATTERN, 2).alias("column_names"),
    ).agg(count("*").alias("row_count"))
    totals = row_counts(rejected).withColumns(
        {"rule": lit("any"), "column_names": lit("*")}
    )
    return rule_counts.replace("parent", "reference", "rule").unionByName(totals)


def _quarantine_table_name(table: TableRules) -> str:
    return f"{table.name}_rejected"


def _find_conflicting_keys(
    deduped_df: DataFrame, table: TableRules, key: Sequence[str], conflict_column: str
) -> DataFrame:
    """Find duplicate keys; ``conflict_column`` holds the lowest id, or True if there are no ids."""
    id_or_flag = col(IDENTITY_COLUMN) if table.has_identity else lit(True)
    keyed_df = deduped_df.filter(all_not_null(key)).withColumn(
        conflict_column, id_or_flag
    )
    return (
        count_by_key(keyed_df, key, "_rows", {conflict_column: F.min})
        .filter(col("_rows") > 1)
        .drop("_rows")
    )


def _build_load_audit(results: Tables, output: Output) -> DataFrame:
    validation_counts = union_with_label(results, "table_name").select(
        "table_name",
        col("copies").alias("input_rows"),
        (col("copies") - 1).alias("repeated_rows"),
        isnotnull("reason").cast("int").alias("rejected_rows"),
    )
    loaded_counts = row_counts(
        {name: output.read(name) for name in results}, "loaded_rows"
    )
    return combine_counts([validation_counts, loaded_counts], "table_name")
