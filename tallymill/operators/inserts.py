"""Validate inserts and determine their outcomes without modifying any table.

An insert has a unique ``seq`` (submission order), the name of its ``target`` table, a list of
``omitted`` columns, and its values. It carries no ids and references its parents by natural key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallymill.functions.logic import (
    first_matching_label,
    concat_matching_labels,
    all_not_null,
)
from tallymill.operators.constraints import (
    IDENTITY_COLUMN,
    Field,
    TableRules,
    Tables,
    unique_violation_label,
)
from tallymill.operators.joins import anti_join, join_to_parent, prefilter_by_keys
from tallymill.operators.reshape import explode_records
from tallymill.operators.sizing import measured
from tallymill.sources.scratch import materialize

INSERTED = "inserted"
SKIPPED = "skipped"
REJECTED = "rejected"
HELD = "held"


@dataclass(frozen=True)
class ForeignKeyLookup:
    """A natural key lookup for the id of ``subject`` in the ``parent`` table.

    ``on`` maps each join key in the insert to the corresponding parent column.
    """

    subject: str
    parent: str
    on: Mapping[str, str]

    @property
    def id_column(self) -> str:
        """The column where ``resolve`` stores the parent id if exactly one row matches."""
        return f"{self.subject}_id"

    @property
    def matches_column(self) -> str:
        """The column where ``resolve`` stores the match count, or null if nothing matches."""
        return f"{self.subject}_matches"

    @property
    def is_unknown(self) -> Column:
        """Whether no parent row matches. Only valid after ``resolve``."""
        return isnull(self.matches_column)

    @property
    def is_ambiguous(self) -> Column:
        """Whether multiple parent rows match. Only valid after ``resolve``."""
        return zeroifnull(self.matches_column) > 1


@dataclass(frozen=True)
class InsertTarget:
    """A target table for inserts.

    Conflicts on the first unique key are skipped so that rows can be resubmitted; conflicts on any
    other are rejected. ``computed`` maps derived columns to their Spark SQL expressions.
    """

    table: TableRules
    lookups: Sequence[ForeignKeyLookup] = ()
    computed: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name of the table."""
        return self.table.name


def filter_by_target(inserts: DataFrame, target: InsertTarget) -> DataFrame:
    """Return the inserts for the given target table."""
    return inserts.filter(col("target") == target.name)


def value_or_default(column: Field) -> Column:
    """Return the default if the column was omitted, otherwise the supplied value, even if null."""
    default = expr(column.default).cast(column.type)
    return when(_is_omitted(column), default).otherwise(col(column.name))


def trace_defaults(inserts: DataFrame, targets: Sequence[InsertTarget]) -> DataFrame:
    """Return the string ``value`` and its ``origin`` for each insert and column with a default."""

    def build_trace(target: InsertTarget, column: Field) -> dict[str, object]:
        origins = {"default": _is_omitted(column), "explicit_null": isnull(column.name)}
        return {
            "_owner": target.name,
            "column_name": column.name,
            "origin": first_matching_label(origins, otherwise="given"),
            "value": value_or_default(column).cast("string"),
        }

    traces = [
        build_trace(target, column)
        for target in targets
        for column in target.table.fields
        if column.default
    ]
    traced = inserts.select("seq", "target", explode_records(traces))
    return traced.filter(col("_owner") == col("target")).drop("_owner")


def resolve(
    rows: DataFrame, lookups: Sequence[ForeignKeyLookup], tables: Tables
) -> DataFrame:
    """Add each lookup's parent id and match count without dropping or duplicating rows.

    A lookup may use an id resolved by an earlier one.
    """
    resolved = rows
    for lookup in lookups:
        join_keys = list(lookup.on)
        key_source = rows if set(join_keys) <= set(rows.columns) else resolved
        candidates = tables[lookup.parent].select(
            IDENTITY_COLUMN,
            *(
                col(parent_key).alias(child_key)
                for child_key, parent_key in lookup.on.items()
            ),
        )
        match_count = count("*")
        lookup_df = (
            prefilter_by_keys(
                candidates.filter(all_not_null(join_keys)), key_source, join_keys
            )
            .groupBy(*join_keys)
            .agg(
                when(match_count == 1, F.min(IDENTITY_COLUMN)).alias(lookup.id_column),
                match_count.alias(lookup.matches_column),
            )
        )
        resolved = join_to_parent(
            resolved, lookup_df, join_keys, "left", skewed_like=key_source
        )
    return resolved


def validate_inserts(
    inserts: DataFrame,
    target: InsertTarget,
    tables: Tables,
    pending_tables: Sequence[str] = (),
    prior_rejects: DataFrame | None = None,
) -> DataFrame:
    """Return ``seq``, the values to store, ``outcome`` and ``reason`` per insert into the target.

    A row is ``rejected`` if a lookup is ambiguous or it violates a row-level constraint. Remaining
    rows are compared with the table and with earlier rows: they are ``skipped`` on a conflict with
    the first unique key, ``rejected`` on a conflict with any other, and otherwise ``inserted``. A
    row is ``held`` if its only problem is a parent that has not yet arrived in ``pending_tables``.

    ``prior_rejects`` contains the rejected inserts of earlier batches, with their ``reason``. One
    that claimed a unique key and failed only on a later key keeps that claim, as it would within
    a single batch.
    """
    validated = _apply_row_checks(
        filter_by_target(inserts, target), target, tables, pending_tables
    )
    for index, key in enumerate(target.table.unique):
        conflict_outcome = SKIPPED if index == 0 else REJECTED
        existing_keys = tables[target.name].select(*key)
        later_key_labels = [
            unique_violation_label(later_key)
            for later_key in target.table.unique[index + 1 :]
        ]
        if prior_rejects is not None and later_key_labels:
            later_key_rejects = filter_by_target(prior_rejects, target).filter(
                col("reason").isin(later_key_labels)
            )
            existing_keys = existing_keys.union(later_key_rejects.select(*key))
        validated = _resolve_key_conflicts(
            materialize(validated), key, existing_keys, conflict_outcome
        )
    return validated


def _is_omitted(column: Field) -> Column:
    return array_contains("omitted", column.name)


def _apply_row_checks(
    rows: DataFrame, target: InsertTarget, tables: Tables, pending_tables: Sequence[str]
) -> DataFrame:
    """Apply all checks that do not compare inserts with each other."""
    table = target.table
    values = {
        column.name: value_or_default(column)
        for column in table.fields
        if column.default
    }
    values |= {name: expr(expression) for name, expression in target.computed.items()}
    direct_lookups = list(
        takewhile(lambda lookup: set(lookup.on) <= set(rows.columns), target.lookups)
    )
    resolved = resolve(rows.withColumns(values), direct_lookups, tables)
    if chained_lookups := target.lookups[len(direct_lookups) :]:
        # A lookup reads its input several times, so materialize it to avoid rerunning prior joins.
        # Spark cannot prune columns across that write, so drop unused ones to keep the joins narrow.
        required_columns = _get_required_columns(
            target, chained_lookups, pending_tables
        )
        pruned = resolved.select(
            [name for name in resolved.columns if name in required_columns]
        )
        resolved = resolve(measured(pruned), chained_lookups, tables)

    violations = {
        f"ambiguous({lookup.subject})": lookup.is_ambiguous for lookup in target.lookups
    }
    violations |= table.row_faults()
    # Ids are assigned later, and only to inserted rows.
    violations.pop(f"required({IDENTITY_COLUMN})", None)
    pending_conditions = _waits(target.lookups, pending_tables)
    for column, is_pending in pending_conditions.items():
        if (label := f"required({column})") in violations:
            violations[label] &= ~is_pending
    validated = resolved.withColumns(
        {
            "_faults": concat_matching_labels(violations),
            "_waits": concat_matching_labels(
                {
                    f"awaits({column})": condition
                    for column, condition in pending_conditions.items()
                }
            ),
        }
    )
    outcomes = {REJECTED: isnotnull("_faults"), HELD: isnotnull("_waits")}
    return validated.select(
        "seq",
        *(name for name in table.columns if name != IDENTITY_COLUMN),
        first_matching_label(outcomes, otherwise=INSERTED).alias("outcome"),
        coalesce("_faults", "_waits").alias("reason"),
    )


def _get_required_columns(
    target: InsertTarget,
    chained_lookups: Sequence[ForeignKeyLookup],
    pending_tables: Sequence[str],
) -> set[str]:
    """Return the columns that row validation needs once only ``chained_lookups`` remain."""
    required_columns = {"seq", *target.table.columns}
    for lookup in target.lookups:
        required_columns |= {lookup.id_column, lookup.matches_column}
        if lookup in chained_lookups or lookup.parent in pending_tables:
            required_columns |= set(lookup.on)
    return required_columns


def _waits(
    lookups: Sequence[ForeignKeyLookup], pending_tables: Sequence[str]
) -> dict[str, Column]:
    """Map each id column to whether it is null only because its parent has not yet arrived.

    Every join key must be non-null or itself pending.
    """
    pending_conditions: dict[str, Column] = {}
    for lookup in lookups:
        if lookup.parent in pending_tables:
            is_pending = lookup.is_unknown
            for key in lookup.on:
                is_pending &= isnotnull(key) | pending_conditions.get(key, lit(False))
            pending_conditions[lookup.id_column] = is_pending
    return pending_conditions


def _resolve_key_conflicts(
    validated: DataFrame, key: Sequence[str], existing_keys: DataFrame, loss: str
) -> DataFrame:
    """Accept the earliest row for each new key value and give conflicting rows outcome ``loss``.

    Accepted rows are found by aggregation and joined back on the unique ``seq``, so even a heavily
    skewed key does not overload a single task.
    """
    is_candidate = (col("outcome") == INSERTED) & all_not_null(key)
    earliest = (
        validated.filter(is_candidate).groupBy(*key).agg(F.min("seq").alias("seq"))
    )
    accepted = anti_join(earliest, existing_keys, key).select(
        "seq", lit(True).alias("_wins")
    )
    has_conflict = is_candidate & isnull("_wins")
    outcome_columns = {
        "outcome": when(has_conflict, loss).otherwise(col("outcome")),
        "reason": when(has_conflict, unique_violation_label(key)).otherwise(
            col("reason")
        ),
    }
    return (
        validated.join(accepted, "seq", "left")
        .withColumns(outcome_columns)
        .drop("_wins")
    )
