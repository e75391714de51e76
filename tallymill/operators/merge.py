"""Idempotent insert-only merges: existing rows are never updated, and replays add nothing."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallymill.operators.constraints import (
    IDENTITY_COLUMN,
    Tables,
    sort_tables_topologically,
    row_counts,
)
from tallymill.operators.guards import require_no_violations
from tallymill.operators.inserts import (
    INSERTED,
    REJECTED,
    InsertTarget,
    validate_inserts,
)
from tallymill.operators.joins import anti_join, prefilter_by_keys
from tallymill.operators.ranking import with_position
from tallymill.operators.reshape import combine_counts, union_with_label, union_all
from tallymill.operators.sizing import fits_broadcast, measured
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

QUARANTINE_TABLE = "rejected_inserts"

# Generated IDs never get this high, and skipping past a larger dangling ID could overflow a bigint.
_MAX_REACHABLE_ID = 2**62


@dataclass(frozen=True)
class MergeResult:
    """The rows ``added`` to each target table, and the validation result of every insert.

    ``verdicts`` has the columns ``table_name``, ``seq``, ``outcome`` and ``reason``.
    """

    added: Tables
    verdicts: DataFrame

    def with_outcome(
        self, inserts: DataFrame, outcome: str, existing: DataFrame | None = None
    ) -> DataFrame:
        """Return the original inserts that have the given outcome, with their ``reason``.

        Inserts whose ``seq`` is already in ``existing`` are excluded.
        """
        matching = self.verdicts.filter(col("outcome") == outcome).select(
            "seq", "reason"
        )
        matching = measured(
            matching if existing is None else anti_join(matching, existing, ["seq"])
        )
        if not fits_broadcast(matching):
            # The join shuffles full insert rows, so first drop those that cannot match.
            inserts = prefilter_by_keys(inserts, matching, ["seq"])
        return inserts.join(matching, "seq")


def get_or_create_working_copies(
    output: Output, base: Tables, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the ``base`` tables, replacing the named ones with their copies in ``output``.

    A table is copied only on first use, so later runs build on earlier merges.
    """
    names = list(names)
    output.append_all({name: base[name] for name in names if name not in output})
    return {**base, **{name: output.read(name) for name in names}}


def merge_inserts(
    inserts: DataFrame,
    targets: Sequence[InsertTarget],
    tables: Tables,
    output: Output,
    strict: bool = False,
    hold_orphans: bool = False,
    resumed: bool = False,
) -> MergeResult:
    """Append valid inserts to their target tables in ``output``. The caller must publish it.

    ``tables`` is the current state of the targets and their parents. Parents are merged first, so
    parent and child rows can appear in any order within a batch. Rejected inserts are quarantined
    once each in ``rejected_inserts``, or raise an error if ``strict`` is set. ``hold_orphans``
    marks an insert as held instead of rejected if its parent could still arrive later. With
    ``resumed``, the inserts continue earlier merges and are validated as if all were one batch.
    """
    targets_by_name = {target.name: target for target in targets}
    pending_parents = list(targets_by_name) if hold_orphans else []
    prior_rejects = (
        output.read(QUARANTINE_TABLE)
        if resumed and QUARANTINE_TABLE in output
        else None
    )

    def merge_target(
        target: InsertTarget, current_tables: Tables
    ) -> tuple[DataFrame, DataFrame]:
        validated = materialize(
            validate_inserts(
                inserts, target, current_tables, pending_parents, prior_rejects
            )
        )
        if strict:
            rejected = validated.filter(col("outcome") == REJECTED)
            require_no_violations(
                rejected, f"an insert into {target.name} breaks a rule", ["seq"]
            )
        new_rows = validated.filter(col("outcome") == INSERTED)
        if target.table.has_identity:
            referencing_keys = _get_referencing_keys(target, targets, current_tables)
            new_rows = assign_surrogate_keys(
                new_rows, current_tables[target.name], referencing_keys
            )
        written = output.append(
            target.name, new_rows.select(target.table.stored_columns())
        )
        return written, validated.select("seq", "outcome", "reason")

    target_names = _get_target_table_names(inserts, list(targets_by_name))
    added, outcomes = {}, {}
    for level in sort_tables_topologically(
        targets_by_name[name].table for name in target_names
    ):
        current_tables = {**tables, **{name: output.read(name) for name in added}}
        jobs = {
            table.name: partial(
                merge_target, targets_by_name[table.name], current_tables
            )
            for table in level
        }
        for name, result in run_concurrently(output.spark, jobs).items():
            added[name], outcomes[name] = result

    merge_result = MergeResult(added, union_with_label(outcomes, "table_name"))
    _quarantine_new_rejects(merge_result, inserts, output)
    return merge_result


def assign_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, referencing_keys: Sequence[DataFrame]
) -> DataFrame:
    """Assign consecutive positive IDs in ``seq`` order, starting above the highest existing ID.

    ``referencing_keys`` are the foreign keys that reference the table. If a dangling key falls in
    the new ID range, numbering starts above all dangling keys so that orphaned child rows are not
    linked to an unrelated new row.
    """
    id_offset = max(existing.agg(F.max(IDENTITY_COLUMN)).first()[0] or 0, 0)
    if referencing_keys:
        dangling = union_all(referencing_keys).filter(
            col(IDENTITY_COLUMN).between(id_offset + 1, _MAX_REACHABLE_ID)
        )
        min_dangling, max_dangling = dangling.agg(
            F.min(IDENTITY_COLUMN), F.max(IDENTITY_COLUMN)
        ).first()
        if min_dangling is not None and min_dangling <= id_offset + new_rows.count():
            id_offset = max_dangling
    numbered = with_position(new_rows, [], ["seq"], IDENTITY_COLUMN)
    return numbered.withColumn(IDENTITY_COLUMN, col(IDENTITY_COLUMN) + id_offset)


def count_outcomes(validation_results: DataFrame, outcomes: Iterable[str]) -> DataFrame:
    """Count the inserts per ``table_name``, with one column for each outcome."""
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    return validation_results.groupBy("table_name").agg(*counts)


def build_merge_audit(
    before: Tables, counts: Sequence[DataFrame], output: Output
) -> DataFrame:
    """Return each table's ``rows_before``, summed ``counts`` and ``rows_after`` in ``output``."""
    after = {name: output.read(name) for name in before}
    metrics = [
        row_counts(before, "rows_before"),
        *counts,
        row_counts(after, "rows_after"),
    ]
    return combine_counts(metrics, "table_name")


def _get_target_table_names(inserts: DataFrame, names: list[str]) -> list[str]:
    """Return the names of the tables with inserts; at least one, so that the results have a schema."""
    if len(names) == 1:
        return names
    target_rows = (
        inserts.select("target").filter(col("target").isin(names)).distinct().collect()
    )
    return [row.target for row in target_rows] or names[:1]


def _get_referencing_keys(
    parent: InsertTarget, targets: Sequence[InsertTarget], tables: Tables
) -> list[DataFrame]:
    return [
        tables[child.name].select(col(foreign_key.name).alias(IDENTITY_COLUMN))
        for child in targets
        for foreign_key in child.table.foreign_keys
        if foreign_key.parent == parent.name
    ]


def _quarantine_new_rejects(
    merge_result: MergeResult, inserts: DataFrame, output: Output
) -> None:
    quarantined = output.read(QUARANTINE_TABLE) if QUARANTINE_TABLE in output else None
    output.append(
        QUARANTINE_TABLE, merge_result.with_outcome(inserts, REJECTED, quarantined)
    )
