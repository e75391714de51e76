"""Class sizes, class weights and exact stratified splits and folds for a binary (0/1) label."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    row_number,
    shiftright,
    struct,
    when,
)

from tallymill.errors import InsufficientData, RuleViolation
from tallymill.functions.logic import row_hash
from tallymill.operators.ranking import with_position_in_few_groups
from tallymill.sources.scratch import materialize

TRAIN, TEST = "train", "test"

ClassSizes = Mapping[int, int]


def count_class_sizes(df: DataFrame, label: str) -> ClassSizes:
    """Count the rows per class. Raises if a class is missing or a label is not 0 or 1."""
    counts = (count_if(col(label) == value) for value in (0, 1))
    total, negatives, positives = df.agg(count("*"), *counts).first()
    if negatives + positives < total:
        raise RuleViolation(
            f"{label} is neither 0 nor 1 in {total - negatives - positives} rows"
        )
    if not negatives or not positives:
        raise InsufficientData(
            f"both classes are needed, but {label} is 0 in {negatives} rows and 1 in {positives}"
        )
    return {0: negatives, 1: positives}


def compute_balanced_weights(sizes: ClassSizes) -> dict[int, float]:
    """Compute class weights so that each class's total weight is half the total row count."""
    return {value: sum(sizes.values()) / (2 * size) for value, size in sizes.items()}


def lookup_by_class(label: str, values: Mapping[int, float]) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return when(col(label) == 1, values[1]).otherwise(values[0])


def compute_test_sizes(sizes: ClassSizes, test_fraction: Fraction) -> ClassSizes:
    """Compute test rows per class, rounding the total up and class 1's portion half up."""
    total = sum(sizes.values())
    test_size = math.ceil(total * test_fraction)
    positives = math.floor(Fraction(test_size * sizes[1], total) + Fraction(1, 2))
    return {0: test_size - positives, 1: positives}


def stratified_split(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    test_fraction: Fraction,
    seed: int,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``compute_test_sizes`` rows per class, else ``train``.

    Each row's unique ``key`` is hashed with the seed, and the lowest hashes in each class form the
    test set, so the split is independent of partitioning and row order. Only each class's cutoff
    is needed, so the input is scanned without a full sort or shuffle. Class ``sizes`` are counted
    if not provided.
    """
    sizes = sizes or count_class_sizes(df, label)
    hashed_df = df.withColumn(
        "_ticket", struct(row_hash(key, seed).alias("draw"), *key)
    )
    test_sizes = compute_test_sizes(sizes, test_fraction)
    cutoffs = _find_split_cutoffs(
        hashed_df, label, test_sizes, largest_class=max(sizes.values())
    )
    # Safe to broadcast: one row per class.
    joined_df = hashed_df.join(broadcast(materialize(cutoffs)), label, "left")
    split = when(col("_ticket") <= col("_last_ticket"), TEST).otherwise(TRAIN)
    return joined_df.select(*df.columns, split.alias("split"))


def assign_stratified_folds(
    df: DataFrame, label: str, key: Sequence[str], folds: int
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin within each class in unique ``key`` order."""
    ranked_df = with_position_in_few_groups(df, [label], key, "fold")
    return ranked_df.withColumn("fold", ((col("fold") - 1) % folds + 1).cast("int"))


def _find_split_cutoffs(
    hashed_df: DataFrame, label: str, ranks: ClassSizes, largest_class: int
) -> DataFrame:
    """Find the sort key (``_ticket``) at the given rank in each class.

    Hashes are uniform, so their leading bits divide n rows into about sqrt(n) buckets of about
    sqrt(n) rows. Cumulative counts locate the bucket containing the rank, and only that bucket is
    sorted.
    """
    bits = max(largest_class.bit_length() // 2, 1)
    bucket = shiftright("_ticket.draw", 64 - bits)
    bucketed_df = hashed_df.select(label, "_ticket", bucket.alias("bucket"))
    bucket_counts = bucketed_df.groupBy(label, "bucket").count()
    offset = F.sum("count").over(Window.partitionBy(label).orderBy("bucket")) - col(
        "count"
    )
    cutoff_buckets = bucket_counts.withColumn(
        "wanted", lookup_by_class(label, ranks) - offset
    ).filter(col("wanted").between(1, col("count")))
    # Safe to broadcast: one cutoff bucket per class.
    candidates = bucketed_df.join(broadcast(cutoff_buckets), [label, "bucket"])
    rank = row_number().over(Window.partitionBy(label, "bucket").orderBy("_ticket"))
    return (
        candidates.withColumn("rank", rank)
        .filter(col("rank") == col("wanted"))
        .select(label, col("_ticket").alias("_last_ticket"))
    )
