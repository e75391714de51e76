"""Stratified k-fold cross-validation: each row is scored once, by a model trained without it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp

from tallymill.errors import InsufficientData
from tallymill.model.classes import count_class_sizes, assign_stratified_folds
from tallymill.model.classifier import train_classifier
from tallymill.model.evaluation import confusion_counts, summary_metrics
from tallymill.operators.profile import value_counts
from tallymill.operators.reshape import aggregate_to_rows, union_with_label
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def cross_validate(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    key: Sequence[str],
    folds: int = 5,
) -> DataFrame:
    """Return sizes and test metrics per stratified ``fold``, plus ``mean`` and ``std`` rows.

    Fill values, scales, levels and class weights are refitted without the test fold to prevent
    data leakage. Value counts are computed once per fold and summed over each model's training
    folds. Models are trained concurrently. Raises if a class has fewer rows than there are folds.
    """
    sizes = count_class_sizes(rows, label)
    if min(sizes.values()) < folds:
        raise InsufficientData(
            f"{folds} folds need as many rows in each class, not {sizes}"
        )
    folds_df = assign_stratified_folds(rows, label, key, folds)
    fold_counts = {
        tuple(fields): materialize(value_counts(folds_df, fields, by=["fold"]))
        for fields in (numeric, categorical)
        if fields
    }

    def count_train_values(test_fold: int, fields: Sequence[str]) -> DataFrame:
        train_counts = fold_counts[tuple(fields)].filter(col("fold") != test_fold)
        return train_counts.groupBy("column_name", "value").agg(
            F.sum("row_count").alias("row_count")
        )

    def evaluate_fold(fold: int) -> DataFrame:
        test_sizes = {
            value: len(range(fold, size + 1, folds)) for value, size in sizes.items()
        }
        train_sizes = {value: size - test_sizes[value] for value, size in sizes.items()}
        is_test = col("fold") == fold
        train_df = folds_df.filter(~is_test)
        count_values = partial(count_train_values, fold)
        model = train_classifier(
            train_df,
            numeric,
            categorical,
            label,
            sizes=train_sizes,
            count_values=count_values,
        )
        scored_df = model.predict(folds_df.filter(is_test))
        scored_df = materialize(scored_df.select(label, "probability", "prediction"))
        return summary_metrics(
            confusion_counts(scored_df, label), scored_df, label
        ).select(
            lit(sum(train_sizes.values())).cast("bigint").alias("train_rows"),
            lit(sum(test_sizes.values())).cast("bigint").alias("test_rows"),
            *METRICS,
        )

    steps = {str(fold): partial(evaluate_fold, fold) for fold in range(1, folds + 1)}
    fold_metrics = materialize(
        union_with_label(run_concurrently(rows.sparkSession, steps), "fold")
    )
    summaries = (
        {"fold": name, **{metric: agg_fn(metric) for metric in METRICS}}
        for name, agg_fn in {"mean": avg, "std": stddev_samp}.items()
    )
    return fold_metrics.unionByName(
        aggregate_to_rows(fold_metrics, summaries), allowMissingColumns=True
    )
