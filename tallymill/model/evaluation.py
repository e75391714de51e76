"""Binary classification metrics. Labels and predictions are 0 or 1, and 1 is the positive class."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from tallymill.functions.logic import sum_of
from tallymill.functions.numbers import safe_divide, divide_or_zero
from tallymill.operators.profile import pad_missing_columns
from tallymill.operators.ranking import with_running_total
from tallymill.operators.reshape import explode_records

ALL_GROUPS = "*"

_CLASSES = (0, 1)


def confusion_counts(scored_df: DataFrame, label: str) -> DataFrame:
    """Return the four confusion matrix counts as one row, used as ``counts`` by the reports."""
    return scored_df.agg(*_confusion_count_exprs(label))


def confusion_matrix(counts: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return the row count for each ``actual`` and ``predicted`` class name, including zeros."""
    cells = (
        {
            "actual": class_names[actual],
            "predicted": class_names[predicted],
            "row_count": _confusion_cell(actual, predicted),
            "actual_total": _support(actual),
        }
        for actual, predicted in product(_CLASSES, _CLASSES)
    )
    return counts.select(explode_records(cells))


def class_report(counts: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus macro and weighted averages."""
    metrics = [_class_metrics(value) for value in _CLASSES]
    supports = [_support(value) for value in _CLASSES]

    def average_metrics(name: str, weights: Sequence[Column]) -> dict[str, object]:
        means = {
            metric: divide_or_zero(
                sum_of(metrics[value][metric] * weights[value] for value in _CLASSES),
                sum_of(weights),
            )
            for metric in metrics[0]
        }
        return {"label": name, **means, "support": sum_of(supports)}

    records = [
        {"label": class_names[i], **metrics[i], "support": supports[i]}
        for i in _CLASSES
    ]
    records += [
        average_metrics("macro avg", [lit(1), lit(1)]),
        average_metrics("weighted avg", supports),
    ]
    return counts.select(explode_records(records))


def summary_metrics(counts: DataFrame, scored_df: DataFrame, label: str) -> DataFrame:
    """Return one row with accuracy, positive-class precision, recall and F1, and exact ROC AUC."""
    accuracy = divide_or_zero(
        _confusion_cell(0, 0) + _confusion_cell(1, 1), _support(0) + _support(1)
    )
    return counts.select(
        accuracy.alias("accuracy"),
        *(metric.alias(name) for name, metric in _class_metrics(1).items()),
        roc_auc(scored_df, ["probability"], label)
        .select("roc_auc")
        .scalar()
        .alias("roc_auc"),
    )


def rates_by_group(df: DataFrame, attributes: Sequence[str], label: str) -> DataFrame:
    """Compute selection and error rates per ``attribute`` and ``value``, and overall as ``*``.

    Rows with a null ``prediction`` count only toward ``row_count``, so groups without test rows
    are still listed. Undefined rates are reported as 0.
    """
    values = {
        ALL_GROUPS: ALL_GROUPS,
        **{name: col(name).cast("string") for name in attributes},
    }
    group_keys = explode_records(
        {"attribute": name, "value": value} for name, value in values.items()
    )
    counts = (
        df.select(label, "prediction", group_keys)
        .groupBy("attribute", "value")
        .agg(count("*").alias("row_count"), *_confusion_count_exprs(label))
    )
    test_count = _support(0) + _support(1)
    metrics = _class_metrics(1)
    return counts.select(
        "attribute",
        "value",
        "row_count",
        test_count.alias("test_rows"),
        _confusion_cell(1, 1).alias("true_positives"),
        _confusion_cell(0, 1).alias("false_positives"),
        _confusion_cell(1, 0).alias("false_negatives"),
        _confusion_cell(0, 0).alias("true_negatives"),
        divide_or_zero(_confusion_cell(0, 1) + _confusion_cell(1, 1), test_count).alias(
            "selection_rate"
        ),
        metrics["precision"].alias("precision"),
        metrics["recall"].alias("recall"),
        divide_or_zero(_confusion_cell(0, 1), _support(0)).alias("false_positive_rate"),
    )


def roc_auc(df: DataFrame, score_columns: Sequence[str], label: str) -> DataFrame:
    """Compute the exact ROC AUC for each score column.

    This is the probability that a positive outranks a negative, with ties counting half. A running
    total of the negatives below each distinct score avoids a pairwise comparison. Null scores are
    ignored, and the result is null unless both classes are present.
    """
    scores_df = df.unpivot(label, list(score_columns), "column_name", "score").filter(
        isnotnull("score")
    )
    counts = scores_df.groupBy("column_name", "score").agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    cumulative_df = with_running_total(
        counts, ["column_name"], ["score"], col("negatives"), "up_to"
    )
    u_statistic = F.sum(col("positives") * (col("up_to") - col("negatives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc_df = cumulative_df.groupBy("column_name").agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        safe_divide(u_statistic, positives.cast("double") * negatives).alias("roc_auc"),
    )
    return pad_missing_columns(auc_df, score_columns).fillna(
        0, ["positives", "negatives"]
    )


def _confusion_count_exprs(label: str) -> list[Column]:
    return [
        count_if((col(label) == actual) & (col("prediction") == predicted)).alias(
            f"is_{actual}_said_{predicted}"
        )
        for actual, predicted in product(_CLASSES, _CLASSES)
    ]


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"is_{actual}_said_{predicted}")


def _support(actual: int) -> Column:
    return _confusion_cell(actual, 0) + _confusion_cell(actual, 1)


def _class_metrics(value: int) -> dict[str, Column]:
    true_positives = _confusion_cell(value, value)
    predicted_positives = _confusion_cell(0, value) + _confusion_cell(1, value)
    return {
        "precision": divide_or_zero(true_positives, predicted_positives),
        "recall": divide_or_zero(true_positives, _support(value)),
        "f1": divide_or_zero(2 * true_positives, predicted_positives + _support(value)),
    }
