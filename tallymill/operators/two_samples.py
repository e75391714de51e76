"""Two-sample significance tests and effect sizes for a difference in means.

The samples are the rows where ``group_col`` equals ``low`` and ``high``. Differences are high
minus low, so swapping the two flips their sign. Null values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, sqrt, var_samp, when

from tallymill.errors import InsufficientData
from tallymill.functions.inference import (
    effect_size_label,
    p_value_text,
    student_t_p_value,
)
from tallymill.functions.numbers import safe_divide
from tallymill.operators.guards import require_no_violations
from tallymill.operators.profile import cast_for_sum
from tallymill.operators.reshape import aggregate_to_rows
from tallymill.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05


def welch_test(
    df: DataFrame,
    column: str,
    group_col: str,
    low: object,
    high: object,
    allow_constant: bool = False,
) -> DataFrame:
    """Run Welch's two-sided t-test, which does not assume equal variances, and return one row.

    Raises ``InsufficientData`` if a group has fewer than two values or both have zero variance.
    With ``allow_constant``, zero variance in both groups yields null test statistics instead.
    """
    stats = _compute_group_stats(df, [column], group_col, low, high)
    if not allow_constant:
        constant = stats.filter((col("var_low") == 0) & (col("var_high") == 0))
        require_no_violations(
            constant, "the values vary in neither group", ["feature"], InsufficientData
        )

    se_sq_low = col("var_low") / col("n_low")
    se_sq_high = col("var_high") / col("n_high")
    dof = safe_divide(
        (se_sq_low + se_sq_high) ** 2,
        se_sq_low**2 / (col("n_low") - 1) + se_sq_high**2 / (col("n_high") - 1),
    )
    result = stats.select(
        "n_low",
        "n_high",
        "mean_low",
        "mean_high",
        sqrt("var_low").alias("std_low"),
        sqrt("var_high").alias("std_high"),
        "mean_difference",
        safe_divide(col("mean_difference"), sqrt(se_sq_low + se_sq_high)).alias(
            "t_statistic"
        ),
        dof.alias("degrees_of_freedom"),
    ).withColumn(
        "p_value", student_t_p_value(col("t_statistic"), col("degrees_of_freedom"))
    )
    p_value = col("p_value")
    return result.withColumns(
        {
            "is_significant": p_value < SIGNIFICANCE_LEVEL,
            "p_value_text": p_value_text(p_value),
        }
    )


def effect_sizes(
    df: DataFrame, columns: Sequence[str], group_col: str, low: object, high: object
) -> DataFrame:
    """Return Cohen's d and its label per ``feature``, or nulls if both groups have zero variance.

    Raises ``InsufficientData`` if a group has fewer than two values.
    """
    dof_low = col("n_low") - 1
    dof_high = col("n_high") - 1
    sum_of_squares = dof_low * col("var_low") + dof_high * col("var_high")
    pooled_std = sqrt(sum_of_squares / (dof_low + dof_high))
    cohens_d = safe_divide(col("mean_difference"), pooled_std)
    return _compute_group_stats(df, columns, group_col, low, high).select(
        "feature",
        "mean_difference",
        pooled_std.alias("pooled_std"),
        cohens_d.alias("cohens_d"),
        effect_size_label(cohens_d).alias("effect_size"),
    )


def _compute_group_stats(
    df: DataFrame, columns: Sequence[str], group_col: str, low: object, high: object
) -> DataFrame:
    """Compute both groups' count, mean and sample variance for each column in a single pass."""

    def build_aggregates(column: str) -> dict[str, object]:
        record: dict[str, object] = {"feature": column}
        for side, label in {"low": low, "high": high}.items():
            in_group = col(group_col) == label
            value = when(in_group, col(column))
            total = F.sum(when(in_group, cast_for_sum(df, column)))
            record[f"n_{side}"] = count(value)
            record[f"mean_{side}"] = safe_divide(total, count(value))
            has_variance = F.min(value) < F.max(value)
            record[f"var_{side}"] = when(has_variance, var_samp(value)).otherwise(0.0)
        return record

    stats = materialize(aggregate_to_rows(df, map(build_aggregates, columns)))
    too_small = stats.filter(least("n_low", "n_high") < 2).select(
        "feature", "n_low", "n_high"
    )
    require_no_violations(
        too_small, "a group has under two values", ["feature"], InsufficientData
    )
    return stats.withColumn("mean_difference", col("mean_high") - col("mean_low"))
