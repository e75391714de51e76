"""Census report tables computed from the cleaned data.

All statistics are unweighted: the ``fnlwgt`` sampling weight is not applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, max_by, struct, when

from tallymill.operators import (
    charts,
    correlation,
    distribution,
    groups,
    profile,
    two_samples,
)
from tallymill.operators.cells import format_cells
from tallymill.operators.ranking import with_position
from tallymill.operators.reshape import union_with_label
from tallymill.plans.census.schema import (
    FIELDS,
    HIGH_INCOME,
    LABEL,
    LOW_INCOME,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
)

FREQUENCY_FIELDS = ["income", "sex", "education", "occupation"]
MEAN_FIELDS = ["age", "education_num", "hours_per_week", "capital_gain"]
BOX_FIELDS = ["hours_per_week", "age", "education_num"]
AGE_BINS = 30
EDUCATION_BINS = 16
CURVE_POINTS = 200
# Minimum sample size for a group's rate to be reliable enough to rank.
MIN_RANKED_GROUP = 100

_BIN_COLUMNS = ["income", "bin", "lower_edge", "upper_edge", "row_count"]
_TEST_REPORT_COLUMNS = [
    "mean_low",
    "mean_high",
    "mean_difference",
    "t_statistic",
    "p_value_text",
]


def numeric_summary(clean: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of the numeric fields and label."""
    return distribution.numeric_summary(clean, [*NUMERIC_FIELDS, LABEL])


def categorical_summary(clean: DataFrame) -> DataFrame:
    """Compute the distinct count and mode of each text field."""
    return profile.categorical_summary(clean, TEXT_FIELDS)


def frequencies(clean: DataFrame) -> DataFrame:
    """Build frequency tables for income, sex, education and occupation."""
    return profile.frequencies(clean, FREQUENCY_FIELDS)


def class_distribution(clean: DataFrame) -> DataFrame:
    """Compute the row count and share of each income class."""
    return groups.compute_value_shares(clean, "income")


def class_means(clean: DataFrame) -> DataFrame:
    """Compute mean age, education rank, weekly hours and capital gain per income class."""
    return groups.compute_group_means(clean, ["income"], MEAN_FIELDS)


def education_rates(clean: DataFrame) -> DataFrame:
    """Compute high-income rates by education, numbered by level, and flag the highest rate."""
    rates = groups.compute_flag_rates(clean, ["education", "education_num"], LABEL)
    ranked = with_position(rates, [], ["education_num", "education"])
    top_rate_position = ranked.agg(
        max_by("position", struct("percent", -col("position")))
    )
    return ranked.select(
        "education",
        "education_num",
        "position",
        col("row_count").alias("total_count"),
        col("flagged").alias("high_income_count"),
        col("percent").alias("high_income_percent"),
        (col("position") == top_rate_position.scalar()).alias("is_highest"),
    )


def workclass_rates(clean: DataFrame) -> DataFrame:
    """Rank workclasses by high-income rate; undersized groups get a null rate and position."""
    rates = groups.compute_flag_rates(clean, ["workclass"], LABEL).withColumn(
        "included", col("row_count") >= MIN_RANKED_GROUP
    )
    included = col("included")
    return with_position(rates, ["included"], [desc("percent"), "workclass"]).select(
        "workclass",
        col("row_count").alias("sample_count"),
        included,
        when(included, col("percent")).alias("high_income_percent"),
        when(included, col("position")).alias("position"),
    )


def correlation_matrix(clean: DataFrame) -> DataFrame:
    """Compute Pearson's r among the numeric fields and the label, one row per heat map cell."""
    return correlation.correlation_matrix(clean, [*NUMERIC_FIELDS, LABEL])


def correlation_table(clean: DataFrame) -> DataFrame:
    """Pivot the correlation matrix for display, with one row and one column per variable."""
    grouped = correlation_matrix(clean).groupBy(col("var_x").alias("variable"))
    return grouped.pivot("var_y", [*NUMERIC_FIELDS, LABEL]).max("correlation")


def correlation_ranking(clean: DataFrame) -> DataFrame:
    """Rank the numeric fields by the strength of their correlation with high income."""
    return correlation.rank_by_correlation(clean, NUMERIC_FIELDS, LABEL)


def hours_test(clean: DataFrame, allow_constant: bool = False) -> DataFrame:
    """Run Welch's t-test on weekly hours (high income minus low income)."""
    return two_samples.welch_test(
        clean, "hours_per_week", "income", LOW_INCOME, HIGH_INCOME, allow_constant
    )


def effect_sizes(clean: DataFrame) -> DataFrame:
    """Compute Cohen's d for each numeric field (high income minus low income)."""
    return two_samples.effect_sizes(
        clean, NUMERIC_FIELDS, "income", LOW_INCOME, HIGH_INCOME
    )


def age_histogram(clean: DataFrame) -> DataFrame:
    """Build an age histogram per income class on shared bins, each normalised to unit area."""
    bins = charts.histogram(_distribution_by_income(clean, "age"), "income", AGE_BINS)
    return bins.select(*_BIN_COLUMNS, "density")


def education_histogram(clean: DataFrame) -> DataFrame:
    """Build an education rank histogram per income class on shared bins, each summing to 1."""
    bins = charts.histogram(
        _distribution_by_income(clean, "education_num"), "income", EDUCATION_BINS
    )
    return bins.select(*_BIN_COLUMNS, "probability")


def age_curve(clean: DataFrame) -> DataFrame:
    """Compute the exact kernel density of age per income class."""
    return charts.density_curve(
        _distribution_by_income(clean, "age"), "income", CURVE_POINTS
    )


def weight_density(clean: DataFrame) -> DataFrame:
    """Approximate the kernel density of the sampling weight per income class, to within 0.5%."""
    return charts.density_curve(
        _distribution_by_income(clean, "fnlwgt"), "income", CURVE_POINTS, exact=False
    )


def box_statistics(clean: DataFrame) -> DataFrame:
    """Compute box plot statistics for weekly hours, age and education rank per income class."""
    counts = _distribution_by_income(clean, *BOX_FIELDS).withColumnRenamed(
        "column_name", "feature"
    )
    return distribution.box_plot_statistics(counts, ["feature", "income"])


def report_cells(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Format the report tables as ``(section, row_name, column_name, cell)`` rows.

    ``raw`` is only used for null counts. Every other section scans ``clean``, so it should be a
    persisted table. Fails under the same conditions as ``hours_test``.
    """
    hours_column = "hours_per_week"
    t_test = hours_test(clean).withColumn("feature", lit(hours_column))
    effect_size = two_samples.effect_sizes(
        clean, [hours_column], "income", LOW_INCOME, HIGH_INCOME
    )
    missing = profile.missing_summary(raw, FIELDS).filter(col("position") > 0)
    summary = distribution.numeric_summary(clean, NUMERIC_FIELDS, decimals=3)
    sections = {
        "missing": (missing, "column_name", ["missing_count", "missing_percent"]),
        "classes": (
            class_distribution(clean),
            "income",
            ["row_count", "share_percent"],
        ),
        "means": (
            class_means(clean),
            "income",
            [f"mean_{name}" for name in MEAN_FIELDS],
        ),
        "statistics": (
            summary,
            "column_name",
            ["mean", "std", *distribution.QUARTILES],
        ),
        "correlation": (correlation_ranking(clean), "feature", ["correlation"]),
        "test": (
            t_test.join(effect_size.drop("mean_difference"), "feature"),
            "feature",
            [*_TEST_REPORT_COLUMNS, "cohens_d", "effect_size"],
        ),
    }
    cells = {name: format_cells(*section) for name, section in sections.items()}
    return union_with_label(cells, "section")


def _distribution_by_income(clean: DataFrame, *columns: str) -> DataFrame:
    return distribution.compute_distribution(clean, columns, by=["income"])
