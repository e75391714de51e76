"""Standalone reports on the stored census records. Each report cleans the data on read.

To clean once and build several reports, run ``analysis.full_analysis`` or apply the functions in
``figures`` to the table published by ``cleaning.clean``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.model.evaluation import roc_auc
from tallymill.operators.profile import frequencies
from tallymill.operators.reshape import union_with_label
from tallymill.plans.census import figures
from tallymill.plans.census.schema import (
    LABEL,
    NUMERIC_FIELDS,
    read_clean,
    read_records,
)
from tallymill.sources.scratch import materialize


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of income, sex, education and occupation, before and after cleaning."""
    fields = figures.FREQUENCY_FIELDS
    stages = {
        "raw": read_records(spark, data_dir),
        "clean": read_clean(spark, data_dir),
    }
    combined_df = union_with_label(
        {name: df.select(fields) for name, df in stages.items()}, "stage"
    )
    return frequencies(combined_df, fields, by=["stage"])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, range and exact quartiles per numeric column."""
    return figures.numeric_summary(read_clean(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and mode of each string column."""
    return figures.categorical_summary(read_clean(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion of each income class to show class imbalance."""
    return figures.class_distribution(read_clean(spark, data_dir))


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean age, education rank, weekly hours and capital gain per income class."""
    return figures.class_means(read_clean(spark, data_dir))


def education_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-income rate per education level in rank order, flagging the highest."""
    return figures.education_rates(read_clean(spark, data_dir))


def workclass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workclasses with at least 100 records by high-income rate, and list those excluded."""
    return figures.workclass_rates(read_clean(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations of the numeric fields and income label in long format."""
    return figures.correlation_matrix(read_clean(spark, data_dir))


def correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations of the numeric fields and income label in wide format."""
    return figures.correlation_table(read_clean(spark, data_dir))


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric fields by the strength of their correlation with high income."""
    return figures.correlation_ranking(read_clean(spark, data_dir))


def hours_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for a difference in mean weekly hours between the income classes."""
    return figures.hours_test(read_clean(spark, data_dir))


def effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Cohen's d between the income classes per numeric field, with a magnitude label."""
    return figures.effect_sizes(read_clean(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of each numeric field as a univariate predictor of high income."""
    auc_df = roc_auc(read_clean(spark, data_dir), NUMERIC_FIELDS, LABEL)
    return auc_df.withColumnRenamed("column_name", "feature")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density histogram of age per income class, using 30 shared bins."""
    return figures.age_histogram(read_clean(spark, data_dir))


def education_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a probability histogram of education rank per income class, using 16 shared bins."""
    return figures.education_histogram(read_clean(spark, data_dir))


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed age density per income class on a shared 200-point grid."""
    return figures.age_curve(read_clean(spark, data_dir))


def weight_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate density of the sampling weight, a high-cardinality column."""
    return figures.weight_density(read_clean(spark, data_dir))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for weekly hours, age and education rank per income class."""
    return figures.box_statistics(read_clean(spark, data_dir))


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's data quality and statistics tables, one row per formatted cell."""
    clean_df = materialize(
        read_clean(spark, data_dir).select(*NUMERIC_FIELDS, "income", LABEL)
    )
    return figures.report_cells(read_records(spark, data_dir), clean_df)
