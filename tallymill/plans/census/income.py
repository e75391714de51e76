"""Jobs that predict whether a census respondent earns more than 50K from the other 14 fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnull, lit

from tallymill.model import classes, evaluation, features
from tallymill.model.classifier import Classifier
from tallymill.model.cross_validation import cross_validate
from tallymill.operators.cleaning import trim_and_fill, trim_string_columns
from tallymill.plans.census import training
from tallymill.plans.census.schema import (
    CATEGORICAL_FIELDS,
    FIELDS,
    LABEL,
    NUMERIC_FIELDS,
    ROW_KEY,
    RULES,
    read_clean,
    read_records,
)
from tallymill.sources.outputs import Output, publishing
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.tables import single_row_table

AUDITED_FIELDS = ["sex", "race"]

_TRAINING_RESULT_SCHEMA = """
    train_rows bigint, test_rows bigint, accuracy double, precision double, recall double,
    f1 double, roc_auc double, reload_verified boolean
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean rows to a random 80/20 train/test split with exact sizes per income class."""
    return training.split(_materialize_clean_table(spark, data_dir, LABEL), ROW_KEY)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each clean row so that both income classes have the same total weight."""
    labelled = _materialize_clean_table(spark, data_dir, LABEL)
    weights = classes.compute_balanced_weights(
        classes.count_class_sizes(labelled, LABEL)
    )
    return labelled.withColumn("weight", classes.lookup_by_class(LABEL, weights))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation values, scaling and categories on all labelled rows, including nulls."""
    labelled = _filter_labelled(
        trim_string_columns(read_records(spark, data_dir), FIELDS)
    )
    return features.feature_statistics(labelled, NUMERIC_FIELDS, CATEGORICAL_FIELDS)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and one-hot encode all rows, fitting the encoding on labelled rows only."""
    trimmed = trim_string_columns(read_records(spark, data_dir, verify=True), FIELDS)
    feature_space = features.fit_feature_space(
        _filter_labelled(trimmed), NUMERIC_FIELDS, CATEGORICAL_FIELDS
    )
    return feature_space.encode(trimmed).select(
        *ROW_KEY,
        *feature_space.z_columns,
        lit(feature_space.size).alias("vector_size"),
        array_compact(array(*feature_space.slot_columns)).alias("active_slots"),
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all clean rows and return its coefficients by feature name."""
    return _train_on_all_rows(spark, data_dir).coefficients()


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest positive and ten strongest negative predictors of high income."""
    return _train_on_all_rows(spark, data_dir).extreme_coefficients(
        training.TOP_COEFFICIENTS
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-income probability and predicted class for each holdout row."""
    experiment = training.run_experiment(
        _materialize_clean_table(spark, data_dir, *FIELDS, LABEL), ROW_KEY
    )
    return experiment.predictions().select(*ROW_KEY, LABEL, "probability", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows by actual and predicted class."""
    return evaluation.confusion_matrix(_holdout_counts(spark, data_dir), RULES.classes)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision, recall, F1 and support per class, with their averages."""
    return evaluation.class_report(_holdout_counts(spark, data_dir), RULES.classes)


def bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout selection and error rates by sex and by race with one model and threshold."""
    experiment = training.run_experiment(
        _materialize_clean_table(spark, data_dir, *FIELDS, LABEL), ROW_KEY
    )
    all_rows = experiment.predictions().unionByName(
        experiment.trained_on, allowMissingColumns=True
    )
    rates = evaluation.rates_by_group(all_rows, AUDITED_FIELDS, LABEL)
    return rates.withColumnRenamed("row_count", "clean_rows")


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified 5-fold cross-validation; return fold metrics with their mean and stddev."""
    clean = _materialize_clean_table(
        spark, data_dir, *NUMERIC_FIELDS, *CATEGORICAL_FIELDS, LABEL
    )
    return cross_validate(clean, NUMERIC_FIELDS, CATEGORICAL_FIELDS, LABEL, ROW_KEY)


def train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish the classifier; return its split sizes and holdout metrics."""
    with publishing(spark, output_dir) as output:
        metrics = training.write_model(
            _materialize_clean_table(spark, data_dir, *FIELDS, LABEL), ROW_KEY, output
        )
        return output.replace(
            "evaluation", single_row_table(spark, metrics, _TRAINING_RESULT_SCHEMA)
        )


def load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> Classifier:
    """Load the model in ``model_dir``; if missing, first train on all clean rows and publish it."""
    if training.MODEL not in Output(spark, model_dir):
        with publishing(spark, model_dir) as output:
            _train_on_all_rows(spark, data_dir).save(output.export_path(training.MODEL))
    return training.load_model(spark, model_dir)


def score_unlabelled(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score records that have no income label, using ``load_or_train_model`` on ``model_dir``."""
    unlabelled = read_records(spark, data_dir, verify=True).filter(isnull("income"))
    model = load_or_train_model(
        spark, data_dir, model_dir or scratch_folder(spark, "model")
    )
    scored = model.predict(trim_and_fill(unlabelled, RULES))
    return scored.select(*ROW_KEY, "probability", "prediction")


def _holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(holdout_predictions(spark, data_dir), LABEL)


def _materialize_clean_table(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return materialize(
        read_clean(spark, data_dir, verify=True).select(*ROW_KEY, *columns)
    )


def _train_on_all_rows(spark: SparkSession, data_dir: str) -> Classifier:
    return training.train(
        _materialize_clean_table(
            spark, data_dir, *NUMERIC_FIELDS, *CATEGORICAL_FIELDS, LABEL
        )
    )


def _filter_labelled(trimmed: DataFrame) -> DataFrame:
    return trimmed.filter(col("income").isin(*RULES.classes))
