"""Train and evaluate the income classifier on an 80/20 train/test split of the cleaned data."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill import __version__
from tallymill.errors import InsufficientData, VerificationFailed
from tallymill.model import classes, evaluation
from tallymill.model.classifier import MODEL_TYPE, Classifier, train_classifier
from tallymill.operators.guards import require_no_violations
from tallymill.operators.profile import fingerprint
from tallymill.plans.census.schema import (
    CATEGORICAL_FIELDS,
    FIELDS,
    LABEL,
    NUMERIC_FIELDS,
    RULES,
)
from tallymill.session import run_concurrently
from tallymill.sources import filesystem
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

TEST_FRACTION = Fraction(1, 5)
SEED = 42
TOP_COEFFICIENTS = 10
MODEL = "model"


@dataclass(frozen=True)
class Experiment:
    """A fitted model with its training set, held-out test set and their row counts."""

    model: Classifier
    trained_on: DataFrame
    held_out: DataFrame
    train_rows: int
    test_rows: int

    def predictions(self) -> DataFrame:
        """Score the test set, adding ``probability`` and ``prediction`` columns."""
        return self.model.predict(self.held_out)


def split(clean: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a stratified ``split`` column. Materialize ``clean`` first: it is scanned repeatedly."""
    return classes.stratified_split(clean, LABEL, key, TEST_FRACTION, SEED)


def train(rows: DataFrame) -> Classifier:
    """Fit the classifier on all of the given cleaned rows."""
    return train_classifier(rows, NUMERIC_FIELDS, CATEGORICAL_FIELDS, LABEL)


def run_experiment(clean: DataFrame, key: Sequence[str]) -> Experiment:
    """Split the cleaned data and fit the model on the training set only."""
    class_sizes = classes.count_class_sizes(clean, LABEL)
    test_sizes = classes.compute_test_sizes(class_sizes, TEST_FRACTION)
    train_sizes = {
        label: size - test_sizes[label] for label, size in class_sizes.items()
    }
    if not all(train_sizes.values()):
        raise InsufficientData(
            "both classes are needed, but the split leaves only one to train on"
        )
    split_df = classes.stratified_split(
        clean, LABEL, key, TEST_FRACTION, SEED, class_sizes
    )
    train_df, test_df = (
        split_df.filter(col("split") == subset).drop("split")
        for subset in (classes.TRAIN, classes.TEST)
    )
    model = train_classifier(
        train_df, NUMERIC_FIELDS, CATEGORICAL_FIELDS, LABEL, sizes=train_sizes
    )
    return Experiment(
        model, train_df, test_df, sum(train_sizes.values()), sum(test_sizes.values())
    )


def write_model(
    clean: DataFrame,
    key: Sequence[str],
    output: Output,
    extra_metadata: Mapping[str, str] | None = None,
) -> dict[str, object]:
    """Train, evaluate and save the model with its ``metadata.json``; return the key figures.

    The saved model is loaded again and must give every held-out row exactly the same probability.
    Beside it go the tables ``confusion_matrix``, ``class_report`` and ``top_coefficients``.
    ``notes`` are added to the metadata.
    """
    spark = output.spark
    model_dir = output.export_path(MODEL)
    experiment = run_experiment(clean, key)
    experiment.model.save(model_dir)
    scored_df = materialize(experiment.predictions())
    counts_df = materialize(evaluation.confusion_counts(scored_df, LABEL))
    reports = {
        "confusion_matrix": evaluation.confusion_matrix(counts_df, RULES.classes),
        "class_report": evaluation.class_report(counts_df, RULES.classes),
        "top_coefficients": experiment.model.extreme_coefficients(TOP_COEFFICIENTS),
    }
    results = run_concurrently(
        spark,
        {
            "reports": lambda: output.replace_all(reports),
            "reload": lambda: _require_same_scores(
                scored_df, Classifier.load(spark, model_dir), key
            ),
            "metrics": lambda: evaluation.summary_metrics(counts_df, scored_df, LABEL)
            .first()
            .asDict(),
            "data_hash": lambda: fingerprint(clean, FIELDS),
        },
    )
    row_counts = {
        "train_rows": experiment.train_rows,
        "test_rows": experiment.test_rows,
    }
    metadata = {
        "model_type": MODEL_TYPE,
        "data_hash": results["data_hash"],
        **(extra_metadata or {}),
        "versions": {"tallymill": __version__, "spark": spark.version},
        "seed": SEED,
        "test_share": float(TEST_FRACTION),
        "numeric_features": NUMERIC_FIELDS,
        "categorical_features": CATEGORICAL_FIELDS,
        **row_counts,
        "fit": asdict(experiment.model.fit),
        "metrics": results["metrics"],
        "reload_verified": True,
    }
    filesystem.create_text_file(
        spark, f"{model_dir}/metadata.json", json.dumps(metadata, indent=2)
    )
    return {**row_counts, **results["metrics"], "reload_verified": True}


def load_model(spark: SparkSession, output_dir: str) -> Classifier:
    """Load the model published in ``output_dir``."""
    (model_dir,) = Output(spark, output_dir).paths(MODEL)
    return Classifier.load(spark, model_dir)


def _require_same_scores(
    scored_df: DataFrame, reloaded_model: Classifier, key: Sequence[str]
) -> None:
    baseline_df = scored_df.withColumnRenamed("probability", "before").drop(
        "prediction"
    )
    comparison_df = reloaded_model.predict(baseline_df).select(
        *key, "before", "probability"
    )
    mismatches_df = comparison_df.filter(~col("before").eqNullSafe(col("probability")))
    require_no_violations(
        mismatches_df,
        "the reloaded model scores a row differently",
        key,
        VerificationFailed,
    )
