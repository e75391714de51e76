"""Tests comparing cross-validation with reference fits and group error rates with known values."""

import pytest
from pyspark.sql.functions import col

from tallymill.errors import InsufficientData
from tallymill.model import cross_validation, evaluation, features, logistic
from tallymill.model.cross_validation import METRICS, cross_validate
from tallymill.operators.profile import value_counts
from tallymill.plans.census import income, training
from tallymill.plans.census.schema import LABEL
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import literal_table
from tallymill.specs import spec_sql
from tests.dense_model import DenseModel
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def clean(tiny_dir):
    return (
        run_sql(spec_sql("clean_records"), tiny_dir).to_pandas().sort_values("row_no")
    )


def test_cross_validation_metrics_match_reference_model(spark, tiny_dir, clean):
    metrics_pdf = income.cross_validation(spark, tiny_dir).toPandas().set_index("fold")
    for fold, test_pdf in clean.groupby(clean.groupby(LABEL).cumcount() % 5 + 1):
        y_prob = (
            DenseModel(clean.drop(test_pdf.index)).probabilities(test_pdf).to_numpy()
        )
        y_true = test_pdf[LABEL].to_numpy() == 1
        y_pred = y_prob > 0.5
        expected = {
            "train_rows": len(clean) - len(test_pdf),
            "test_rows": len(test_pdf),
            "accuracy": (y_true == y_pred).mean(),
            "precision": y_true[y_pred].mean(),
            "recall": y_pred[y_true].mean(),
            "f1": 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()),
            "roc_auc": (y_prob[y_true, None] > y_prob[~y_true]).mean(),
        }
        assert metrics_pdf.loc[str(fold)].to_dict() == pytest.approx(
            expected, abs=0.005
        )
    folds_pdf = metrics_pdf.drop(["mean", "std"])
    assert len(folds_pdf) == 5
    for metric in METRICS:
        assert metrics_pdf[metric]["mean"] == pytest.approx(folds_pdf[metric].mean())
        assert metrics_pdf[metric]["std"] == pytest.approx(folds_pdf[metric].std())


def test_folds_reuse_value_counts_and_train_on_packed_batches(spark, monkeypatch):
    counted_fields = []
    batch_dfs = []
    feature_spaces = []
    original_train = cross_validation.train_classifier

    def spy_value_counts(df, fields, by=()):
        counted_fields.extend(fields)
        return value_counts(df, fields, by)

    def spy_materialize(df):
        batch_dfs.append(materialized_df := materialize(df))
        return materialized_df

    def spy_train_classifier(*args, **kwargs):
        model = original_train(*args, **kwargs)
        feature_spaces.append(model.space)
        return model

    monkeypatch.setattr(features, "value_counts", spy_value_counts)
    monkeypatch.setattr(cross_validation, "value_counts", spy_value_counts)
    monkeypatch.setattr(cross_validation, "train_classifier", spy_train_classifier)
    monkeypatch.setattr(logistic, "materialize", spy_materialize)
    rows = [(n, "odd" if n % 2 else "even", n // 2 % 2) for n in range(400)]
    input_df = literal_table(spark, rows, "n int, parity string, y int")
    cross_validate(input_df, ["n"], ["parity"], "y", ["n"], folds=2)
    assert counted_fields == ["n", "parity"]
    assert [batch_df.count() < 20 for batch_df in batch_dfs] == [True, True]
    fitted_stats = [
        (space.scalings["n"].mean, collect_sorted_rows(space.levels.all, "level"))
        for space in feature_spaces
    ]
    assert sorted(fitted_stats) == [(199, [("even",)]), (200, [("odd",)])]


def test_every_fold_requires_both_classes(spark):
    df = spark.range(20).withColumn("y", (col("id") < 4).cast("int"))
    with pytest.raises(InsufficientData, match="5 folds"):
        cross_validate(df, ["id"], [], "y", ["id"])


def test_single_class_training_split_raises_insufficient_data(spark):
    df = literal_table(spark, [(1, 0), (2, 1)], f"id int, {LABEL} int")
    with pytest.raises(InsufficientData, match="only one to train on"):
        training.run_experiment(df, ["id"])


def test_rates_by_group_includes_groups_without_test_rows(spark):
    rows = [
        ("a", 1, 1),
        ("a", 0, 1),
        ("a", 0, 0),
        ("a", 1, None),
        ("b", 1, 0),
        ("*", 0, None),
    ]
    df = literal_table(spark, rows, "team string, y int, prediction int")
    assert collect_sorted_rows(evaluation.rates_by_group(df, ["team"], "y")) == [
        ("*", "*", 6, 4, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5),
        ("team", "*", 1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("team", "a", 4, 3, 1, 1, 0, 1, 2 / 3, 0.5, 1.0, 0.5),
        ("team", "b", 1, 1, 0, 0, 1, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_bias_audit_covers_all_clean_and_holdout_rows(spark, tiny_dir, clean):
    audit_pdf = (
        income.bias_audit(spark, tiny_dir).toPandas().set_index(["attribute", "value"])
    )
    assert audit_pdf.test_rows["*", "*"] == -(-len(clean) // 5)
    counts_pdf = audit_pdf.loc[:, "clean_rows":"true_negatives"]
    for attribute in income.AUDITED_FIELDS:
        assert (
            audit_pdf.clean_rows[attribute].to_dict()
            == clean[attribute].value_counts().to_dict()
        )
        assert counts_pdf.loc[attribute].sum().equals(counts_pdf.loc["*"].sum())
