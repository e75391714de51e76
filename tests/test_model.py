"""Tests comparing the classifier with a dense, single-node reference fit of the same objective."""

import json
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, desc

from tallymill.errors import (
    InsufficientData,
    RuleViolation,
    SchemaMismatch,
    VerificationFailed,
)
from tallymill.model import classes, evaluation, logistic
from tallymill.model.classifier import Classifier, train_classifier
from tallymill.model.features import fit_feature_space
from tallymill.plans.census import income, training
from tallymill.plans.census.schema import (
    CATEGORICAL_FIELDS,
    LABEL,
    NUMERIC_FIELDS,
    read_clean,
)
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import literal_table
from tallymill.specs import spec_sql
from tests.dense_model import DenseModel
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)


def run_spec_as_pandas(spec, data_dir):
    return run_sql(spec_sql(spec), data_dir).to_pandas().set_index("row_no")


@pytest.fixture(scope="module")
def tiny_clean(spark, tiny_dir):
    return materialize(read_clean(spark, tiny_dir))


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Return the test set with probabilities from the reference model fitted on the training set."""
    clean_pdf = run_spec_as_pandas("clean_records", sample_dir)
    splits = (
        income.stratified_split(spark, sample_dir).toPandas().set_index("row_no").split
    )
    model = DenseModel(clean_pdf[splits[clean_pdf.index] == "train"])
    test_pdf = clean_pdf[splits[clean_pdf.index] == "test"]
    return test_pdf.assign(probability=model.probabilities(test_pdf))


class TestSplit:
    def test_computes_test_size_per_class(self):
        test_fraction = Fraction(1, 5)
        assert classes.compute_test_sizes({0: 24_698, 1: 7_839}, test_fraction) == {
            0: 4_940,
            1: 1_568,
        }
        assert classes.compute_test_sizes({0: 2, 1: 2}, test_fraction) == {0: 0, 1: 1}

    @pytest.mark.parametrize("rows", [4, 11, 30_011])
    def test_split_has_exact_test_size_per_class(self, spark, rows):
        df = spark.range(rows).withColumn("y", (col("id") % 4 == 0).cast("int"))
        split_df = classes.stratified_split(df, "y", ["id"], Fraction(1, 5), seed=42)
        expected = classes.compute_test_sizes(
            classes.count_class_sizes(df, "y"), Fraction(1, 5)
        )
        assert split_df.count() == rows
        test_counts_df = split_df.groupBy("y").agg(count_if(split_df.split == "test"))
        assert dict(collect_sorted_rows(test_counts_df)) == expected

    def test_split_is_random_and_depends_only_on_seed(self, spark):
        df = spark.range(20_000).withColumn("y", (col("id") % 2).cast("int"))

        def get_test_ids(input_df, seed):
            split_df = classes.stratified_split(
                input_df, "y", ["id"], Fraction(1, 5), seed
            )
            return {row.id for row in split_df.where("split = 'test'").collect()}

        baseline_ids = get_test_ids(df, 42)
        assert (
            get_test_ids(df.repartition(3).sortWithinPartitions(desc("id")), 42)
            == baseline_ids
        )
        assert len(get_test_ids(df, 43) & baseline_ids) == pytest.approx(800, rel=0.15)
        assert np.histogram(list(baseline_ids), 8)[0] == pytest.approx(
            [500] * 8, rel=0.15
        )

    @pytest.mark.parametrize(
        ("labels", "error"),
        [
            ([], InsufficientData),
            ([1, 1], InsufficientData),
            ([0, 1, None], RuleViolation),
        ],
    )
    def test_requires_exactly_two_classes(self, spark, labels, error):
        with pytest.raises(error):
            classes.count_class_sizes(
                literal_table(spark, [(y,) for y in labels], "y int"), "y"
            )


class TestFit:
    @pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
    def test_coefficients_match_reference_model(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        expected = DenseModel(
            run_spec_as_pandas("clean_records", data_dir)
        ).coefficients
        actual = dict(collect_sorted_rows(income.model_coefficients(spark, data_dir)))
        assert actual == pytest.approx(expected.to_dict(), abs=1e-5)

    def test_top_coefficients_returns_largest_and_smallest(self, spark, tiny_dir):
        reference = DenseModel(
            run_spec_as_pandas("clean_records", tiny_dir)
        ).coefficients.drop("intercept")
        actual = collect_by_key(
            income.top_coefficients(spark, tiny_dir), "side", "position"
        )
        extremes = {
            "largest": reference.nlargest(10),
            "smallest": reference.nsmallest(10),
        }
        for side, expected in extremes.items():
            assert [actual[side, rank].feature for rank in range(1, 11)] == list(
                expected.index
            )

    def test_wide_model_converges_and_broadcasts_low_cardinality_fields(self, spark):
        rng = np.random.default_rng(0)
        codes = {f"narrow{i}": rng.integers(3, size=20_000) for i in range(7)}
        codes["wide"] = np.where(
            rng.random(20_000) < 0.3, 0, rng.integers(5000, size=20_000)
        )
        labels = (
            codes["wide"] % 2 + codes["narrow0"] + rng.logistic(size=20_000) > 2
        ).astype(int)
        train_pdf = pd.DataFrame(codes).astype(str).assign(y=labels)
        train_df = materialize(
            spark.createDataFrame(pa.Table.from_pandas(train_pdf)).coalesce(2)
        )
        model = train_classifier(train_df, [], list(codes), "y")
        assert model.fit.converged and model.space.size > 4000

        coefficients = dict(collect_sorted_rows(model.coefficients()))
        features = [f"categorical__{name}_" + train_pdf[name] for name in codes]
        margins = coefficients["intercept"] + sum(
            names.map(coefficients) for names in features
        )
        weighted_residuals = (
            10_000 / np.bincount(labels)[labels] * (1 / (1 + np.exp(-margins)) - labels)
        )
        gradient = pd.concat(
            [weighted_residuals.groupby(names).sum() for names in features]
        )
        assert (
            np.linalg.norm(
                [
                    weighted_residuals.sum(),
                    *(gradient + gradient.index.map(coefficients)),
                ]
            )
            < 1e-3
        )

        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
            plan = get_physical_plan(model.predict(train_df))
        assert (plan.count(") BroadcastHashJoin"), plan.count(") SortMergeJoin")) == (
            7,
            1,
        )

    def test_reports_non_convergence_at_max_iterations(self, tiny_clean, caplog):
        model = train_classifier(
            tiny_clean, NUMERIC_FIELDS, CATEGORICAL_FIELDS, LABEL, max_iterations=2
        )
        assert model.fit == logistic.FitReport("newton-cg", 2, converged=False)
        assert "unconverged" in caplog.text

    @pytest.mark.parametrize(("numeric", "categorical"), [(["x"], []), ([], ["c"])])
    def test_fits_separable_data_with_single_feature_type(
        self, spark, numeric, categorical
    ):
        rows = [
            (x, "up" if x > 0 else "down", int(x > 0)) for x in (-900, -1, 1, 2, 10**6)
        ] * 40
        df = literal_table(spark, rows, "x bigint, c string, y int")
        model = train_classifier(df, numeric, categorical, "y")
        assert model.fit.converged
        predictions_df = model.predict(df.where("abs(x) > 100").distinct())
        assert collect_sorted_rows(predictions_df, "y", "prediction") == [
            (0, 0),
            (1, 1),
        ]

    def test_all_null_features_raise_insufficient_data(self, spark):
        df = literal_table(
            spark, [(1, None, "a", None)], "n int, m int, c string, b string"
        )
        with pytest.raises(InsufficientData, match="for: b, m$"):
            fit_feature_space(df, ["n", "m"], ["c", "b"])


class TestHeldOutRows:
    def test_predictions(self, spark, sample_dir, held_out):
        predictions_pdf = (
            income.holdout_predictions(spark, sample_dir).toPandas().set_index("row_no")
        )
        assert predictions_pdf.probability.to_dict() == pytest.approx(
            held_out.probability.to_dict(), abs=1e-6
        )
        assert (predictions_pdf.prediction == (predictions_pdf.probability > 0.5)).all()

    def test_confusion_matrix(self, spark, sample_dir, held_out):
        predicted = np.where(held_out.probability > 0.5, ">50K", "<=50K")
        for cell in income.confusion_matrix(spark, sample_dir).collect():
            class_mask = held_out.income == cell.actual
            assert cell.row_count == (class_mask & (predicted == cell.predicted)).sum()
            assert cell.actual_total == class_mask.sum()

    def test_classification_report(self, spark, sample_dir, held_out):
        report = collect_by_key(income.class_report(spark, sample_dir), "label")
        is_correct = (held_out.probability > 0.5) == held_out[LABEL]
        for label, class_correct in is_correct.groupby(held_out.income):
            assert report[label].support == len(class_correct)
            assert report[label].recall == pytest.approx(class_correct.mean())
            assert report[label].recall > 0.7
        assert report["weighted avg"].recall == pytest.approx(is_correct.mean())

    def test_training_job_saves_model_and_metadata(
        self, spark, sample_dir, held_out, tmp_path
    ):
        result = income.train_model(spark, sample_dir, str(tmp_path)).first()
        positive_scores, negative_scores = (
            held_out.probability[held_out[LABEL] == y].to_numpy() for y in (1, 0)
        )
        assert result.roc_auc == pytest.approx(
            (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        )
        assert (
            result.roc_auc > 0.8
            and result.reload_verified
            and result.test_rows == len(held_out)
        )

        output = Output(spark, str(tmp_path))
        expected_counts = {
            "confusion_matrix": 4,
            "class_report": 4,
            "top_coefficients": 20,
        }
        assert {
            name: output.read(name).count() for name in expected_counts
        } == expected_counts
        (model_dir,) = output.paths("model")
        metadata = json.loads(Path(model_dir, "metadata.json").read_text())
        assert metadata["metrics"]["f1"] == result.f1
        assert metadata["train_rows"] == result.train_rows
        assert metadata["seed"] == 42 and metadata["fit"]["converged"]
        assert len(metadata["data_hash"]) == 64

    def test_model_is_not_published_if_reload_verification_fails(
        self, spark, tiny_dir, tmp_path, monkeypatch
    ):
        original_load = Classifier.load

        def load_with_perturbed_intercept(session, folder):
            model = original_load(session, folder)
            return Classifier(
                model.space, model.slopes, model.intercept + 1e-9, model.fit
            )

        monkeypatch.setattr(Classifier, "load", load_with_perturbed_intercept)
        with pytest.raises(VerificationFailed):
            income.train_model(spark, tiny_dir, str(tmp_path))
        assert "model" not in Output(spark, str(tmp_path))


class TestScoring:
    def test_scores_unlabelled_rows_with_nulls_and_unseen_categories(
        self, spark, sample_dir
    ):
        unlabelled_pdf = run_spec_as_pandas("trimmed_records", sample_dir).query(
            "income.isna()"
        )
        expected = DenseModel(
            run_spec_as_pandas("clean_records", sample_dir)
        ).probabilities(unlabelled_pdf)
        actual = dict(
            collect_sorted_rows(
                income.score_unlabelled(spark, sample_dir), "row_no", "probability"
            )
        )
        assert actual == pytest.approx(expected.to_dict(), abs=1e-6)

    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_saved_model_is_used_without_refitting(
        self, spark, messy_dir, tmp_path, monkeypatch
    ):
        unlabelled_pdf = run_spec_as_pandas("trimmed_records", messy_dir).query(
            "income.isna()"
        )
        expected = DenseModel(
            run_spec_as_pandas("clean_records", messy_dir)
        ).probabilities(unlabelled_pdf)
        income.score_unlabelled(spark, messy_dir, str(tmp_path))
        monkeypatch.delattr(training, "train")
        rescored_df = income.score_unlabelled(spark, messy_dir, str(tmp_path))
        assert dict(
            collect_sorted_rows(rescored_df, "row_no", "probability")
        ) == pytest.approx(expected.to_dict(), abs=1e-6)

        model = training.load_model(spark, str(tmp_path))
        with pytest.raises(SchemaMismatch, match="age, sex$"):
            model.predict(read_clean(spark, messy_dir).drop("sex", "age"))


class TestMetrics:
    @staticmethod
    def scored(spark, cell_counts):
        rows = [
            (y, predicted, float(predicted))
            for (y, predicted), count in cell_counts.items()
            for _ in range(count)
        ]
        return literal_table(spark, rows, "y int, prediction int, probability double")

    def test_metrics_for_known_confusion_matrix(self, spark):
        scored_df = self.scored(
            spark, {(0, 0): 3940, (0, 1): 1000, (1, 0): 220, (1, 1): 1348}
        )
        counts = evaluation.confusion_counts(scored_df, "y")
        *metrics, roc_auc = evaluation.summary_metrics(counts, scored_df, "y").first()
        assert metrics == pytest.approx([0.8125, 0.5741, 0.8597, 0.6885], abs=5e-5)
        report = collect_by_key(evaluation.class_report(counts, ["no", "yes"]), "label")
        assert roc_auc == pytest.approx(report["macro avg"].recall)

    def test_undefined_metrics_are_zero_and_empty_cells_are_included(self, spark):
        scored_df = self.scored(spark, {(0, 0): 3})
        counts = evaluation.confusion_counts(scored_df, "y")
        metrics_df = evaluation.summary_metrics(counts, scored_df, "y")
        assert collect_sorted_rows(metrics_df) == [(1.0, 0.0, 0.0, 0.0, None)]
        matrix_df = evaluation.confusion_matrix(counts, ["no", "yes"])
        assert collect_sorted_rows(matrix_df, "row_count", "actual_total") == [
            (0, 0),
            (0, 0),
            (0, 3),
            (3, 3),
        ]
