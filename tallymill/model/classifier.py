"""A class-balanced classifier that bundles preprocessing and coefficients into one model."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, format_string, zeroifnull

from tallymill.functions.logic import sum_of
from tallymill.model.classes import (
    ClassSizes,
    compute_balanced_weights,
    count_class_sizes,
    lookup_by_class,
)
from tallymill.model.features import (
    LEVELS_SCHEMA,
    ValueCountsFn,
    FeatureSpace,
    Levels,
    ScalingParams,
    fit_feature_space,
)
from tallymill.model.logistic import MAX_ITERATIONS, FitReport, fit_logistic
from tallymill.operators.guards import require_columns
from tallymill.operators.ranking import top
from tallymill.operators.reshape import union_with_label
from tallymill.sources import filesystem
from tallymill.sources.tables import literal_table

MODEL_TYPE = "LogisticRegression"
INTERCEPT = "intercept"

_SAVED_LEVELS_SCHEMA = f"{LEVELS_SCHEMA}, coefficient double"


@dataclass(frozen=True)
class Classifier:
    """A fitted model. ``space.levels`` also holds each level's ``coefficient``."""

    space: FeatureSpace
    slopes: Mapping[str, float]
    intercept: float
    fit: FitReport

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``prediction`` (1 if probability > 0.5).

        Nulls are imputed with the training fill values, and unseen levels contribute nothing to
        the margin. No Python UDFs are used.
        """
        level_terms = [f"coefficient_{name}" for name in self.space.category_fills]
        margin = (
            sum_of(col(f"z_{name}") * slope for name, slope in self.slopes.items())
            + sum_of(map(zeroifnull, level_terms))
            + self.intercept
        )
        scored_df = self.space.encode(df, "coefficient").select(
            *df.columns, (1 / (1 + exp(-margin))).alias("probability")
        )
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("int")
        )

    def coefficients(self) -> DataFrame:
        """Return one row per ``numeric__FIELD``, ``categorical__FIELD_LEVEL`` and intercept."""
        levels = self.space.levels.all
        numeric_rows = [
            (f"numeric__{name}", slope) for name, slope in self.slopes.items()
        ]
        numeric_and_intercept = literal_table(
            levels.sparkSession,
            [*numeric_rows, (INTERCEPT, self.intercept)],
            "feature string, coefficient double",
        )
        feature = format_string("categorical__%s_%s", "field", "level")
        return numeric_and_intercept.unionByName(
            levels.select(feature.alias("feature"), "coefficient")
        )

    def extreme_coefficients(self, count: int) -> DataFrame:
        """Return the ``largest`` and ``smallest`` signed coefficients, excluding the intercept."""
        features = self.coefficients().filter(col("feature") != INTERCEPT)
        sort_keys = {"largest": -col("coefficient"), "smallest": col("coefficient")}
        top_by_side = {
            side: top(features, count, [key, "feature"])
            for side, key in sort_keys.items()
        }
        return union_with_label(top_by_side, "side").select(
            "side", "position", "feature", "coefficient"
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder: ``levels`` as Parquet, then ``model.json``."""
        Levels.write(
            self.space.levels.all, list(self.space.category_fills), f"{folder}/levels"
        )
        metadata = {
            "model_type": MODEL_TYPE,
            "scalings": {
                name: asdict(scaling) for name, scaling in self.space.scalings.items()
            },
            "category_fills": dict(self.space.category_fills),
            "vector_size": self.space.size,
            "slopes": dict(self.slopes),
            "intercept": self.intercept,
            "fit": asdict(self.fit),
        }
        spark = self.space.levels.all.sparkSession
        filesystem.create_text_file(
            spark, f"{folder}/model.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a model written by ``save``."""
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        space = FeatureSpace(
            scalings={
                name: ScalingParams(**params)
                for name, params in metadata["scalings"].items()
            },
            category_fills=metadata["category_fills"],
            levels=Levels.read(
                spark,
                f"{folder}/levels",
                metadata["category_fills"],
                _SAVED_LEVELS_SCHEMA,
            ),
            size=metadata["vector_size"],
        )
        return cls(
            space,
            metadata["slopes"],
            metadata["intercept"],
            FitReport(**metadata["fit"]),
        )


def train_classifier(
    training: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    max_iterations: int = MAX_ITERATIONS,
    sizes: ClassSizes | None = None,
    count_values: ValueCountsFn | None = None,
) -> Classifier:
    """Fit preprocessing and coefficients on ``training``, which is scanned several times.

    Both classes of the 0/1 ``label`` must be present, and each gets the same total weight. Class
    ``sizes`` are counted if not provided; ``count_values`` is passed to ``fit_feature_space``.
    """
    require_columns(training, [*numeric, *categorical, label])
    weight = lookup_by_class(
        label, compute_balanced_weights(sizes or count_class_sizes(training, label))
    )
    space = fit_feature_space(training, numeric, categorical, count_values)
    design_df = space.encode(training).select(
        col(label).alias("label"),
        weight.alias("weight"),
        *space.z_columns,
        *space.slot_columns,
    )
    solution, report = fit_logistic(design_df, space, max_iterations)

    coefficients_df = training.sparkSession.createDataFrame(
        pa.table(
            {
                "slot": np.arange(space.size, dtype=np.int32),
                "coefficient": solution[:-1],
            }
        )
    )
    levels = Levels.write(space.levels.all.join(coefficients_df, "slot"), categorical)
    return Classifier(
        space=replace(space, levels=levels),
        slopes=dict(zip(numeric, solution[: len(numeric)].tolist(), strict=True)),
        intercept=float(solution[-1]),
        fit=report,
    )
