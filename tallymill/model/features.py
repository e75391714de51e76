"""Fit imputation, standardisation and one-hot encoding on the training rows only.

Spark ML's stages differ in ways that change the model: its imputer takes an approximate median
and its scaler divides by n - 1. They also hold every category level in one process, whereas the
levels here stay in a distributed table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    sqrt,
    when,
    zeroifnull,
)

from tallymill.errors import InsufficientData
from tallymill.operators.distribution import compute_moments, compute_quantiles
from tallymill.operators.guards import require_columns
from tallymill.operators.joins import join_to_parent
from tallymill.operators.profile import (
    pad_missing_columns,
    most_frequent_value,
    value_counts,
)
from tallymill.operators.ranking import with_position
from tallymill.operators.reshape import union_with_label
from tallymill.session import run_concurrently
from tallymill.sources import filesystem
from tallymill.sources.scratch import materialize, table_path
from tallymill.sources.tables import literal_table

LEVELS_SCHEMA = "field string, level string, slot int"

_COLUMN_GROUP_KEYS = ["column_name"]

# Takes the numeric or categorical fields and returns their ``value_counts`` over the training rows.
ValueCountsFn = Callable[[Sequence[str]], DataFrame]


@dataclass(frozen=True)
class ScalingParams:
    """A numeric field's ``fill`` for nulls, and its ``mean`` and ``scale`` after imputation."""

    fill: float
    mean: float
    scale: float

    def standardise(self, value: Column) -> Column:
        """Impute nulls and return the z-score."""
        return (coalesce(value.cast("double"), lit(self.fill)) - self.mean) / self.scale


@dataclass(frozen=True)
class Levels:
    """Lookup tables with one ``(field, level, slot)`` row per category level seen in training.

    ``all`` is the full table and ``by_field`` holds each field's partition. Spark estimates each
    lookup's size separately, so one high-cardinality field does not prevent the others from being
    broadcast.
    """

    all: DataFrame
    by_field: Mapping[str, DataFrame]

    @classmethod
    def write(
        cls, levels: DataFrame, fields: Sequence[str], folder: str | None = None
    ) -> "Levels":
        """Write levels, partitioned by field, to a new folder (a scratch table by default)."""
        spark = levels.sparkSession
        folder = folder or table_path(spark)
        position = array_position(lit(list(fields)).cast("array<string>"), col("field"))
        levels.withColumn("field_no", position).write.partitionBy("field_no").parquet(
            folder
        )
        for i in range(1, len(fields) + 1):
            # Spark writes no partition directory for a field without levels.
            filesystem.make_folder(spark, f"{folder}/field_no={i}")
        return cls.read(spark, folder, fields, levels.schema.toDDL())

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, fields: Sequence[str], schema: str
    ) -> "Levels":
        """Read the partitioned levels table saved by ``write``."""
        reader = spark.read.schema(schema)
        paths = {
            name: f"{folder}/field_no={i}" for i, name in enumerate(fields, start=1)
        }
        by_field = {name: reader.parquet(path) for name, path in paths.items()}
        return cls(reader.parquet(folder).drop("field_no"), by_field)


@dataclass(frozen=True)
class FeatureSpace:
    """The layout of a feature vector: a slot per numeric field, then one per category level."""

    scalings: Mapping[str, ScalingParams]
    category_fills: Mapping[str, str]
    levels: Levels
    size: int

    @property
    def z_columns(self) -> list[str]:
        """Names of the standardised numeric columns added by ``encode``."""
        return [f"z_{name}" for name in self.scalings]

    @property
    def slot_columns(self) -> list[str]:
        """Names of the categorical slot index columns added by ``encode``."""
        return [f"slot_{name}" for name in self.category_fills]

    def encode(self, rows: DataFrame, level_attribute: str = "slot") -> DataFrame:
        """Add ``z_<field>`` per numeric field and ``slot_<field>`` per categorical field.

        The slot is null for an unseen level. ``level_attribute`` selects another column of
        ``levels`` to add in place of the slot.
        """
        require_columns(rows, [*self.scalings, *self.category_fills])
        z_scores = [
            scaling.standardise(col(name)) for name, scaling in self.scalings.items()
        ]
        encoded = rows.withColumns(dict(zip(self.z_columns, z_scores, strict=True)))
        for name, fill in self.category_fills.items():
            lookup = self.levels.by_field[name].select(
                col("level").alias("_level"),
                col(level_attribute).alias(f"{level_attribute}_{name}"),
            )
            level = coalesce(name, lit(fill))
            imputed = encoded.withColumn("_level", level)
            keys = rows.select(level.alias("_level"))
            encoded = join_to_parent(imputed, lookup, ["_level"], "left", keys).drop(
                "_level"
            )
        return encoded


def fit_feature_space(
    train_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    count_values: ValueCountsFn | None = None,
) -> FeatureSpace:
    """Fit the feature space. Raises ``InsufficientData`` if a field has no non-null training value.

    Pass ``count_values`` if the value counts are available without scanning the training rows.
    """
    require_columns(train_df, [*numeric, *categorical])
    spark = train_df.sparkSession
    count = count_values or partial(value_counts, train_df)
    steps = {
        "numeric": lambda: _fit_scaling_params(count, numeric),
        "categorical": lambda: _fit_category_levels(
            spark, count, categorical, first_slot=len(numeric)
        ),
    }
    scalings, (fills, levels, level_count) = run_concurrently(spark, steps).values()
    if all_null_fields := sorted({*numeric, *categorical} - {*scalings, *fills}):
        raise InsufficientData(
            f"no training row has a value for: {', '.join(all_null_fields)}"
        )
    return FeatureSpace(
        scalings={name: scalings[name] for name in numeric},
        category_fills={name: fills[name] for name in categorical},
        levels=levels,
        size=len(numeric) + level_count,
    )


def feature_statistics(
    train_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Report the statistics ``fit_feature_space`` would learn, one row per ``feature``."""
    numeric_counts = materialize(value_counts(train_df, numeric))
    categorical_counts = materialize(value_counts(train_df, categorical))
    levels = (
        categorical_counts.filter(isnotnull("value"))
        .groupBy("column_name")
        .agg(
            most_frequent_value().alias("fill_text"),
            sort_array(collect_list("value")).alias("levels"),
        )
    )
    missing_by_kind = {
        "numeric": _count_missing(numeric_counts, numeric),
        "categorical": _count_missing(categorical_counts, categorical),
    }
    return (
        union_with_label(missing_by_kind, "kind")
        .join(_compute_scaling_stats(numeric_counts), "column_name", "left")
        .join(levels, "column_name", "left")
        .withColumnRenamed("column_name", "feature")
    )


def _count_missing(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return pad_missing_columns(counts.filter(isnull("value")), columns).select(
        "column_name", zeroifnull("row_count").alias("missing_count")
    )


def _compute_scaling_stats(counts: DataFrame) -> DataFrame:
    """Compute ``(column_name, fill_number, mean, scale)`` from value counts that include nulls.

    The imputed values form a second group with zero variance, so the moments after imputation can
    be derived from those of the non-null values.
    """
    non_null = counts.filter(isnotnull("value"))
    stats = (
        compute_moments(non_null, _COLUMN_GROUP_KEYS)
        .join(
            compute_quantiles(non_null, _COLUMN_GROUP_KEYS, {"fill_number": 0.5}),
            _COLUMN_GROUP_KEYS,
        )
        .join(counts.filter(isnull("value")), _COLUMN_GROUP_KEYS, "left")
    )
    n_non_null = col("value_count")
    n_null = zeroifnull("row_count")
    null_fraction = n_null / (n_non_null + n_null)
    delta = col("fill_number") - col("mean")
    sum_squares = col("squared_deviations") + n_non_null * null_fraction * delta * delta
    scale = when(
        col("squared_deviations") > 0, sqrt(sum_squares / (n_non_null + n_null))
    )
    return stats.select(
        "column_name",
        "fill_number",
        (col("mean") + null_fraction * delta).alias("mean"),
        scale.otherwise(1.0).alias("scale"),
    )


def _fit_scaling_params(
    count: ValueCountsFn, fields: Sequence[str]
) -> dict[str, ScalingParams]:
    if not fields:
        return {}
    field_stats = _compute_scaling_stats(materialize(count(fields))).collect()
    return {name: ScalingParams(*stats) for name, *stats in field_stats}


def _fit_category_levels(
    spark: SparkSession, count: ValueCountsFn, fields: Sequence[str], first_slot: int
) -> tuple[dict[str, str], Levels, int]:
    """Return each field's mode, the levels table and the total number of levels."""
    if not fields:
        return {}, Levels.write(literal_table(spark, [], LEVELS_SCHEMA), []), 0
    counts = materialize(count(fields).filter(isnotnull("value")))
    field_stats = (
        counts.groupBy("column_name").agg(most_frequent_value(), F.count("*")).collect()
    )
    field_order = array_position(lit(list(fields)), col("column_name"))
    levels = with_position(counts, [], [field_order, "value"]).select(
        col("column_name").alias("field"),
        col("value").alias("level"),
        (col("position") + (first_slot - 1)).cast("int").alias("slot"),
    )
    fills = {name: mode for name, mode, _ in field_stats}
    return (
        fills,
        Levels.write(levels, fields),
        sum(count for _, _, count in field_stats),
    )
