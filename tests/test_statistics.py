"""Edge-case tests for data profiling, distributions and hypothesis testing."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.errors import InsufficientData, SchemaMismatch
from tallymill.operators import (
    charts,
    correlation,
    distribution,
    profile,
    reconcile,
    two_samples,
)
from tallymill.operators.groups import compute_group_means
from tallymill.plans.census import profiles, reports
from tallymill.plans.census.schema import FIELDS, read_clean, read_records
from tallymill.sources.tables import literal_table
from tests.support import collect_by_key, collect_sorted_rows


def create_grouped_df(spark, data_type="bigint", **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return literal_table(spark, rows, f"g string, x {data_type}")


def compute_value_counts(df):
    return distribution.compute_distribution(df, ["x"], by=["g"])


def exact_density(values, grid):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    z = (np.asarray(grid)[:, None] - np.asarray(values)) / bandwidth
    return np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


class TestDistributions:
    def test_quartiles_are_interpolated(self, spark):
        summary_df = distribution.numeric_summary(
            create_grouped_df(spark, a=[4, 1, None, 3, 2]), ["x"]
        )
        assert collect_sorted_rows(summary_df) == [
            ("x", 4, 2.5, 1.29, 1.0, 1.75, 2.5, 3.25, 4.0)
        ]

    def test_undefined_stats_are_null_for_single_value_and_all_null_columns(
        self, spark
    ):
        df = literal_table(spark, [(7, None)], "one bigint, none bigint")
        assert collect_sorted_rows(distribution.numeric_summary(df, df.columns)) == [
            ("none", 0, *[None] * 7),
            ("one", 1, 7.0, None, *[7.0] * 5),
        ]

    def test_stddev_is_numerically_stable_with_large_offset(self, spark):
        df = create_grouped_df(spark, a=[10**15 + step for step in (1, 2, 3)])
        assert distribution.numeric_summary(df, ["x"]).first()["std"] == 1.0

    def test_integer_means_are_exact_when_large_values_cancel(self, spark):
        df = create_grouped_df(
            spark, a=[2**63 - 1, 3, 2**63 - 1, -(2**63), -(2**63)], b=[0, 0]
        )
        assert (
            distribution.numeric_summary(df.where("g = 'a'"), ["x"]).first().mean == 0.2
        )
        assert collect_sorted_rows(compute_group_means(df, ["g"], ["x"]), "mean_x") == [
            (0.0,),
            (0.2,),
        ]
        assert (
            two_samples.welch_test(df, "x", "g", "b", "a").first().mean_difference
            == 0.2
        )

    def test_value_on_iqr_fence_is_not_an_outlier(self, spark):
        df = create_grouped_df(spark, a=[-2, -1, 2, 2, 3, 4, 4, 7, 8])
        box_stats_df = distribution.box_plot_statistics(compute_value_counts(df), ["g"])
        assert collect_sorted_rows(box_stats_df) == [
            ("a", 9, 2.0, 3.0, 4.0, -1, 7, 1, 1)
        ]

    def test_histogram_of_doubles_matches_numpy(self, spark):
        values = np.random.default_rng(1).normal(size=500).tolist()
        bins_df = charts.histogram(
            compute_value_counts(create_grouped_df(spark, "double", a=values)), "g", 12
        )
        densities = [row.density for row in bins_df.orderBy("bin").collect()]
        assert densities == pytest.approx(np.histogram(values, 12, density=True)[0])

    def test_histogram_edges_are_exact_over_full_bigint_range(self, spark):
        df = create_grouped_df(spark, a=[-(2**63) + 1, -1, 0, 2**63 - 1, 2**63 - 1])
        assert collect_sorted_rows(
            charts.histogram(compute_value_counts(df), "g", 2), "bin", "row_count"
        ) == [
            (0, 2),
            (1, 3),
        ]

    def test_histogram_of_constant_values_has_unit_range(self, spark):
        bins_df = charts.histogram(
            compute_value_counts(create_grouped_df(spark, a=[5, 5])), "g", 2
        )
        assert collect_sorted_rows(bins_df, "lower_edge", "upper_edge", "density") == [
            (4.5, 5, 0),
            (5, 5.5, 2),
        ]

    def test_constant_group_has_no_density_curve_but_extends_grid(self, spark):
        curve_df = charts.density_curve(
            compute_value_counts(create_grouped_df(spark, a=[1, 2], b=[900, 900])),
            "g",
            2,
        )
        assert collect_sorted_rows(curve_df, "g", "x") == [("a", 1.0), ("a", 900.0)]
        assert curve_df.where("x = 900").first().density == 0

    def test_approximate_kde_is_accurate_in_tails(self, spark):
        values = np.random.default_rng(2).normal(size=20_000).tolist()
        df = create_grouped_df(spark, "double", a=values, b=[-8.0, 8.0])
        curve_df = charts.density_curve(
            compute_value_counts(df), "g", 33, exact=False
        ).where("g = 'a'")
        grid, densities = zip(*collect_sorted_rows(curve_df, "x", "density"))
        assert densities == pytest.approx(
            exact_density(values, grid), rel=0.005, abs=1e-300
        )

    def test_weight_curve_approximates_exact_kde(self, spark, sample_dir):
        clean_pdf = read_clean(spark, sample_dir).toPandas()
        curves_pdf = (
            reports.weight_curve(spark, sample_dir).toPandas().sort_values("grid_index")
        )
        grid = np.linspace(clean_pdf.fnlwgt.min(), clean_pdf.fnlwgt.max(), 200)
        for income, group_pdf in clean_pdf.groupby("income"):
            curve_pdf = curves_pdf[curves_pdf.income == income]
            assert curve_pdf.x.to_numpy() == pytest.approx(grid)
            expected = exact_density(group_pdf.fnlwgt, grid)
            assert curve_pdf.density.to_numpy() == pytest.approx(
                expected, rel=0.005, abs=1e-300
            )


class TestComparisons:
    def test_correlation_uses_pairwise_complete_rows(self, spark):
        rows = [
            (1, 2, 0.1, None),
            (2, 4, 0.1, None),
            (3, 6, 0.1, 1),
            (900, None, 0.1, None),
        ]
        df = literal_table(spark, rows, "a int, b int, constant double, rare int")
        correlations_df = correlation.correlate(
            df, [("a", col_name) for col_name in df.columns[1:]]
        )
        assert collect_sorted_rows(
            correlations_df, "var_y", "pair_count", "correlation"
        ) == [
            ("b", 3, pytest.approx(1)),
            ("constant", 4, None),
            ("rare", 1, None),
        ]

    def test_welch_test_with_two_values_per_group(self, spark):
        df = create_grouped_df(spark, low=[0, 2, None], high=[3, 5], other=[99])
        result = two_samples.welch_test(df, "x", "g", "low", "high").first()
        t = 3 / math.sqrt(2)
        assert (
            result.n_low,
            result.t_statistic,
            result.degrees_of_freedom,
        ) == pytest.approx((2, t, 2))
        assert result.p_value == pytest.approx(1 - t / math.sqrt(2 + t * t))
        assert (result.is_significant, result.p_value_text) == (False, "0.16795")
        swapped = two_samples.welch_test(df, "x", "g", "high", "low").first()
        assert (swapped.t_statistic, swapped.p_value) == (
            -result.t_statistic,
            result.p_value,
        )

    def test_weekly_hours_differ_significantly(self, spark, tiny_dir):
        result = reports.hours_test(spark, tiny_dir).first()
        assert result.is_significant and result.p_value_text == f"{result.p_value:.6g}"
        assert result.p_value > math.erfc(abs(result.t_statistic) / math.sqrt(2))

    @pytest.mark.parametrize("high", [[], [3]])
    def test_effect_sizes_require_at_least_two_values_per_group(self, spark, high):
        with pytest.raises(InsufficientData, match="under two"):
            two_samples.effect_sizes(
                create_grouped_df(spark, low=[1, 2], high=high),
                ["x"],
                "g",
                "low",
                "high",
            )

    def test_welch_test_and_effect_size_are_undefined_for_constant_groups(self, spark):
        df = create_grouped_df(spark, "double", low=[0.1] * 49, high=[0.7] * 49)
        with pytest.raises(InsufficientData, match="neither"):
            two_samples.welch_test(df, "x", "g", "low", "high")
        lenient_df = two_samples.welch_test(
            df, "x", "g", "low", "high", allow_constant=True
        )
        assert collect_sorted_rows(
            lenient_df, "t_statistic", "p_value", "p_value_text"
        ) == [(None, None, None)]
        effect_sizes_df = two_samples.effect_sizes(df, ["x"], "g", "low", "high")
        assert collect_sorted_rows(
            effect_sizes_df, "pooled_std", "cohens_d", "effect_size"
        ) == [(0.0, None, None)]

    def test_reconcile_rejects_schema_mismatch(self, spark):
        with pytest.raises(SchemaMismatch, match="'x': .'bigint', 'int'."):
            reconcile.reconcile(
                create_grouped_df(spark, a=[1]), create_grouped_df(spark, "int", a=[1])
            )

    def test_reconcile_flags_unmatched_rows_even_when_counts_are_equal(self, spark):
        report_df = reconcile.reconcile(
            create_grouped_df(spark, a=[1, 1, None]),
            create_grouped_df(spark, a=[1, 2, None]),
        )
        mismatches = collect_sorted_rows(
            report_df.where(~col("agrees")), "metric", "value_a", "value_b"
        )
        assert mismatches == [("duplicates", 1, 0), ("unmatched", 1, 1)]


class TestSketches:
    def test_quartiles_are_within_rank_error_bound(self, spark, sample_dir):
        raw_pdf = read_records(spark, sample_dir).toPandas()
        quartiles = profiles.approximate_quartiles(spark, sample_dir).collect()
        assert len(quartiles) == 18
        for col_name, fraction, count, value in quartiles:
            values = raw_pdf[col_name].dropna()
            rank_tolerance = 0.001 * len(values) + 1
            assert count == len(values) and (values == value).any()
            assert (values < value).sum() <= fraction * count + rank_tolerance
            assert (values <= value).sum() >= fraction * count - rank_tolerance

    def test_quantiles_merge_across_partitions_without_precision_loss(self, spark):
        df = spark.range(2**62, 2**62 + 3_000_000, 3, numPartitions=40)
        for row in profile.approximate_quantiles(
            df, ["id"], [0.01, 0.5, 0.99]
        ).collect():
            rank, remainder = divmod(row.value - 2**62, 3)
            assert remainder == 0 and rank == pytest.approx(
                row.fraction * 1_000_000, abs=1000
            )

    def test_quantiles_distinguish_integers_beyond_double_precision(self, spark):
        quantiles_df = profile.approximate_quantiles(
            spark.range(2**62, 2**62 + 100), ["id"], [0.25, 0.75]
        )
        assert collect_sorted_rows(quantiles_df, "value") == [
            (2**62 + 24,),
            (2**62 + 74,),
        ]

    @pytest.mark.parametrize("nulls", [0, 3])
    def test_sketches_handle_empty_and_all_null_input(self, spark, nulls):
        df = create_grouped_df(spark, a=[None] * nulls)
        assert collect_sorted_rows(profile.approximate_quantiles(df, ["x"], [0.5])) == [
            ("x", 0.5, 0, None)
        ]
        estimates = collect_sorted_rows(profile.approximate_distinct(df, ["x"]))
        assert estimates == [("*", nulls, min(nulls, 1)), ("x", 0, 0)]

    def test_distinct_estimates_are_within_tolerance(self, spark, sample_dir):
        raw_pdf = read_records(spark, sample_dir).toPandas()[FIELDS]
        exact_counts = {
            col_name: (raw_pdf[col_name].count(), raw_pdf[col_name].nunique())
            for col_name in FIELDS
        }
        exact_counts["*"] = (len(raw_pdf), len(raw_pdf.drop_duplicates()))
        estimates = collect_by_key(
            profiles.approximate_distinct(spark, sample_dir), "column_name"
        )
        for col_name, (count, distinct_count) in exact_counts.items():
            assert estimates[col_name].value_count == count
            assert estimates[col_name].distinct_estimate == pytest.approx(
                distinct_count, rel=0.05, abs=1
            )

    def test_distinct_estimates_ignore_duplicates_and_row_order(self, spark):
        unique_df = spark.range(200_000, numPartitions=1)
        duplicated_df = unique_df.union(unique_df.where("id % 3 = 0")).repartition(7)
        estimates = [
            collect_sorted_rows(
                profile.approximate_distinct(df, ["id"]),
                "column_name",
                "distinct_estimate",
            )
            for df in (unique_df, duplicated_df)
        ]
        assert estimates[0] == estimates[1]
        assert [value for _, value in estimates[0]] == pytest.approx(
            [200_000] * 2, rel=0.05
        )

    def test_fingerprint_depends_on_content_not_row_order(self, spark):
        df = spark.range(100)
        shuffled_df = df.repartition(5)
        modified_df = df.union(df.limit(2))
        assert profile.fingerprint(df, ["id"]) == profile.fingerprint(
            shuffled_df, ["id"]
        )
        assert profile.fingerprint(df, ["id"]) != profile.fingerprint(
            modified_df, ["id"]
        )
