"""Tests that skew-aware joins and rankings match native Spark and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    row_number,
    spark_partition_id,
    when,
)

from tallymill.operators.joins import (
    anti_join,
    join_distinct,
    join_to_parent,
    prefilter_by_keys,
)
from tallymill.operators.ranking import top, with_position, with_running_total
from tallymill.operators.sizing import (
    fits_broadcast,
    is_small,
    repartition_across_cores,
)
from tallymill.sources.scratch import materialize
from tests.support import get_physical_plan, collect_sorted_rows, settings

ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where key 1 and the null key each hold a third of the rows."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 5000)
    return materialize(
        spark.range(ROWS, numPartitions=16).withColumn("key", key.cast("int"))
    )


@pytest.fixture(scope="module")
def parent(spark):
    return spark.range(1, 3000).select(
        col("id").alias("key"), (-col("id")).alias("payload")
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_on_a_cluster")
class TestLargeInputs:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, skewed, parent, how):
        joined_df = join_to_parent(skewed, parent, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(parent, "key", how)
        )

    def test_salted_join_distributes_duplicates_across_partitions(self, skewed, parent):
        duplicates_df = skewed.filter("key = 1").select("key")
        assert max_partition_fraction(duplicates_df.join(parent, "key")) == 1
        assert (
            max_partition_fraction(join_to_parent(duplicates_df, parent, ["key"])) < 0.5
        )

    def test_join_distinct_deduplicates_and_distributes_hot_key(self, skewed, parent):
        joined_df = join_distinct(materialize(skewed.union(skewed)), parent, ["key"])
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(parent, "key")
        )
        hot_key_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == 1)
        )
        assert max(count for _, count in hot_key_counts_df.collect()) < ROWS / 3

    @pytest.mark.parametrize("groups", [[], ["key"]])
    def test_positions_match_window_row_number(self, skewed, groups):
        window = Window.partitionBy(*groups)
        order_by = [desc(col("id") % 7), "id"]
        expected_df = skewed.select(
            "*", row_number().over(window.orderBy(order_by)), F.count("*").over(window)
        )
        assert collect_sorted_rows(
            with_position(skewed, groups, order_by, size="size")
        ) == collect_sorted_rows(expected_df)

    def test_running_totals_match_window_sum(self, skewed):
        window = Window.partitionBy("key")
        weight = col("id") % 5 - 2
        expected_df = skewed.select(
            "*", F.sum(weight).over(window.orderBy("id")), F.sum(weight).over(window)
        )
        actual_df = with_running_total(
            skewed, ["key"], ["id"], weight, "so_far", "total"
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    def test_ranking_distributes_hot_key_across_partitions(self, skewed):
        ranked_df = with_position(skewed, ["key"], ["id"]).filter("position > 0")
        assert max_partition_fraction(ranked_df) < 0.2

    def test_ranking_empty_input_returns_no_rows(self, skewed):
        assert (
            with_position(skewed.filter("id < 0"), ["key"], ["id"], size="size").count()
            == 0
        )


def test_top_does_not_exceed_limit_on_ties(skewed):
    top_df = top(skewed.filter("key = 1"), 2, ["key", "id"])
    assert collect_sorted_rows(top_df, "position", "id") == [(1, 0), (2, 1)]


def test_prefiltering_by_small_batch_preserves_anti_join_result(spark, skewed):
    batch_df = spark.range(2990, 3010).toDF("key")
    expected = collect_sorted_rows(batch_df.join(skewed, "key", "left_anti"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert is_small(batch_df) and not is_small(skewed)
        assert prefilter_by_keys(skewed, batch_df, ["key"]).count() < 40
        assert prefilter_by_keys(batch_df, skewed, ["key"]) is batch_df
        assert collect_sorted_rows(anti_join(batch_df, skewed, ["key"])) == expected


def test_parent_joined_from_small_tables_is_broadcast_without_shuffle(spark, skewed):
    parent_df = spark.range(300).join(
        spark.range(300).withColumn("copy", col("id")), "id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert not is_small(skewed) and not fits_broadcast(parent_df)
        plan = get_physical_plan(
            join_to_parent(skewed, parent_df.withColumnRenamed("id", "key"), ["key"])
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_repartition_across_cores_applies_only_to_small_inputs(spark, skewed):
    assert (
        repartition_across_cores(skewed, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert repartition_across_cores(skewed, "id") is skewed
