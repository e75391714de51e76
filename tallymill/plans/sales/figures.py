"""Metrics over well-formed sales. String columns are compared exactly and never parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallymill.operators.joins import join_to_parent
from tallymill.operators.ranking import top, with_position
from tallymill.operators.reshape import aggregate_to_map
from tallymill.plans.sales.records import HIGH_VALUE_THRESHOLD, SALE_COLUMNS
from tallymill.sources.scratch import materialize

TOP_COUNT = 3


def filter_high_value(sales_df: DataFrame) -> DataFrame:
    """Return sales strictly above the high-value threshold."""
    return sales_df.filter(col("amount") > HIGH_VALUE_THRESHOLD)


def aggregate_totals(sales_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``sale_count`` and ``total_amount`` per group. Supports streaming DataFrames."""
    return sales_df.groupBy(*group_cols).agg(
        count("*").alias("sale_count"), F.sum("amount").alias("total_amount")
    )


def large_sale_totals(sales_df: DataFrame) -> DataFrame:
    """Apply ``aggregate_totals`` by region to sales at or above the high-value threshold."""
    return aggregate_totals(
        sales_df.filter(col("amount") >= HIGH_VALUE_THRESHOLD), "region"
    )


def region_ranking(sales_df: DataFrame) -> DataFrame:
    """Rank regions by sale count, breaking ties by earliest record."""
    counts_df = sales_df.groupBy("region").agg(
        count("*").alias("sale_count"), F.min("record_no").alias("first_record_no")
    )
    ranked_df = with_position(counts_df, [], [desc("sale_count"), "first_record_no"])
    return ranked_df.withColumn("top_three", col("position") <= TOP_COUNT)


def month_category_totals(sales_df: DataFrame) -> DataFrame:
    """Apply ``aggregate_totals`` by month and category, adding each month's sort position."""
    totals_df = materialize(aggregate_totals(sales_df, "month", "category"))
    months_df = with_position(
        totals_df.select("month").distinct(), [], ["month"], "month_position"
    )
    return join_to_parent(totals_df, months_df, ["month"]).select(
        "month", "category", "month_position", "sale_count", "total_amount"
    )


def nest_by_month(totals_df: DataFrame) -> DataFrame:
    """Collapse month and category totals into one row per month with a category-to-total map."""
    return aggregate_to_map(
        totals_df, ["month"], "category", "total_amount", "category_totals"
    )


def get_top_sales(sales_df: DataFrame) -> DataFrame:
    """Return the top three sales by amount, breaking ties by earliest record."""
    return top(sales_df, TOP_COUNT, [-col("amount"), "record_no"]).select(
        "position", *SALE_COLUMNS
    )
