"""Structured Streaming jobs for incoming sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.sales import figures, records
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize
from tallymill.streaming.runner import publish_batches, read_inbox, replay


def start_validation(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Route each record to ``valid_sales`` (with a ``high_value`` flag) or ``rejected_sales``."""

    def route_batch(batch_df: DataFrame, output: Output) -> None:
        validated_df = materialize(records.validate(batch_df))
        valid_df = records.valid_sales(validated_df).withColumn(
            "high_value", col("amount") > records.HIGH_VALUE_THRESHOLD
        )
        output.append_all(
            {
                "valid_sales": valid_df,
                "rejected_sales": records.rejections(validated_df),
            }
        )

    stream_df = read_inbox(spark, inbox, records.RECORDS_SCHEMA)
    return publish_batches(stream_df, output_dir, route_batch, interval)


def start_month_totals(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals by month and category in ``month_category_totals``.

    There is no watermark, so late-arriving sales are always counted. The state holds one row per
    month and category, so it scales with the result rather than the input.
    """

    def overwrite_totals(totals_df: DataFrame, output: Output) -> None:
        output.replace("month_category_totals", totals_df)

    stream_df = read_inbox(spark, inbox, records.RECORDS_SCHEMA)
    sales_df = records.well_formed_sales(records.check_structure(stream_df))
    running_totals_df = figures.aggregate_totals(sales_df, "month", "category")
    return publish_batches(
        running_totals_df,
        output_dir,
        overwrite_totals,
        interval,
        output_mode="complete",
    )


def replay_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored records in arrival order and union both sinks, one row per record."""
    output = replay(
        records.read_records(spark, data_dir), "received_at", start_validation
    )
    valid_df = output.read("valid_sales").withColumn("outcome", lit("valid"))
    rejected_df = output.read("rejected_sales").select(
        "record_no", lit("rejected").alias("outcome"), lit(False).alias("high_value")
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "record_no", "outcome", "month", "region", "category", "amount", "high_value"
    )


def replay_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored records in arrival order and return the final totals."""
    output = replay(
        records.read_records(spark, data_dir), "received_at", start_month_totals
    )
    return output.read("month_category_totals")
