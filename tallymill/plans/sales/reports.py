"""Reports on the stored sales records. Totals exclude malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tallymill.operators.ranking import with_position
from tallymill.plans.sales import figures, records
from tallymill.sources.scratch import materialize


def structure_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed record's position in its source file and its first error."""
    raw_df = records.read_records(spark, data_dir)
    return records.locate_structure_errors(records.check_structure(raw_df), raw_df)


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and invalid field, with the error code and input value."""
    rejected_df = records.rejections(
        records.validate(records.read_records(spark, data_dir))
    )
    return rejected_df.select("record_no", inline("errors"))


def all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the stored records, keeping only well-formed sales."""
    return records.well_formed_sales(
        records.check_structure(records.read_records(spark, data_dir))
    )


def high_value_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with an amount strictly above 1000."""
    return figures.filter_high_value(all_sales(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales of at least 1000 by region, numbering the regions in name order."""
    numbered_df = with_position(
        figures.large_sale_totals(all_sales(spark, data_dir)), [], ["region"]
    )
    return numbered_df.select("region", "position", "sale_count", "total_amount")


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by sale count, breaking ties by earliest record, and flag the top three."""
    return figures.region_ranking(all_sales(spark, data_dir))


def category_amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's amounts in input order, one per row to avoid oversized arrays."""
    amounts_df = materialize(
        all_sales(spark, data_dir).select("category", "record_no", "amount")
    )
    numbered_df = with_position(
        amounts_df, ["category"], ["record_no"], size="list_size"
    )
    return numbered_df.select(
        "category", "position", "record_no", "amount", "list_size"
    )


def top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sales by amount, breaking ties by earliest record."""
    return figures.get_top_sales(all_sales(spark, data_dir))
