"""Schema, cleaning rules and readers for the 15-field census records."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import cleaning
from tallymill.operators.delimited import RecordLayout
from tallymill.sources.tables import read_table

# Field order matches the column order of the source files.
FIELD_TYPES = {
    "age": "bigint",
    "workclass": "string",
    "fnlwgt": "bigint",
    "education": "string",
    "education_num": "bigint",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "bigint",
    "capital_loss": "bigint",
    "hours_per_week": "bigint",
    "native_country": "string",
    "income": "string",
}
FIELDS = list(FIELD_TYPES)
NUMERIC_FIELDS = [name for name in FIELDS if FIELD_TYPES[name] == "bigint"]
TEXT_FIELDS = [name for name in FIELDS if FIELD_TYPES[name] == "string"]
CATEGORICAL_FIELDS = [name for name in TEXT_FIELDS if name != "income"]

LOW_INCOME, HIGH_INCOME = "<=50K", ">50K"

LAYOUT = RecordLayout(FIELD_TYPES, null_token="?")
RULES = cleaning.CleaningRules(
    fields=FIELDS,
    fills=dict.fromkeys(["workclass", "occupation", "native_country"], "Unknown"),
    label="income",
    classes=(LOW_INCOME, HIGH_INCOME),
)
LABEL = RULES.flag_column
ROW_KEY = ["row_no"]

RECORDS_TABLE = "census_records"
RECORDS_SCHEMA = ", ".join(
    ["row_no bigint", *(f"{name} {FIELD_TYPES[name]}" for name in FIELDS)]
)
FILES_SCHEMA = (
    "file_name string, received_at timestamp_ntz, content string, manifest string"
)


def read_records(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read the stored census records, typed but not cleaned."""
    return read_table(spark, data_dir, RECORDS_TABLE, RECORDS_SCHEMA, verify)


def read_clean(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read and clean the stored census records, adding ``income_label`` (1 for high income)."""
    return cleaning.clean(read_records(spark, data_dir, verify), RULES, ROW_KEY)


def read_files(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read the source CSV files and their manifests, one row per file."""
    return read_table(spark, data_dir, "census_files", FILES_SCHEMA, verify)
