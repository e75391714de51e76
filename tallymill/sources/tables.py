"""Typed table I/O: Parquet inputs, literal rows, and CSV and JSON for external systems."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.operators.guards import require_columns
from tallymill.sources import filesystem

# RFC 4180 quoting with no whitespace trimming, so strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str, verify: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with an explicit schema.

    Spark fills columns missing from the files with nulls. With ``verify``, the files are checked
    first and missing columns raise an error. Any job that writes output should enable it.
    """
    df = spark.read.schema(schema).parquet(_table_path(data_dir, name))
    if verify:
        require_columns(
            read_with_inferred_schema(spark, data_dir, name), df.columns, name
        )
    return df


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(_table_path(data_dir, name))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small typed DataFrame from Python rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    row_list = list(rows)
    columns = {
        name: [row[i] for row in row_list] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def single_row_table(
    spark: SparkSession, record: Mapping[str, object], schema: str
) -> DataFrame:
    """Create a single-row DataFrame from the fields of ``record`` named in ``schema``."""
    row = [record[name] for name in StructType.fromDDL(schema).names]
    return literal_table(spark, [row], schema)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files, each with a header, to a new folder."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output, failing on a header or value that does not match ``schema``."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_json(df: DataFrame, folder: str) -> None:
    """Write UTF-8 JSON Lines files to a new folder, including null fields."""
    df.write.option("ignoreNullFields", False).json(folder)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
