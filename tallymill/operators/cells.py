"""Format tables of metrics as locale-independent strings for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import IntegralType, NumericType

from tallymill.functions.text import grouped_digits
from tallymill.operators.reshape import explode_records


def format_cells(
    df: DataFrame, row_name_column: str, columns: Sequence[str], decimals: int = 4
) -> DataFrame:
    """Unpivot ``columns`` into formatted ``(row_name, column_name, cell)`` rows.

    Numbers use commas as thousands separators, with ``decimals`` places for non-integer types.
    Strings are unchanged, and nulls become empty strings.
    """

    def format_cell(name: str) -> Column:
        data_type = df.schema[name].dataType
        value = col(name)
        if isinstance(data_type, NumericType):
            value = grouped_digits(
                value, 0 if isinstance(data_type, IntegralType) else decimals
            )
        return coalesce(value.cast("string"), lit(""))

    cells = explode_records(
        {"column_name": name, "cell": format_cell(name)} for name in columns
    )
    return df.select(col(row_name_column).alias("row_name"), cells)
