"""Parsing, structure checks and validation for raw sales records.

The *structure* rules decide whether a record can be aggregated: it needs a region, a category, a
month and a numeric amount of any sign, since totals include refunds. The *validation* rules
decide whether it can be exported as a sale: the amount must be positive, but the category is
optional.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymill.functions.logic import all_matching_labels, any_of, first_matching_label
from tallymill.functions.text import has_content
from tallymill.operators.joins import join_to_parent
from tallymill.operators.json_objects import (
    JsonField,
    is_json,
    is_object,
    with_json_fields,
)
from tallymill.operators.ranking import with_position
from tallymill.operators.sizing import repartition_across_cores
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table

RECORDS_SCHEMA = (
    "record_no bigint, source_file string, received_at timestamp_ntz, body string"
)
KEYS = ("region", "category", "amount", "month")
SALE_COLUMNS = ("record_no", "region", "category", "month", "amount")
HIGH_VALUE_THRESHOLD = 1000

_REGION, _CATEGORY, _AMOUNT, _MONTH = map(JsonField, KEYS)


def read_records(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read raw sales records: one row per source array element, with its JSON text in ``body``."""
    return read_table(spark, data_dir, "sales_records", RECORDS_SCHEMA, verify)


def elements_to_records(elements_df: DataFrame) -> DataFrame:
    """Convert ``read_json_arrays`` elements to records, numbered by file name and array index."""
    numbered_df = with_position(elements_df, [], ["source_file", "place"], "record_no")
    return numbered_df.select("record_no", "source_file", "body")


def check_structure(records_df: DataFrame) -> DataFrame:
    """Add the four parsed columns, the first ``error`` if any, and the ``fields`` it affects."""
    missing_conditions = {key: JsonField(key).is_absent for key in KEYS}
    bad_text_field = first_matching_label(
        {field.key: ~has_content(field.text) for field in (_REGION, _CATEGORY, _MONTH)}
    )
    error_conditions = {
        "bad_json": ~is_json(),
        "not_object": ~is_object(),
        "missing_keys": any_of(missing_conditions.values()),
        "bad_text": bad_text_field.isNotNull(),
        "bad_amount": _AMOUNT.number.isNull(),
    }
    error = col("error")
    error_fields = (
        when(error == "missing_keys", all_matching_labels(missing_conditions))
        .when(error == "bad_text", array(bad_text_field))
        .when(error == "bad_amount", array(lit(_AMOUNT.key)))
        .otherwise(array())
    )
    checked_df = _decode(records_df).withColumn(
        "error", first_matching_label(error_conditions)
    )
    return checked_df.select(
        *records_df.columns, *KEYS, error, error_fields.alias("fields")
    )


def well_formed_sales(checked_df: DataFrame) -> DataFrame:
    """Return the sales that passed ``check_structure``."""
    return checked_df.filter(isnull("error")).select(*SALE_COLUMNS)


def locate_structure_errors(checked_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return records that failed ``check_structure``, with their ``position`` in the source file.

    Positions are computed only for files that contain an error.
    """
    record_key = ["record_no", "source_file"]
    file_key = ["source_file"]
    errors_df = materialize(
        checked_df.filter(isnotnull("error")).select(*record_key, "error", "fields")
    )
    record_keys_df = join_to_parent(
        records_df.select(record_key),
        errors_df.select(file_key).distinct(),
        file_key,
        "left_semi",
    )
    return with_position(record_keys_df, file_key, ["record_no"]).join(
        errors_df, record_key
    )


def validate(records_df: DataFrame) -> DataFrame:
    """Return each record's four parsed columns, an ``is_valid`` flag and any ``errors``.

    ``errors`` holds a ``(field, code, input_value)`` struct for each invalid field and a null for
    each valid one; ``rejections`` removes the nulls.
    """
    error_codes = {
        "month": _first_error_code(
            _MONTH,
            {
                "string_type": _MONTH.text.isNull(),
                "value_error": ~has_content(_MONTH.text),
            },
        ),
        "region": _first_error_code(
            _REGION,
            {
                "string_type": _REGION.text.isNull(),
                "string_too_short": _REGION.text == "",
            },
        ),
        "amount": _first_error_code(
            _AMOUNT,
            {
                "float_type": _AMOUNT.number.isNull(),
                "greater_than": _AMOUNT.number <= 0,
            },
        ),
        "category": first_matching_label(
            {
                "string_type": _CATEGORY.text.isNull()
                & ~_CATEGORY.is_absent
                & ~_CATEGORY.is_null
            }
        ),
    }
    is_valid = coalesce(*error_codes.values()).isNull()
    body_code = first_matching_label(
        {"model_type": is_json()}, otherwise="json_invalid"
    )
    body_errors = array(_error("body", body_code, col("body")))
    # For a missing key, report the whole record body as the input value.
    input_values = {key: coalesce(JsonField(key).json, "body") for key in error_codes}
    field_errors = array(
        *(_error(key, code, input_values[key]) for key, code in error_codes.items())
    )
    errors = when(~is_object(), body_errors).when(~is_valid, field_errors)
    return _decode(records_df).select(
        *SALE_COLUMNS, is_valid.alias("is_valid"), errors.alias("errors")
    )


def valid_sales(validated_df: DataFrame) -> DataFrame:
    """Return the sales that passed ``validate``."""
    return validated_df.filter("is_valid").select(*SALE_COLUMNS)


def rejections(validated_df: DataFrame) -> DataFrame:
    """Return ``(record_no, errors)`` for the records that failed ``validate``."""
    invalid_df = validated_df.filter(~col("is_valid"))
    return invalid_df.select("record_no", array_compact("errors").alias("errors"))


def _decode(records_df: DataFrame) -> DataFrame:
    text_cols = {field.key: field.text for field in (_REGION, _CATEGORY, _MONTH)}
    parsed_df = with_json_fields(
        repartition_across_cores(records_df, "record_no"), "body", KEYS
    )
    return parsed_df.withColumns({**text_cols, _AMOUNT.key: _AMOUNT.number})


def _first_error_code(
    required_field: JsonField, error_conditions: dict[str, Column]
) -> Column:
    return first_matching_label(
        {"missing": required_field.is_absent, **error_conditions}
    )


def _error(field: str, code: Column, input_value: Column) -> Column:
    error = struct(
        lit(field).alias("field"), code.alias("code"), input_value.alias("input_value")
    )
    return when(code.isNotNull(), error)
