"""Strict JSON parsing that preserves the JSON type of every value.

Reading JSON with a typed schema cannot validate it: the number 7 is silently coerced to the string
"7", and a missing key looks like a null. Spark's variant type distinguishes these cases.

Spark's parser also rejects some valid JSON: very long strings, keys or numbers, very deep nesting
and, depending on the session config, duplicate keys. Only the inputs that Spark rejects go through
a fallback parser in Python, which returns just the requested keys.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallymill.operators.reshape import with_columns_once

# The fallback parser truncates its output document to these limits so that Spark can parse it.
_MAX_TEXT_LENGTH = 10_000
_MAX_NUMBER_LENGTH = 500
_MAX_NESTING_DEPTH = 100
_MAX_CONTAINER_LENGTH = 1_000_000

# Values that exceed Python's recursion limit are parsed in layers of this many nesting levels.
_LAYER_DEPTH = 2 * _MAX_NESTING_DEPTH
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<open>[\[{])|(?P<close>[\]}])', re.S
)
_TOKEN_SEPARATORS = re.compile(r"[ \t\n\r,:]*")


@dataclass(frozen=True)
class JsonField:
    """Column accessors for a top-level field of the objects parsed by ``with_json_fields``."""

    key: str

    @property
    def is_absent(self) -> Column:
        """True if the key is missing. A key with a null value counts as present."""
        return self._part("type").isNull()

    @property
    def is_null(self) -> Column:
        """True if the key is present and its value is null."""
        return self._part("type").eqNullSafe("VOID")

    @property
    def text(self) -> Column:
        """The decoded string; null for any other JSON type."""
        return self._part("text")

    @property
    def number(self) -> Column:
        """The number as a double; null for any other JSON type, including booleans and "12"."""
        return self._part("number")

    @property
    def whole_number(self) -> Column:
        """The number as a bigint if it is integral and in range, regardless of notation."""
        as_bigint = self._value.try_cast("bigint")
        is_integral = self._value.try_cast("decimal(38,18)") == as_bigint
        return when((self.number == as_bigint) & is_integral, as_bigint)

    @property
    def json(self) -> Column:
        """The full value as a JSON string, for use in messages."""
        return coalesce(col("_second.sources")[self.key], to_json(self._value))

    @property
    def _value(self) -> Column:
        return col("_members").getField(self.key)

    def _part(self, attribute: str) -> Column:
        return col(f"_{attribute}_of_{self.key}")


def is_json() -> Column:
    """Return whether the input is exactly one valid JSON value. Requires ``with_json_fields``."""
    return col("_is_json")


def is_object() -> Column:
    """Return whether the input is a valid JSON object. Requires ``with_json_fields``."""
    return col("_is_object")


def with_json_fields(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Parse ``json_col`` once per row and add the helper columns that ``JsonField`` reads."""
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    type_cols = {}
    decoded_cols = {
        "_is_json": isnotnull("_document"),
        "_is_object": isnotnull("_members"),
    }
    for key in keys:
        value = col("_members").getField(key)
        value_type = col(f"_type_of_{key}")
        is_number = value_type.isin("BIGINT", "DOUBLE") | value_type.startswith(
            "DECIMAL"
        )
        type_cols[f"_type_of_{key}"] = schema_of_variant(value)
        decoded_cols[f"_type_of_{key}"] = value_type
        full_text = coalesce(col("_second.texts")[key], value.cast("string"))
        decoded_cols[f"_text_of_{key}"] = when(value_type == "STRING", full_text)
        decoded_cols[f"_number_of_{key}"] = when(is_number, value.try_cast("double"))
    unparsed_json = when(isnull("_first"), col(json_col).cast("binary"))
    parsed = (
        _with_variant(df, json_col, "_first")
        .withColumn("_second", _parse_with_fallback(unparsed_json, keys))
        .withColumn("_document", coalesce("_first", try_parse_json("_second.document")))
        .withColumn(
            "_members", try_variant_get("_document", "$", f"struct<{fields_ddl}>")
        )
    )
    return with_columns_once(parsed.withColumns(type_cols), decoded_cols).drop(
        "_first", "_document"
    )


def strict_decoder() -> json.JSONDecoder:
    """Return a decoder that rejects NaN and Infinity and keeps numbers of any length as raw bytes."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON value")

    return _DeepDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
    )


class _DeepDecoder(json.JSONDecoder):
    """Decoder that validates any nesting depth but returns only the top layer of very deep values."""

    def raw_decode(self, s: str, idx: int = 0) -> tuple[object, int]:
        try:
            return json.JSONDecoder.raw_decode(self, s, idx)
        except RecursionError:
            return self._decode_in_layers(s, idx)

    def _decode_in_layers(self, text: str, start: int) -> tuple[object, int]:
        layers, depth, offset = [[]], 0, start
        for token in _STRING_OR_BRACKET.finditer(text, start):
            if token.lastgroup == "open":
                if depth and depth % _LAYER_DEPTH == 0:
                    layers[-1].append(text[offset : token.start()] + "[]")
                    layers.append([])
                    offset = token.start()
                depth += 1
            elif (
                token.lastgroup == "close" and (depth := depth - 1) % _LAYER_DEPTH == 0
            ):
                layer = "".join(layers.pop()) + text[offset : token.end()]
                offset = token.end()
                try:
                    value = self.decode(layer)
                except json.JSONDecodeError as error:
                    error_pos = offset - len(layer) + error.pos
                    raise json.JSONDecodeError(error.msg, text, error_pos) from None
                if not depth:
                    return value, offset
        raise json.JSONDecodeError("Unterminated value", text, len(text))


def _with_variant(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into a variant column that is null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if there is no trailing content.
    """
    sentinel = xxhash64(json_col)
    wrapped = concat(
        lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_sealed", try_parse_json(wrapped))
        .withColumn(
            output_col,
            when(is_single_value, try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def _parse_with_fallback(unparsed_json: Column, keys: Sequence[str]) -> Column:
    """Parse JSON in Python, returning a struct for valid input and null otherwise.

    ``document`` is a size-limited JSON document of the requested keys, ``texts`` has their full
    string values, and ``sources`` has the raw JSON of each value truncated in ``document``.
    """

    def parse_record(raw: bytes, decoder: json.JSONDecoder) -> dict[str, object] | None:
        try:
            value = decoder.decode(raw.decode())
        except (ValueError, RecursionError):
            return None
        if not isinstance(value, dict):
            return {"document": "[]"}
        fields = {key: value[key] for key in keys if key in value}
        strings = {
            k: v.encode(errors="replace")
            for k, v in fields.items()
            if isinstance(v, str)
        }
        document = _to_truncated_json(fields)
        truncated_keys = {
            key
            for key, reparsed in decoder.decode(document).items()
            if reparsed != fields[key]
        }
        raw_values = (
            _extract_raw_values(raw.decode(), truncated_keys, decoder)
            if truncated_keys
            else None
        )
        return {"document": document, "texts": strings, "sources": raw_values}

    @arrow_udf(
        "document string, texts map<string, string>, sources map<string, string>"
    )
    def second_json_parse(batch: pa.Array) -> pa.Array:
        decoder = strict_decoder()
        map_type = pa.map_(pa.string(), pa.string())
        result_type = pa.struct(
            {"document": pa.string(), "texts": map_type, "sources": map_type}
        )
        records = [
            parse_record(raw, decoder) if raw else None for raw in batch.to_numpy(False)
        ]
        return pa.array(records, result_type)

    return second_json_parse(unparsed_json)


def _extract_raw_values(
    text: str, keys: set[str], decoder: json.JSONDecoder
) -> dict[str, str]:
    """Extract the raw JSON for ``keys`` from a valid object, using the last of any duplicate keys."""
    raw_values, end = {}, text.index("{") + 1
    while text[start := _TOKEN_SEPARATORS.match(text, end).end()] != "}":
        key, end = decoder.raw_decode(text, start)
        start = _TOKEN_SEPARATORS.match(text, end).end()
        _, end = decoder.raw_decode(text, start)
        if key in keys:
            raw_values[key] = text[start:end]
    return raw_values


def _to_truncated_json(value: object, depth: int = 0) -> str:
    """Serialize ``strict_decoder`` output within Spark's parser limits, preserving JSON types."""
    if isinstance(value, bytes):
        is_short = len(value) <= _MAX_NUMBER_LENGTH
        return (
            value.decode() if is_short else repr(float(value)).replace("inf", "1e999")
        )
    if not isinstance(value, list | dict):
        return json.dumps(value[:_MAX_TEXT_LENGTH] if isinstance(value, str) else value)
    items = [
        _to_truncated_json(item, depth + 1)
        for item in value
        if depth < _MAX_NESTING_DEPTH
    ]
    if isinstance(value, dict):
        items = [
            f"{key}:{_to_truncated_json(item, depth + 1)}"
            for key, item in zip(items, value.values())
        ]
    body = (
        ""
        if depth and sum(map(len, items)) > _MAX_CONTAINER_LENGTH
        else ",".join(items)
    )
    return f"[{body}]" if isinstance(value, list) else f"{{{body}}}"
