"""Tests comparing strict JSON parsing with Python's parser. The malformed inputs are synthetic."""

import json
import random

from tallymill.operators.json_objects import (
    JsonField,
    is_json,
    is_object,
    with_json_fields,
)
from tallymill.plans.sales.records import rejections, validate
from tallymill.sources.tables import literal_table
from tests.support import settings

A = JsonField("a")

TEXTS = [
    *['{"a": 1}', ' {"a": "x"}\n', '{"a": null}', '{"A": 1}', '{"b": {"a": 1}}', "{}"],
    *[
        '{"a": 1, "a": "last"}',
        '{"a": 2, "b": {"c": 1, "c": 2}}',
        '{"a": true}',
        '{"a": "12"}',
    ],
    *[
        '{"a": 1.25e3}',
        '{"a": -0.1}',
        '{"a": 1e400}',
        '{"a": ' + "9" * 50 + "}",
        '{"a": [1]}',
    ],
    *[
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},0]',
        "1,2",
        "1 2",
        "",
        " ",
    ],
    *[
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": 1 /* */}',
    ],
    *['{"a": 0.001}', '{"a": 1E+2}', '{"a": 0.' + "0" * 45 + "1}", '{"a": 1200.00}'],
    *["null", "7", '"a"', '[{"a": 1}]', json.dumps({"a": "가\N{GRINNING FACE}\0"})],
]


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False, False, True, None, None
    members = document if isinstance(document, dict) else {}
    value = members.get("a")
    return (
        True,
        isinstance(document, dict),
        "a" not in members,
        value if isinstance(value, str) else None,
        float(value) if type(value) in (int, float) else None,
    )


def parse_with_spark(spark, texts, *columns):
    df = literal_table(spark, [(text,) for text in texts], "text string")
    rows = with_json_fields(df, "text", ["a"]).select("text", *columns).collect()
    return {row[0]: tuple(row[1:]) for row in rows}


def assert_agrees_with_python(spark, texts):
    actual = parse_with_spark(
        spark, texts, is_json(), is_object(), A.is_absent, A.text, A.number
    )
    assert actual == {text: parse_with_python(text) for text in texts}


def test_edge_cases_match_python_parser(spark):
    assert_agrees_with_python(spark, TEXTS)


def test_fuzzed_inputs_match_python_parser(spark):
    rng = random.Random(3)

    def mutate(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", *'{}[],:"0-.e \n'])
            + text[index + rng.randrange(2) :]
        )

    valid_json = '{"b": [1, {"a": 2}], "a": 10.5e1, "c": "x"}'
    assert_agrees_with_python(spark, {mutate(mutate(valid_json)) for _ in range(3000)})


def test_null_input_is_not_valid_json(spark):
    assert parse_with_spark(spark, [None], is_json(), is_object(), A.is_null) == {
        None: (False, False, False)
    }


def test_whole_number_accepts_decimal_and_scientific_notation(spark):
    valid = {
        "15": 15,
        "15.0": 15,
        "1.5e1": 15,
        "100.00": 100,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "15.5",
        "1e-30",
        str(2**63),
        "1e19",
        '"15"',
        "true",
        "9007199254740993.5",
        "null",
    ]
    expected = {f'{{"a": {text}}}': (valid.get(text),) for text in [*valid, *invalid]}
    assert parse_with_spark(spark, expected, A.whole_number) == expected


def test_parses_json_exceeding_spark_parser_limits(spark):
    oversized = [
        '"' + "x" * 20_000_001 + '"',
        "[" * 1200 + "]" * 1200,
        "1." + "5" * 1001,
    ]
    texts = [
        *(f'{{"memo": {value}, "a": 7}}' for value in oversized),
        *(f'{{"a": {value}}}' for value in oversized),
        json.dumps({"k" * 50_001: 1, "a": "x"}),
        oversized[1],
        f'{{"memo": {oversized[1]}, "a": 7',
    ]
    actual = parse_with_spark(
        spark, texts, is_json(), is_object(), A.is_absent, A.text, A.number
    )
    assert [actual[text] == parse_with_python(text) for text in texts] == [True] * len(
        texts
    )


def test_fallback_parser_does_not_truncate_rejected_values(spark):
    values = [
        '"' + "가" * 10_001 + '"',
        json.dumps({"k" * 10_001: "}, :"}),
        json.dumps(["x" * 1000] * 1001),
        *("[" * depth + "1" + "]" * depth for depth in (150, 50_000)),
        "-1." + "5" * 1001,
    ]
    deeply_nested = "[" * 1200 + "]" * 1200
    prefix = f' {{"amount": 1, "region": "r", "month": "m", "memo": {deeply_nested},\n"\\u0061mount" : '
    rows = [
        (n, prefix + value + ' , "more": {"amount": 2} }')
        for n, value in enumerate(values)
    ]
    rejected_df = rejections(
        validate(literal_table(spark, rows, "record_no bigint, body string"))
    )
    reported_values = {
        n: [error.input_value for error in errors]
        for n, errors in rejected_df.collect()
    }
    assert [reported_values[n] == [value] for n, value in enumerate(values)] == [
        True
    ] * len(values)


def test_parses_duplicate_keys_without_changing_session_config(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    with settings(spark, {config_key: "false"}):
        assert_agrees_with_python(spark, TEXTS)
        nested = '{"a": 1, "a": {"b": [1.5, null, true], "c": 1, "c": "x"}}'
        assert parse_with_spark(spark, [nested], A.json) == {
            nested: ('{"b":[1.5,null,true],"c":"x"}',)
        }
        assert spark.conf.get(config_key) == "false"
