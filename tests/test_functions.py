"""Tests comparing column expressions with reference results computed in Python."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tallymill.functions import inference, logic, numbers, text
from tallymill.sources.tables import literal_table
from tests.messy_tables import NO_BREAK, WIDE_SPACE

ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"


def apply(spark, column_fn, values, data_type="string"):
    df = literal_table(spark, enumerate(values), f"at int, value {data_type}")
    return [
        row[0] for row in df.orderBy("at").select(column_fn(col("value"))).collect()
    ]


def test_has_content_is_consistent_with_whitespace_constant(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    content_flags = apply(spark, text.has_content, characters)
    whitespace = [
        character
        for character, has_content in zip(characters, content_flags)
        if not has_content
    ]
    assert "".join(whitespace) == text.WHITE_SPACE


def test_trim_strips_only_leading_and_trailing_whitespace(spark):
    values = ["a", "", " a b ", f"\t가{WIDE_SPACE}", text.WHITE_SPACE]
    values += [f"{ZERO_WIDTH}a", "a\r\n", "\x1fa"]
    assert apply(spark, text.trim, [*values, None]) == [
        *(value.strip(text.WHITE_SPACE) for value in values),
        None,
    ]


def test_split_and_trim_matches_python_split_and_strip(spark):
    lines = [
        "a, b,c",
        "",
        ",",
        " , ,, ",
        f"a {NO_BREAK}, \tb c ,  é\r",
        "a,  b",
        ", , a",
        "a ,b",
    ]
    lines.append("a" + " " * 200_000 + "b, c")
    expected = [
        [part.strip(text.WHITE_SPACE) for part in line.split(",")] for line in lines
    ]
    assert apply(spark, text.split_and_trim, lines) == expected


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {"+37": 37, "052": 52, "-0": 0, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    invalid = [
        "41.5",
        "1.",
        "1e2",
        "４",
        " 1",
        "1\n",
        "\x011",
        "-",
        "",
        "1L",
        str(2**63),
        None,
    ]
    assert apply(spark, text.parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_significant_digits_matches_python_formatting(spark):
    values = [
        1.0,
        0.5,
        0.05,
        0.1234567,
        0.0001,
        0.00009999999,
        1.5e-7,
        1e-10,
        2e-300,
        100.0,
        1e5,
    ]
    assert apply(spark, text.significant_digits, values, "double") == [
        f"{v:.6g}" for v in values
    ]


def test_percentages_round_half_to_even(spark):
    def rounded_percent(numerator):
        return numbers.round_half_even(numbers.percent(numerator, lit(4000)))

    assert apply(spark, rounded_percent, [1, 3, 5, 107], "bigint") == [
        0.02,
        0.08,
        0.12,
        2.68,
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = literal_table(
        spark, [("a", None), (None, "a"), ("a", ""), ("", "a")], "x string, y string"
    )
    assert df.select(logic.row_hash(["x", "y"])).distinct().count() == 4


def test_effect_size_labels_have_inclusive_lower_bounds(spark):
    expected_labels = {
        0.1: "very small",
        0.2: "small",
        -0.3: "small",
        0.5: "medium",
        -0.8: "large",
        None: None,
    }
    assert apply(spark, inference.effect_size_label, expected_labels, "double") == list(
        expected_labels.values()
    )


CLOSED_FORMS = {
    1.0: lambda t: 2 / math.pi * math.atan2(1, abs(t)),
    2.0: lambda t: 2 / (math.sqrt(2 + t * t) * (math.sqrt(2 + t * t) + abs(t))),
    1e18: lambda t: math.erfc(abs(t) / math.sqrt(2)),
}


@pytest.mark.parametrize("freedom", CLOSED_FORMS)
def test_p_values_match_closed_forms(spark, freedom):
    t_values = [0.0, 1e-9, 0.01, -0.7, 1.96, 5.0, -12.0, 36.0]
    actual = apply(
        spark,
        lambda t: inference.student_t_p_value(t, lit(freedom)),
        t_values,
        "double",
    )
    assert actual == pytest.approx(
        [CLOSED_FORMS[freedom](t) for t in t_values], rel=1e-10, abs=0
    )


def test_p_value_for_fractional_degrees_of_freedom_matches_numerical_integration(spark):
    t, dof, steps = 2.3, 7.4, 20_000
    scale = math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(dof * math.pi)
    midpoints = ((step + 0.5) * t / steps for step in range(steps))
    integral = (
        sum((1 + x * x / dof) ** (-(dof + 1) / 2) for x in midpoints)
        * scale
        * t
        / steps
    )
    actual = apply(
        spark, lambda x: inference.student_t_p_value(x, lit(dof)), [t], "double"
    )
    assert actual == pytest.approx([1 - 2 * integral], rel=1e-7)


def test_tiny_p_value_is_formatted_as_upper_bound(spark):
    def format_p_value(t):
        return inference.p_value_text(inference.student_t_p_value(t, lit(1e6)))

    actual = apply(spark, format_p_value, [45.0, 37.2, 0.0, None], "double")
    assert actual == ["< 1e-300", "< 1e-300", "1", None]


def test_grouped_digits_adds_thousands_separators(spark):
    doubles = [0.00005, 0.0, -1234567.891, 0.12345, 999.99995, 1e15]
    actual = apply(
        spark, lambda number: text.grouped_digits(number, 4), doubles, "double"
    )
    assert actual == ["0.0000", *(f"{number:,.4f}" for number in doubles[1:])]
    actual = apply(spark, text.grouped_digits, [999, -1000, 2**63 - 1, None], "bigint")
    assert actual == ["999", "-1,000", "9,223,372,036,854,775,807", None]
