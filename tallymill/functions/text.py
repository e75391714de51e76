"""String trimming, parsing and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    format_number,
    format_string,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# The 25 characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces.

    Most strings start and end with a visible ASCII character and skip the slower ``btrim`` call.
    """
    first_byte, last_byte = (substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    is_trimmed = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def split_and_trim(line: Column) -> Column:
    """Split a line on commas and trim Unicode whitespace from each field.

    ASCII lines whose only whitespace is a single space after commas use a faster plain split.
    """
    whitespace = WHITE_SPACE_PATTERN
    compact = replace(trim(line), lit(", "), lit(","))
    # The lookbehind keeps matching linear on long runs of whitespace.
    delimiter_pattern = f"(?:(?<!{whitespace}){whitespace}++)?,{whitespace}*+"
    is_plain = compact.rlike(r"\A[!-~]*+\z")
    return when(is_plain, split(compact, ",")).otherwise(
        split(compact, delimiter_pattern)
    )


def has_content(text: Column) -> Column:
    """Return true if the string contains a non-whitespace character; false for null."""
    return text.isNotNull() & text.rlike(f"[^{WHITE_SPACE_PATTERN}]")


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace strings that exactly match one of ``null_values`` with null."""
    return when(~text.isin(*null_values), text)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for anything else."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def significant_digits(number: Column, digits: int = 6) -> Column:
    """Format a double to ``digits`` significant digits, no trailing zeros: ``0.25``, ``1.5e-07``."""
    padded = when(number.isNotNull(), format_string(f"%.{digits}g", number))
    return regexp_replace(padded, r"(?:(\.[0-9]*[1-9])|\.)0*(?=e|\z)", "$1")


def grouped_digits(number: Column, decimals: int = 0) -> Column:
    """Format a number with thousands separators and ``decimals`` decimal places: ``1,234.5000``.

    Rounds half to even. A value equal to half a unit in the last place also counts as a tie.
    """
    return format_number(number, decimals)
