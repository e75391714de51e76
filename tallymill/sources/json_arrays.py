"""Split a JSON array of any size into its elements, parsing one file with parallel tasks.

A byte range alone does not show whether it starts inside a string, or at what nesting depth. A
first pass therefore computes each range's statistics for both cases, and running totals determine
its ``RangeState``. That state identifies the top-level commas, and the range parses the element
after each one. Every byte goes through a strict parser, so the first failing range reports the
same error as a sequential parse would.
"""

import io
import itertools
import json
import re
from collections.abc import Iterator
from typing import NamedTuple, TextIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tallymill.operators.json_objects import strict_decoder

READ_AHEAD = 1 << 20
_LOOK_BEHIND = 1 << 12
# A value or error this close to the end of the buffer may be the result of truncation.
_TRUNCATION_MARGIN = 16
_WHITE_SPACE = re.compile(r"[ \t\n\r]*")
_UTF8_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]{0,3}")
# Lookup tables by byte value: whether it is structural in JSON, and its change in nesting depth.
_IS_STRUCTURAL_BYTE = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_STEP = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)

LineAndColumn = tuple[int, int]


class NotAnArrayError(ValueError):
    """Raised when the text is a single valid JSON value that is not an array."""


class RangeStats(NamedTuple):
    """A range's effect on the parser state. Depth depends on whether it starts inside a string."""

    quotes: int = 0
    depth_if_outside: int = 0
    depth_if_inside: int = 0
    feeds: int = 0
    chars: int = 0
    last_line_start: int = 0


class RangeState(NamedTuple):
    """The parser state at the start of a byte range."""

    in_string: bool
    depth: int
    line: int
    column: int


def measure_range(source: pa.NativeFile, start: int, size: int) -> RangeStats:
    """Compute the statistics of a byte range. Raises ``UnicodeDecodeError`` on invalid UTF-8."""
    aligned_start, data = _read_utf8_aligned(source, start, size)
    text = data.decode()
    _, tokens, quote_parity = _find_structural_bytes(source, aligned_start, data)
    depth_deltas = _DEPTH_STEP[tokens]
    return RangeStats(
        quotes=int((tokens == ord('"')).sum()),
        depth_if_outside=int(depth_deltas[~quote_parity].sum()),
        depth_if_inside=int(depth_deltas[quote_parity].sum()),
        feeds=text.count("\n"),
        chars=len(text),
        last_line_start=text.rfind("\n") + 1,
    )


def with_range_states(ranges: DataFrame) -> DataFrame:
    """Add the ``RangeState`` columns, derived from ``file_name``, ``start`` and ``RangeStats``."""
    file_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(stat: str | Column) -> Column:
        return zeroifnull(F.sum(stat).over(preceding_window))

    depth_delta = when(col("in_string"), col("depth_if_inside")).otherwise(
        col("depth_if_outside")
    )
    line_start = when(col("feeds") > 0, col("chars_before") + col("last_line_start"))
    running_totals = {
        "in_string": sum_preceding("quotes") % 2 == 1,
        "line": sum_preceding("feeds") + 1,
        "chars_before": sum_preceding("chars"),
    }
    column = (
        col("chars_before") - zeroifnull(F.max(line_start).over(preceding_window)) + 1
    )
    return ranges.withColumns(running_totals).withColumns(
        {"depth": sum_preceding(depth_delta), "column": column}
    )


def iter_range_elements(
    source: pa.NativeFile, start: int, size: int, state: RangeState
) -> Iterator[str]:
    """Yield the element after each top-level comma; the first range also yields the first one."""
    aligned_start, data = _read_utf8_aligned(source, start, size)
    offsets, tokens, quote_parity = _find_structural_bytes(source, aligned_start, data)
    outside_string = quote_parity == state.in_string
    depths = state.depth + np.cumsum(_DEPTH_STEP[tokens] * outside_string)
    comma_offsets = offsets[(tokens == ord(",")) & outside_string & (depths == 1)]
    if start and not len(comma_offsets):
        return
    skipped = data[: comma_offsets[0]] if start else b""
    resumed_at = (
        _advance_position(skipped.decode(), (state.line, state.column))
        if start
        else None
    )
    source.seek(aligned_start + len(skipped))
    with io.TextIOWrapper(source, "utf-8", newline="") as stream:
        yield from array_elements(stream, len(comma_offsets), resumed_at)


def array_elements(
    stream: TextIO, commas: int | None = None, resumed_at: LineAndColumn | None = None
) -> Iterator[str]:
    """Yield each element's text. Malformed JSON raises ``ValueError`` with the line and column.

    The stream must begin at the start of the array, or at the top-level comma whose position is
    ``resumed_at``. If ``commas`` is given, stop after the element that follows that many commas.
    """
    cursor = _Cursor(stream, resumed_at or (1, 1))
    if not resumed_at:
        if not cursor.skip("["):
            cursor.value()
            cursor.expect("", "Extra data")
            raise NotAnArrayError
        if cursor.skip("]"):
            cursor.expect("", "Extra data")
            return
        yield cursor.value()
    for comma_count in itertools.count():
        if not cursor.skip(","):
            break
        if comma_count == commas:
            return
        yield cursor.value()
    cursor.expect("]", "Expecting ',' delimiter")
    cursor.expect("", "Extra data")


def _read_utf8_aligned(
    source: pa.NativeFile, start: int, size: int
) -> tuple[int, bytes]:
    """Return the file offset and bytes of the UTF-8 characters that start within a range."""
    data = source.read_at(size + 3, start)
    offset = _UTF8_CONTINUATION_BYTES.match(data).end() if start else 0
    return (
        start + offset,
        data[offset : _UTF8_CONTINUATION_BYTES.match(data, size).end()],
    )


def _find_structural_bytes(
    source: pa.NativeFile, aligned_start: int, data: bytes
) -> tuple[np.ndarray, ...]:
    """Return the offset, byte and running quote parity of each quote, comma and bracket."""
    escape_prefix = b"\\" * (_count_preceding_backslashes(source, aligned_start) % 2)
    masked = (
        (escape_prefix + data)
        .replace(b"\\\\", b"__")
        .replace(b'\\"', b"__")[len(escape_prefix) :]
    )
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool))
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    return offsets, tokens, np.logical_xor.accumulate(tokens == ord('"'))


def _count_preceding_backslashes(source: pa.NativeFile, at: int) -> int:
    for end in range(at, 0, -_LOOK_BEHIND):
        start = max(end - _LOOK_BEHIND, 0)
        if stripped := source.read_at(end - start, start).rstrip(b"\\"):
            return at - start - len(stripped)
    return at


def _advance_position(text: str, origin: LineAndColumn) -> LineAndColumn:
    line, column = origin
    newlines = text.count("\n")
    return line + newlines, (
        len(text) - text.rfind("\n") if newlines else column + len(text)
    )


class _Cursor:
    def __init__(self, stream: TextIO, origin: LineAndColumn) -> None:
        self._stream = stream
        self._decode = strict_decoder().raw_decode
        self._text, self._at, self._origin = "", 0, origin

    def skip(self, token: str) -> bool:
        """Skip whitespace, then consume ``token`` if it is next. An empty token matches EOF."""
        self._pass_white_space()
        matched = self._text[self._at : self._at + 1] == token
        self._at += matched
        return matched

    def expect(self, token: str, message: str) -> None:
        if not self.skip(token):
            raise self._error(message, self._at)

    def value(self) -> str:
        self._pass_white_space()
        while True:
            try:
                end = self._decode(self._text, self._at)[1]
            except json.JSONDecodeError as error:
                maybe_truncated = self._is_doubtful(error.pos) or error.msg.startswith(
                    "Unterminated"
                )
                if not (maybe_truncated and self._read_on()):
                    raise self._error(error.msg, error.pos) from None
            except ValueError as error:
                raise self._error(str(error), self._at) from None
            else:
                if not (self._is_doubtful(end) and self._read_on()):
                    start, self._at = self._at, end
                    return self._text[start:end]

    def _pass_white_space(self) -> None:
        self._at = _WHITE_SPACE.match(self._text, self._at).end()
        while self._at == len(self._text) and self._read_on():
            self._at = _WHITE_SPACE.match(self._text).end()

    def _is_doubtful(self, at: int) -> bool:
        return at > len(self._text) - _TRUNCATION_MARGIN

    def _read_on(self) -> bool:
        if chunk := self._stream.read(max(READ_AHEAD, len(self._text) - self._at)):
            self._origin = _advance_position(self._text[: self._at], self._origin)
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)

    def _error(self, message: str, at: int) -> ValueError:
        line, column = _advance_position(self._text[:at], self._origin)
        return ValueError(f"{message}: line {line} column {column}")
