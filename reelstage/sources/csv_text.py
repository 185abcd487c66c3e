"""Vectorized parsing of records and fields from the lines read by one CSV scan task.

Quote state depends only on runs of consecutive quotes. An even-length run leaves it unchanged.
An odd-length run toggles it after a comma or line terminator; anywhere else it is a closing or
literal quote, and the text that follows is unquoted. The state of every byte can therefore be
computed with a few array operations on the quote positions, with no per-record Python loop.
"""

import codecs
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
# Regex for a well-formed single-line field, keyed by escape character.
_FIELD_PATTERNS = {
    '"': r'(?:"(?:[^"]|"")*"|[^",][^,]*|)',
    "\\": r'(?:"(?:[^"\\]|\\.)*"|[^",]*)',
}


@dataclass(frozen=True)
class Dialect:
    """How a CSV file escapes quotes, and whether quoted values may contain line breaks.

    ``encoding`` must be UTF-8 or a single-byte ASCII extension such as ``cp1252``. Only these encode
    quotes, commas and line terminators as single bytes that are unambiguous at any split offset.
    """

    escape: str
    multiline: bool
    encoding: str = "utf-8"

    def __post_init__(self):
        if self.escape != '"' and (
            self.multiline or self.escape not in _FIELD_PATTERNS
        ):
            raise ValueError(
                "Quotes are doubled, or escaped by a backslash within single lines."
            )
        if not self.is_utf8:
            _build_decoding_table(self.encoding)

    @property
    def is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name == "utf-8"

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV writer options that preserve values exactly, including surrounding whitespace."""
        if not self.is_utf8:
            raise ValueError(
                "Files are written as UTF-8, which has bytes for every character."
            )
        return {
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


class RecordBoundaries(NamedTuple):
    """Record end offsets, the final quote state, and whether text follows a closing quote."""

    record_ends: np.ndarray
    ends_inside: bool
    has_stray_text: bool


@dataclass(frozen=True)
class ParsedRecords:
    """Parsed CSV records. Record ``i`` spans ``widths[i]`` ``values``, starting at ``firsts[i]``.

    ``is_garbled`` flags records with undecodable bytes, which are replaced with U+FFFD.
    ``rest`` holds the raw text of a trailing record with an unclosed quote.
    """

    values: pa.Array
    is_empty: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    is_broken: np.ndarray
    is_garbled: np.ndarray
    rest: bytes

    def __len__(self) -> int:
        return len(self.firsts)

    def header(self) -> list[str] | None:
        """Return the fields of the first record, if any, or None if its quoting is malformed."""
        if not self:
            return None if self.rest else []
        fields = self.values.slice(self.firsts[0], self.widths[0])
        return None if self.is_broken[0] else fields.to_pylist()

    def column(self, index: int) -> pa.Array:
        """Return each record's field at ``index``, or null where it is empty or missing."""
        field_indices = np.minimum(self.firsts + index, len(self.values) - 1)
        is_null = (self.widths <= index) | self.is_empty[field_indices]
        return self.values.take(pa.array(field_indices, mask=is_null))


def outline(text: bytes, dialect: Dialect, inside: bool = False) -> RecordBoundaries:
    """Find record boundaries in complete lines without parsing fields. Empty lines are skipped."""
    data = np.frombuffer(text, np.uint8)
    line_breaks = np.flatnonzero(_is_line_end(data))
    ends = line_breaks[~_is_line_end(data[line_breaks - 1])] + 1
    if not dialect.multiline:
        return RecordBoundaries(ends, False, False)
    runs = _QuoteRuns(data, inside)
    is_unquoted = ~runs.states[np.searchsorted(runs.starts, ends)]
    return RecordBoundaries(
        ends[is_unquoted], bool(runs.states[-1]), bool(len(runs.strays))
    )


def split_records(text: bytes, dialect: Dialect) -> ParsedRecords:
    """Parse complete lines into records and fields. LF, CR and CRLF all terminate a record."""
    malformed_lines = None
    if not dialect.multiline:
        text, malformed_lines = _normalize_quoting(text, dialect)
    data = np.frombuffer(text, np.uint8)
    runs = _QuoteRuns(data, inside=False)
    delimiters = np.flatnonzero(_is_field_end(data))
    runs_before = np.searchsorted(runs.starts, delimiters)
    is_separator = ~runs.states[runs_before]
    ends = delimiters[is_separator]
    runs_before = runs_before[is_separator]

    is_content = np.ones(len(data), bool)
    is_content[ends] = is_content[runs.markup] = False
    value_ends = ends - np.arange(len(ends)) - runs.markup_before[runs_before]
    values, undecodable = _decode_values(data[is_content], value_ends, dialect)
    if dialect.escape == "\\":
        is_quoted = data[np.append(0, ends + 1)[:-1]] == _QUOTE
        values = pc.if_else(
            is_quoted, pc.replace_substring(values, "\\\\", "\\"), values
        )

    last_fields = np.flatnonzero(data[ends] != _COMMA)
    remainder = bytes(text[ends[last_fields].max(initial=-1) + 1 :])
    is_record = ~_is_line_end(data[ends[last_fields] - 1])
    last_fields, widths = (
        last_fields[is_record],
        np.diff(last_fields, prepend=-1)[is_record],
    )
    has_stray_text = (
        np.diff(np.searchsorted(runs.strays, ends[last_fields]), prepend=0) > 0
    )
    is_malformed = has_stray_text if malformed_lines is None else malformed_lines
    is_empty = np.diff(value_ends, prepend=0) == 0
    has_decode_error = (
        np.diff(np.searchsorted(undecodable, last_fields, side="right"), prepend=0) > 0
    )
    return ParsedRecords(
        values,
        is_empty,
        last_fields - widths + 1,
        widths,
        is_malformed,
        has_decode_error,
        remainder,
    )


class _QuoteRuns:
    """Runs of consecutive quotes in complete lines, where index -1 wraps to a line terminator.

    ``states`` holds the in-quotes state before each run and after the last one. ``markup`` locates
    enclosing and escape quotes, and ``strays`` locates closing runs that are followed by text.
    """

    def __init__(self, data: np.ndarray, inside: bool):
        quotes = np.flatnonzero(data == _QUOTE)
        first_quotes = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        self.starts = quotes[first_quotes]
        lengths = np.diff(first_quotes, append=len(quotes))
        is_odd = lengths % 2 == 1
        may_open = _is_field_end(data[self.starts - 1])
        toggles = np.cumsum(is_odd & may_open) + inside
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~may_open, toggles, 0)
        )
        self.states = np.append(inside, (toggles - toggles_at_reset) % 2 == 1)

        inside_before = self.states[:-1]
        inside_after = self.states[1:]
        is_literal = ~inside_before & ~may_open
        self.strays = self.starts[
            ~is_literal & ~inside_after & ~_is_field_end(data[self.starts + lengths])
        ]
        markup_counts = np.where(
            is_literal, 0, lengths - (lengths - ~inside_before) // 2
        )
        self.markup = quotes[quotes < np.repeat(self.starts + markup_counts, lengths)]
        self.markup_before = np.append(0, np.cumsum(markup_counts))


def _normalize_quoting(text: bytes, dialect: Dialect) -> tuple[bytes, np.ndarray]:
    """Convert single-line records to standard quoting, blanking and flagging malformed ones."""
    data = np.frombuffer(text, np.uint8)
    field = _FIELD_PATTERNS[dialect.escape]
    ends = np.flatnonzero(_is_line_end(data)) + 1
    lines = _to_binary_array(data, ends)
    is_valid = pc.match_substring_regex(lines, rf"^{field}(?:,{field})*[\r\n]$")
    if dialect.escape == "\\":
        lines = pc.replace_substring_regex(lines, r'\\(["\\])', r"\1\1")
    normalized = pa.ListArray.from_arrays(
        [0, len(lines)], pc.if_else(is_valid, lines, b'""\n')
    )
    is_malformed = ~is_valid.to_numpy(zero_copy_only=False)
    return (
        pc.binary_join(normalized, b"")[0].as_py(),
        is_malformed[np.diff(ends, prepend=0) > 1],
    )


def _is_line_end(data: np.ndarray) -> np.ndarray:
    return (data == _LF) | (data == _CR)


def _is_field_end(data: np.ndarray) -> np.ndarray:
    return _is_line_end(data) | (data == _COMMA)


def _to_binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)]
    )


def _decode_values(
    data: np.ndarray, ends: np.ndarray, dialect: Dialect
) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded values and the indices of those with undecodable bytes replaced."""
    if not dialect.is_utf8:
        return _transcode_values(data, ends, dialect.encoding)
    values = _to_binary_array(data, ends)
    try:
        return values.cast(pa.string()), np.empty(0, int)
    except pa.ArrowInvalid:
        decoded = pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )
        return decoded, np.flatnonzero(pc.not_equal(decoded.cast(pa.binary()), values))


def _transcode_values(
    data: np.ndarray, ends: np.ndarray, encoding: str
) -> tuple[pa.Array, np.ndarray]:
    """Transcode single-byte text to UTF-8 in bulk, shifting end offsets by the bytes added."""
    characters = _build_decoding_table(encoding)
    extra_bytes = np.array([len(character.encode()) - 1 for character in characters])
    is_unmapped = np.array([character == "\ufffd" for character in characters])
    non_ascii = np.flatnonzero(data > 127)
    shifts = np.append(0, np.cumsum(extra_bytes[data[non_ascii]]))[
        np.searchsorted(non_ascii, ends)
    ]
    text = np.frombuffer(data.tobytes().decode(encoding, "replace").encode(), np.uint8)
    undecodable = np.searchsorted(
        ends, non_ascii[is_unmapped[data[non_ascii]]], side="right"
    )
    return _to_binary_array(text, ends + shifts).cast(pa.string()), undecodable


def _build_decoding_table(encoding: str) -> list[str]:
    """Map each byte of a single-byte ASCII extension to its character, or U+FFFD if undefined."""
    decoder = codecs.getincrementaldecoder(encoding)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    if characters[:128] != [*map(chr, range(128))] or set(map(len, characters)) != {1}:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII."
        )
    return characters
