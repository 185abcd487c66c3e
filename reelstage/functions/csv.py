"""Column expressions for parsing CSV fields.

Spark's ``from_csv`` is lenient about malformed quoting. These expressions detect it, so a line
can be quarantined, or a file rejected, instead of being parsed incorrectly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Doubled-quote dialect: a field that starts with a quote extends to its closing quote.
_DOUBLED_QUOTE_BODY = r'[^"]*+(?:""[^"]*+)*+'
_DOUBLED_QUOTE_FIELD = rf'(?:"{_DOUBLED_QUOTE_BODY}"|(?!")[^,]*+)'
# Backslash dialect: a field is either fully quoted or contains no quotes.
_BACKSLASH_FIELD = r'(?:"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+"|[^",]*+)'


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Check whether a doubled-quote line ends in quotes; null if text follows a closing quote."""
    text = concat(lit('"'), line) if starts_inside else line
    return (
        when(~line.contains('"'), starts_inside)
        .when(
            text.rlike(rf"\A{_DOUBLED_QUOTE_FIELD}(?:,{_DOUBLED_QUOTE_FIELD})*+\z"),
            False,
        )
        .when(
            text.rlike(rf'\A(?:{_DOUBLED_QUOTE_FIELD},)*+"{_DOUBLED_QUOTE_BODY}\z'),
            True,
        )
    )


def split_doubled_quote_fields(record: Column) -> Column:
    """Split a well-formed doubled-quote record into fields, keeping their enclosing quotes."""
    return _split_fields(record, _DOUBLED_QUOTE_FIELD)


def unquote_doubled_quote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(strip_enclosing_quotes(field), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def is_valid_backslash_line(line: Column) -> Column:
    """Check that a backslash-escaped line has no unclosed, stray or doubled quotes."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_BACKSLASH_FIELD}(?:,{_BACKSLASH_FIELD})*+\z"
    )


def split_backslash_fields(line: Column) -> Column:
    """Split a backslash-escaped line into fields, keeping their quotes; null if malformed."""
    return when(is_valid_backslash_line(line), _split_fields(line, _BACKSLASH_FIELD))


def backslash_value(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and resolve its backslash escapes."""
    return when(
        field.startswith('"'), unescape_backslashes(strip_enclosing_quotes(field))
    ).otherwise(field)


def unescape_backslashes(text: Column) -> Column:
    """Unescape quotes and backslashes. Any other backslash is treated as a literal."""
    return when(
        text.contains("\\"), regexp_replace(text, r'\\(["\\])', "$1")
    ).otherwise(text)


def strip_enclosing_quotes(field: Column) -> Column:
    """Remove the first and last characters, which are assumed to be quotes."""
    return field.substr(lit(2), length(field) - 2)


def _split_fields(text: Column, field: str) -> Column:
    matched_fields = regexp_extract_all(concat(lit(","), text), lit(f",({field})"))
    return when(text.contains('"'), matched_fields).otherwise(split(text, ","))
