"""Field-by-field reference CSV parser that tests compare the CSV scan against."""

import re

_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\r\n]*))(,|\r|\n|\Z)')
_BACKSLASH_FIELD_PATTERN = re.compile(r'(?:"((?:[^"\\]|\\.)*)"|([^",]*))(,|\Z)')


def reference_records(text: str, escape: str = '"') -> list[list[str] | None]:
    """Parse CSV text into records. On malformed quoting, stop and return None as the last record."""
    pattern, escape_pattern = (
        (_FIELD_PATTERN, '"(")')
        if escape == '"'
        else (_BACKSLASH_FIELD_PATTERN, r'\\(["\\])')
    )
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        if not (match := pattern.match(text, pos)):
            return [*records, None]
        quoted, unquoted, delimiter = match.groups()
        fields.append(
            unquoted if quoted is None else re.sub(escape_pattern, r"\1", quoted)
        )
        pos = match.end()
        if delimiter != ",":
            if fields != [""] or quoted is not None:
                records.append(fields)
            fields = []
    return records
