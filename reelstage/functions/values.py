"""Strict type conversions for raw string columns.

Each returns null for invalid input, regardless of the session's ANSI mode or time zone. A plain
cast is not enough: it accepts ``6.5`` as an integer or ``2021`` as a timestamp in some modes,
raises an error in others, and never checks the length of a ``varchar``.
"""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from reelstage import schemas

# Strings treated as null in purchase files. Matching is exact and case-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Formats for log dates and invoice timestamps.
LOG_DATE_FORMAT = "MM-dd-yyyy"
ISO_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
INVOICE_TIME_FORMATS = (ISO_TIME_FORMAT, "M/d/yyyy H:mm")

_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+{exponent})?+ *+\z"
_ANY_DECIMAL = _DECIMAL.format(exponent="[0-9]++")
# Limit the exponent: rounding a value such as 1e-999999999 would stall a task for hours.
_SHORT_EXPONENT_DECIMAL = _DECIMAL.format(exponent="[0-9]{1,3}")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null, since CSV can't distinguish the two."""
    return when(text != "", text)


def null_if_missing(
    text: Column, markers: Collection[str | Column] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(list(markers)), text)


def is_decimal(text: Column) -> Column:
    """Check whether the text is a number with an optional sign, fraction, exponent and padding."""
    return text.rlike(_ANY_DECIMAL)


def to_integer(text: Column, kind: DataType = schemas.INT) -> Column:
    """Parse an integer within the range of ``kind``. Decimals such as ``6.0`` are invalid."""
    return when(text.rlike(_INTEGER), text.try_cast(kind))


def to_decimal(text: Column, kind: DataType = schemas.PRICE) -> Column:
    """Parse a decimal within the range of ``kind``, rounding half away from zero."""
    return when(text.rlike(_SHORT_EXPONENT_DECIMAL), text.try_cast(kind))


def to_key(text: Column) -> Column:
    """Parse a decimal as a 32-bit key, truncating toward zero: ``17850.9`` becomes 17850."""
    simple_key = substring_index(text, ".", 1).try_cast("int")
    # Drop the fraction first so a long run of nines isn't rounded up.
    fallback_key = (
        regexp_replace(text, r"\.[0-9]*+ *+\z", ".0").try_cast("double").try_cast("int")
    )
    return when(text.rlike(r"\A[0-9]++\.?+[0-9]*+\z"), simple_key).when(
        is_decimal(text), fallback_key
    )


def to_varchar(text: Column, max_length: int) -> Column:
    """Enforce a limit of ``max_length`` characters. As in SQL, only excess spaces are truncated."""
    return when(octet_length(text) <= max_length, text).when(
        length(rtrim(text)) <= max_length, substring(text, 1, max_length)
    )


def to_date(text: Column, layout: str = LOG_DATE_FORMAT) -> Column:
    """Parse a valid date that exactly matches the format ``layout``, without padding."""
    pattern, iso_replacement = _time_format_to_regex(layout, padding="")
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def to_time(text: Column, layouts: Sequence[str] = INVOICE_TIME_FORMATS) -> Column:
    """Parse a valid timestamp in any of the formats in ``layouts``, allowing surrounding spaces.

    The result has no time zone, so a timestamp in a daylight-saving gap is preserved as written.
    """
    candidates = []
    for layout in layouts:
        pattern, iso_replacement = _time_format_to_regex(layout, padding=" *+")
        iso_text = (
            text
            if layout == ISO_TIME_FORMAT
            else regexp_replace(text, pattern, iso_replacement)
        )
        candidates.append(when(text.rlike(pattern), iso_text))
    return coalesce(*candidates).try_cast(schemas.TIME)


def time_literal(value: date) -> Column:
    """Convert a date or datetime to a naive timestamp literal. ``F.lit`` would use a time zone."""
    return lit(value.isoformat()).cast(schemas.TIME)


def _time_format_to_regex(layout: str, padding: str) -> tuple[str, str]:
    """Convert a format made of ``yyyy M d H m s`` to a regex and an ISO-ordered replacement."""
    pattern, group_names = "", set()
    for token in re.findall(r"yyyy|MM?|dd?|HH?|mm?|ss?|.", layout):
        if token == "yyyy":
            digits = "(?!0000)[0-9]{4}"
        elif token[0] in "MdHms":
            digits = "[0-9]{2}" if len(token) == 2 else "[0-9]{1,2}"
        else:
            pattern += re.escape(token)
            continue
        pattern += f"(?<{token[0]}>{digits})"
        group_names.add(token[0])
    if not group_names >= set("yMd"):
        raise ValueError(f"The layout {layout!r} needs yyyy, M and d.")
    time_part = ":".join(
        f"${{{name}}}" if name in group_names else "0" for name in "Hms"
    )
    iso_replacement = "${y}-${M}-${d}" + (f" {time_part}" if "H" in group_names else "")
    return rf"\A{padding}{pattern}{padding}\z", iso_replacement
