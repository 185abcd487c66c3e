"""CSV header validation, column mapping, and file- and record-level error codes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

NO_HEADER = "no header"
BROKEN_HEADER = "broken header"
WRONG_HEADER = "wrong header"
BROKEN_QUOTING = "broken quoting"
TOO_MANY_FIELDS = "too many fields"
WRONG_ENCODING = "wrong encoding"
# A status marker, not an error: the file was read but has no records after its header.
NO_RECORDS = "no records"


class ColumnMapping(NamedTuple):
    """Column indices (``places``) and a file's field count (``width``), or an error (``fault``)."""

    places: Sequence[int] = ()
    width: int = 0
    fault: str | None = None


@dataclass(frozen=True)
class Layout:
    """The ``columns`` to read from each file.

    Undecodable bytes are replaced with U+FFFD, as in Spark's built-in reader. If ``exact_text`` is
    set, the record is also flagged with an encoding error.
    """

    columns: Sequence[str]
    exact_text: bool = field(default=False, kw_only=True)
    has_header: ClassVar[bool] = True

    def bind(self, header: list[str] | None) -> ColumnMapping:
        """Validate a file's first record (None if malformed) and return the column mapping."""
        if self.has_header and not header:
            return ColumnMapping(fault=BROKEN_HEADER if header is None else NO_HEADER)
        return self._match(header)

    def _match(self, header: list[str]) -> ColumnMapping:
        return ColumnMapping(list(range(len(self.columns))), len(self.columns))


@dataclass(frozen=True)
class HeaderlessLayout(Layout):
    """Maps columns by position and treats every record as data."""

    has_header: ClassVar[bool] = False


@dataclass(frozen=True)
class NamedLayout(Layout):
    """Maps required columns by each file's header names, allowing any order and extra columns."""

    def _match(self, header: list[str]) -> ColumnMapping:
        if missing_columns := [name for name in self.columns if name not in header]:
            return ColumnMapping(fault=f"header lacks {', '.join(missing_columns)}")
        return ColumnMapping([header.index(name) for name in self.columns], len(header))


@dataclass(frozen=True)
class PositionalLayout(Layout):
    """Maps columns by position. The header must match the column count and any given ``labels``."""

    labels: Mapping[str, str] = field(default_factory=dict)

    def _match(self, header: list[str]) -> ColumnMapping:
        header_names = dict(zip(self.columns, header))
        if (
            len(header) != len(self.columns)
            or not self.labels.items() <= header_names.items()
        ):
            return ColumnMapping(fault=WRONG_HEADER)
        return ColumnMapping(list(range(len(header))), len(header))
