"""Executor-side Arrow batch processing for the CSV scan. See :mod:`csv_scan` for the algorithm."""

import codecs
import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelstage.sources import csv_layout, csv_text
from reelstage.sources.csv_layout import (
    BROKEN_QUOTING,
    NO_RECORDS,
    TOO_MANY_FIELDS,
    WRONG_ENCODING,
    ColumnMapping,
    Layout,
)
from reelstage.sources.csv_text import (
    Dialect,
    RecordBoundaries,
    ParsedRecords,
    outline,
    split_records,
)

# Pickle task code by value so this package does not need to be installed on executors.
for _module in (csv_layout, csv_text, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_FLAG = pa.bool_()
_NUMBER = pa.int64()
_TEXT = pa.binary()
_SPLIT_SCAN_TYPE = pa.struct(
    dict(inside=_FLAG, stray=_FLAG, records=_NUMBER, head=_TEXT, tail=_TEXT)
)
_MAPPING_FIELDS = dict(places=pa.list_(pa.int32()), width=pa.int32())
# The predicted start state and column mapping of a split parsed speculatively during profiling.
_SPECULATION_TYPE = pa.struct(dict(enters_inside=_FLAG, **_MAPPING_FIELDS))
SPLIT_PROFILE_TYPE = pa.struct(
    dict(
        file=_NUMBER,
        split=_NUMBER,
        if_outside=_SPLIT_SCAN_TYPE,
        if_inside=_SPLIT_SCAN_TYPE,
        guess=_SPECULATION_TYPE,
    )
)
COLUMN_MAPPING_TYPE = pa.struct(dict(**_MAPPING_FIELDS, fault=pa.string()))

Batches = Iterator[pa.RecordBatch]


@dataclass
class _SplitScan:
    """The running scan state of a split for one assumed initial quote state.

    ``head`` is the text through the end of the first record, and ``tail`` is the text after the
    last complete record. Each becomes None once it exceeds the size limit.
    """

    inside: bool
    stray: bool = False
    records: int = 0
    head: bytes | None = b""
    tail: bytes | None = b""

    def add(self, text: bytes, boundaries: RecordBoundaries, limit: float) -> None:
        def append_bounded(buffer: bytes | None, chunk: bytes) -> bytes | None:
            return (
                None
                if buffer is None or len(buffer) + len(chunk) > limit
                else buffer + chunk
            )

        record_ends = boundaries.record_ends
        if not self.records:
            self.head = append_bounded(
                self.head, text[: record_ends[0]] if len(record_ends) else text
            )
        if len(record_ends):
            self.tail = append_bounded(b"", text[record_ends[-1] :])
        elif self.records:
            self.tail = append_bounded(self.tail, text)
        self.inside = boundaries.ends_inside
        self.stray |= boundaries.has_stray_text
        self.records += len(record_ends)


class _SplitProfiler:
    """Profiles a split for both possible start states: outside and inside a quoted value."""

    def __init__(self, file: int, split: int, dialect: Dialect, limit: float):
        self._key = (file, split)
        self._dialect = dialect
        self._limit = limit
        self._may_enter_inside = split > 0 and dialect.multiline
        self._courses = _SplitScan(inside=False), _SplitScan(
            inside=self._may_enter_inside
        )

    def add(self, text: bytes) -> None:
        states = {scan.inside for scan in self._courses}
        boundaries_by_state = {
            state: outline(text, self._dialect, state) for state in states
        }
        for scan in self._courses:
            scan.add(text, boundaries_by_state[scan.inside], self._limit)

    def seems_to_enter_inside(self) -> bool:
        """Predict whether the split starts inside a quoted value.

        If that assumption is wrong, an opening quote looks like a closing quote followed by text.
        """
        quoted_scan = self._courses[1]
        return (
            self._may_enter_inside and quoted_scan.records > 0 and not quoted_scan.stray
        )

    def summary(self, guess: tuple | None = None) -> pa.Array:
        for scan in self._courses:
            # A split without quotes could lie within one value, but that is rare, so drop its text.
            if scan.inside and not scan.records and self._limit < math.inf:
                scan.head = None
        return pa.array(
            [(*self._key, *map(astuple, self._courses), guess)], SPLIT_PROFILE_TYPE
        )


class _SplitParser:
    """Parses the rows between a split's head and tail, one block at a time."""

    def __init__(
        self,
        enters_inside: bool,
        binding: ColumnMapping,
        dialect: Dialect,
        tags: pa.Array,
    ):
        self._binding = binding
        self._dialect = dialect
        self._tags = tags
        self.rest = b'"' if enters_inside else b""
        self.records = 0

    def rows(self, text: bytes) -> pa.RecordBatch:
        records = split_records(self.rest + text if self.rest else text, self._dialect)
        rows = _rows(records, self._binding, self._tags)[0 if self.records else 1 :]
        self.rest, self.records = records.rest, self.records + len(records)
        return rows


def survey_splits(
    lines: Batches, dialect: Dialect, line_end: str, limit: float
) -> Batches:
    """Yield one :data:`SPLIT_PROFILE_TYPE` row per split."""
    for key, blocks in _iter_splits(lines, line_end):
        profiler = _SplitProfiler(*key, dialect, limit)
        for *_, text in blocks:
            profiler.add(text)
        yield pa.RecordBatch.from_struct_array(profiler.summary())


def guess_splits(
    lines: Batches,
    dialect: Dialect,
    line_end: str,
    limit: float,
    binding: ColumnMapping,
) -> Batches:
    """Parse each split speculatively, yielding its rows followed by its profile.

    The rows are valid only if ``binding`` and the state predicted from the first block are correct.
    ``tags`` has type :data:`SPLIT_PROFILE_TYPE`; data rows populate only its file and split.
    Speculation is aborted if a quote stays open for more than ``limit`` bytes.
    """
    for key, blocks in _iter_splits(lines, line_end):
        profiler = _SplitProfiler(*key, dialect, limit)
        parser = None
        for *_, text in blocks:
            profiler.add(text)
            if parser is None:
                prediction = (
                    profiler.seems_to_enter_inside(),
                    binding.places,
                    binding.width,
                )
                tags = pa.array([(*key, None, None, None)], SPLIT_PROFILE_TYPE)
                parser = _SplitParser(prediction[0], binding, dialect, tags)
            if len(parser.rest) > limit:
                prediction = None
            else:
                yield parser.rows(text)
        null_column = pa.nulls(1, pa.string())
        yield _build_batch(
            [null_column] * len(binding.places),
            profiler.summary(prediction),
            null_column,
        )


def make_header_mapper(
    layout: Layout, dialect: Dialect
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps each raw header to a :data:`COLUMN_MAPPING_TYPE` value."""

    def map_headers(headers: pa.Array) -> pa.Array:
        encoded = headers.dictionary_encode()
        unique_headers = encoded.dictionary.to_pylist()
        mappings = [
            layout.bind(split_records(text + b"\n", dialect).header())
            for text in unique_headers
        ]
        return pa.array(mappings, COLUMN_MAPPING_TYPE).take(encoded.indices)

    return map_headers


def read_whole(files: Batches, layout: Layout, dialect: Dialect) -> Batches:
    """Parse whole files, each supplied as a single ``content`` value."""
    for batch in files:
        for index, content in enumerate(batch["content"]):
            records = split_records(
                content.as_py().removeprefix(codecs.BOM_UTF8) + b"\n", dialect
            )
            mapping = layout.bind(records.header())
            tags = batch["tags"].slice(index, 1)
            if mapping.fault:
                yield _build_error_batch(mapping.fault, layout, tags)
            elif dialect.multiline and (records.rest or records.is_broken.any()):
                yield _build_error_batch(BROKEN_QUOTING, layout, tags)
            elif len(records) == layout.has_header:
                yield _build_error_batch(NO_RECORDS, layout, tags)
            else:
                yield _rows(records, mapping, tags).slice(layout.has_header)


def read_splits(lines: Batches, dialect: Dialect, line_end: str) -> Batches:
    """Parse the rows between each profiled split's head and tail."""
    for _, blocks in _iter_splits(lines, line_end):
        parser = None
        for _, first_line, text in blocks:
            if parser is None:
                split = first_line.drop_columns("value").to_pylist()[0]
                mapping = ColumnMapping(split["places"], split["width"])
                parser = _SplitParser(
                    split["enters_inside"], mapping, dialect, first_line["tags"]
                )
            yield parser.rows(text)
        if parser.records != split["records"]:
            raise RuntimeError(
                f"A file has changed while it was being read: {split['tags']}"
            )


def _iter_splits(
    lines: Batches, line_end: str
) -> Iterator[tuple[tuple[int, int], Iterator]]:
    """Group text blocks by ``(file, split)``. Each block is a ``(key, first_row, text)`` tuple."""

    def iter_blocks() -> Iterator[tuple[tuple[int, int], pa.RecordBatch, memoryview]]:
        for batch in lines:
            files = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1]))
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                block_lines = batch["value"][start:end].cast(pa.binary())
                terminated_lines = pc.binary_join_element_wise(
                    block_lines, b"", line_end.encode()
                )
                text = memoryview(terminated_lines.buffers()[2])[
                    : terminated_lines.total_values_length
                ]
                yield (int(files[start]), int(splits[start])), batch.slice(
                    start, 1
                ), text

    return groupby(iter_blocks(), key=lambda block: block[0])


def _rows(
    records: ParsedRecords, binding: ColumnMapping, tags: pa.Array
) -> pa.RecordBatch:
    error_codes = pa.array([None, BROKEN_QUOTING, TOO_MANY_FIELDS, WRONG_ENCODING])
    error_masks = [
        records.is_broken,
        records.widths > binding.width,
        records.is_garbled,
    ]
    faults = error_codes.take(np.select(error_masks, [1, 2, 3]))
    columns = [records.column(index) for index in binding.places]
    return _build_batch(columns, tags.take(np.zeros(len(records), np.int8)), faults)


def _build_error_batch(fault: str, layout: Layout, tags: pa.Array) -> pa.RecordBatch:
    return _build_batch(
        [pa.nulls(1, pa.string())] * len(layout.columns), tags, pa.array([fault])
    )


def _build_batch(
    columns: list[pa.Array], tags: pa.Array, faults: pa.Array
) -> pa.RecordBatch:
    fields = {f"field{index}": column for index, column in enumerate(columns)}
    return pa.record_batch({**fields, "tags": tags, "fault": faults})
