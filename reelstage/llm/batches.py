"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are many times larger than their text, so a batch is taken a block at a time.
_BLOCK_BYTES = 1 << 20
_ROW_BYTES = 256


class Words(NamedTuple):
    """Words of some texts: ``codes`` index ``distinct``, and ``counts`` has one entry per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def blocks(texts: pa.Array, size: int = _BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of about ``size`` bytes or one long text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in zip(cuts, cuts[1:]))


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """A column that ``compute`` makes from blocks of ``texts``, which must not be null."""

    def over_blocks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(batch[part]) for part in blocks(batch)])

    # Unless it is marked so, the optimizer repeats the call for each use of its result.
    return arrow_udf(over_blocks, result_type).asNondeterministic()(texts)


def split_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and split at ASCII white space."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = pieces.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    counts = np.bincount(owners, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, uncopied, with where each text starts and the last one ends."""
    _, bounds, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, kind)
    starts = np.frombuffer(bounds, kind, len(texts) + 1, texts.offset * kind().itemsize)
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def array_from_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Strings or binary values made of the bytes between consecutive ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def counts_to_offsets(counts) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_array(counts, values) -> pa.Array:
    """Lists of the given lengths, filled from ``values`` in order."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, all in one array."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
