"""Detect benchmark contamination in documents with a q-gram filter and banded alignment.

By the q-gram lemma, a window of ``w`` characters that occurs with at most ``k`` edits keeps at
least ``w + 1 - (k + 1) * q`` of its q-grams, and they lie on ``k + 1`` neighbouring diagonals.
Shared q-grams are counted in diagonal bands that overlap by ``k``, so one band contains them all
(Rasmussen et al., 2006). Windows that reach the threshold are aligned within their band. The
filter has no false negatives.

Tasks index the benchmark in blocks of bounded size. Documents are never materialized.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelstage import settings
from reelstage.llm.batches import (
    blocks,
    code_points,
    list_array,
    counts_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from reelstage.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    text_or_empty,
    read_corpus_table,
)
from reelstage.operators.joins import lookup_join
from reelstage.sources.scratch import measure, materialize, total_bytes

_MATCHES_SCHEMA = "array<struct<item_id:string,start:long,end:long,edits:int>>"
_SPACE, _GAP = 32, 0
# Scripts from Thai (U+0E00) onward are treated as having no spaces between words.
_FIRST_UNSPACED_CODE_POINT = 0x0E00
_BAND_STEP = 16
_HIT_BATCH_SIZE = 100_000
_WINDOW_BATCH_SIZE = 8192


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark items against documents.

    An item matches if ``window`` consecutive characters of it occur with at most ``edits`` edits.
    Shorter items must match in full, with proportionally fewer edits, and items shorter than
    ``2 * q`` must match exactly. An item that is just a common word therefore matches many
    documents. The default window is about 13 words.
    """

    window: int = 80
    edits: int = 6
    q: int = 10

    def __post_init__(self):
        if not 0 < self.q <= self.window or self.edits < 0:
            raise ValueError(
                "A q-gram must fit into the window, and edits can't be negative."
            )
        if (self.edits + 1) * self.q > self.window:
            raise ValueError(
                "So many edits can destroy every q-gram of a window; lower q."
            )


class _NormalisedTexts(NamedTuple):
    """Texts normalised to lower-case alphanumerics and single spaces, concatenated with padding."""

    chars: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    origin_starts: np.ndarray


class _Windows(NamedTuple):
    """Start offsets of benchmark windows, each with the text offset where its band starts."""

    start: np.ndarray
    text_start: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with one match per benchmark item found in ``text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains the ``item_id`` as
    a string, the ``start`` and ``end`` code point offsets of a matching window (accurate to within
    its edit distance), and its ``edits``. Case, punctuation and spacing are ignored. Each task
    indexes about ``block_chars`` characters of the benchmark at a time. The corpus is scanned once
    per broadcast-sized shard of the benchmark.

    Null or empty texts and items never match, long ones are not truncated, and duplicate items are
    reported once. An empty benchmark produces no matches. Returns one row per input row, including
    duplicates. Other columns are preserved; an existing ``leaks`` column is replaced.
    """
    return _with_leaks(docs.drop("leaks"), benchmark, config, block_chars).select(
        "document.*", "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a match and return the rest unchanged."""
    docs_with_leaks = _with_leaks(docs, benchmark, config, block_chars)
    return docs_with_leaks.filter(size("leaks") == 0).select("document.*")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and match spans."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    docs_with_leaks = find_leaks(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    spans = transform(
        "leaks", lambda m: concat_ws(":", m["item_id"], m["start"], m["end"])
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(spans, ",").alias("leaks"),
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, block_chars: int
) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its ``leaks``.

    A benchmark too large to broadcast is searched in shards, and only the hits are materialized.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    distinct_items = measure(items.distinct(), size=total_bytes(items))
    shard_bytes = max(settings.get_max_broadcast_bytes(docs.sparkSession), block_chars)
    num_shards = distinct_items.metrics["size"] // shard_bytes + 1
    document = struct("*").alias("document")
    text = text_or_empty("text")

    def build_leaks_column(shard_id: int) -> Column:
        in_shard = pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        search = _make_searcher(
            distinct_items.frame.filter(in_shard).toArrow(), config, block_chars
        )
        return sort_array(
            arrow_udf(search, _MATCHES_SCHEMA).asNondeterministic()(text)
        ).alias("leaks")

    if num_shards == 1:
        return docs.select(document, build_leaks_column(0))
    shard_hits = [
        materialize(
            docs.select(*identity_columns(), build_leaks_column(shard_id))
            .filter(size("leaks") > 0)
            .distinct()
        )
        for shard_id in range(num_shards)
    ]
    leaks_agg = sort_array(flatten(collect_list("leaks"))).alias("leaks")
    merged_hits = (
        reduce(DataFrame.union, shard_hits).groupBy(*IDENTITY_COLUMNS).agg(leaks_agg)
    )
    joined = lookup_join(
        docs.select(*identity_columns(), document),
        merged_hits,
        IDENTITY_COLUMNS,
        nulls_match=True,
    )
    return joined.select(
        "document", coalesce("leaks", array().cast(_MATCHES_SCHEMA)).alias("leaks")
    )


def _make_searcher(
    items: pa.Table, config: OverlapConfig, block_chars: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that searches a batch of texts against every block of items.

    Only one block's index is kept in memory at a time.
    """
    item_blocks = list(blocks(items["text"].combine_chunks(), block_chars))
    case_folder = _CaseFolder()
    index_cache = {}

    def search(batch: pa.Array) -> pa.Array:
        block_results = []
        for block_idx, item_block in enumerate(item_blocks):
            if block_idx not in index_cache:
                index_cache.clear()
                index_cache[block_idx] = _QGramIndex(
                    items[item_block], config, case_folder
                )
            block_results.append(
                pa.concat_arrays(
                    [
                        index_cache[block_idx].search(batch[block])
                        for block in blocks(batch)
                    ]
                )
            )
        doc_indices = np.concatenate(
            [pc.list_parent_indices(result).to_numpy() for result in block_results]
        )
        matches = pa.concat_arrays([result.flatten() for result in block_results]).take(
            np.argsort(doc_indices)
        )
        return list_array(np.bincount(doc_indices, minlength=len(batch)), matches)

    return search


class _CaseFolder:
    @cached_property
    def table(self) -> np.ndarray:
        """Lookup table that maps alphanumeric code points to lower case and the rest to a space."""
        points = np.arange(0x110000, dtype=np.uint32)
        points[0xD800:0xE000] = _SPACE
        text = points.tobytes().decode("utf-32-le")
        lowered = code_points(pc.utf8_lower(pa.scalar(text)).as_py())
        return np.where(np.char.isalnum(points.view("U1")), lowered, np.uint32(_SPACE))


class _QGramIndex:
    """A q-gram index over one block of the benchmark. Each task builds its own lookup tables."""

    def __init__(
        self, items: pa.Table, config: OverlapConfig, case_folder: _CaseFolder
    ):
        self._ids = items["item_id"].combine_chunks()
        self._texts = items["text"].combine_chunks()
        self._overlap = config
        self._folding = case_folder.table
        self._lanes = _BAND_STEP + config.edits

    @cached_property
    def _items(self) -> _NormalisedTexts:
        return self._stream(self._texts)

    @cached_property
    def _budgets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window length, maximum edit distance and minimum shared q-gram count for each item."""
        config = self._overlap
        window_lengths = np.minimum(
            self._items.ends - self._items.starts, config.window
        )
        max_edits = np.minimum(
            window_lengths * config.edits // config.window,
            window_lengths // config.q - 1,
        )
        return (
            window_lengths,
            max_edits,
            window_lengths + 1 - (max_edits + 1) * config.q,
        )

    @cached_property
    def _owners(self) -> np.ndarray:
        """Item index for each character position in the normalised benchmark."""
        return (
            np.searchsorted(
                self._items.starts, np.arange(len(self._items.chars)), "right"
            )
            - 1
        )

    @cached_property
    def _grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Q-gram hash table: (positions by bucket, bucket offsets, occupancy mask, hash shift)."""
        items, config = self._items, self._overlap
        lengths = items.ends - items.starts
        positions = concat_ranges(items.starts, (lengths - config.q + 1).clip(min=0))
        bits = min(max(len(positions).bit_length() + 6, 10), 24)
        buckets = _qgram_hashes(items.chars, config.q)[positions] >> (32 - bits)
        sizes = np.bincount(buckets, minlength=1 << bits)
        return (
            positions[np.argsort(buckets)],
            counts_to_offsets(sizes).astype(np.int32),
            sizes > 0,
            32 - bits,
        )

    @cached_property
    def _tiny_items(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton of the items shorter than a q-gram, grouped by normalised text."""
        items = self._items
        automaton = ahocorasick.Automaton()
        lengths = items.ends - items.starts
        for item_idx in np.flatnonzero((lengths > 0) & (lengths < self._overlap.q)):
            pattern = (
                items.chars[items.starts[item_idx] : items.ends[item_idx]]
                .tobytes()
                .decode("utf-32-le")
            )
            automaton.add_word(
                pattern, [*automaton.get(pattern, []), (item_idx, len(pattern))]
            )
        automaton.make_automaton()
        return automaton

    def search(self, texts: pa.Array) -> pa.Array:
        normalised = self._stream(texts)
        num_items = len(self._ids)
        best_matches = self._find_tiny_items(normalised)
        for positions, item_positions in self._shared_grams(normalised.chars):
            # Skip (document, item) pairs with an exact match, since later hits cannot improve it.
            exact_keys = [
                doc_idx * num_items + item_idx
                for (doc_idx, item_idx), match in best_matches.items()
                if not match[2]
            ]
            if exact_keys:
                doc_indices = np.searchsorted(normalised.starts, positions, "right") - 1
                is_unresolved = ~np.isin(
                    doc_indices * num_items + self._owners[item_positions], exact_keys
                )
                positions = positions[is_unresolved]
                item_positions = item_positions[is_unresolved]
            if len(positions):
                self._verify(
                    normalised,
                    self._promising_windows(positions, item_positions),
                    best_matches,
                )
        sorted_matches = sorted(best_matches.items())
        doc_indices, item_indices = (
            np.array([key[k] for key, _ in sorted_matches], np.int64) for k in (0, 1)
        )
        starts, ends, edits = (
            np.array([v[k] for _, v in sorted_matches], np.int64) for k in (0, 1, 2)
        )
        fields = [self._ids.take(item_indices), starts, ends, edits.astype(np.int32)]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits"]
        )
        return list_array(np.bincount(doc_indices, minlength=len(texts)), matches)

    def _find_tiny_items(
        self, normalised: _NormalisedTexts
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Find the first whole-word match per document of each item shorter than a q-gram."""
        matches, chars = {}, normalised.chars
        if not len(self._tiny_items):
            return matches
        is_word_char = (chars > _SPACE) & (chars < _FIRST_UNSPACED_CODE_POINT)
        is_mid_word = is_word_char[:-1] & is_word_char[1:]
        for last_pos, items in self._tiny_items.iter(
            chars.tobytes().decode("utf-32-le")
        ):
            for item_idx, length in items:
                if not (is_mid_word[last_pos - length] or is_mid_word[last_pos]):
                    doc_idx = np.searchsorted(normalised.starts, last_pos, "right") - 1
                    span = (
                        normalised.origins[[last_pos + 1 - length, last_pos]]
                        - normalised.origin_starts[doc_idx]
                    )
                    matches.setdefault((doc_idx, item_idx), (span[0], span[1] + 1, 0))
        return matches

    def _stream(self, texts: pa.Array) -> _NormalisedTexts:
        # Pad enough that no alignment can span two texts or run past either end of the array.
        gap = 2 * self._lanes + self._overlap.window
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        origin_starts = counts_to_offsets(lengths + gap)[:-1] + gap
        padding = " " * gap
        chars = self._folding.take(
            code_points(padding.join(["", *texts.to_pylist(), ""]))
        )
        chars[
            concat_ranges(
                np.append(origin_starts, len(chars)) - gap, np.full(len(texts) + 1, gap)
            )
        ] = _GAP
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] > _SPACE
        origins = np.flatnonzero(keep_mask)
        chars = chars.take(origins)
        starts, ends = np.searchsorted(
            origins, [origin_starts, origin_starts + lengths]
        )
        return _NormalisedTexts(
            chars, starts, ends - (chars[ends - 1] == _SPACE), origins, origin_starts
        )

    def _shared_grams(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and benchmark positions of q-gram hits in bounded, overlapping batches."""
        item_positions, bucket_offsets, is_occupied, shift = self._grams
        buckets = _qgram_hashes(chars, self._overlap.q) >> shift
        positions = np.flatnonzero(
            is_occupied.take(buckets) & (chars[: len(buckets)] != _GAP)
        )
        buckets = buckets[positions]
        bucket_starts = bucket_offsets[buckets]
        counts = bucket_offsets[buckets + 1] - bucket_starts
        hit_offsets = counts_to_offsets(counts)
        overlap_chars = self._overlap.window + self._overlap.edits
        batch_start = 0
        while batch_start < len(positions):
            next_start = max(
                np.searchsorted(hit_offsets, hit_offsets[batch_start] + _HIT_BATCH_SIZE)
                - 1,
                batch_start + 1,
            )
            batch = slice(
                batch_start,
                np.searchsorted(positions, positions[next_start - 1] + overlap_chars),
            )
            yield positions[batch].repeat(counts[batch]), item_positions[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            batch_start = next_start

    def _promising_windows(
        self, positions: np.ndarray, item_positions: np.ndarray
    ) -> _Windows:
        """Return candidate windows that meet the q-gram lemma threshold within a single band."""
        num_chars = len(self._items.chars)
        q = self._overlap.q
        bands, band_offsets = np.divmod(
            positions - item_positions + num_chars, _BAND_STEP
        )
        keys = bands * num_chars + item_positions
        keys = sorted_distinct(
            np.concatenate([keys, keys[band_offsets < self._overlap.edits] - num_chars])
        )

        lengths, _, min_qgrams = self._budgets
        item_indices = self._owners[keys % num_chars]
        last_hits = np.arange(len(keys)) + min_qgrams[item_indices] - 1
        spans = keys.take(last_hits, mode="clip") - keys
        first_hits = np.flatnonzero(
            (last_hits < len(keys)) & (spans <= lengths[item_indices] - q)
        )

        # Emit each window only for the first q-gram hit it contains, to avoid duplicates.
        item_indices, (bands, hit_positions) = item_indices[first_hits], np.divmod(
            keys[first_hits], num_chars
        )
        after_prev_hit = (
            hit_positions
            - (
                keys[first_hits]
                - np.where(first_hits > 0, keys[first_hits - 1], -num_chars)
            )
            + 1
        )
        last_hit_bound = hit_positions + spans[first_hits] + q - lengths[item_indices]
        min_starts = np.maximum.reduce(
            [after_prev_hit, last_hit_bound, self._items.starts[item_indices]]
        )
        counts = (
            np.minimum(
                hit_positions, self._items.ends[item_indices] - lengths[item_indices]
            )
            - min_starts
            + 1
        ).clip(min=0)
        starts = concat_ranges(min_starts, counts)
        return _Windows(
            starts, starts + (bands * _BAND_STEP - num_chars).repeat(counts)
        )

    def _verify(
        self, normalised: _NormalisedTexts, windows: _Windows, best_matches: dict
    ) -> None:
        """Align candidate windows and update ``best_matches`` in place.

        For each (document, item) pair, keep the earliest match with the lowest edit distance.
        """
        lengths, max_edits, _ = self._budgets
        for offset in range(0, len(windows.start), _WINDOW_BATCH_SIZE):
            start, text_start = (
                column[offset : offset + _WINDOW_BATCH_SIZE] for column in windows
            )
            item_indices = self._owners[start]
            edits, ends = self._align(
                normalised.chars, start, text_start, lengths[item_indices]
            )
            matched = np.flatnonzero(edits <= max_edits[item_indices])
            doc_indices = (
                np.searchsorted(normalised.starts, ends[matched] - 1, "right") - 1
            )
            order = np.lexsort(
                (ends[matched], edits[matched], item_indices[matched], doc_indices)
            )
            _, best = np.unique(
                (doc_indices * len(lengths) + item_indices[matched])[order],
                return_index=True,
            )
            for doc_idx, k in zip(doc_indices[order[best]], matched[order[best]]):
                first_pos = max(
                    ends[k] - lengths[item_indices[k]], normalised.starts[doc_idx]
                )
                last_pos = min(ends[k], normalised.ends[doc_idx]) - 1
                span = (
                    normalised.origins[[first_pos, last_pos]]
                    - normalised.origin_starts[doc_idx]
                )
                match = (span[0], span[1] + 1, edits[k])
                current_best = best_matches.setdefault(
                    (doc_idx, item_indices[k]), match
                )
                best_matches[doc_idx, item_indices[k]] = min(
                    current_best, match, key=lambda m: (m[2], m[1])
                )

    def _align(
        self,
        chars: np.ndarray,
        start: np.ndarray,
        text_start: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the minimum banded edit distance and its end offset for a batch of windows."""
        max_length = int(lengths.max())
        band_width = self._lanes
        pattern_chars = self._items.chars.take(
            start + np.arange(max_length)[:, None], mode="clip"
        )
        text_chars = chars.take(
            text_start + np.arange(max_length + band_width)[:, None], mode="clip"
        )
        costs = np.zeros((band_width, len(start)), np.int16)
        edits = np.empty(len(start), np.int64)
        ends = text_start + lengths
        for row in range(max_length):
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + band_width] != pattern_chars[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            # Propagate insertions along the row; runs longer than the edit budget can be ignored.
            for shift in (1 << k for k in range(self._overlap.edits.bit_length())):
                np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
            if len(done := np.flatnonzero(lengths == row + 1)):
                edits[done] = costs[:, done].min(axis=0)
                ends[done] += costs[:, done].argmin(axis=0)
        return edits, ends


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of the q-gram at each position, using prefix doubling."""
    hashes, prefix_length = chars, 1
    while prefix_length < q:
        step = min(prefix_length, q - prefix_length)
        hashes = (
            hashes[:-step] * np.uint32(0x9E3779B1 + 2 * prefix_length) + hashes[step:]
        )
        prefix_length += step
    return hashes * np.uint32(0x85EBCA6B)
