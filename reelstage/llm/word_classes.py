"""Word clustering with the exchange algorithm (Kneser and Ney, 1993), for any vocabulary size.

1. A *seed* clustering assigns every word an initial class. It clusters a fixed number of *units*:
   the most frequent words, and groups of words that share a suffix. It also covers unseen words.
2. Spark counts how often each seed class precedes and follows every word. This yields one small
   row per word, regardless of the word's frequency.
3. Each pass reassigns every word, within its partition, to the class that maximizes the likelihood
   of those neighbours. As in Uszkoreit and Brants (2008), only per-class counts are collected
   between passes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    lit,
    log2,
    octet_length,
    right,
)

from reelstage.llm.batches import (
    Words,
    blocks,
    list_array,
    counts_to_offsets,
    split_words,
)
from reelstage.sources.scratch import measure, scratch_path, scratch_scope, materialize

# Unit ID and class ID of the end-of-text token, which is also the context of a text's first word.
END = 0
MAX_CLASSES = 255

_SUFFIX_LENGTH = 3
# Longer words are never collected, which bounds the byte size of the vocabulary sent to tasks.
_MAX_COLLECTED_WORD_LENGTH = 64
_MAX_BUFFERED_WORDS = 500_000
_MAX_SWEEPS = 8
_TASKS_PER_GROUP = 256
_GAINS_PER_CHUNK = 4_000_000

# Each ``contexts`` entry packs a count into the high bits and a *cell* index into the low bits.
# The cell identifies the neighbour's side (left or right) and seed class.
_CELL_BITS = 9
_CELL_MASK = (1 << _CELL_BITS) - 1
_CONTEXTS_SCHEMA = "word string, seed int, contexts array<long>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit IDs, ordered as: end token, ``words``, ``endings``, unknown word."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        word_ids = lookup_indices(words, self.words)
        suffix_ids = lookup_indices(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), self.endings
        )
        return 1 + np.where(
            word_ids < len(self.words), word_ids, len(self.words) + suffix_ids
        )


@dataclass(frozen=True)
class SeedClustering:
    """Maps any word to an initial class from 1 to ``classes``."""

    units: UnitVocabulary
    unit_classes: np.ndarray
    classes: int

    def of(self, words: pa.Array) -> np.ndarray:
        return self.unit_classes[self.units.of(words)]


def fit_seed_clustering(texts: DataFrame, classes: int, units: int) -> SeedClustering:
    """Cluster the top ``units`` units, half words and half suffixes, by corpus bigram counts."""
    if not 0 < classes <= MAX_CLASSES:
        raise ValueError(f"There must be 1 to {MAX_CLASSES} classes.")
    total_count = F.sum("n").alias("n")
    with scratch_scope(texts.sparkSession):
        partial_counts = texts.mapInArrow(_count_words, "word string, n long")
        word_counts = materialize(partial_counts.groupBy("word").agg(total_count))
        suffix_counts = word_counts.groupBy(
            right("word", lit(_SUFFIX_LENGTH)).alias("word")
        ).agg(total_count)
        top_tables = [
            get_most_frequent_words(df, units // 2)
            for df in (word_counts, suffix_counts)
        ]
    vocabulary = UnitVocabulary(
        *(table["word"].combine_chunks() for table in top_tables)
    )

    def iter_unit_sequences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch["text"]):
            words = split_words(batch["text"][block])
            yield insert_end_tokens(vocabulary.of(words.distinct)[words.codes], words)

    bigrams = count_bigrams(texts, iter_unit_sequences, len(vocabulary))
    return SeedClustering(vocabulary, exchange_clustering(bigrams, classes), classes)


def exchange_clustering(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Greedily reassign each unit to the class that maximizes the likelihood.

    Stops on convergence or after ``_MAX_SWEEPS`` sweeps. Class 0 is reserved for unit 0; all other
    units are assigned classes 1 to ``classes``.
    """

    def x_log_x(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    unit_counts = bigrams.sum(axis=1)
    order = [unit for unit in np.argsort(-unit_counts, kind="stable") if unit != END]
    assignments = np.zeros(len(bigrams), np.int64)
    assignments[order] = 1 + np.arange(len(order)) % classes
    one_hot = np.eye(classes + 1)[assignments]
    class_bigrams = one_hot.T @ bigrams @ one_hot
    class_counts = unit_counts @ one_hot

    def update_class_counts(
        unit: int, next_counts: np.ndarray, prev_counts: np.ndarray, sign: int
    ) -> None:
        class_id = assignments[unit]
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * bigrams[unit, unit]
        class_counts[class_id] += sign * unit_counts[unit]

    for _ in range(_MAX_SWEEPS):
        old_assignments = assignments.copy()
        for unit in (unit for unit in order if unit_counts[unit]):
            next_counts = np.bincount(assignments, bigrams[unit], classes + 1)
            prev_counts = np.bincount(assignments, bigrams[:, unit], classes + 1)
            next_counts[assignments[unit]] -= bigrams[unit, unit]
            prev_counts[assignments[unit]] -= bigrams[unit, unit]
            update_class_counts(unit, next_counts, prev_counts, -1)

            baseline = x_log_x(class_bigrams)
            diagonal = class_bigrams.diagonal()
            gains = (x_log_x(class_bigrams + next_counts) - baseline).sum(axis=1)
            gains += (x_log_x(class_bigrams + prev_counts[:, None]) - baseline).sum(
                axis=0
            )
            gains += x_log_x(
                diagonal + next_counts + prev_counts + bigrams[unit, unit]
            ) + x_log_x(diagonal)
            gains -= x_log_x(diagonal + next_counts) + x_log_x(diagonal + prev_counts)
            gains -= 2 * (
                x_log_x(class_counts + unit_counts[unit]) - x_log_x(class_counts)
            )
            assignments[unit] = 1 + gains[1:].argmax()
            update_class_counts(unit, next_counts, prev_counts, 1)
        if np.array_equal(assignments, old_assignments):
            break
    return assignments


def cluster_words(
    texts: DataFrame, seed: SeedClustering, max_passes: int, move_cost: float
) -> DataFrame:
    """Return a materialized table of every ``word`` with its count ``n`` and its ``class``.

    A word is assigned outside its seed class only if the log-likelihood gain exceeds ``move_cost``
    nats, which keeps rare words from fitting noise. Stops early once no word changes class.
    """
    spark = texts.sparkSession
    path = scratch_path(texts.sparkSession, "vocabulary")
    with scratch_scope(spark):
        words = materialize(
            _build_word_contexts(texts, seed).withColumn("class", col("seed"))
        )
        for _ in range(max_passes):
            reassign = partial(
                _reassign_classes,
                profile=_compute_class_profile(words, seed.classes),
                move_cost=move_cost,
            )
            reassigned = words.mapInArrow(
                reassign, f"{_CONTEXTS_SCHEMA}, n long, class int, has_moved boolean"
            )
            materialized = measure(reassigned, moves=count_if("has_moved"))
            words = materialized.frame.drop("has_moved")
            if not materialized.metrics["moves"]:
                break
        vocabulary = words.select("word", "n", "class")
        vocabulary.write.parquet(path)
    return spark.read.schema(vocabulary.schema).parquet(path)


def compute_class_gains(
    contexts: pa.Array, current_classes: np.ndarray, profile: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain of adding each word to each class.

    Each word is first removed from its current class. ``profile`` holds the context counts of all
    words by cell and class.
    """
    entries = contexts.flatten().to_numpy()
    lengths = contexts.value_lengths().to_numpy()
    offsets = counts_to_offsets(lengths)[:-1]
    context_gains = np.add.reduceat(
        _entry_gains(entries, current_classes.repeat(lengths), profile), offsets
    )
    class_counts = profile.sum(axis=0, keepdims=True) / 2
    return context_gains - 2 * _entry_gains(
        _count_occurrences(contexts) << _CELL_BITS, current_classes, class_counts
    )


def pack_contexts(
    word_ids: np.ndarray, cells: np.ndarray, counts: np.ndarray | None
) -> pa.Array:
    """Sum ``counts`` (1 each if None) by word and cell into one ``contexts`` list per word ID."""
    keys = word_ids.astype(np.int64) << _CELL_BITS | cells
    if counts is None:
        keys, sums = np.unique(keys, return_counts=True)
    else:
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        sums = np.add.reduceat(counts[order], group_starts)
    return list_array(
        np.bincount(keys >> _CELL_BITS), sums << _CELL_BITS | keys & _CELL_MASK
    )


def count_bigrams(
    rows: DataFrame,
    sequence_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Return a ``size`` x ``size`` bigram count matrix. Each sequence must end with ``END``."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for sequence in sequence_fn(batch):
            np.add.at(
                totals, np.roll(sequence, 1).astype(np.int64) * size + sequence, 1
            )

    return _aggregate_count_matrix(rows, accumulate, (size, size))


def get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent short words, pre-filtering by count to shrink the sort."""
    short_words = counts.filter(octet_length("word") <= _MAX_COLLECTED_WORD_LENGTH)
    histogram = short_words.groupBy(floor(log2("n")).alias("band")).count().collect()
    min_count, num_candidates = 1, 0
    for bucket, bucket_size in sorted(histogram, reverse=True):
        min_count = 2**bucket
        num_candidates = num_candidates + bucket_size
        if num_candidates >= limit:
            break
    return (
        short_words.filter(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def insert_end_tokens(values: np.ndarray, words: Words) -> np.ndarray:
    """Insert ``END`` after each text in an array of per-word values."""
    return np.insert(values, np.cumsum(words.counts), END)


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _buffer_word_rows(
    batches: Batches, block_fn: Callable[[pa.Array], pa.RecordBatch]
) -> Batches:
    """Apply ``block_fn`` to each text block and buffer its per-word rows into bounded batches."""
    buffer = []
    for batch in batches:
        for block in blocks(batch["text"]):
            buffer.append(block_fn(batch["text"][block]))
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                rows, buffer = pa.concat_batches(buffer), []
                yield rows
    if buffer:
        yield pa.concat_batches(buffer)


def _count_words(batches: Batches) -> Batches:
    def count_block_words(texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts)
        return pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes)})

    for rows in _buffer_word_rows(batches, count_block_words):
        totals = (
            pa.table(rows).group_by("word", use_threads=False).aggregate([("n", "sum")])
        )
        yield from totals.select(["word", "n_sum"]).rename_columns(
            ["word", "n"]
        ).to_batches(50_000)


def _build_word_contexts(texts: DataFrame, seed: SeedClustering) -> DataFrame:
    """Return one row per word with its ``seed`` class, ``contexts`` and count ``n``."""

    def count_block_contexts(texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts)
        seed_classes = seed.of(words.distinct).astype(np.int32)
        token_classes = insert_end_tokens(seed_classes[words.codes], words)
        positions = np.flatnonzero(token_classes != END)
        cells = np.concatenate(
            [
                token_classes[positions - 1],
                token_classes[positions + 1] + seed.classes + 1,
            ]
        )
        contexts = pack_contexts(np.tile(words.codes, 2), cells, None)
        return pa.record_batch(
            {"word": words.distinct, "seed": seed_classes, "contexts": contexts}
        )

    def count_partition(batches: Batches) -> Batches:
        task_group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
        for rows in _buffer_word_rows(batches, count_block_contexts):
            merged = _merge_contexts(rows)
            yield merged.append_column(
                "group", np.full(len(merged), task_group, np.int32)
            )

    def aggregate_contexts(rows: DataFrame, *partition_keys: str) -> DataFrame:
        partitioned = rows.repartition(*partition_keys).select(
            "word", "seed", "contexts"
        )
        return partitioned.sortWithinPartitions("word").mapInArrow(
            _merge, f"{_CONTEXTS_SCHEMA}, n long"
        )

    # Aggregate in two stages to avoid skew: no task merges every partial count of a frequent word.
    partial_counts = texts.mapInArrow(count_partition, f"{_CONTEXTS_SCHEMA}, group int")
    return aggregate_contexts(
        aggregate_contexts(partial_counts, "word", "group"), "word"
    )


def _merge(batches: Batches) -> Batches:
    """Aggregate consecutive rows for each word, holding one batch in memory at a time."""
    carryover = []
    for batch in batches:
        pending_rows = [row.drop_columns("n").cast(batch.schema) for row in carryover]
        merged = _merge_contexts(pa.concat_batches([*pending_rows, batch]))
        with_counts = merged.append_column("n", _count_occurrences(merged["contexts"]))
        yield with_counts[:-1]
        carryover = [with_counts[-1:]]
    yield from carryover


def _merge_contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sum ``contexts`` by word, returning one row per word in order of first occurrence."""
    codes = rows["word"].dictionary_encode().indices.to_numpy()
    entries = rows["contexts"].flatten().to_numpy()
    word_ids = codes.repeat(rows["contexts"].value_lengths().to_numpy())
    contexts = pack_contexts(word_ids, entries & _CELL_MASK, entries >> _CELL_BITS)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return (
        rows.drop_columns("contexts")
        .filter(is_first)
        .append_column("contexts", contexts)
    )


def _compute_class_profile(words: DataFrame, classes: int) -> np.ndarray:
    """Sum the context counts of all words by cell and word class."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        entries = batch["contexts"].flatten().to_numpy()
        entry_classes = (
            batch["class"]
            .to_numpy()
            .repeat(batch["contexts"].value_lengths().to_numpy())
        )
        np.add.at(
            totals,
            (entries & _CELL_MASK) * (classes + 1) + entry_classes,
            entries >> _CELL_BITS,
        )

    return _aggregate_count_matrix(
        words.select("class", "contexts"), accumulate, (2 * (classes + 1), classes + 1)
    )


def _reassign_classes(
    batches: Batches, profile: np.ndarray, move_cost: float
) -> Batches:
    chunk_size = _GAINS_PER_CHUNK // profile.size
    for batch in batches:
        current_classes = batch["class"].to_numpy()
        seed_classes = batch["seed"].to_numpy()
        new_classes = np.empty_like(current_classes)
        for start in range(0, len(batch), chunk_size):
            chunk = slice(start, start + chunk_size)
            gains = compute_class_gains(
                batch["contexts"][chunk], current_classes[chunk], profile
            )
            gains[np.arange(len(gains)), seed_classes[chunk]] += move_cost
            new_classes[chunk] = 1 + gains[:, 1:].argmax(axis=1)
        reassigned = batch.drop_columns("class").append_column("class", new_classes)
        yield reassigned.append_column("has_moved", new_classes != current_classes)


def _entry_gains(
    entries: np.ndarray, current_classes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return, per entry and class, the gain in the cell's ``x log x`` from adding the entry."""

    def x_log_x_delta(total: np.ndarray, count: np.ndarray) -> np.ndarray:
        # Numerically stable form: a small count isn't lost to rounding when the total is large.
        return count * np.log(total + count) + total * np.log1p(
            count / np.maximum(total, 1)
        )

    unique_entries, inverse = np.unique(entries, return_inverse=True)
    gains = x_log_x_delta(
        totals[unique_entries & _CELL_MASK], unique_entries[:, None] >> _CELL_BITS
    )[inverse]
    counts = entries >> _CELL_BITS
    totals_without_word = totals[entries & _CELL_MASK, current_classes] - counts
    gains[np.arange(len(entries)), current_classes] = x_log_x_delta(
        totals_without_word, counts
    )
    return gains


def _count_occurrences(contexts: pa.Array) -> np.ndarray:
    """Return each word's count: half its context total, as every occurrence has two neighbours."""
    offsets = counts_to_offsets(contexts.value_lengths().to_numpy())[:-1]
    return np.add.reduceat(contexts.flatten().to_numpy() >> _CELL_BITS, offsets) // 2


def _aggregate_count_matrix(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum per-partition count matrices. ``accumulate`` adds a batch to a flattened matrix."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            accumulate(totals, batch)
        cells = np.flatnonzero(totals).astype(np.int32)
        yield from pa.table({"cell": cells, "n": totals[cells]}).to_batches(100_000)

    cell_counts = (
        rows.mapInArrow(count_partition, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    collected = cell_counts.toArrow()
    matrix = np.zeros(shape)
    matrix.flat[collected["cell"].to_numpy()] = collected["n"].to_numpy()
    return matrix
