"""Pack document pieces into training sequences with minimal padding.

Pieces of equal length are interchangeable, so a length histogram fully describes the corpus. The
packing plan is computed from that histogram, whose size depends only on the capacity:

1. The reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing
   problem", 1990) fixes sets of up to three pieces that some optimal packing contains.
2. Best-fit decreasing packs the remaining pieces.

Both steps process identical sequences in bulk and match the result of packing the whole corpus
piece by piece. Spark then ranks the pieces within each length and maps each rank to a sequence
and offset.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelstage import settings
from reelstage.llm.corpus import read_corpus_table
from reelstage.llm.token_pieces import SEQUENCE_TOKENS, tokenize_into_pieces
from reelstage.sources.scratch import stable_row_hash, materialize

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]
_BUCKET_KEYS = ["length", "bucket"]


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) ``runs`` and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan from ``counts``, the number of pieces of each length."""
    fixed_patterns, remaining_counts = fix_dominant_sets(counts, capacity)
    return fixed_patterns + best_fit(remaining_counts, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return the patterns that can be fixed without losing optimality, and the remaining counts.

    A set that dominates all others containing the same piece stays dominant as pieces are removed,
    so it is applied until one of its lengths runs out. That can make other sets dominant, so the
    reduction repeats until it finds no new pattern.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    patterns, previous_count = [], None
    while len(patterns) != previous_count:
        previous_count = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                dominant_set := _find_dominant_set(remaining, length, capacity)
            ):
                runs = tuple(sorted(Counter(dominant_set).items(), reverse=True))
                num_sequences = min(
                    int(remaining[size]) // per_sequence for size, per_sequence in runs
                )
                for size, per_sequence in runs:
                    remaining[size] -= per_sequence * num_sequences
                patterns.append(PackingPattern(runs, num_sequences))
    return patterns, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits (best-fit decreasing)."""
    bins: list[tuple[int, tuple, int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, (length,))
            is_new = best_index == len(bins)
            free_space, runs, num_sequences = (
                (capacity, (), remaining) if is_new else bins.pop(best_index)
            )
            # Adding a piece reduces free space, so a sequence stays the best fit until no more fit.
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    num_filled,
                ),
            )
            if not is_new and num_filled < num_sequences:
                insort(bins, (free_space, runs, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return [PackingPattern(runs, num_sequences) for _, runs, num_sequences in bins]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to each piece.

    The input needs ``doc_id`` and ``length``. Every row is assigned exactly once, including
    duplicates and rows with a null id; the order among equal-length pieces is arbitrary. Both new
    columns are null for a null or non-positive length, and a length above ``capacity`` raises
    ``ValueError``. Empty input returns an empty DataFrame. Other columns are preserved and shuffled
    once; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    length = col("length")
    input_df = pieces.drop("sequence_id", "offset")
    clamped_length = greatest(length.cast("long"), lit(0)).alias("length")
    materialized_df = materialize(
        input_df.select(clamped_length, struct("*").alias("row"))
    )
    counts = dict(
        materialized_df.groupBy(least(length, lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity} tokens."
        )

    plan = plan_sequences(
        {size: count for size, count in counts.items() if size}, capacity
    )
    slots_df = _create_lookup_table(
        spark, _build_slots(plan), _SLOT_COLUMNS
    ).withColumnRenamed("length", "slot_length")
    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    join_condition = (
        (length == col("slot_length")) & (rank_in_slot >= 0) & (rank < col("end_rank"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * length
    packed_df = _rank_within_length(materialized_df, counts).join(
        slots_df, join_condition, "left"
    )
    return packed_df.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``length`` and ordered ``pieces``.

    ``pieces`` tells a trainer where to reset attention. Group size is bounded by the capacity.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "token_ids"))
    )
    grouped_df = (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
    )
    return grouped_df.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        "length",
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum replacing its token ids."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, sf_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def _find_dominant_set(
    remaining: np.ndarray, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return lengths that dominate every other feasible set containing ``length``, if found."""
    free_space = capacity - length
    other_counts = remaining[: free_space + 1] - (np.arange(free_space + 1) == length)
    lengths = np.flatnonzero(other_counts)
    candidates = np.repeat(lengths, np.minimum(other_counts[lengths], 3))
    if not len(candidates):
        return (length,)
    longest = int(candidates[-1])
    max_extra_pieces = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if max_extra_pieces == 1 or longest == free_space:
        return length, longest
    if max_extra_pieces > 2:
        return None

    # Pair each candidate with the longest earlier candidate that still fits.
    pair_indexes = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            range(len(candidates)),
        )
        - 1
    )
    pair_sums = np.where(pair_indexes >= 0, candidates + candidates[pair_indexes], 0)
    if pair_sums.max() <= longest:
        return length, longest
    paired_length = int(candidates[pair_indexes[-1]])
    alternative_pair = candidates[candidates > paired_length][:2]
    if pair_sums[-1] == pair_sums.max() and (
        len(alternative_pair) < 2 or alternative_pair.sum() > free_space
    ):
        return length, longest, paired_length
    return None


def _build_slots(plan: list[PackingPattern]) -> list[tuple]:
    """Return one row per pattern run, mapping its rank range to its first sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for runs, num_sequences in plan:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return slots


def _rank_within_length(
    materialized_df: DataFrame, counts: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    spark = materialized_df.sparkSession
    rows_per_partition = (
        sum(counts.values()) // settings.get_shuffle_partitions(spark) + 1
    )
    rows_per_bucket = min(settings.get_max_task_rows(spark), rows_per_partition)
    buckets_per_length = [
        (length, (count - 1) // rows_per_bucket + 1) for length, count in counts.items()
    ]
    hashed_df = materialized_df.withColumns(
        {
            "order": xxhash64("row.doc_id", "_metadata.row_index"),
            "token": stable_row_hash(),
        }
    )
    salted_df = hashed_df.join(
        _create_lookup_table(spark, buckets_per_length, ["length", "buckets"]), "length"
    ).withColumn("bucket", pmod("order", "buckets"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    )
    bucket_sizes_df = salted_df.groupBy(*_BUCKET_KEYS).count()
    offsets_df = bucket_sizes_df.select(
        *_BUCKET_KEYS, (cumulative_count - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy("order", "token")
    )
    numbered_df = salted_df.withColumn("number", row_number).join(
        offsets_df.hint("merge"), _BUCKET_KEYS
    )
    return numbered_df.withColumn("rank", col("before") + col("number") - 1)


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], column_names: list[str]
) -> DataFrame:
    """Create an integer broadcast table. Its size is bounded by the capacity, not the corpus."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), names=column_names)))
