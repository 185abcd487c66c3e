"""Exact deduplication against a history indexed by a minimal perfect hash.

Texts are duplicates if they are identical after removing ASCII whitespace. The history's distinct
SHA-256 digests are hash-partitioned into shards of bounded size. Each shard has a minimal perfect
hash of about three bits per digest (Limasset et al., 2017) and one slot per digest, which stores
the full digest and the locator of the canonical document. An unknown key can also map to a slot,
so lookups compare the full digest, and a row is only removed after its text has been compared with
the canonical text. Digests missing from the history form their own groups.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from reelstage import settings
from reelstage.llm.batches import list_array, counts_to_offsets, mix64
from reelstage.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    with_row_id,
    text_or_empty,
    read_corpus_table,
    salted_join,
)
from reelstage.operators.joins import join_on, lookup_join
from reelstage.sources.scratch import MaterializedTable, measure, materialize

_LOCATOR_SCHEMA = "struct<doc_id:long,text_hash:long,row:long>"
_SHARD_SCHEMA = f"shard int, levels array<long>, bits binary, digests binary, winners array<{_LOCATOR_SCHEMA}>"
_BITS_PER_PENDING_KEY = 2


@dataclass(frozen=True)
class DedupHistory:
    """Previously accepted documents and their ``index``, a table that can be saved and reloaded."""

    docs: DataFrame
    index: DataFrame
    shards: int


class PerfectHash:
    """Minimal perfect hash that maps a set of 256-bit keys to consecutive slots starting at 0.

    Each level is a bit array. A key sets its bit on the first level where it does not collide with
    another pending key. Its slot is the rank of that bit: the number of set bits before it.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash for distinct keys, given as rows of four 64-bit words."""
        levels = []
        while len(keys):
            size = _BITS_PER_PENDING_KEY * len(keys)
            bit_positions = cls._spots(keys, len(levels), size)
            levels.append(np.bincount(bit_positions, minlength=size) == 1)
            keys = keys[~levels[-1][bit_positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.empty(0, bool), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        ranks = np.cumsum(self.bits) - 1
        for level, (start, size) in enumerate(
            zip(counts_to_offsets(self.levels), self.levels)
        ):
            bit_positions = start + self._spots(keys[pending], level, size)
            is_set = self.bits[bit_positions]
            slots[pending[is_set]] = ranks[bit_positions[is_set]]
            pending = pending[~is_set]
        return slots

    @staticmethod
    def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        hashes = np.full(len(keys), level, np.uint64)
        for word in keys.T:
            hashes = mix64(hashes ^ word)
        return (hashes % np.uint64(size)).astype(np.int64)


def index_history(docs: DataFrame) -> DedupHistory:
    """Index accepted documents so that later batches can be deduplicated against them."""
    fingerprints = _compute_fingerprints(docs)
    num_shards = _shard_count(fingerprints)
    # Row IDs are only valid within a single run, so history rows use the sentinel -1.
    history_fingerprints = fingerprints.frame.withColumn("row", lit(-1).cast("long"))
    return DedupHistory(
        docs, materialize(_build_index(history_fingerprints, num_shards)), num_shards
    )


def find_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Map each row of ``docs`` to the canonical document of its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (within ``docs``), ``kept``, ``text_sha256`` and
    ``text_hash``. If a text is already in ``history``, the canonical document there takes
    precedence. Otherwise the row with the most code points is kept, with ties broken by smallest
    ID. Without a history, the index is built from the distinct digests of ``docs`` itself.

    Null, empty and blank texts are all equal. Null IDs sort last in ties. Exactly one of a set of
    identical rows is kept, and rows that share an ID are evaluated independently by text. Empty
    input produces empty output, and other columns are ignored. Raises ``ValueError`` if a text
    differs from the canonical text for its digest, for example when the history's documents are
    out of sync with its index.
    """
    fingerprints = _compute_fingerprints(docs)
    if history is None:
        num_shards = _shard_count(fingerprints)
        index = _build_index(fingerprints.frame, num_shards)
        source_docs = docs
    else:
        index, num_shards = history.index, history.shards
        source_docs = docs.select("doc_id", "text").unionByName(
            history.docs.select("doc_id", "text")
        )

    probes = fingerprints.frame.groupBy("digest").agg(
        count("*").alias("group_size"), _canonical_locator().alias("newcomer")
    )
    groups = _probe_index(
        probes, index, num_shards, math.ceil(_shard_count(fingerprints) / num_shards)
    ).select("digest", "group_size", coalesce("winner", "newcomer").alias("winner"))
    duplicate_groups = groups.filter((col("group_size") > 1) | (col("winner.row") < 0))
    row_locator = struct(*IDENTITY_COLUMNS, "row")
    flagged_rows = materialize(
        lookup_join(fingerprints.frame, duplicate_groups, ["digest"])
        .withColumn("winner", coalesce("winner", row_locator))
        .withColumn("kept", col("winner.row") == col("row"))
    )
    _verify_duplicates(flagged_rows.filter(~col("kept")), source_docs)
    return flagged_rows.select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical document ID and duplicate group size for each document."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir, "documents")).drop(
        "text_hash"
    )


def _normalised_text() -> Column:
    return regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]+", "")


def _compute_fingerprints(docs: DataFrame) -> MaterializedTable:
    fingerprints = docs.select(
        *identity_columns(),
        length(text_or_empty("text")).alias("chars"),
        unhex(sha2(_normalised_text(), 256)).alias("digest"),
    )
    return measure(with_row_id(fingerprints))


def _shard_count(fingerprints: MaterializedTable) -> int:
    spark = fingerprints.frame.sparkSession
    min_shards = math.ceil(fingerprints.rows / settings.get_max_task_rows(spark))
    return max(min_shards, 4 * settings.get_shuffle_partitions(spark))


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_shards)).cast("int")


def _canonical_locator() -> Column:
    """Return an aggregate that selects the locator with the longest text, then the smallest ID."""
    locator = struct(*IDENTITY_COLUMNS, "row").alias("locator")
    sort_key = struct(-col("chars"), col("doc_id").isNull(), locator)
    return F.min(sort_key)["locator"]


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _build_index(fingerprints: DataFrame, num_shards: int) -> DataFrame:
    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _digests_to_keys(b"".join(entries["digest"].to_pylist()))
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": entries["shard"][:1],
                "levels": [perfect_hash.levels],
                "bits": [np.packbits(perfect_hash.bits).tobytes()],
                "digests": [keys[slot_order].tobytes()],
                "winners": list_array(
                    [len(keys)], entries["winner"].take(slot_order).combine_chunks()
                ),
            }
        )

    entries = fingerprints.groupBy("digest").agg(
        _canonical_locator().cast(_LOCATOR_SCHEMA).alias("winner")
    )
    return (
        entries.withColumn("shard", _shard_id(num_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def _probe_index(
    probes: DataFrame, index: DataFrame, num_shards: int, num_salts: int
) -> DataFrame:
    """Look up each distinct digest and add its canonical locator as ``winner``, or null if absent.

    To bound group size when the probes outnumber the history, each shard's probes are salted into
    ``num_salts`` groups and the shard is replicated to each group.
    """

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        locators = shard["winners"].combine_chunks().flatten()
        slots = np.full(len(shard_probes), -1)
        if len(shard) and len(shard_probes):
            keys = _digests_to_keys(b"".join(shard_probes["digest"].to_pylist()))
            bits = np.unpackbits(
                np.frombuffer(shard["bits"][0].as_py(), np.uint8)
            ).view(bool)
            slots = PerfectHash(shard["levels"][0].as_py(), bits).slots(keys)
            slots[
                (_digests_to_keys(shard["digests"][0].as_py())[slots] != keys).any(
                    axis=1
                )
            ] = -1
        matched_locators = locators.take(pa.array(slots, mask=slots < 0))
        return shard_probes.drop_columns(["shard", "part"]).append_column(
            "winner", matched_locators
        )

    salt = pmod(F.hash("digest"), lit(num_salts))
    salted_probes = probes.withColumns({"shard": _shard_id(num_shards), "part": salt})
    replicated_index = index.withColumn(
        "part", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    cogrouped = salted_probes.groupBy("shard", "part").cogroup(
        replicated_index.groupBy("shard", "part")
    )
    output_schema = f"digest binary, group_size long, newcomer {_LOCATOR_SCHEMA}, winner {_LOCATOR_SCHEMA}"
    return cogrouped.applyInArrow(probe_shard, output_schema)


def _verify_duplicates(duplicates: DataFrame, source_docs: DataFrame) -> None:
    """Raise ``ValueError`` if a duplicate and its canonical document differ in normalised text."""
    canonical_cols = [f"winner_{name}" for name in IDENTITY_COLUMNS]
    pairs = duplicates.select(
        *IDENTITY_COLUMNS, "winner.doc_id", "winner.text_hash"
    ).toDF(*IDENTITY_COLUMNS, *canonical_cols)
    lookup_keys = (
        pairs.select(*IDENTITY_COLUMNS).union(pairs.select(*canonical_cols)).distinct()
    )
    matched_docs = lookup_join(
        source_docs.select(*identity_columns(), "text"),
        lookup_keys,
        IDENTITY_COLUMNS,
        "semi",
        nulls_match=True,
    )
    texts = materialize(
        matched_docs.select(
            *IDENTITY_COLUMNS, _normalised_text().alias("text")
        ).dropDuplicates(IDENTITY_COLUMNS)
    )

    pairs_with_text = join_on(
        pairs.distinct(),
        texts.hint("merge"),
        IDENTITY_COLUMNS,
        "inner",
        nulls_match=True,
    )
    canonical_texts = texts.toDF(*canonical_cols, "winner_text")
    joined = salted_join(
        pairs_with_text,
        canonical_texts,
        canonical_cols,
        struct(*IDENTITY_COLUMNS),
        "left",
    )
    if num_mismatches := joined.filter(
        ~col("text").eqNullSafe(col("winner_text"))
    ).count():
        raise ValueError(
            f"{num_mismatches} texts differ from the documents that their digests lead to."
        )
