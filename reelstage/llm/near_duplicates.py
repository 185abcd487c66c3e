"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

LSH banding generates candidate pairs. The lowest bits of each MinHash value are packed into a few
integers, so a pair's Jaccard similarity can be estimated with a popcount. Pairs that may reach the
threshold are verified on their full shingle sets, and the duplicate groups are the connected
components of the resulting edges.

Candidate pairs are expanded within tasks rather than shuffled. Identical shingle sets are
deduplicated first. The first pass compares each set with its most similar bucket leader, which
connects a cluster of near-duplicates with one edge per member. The second pass compares the rest of
each bucket only across components, in tiles of bounded size. Both passes produce *cells*: pairs of
candidate blocks to compare. Each cell is joined with the texts it needs and returns a spanning
forest. Bucket sizes are not capped, and no edge that could merge two components is skipped.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelstage.llm.batches import (
    blocks,
    list_array,
    counts_to_offsets,
    map_text_batches,
    concat_ranges,
    mix64,
    sorted_distinct,
    split_words,
)
from reelstage.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    with_row_id,
    text_or_empty,
    read_corpus_table,
)
from reelstage.operators.graphs import connected_components
from reelstage.operators.joins import lookup_join
from reelstage.sources.scratch import measure, materialize

# False negative rates for a pair exactly at the threshold: the probability that it shares no band,
# and the probability that its similarity estimate falls below the cutoff.
_BAND_MISS, _ESTIMATE_MISS = 1e-4, 1e-6
_SHINGLE_BATCH_SIZE = 512
_SKETCH_COLUMNS = ["node", "block", "n_shingles", "bits"]
_CELL_KEYS = ["low", "high"]
_NODE_LIST_TYPE = pa.list_(pa.struct({"node": pa.int64(), "root": pa.int64()}))
_CELL_SCHEMA = pa.schema(
    {"low": pa.int64(), "high": pa.int64(), "nodes": _NODE_LIST_TYPE}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings: ``words`` is the shingle size and ``percent`` the Jaccard threshold.

    A signature stores the lowest ``bits`` bits of each MinHash value. ``minima`` is the number of
    values and must be a multiple of 64.
    """

    words: int = 5
    percent: int = 80
    minima: int = 256
    bits: int = 2

    def __post_init__(self):
        if min(self.words, self.bits, self.minima) < 1 or self.minima % 64:
            raise ValueError(
                "Words and bits must be positive, and minima a multiple of 64."
            )
        if not 0 < self.percent <= 100:
            raise ValueError(
                "The similarity must lie above 0 and at most at 100 percent."
            )

    @property
    def band_rows(self) -> int:
        """Maximum rows per LSH band that keeps the false negative rate within ``_BAND_MISS``."""

        def false_negative_rate(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.minima // rows)

        return max(
            (
                r
                for r in range(1, self.minima + 1)
                if false_negative_rate(r) <= _BAND_MISS
            ),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """Similarity estimate cutoff, with a false negative rate of at most ``_ESTIMATE_MISS``."""
        p_mismatch = (1 - self.percent / 100) * (1 - 2**-self.bits)
        binomial_pmf = (
            math.comb(self.minima, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (self.minima - k)
            for k in range(self.minima + 1)
        )
        max_mismatches = sum(
            cdf < 1 - _ESTIMATE_MISS for cdf in accumulate(binomial_pmf)
        )
        return self._corrected(max_mismatches + 0.5)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        mismatches = (
            bit_count(
                reduce(Column.bitwiseOR, (left[k].bitwiseXOR(right[k]) for k in planes))
            )
            for planes in self._word_planes()
        )
        return self._corrected(reduce(operator.add, mismatches))

    def promising(
        self, bits: np.ndarray, sizes: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the signature pairs that may match and are in different components."""
        mismatches = np.zeros((len(bits), len(bits)), np.int32)
        for planes in self._word_planes():
            mismatch_bits = reduce(
                np.bitwise_or, (bits[:, k, None] ^ bits[:, k] for k in planes)
            )
            mismatches += np.bitwise_count(mismatch_bits.view(np.uint64))
        passes_size_filter = 100 * sizes[:, None] >= self.percent * sizes
        is_similar = self._corrected(mismatches) >= self.least_estimate
        return (
            is_similar
            & passes_size_filter
            & passes_size_filter.T
            & (roots[:, None] != roots)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(texts)
        vocabulary = words.distinct.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        offsets = counts_to_offsets(words.counts)
        return [
            self._shingle_hashes(hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, set ``digest``, band ``keys`` and packed ``bits``."""
        shingle_sets = self.shingle_sets(texts)
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64)) | np.uint64(1)
        multipliers = seeds.astype(np.uint32)
        minhashes = np.full((len(texts), self.minima), 2**32 - 1, np.uint32)
        for signature, shingles in zip(minhashes, shingle_sets):
            hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)

        # Apply a bijective mix so that the low bits of different MinHash values are independent.
        mixed = mix64(minhashes * seeds)
        n_bands = self.minima // self.band_rows
        band_rows = self.band_rows
        band_keys = (
            mixed[:, : n_bands * band_rows]
            .reshape(len(texts), n_bands, band_rows)
            .sum(axis=2)
        )
        planes = [
            (mixed >> np.uint64(bit)).astype(np.uint8) & 1 for bit in range(self.bits)
        ]
        packed = np.packbits(np.hstack(planes), axis=1).view(np.int64)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                (xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets), pa.binary()
            ),
            "keys": list_array(
                [n_bands] * len(texts), band_keys.view(np.int64).ravel()
            ),
            "bits": list_array([packed.shape[1]] * len(texts), packed.ravel()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _word_planes(self) -> list[range]:
        """Return the signature indices of the bit planes for each group of 64 MinHash values."""
        words_per_plane = self.minima // 64
        return [
            range(word, self.bits * words_per_plane, words_per_plane)
            for word in range(words_per_plane)
        ]

    def _corrected(self, mismatches):
        p_collision = 2**-self.bits
        return (1 - mismatches / self.minima - p_collision) / (1 - p_collision)

    def _shingle_hashes(self, words: np.ndarray) -> np.ndarray:
        shingle_size = min(self.words, len(words))
        n_shingles = len(words) - shingle_size + 1
        hashes = words[:n_shingles]
        for k in range(1, shingle_size):
            hashes = mix64(hashes) + words[k : k + n_shingles]
        return sorted_distinct(hashes)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 400,
) -> DataFrame:
    """Assign each row a ``component_id``: the smallest ``doc_id`` in its near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` (true for one row per group) and
    ``text_hash``. Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size forms a single shingle. The false negative rate is at most 1 in 10,000 for pairs
    exactly at the threshold, and far lower for more similar pairs. Each task compares about
    ``2 * block_size`` texts at a time.

    Null, empty and blank texts have no shingles and match nothing. Null ids sort last. One of each
    set of duplicate rows is kept, and rows that share an id are evaluated independently by text.
    Empty input gives an empty result, and other columns are ignored.
    """
    signature_schema = (
        "n_shingles long, digest binary, keys array<long>, bits array<long>"
    )
    signature = map_text_batches(
        similarity.sign, text_or_empty("text"), signature_schema
    ).alias("signature")
    signatures = materialize(
        with_row_id(
            docs.select(*identity_columns(), signature).select(
                *IDENTITY_COLUMNS, "signature.*"
            )
        )
    )

    # Deduplicate identical shingle sets into one node, identified by the smallest row id.
    duplicate_sets = _aggregate_duplicate_keys(
        signatures.where("n_shingles > 0"), "digest", F.min("row").alias("node")
    )
    doc_nodes = lookup_join(signatures, duplicate_sets, ["digest"]).withColumn(
        "node", coalesce("node", "row")
    )
    representatives = doc_nodes.where(
        (col("node") == col("row")) & (col("n_shingles") > 0)
    )
    band_keys = representatives.select("node", explode("keys").alias("key"))
    buckets = _aggregate_duplicate_keys(band_keys, "key", F.min("node").alias("leader"))
    members = materialize(lookup_join(band_keys, buckets, ["key"], "inner"))
    candidates = _build_candidates(docs, signatures, members, block_size)
    sketches = candidates.select(*_SKETCH_COLUMNS)

    leader_cells = _cells_with_leaders(members, sketches, similarity)
    roots = connected_components(
        _verify_candidate_links(leader_cells, candidates, similarity)
    )
    bucket_nodes = materialize(
        lookup_join(
            members.drop("leader"), _with_roots(sketches, roots), ["node"], "inner"
        )
    )
    matchable_nodes = _prune_unmatchable_nodes(
        bucket_nodes, candidates, similarity, block_size
    )
    cross_component_cells = _cells_across_groups(
        matchable_nodes, similarity, block_size
    )
    cross_component_edges = measure(
        _verify_candidate_links(cross_component_cells, candidates, similarity)
    )
    if cross_component_edges.rows:
        roots = connected_components(cross_component_edges.frame.union(roots))

    components = materialize(
        _with_roots(
            doc_nodes.select(*IDENTITY_COLUMNS, "row", "node", "n_shingles"), roots
        )
    )
    canonical_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "row")).alias(
        "first"
    )
    return lookup_join(
        components,
        _aggregate_duplicate_keys(components, "root", canonical_doc),
        ["root"],
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
        "text_hash",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(words=3, percent=85)).drop(
        "text_hash"
    )


def _aggregate_duplicate_keys(rows: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Compute ``agg_expr`` for each key that occurs in more than one row."""
    aggregated = rows.groupBy(key).agg(agg_expr, F.count("*").alias("count"))
    return aggregated.where(col("count") > 1).drop("count")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(rows, roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def _block_index(count: Column, block_size: int) -> Column:
    """Return a node's block index when hashing ``count`` nodes to blocks of about ``block_size``."""
    return pmod(xxhash64("node"), ceil(count / block_size))


def _build_candidates(
    docs: DataFrame, signatures: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Return each node that shares an LSH bucket, with its sketch, ``text`` and ``block``.

    Blocks have bounded size. Nodes with the same minimum leader are likely to be compared, so they
    are co-located in as few blocks as possible.
    """
    min_leaders = measure(members.groupBy("node").agg(F.min("leader").alias("home")))
    skewed_leaders = (
        min_leaders.frame.groupBy("home").count().where(col("count") > block_size // 8)
    )
    shared_block = pmod(xxhash64("home"), lit(min_leaders.rows // block_size + 1))
    salted_block = xxhash64("home", _block_index(col("count"), block_size))
    nodes = (
        lookup_join(min_leaders.frame, skewed_leaders, ["home"])
        .withColumn(
            "block", when(col("count").isNull(), shared_block).otherwise(salted_block)
        )
        .join(signatures.withColumnRenamed("row", "node"), "node")
        .select(*IDENTITY_COLUMNS, *_SKETCH_COLUMNS)
    )
    nodes_with_text = lookup_join(
        docs.select(*identity_columns(), "text"),
        nodes,
        IDENTITY_COLUMNS,
        "inner",
        nulls_match=True,
    )
    return materialize(
        nodes_with_text.select(*_SKETCH_COLUMNS, "text").dropDuplicates(["node"])
    )


def _cells_with_leaders(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells pairing each node with its most similar leader that meets the estimate cutoff."""
    node_leaders = (
        members.where(col("node") != col("leader")).select("node", "leader").distinct()
    )
    leader_sketches = sketches.select(
        col("node").alias("leader"), struct("block", "bits").alias("its")
    )
    estimate = similarity.estimate(col("bits"), col("its.bits"))
    pairs = (
        lookup_join(
            node_leaders.join(sketches, "node"), leader_sketches, ["leader"], "inner"
        )
        .where(estimate >= similarity.least_estimate)
        .groupBy("node", "block")
        .agg(max_by(struct("leader", "its.block"), estimate).alias("best"))
    )
    cells = pairs.select(
        least("block", "best.block").alias("low"),
        greatest("block", "best.block").alias("high"),
        explode(array("node", "best.leader")).alias("node"),
    )
    return cells.distinct().withColumn("root", col("node"))


def _summarise_buckets(placed: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` component and the node counts inside and outside it."""
    component_sizes = placed.groupBy("key", "root").count()
    return component_sizes.groupBy("key").agg(
        max_by("root", "count").alias("largest"),
        F.max("count").alias("inside"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )


def _prune_unmatchable_nodes(
    placed: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Remove nodes from skewed buckets in which they cannot match any other component.

    Pages generated from one template can fill a bucket without being near-duplicates. Each has
    exclusive shingles (counted in ``private``) that no other component contains, and the counts on
    both sides give an upper bound on a pair's Jaccard similarity. Computing this bound takes one
    pass over the shingles, whereas pairwise comparison would take quadratic time.
    """
    skewed_buckets = measure(
        _summarise_buckets(placed).where(col("outside") > block_size).select("key")
    )
    if not skewed_buckets.rows:
        return placed

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(texts)
        return list_array(
            [*map(len, shingle_sets)], np.concatenate(shingle_sets).view(np.int64)
        )

    skewed_nodes = lookup_join(placed, skewed_buckets.frame, ["key"], "semi")
    texts = lookup_join(
        candidates, skewed_nodes.select("node", "root").distinct(), ["node"], "inner"
    )
    shingle_hashes = map_text_batches(hash_shingles, col("text"), "array<long>").alias(
        "set"
    )
    shingle_sets = materialize(texts.select("node", "root", shingle_hashes))
    node_shingles = shingle_sets.select("node", "root", explode("set").alias("shingle"))
    shared_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("several")
    )
    exclusive_shingles = lookup_join(
        node_shingles,
        shared_flags.where("several").select("shingle"),
        ["shingle"],
        "anti",
    )
    exclusive_counts = exclusive_shingles.groupBy("node").agg(
        F.count("*").alias("private")
    )
    node_stats = materialize(
        lookup_join(skewed_nodes, exclusive_counts, ["node"]).fillna({"private": 0})
    )
    n_shingles = col("n_shingles")
    n_exclusive = col("private")

    def can_reach_threshold(other_n_exclusive: Column | int) -> Column:
        return 100 * (n_shingles - n_exclusive) >= similarity.percent * (
            n_shingles + other_n_exclusive
        )

    min_exclusive = (
        node_stats.where(can_reach_threshold(0))
        .groupBy("key")
        .agg(F.min(n_exclusive).alias("least"))
    )
    matchable_nodes = lookup_join(node_stats, min_exclusive, ["key"], "inner").where(
        can_reach_threshold(col("least"))
    )
    non_skewed_nodes = lookup_join(placed, skewed_buckets.frame, ["key"], "anti")
    return materialize(
        non_skewed_nodes.unionByName(matchable_nodes.select(placed.columns))
    )


def _cells_across_groups(
    placed: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Build cells for all candidate pairs that share a bucket but are in different components.

    Large buckets are split into parts, and each pair of parts forms a tile. The parts of a bucket's
    largest component are numbered last and are never paired with each other.
    """
    n_inside, n_outside, part, other_part = map(
        col, ("inside", "outside", "part", "other")
    )
    needs_split = n_inside + n_outside > block_size
    is_outside = col("root") != col("largest")
    n_outside_parts = ceil(n_outside / block_size)
    n_inside_parts = ceil(n_inside / block_size)
    part_index = when(is_outside, _block_index(n_outside, block_size)).otherwise(
        n_outside_parts + _block_index(n_inside, block_size)
    )
    n_paired_parts = n_outside_parts + when(
        needs_split & is_outside, n_inside_parts
    ).otherwise(0)
    tiles = (
        lookup_join(
            placed, _summarise_buckets(placed).where(n_outside > 0), ["key"], "inner"
        )
        .withColumn("part", when(needs_split, part_index).otherwise(0))
        .withColumn("other", explode(sequence(lit(0), n_paired_parts - 1)))
        .groupBy("key", least(part, other_part), greatest(part, other_part))
        .agg(collect_list(struct(*_SKETCH_COLUMNS, "root")).alias("tile"))
    )

    def assign_nodes_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_rows = batch["tile"].flatten()
            sketches, cells = _Sketches(
                pa.Table.from_struct_array(tile_rows)
            ), defaultdict(set)
            offsets = counts_to_offsets(batch["tile"].value_lengths().to_numpy())
            for start, end in zip(offsets, offsets[1:]):
                candidate_mask = sketches.promising(similarity, slice(start, end))
                block_ids = sketches.blocks[start:end]
                for block in set(block_ids[candidate_mask.any(axis=0)].tolist()):
                    for row in start + np.flatnonzero(
                        candidate_mask[block_ids == block].any(axis=0)
                    ):
                        cell_key = tuple(sorted((block, int(sketches.blocks[row]))))
                        cells[cell_key].add(
                            (int(sketches.nodes[row]), int(sketches.roots[row]))
                        )
            records = [
                {"low": low, "high": high, "nodes": list(nodes)}
                for (low, high), nodes in cells.items()
            ]
            yield pa.RecordBatch.from_pylist(records, _CELL_SCHEMA)

    partial_cells = tiles.select("tile").mapInArrow(
        assign_nodes_to_cells, from_arrow_schema(_CELL_SCHEMA)
    )
    merged_nodes = array_distinct(flatten(collect_set("nodes"))).alias("nodes")
    return (
        partial_cells.groupBy(*_CELL_KEYS)
        .agg(merged_nodes)
        .select(*_CELL_KEYS, inline("nodes"))
    )


def _verify_candidate_links(
    cells: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return edges ``a``, ``b``.

    Each cell's edges form a spanning forest over its roots, with the same connectivity as the full
    set of matching pairs.
    """

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        sketches = _Sketches(cell)
        texts = cell["text"].combine_chunks()
        candidate_mask = np.triu(sketches.promising(similarity, slice(None)))
        if cell["low"][0] != cell["high"][0]:
            candidate_mask &= sketches.blocks[:, None] != sketches.blocks
        shingle_sets = [
            s
            for row_slice in blocks(texts)
            for s in similarity.shingle_sets(texts[row_slice])
        ]
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        offsets = counts_to_offsets(sketches.sizes)
        in_row = np.zeros(len(vocabulary), bool)
        roots, edges = sketches.roots.copy(), []
        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            candidate_rows = np.flatnonzero(candidate_mask[row] & (roots != roots[row]))
            if not len(candidate_rows):
                continue
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            sizes = sketches.sizes[candidate_rows]
            in_row[row_shingles] = True
            is_shared = in_row[
                shingle_ids[concat_ranges(offsets[candidate_rows], sizes)]
            ]
            n_shared = np.add.reduceat(
                is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
            )
            in_row[row_shingles] = False
            matches = candidate_rows[
                100 * n_shared
                >= similarity.percent * (len(row_shingles) + sizes - n_shared)
            ]
            merged_roots = np.unique(roots[[row, *matches]])
            edges += [(root, merged_roots[0]) for root in merged_roots[1:]]
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    cells_with_text = cells.join(candidates.hint("merge"), "node")
    return cells_with_text.groupBy(*_CELL_KEYS).applyInArrow(
        build_spanning_forest, "a long, b long"
    )


class _Sketches:
    """MinHash sketches and component roots for a batch of nodes, as NumPy arrays."""

    def __init__(self, rows: pa.Table):
        names = ("node", "block", "n_shingles", "root")
        self.nodes, self.blocks, self.sizes, self.roots = (
            rows[name].to_numpy() for name in names
        )
        self._bits = (
            rows["bits"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )

    def promising(self, similarity: SimilarityConfig, part: slice) -> np.ndarray:
        return similarity.promising(
            self._bits[part], self.sizes[part], self.roots[part]
        )
