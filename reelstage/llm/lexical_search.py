"""Integer BM25 ranking of all documents for a set of query items, using dense matrix products.

A score is the sum, over an item's terms, of the term's IDF weight times its impact in the document.
A tile of scores is therefore the product of a tile of item weights and a tile of document impacts,
both restricted to the terms those items use. Tiles are narrow enough for float64 to represent every
partial sum exactly, so BLAS gives the same result as integer arithmetic.

The corpus is scanned once per block of items, keeping only the frequencies of the items' terms.
These postings provide the corpus statistics and are then scored within each partition. Only each
task's top-k results are shuffled, so neither frequent terms nor heavily duplicated documents cause
skew.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
)

from reelstage.llm.batches import blocks, list_array, array_from_bytes, text_bytes
from reelstage.llm.corpus import text_or_empty, read_corpus_table
from reelstage.sources.scratch import (
    MaterializedTable,
    measure,
    stable_row_hash,
    scratch_path,
    scratch_scope,
)

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_LOWER_OR_SPACE = bytes(
    byte if byte in _TERM_BYTES else ord(" ") for byte in range(256)
).lower()

_IMPACT_UNIT = 1_000_000
# Upper bound on an IDF weight, which is 1000 times the log of a ratio of 64-bit counts.
_MAX_WEIGHT = 45_000
_MERGE_GROUPS = 64
_ITEM_OVERHEAD_BYTES = 64

_POSTINGS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_CANDIDATES_SCHEMA = "item long, item_id long, doc_id long, score long"
_RANKED_SCHEMA = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class RankingConfig:
    """BM25 settings: results per item (``top``), k1 in tenths and b as a percentage."""

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "Top must be positive, k1 not negative and b a percentage."
            )

    def impacts(
        self, postings: pa.RecordBatch, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Compute each posting's impact: its saturated, length-normalised term frequency."""
        b, term_freqs = self.b_percent, postings["counts"]
        # Use Python integers, since the product can overflow 64 bits in a large corpus.
        length_norms = [
            100 - b + b * n * total_docs // total_terms
            for n in postings["n_terms"].to_pylist()
        ]
        saturation = self.k1_tenths * np.repeat(
            length_norms, term_freqs.value_lengths().to_numpy()
        )
        scaled_freqs = 1000 * term_freqs.flatten().to_numpy().astype(np.int64)
        return _IMPACT_UNIT * scaled_freqs // (scaled_freqs + saturation)


@dataclass(frozen=True)
class TilingConfig:
    """Tile and block sizes that bound memory use. They do not affect the result.

    ``items``, ``documents`` and ``terms`` are the tile dimensions. Items are sent to tasks in
    blocks of about ``block_bytes``. Each block rescans the corpus, which takes far less time than
    the block's matrix products.
    """

    items: int = 256
    documents: int = 1024
    terms: int = 2048
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if min(self.items, self.documents, self.terms, self.block_bytes) < 1:
            raise ValueError("Tiles and blocks can't be empty.")
        if self.terms * _MAX_WEIGHT * _IMPACT_UNIT >= 2**53:
            raise ValueError(
                f"Sums over {self.terms} terms could be rounded in float64."
            )


def search(
    docs: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each item's top documents with a positive score as ``item_id, rank, doc_id, score``.

    ``items`` must have ``item_id`` and ``text``; a term counts once per item. Ties are broken by
    ascending ``doc_id``, nulls last. Texts that are null or have no terms match nothing and are
    excluded from the document count. Duplicate documents are counted and ranked separately, and
    each item row is ranked independently, regardless of its id. Other columns are ignored. The
    result is empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    item_table = measure(
        items.select(col("item_id").cast("long"), text_or_empty("text").alias("text")),
        size=F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES),
    )
    n_blocks = (item_table.metrics["size"] or 0) // tiling.block_bytes + 1
    path = scratch_path(spark, "rankings")
    for block_index in range(n_blocks):
        block = item_table.frame.filter(
            pmod(stable_row_hash(), lit(n_blocks)) == block_index
        ).toArrow()
        with scratch_scope(spark):
            _search_block(texts, block, ranking, tiling).write.parquet(
                path, mode="append"
            )
    return spark.read.schema(_RANKED_SCHEMA).parquet(path)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return search(read_corpus_table(spark, sf_dir, "documents"), items)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize texts, lowercasing A-Z, and return parallel arrays of text indices and terms."""
    data, offsets = text_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(_LOWER_OR_SPACE), np.uint8)
    tokens = pc.ascii_split_whitespace(
        array_from_bytes(normalised, offsets, pa.string())
    )
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    return text_indices, tokens.flatten().filter(is_term)


@dataclass(frozen=True)
class _ItemTile:
    """Sparse (COO) term weights for ``size`` consecutive items, starting at index ``first``.

    Item ``rows[i]`` of the tile contains the term ``terms[columns[i]]``.
    """

    first: int
    size: int
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def scores(
        self, postings: pa.RecordBatch, impacts: np.ndarray, tile_width: int
    ) -> np.ndarray:
        """Score the items against a document tile, ``tile_width`` terms per matrix product."""
        term_ids = postings["terms"].flatten().to_numpy()
        doc_indices = np.repeat(
            np.arange(len(postings)), postings["terms"].value_lengths().to_numpy()
        )
        term_to_column = np.full(max(self.terms[-1], term_ids.max()) + 1, -1)
        term_to_column[self.terms] = np.arange(len(self.terms))
        columns = term_to_column[term_ids]
        scores = np.zeros((self.size, len(postings)), np.int64)
        for start in range(0, len(self.terms), tile_width):
            column_range = range(start, min(start + tile_width, len(self.terms)))
            item_tile = _to_dense(
                self.size, column_range, self.rows, self.columns, self.weights
            )
            doc_tile = _to_dense(
                len(postings), column_range, doc_indices, columns, impacts
            )
            scores += (item_tile @ doc_tile.T).astype(np.int64)
        return scores


class _TopKDocuments:
    """Running top-k documents for each item in a tile."""

    def __init__(self, tile: _ItemTile, top: int):
        self._tile, self._top = tile, top
        self._least_score = np.ones(tile.size, np.int64)
        # One row per sort key, in priority order: item, negated score, null-id flag, document id.
        self._best = np.empty((4, 0), np.int64)

    def add(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Merge in a tile of scores, including all ties at rank k so that ids can break them."""
        min_scores = self._least_score
        if scores.shape[1] > self._top:
            min_scores = np.maximum(
                min_scores, np.partition(scores, -self._top, axis=1)[:, -self._top]
            )
        item_indices, doc_indices = np.nonzero(scores >= min_scores[:, None])
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)[doc_indices]
        new_entries = [
            item_indices,
            -scores[item_indices, doc_indices],
            is_null,
            doc_ids.fill_null(0).to_numpy()[doc_indices],
        ]
        merged = np.hstack([self._best, np.array(new_entries, np.int64)])
        merged = merged[:, np.lexsort(merged[::-1])]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        self._best, kth_entries = (
            merged[:, ranks <= self._top],
            merged[:, ranks == self._top],
        )
        self._least_score[kth_entries[0]] = -kth_entries[1]

    def candidates(self, item_ids: pa.Array) -> pa.RecordBatch:
        rows, negated_scores, is_null, doc_ids = self._best
        item_indices = rows + self._tile.first
        columns = [
            item_indices,
            item_ids.take(item_indices),
            pa.array(doc_ids, mask=is_null > 0),
            -negated_scores,
        ]
        return pa.record_batch(columns, ["item", "item_id", "doc_id", "score"])


def _search_block(
    texts: DataFrame, items: pa.Table, ranking: RankingConfig, tiling: TilingConfig
) -> DataFrame:
    item_indices, terms = split_terms(items["text"].combine_chunks())
    encoded = terms.dictionary_encode()
    postings = _count_terms(texts, encoded.dictionary)
    corpus_totals = postings.metrics["documents"], postings.metrics["terms"]
    weights = _compute_term_weights(postings, len(encoded.dictionary))
    tiles = list(
        _iter_item_tiles(
            item_indices, encoded.indices.to_numpy(), weights, tiling.items
        )
    )
    item_ids = items["item_id"].combine_chunks()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collectors = [_TopKDocuments(tile, ranking.top) for tile in tiles]
        for batch in batches:
            for start in range(0, len(batch), tiling.documents):
                chunk = batch.slice(start, tiling.documents)
                impacts = ranking.impacts(chunk, *corpus_totals)
                for tile, collector in zip(tiles, collectors):
                    collector.add(
                        tile.scores(chunk, impacts, tiling.terms), chunk["doc_id"]
                    )
        return (collector.candidates(item_ids) for collector in collectors)

    def select_top_k(candidates: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = candidates.withColumn("rank", row_number().over(window))
        return ranked.filter(col("rank") <= ranking.top)

    partition_top_k = postings.frame.filter(F.size("terms") > 0).mapInArrow(
        score_partition, _CANDIDATES_SCHEMA
    )
    # Merge in two stages, so that no single task receives every partition's candidates for an item.
    salted = partition_top_k.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
    top_k = select_top_k(select_top_k(salted, "item", "group"), "item")
    return top_k.select("item_id", "rank", "doc_id", "score")


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> MaterializedTable:
    """Compute each document's length in terms and its term frequencies for ``vocabulary``."""
    vocab_size = max(len(vocabulary), 1)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The vocabulary is rehashed per block, so use blocks larger than it to offset the cost.
            for row_slice in blocks(batch["text"], max(1 << 20, 2 * vocabulary.nbytes)):
                chunk = batch[row_slice]
                doc_indices, terms = split_terms(chunk["text"])
                term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
                doc_term_keys, term_freqs = np.unique(
                    (doc_indices * vocab_size + term_ids)[term_ids >= 0],
                    return_counts=True,
                )
                distinct_counts = np.bincount(
                    doc_term_keys // vocab_size, minlength=len(chunk)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_terms": np.bincount(doc_indices, minlength=len(chunk)),
                        "terms": list_array(
                            distinct_counts,
                            (doc_term_keys % vocab_size).astype(np.int32),
                        ),
                        "counts": list_array(
                            distinct_counts, term_freqs.astype(np.int32)
                        ),
                    }
                )

    return measure(
        texts.mapInArrow(build_postings, _POSTINGS_SCHEMA),
        documents=count_if(col("n_terms") > 0),
        terms=F.sum("n_terms"),
    )


def _compute_term_weights(postings: MaterializedTable, vocab_size: int) -> np.ndarray:
    """Return the IDF weight of each term in the block's vocabulary, or 0 if no document has it."""
    doc_freqs = (
        postings.frame.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf_ratio = lit(2 * postings.metrics["documents"] + 2) / (2 * col("count") + 1)
    idf_table = doc_freqs.select(
        "term", floor(1000 * ln(idf_ratio)).alias("weight")
    ).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _iter_item_tiles(
    item_indices: np.ndarray, term_ids: np.ndarray, weights: np.ndarray, tile_size: int
) -> Iterator[_ItemTile]:
    """Yield item tiles restricted to their terms with non-zero weight, skipping empty tiles."""
    nonzero_positions = np.flatnonzero(weights[term_ids])
    for positions in np.split(
        nonzero_positions,
        np.flatnonzero(np.diff(item_indices[nonzero_positions] // tile_size)) + 1,
    ):
        if len(positions):
            first = int(item_indices[positions[0]])
            last = int(item_indices[positions[-1]])
            tile_terms, columns = np.unique(term_ids[positions], return_inverse=True)
            rows = item_indices[positions] - first
            yield _ItemTile(
                first,
                last - first + 1,
                tile_terms,
                rows,
                columns,
                weights[term_ids[positions]],
            )


def _to_dense(n_rows: int, column_range: range, rows, columns, values) -> np.ndarray:
    """Convert ``column_range`` of a sparse matrix to dense. Duplicate entries are not summed."""
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    tile = np.zeros((n_rows, len(column_range)))
    tile[rows[in_range], columns[in_range] - column_range.start] = values[in_range]
    return tile


_TERMS_SQL = rf"""unnest(regexp_extract_all(
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BEST_MATCHES_SQL = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
        FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
    ), corpus AS (
        SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM counts
    ), weights AS (
        SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM counts, corpus GROUP BY term, documents
    ), scores AS (
        SELECT item_id, doc_id, sum(
            w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // terms)))
        )::BIGINT AS score
        FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
        JOIN weights USING (term) JOIN counts USING (term), corpus GROUP BY item_id, doc_id
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
