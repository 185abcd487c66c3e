"""A class-based bigram language model (Brown et al., 1992), clustered by the exchange algorithm.

``P(word | previous word) = P(class | previous class) * P(word | class)``. Each training word is
assigned a class individually (see :mod:`word_classes`), and all counts are exact.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words are
broadcast for map-side lookup. Only the remaining words are joined, which avoids hot join keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    log10,
    when,
)

from reelstage.llm.batches import (
    blocks,
    list_array,
    counts_to_offsets,
    map_text_batches,
    array_from_bytes,
    split_words,
    text_bytes,
)
from reelstage.llm.corpus import (
    is_held_out,
    with_row_id,
    text_or_empty,
    read_corpus_table,
)
from reelstage.llm.word_classes import (
    END,
    MAX_CLASSES,
    SeedClustering,
    count_bigrams,
    cluster_words,
    fit_seed_clustering,
    get_most_frequent_words,
    lookup_indices,
    insert_end_tokens,
)
from reelstage.sources.scratch import materialize

_DISCOUNT = 0.75
_LOOKUP_SCHEMA = (
    "n_tokens long, n_known long, base double, emitted double, classes binary, "
    "rare array<struct<word:string,position:int,seed:int>>"
)


@dataclass(frozen=True)
class Lexicon:
    """A ``vocabulary`` table holding each ``word`` with its count ``n`` and ``class``.

    ``sent`` holds the most frequent words, which are broadcast. ``types`` counts the distinct words
    per class, and ``seed`` assigns classes to out-of-vocabulary words.
    """

    vocabulary: DataFrame
    sent: pa.Table
    seed: SeedClustering
    types: np.ndarray

    @property
    def log_unseen_mass(self) -> np.ndarray:
        """Log10 of the count each class reserves for unseen words: a discount per word plus one."""
        return np.log10(_DISCOUNT * self.types + 1)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``texts`` and ``tokens`` are training set counts. Logs are base 10."""

    lexicon: Lexicon
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray
    texts: int
    tokens: int


def fit_lexicon(
    docs: DataFrame,
    classes: int = 48,
    units: int = 2048,
    sent_words: int = 2**18,
    *,
    passes: int = 2,
    move_cost: float | None = None,
) -> Lexicon:
    """Count all words in ``text`` and cluster them into the given number of ``classes``.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
    Starting from a seed clustering over the given number of ``units``, any word may be reassigned
    in each of the ``passes``. ``move_cost`` defaults to ``log(classes)``, the cost of encoding a
    class label. Ties go to the first class. ``sent_words`` only sets how many words are broadcast
    instead of joined and does not affect results.
    Null texts are treated as empty, duplicate rows are counted, and empty input yields no words.
    """
    texts = docs.select(text_or_empty("text").alias("text"))
    seed = fit_seed_clustering(texts, classes, units)
    cost = math.log(classes) if move_cost is None else move_cost
    vocabulary = cluster_words(texts, seed, passes, cost)
    type_counts = np.zeros(classes + 1, np.int64)
    for class_id, count in vocabulary.groupBy("class").count().collect():
        type_counts[class_id] = count
    return Lexicon(
        vocabulary, get_most_frequent_words(vocabulary, sent_words), seed, type_counts
    )


def fit_class_model(docs: DataFrame, **lexicon_kwargs) -> ClassModel:
    """Run :func:`fit_lexicon` and count class transitions. Empty input yields a uniform model."""
    lexicon = fit_lexicon(docs, **lexicon_kwargs)
    return _count_transitions(_lookup_words(docs, lexicon), lexicon)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each full ``text``, returning one row per input row regardless of ``doc_id``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability), ``perplexity`` and ``base_score`` (a unigram baseline with add-0.5 smoothing).
    Unseen words in the same class share one probability.
    A null or empty text consists of only the end token. Other columns are ignored.
    """
    return _compute_scores(_lookup_words(docs, model.lexicon, "doc_id"), model)


def fit_and_score(
    docs: DataFrame, train_filter: Column, **lexicon_kwargs
) -> tuple[ClassModel, DataFrame]:
    """Fit on the rows matching ``train_filter`` and score all rows, looking up each text once."""
    flagged = docs.select("doc_id", "text", train_filter.alias("is_training"))
    lexicon = fit_lexicon(flagged.filter("is_training"), **lexicon_kwargs)
    features = materialize(_lookup_words(flagged, lexicon, "doc_id", "is_training"))
    model = _count_transitions(features.filter("is_training"), lexicon)
    return model, _compute_scores(features, model)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document using a model trained with one of five folds held out."""
    model, scores = fit_and_score(
        read_corpus_table(spark, sf_dir, "documents"), ~is_held_out(5)
    )
    return scores.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _count_transitions(features: DataFrame, lexicon: Lexicon) -> ClassModel:
    def iter_class_sequences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            class_ids
            for class_ids, _ in _corrected(batch["classes"], batch["corrections"])
        )

    classified = features.select("classes", "corrections")
    transitions = count_bigrams(
        classified, iter_class_sequences, lexicon.seed.classes + 1
    )
    sizes = transitions.sum(axis=0)
    # Witten-Bell interpolation with the class unigram distribution.
    prior = (sizes + 1) / (sizes + 1).sum()
    prior_weight = np.count_nonzero(transitions, axis=1)[:, None] + 1
    smoothed = (transitions + prior_weight * prior) / (
        transitions.sum(axis=1)[:, None] + prior_weight
    )
    return ClassModel(
        lexicon,
        np.log10(smoothed),
        np.log10(sizes + 1),
        int(sizes[END]),
        int(sizes.sum()),
    )


def _compute_scores(features: DataFrame, model: ClassModel) -> DataFrame:
    log_weights = model.log_transitions - model.log_class_sizes
    log_weights[:, END] = model.log_transitions[:, END]

    def score_transitions(classes: pa.Array, corrections: pa.Array) -> pa.Array:
        sums = [
            np.add.reduceat(log_weights[np.roll(class_ids, 1), class_ids], starts)
            for class_ids, starts in _corrected(classes, corrections)
        ]
        return pa.array(np.concatenate(sums))

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each reference.
    transition_score = arrow_udf(score_transitions, "double").asNondeterministic()(
        "classes", "corrections"
    )
    has_end_token = int(model.texts > 0)
    log_total = math.log10(
        model.tokens + 0.5 * (model.lexicon.types.sum() + has_end_token + 1)
    )
    base_score = (
        col("base") + math.log10(model.texts + 0.5) - col("n_tokens") * log_total
    )
    scored = features.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + has_end_token).alias("n_known"),
        base_score.alias("base_score"),
        (col("emitted") + transition_score).alias("score"),
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


class _BroadcastLexicon:
    """The subset of a lexicon shipped to every task for map-side lookup."""

    def __init__(self, lexicon: Lexicon):
        self._words = lexicon.sent["word"].combine_chunks()
        self._seed = lexicon.seed
        self._counts = np.append(lexicon.sent["n"].to_numpy(), 0)
        self._classes = np.append(lexicon.sent["class"].to_numpy(), END).astype(
            np.uint8
        )

    def look_up(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        text_indices = np.arange(len(texts)).repeat(words.counts)
        # Building a hash table costs more than probing, so build on the smaller side (the block).
        indices = np.full(len(words.distinct) + 1, len(self._words))
        indices[lookup_indices(self._words, words.distinct)] = np.arange(
            len(self._words)
        )
        indices = indices[:-1]
        counts = self._counts[indices]
        is_broadcast = indices < len(self._words)
        classes = np.where(
            is_broadcast, self._classes[indices], self._seed.of(words.distinct)
        )

        def sum_logs_per_text(factors: np.ndarray) -> np.ndarray:
            logs = np.log10(np.where(is_broadcast, factors, 1))
            return np.bincount(text_indices, logs[words.codes], len(texts)).astype(
                float
            )

        rare_idx = np.flatnonzero(~is_broadcast[words.codes])
        rare_counts = np.bincount(text_indices[rare_idx], minlength=len(texts))
        rare_words = _to_struct_array(
            word=words.distinct.take(words.codes[rare_idx]),
            position=(
                rare_idx - counts_to_offsets(words.counts)[text_indices[rare_idx]]
            ).astype(np.int32),
            seed=classes[words.codes[rare_idx]].astype(np.int32),
        )
        token_classes = insert_end_tokens(classes.astype(np.uint8)[words.codes], words)
        return _to_struct_array(
            n_tokens=words.counts + 1,
            n_known=words.counts - rare_counts,
            base=sum_logs_per_text(counts + 0.5),
            emitted=sum_logs_per_text(counts - _DISCOUNT),
            classes=array_from_bytes(
                token_classes, counts_to_offsets(words.counts + 1), pa.binary()
            ),
            rare=list_array(rare_counts, rare_words),
        )


def _lookup_words(docs: DataFrame, lexicon: Lexicon, *keep_cols: str) -> DataFrame:
    """Compute each text's word count aggregates and token ``classes`` (one byte per token).

    In ``classes``, words that aren't broadcast have their seed class. ``corrections`` holds the
    position and class of each such word whose class in the joined vocabulary differs.
    """
    local_lookup = map_text_batches(
        _BroadcastLexicon(lexicon).look_up, text_or_empty("text"), _LOOKUP_SCHEMA
    )
    partial = materialize(
        with_row_id(
            docs.select(*keep_cols, local_lookup.alias("s")).select(*keep_cols, "s.*")
        )
    )

    count, class_id = col("n"), col("class")
    log_unseen_mass = get(lit(lexicon.log_unseen_mass.tolist()), col("seed"))
    correction = col("position").cast("long") * (MAX_CLASSES + 1) + class_id
    aggregations = {
        "n_known": F.count(count),
        "base": F.sum(log10(coalesce(count, lit(0)) + 0.5)),
        "emitted": F.sum(coalesce(log10(count - _DISCOUNT), log_unseen_mass)),
    }
    rare_stats = (
        partial.select("row", inline("rare"))
        .join(lexicon.vocabulary.hint("merge"), "word", "left")
        .select(
            "row",
            count,
            "seed",
            when(class_id != col("seed"), correction).alias("moved"),
        )
        # The join scatters a text's words across partitions, so map-side aggregation wouldn't help.
        .repartition("row")
        .groupBy("row")
        .agg(
            collect_list("moved").alias("corrections"),
            *(expr.alias(f"rare_{name}") for name, expr in aggregations.items()),
        )
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in aggregations
    }
    return (
        partial.drop("rare")
        .join(rare_stats.hint("merge"), "row", "left")
        .withColumns(totals)
    )


def _corrected(
    classes: pa.Array, corrections: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the corrected token classes and text start offsets for each block of texts."""
    for block in blocks(classes):
        original_ids, offsets = text_bytes(classes[block].cast(pa.binary()))
        class_ids = original_ids.copy()
        starts = offsets[:-1]
        positions, new_ids = np.divmod(
            corrections[block].flatten().to_numpy(), MAX_CLASSES + 1
        )
        lengths = corrections[block].value_lengths().fill_null(0).to_numpy()
        class_ids[starts.repeat(lengths) + positions] = new_ids
        yield class_ids, starts


def _to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
