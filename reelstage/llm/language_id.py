"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel of two texts is the number of character n-grams (lengths one to four) they share, divided
by the geometric mean of their distinct n-gram counts. With Nyström landmarks ``L``, one-vs-rest
regression solves ``(K'K + ridge * K_LL) A = K'Y``, where ``K'K`` and ``K'Y`` are accumulated per
partition. Since the kernel is a dot product of presence vectors, ``K(x, L) A`` equals the presence
vector of ``x`` times a fixed weight matrix, so a batch of texts is scored with a single sparse
matrix product.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from reelstage.llm.batches import (
    blocks,
    code_points,
    list_array,
    counts_to_offsets,
    map_text_batches,
    sorted_distinct,
)
from reelstage.llm.corpus import is_held_out, text_or_empty, read_corpus_table
from reelstage.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_FITTING_TASKS = 8
_MAX_LANGUAGES = 256
# Positive outputs that sum to less than this are weak evidence and scale the score down linearly.
_FULL_EVIDENCE = 0.2
# An n-gram is common in a language if at least this fraction of its landmarks contain it.
_COMMON_NGRAM_MIN_DOC_FREQ = 0.05
# Pseudocount of common n-grams that smooths ``fit``, so that it never rejects very short texts.
_BENEFIT = 50


class _PresenceMatrix(NamedTuple):
    """Sparse binary n-gram matrix with one L2-normalised row per text."""

    features: np.ndarray
    bounds: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        return np.diff(self.bounds) ** -0.5

    def times(self, matrix: np.ndarray) -> np.ndarray:
        row_bounds = zip(self.bounds, self.bounds[1:])
        sums = [
            np.ones(end - start, np.float32)
            @ matrix.take(self.features[start:end], axis=0)
            for start, end in row_bounds
        ]
        return np.reshape(sums, (-1, matrix.shape[1])) * self.scales[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one weight per hashed n-gram and language (1 MiB per language).

    ``usual`` is a mask of each language's common n-grams. ``usual_shares`` is the expected fraction
    of common n-grams in a text of that language.
    """

    languages: tuple[str, ...] = ()
    weights: np.ndarray | None = None
    usual: np.ndarray | None = None
    usual_shares: np.ndarray | None = None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``fit`` for a non-null text column.

        ``score`` is relative to the trained languages only. ``fit`` is near 1 if the text really is
        in the predicted language, and drops as more of its n-grams are uncommon in that language.
        """
        return map_text_batches(
            self._predict_block, text, "lang_pred string, score double, fit double"
        )

    def _predict_block(self, texts: pa.Array) -> pa.Array:
        labels, (scores, fits) = np.full(len(texts), len(self.languages)), np.zeros(
            (2, len(texts))
        )
        if self.languages:
            presence = _build_presence_matrix(texts.to_pylist())
            outputs = presence.times(self.weights)
            ngram_counts = np.diff(presence.bounds)
            clipped = outputs.clip(min=0)
            top_labels = outputs.argmax(axis=1)
            confidence = clipped.max(axis=1) / clipped.sum(axis=1).clip(
                min=_FULL_EVIDENCE
            )
            is_common = self.usual[top_labels.repeat(ngram_counts), presence.features]
            n_common = np.add.reduceat(is_common, presence.bounds[:-1], dtype=np.int32)
            fits = (n_common + _BENEFIT) / (
                ngram_counts * self.usual_shares[top_labels] + _BENEFIT
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels = np.where(has_letter, top_labels, labels)
            scores = confidence * has_letter
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        columns = [predicted_languages, scores.round(6), fits]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "fit"])


def fit_language_model(
    labelled_docs: DataFrame,
    sample_per_language: int = 1000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``sample_per_language`` distinct, untruncated texts per ``lang``.

    Texts are sampled by hash, and the ``landmarks`` are drawn evenly across languages. Rows with a
    null language or no letters are skipped. Returns an empty model if no rows remain or the
    ``lang`` column is missing. Raises ``ValueError`` for more than 256 languages.
    """
    if "lang" not in labelled_docs.columns:
        return LanguageModel()
    sample = _sample_per_language(labelled_docs, sample_per_language)
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel()

    landmark_docs = sample.orderBy("rank", "lang").limit(max(landmarks, len(languages)))
    features = map_text_batches(_extract_feature_lists, col("text"), "array<int>")
    feature_lists, landmark_langs = (
        column.combine_chunks()
        for column in landmark_docs.select(features, "lang").toArrow()
    )
    basis = _PresenceMatrix(
        feature_lists.flatten().to_numpy(),
        counts_to_offsets(pc.list_value_length(feature_lists).to_numpy()),
    )
    n_landmarks = len(basis.scales)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = _LandmarkKernel(basis)
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for row_slice in blocks(batch["text"]):
                kernel_matrix = kernel.of(
                    _build_presence_matrix(batch["text"][row_slice].to_pylist())
                )
                labels = pc.index_in(
                    batch["lang"][row_slice], pa.array(languages)
                ).to_numpy()
                sums += kernel_matrix.T @ np.hstack(
                    [kernel_matrix, np.eye(len(languages))[labels]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums).reshape(n_landmarks, -1) for row in partial_sums)
    penalty = ridge * _LandmarkKernel(basis).of(basis) + 1e-8 * np.eye(n_landmarks)
    dual_coefs = (
        np.linalg.solve(sums[:, :n_landmarks] + penalty, sums[:, n_landmarks:])
        * basis.scales[:, None]
    )

    ngram_counts = np.diff(basis.bounds)
    weights = [
        np.bincount(basis.features, coefs.repeat(ngram_counts), 1 << _FEATURE_BITS)
        for coefs in dual_coefs.T
    ]
    common_ngram_stats = _find_common_ngrams(
        basis, pc.index_in(landmark_langs, pa.array(languages)).to_numpy()
    )
    return LanguageModel(
        languages, np.stack(weights, axis=1).astype(np.float32), *common_ngram_stats
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text`` only.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if the model
    is empty. Ties are broken alphabetically. Returns one row per input row, including duplicates.
    Existing ``lang_pred`` and ``score`` columns are replaced, and other columns pass through.
    """
    predictions = _with_predictions(docs.drop("lang_pred", "score"), model)
    return predictions.select("document.*", "found.lang_pred", "found.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
    min_fit: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows whose text is in ``languages`` (default: all trained languages).

    Drops texts that have no letters, are ambiguous (below ``min_score``) or are in a language the
    model was not trained on (below ``min_fit``). An empty model cannot classify, so it only drops
    texts with no letters. Raises ``ValueError`` if a requested language is not in the model.
    """
    target_languages = model.languages if languages is None else languages
    if unsupported := sorted(set(target_languages) - set(model.languages)):
        raise ValueError(
            f"No labelled text has taught the model {', '.join(unsupported)}."
        )
    if not model.languages:
        return docs.filter(text_or_empty("text").rlike(r"\p{L}"))
    prediction = col("found")
    is_confident = (prediction.score >= min_score) & (prediction.fit >= min_fit)
    scored_docs = _with_predictions(docs, model)
    return scored_docs.filter(
        prediction.lang_pred.isin(*target_languages) & is_confident
    ).select("document.*")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third of them from training."""
    docs = read_corpus_table(spark, sf_dir, "documents").withColumn(
        "held_out", is_held_out(3)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


class _LandmarkKernel:
    """Kernel between texts and landmarks, computed using the landmark presence matrix."""

    def __init__(self, landmarks: _PresenceMatrix):
        vocabulary, row_indices = np.unique(landmarks.features, return_inverse=True)
        self._scales = landmarks.scales
        self._rows = np.full(1 << _FEATURE_BITS, len(vocabulary))
        self._rows[vocabulary] = np.arange(len(vocabulary))
        self._matrix = np.zeros((len(vocabulary) + 1, len(self._scales)), np.uint8)
        self._matrix[
            row_indices, np.arange(len(self._scales)).repeat(np.diff(landmarks.bounds))
        ] = 1

    def of(self, texts: _PresenceMatrix) -> np.ndarray:
        return (
            _PresenceMatrix(self._rows[texts.features], texts.bounds).times(
                self._matrix
            )
            * self._scales
        )


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    prediction = model.predict(text_or_empty("text")).alias("found")
    return docs.select(struct("*").alias("document"), prediction)


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the distinct texts with the lowest hashes per ``lang``, along with their ``rank``.

    Texts are downsampled before the shuffle, based on the approximate distinct count of valid texts
    in each language.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & text_or_empty("text").rlike(r"\p{L}")
    )
    texts = valid_docs.select(col("lang").cast("string"), "text")
    distinct_counts = texts.groupBy("lang").agg(approx_count_distinct("text", 0.05))
    if len(count_rows := distinct_counts.take(_MAX_LANGUAGES + 1)) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {_MAX_LANGUAGES} values; is it the right one?"
        )
    count_by_lang = create_map(*(lit(value) for row in count_rows for value in row))
    hash_fraction = pmod(xxhash64("text"), lit(2**40)) / 2**40
    downsampled = texts.filter(
        hash_fraction * count_by_lang.cast("map<string,long>")[col("lang")]
        < 1.4 * sample_size
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(hash_fraction, "text"))
    return materialize(
        downsampled.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
    )


def _find_common_ngrams(
    landmarks: _PresenceMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's mask of common n-grams and their expected fraction in a text.

    The fraction is a leave-one-out estimate over the landmarks, so it generalises to unseen texts.
    """
    feature_labels = labels.repeat(np.diff(landmarks.bounds))
    common_masks, common_fractions = [], []
    for label, n_landmarks in enumerate(np.bincount(labels)):
        doc_freqs = np.bincount(
            landmarks.features[feature_labels == label], minlength=1 << _FEATURE_BITS
        )
        min_doc_freq = max(round(n_landmarks * _COMMON_NGRAM_MIN_DOC_FREQ), 1)
        common_masks.append(doc_freqs >= min_doc_freq)
        common_fractions.append(
            doc_freqs[doc_freqs > min_doc_freq].sum() / doc_freqs.sum()
        )
    return np.array(common_masks), np.array(common_fractions)


def _build_presence_matrix(texts: list[str]) -> _PresenceMatrix:
    rows = [_extract_features(text) for text in texts]
    return _PresenceMatrix(
        np.concatenate([np.empty(0, np.int32), *rows]),
        counts_to_offsets([*map(len, rows)]),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    presence = _build_presence_matrix(texts.to_pylist())
    return list_array(np.diff(presence.bounds), presence.features)


def _extract_features(text: str) -> np.ndarray:
    """Return the distinct hashed character n-grams of the lowercased, space-padded text."""
    codepoints = code_points(f" {text.lower()} ")
    ngram_hashes = [(codepoints + np.uint32(1)) * np.uint32(0x9E3779B1)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefixes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            (prefixes ^ (prefixes >> 15) ^ codepoints[length:]) * np.uint32(0x85EBCA6B)
        )
    return sorted_distinct(
        (np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)).view(np.int32)
    )
