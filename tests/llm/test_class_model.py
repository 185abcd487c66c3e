import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelstage.llm import word_classes
from reelstage.llm.class_model import (
    document_scores,
    fit_and_score,
    fit_class_model,
    score_texts,
)
from reelstage.llm.word_classes import (
    compute_class_gains,
    exchange_clustering,
    pack_contexts,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    words,
)

WORD_CLASSES = [
    ["the", "a", "That"],
    ["cat", "dog", "Ému", "fox"],
    ["runs", "sleeps", "hides"],
]


def random_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choice(word_class) for word_class in WORD_CLASSES * rng.randint(1, 3)
        )
        for _ in range(count)
    ]


# A rare noun and a rare verb that share a suffix, appearing separately and as a bigram.
RARE_SENTENCES = ["the duckling runs", "a cat swing", "the duckling swing"]
TRAINING_SENTENCES = random_sentences(1, 200) + RARE_SENTENCES
# Only the ten frequent words get their own clustering units.
SMALL_MODEL_PARAMS = {"classes": 3, "units": 20}


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        documents(spark, TRAINING_SENTENCES), **SMALL_MODEL_PARAMS, sent_words=4
    )


@pytest.fixture(scope="module")
def learned(model):
    return dict(model.lexicon.vocabulary.select("word", "class").collect())


def test_exchange_clustering_recovers_true_classes():
    true_classes = np.array([0, 1, 1, 1, 2, 2, 2, 3, 3, 3])
    bigrams = 10.0 * (true_classes[None, :] == (true_classes[:, None] + 1) % 4)
    bigrams[0] *= 3
    bigrams[:, 0] *= 3
    assignments = exchange_clustering(bigrams, 3)
    assert len(set(zip(true_classes, assignments))) == len(set(assignments)) == 4


def test_rare_words_with_same_suffix_get_different_classes(model, learned):
    assert len(set(model.lexicon.seed.of(pa.array(["duckling", "swing"])))) == 1
    assert learned["duckling"] == learned["cat"] != learned["runs"] == learned["swing"]


def test_class_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(1)
    counts = np.array(
        [rng.multinomial(n, [0.25] * 4, 2).ravel() for n in [1, 1, 2, 5, 40, 900, 7]]
    )
    assignments = np.array([1, 2, 1, 2, 1, 2, 3])

    def log_likelihood(word: int, target_class: int) -> float:
        membership = np.eye(4)[
            np.where(np.arange(len(assignments)) == word, target_class, assignments)
        ]
        context_counts = counts.T @ membership
        class_sizes = counts.sum(axis=1) / 2 @ membership
        return sum(
            n * math.log(n / class_sizes[class_id])
            for (_, class_id), n in np.ndenumerate(context_counts)
            if n
        )

    contexts = pack_contexts(*np.nonzero(counts), counts[counts > 0])
    gains = compute_class_gains(
        contexts, assignments, counts.T @ np.eye(4)[assignments]
    )
    for (word, target_class), gain in np.ndenumerate(gains):
        expected_delta = log_likelihood(word, target_class) - log_likelihood(
            word, assignments[word]
        )
        assert gain - gains[word, assignments[word]] == pytest.approx(
            expected_delta, abs=1e-9
        )


def test_clustering_is_independent_of_partitioning_and_batch_size(
    spark, model, monkeypatch
):
    monkeypatch.setattr(word_classes, "_TASKS_PER_GROUP", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts_df = documents(session, TRAINING_SENTENCES).repartition(5).select("text")
    reclustered_df = word_classes.cluster_words(
        texts_df, model.lexicon.seed, 2, math.log(3)
    )
    assert sorted(reclustered_df.collect()) == sorted(
        model.lexicon.vocabulary.collect()
    )


def test_scores_match_reference_counts_and_beat_unigram_baseline(spark, model):
    held_out = random_sentences(2, 50)
    texts = [
        *held_out,
        *(" ".join(reversed(text.split())) for text in held_out),
        "the\tyak ÉMU",
        None,
    ]
    scores = collect_by_id(score_texts(documents(spark, texts), model))
    counts = Counter(
        token for text in TRAINING_SENTENCES for token in [*words(text), "end"]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in enumerate(texts):
        tokens = [*words(text), "end"]
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert scores[doc_id][1:4] == (
            len(tokens),
            sum(t in counts for t in tokens),
            pytest.approx(unigram_score),
        )
    assert model.tokens == counts.total()
    assert all(
        scores[n].score > scores[n].base_score > scores[n + 50].score for n in range(50)
    )


def test_probabilities_sum_to_one(spark, model):
    assert np.allclose((10**model.log_transitions).sum(axis=1), 1)
    vocabulary = model.lexicon.vocabulary.toArrow()
    seen_mass = np.bincount(
        vocabulary["class"].to_numpy(), vocabulary["n"].to_numpy() - 0.75, 4
    )
    unseen_mass = 10**model.lexicon.log_unseen_mass
    assert np.allclose(((seen_mass + unseen_mass) / 10**model.log_class_sizes)[1:], 1)


def test_joined_and_broadcast_counts_give_the_same_scores(spark, model):
    docs_df = documents(
        spark, [*TRAINING_SENTENCES, *random_sentences(3, 20), "unseen words"]
    )
    _, broadcast_scores_df = fit_and_score(
        docs_df, col("doc_id") < len(TRAINING_SENTENCES), **SMALL_MODEL_PARAMS
    )
    joined_scores, broadcast_scores = (
        [row.score for row in sorted(scores_df.collect())]
        for scores_df in (score_texts(docs_df, model), broadcast_scores_df)
    )
    assert joined_scores == pytest.approx(broadcast_scores)


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows(spark, training):
    model = fit_class_model(
        make_edge_case_documents(spark, training), classes=2, units=8
    )
    scores = score_texts(make_edge_case_documents(spark), model).collect()
    assert sorted(row.n_tokens for row in scores) == [1, 1, 1, 2, 2, 3, 60_001]
    assert all(math.isfinite(row.score) and row.score < 0 for row in scores)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_scores_match_reference_class_bigram_model(spark, model, learned):
    def get_class(word: bytes) -> int:
        return (
            learned.get(word.decode())
            or model.lexicon.seed.of(pa.array([word.decode()]))[0]
        )

    def get_transitions(text):
        classes = [0, *map(get_class, words(text)), 0]
        return zip(classes, classes[1:], [*words(text), None])

    word_counts = Counter(word for text in TRAINING_SENTENCES for word in words(text))
    bigram_counts = Counter(
        (prev_class, class_id)
        for text in TRAINING_SENTENCES
        for prev_class, class_id, _ in get_transitions(text)
    )
    class_sizes = Counter(class_id for _, class_id in bigram_counts.elements())
    type_counts = Counter(map(get_class, word_counts))

    def probability(prev_class: int, class_id: int, word: bytes | None) -> float:
        prior_weight = 1 + sum(
            from_class == prev_class for from_class, _ in bigram_counts
        )
        prior = (class_sizes[class_id] + 1) / (class_sizes.total() + 4)
        transition_prob = (
            bigram_counts[prev_class, class_id] + prior_weight * prior
        ) / (class_sizes[prev_class] + prior_weight)
        emission_mass = (
            word_counts[word] - 0.75
            if word_counts[word]
            else 0.75 * type_counts[class_id] + 1
        )
        return transition_prob * (
            emission_mass / (class_sizes[class_id] + 1) if word else 1
        )

    texts = [
        *random_sentences(5, 10),
        "runs the yak cat",
        "",
        *RARE_SENTENCES,
        "swing sibling duckling",
    ]
    scores = collect_by_id(score_texts(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        expected = sum(
            math.log10(probability(*transition)) for transition in get_transitions(text)
        )
        assert scores[doc_id].score == pytest.approx(expected)


def test_report_uses_80_20_split_and_beats_unigram_baseline_on_holdout(spark, archive):
    scores = document_scores(spark, archive).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in scores
    )
    train_tokens = sum(row.n_tokens for row in scores if not row.held_out)
    assert {row.train_tokens for row in scores} == {train_tokens}
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
