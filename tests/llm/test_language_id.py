import random

import numpy as np
import pytest

from reelstage.llm import language_id
from reelstage.llm.corpus import read_corpus_table
from reelstage.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import frame

# Synthetic languages with overlapping alphabets.
LETTERS = {"aa": "aeioklmn", "bb": "aeiorstu", "cc": "aeéèçxyz"}
LABELLED_SCHEMA = "lang string, text string"


def random_samples(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, random_text(rng, rng.randint(4, 40), LETTERS[lang]))
        for lang in list(LETTERS) * count
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("dd", None), ("dd", "123")]
    rows = random_samples(1, 100) + invalid_rows + [("aa", "lemon melon")] * 100
    return fit_language_model(
        frame(spark, rows, LABELLED_SCHEMA), sample_per_language=50, landmarks=45
    )


def test_held_out_accuracy(spark, model):
    predictions = identify_languages(
        frame(spark, random_samples(2, 100), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == tuple(LETTERS)
    assert sum(row.lang == row.lang_pred for row in predictions) >= 297
    assert all(0 <= row.score <= 1 for row in predictions)


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        "lemon mile koala name",
        "это совсем другой язык и здесь его никто не знает",
        "1 + 2",
        None,
    ]
    assert [
        row.doc_id
        for row in filter_by_language(documents(spark, texts), model).collect()
    ] == [0]


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(make_edge_case_documents(spark), model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and {
        row.found for row in predictions
    } == {"found"}
    assert {(r.doc_id, r.score) for r in predictions if r.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
    }
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_handles_empty_training_set(spark):
    model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, ["words", "1"])
    assert {row[2:] for row in identify_languages(docs_df, model).collect()} == {
        ("und", 0)
    }
    assert filter_by_language(docs_df, model).count() == 1


def test_held_out_accuracy_on_corpus(spark, archive):
    labels = collect_by_id(
        read_corpus_table(spark, archive, "documents").select("doc_id", "lang")
    )
    held_out = (
        language_id.language_predictions(spark, archive).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == labels[row.doc_id].lang for row in held_out
    ) > 0.97 * len(held_out)


def test_empty_and_duplicate_rows_do_not_skew_training_sample(spark):
    train_df = frame(spark, random_samples(1, 20), LABELLED_SCHEMA)
    filler_df = spark.range(300_000).selectExpr("'bb'", "IF(id % 2 = 0, '', 'rest')")
    model = fit_language_model(
        train_df.union(filler_df), sample_per_language=50, landmarks=45
    )
    predictions_df = identify_languages(
        frame(spark, random_samples(2, 30), LABELLED_SCHEMA), model
    )
    assert predictions_df.filter("lang = lang_pred").count() >= 88


def test_filter_drops_unknown_and_unselected_languages(spark, archive):
    docs_df = read_corpus_table(spark, archive, "documents").filter(
        "length(text) > 200"
    )
    totals = dict(docs_df.groupBy("lang").count().collect())
    en_fr_model = fit_language_model(docs_df.filter("lang IN ('en', 'fr')"))
    for selected in (["en", "fr"], ["fr"]):
        counts = dict(
            filter_by_language(docs_df, en_fr_model, selected)
            .groupBy("lang")
            .count()
            .collect()
        )
        assert all(
            abs(counts.get(lang, 0) / totals[lang] - (lang in selected)) < 0.05
            for lang in totals
        ), counts
    with pytest.raises(ValueError, match="taught the model de"):
        filter_by_language(docs_df, en_fr_model, ["de"])
    assert fit_language_model(docs_df.drop("lang")).languages == ()


def test_predictions_match_dense_kernel_ridge_regression(spark):
    """The kernel approximation is exact when every training text is a landmark."""

    def extract_ngrams(text: str) -> set[int]:
        padded = f" {text} "
        hashes = set(language_id._extract_features(text))
        ngrams = {
            padded[k : k + n] for n in range(1, 5) for k in range(len(padded) - n + 1)
        }
        assert 0.95 * len(ngrams) <= len(hashes) <= len(ngrams)
        return hashes

    def compute_kernel(rows):
        pairs = (
            (extract_ngrams(a), extract_ngrams(b))
            for _, a in rows
            for _, b in train_rows
        )
        similarities = [len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in pairs]
        return np.reshape(similarities, (len(rows), -1))

    train_rows = random_samples(3, 8)
    test_rows = random_samples(4, 8)
    targets = np.array(
        [[lang == name for name in LETTERS] for lang, _ in train_rows], float
    )
    dual_coef = np.linalg.solve(
        compute_kernel(train_rows) + 0.01 * np.eye(len(train_rows)), targets
    )
    expected_scores = (compute_kernel(test_rows) @ dual_coef).clip(min=0)
    model = fit_language_model(frame(spark, train_rows, LABELLED_SCHEMA))
    predictions = collect_by_id(
        identify_languages(documents(spark, [text for _, text in test_rows]), model)
    )
    for doc_id, scores in enumerate(expected_scores):
        assert predictions[doc_id].lang_pred == list(LETTERS)[scores.argmax()]
        assert predictions[doc_id].score == pytest.approx(
            scores.max() / scores.sum(), abs=1e-4
        )
