import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from reelstage.functions import text
from reelstage.functions.stop_words import ENGLISH_STOP_WORDS
from reelstage.operators import text as steps
from tests.awkward_archive import TEXTS
from tests.support import frame

TEXT_FRAGMENTS = [
    "good",
    "GOOD",
    "go",
    "od",
    "The",
    "not",
    "ok",
    "o\u212a",
    "É",
    "İ",
    ".",
    "\u00a0",
    *text.WHITE_SPACE,
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join),
    min_size=150,
    max_size=150,
)


def make_reviews_df(spark, values):
    return frame(spark, [(value,) for value in values], "review_str string")


def test_stop_words_match_spark_ml_defaults(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


@given(texts)
def test_tokenization_and_stop_word_removal_match_spark_ml(spark, values):
    df = make_reviews_df(spark, values + TEXTS[1:])
    df = Tokenizer(inputCol="review_str", outputCol="ml_words").transform(df)
    df = StopWordsRemover(inputCol="ml_words", outputCol="ml_clean").transform(df)
    for row in (
        df.transform(steps.tokenize).transform(steps.remove_stop_words).collect()
    ):
        assert (row.review_words, row.words_clean) == (row.ml_words, row.ml_clean)


@given(texts)
def test_keyword_searches_match_reference_tokenizer(spark, values):
    review_col = col("review_str")
    result_df = make_reviews_df(spark, values + TEXTS[1:]).select(
        review_col,
        text.positive_review(review_col),
        text.count_keyword_matches(
            review_col, ["Good", "OK", "é", "not", "good", "go od", "good."]
        ),
        text.preceding_tokens(review_col, "good"),
        text.has_partial_token_match(review_col, "good"),
    )
    for (
        value,
        is_positive,
        match_count,
        preceding_tokens,
        has_partial_match,
    ) in result_df.collect():
        tokens = [
            token for token in re.split(f"[{text.WHITE_SPACE}]", value.lower()) if token
        ]
        assert is_positive == ("good" in tokens)
        assert match_count == sum(
            token in ("good", "ok", "é", "good.") for token in tokens
        )
        assert preceding_tokens == [
            prev for prev, token in zip(["", *tokens], tokens) if token == "good"
        ]
        assert has_partial_match == any(
            "good" in token and token != "good" for token in tokens
        )


def test_chained_transforms_label_reviews(spark):
    cases = {
        "not good": 1,
        "Good film": 1,
        "good.": 0,
        "goodness": 0,
        "good<br />": 0,
        "": 0,
        None: 0,
    }
    labelled_df = (
        make_reviews_df(spark, cases)
        .transform(steps.tokenize)
        .transform(steps.remove_stop_words)
        .transform(steps.keyword_flag)
        .transform(steps.flag_to_int)
    )
    assert dict(labelled_df.select("review_str", "positive_review").collect()) == cases


@pytest.mark.parametrize("keywords", [["very"], [""], []])
def test_stop_words_and_empty_keywords_never_match(spark, keywords):
    flags_df = make_reviews_df(spark, ["very  good"]).select(
        text.has_keyword(col("review_str"), keywords)
    )
    assert flags_df.first()[0] is False


def test_keyword_at_the_end_of_a_very_long_review(spark):
    long_review_df = make_reviews_df(spark, ["word " * 200_000 + "good"])
    assert (
        long_review_df.select(text.positive_review(col("review_str"))).first()[0] == 1
    )
