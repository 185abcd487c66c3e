"""Evaluation metrics, error analysis and candidate keywords for the keyword rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    lit,
    nullif,
    try_divide,
)

from reelstage.functions import text
from reelstage.operators.text import explode_for_counting
from reelstage.plans.reviews import get_latest_reviews
from reelstage.sources.datasets import read_table


def get_unanimous_labels(annotations_df: DataFrame) -> DataFrame:
    """Return the ``label`` (0 or 1) of each review on which all annotators agree."""
    valid_df = annotations_df.filter(
        col("label").isin(0, 1) & col("id_review").isNotNull()
    )
    label_ranges_df = valid_df.groupBy("id_review").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_ranges_df.filter(col("label") == col("most")).drop("most")


def evaluate_rule(reviews_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Score the rule against human labels, using the latest version of each review.

    Returns one row of metrics. Ratios with a zero denominator are null.
    """
    labelled_df = get_latest_reviews(reviews_df).join(
        get_unanimous_labels(annotations_df), "id_review"
    )
    predicted_positive = col("positive_review") == 1
    actual_positive = col("label") == 1
    true_positives = count_if(predicted_positive & actual_positive)
    return labelled_df.agg(
        true_positives.alias("true_positives"),
        count_if(predicted_positive & ~actual_positive).alias("false_positives"),
        count_if(~predicted_positive & actual_positive).alias("false_negatives"),
        count_if(~predicted_positive & ~actual_positive).alias("true_negatives"),
        try_divide(count_if(predicted_positive == actual_positive), count("*")).alias(
            "accuracy"
        ),
        try_divide(true_positives, count_if(predicted_positive)).alias(
            "precision_rate"
        ),
        try_divide(true_positives, count_if(actual_positive)).alias("recall_rate"),
    )


def keyword_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keyword rule's accuracy, precision and recall on human-labelled reviews."""
    return evaluate_rule(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "review_labels"),
    )


def find_partial_matches(
    reviews_df: DataFrame, keyword: str = text.KEYWORD
) -> DataFrame:
    """Count tokens that contain but do not equal the keyword, such as ``good.`` or ``goodness``.

    ``unflagged_rows`` counts the reviews that contain the token and that the rule labels 0.
    """
    review = col("review_str")
    matching_tokens = F.filter(
        text.split_tokens(review), lambda token: token.contains(keyword)
    )
    matches_df = (
        reviews_df.filter(text.has_partial_token_match(review, keyword))
        .select(matching_tokens.alias("tokens"))
        .withColumn("flagged", array_contains("tokens", keyword))
    )
    once_per_row = col("once_per_row")
    return (
        explode_for_counting(matches_df, "tokens", "token")
        .filter(col("token") != keyword)
        .groupBy("token")
        .agg(
            *_counts(), count_if(once_per_row & ~col("flagged")).alias("unflagged_rows")
        )
    )


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tokens the rule misses because punctuation or markup is attached to the keyword."""
    return find_partial_matches(read_table(spark, data_dir, "movie_reviews"))


def count_previous_tokens(
    reviews_df: DataFrame, keyword: str = text.KEYWORD
) -> DataFrame:
    """Count the tokens directly preceding the keyword, using null when it is the first token."""
    review = col("review_str")
    matches_df = reviews_df.filter(text.has_keyword(review, [keyword], stop_words=()))
    tokens_df = matches_df.select(
        text.preceding_tokens(review, keyword).alias("tokens")
    )
    return (
        explode_for_counting(tokens_df, "tokens", "token")
        .groupBy(nullif("token", lit("")).alias("previous_token"))
        .agg(*_counts())
    )


def keyword_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a positive label comes from a phrase such as ``not good``."""
    return count_previous_tokens(read_table(spark, data_dir, "movie_reviews"))


def count_words_by_label(reviews_df: DataFrame) -> DataFrame:
    """Count occurrences, positive reviews and other reviews per word, excluding stop words."""
    review = col("review_str")
    once_per_row = col("once_per_row")
    is_positive = col("positive")
    words_df = reviews_df.select(
        text.split_tokens(review).alias("words"),
        text.has_keyword(review, [text.KEYWORD]).alias("positive"),
    )
    return (
        explode_for_counting(words_df, "words", "word")
        .filter(text.is_content_word(col("word")))
        .groupBy("word")
        .agg(
            count_if(~once_per_row).alias("occurrences"),
            count_if(once_per_row & is_positive).alias("positive_rows"),
            count_if(once_per_row & ~is_positive).alias("other_rows"),
        )
    )


def word_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word frequencies by sentiment label to help choose better keywords."""
    return count_words_by_label(read_table(spark, data_dir, "movie_reviews"))


def _counts() -> list[Column]:
    once_per_row = col("once_per_row")
    return [
        count_if(~once_per_row).alias("occurrences"),
        count_if(once_per_row).alias("review_rows"),
    ]
