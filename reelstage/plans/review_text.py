"""Intermediate results of each review labeling step, computed over the full review feed.

Use these to debug how a review got its label. Token arrays are output as space-separated strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, posexplode

from reelstage.functions import text
from reelstage.operators import text as steps
from reelstage.plans.reviews import label_reviews
from reelstage.sources.datasets import read_table

POSITIVE_KEYWORDS = ("good", "great", "superb", "very")


def review_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercase tokens and token count."""
    return _read_tokenized_reviews(spark, data_dir).select(
        "id_review",
        _count_words("review_words").alias("token_count"),
        _join_words("review_words"),
    )


def review_stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens after stop word removal, with kept and removed counts."""
    cleaned = _read_tokenized_reviews(spark, data_dir).transform(
        steps.remove_stop_words
    )
    return cleaned.select(
        "id_review",
        _count_words("words_clean").alias("kept_count"),
        (_count_words("review_words") - _count_words("words_clean")).alias(
            "removed_count"
        ),
        _join_words("words_clean"),
    )


def flag_keywords(reviews: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count and flag exact token matches against ``keywords``. Stop words never match."""
    match_count = col("keyword_hits")
    with_counts = reviews.withColumn(
        "keyword_hits", text.count_keyword_matches(col("review_str"), keywords)
    )
    return with_counts.select(
        "cid",
        "id_review",
        match_count,
        (match_count > 0).alias("has_keyword"),
        text.bool_to_int(match_count > 0).alias("positive_review"),
    )


def review_keyword_flags(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = POSITIVE_KEYWORDS
) -> DataFrame:
    """Label every review using a list of keywords instead of the single default keyword."""
    return flag_keywords(read_table(spark, data_dir, "movie_reviews"), keywords)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reviews into one row per token, with its zero-based position."""
    tokens = posexplode("review_words").alias("position", "token")
    return _read_tokenized_reviews(spark, data_dir).select("id_review", tokens)


def review_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and return one row per token, with its position in the filtered array."""
    cleaned = _read_tokenized_reviews(spark, data_dir).transform(
        steps.remove_stop_words
    )
    return cleaned.select(
        "id_review", posexplode("words_clean").alias("position", "token")
    )


def review_keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews that contain the keyword after stop word removal; null if text is missing."""
    flagged = (
        _read_tokenized_reviews(spark, data_dir)
        .transform(steps.remove_stop_words)
        .transform(steps.keyword_flag)
    )
    return flagged.select("cid", "id_review", "positive_review")


def review_flag_as_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword flag as 1 or 0, defaulting to 0 for reviews without text."""
    return steps.flag_to_int(review_keyword_flag(spark, data_dir))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labels that the review job stages, directly from the archived feed."""
    return label_reviews(read_table(spark, data_dir, "movie_reviews"))


def _read_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.tokenize(read_table(spark, data_dir, "movie_reviews"))


def _count_words(col_name: str) -> Column:
    return array_size(col_name)


def _join_words(col_name: str) -> Column:
    return array_join(col_name, " ").alias(col_name)
