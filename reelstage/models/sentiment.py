"""Sentiment classifier trained on human-labelled reviews, replacing the keyword rule."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    replace,
    when,
)

from reelstage.functions import text
from reelstage.functions.values import time_literal
from reelstage.models.outcome import TEST_START, ModelResult
from reelstage.plans.reviews import get_latest_reviews
from reelstage.quality.keywords import get_unanimous_labels
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure, scratch_path

_NUM_FEATURES = 2**16
_EXAMPLES_PER_TASK = 25_000
_NEGATIONS = ("not", "n't", "never")


def train_sentiment(train_df: DataFrame, row_count: int) -> LogisticRegressionModel:
    """Fit a logistic regression on binary bag-of-words features of ``row_count`` labelled rows.

    Feature hashing keeps the model size independent of the vocabulary. Most words carry no
    sentiment, so an L1 penalty zeroes their weights. The penalty shrinks as the training set grows.
    """
    regression = LogisticRegression(
        regParam=0.7 / row_count**0.5,
        elasticNetParam=1.0,
        maxIter=25,
        tol=1e-4,
        family="binomial",
    )
    # Each task sends a full gradient per iteration, so it needs enough rows to justify that cost.
    num_partitions = max(row_count // _EXAMPLES_PER_TASK, 4)
    return regression.fit(
        _with_features(train_df, _NUM_FEATURES).coalesce(num_partitions)
    )


def score_reviews(model_path: str, reviews: DataFrame) -> DataFrame:
    """Score a batch of reviews with a saved model, using only the review text.

    Adds the ``probability`` that a review is positive and the ``predicted`` label.
    """
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_with_features(reviews, model.numFeatures))
    positive_probability = vector_to_array("probability")[1].alias("probability")
    return scored.select(*reviews.columns, positive_probability).withColumn(
        "predicted", text.bool_to_int(col("probability") >= 0.5)
    )


def train_and_score_sentiment(
    reviews: DataFrame,
    labels: DataFrame,
    model_path: str,
    test_start: date = TEST_START,
) -> ModelResult:
    """Train and save a sentiment model, then score the latest version of every review.

    Training uses labelled reviews that arrived before ``test_start``. If there are none, no model
    is trained or saved and every probability is 0.5.
    """
    is_labelled = col("label").isNotNull()
    latest = measure(
        get_latest_reviews(reviews)
        .join(get_unanimous_labels(labels), "id_review", "left")
        .withColumn(
            "trained_on", is_labelled & (col("arrived_at") < time_literal(test_start))
        ),
        examples=count_if("trained_on"),
    )
    if latest.metrics["examples"]:
        model = train_sentiment(
            latest.frame.filter("trained_on"), latest.metrics["examples"]
        )
        model.save(model_path)
        scored = score_reviews(model_path, latest.frame)
    else:
        scored = latest.frame.withColumns(
            {"probability": lit(0.5), "predicted": lit(1)}
        )

    def holdout_accuracy(pred_col: str) -> Column:
        return avg(
            when(~col("trained_on"), (col(pred_col) == col("label")).cast("int"))
        )

    measured = measure(
        scored.drop("review_str"),
        accuracy=holdout_accuracy("predicted"),
        keyword_accuracy=holdout_accuracy("positive_review"),
        held_out=count_if(is_labelled & ~col("trained_on")),
    )
    return ModelResult(
        measured.frame.select("id_review", "trained_on", "probability", "predicted"),
        measured.metrics,
    )


def learned_review_sentiment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each current review with its predicted probability of being positive."""
    result = train_and_score_sentiment(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "review_labels"),
        model_path or scratch_path(spark, "sentiment-model"),
    )
    return result.reported("the sentiment model")


def _with_features(reviews: DataFrame, num_features: int) -> DataFrame:
    """Add hashed word features, merging each negation and the following word into one token."""
    normalized = coalesce(lower("review_str"), lit(""))
    for negation in _NEGATIONS:
        normalized = replace(normalized, lit(f"{negation} "), lit(f"{negation}~"))
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(reviews.withColumn("words", text.extract_words(normalized)))
