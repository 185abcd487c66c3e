"""Predict the probability that a customer buys again in the next quarter."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    to_date,
    try_divide,
    when,
)

from reelstage.analytics.inputs import customer_id_as_cid, get_dated_sales
from reelstage.functions import text
from reelstage.functions.money import line_amount
from reelstage.functions.nulls import all_not_null
from reelstage.models.outcome import TEST_START, ModelResult
from reelstage.operators.ordered import with_running_aggregates
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure

QUARTER = timedelta(days=92)


def predict_repeat_purchases(
    purchases: DataFrame,
    reviews: DataFrame,
    test_start: date = TEST_START,
    horizon: timedelta = QUARTER,
) -> ModelResult:
    """Predict each past buyer's ``probability`` of buying within ``horizon`` from ``test_start``.

    A logistic regression is trained on customer snapshots from one horizon earlier, labelled by
    whether the customer then bought. Data from ``test_start`` on is used only for evaluation.
    """
    is_train = col("as_of") < test_start
    bought = col("bought")
    snapshots = measure(
        _build_customer_snapshots(
            purchases, reviews, [test_start - horizon, test_start], horizon
        ),
        returned=count_if(is_train & bought),
        stayed_away=count_if(is_train & ~bought),
    )
    if all(snapshots.metrics.values()):
        train_df = snapshots.frame.filter(is_train).select(
            array_to_vector(array(*_feature_columns())).alias("features"),
            bought.cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=0.02, maxIter=30, tol=1e-5, family="binomial"
        ).fit(train_df)
        terms = (
            feature * float(weight)
            for feature, weight in zip(_feature_columns(), model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # Fitting requires both classes in the training data, so fall back to a recency heuristic.
        probability = 1 / (1 + col("recency_days") / horizon.days)
    predictions = snapshots.frame.filter(~is_train).select(
        "customer_id", "recency_days", probability.alias("probability"), bought
    )
    return ModelResult(predictions.drop("bought"), _compute_auc(predictions))


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repeat-purchase probability for Q4 2021, as of its first day."""
    result = predict_repeat_purchases(
        read_table(spark, data_dir, "user_purchase"),
        read_table(spark, data_dir, "movie_reviews"),
    )
    return result.reported("the repeat-purchase model")


def _build_customer_snapshots(
    purchases: DataFrame,
    reviews: DataFrame,
    snapshot_dates: list[date],
    horizon: timedelta,
) -> DataFrame:
    """Build point-in-time features and the ``bought`` label per customer and ``as_of`` date."""
    day, as_of = col("day"), col("as_of")
    is_historical = day < as_of
    exploded_dates = explode(lit(snapshot_dates))
    daily_spend = (
        get_dated_sales(purchases)
        .groupBy("customer_id", day)
        .agg(F.sum(line_amount()).alias("amount"))
    )
    purchase_features = (
        daily_spend.withColumn("as_of", exploded_dates)
        .groupBy("customer_id", as_of)
        .agg(
            F.min(when(is_historical, datediff(as_of, day))).alias("recency_days"),
            F.max(when(is_historical, datediff(as_of, day))).alias("tenure_days"),
            count_if(is_historical).alias("purchase_days"),
            count_if(is_historical & (datediff(as_of, day) <= horizon.days)).alias(
                "recent_days"
            ),
            F.sum(when(is_historical, col("amount"))).cast("double").alias("spend"),
            bool_or(~is_historical & (datediff(day, as_of) < horizon.days)).alias(
                "bought"
            ),
        )
        .filter(all_not_null("recency_days"))
    )
    review_sentiment = reviews.select(
        "cid",
        to_date("arrived_at").alias("day"),
        text.positive_review(col("review_str")).alias("positive"),
    )
    review_features = (
        review_sentiment.withColumn("as_of", exploded_dates)
        .filter(is_historical)
        .groupBy("cid", as_of)
        .agg(count("*").alias("reviews"), F.sum("positive").alias("positive_reviews"))
    )
    return (
        purchase_features.select("*", customer_id_as_cid())
        .join(review_features, ["cid", "as_of"], "left")
        .fillna(0)
    )


def _feature_columns() -> list[Column]:
    numeric_cols = [
        "recency_days",
        "tenure_days",
        "purchase_days",
        "recent_days",
        "spend",
        "reviews",
    ]
    smoothed_positive_rate = (col("positive_reviews") + 1) / (col("reviews") + 2)
    return [
        *(log1p(greatest(name, lit(0))) for name in numeric_cols),
        smoothed_positive_rate,
    ]


def _compute_auc(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the exact ROC AUC for the model and for a recency-only baseline."""
    scores = predictions.select(
        "bought", col("probability").alias("auc"), -col("recency_days").cast("double")
    ).toDF("bought", "auc", "recency_auc")
    label_counts = (
        scores.unpivot(["bought"], ["auc", "recency_auc"], "ranking", "score")
        .groupBy("ranking", "score")
        .agg(count_if("bought").alias("yes"), count_if(~col("bought")).alias("no"))
    )
    cumulative_counts = with_running_aggregates(
        label_counts, ["ranking"], ["score"], sum_before={"no_below": col("no")}
    )
    u_statistic = F.sum(col("yes") * (col("no_below") + col("no") / 2))
    auc_df = cumulative_counts.groupBy("ranking").agg(
        try_divide(u_statistic, F.sum("yes").cast("double") * F.sum("no"))
    )
    return dict(auc_df.collect())
