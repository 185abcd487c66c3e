"""Evaluate models on held-out data, recomputing every quality metric in plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from reelstage import schemas
from reelstage.analytics.inputs import get_dated_sales
from reelstage.models import (
    recommendations,
    repeat_purchases,
    segments,
    sentiment,
    topics,
)
from reelstage.plans.reviews import get_latest_reviews
from reelstage.quality.keywords import get_unanimous_labels
from reelstage.sources.datasets import read_table
from tests.support import to_multiset, frame

START = datetime(2021, 10, 1)
BEFORE_START = "'2021-10-01'"


@pytest.fixture
def reviews(spark, archive):
    return read_table(spark, archive, "movie_reviews")


@pytest.fixture
def purchases(spark, archive):
    return read_table(spark, archive, "user_purchase")


def test_sentiment_model_outperforms_keyword_baseline(
    spark, archive, reviews, tmp_path
):
    labels_df = read_table(spark, archive, "review_labels")
    result = sentiment.train_and_score_sentiment(
        reviews, labels_df, str(tmp_path / "model")
    )
    latest_df = get_latest_reviews(reviews).join(
        get_unanimous_labels(labels_df), "id_review", "left"
    )
    pdf = latest_df.join(result.predictions, "id_review", "full").toPandas()
    assert pdf.probability.between(0, 1).all() and len(pdf) == latest_df.count()
    assert (pdf.trained_on == (pdf.label.notna() & (pdf.arrived_at < START))).all()
    holdout_pdf = pdf[pdf.label.notna() & ~pdf.trained_on]
    model_accuracy, keyword_accuracy = (
        (holdout_pdf[column] == holdout_pdf.label).mean()
        for column in ("predicted", "positive_review")
    )
    assert model_accuracy >= keyword_accuracy + 0.05
    assert (
        result.quality["accuracy"],
        result.quality["keyword_accuracy"],
    ) == pytest.approx((model_accuracy, keyword_accuracy))

    rescored_df = sentiment.score_reviews(
        str(tmp_path / "model"), latest_df.select("id_review", "review_str")
    )
    assert to_multiset(rescored_df.drop("review_str")) == to_multiset(
        result.predictions.drop("trained_on")
    )

    train_labels_df = labels_df.join(
        latest_df.where(f"arrived_at < {BEFORE_START}"), "id_review", "semi"
    )
    no_leakage_df = sentiment.train_and_score_sentiment(
        reviews, train_labels_df, str(tmp_path / "blind")
    ).predictions
    assert dict(no_leakage_df["id_review", "probability"].collect()) == pytest.approx(
        dict(zip(pdf.id_review, pdf.probability)), abs=1e-6
    )


def test_segments_form_compact_clusters(purchases):
    pdf = (
        segments.segment_customers(purchases)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    sales_pdf = get_dated_sales(purchases).toPandas()
    days = sales_pdf.groupby("customer_id").day
    assert list(pdf.recency_days) == [
        (sales_pdf.day.max() - day).days for day in days.max()
    ]
    assert list(pdf.purchase_days) == list(days.nunique())

    features = np.log1p(
        pdf[["recency_days", "purchase_days", "spend"]]
        .astype(float)
        .clip(lower=0)
        .values
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[np.arange(len(pdf)), pdf.segment].sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("data", ["archive", "awkward"])
def test_recommendations(request, spark, strained, data):
    session = spark if data == "archive" else strained
    purchases_df = read_table(session, request.getfixturevalue(data), "user_purchase")
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for sale in get_dated_sales(purchases_df).dropna(subset=["stock_code"]).collect():
        (train_items if sale.invoice_date < START else holdout_items)[
            sale.customer_id
        ].add(sale.stock_code)
    buyer_counts = Counter(code for codes in train_items.values() for code in codes)
    popular_items = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    result = recommendations.recommend_products(purchases_df)
    recs_by_customer = defaultdict(list)
    for row in sorted(result.predictions.collect()):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= train_items.keys()
    hits = []
    for customer_id, codes in train_items.items():
        candidates = [code for code in popular_items if code not in codes]
        recommended = {row.stock_code for row in recs_by_customer[customer_id]}
        scores = [row.score for row in recs_by_customer[customer_id]]
        assert [row.place for row in recs_by_customer[customer_id]] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            len(recommended) == len(scores)
            and recommended <= set(candidates)
            and scores == sorted(scores)[::-1]
        )
        if holdout_items[customer_id] & set(candidates):
            hits.append(
                (
                    bool(holdout_items[customer_id] & recommended),
                    bool(holdout_items[customer_id] & set(candidates[:10])),
                )
            )
    hit_rate, popularity_hit_rate = np.mean(hits, axis=0)
    assert (
        result.quality["hit_rate"],
        result.quality["popularity_hit_rate"],
    ) == pytest.approx((hit_rate, popularity_hit_rate))
    if data == "archive":
        assert hit_rate > popularity_hit_rate
        no_leakage_result = recommendations.recommend_products(
            purchases_df.where(f"invoice_date < {BEFORE_START}")
        )
        assert to_multiset(no_leakage_result.predictions) == to_multiset(
            result.predictions
        )


def test_repeat_purchases(purchases, reviews):
    result = repeat_purchases.predict_repeat_purchases(purchases, reviews)
    pdf = result.predictions.toPandas().set_index("customer_id").sort_index()
    sales_pdf = get_dated_sales(purchases).toPandas()
    last_purchase_dates = (
        sales_pdf[sales_pdf.invoice_date < START].groupby("customer_id").day.max()
    )
    assert list(pdf.recency_days) == [
        (START.date() - day).days for day in last_purchase_dates
    ]
    in_quarter = (sales_pdf.invoice_date >= START) & (
        sales_pdf.invoice_date < datetime(2022, 1, 1)
    )
    repurchased = pdf.index.isin(sales_pdf[in_quarter].customer_id)

    def compute_auc(scores):
        return (
            np.sign(
                scores.values[repurchased][:, None] - scores.values[~repurchased]
            ).mean()
            + 1
        ) / 2

    metrics = {
        "auc": compute_auc(pdf.probability),
        "recency_auc": compute_auc(-pdf.recency_days),
    }
    assert result.quality == pytest.approx(metrics)
    assert metrics["auc"] >= metrics["recency_auc"] - 0.05
    assert ((pdf.probability - repurchased) ** 2).mean() < repurchased.var()

    no_leakage_result = repeat_purchases.predict_repeat_purchases(
        purchases.where(f"invoice_date < {BEFORE_START}"),
        reviews.where(f"arrived_at < {BEFORE_START}"),
    )
    assert dict(
        no_leakage_result.predictions["customer_id", "probability"].collect()
    ) == pytest.approx(pdf.probability.to_dict(), abs=1e-6)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    true_topics = [rng.randrange(4) for _ in range(600)]
    texts = [
        "The film: "
        + " ".join(f"theme{topic}word{rng.randrange(40)}" for _ in range(10))
        for topic in true_topics
    ]
    rows = [
        (str(n), "1", text, "f", START)
        for n, text in enumerate([*texts, None, "the film"])
    ]
    actual = {
        row.id_review: row
        for row in topics.find_topics(
            frame(spark, rows, schemas.REVIEW_FEED), 8
        ).collect()
    }
    assert (
        len(actual) == 602
        and actual["600"].topic is None
        and actual["601"].topic is None
    )
    is_correct = [
        actual[str(n)].topic_words.startswith(f"theme{topic}")
        for n, topic in enumerate(true_topics)
    ]
    assert np.mean(is_correct) > 0.9


@pytest.mark.parametrize(
    "model",
    [
        sentiment.learned_review_sentiment,
        segments.customer_segments,
        repeat_purchases.repeat_purchase_prediction,
        topics.review_topics,
    ],
    ids=lambda model: model.__name__,
)
def test_models_return_one_row_per_key_on_edge_case_data(strained, awkward, model):
    result_df = model(strained, awkward)
    row_count, key_count = result_df.agg(
        count("*"), count_distinct(result_df.columns[0])
    ).first()
    assert row_count == key_count > 10
