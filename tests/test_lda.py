"""Compare blockwise LDA with Spark ML's LDA, which runs inference one document at a time."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from reelstage import schemas
from reelstage.models import lda, topics
from tests.support import frame

WORDS = 17000
TOPICS = 5
PASSES = 4
PRIOR = 0.5
SEED = 7


def test_topics_and_distributions_match_spark_ml_for_same_seed(spark):
    rng = random.Random(3)
    docs = [
        Counter(n % 3 * 30 + rng.randrange(40) for _ in range(rng.randrange(50)))
        for n in range(900)
    ]
    doc_exceeding_block_size = Counter(range(WORDS))
    vectors = [
        Vectors.sparse(WORDS, dict(doc))
        for doc in [*docs, doc_exceeding_block_size, {}]
    ]
    rdd = spark.sparkContext.parallelize(list(enumerate(vectors)), 3)
    counts_df = spark.createDataFrame(rdd, ["id", "features"])
    reference_model = LDA(
        k=TOPICS,
        seed=SEED,
        maxIter=PASSES,
        subsamplingRate=1.0,
        learningOffset=1.0,
        topicConcentration=PRIOR,
        optimizeDocConcentration=False,
    ).fit(counts_df)

    weights = lda.fit_topic_word_weights(counts_df, WORDS, TOPICS, PASSES, PRIOR, SEED)
    np.testing.assert_allclose(
        weights, reference_model.topicsMatrix().toArray().T, rtol=1e-7
    )
    actual = dict(lda.infer_topic_distributions(counts_df, "id", weights).collect())
    expected = dict(
        reference_model.transform(counts_df)["id", "topicDistribution"].collect()
    )
    assert actual.keys() == expected.keys()
    for doc_id, distribution in expected.items():
        assert actual[doc_id] == pytest.approx(list(distribution), rel=1e-7)


def test_find_topics_uses_blockwise_inference(spark, monkeypatch):
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("Reviews were settled one at a time.")
    )
    arrived_at = datetime(2021, 10, 1)
    rows = [
        (str(n), "1", f"theme{n % 12} word{n % 12}", "f", arrived_at) for n in range(60)
    ]
    topics_df = topics.find_topics(frame(spark, rows, schemas.REVIEW_FEED), 3)
    assert topics_df.filter("topic IS NOT NULL").count() == 60
