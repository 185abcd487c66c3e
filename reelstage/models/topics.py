"""Topic modelling of reviews with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    nullif,
    pmod,
    struct,
    transform,
    xxhash64,
)

from reelstage.functions import text
from reelstage.models.lda import fit_topic_word_weights, infer_topic_distributions
from reelstage.plans.reviews import get_latest_reviews
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure, materialize

# The model holds one weight per topic and bucket. Hashing avoids truncating the vocabulary.
_NUM_BUCKETS = 2**18
_MIN_DOC_COUNT = 3
# Words in more than this fraction of reviews are too common to distinguish topics.
_MAX_DOC_FRACTION = 0.1
_PASSES = 20
# With Spark's weaker default prior, words stay in their initial topic and distinct topics merge.
_WORD_PRIOR = 0.5
_TOP_WORDS_PER_TOPIC = 8


def find_topics(reviews: DataFrame, num_topics: int = 16, seed: int = 7) -> DataFrame:
    """Return each current review's dominant ``topic``, with its proportion and top words.

    All three are null for a review with no informative words. It is safe to set ``num_topics``
    slightly too high: the extra topics stay almost empty.
    """
    words = text.extract_words(coalesce(lower("review_str"), lit("")))
    content_words = F.filter(words, text.is_content_word).alias("words")
    documents = measure(get_latest_reviews(reviews).select("id_review", content_words))
    word_by_bucket = _select_informative_buckets(documents.frame, documents.rows)
    if word_by_bucket:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(word_by_bucket), "words", "features"
        )
        hashed = documents.frame.withColumn("words", transform("words", _hash_bucket))
        counts = materialize(vectorizer.transform(hashed).drop("words"))
        vocabulary = list(word_by_bucket.values())
        weights = fit_topic_word_weights(
            counts, len(vocabulary), num_topics, _PASSES, _WORD_PRIOR, seed
        )
        top_indexes = np.argsort(-weights, kind="stable")[:, :_TOP_WORDS_PER_TOPIC]
        topic_labels = [
            " ".join(vocabulary[index] for index in indexes) for indexes in top_indexes
        ]
        distributions = infer_topic_distributions(counts, "id_review", weights)
    else:
        topic_labels = [""]
        distributions = documents.frame.withColumn("shares", array(lit(0.0)))

    max_share = nullif(array_max("shares"), lit(0.0))
    topic = array_position("shares", max_share).cast("int") - 1
    return distributions.select(
        "id_review",
        topic.alias("topic"),
        max_share.alias("topic_share"),
        get(lit(topic_labels), topic).alias("topic_words"),
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews and return the dominant topic of each."""
    return find_topics(read_table(spark, data_dir, "movie_reviews"))


def _hash_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(_NUM_BUCKETS)).cast("string")


def _select_informative_buckets(documents: DataFrame, num_docs: int) -> dict[str, str]:
    """Map each bucket to its most common word, if that word's document frequency is in range."""
    distinct_words = documents.select(explode(array_distinct("words")).alias("word"))
    top_word = F.max(struct("count", "word")).alias("top")
    buckets = (
        distinct_words.groupBy("word")
        .count()
        .groupBy(_hash_bucket(col("word")).alias("bucket"))
    )
    in_range = col("top.count").between(
        _MIN_DOC_COUNT, max(_MAX_DOC_FRACTION * num_docs, _MIN_DOC_COUNT)
    )
    return dict(
        sorted(
            buckets.agg(top_word)
            .filter(in_range)
            .select("bucket", "top.word")
            .collect()
        )
    )
