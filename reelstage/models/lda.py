"""Latent Dirichlet allocation using variational Bayes, vectorized across documents.

The fit matches Spark ML's ``LDA`` with ``subsamplingRate=1``, ``learningOffset=1`` and a fixed
document prior, and the same seed yields the same topics. Spark ML runs inference one document at a
time, at several times the cost. Here each task processes blocks of similar-length documents.
The driver holds only the topic-word matrix, regardless of the number of documents.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, unwrap_udt

# A document has converged once the mean absolute change in its topic weights is at most this.
_TOLERANCE = 1e-3
# The learning rate for pass n (1-based) is (1 + n) ** -_DECAY.
_DECAY = 0.51
# Initial values are sampled from a gamma distribution with mean 1 and this shape.
_GAMMA_SHAPE = 100.0
# At inference time, every document is initialized from this seed, matching Spark ML.
_INFERENCE_SEED = 1421925485
# Words per block, sized so that their weights stay in the CPU cache during inference.
_BLOCK_WORDS = 16384
# digamma(z + 1/2) - log(z) as a polynomial in z ** -2, from the eighth power down to the first.
_DIGAMMA_SERIES = (
    -118518239 / 267386880,
    8191 / 98304,
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)
_EPSILON = 1e-100

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_topic_word_weights(
    word_counts: DataFrame,
    vocab_size: int,
    num_topics: int,
    num_passes: int,
    word_prior: float,
    seed: int,
) -> np.ndarray:
    """Fit the topic-word weight matrix to the sparse word counts in the ``features`` column.

    Each pass samples the documents with replacement, using a sampling fraction of 1.
    """
    spark = word_counts.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    weights = _sample_initial_values(spark, rng.nextLong(), num_topics, vocab_size)
    documents = word_counts.select(
        monotonically_increasing_id().alias("number"), *_word_columns()
    )
    num_partitions = documents.rdd.getNumPartitions()
    iteration = 0
    for _ in range(num_passes):
        sampled_docs = documents.sample(True, 1.0, rng.nextLong())
        if sampled_docs.isEmpty():
            continue
        base_seed = rng.nextLong()
        initial_weights = [
            _sample_initial_values(spark, base_seed + i, 1, num_topics)
            for i in range(num_partitions)
        ]
        iteration += 1
        learning_rate = (1 + iteration) ** -_DECAY
        expected_counts = _expected_counts(
            sampled_docs, _exp_dirichlet_expectation(weights), initial_weights
        )
        if expected_counts.any():
            weights = (1 - learning_rate) * weights + learning_rate * (
                expected_counts + word_prior
            )
    return weights


def infer_topic_distributions(
    word_counts: DataFrame, key_col: str, weights: np.ndarray
) -> DataFrame:
    """Return each document's ``key_col`` and topic distribution ``shares`` (all zeros if empty)."""
    spark = word_counts.sparkSession
    num_topics = len(weights)
    exp_elog_beta_bc = spark.sparkContext.broadcast(_exp_dirichlet_expectation(weights))
    initial_weights = _sample_initial_values(spark, _INFERENCE_SEED, 1, num_topics)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_topic = np.ascontiguousarray(exp_elog_beta_bc.value.T)
        for batch in batches:
            documents = _Documents.of(batch)
            doc_weights = _infer_document_weights(
                documents, word_topic, initial_weights
            )
            doc_weights *= ((documents.lengths > 0) / doc_weights.sum(axis=1))[:, None]
            offsets = pa.array(np.arange(len(doc_weights) + 1) * num_topics, pa.int32())
            distributions = pa.ListArray.from_arrays(offsets, doc_weights.ravel())
            yield pa.record_batch([batch[key_col], distributions], [key_col, "shares"])

    schema = word_counts.select(
        key_col, lit(None).cast("array<double>").alias("shares")
    ).schema
    return word_counts.select(key_col, *_word_columns()).mapInArrow(
        infer_partition, schema
    )


@dataclass(frozen=True)
class _Documents:
    """A batch of documents, with each one's distinct ``words`` and ``counts`` in flat arrays."""

    lengths: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Documents":
        words, counts = (
            batch[name].flatten().to_numpy() for name in ("words", "counts")
        )
        return cls(
            batch["words"].value_lengths().to_numpy(), words.astype(np.intp), counts
        )


def _word_columns() -> list[Column]:
    vector = unwrap_udt("features")
    return [vector["indices"].alias("words"), vector["values"].alias("counts")]


def _sample_initial_values(
    spark: SparkSession, seed: int, num_rows: int, num_cols: int
) -> np.ndarray:
    """Sample gamma-distributed values near 1, using the JVM so that seeds match Spark ML."""
    jvm = spark._jvm
    seed_ints = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_ints[0], seed_ints[1] = (
        (half + 2**31) % 2**32 - 2**31 for half in divmod(seed, 2**32)
    )
    distributions = jvm.breeze.stats.distributions
    rand_basis = distributions.RandBasis(
        jvm.org.apache.commons.math3.random.MersenneTwister(seed_ints)
    )
    gamma = distributions.Gamma(_GAMMA_SHAPE, 1 / _GAMMA_SHAPE, rand_basis)
    samples = (gamma.sample(num_cols).mkString(" ") for _ in range(num_rows))
    return np.array([np.fromstring(row, sep=" ") for row in samples])


def _expected_counts(
    sampled_docs: DataFrame,
    exp_elog_beta: np.ndarray,
    initial_weights: list[np.ndarray],
) -> np.ndarray:
    """Compute expected topic-word counts (the E-step), summing per-partition results by topic."""
    exp_elog_beta_bc = sampled_docs.sparkSession.sparkContext.broadcast(exp_elog_beta)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        topic_word = exp_elog_beta_bc.value
        word_topic = np.ascontiguousarray(topic_word.T)
        stats = np.zeros(topic_word.shape)
        for batch in batches:
            # Deduplicate so that inference runs once for a document sampled multiple times.
            _, first_indices, sample_counts = np.unique(
                batch["number"], return_index=True, return_counts=True
            )
            documents = _Documents.of(batch.take(first_indices))
            exp_elog_theta = _exp_digamma(
                _infer_document_weights(
                    documents, word_topic, initial_weights[partition_id]
                )
            ).T
            words, lengths = documents.words, documents.lengths
            normalizer = sum(
                row[words] * theta.repeat(lengths)
                for row, theta in zip(topic_word, exp_elog_theta)
            )
            scaled_counts = (
                documents.counts
                * sample_counts.repeat(lengths)
                / (normalizer + _EPSILON)
            )
            for row, theta in zip(stats, exp_elog_theta):
                row += np.bincount(
                    words, scaled_counts * theta.repeat(lengths), len(row)
                )
        for topic, row in enumerate(stats):
            yield pa.record_batch(
                {"topic": [topic], "task": [partition_id], "sums": [row.tobytes()]}
            )

    def sum_topic_stats(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_py()) for row in rows.sort_by("task")["sums"])
        return pa.table({"topic": rows["topic"][:1], "sums": [total.tobytes()]})

    partial_stats = sampled_docs.mapInArrow(
        compute_partition_stats, "topic long, task long, sums binary"
    )
    rows = (
        partial_stats.groupBy("topic")
        .applyInArrow(sum_topic_stats, "topic long, sums binary")
        .collect()
    )
    exp_elog_beta_bc.destroy()
    return exp_elog_beta * np.array([np.frombuffer(row.sums) for row in sorted(rows)])


def _infer_document_weights(
    documents: _Documents, word_topic: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Infer each document's topic weights, iterating from ``initial_weights`` to convergence.

    A block stops once half of its documents have converged. The rest are regrouped into new blocks.
    """
    lengths = documents.lengths
    offsets = np.cumsum(lengths) - lengths
    doc_weights = np.tile(initial_weights, (len(lengths), 1))
    is_active = lengths > 0
    pending = np.argsort(-lengths, kind="stable")
    while len(pending := pending[is_active[pending]]):
        start = 0
        while start < len(pending):
            positions = np.arange(lengths[pending[start]])
            block = pending[start : start + max(_BLOCK_WORDS // len(positions), 1)]
            start += len(block)
            indices = offsets[block, None] + positions
            counts = documents.counts.take(indices, mode="clip") * (
                positions < lengths[block, None]
            )
            exp_elog_beta = word_topic.take(
                documents.words.take(indices, mode="clip"), axis=0
            )
            doc_weights[block], is_active[block] = _update_block_weights(
                doc_weights[block], exp_elog_beta, counts
            )
    return doc_weights


def _update_block_weights(
    doc_weights: np.ndarray, exp_elog_beta: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until half the block converges; return the topic weights and an unconverged mask."""
    num_docs, num_topics = doc_weights.shape
    averaging_vector = np.full(num_topics, 1 / num_topics)
    is_active = np.ones(num_docs, bool)
    result = np.empty_like(doc_weights)
    while 2 * np.count_nonzero(is_active) > num_docs:
        new_weights = _exp_digamma(doc_weights)
        normalizer = (exp_elog_beta @ new_weights[:, :, None])[:, :, 0]
        normalizer += _EPSILON
        np.divide(counts, normalizer, out=normalizer)
        new_weights *= (normalizer[:, None, :] @ exp_elog_beta)[:, 0]
        new_weights += 1 / num_topics
        doc_weights -= new_weights
        converged = np.flatnonzero(
            is_active
            & (np.abs(doc_weights, out=doc_weights) @ averaging_vector <= _TOLERANCE)
        )
        doc_weights = new_weights
        result[converged], is_active[converged] = doc_weights[converged], False
    result[is_active] = doc_weights[is_active]
    return result, is_active


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return ``exp(E[log beta])``, the geometric mean of each word's probability in each topic."""
    return np.array(
        [_exp_digamma(row) / _exp_digamma(row.sum(keepdims=True)) for row in weights]
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` for positive ``x`` to about 12 digits, expanding at ``x + 6``."""
    z = x + 5.5
    inv_z_squared = np.reciprocal(z * z)
    series = inv_z_squared * _DIGAMMA_SERIES[0]
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= inv_z_squared
    # Recurrence correction 1/x + ... + 1/(x + 5), paired from both ends over a common denominator.
    y = x + 5
    correction = y + x
    y *= x
    correction *= (3 * y + 20) * y + 24
    correction /= ((y + 10) * y + 24) * y
    series -= correction
    z *= np.exp(series, out=series)
    return z
