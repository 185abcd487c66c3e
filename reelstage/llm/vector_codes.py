"""Product quantization of embeddings in exact integer arithmetic.

Each vector is split into subvectors (parts), and each subvector is encoded as the index of its
nearest codebook entry (centroid). The search uses matrix products, which BLAS supports only for
floats, so integers are split into limbs whose products are exact in float64 and the results are
recombined in int64. Codes are therefore deterministic across machines and partitionings.

Operators read ``vec_id`` and ``embedding``. Training shuffles only each task's partial sums per
centroid.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    lit,
    lower,
    max_by,
    pmod,
    size,
    struct,
    try_sum,
    when,
)

from reelstage.llm.batches import list_array
from reelstage.llm.corpus import read_corpus_table
from reelstage.operators.joins import lookup_join
from reelstage.sources.scratch import materialize

_EXACT_BITS = 53
_BLOCK_ROWS = 2048
_SUMS_SCHEMA = "cell long, total long, members long"


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids indexed by (part, entry, component), with value ``entries / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, serialized as comma-separated decimals."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into fixed-point subvectors, indexed by (part, vector, component)."""
        parts, _, subvector_dim = self.entries.shape
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        return (
            scaled.astype(np.int64)
            .reshape(len(vectors), parts, subvector_dim)
            .transpose(1, 0, 2)
        )


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices, exactly wherever the result fits in int64.

    Limbs are narrow enough that a full row of their products sums to less than 2^53.
    """
    limb_bits = (_EXACT_BITS - left.shape[1].bit_length()) // 2
    products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = list(_split_into_limbs(right, limb_bits))
    for i, left_limb in enumerate(_split_into_limbs(left, limb_bits)):
        for j, right_limb in enumerate(right_limbs):
            products += (left_limb @ right_limb.T).astype(np.int64) << (
                limb_bits * (i + j)
            )
    return products


def find_nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry index (lowest on ties) and its squared distance."""
    indexes = np.empty(len(points), np.int64)
    distances = (points * points).sum(axis=1)
    squared_norms = (entries * entries).sum(axis=1)
    for start in range(0, len(points), _BLOCK_ROWS):
        rows = slice(start, start + _BLOCK_ROWS)
        partial_distances = squared_norms - 2 * exact_dot_products(
            points[rows], entries
        )
        indexes[rows] = partial_distances.argmin(axis=1)
        distances[rows] += partial_distances[
            np.arange(len(partial_distances)), indexes[rows]
        ]
    return indexes, distances


def fit_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024
) -> Codebooks:
    """Train one codebook per part on all vectors, using ``rounds`` iterations of Lloyd's algorithm.

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties
    broken by vector value. Codebooks are smaller if there are fewer vectors than ``entries``, and
    empty for empty input. Each iteration updates a centroid to the floored mean of its assigned
    subvectors, or leaves it unchanged if it has none. Rows are not deduplicated. The vector
    dimension is the most common one divisible by ``parts``; rows that :func:`encode_vectors` would
    drop or leave unencoded are excluded.
    """
    if not (0 < entries <= 256 and parts > 0 and scale > 0):
        raise ValueError(
            "Parts and scale must be positive, and an index must fit into a byte."
        )
    finite_df = vectors.select("vec_id", "embedding").filter(_is_finite())
    empty_codebooks = Codebooks(
        np.empty(
            (parts, 0, _most_common_dimension(finite_df, parts) // parts), np.int64
        ),
        scale,
    )
    valid_df = finite_df.filter(_is_valid_vector(empty_codebooks))
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    )
    if not seeds.num_rows:
        return empty_codebooks
    codebooks = replace(
        empty_codebooks,
        entries=empty_codebooks.cut(seeds["embedding"].combine_chunks()),
    )
    for _ in range(rounds):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one byte per part, and ``error``, the squared distances summed over parts.

    A row is dropped if its vector is null or has a null or non-finite component. Both columns are
    null if the vector is empty, doesn't match the codebooks' dimension, or has values so large
    that its distances could overflow int64. Duplicate rows and other columns are preserved;
    existing ``code`` and ``error`` columns are replaced.
    """

    def encode(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        codes = np.zeros((len(batch), len(codebooks.entries)), np.uint8)
        errors = np.zeros(len(batch), np.int64)
        for part, subvectors in enumerate(codebooks.cut(batch.drop_null())):
            codes[is_valid, part], distances = find_nearest_entries(
                subvectors, codebooks.entries[part]
            )
            errors[is_valid] += distances
        buffers = [None, pa.py_buffer(codes)]
        packed_codes = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(batch), buffers
        )
        columns = [packed_codes.cast(pa.binary()), pa.array(errors)]
        return pa.StructArray.from_arrays(
            columns, ["code", "error"], mask=pa.array(~is_valid)
        )

    is_encodable = _is_valid_vector(codebooks) & lit(codebooks.entries.size > 0)
    # Mark the UDF nondeterministic so the optimizer doesn't repeat it for each use of its result.
    encode_udf = arrow_udf(encode, "code binary, error long").asNondeterministic()
    finite_df = vectors.drop("code", "error").filter(_is_finite())
    encoded = encode_udf(when(is_encodable, col("embedding"))).alias("coded")
    return finite_df.select(struct("*").alias("row"), encoded).select(
        "row.*", "coded.*"
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``decoded``, the vector reconstructed from ``code``; null for a null code."""

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        parts = np.arange(len(codebooks.entries))
        indexes = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            -1, len(parts)
        )
        lengths = [codebooks.dimensions if code else 0 for code in codes.to_pylist()]
        return list_array(
            lengths, codebooks.entries[parts, indexes].ravel() / codebooks.scale
        )

    decoded = decode(coalesce("code", lit(b"")))
    return encoded_df.withColumn("decoded", when(col("code").isNotNull(), decoded))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's hex code, error, total label error and the codebooks' digest."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    encoded_df = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors_df = encoded_df.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    return lookup_join(encoded_df, label_errors_df, ["label"], nulls_match=True).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _split_into_limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield base ``2 ** bits`` limbs, least significant first. The last limb carries the sign."""
    while max(int(values.max(initial=0)), -int(values.min(initial=0))) >> bits:
        yield (values & ((1 << bits) - 1)).astype(np.float64)
        values = values >> bits
    yield values.astype(np.float64)


def _is_finite() -> Column:
    # With no match, array_contains returns null, not false, if the array is null or contains null.
    non_finite_checks = [
        array_contains("embedding", float(name)) for name in ("nan", "inf", "-inf")
    ]
    return ~(non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2])


def _is_valid_vector(codebooks: Codebooks) -> Column:
    """Check that a vector has the expected dimension and its distances can't overflow int64."""
    max_magnitude = (
        math.isqrt((2**63 - 1) // (4 * max(codebooks.dimensions, 1))) - 1
    ) / codebooks.scale
    return (
        (size("embedding") == codebooks.dimensions)
        & (array_min("embedding") >= -max_magnitude)
        & (array_max("embedding") <= max_magnitude)
    )


def _most_common_dimension(vectors: DataFrame, parts: int) -> int:
    length = col("length")
    counts_df = vectors.groupBy(size("embedding").alias("length")).count()
    divisible_df = counts_df.filter((length > 0) & (length % parts == 0))
    most_common = divisible_df.agg(max_by(length, struct("count", length))).first()[0]
    return most_common or 0


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration, collecting at most one value per codebook component."""
    shape = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for part, subvectors in enumerate(codebooks.cut(batch["embedding"])):
                assignments, _ = find_nearest_entries(
                    subvectors, codebooks.entries[part]
                )
                np.add.at(sums[part], assignments, subvectors)
                counts[part] += np.bincount(assignments, minlength=shape[1])[:, None]
        nonempty_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonempty_cells,
                "total": sums.ravel()[nonempty_cells],
                "members": counts.ravel()[nonempty_cells],
            }
        )

    total = F.sum(col("total").cast("decimal(28,0)"))
    count = F.sum("members")
    mean = call_function("div", total - pmod(total, count), count).alias("mean")
    means = (
        vectors.mapInArrow(compute_partial_sums, _SUMS_SCHEMA)
        .groupBy("cell")
        .agg(mean)
        .toArrow()
    )
    updated_entries = codebooks.entries.flatten()
    updated_entries[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=updated_entries.reshape(shape))
