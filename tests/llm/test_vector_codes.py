import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from reelstage.llm.vector_codes import (
    decode_vectors,
    embedding_codes,
    encode_vectors,
    exact_dot_products,
    fit_codebooks,
    find_nearest_entries,
)
from tests.support import to_multiset, frame

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_quantizer(rows, codebook_size, rounds=4, num_subspaces=4):
    """Return the codebooks and each row's (id, code, error), using arbitrary-precision integers."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    subspace_dim = len(rows[0][1]) // num_subspaces
    subspaces = [
        [
            [math.floor(1024 * x) for x in vector[p * subspace_dim :][:subspace_dim]]
            for _, vector in sorted_rows
        ]
        for p in range(num_subspaces)
    ]

    def find_nearest(point, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, entry)), i)
            for i, entry in enumerate(codebook)
        )

    codebooks = [points[:codebook_size] for points in subspaces]
    for points, codebook in zip(subspaces, codebooks):
        for _ in range(rounds):
            assignments = [find_nearest(point, codebook)[1] for point in points]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    nearest = zip(
        *(
            [find_nearest(point, codebook) for point in points]
            for points, codebook in zip(subspaces, codebooks)
        )
    )
    return codebooks, [
        (
            row[0],
            bytes(index for _, index in matches),
            sum(distance for distance, _ in matches),
        )
        for row, matches in zip(sorted_rows, nearest)
    ]


@pytest.mark.parametrize("width, bits", [(1, 31), (16, 29), (1000, 26), (16, 10)])
def test_dot_products_are_exact_beyond_float64_precision(width, bits):
    rng = np.random.default_rng(1)
    left, right = (
        rng.integers(-(2**bits), 2**bits, (num_rows, width)) for num_rows in (9, 7)
    )
    left[0], right[0], right[1] = 2**bits - 1, -(2**bits), 2**bits - 1
    expected = (left.astype(object) @ right.astype(object).T).tolist()
    assert exact_dot_products(left, right).tolist() == expected
    float_products = (
        (left.astype(float) @ right.astype(float).T).astype(np.int64).tolist()
    )
    assert (float_products == expected) == (bits == 10)


def test_nearest_entry_uses_exact_distances_and_breaks_ties_by_lowest_index():
    magnitude = 2**29
    entries = np.array([[magnitude, 1], [magnitude, 0], [0, magnitude], [magnitude, 0]])
    indexes, distances = find_nearest_entries(
        np.array([[0, 0], [-magnitude, -magnitude]]), entries
    )
    assert (indexes.tolist(), distances.tolist()) == (
        [1, 1],
        [magnitude**2, 5 * magnitude**2],
    )


@pytest.mark.parametrize("spread", [0.002, 1.0, 400_000.0])
def test_codes_match_reference_quantizer(spark, spread):
    rng = random.Random(2)
    rows = [
        (n * 7 % 61, [rng.uniform(-spread, spread) for _ in range(8)])
        for n in range(70)
    ]
    rows += [rows[0]] * 30 + [(None, rows[1][1])]
    vectors_df = frame(spark, rows, VECTOR_SCHEMA).repartition(5)
    codebooks = fit_codebooks(vectors_df, entries=40, rounds=2)
    expected_codebooks, expected_rows = reference_quantizer(rows, 40, rounds=2)
    assert codebooks.entries.tolist() == expected_codebooks
    assert to_multiset(
        encode_vectors(vectors_df, codebooks).drop("embedding")
    ) == to_multiset(expected_rows)


def test_handles_invalid_vectors_and_conflicting_columns(spark):
    valid = [0.5, -0.25, 1.0, 0.0]
    dropped = [
        None,
        [None, *valid[1:]],
        [math.nan] * 4,
        [math.inf] * 4,
        [-math.inf, *valid[1:]],
    ]
    unencodable = [[], [1.0] * 3, [1.0] * 40_000, [1e30] * 4]
    rows = [
        (n, vector, "x", "x", "x")
        for n, vector in enumerate([valid, *unencodable, *dropped])
    ]
    vectors_df = frame(
        spark, rows, f"{VECTOR_SCHEMA}, code string, row string, coded string"
    )
    codebooks = fit_codebooks(vectors_df, rounds=1)
    result_df = decode_vectors(
        encode_vectors(vectors_df, codebooks), codebooks
    ).orderBy("vec_id")
    assert [
        tuple(row)
        for row in result_df.select("row", "code", "error", "decoded").collect()
    ] == [
        ("x", bytes(4), 0, valid),
        *[("x", None, None, None)] * len(unencodable),
    ]

    empty_codebooks = fit_codebooks(vectors_df.limit(0))
    assert empty_codebooks.sha256() == hashlib.sha256(b"").hexdigest()
    assert encode_vectors(vectors_df.limit(0), empty_codebooks).collect() == []
    assert to_multiset(encode_vectors(vectors_df, empty_codebooks).select("code")) == {
        (None,): 5
    }


def test_report_matches_reference_quantizer(spark, tmp_path):
    rng = random.Random(3)
    rows = [(n, [rng.randint(-999, 999) / 512 for _ in range(4)]) for n in range(290)]
    labels = [rng.choice([None, 1, 2]) for _ in rows]
    labelled_rows = [(*row, label) for row, label in zip(rows, labels)] + [
        (-1, None, 1)
    ]
    frame(
        spark, labelled_rows, "vec_id long, embedding array<float>, label int"
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    codebooks, encoded_rows = reference_quantizer(rows, 256)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[labels[vec_id]] += error
    assert to_multiset(embedding_codes(spark, str(tmp_path))) == to_multiset(
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in encoded_rows
    )
