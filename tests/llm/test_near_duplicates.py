import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from reelstage.llm import near_duplicates
from reelstage.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
    words,
)
from tests.support import to_multiset


def reference_near_duplicates(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        set(zip(*(w[k:] for k in range(min(shingle_size, len(w))))))
        for w in map(words, texts)
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(9)
    base = random_text(rng, 100)
    shared_prefix = random_text(rng, 70)
    edit_chain = [random_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    # Many pairs of these variants fall just above or below the similarity threshold.
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(120)]
        + edit_chain
        + [base.upper()] * 20
    )
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(3, 30))}" for _ in range(60)
    ]
    texts += [
        "one two",
        "One\ttwo",
        "two one",
        "one",
        "one one one one",
        "one one one",
        "",
        None,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(3, 85), block_size=16
    )
    assert to_multiset(result_df.drop("text_hash")) == to_multiset(
        reference_near_duplicates(texts, 3, 85)
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    config = SimilarityConfig(words=1, minima=1024, bits=bits)
    texts = [" ".join(map(str, range(start, start + 300))) for start in (0, 100, 1000)]
    signatures = config.sign(pa.array(texts)).field("bits").to_pylist()
    pairs_df = spark.createDataFrame(
        [(signatures[0], signature) for signature in signatures], ["a", "b"]
    )
    estimates = [
        row[0]
        for row in pairs_df.select(config.estimate(pairs_df.a, pairs_df.b)).collect()
    ]
    assert np.allclose(estimates, [1, 0.5, 0], atol=0.1)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(
        spark, [*EDGE_CASE_ROWS, (7, "NO id"), (8, f"{LONG_TEXT} more")]
    )
    result_df = find_near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    canonical_rows = [(doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 7)]
    assert to_multiset(result_df) == to_multiset(
        [*canonical_rows, (5, 5, False), (None, 7, False), (8, 4, False)]
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_finds_duplicates_in_templated_documents_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    max_bucket_sizes = []
    original_cells = near_duplicates._cells_across_groups
    template = random_text(rng, 184)
    texts = [f"{template} {random_text(rng, 20)}" for _ in range(300)]
    texts += [f"{text} more" for text in texts[100:103]]

    def record_max_bucket_size(bucketed_df, *args):
        max_bucket_sizes.append(
            bucketed_df.groupBy("key").count().agg({"count": "max"}).first()[0]
        )
        return original_cells(bucketed_df, *args)

    monkeypatch.setattr(near_duplicates, "_cells_across_groups", record_max_bucket_size)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(3, 85), block_size=16
    )
    assert to_multiset(result_df.drop("text_hash")) == to_multiset(
        reference_near_duplicates(texts, 3, 85)
    )
    assert max_bucket_sizes[0] <= 20


def test_corpus_report_matches_all_pairs_comparison(spark, archive):
    docs = (
        spark.read.parquet(f"{archive}/documents.parquet").orderBy("doc_id").collect()
    )
    result_df = near_duplicate_groups(spark, archive)
    assert to_multiset(result_df) == to_multiset(
        reference_near_duplicates([doc.text for doc in docs], 3, 85)
    )
