import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from reelstage.llm.corpus import filter_kept_documents
from reelstage.llm.exact_duplicates import (
    PerfectHash,
    exact_duplicate_groups,
    find_exact_duplicates,
    index_history,
)
from tests.llm.support import DOCUMENT_SCHEMA, documents, make_edge_case_documents
from tests.support import to_multiset, frame


@pytest.mark.parametrize("count", [1, 2, 5000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**63, (count, 4)).astype(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert count < 100 or len(perfect_hash.bits) < 4 * count


def test_duplicate_groups_match_reference(strained):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("ab é\n\x0b\xa0", k=rng.randrange(7))) for _ in range(600)
    ]
    texts += ["a third of all rows"] * 300
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join(text.encode().split())].append(doc_id)
    expected = [
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(key).hexdigest(),
        )
        for key, group in groups.items()
        for keep_id in [min(group, key=lambda n: (-len(texts[n]), n))]
        for doc_id in group
    ]
    assert to_multiset(
        find_exact_duplicates(documents(strained, texts)).drop("text_hash")
    ) == to_multiset(expected)


def test_deduplicates_against_history_then_within_batch(spark):
    history = index_history(documents(spark, [f"old {n}" for n in range(200)]))
    rows = [
        (500, "old  7"),
        (501, "new"),
        (502, "n e w"),
        *((600 + n, str(n)) for n in range(99)),
    ]
    result_df = find_exact_duplicates(frame(spark, rows, DOCUMENT_SCHEMA), history)
    assert to_multiset(
        result_df.filter("NOT kept").select("doc_id", "keep_id")
    ) == to_multiset([(500, 7), (501, 502)])

    modified_history = replace(history, docs=documents(spark, ["something else"] * 200))
    with pytest.raises(ValueError, match="1 texts differ"):
        find_exact_duplicates(frame(spark, rows, DOCUMENT_SCHEMA), modified_history)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, "twice"),
        (5, "twice"),
        (5, "other"),
        (None, "x"),
        (9, "x"),
    ]
    docs_df = make_edge_case_documents(spark, [*rows, (None, "y" * 500_000)])
    deduplicated_df = filter_kept_documents(docs_df, find_exact_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", deduplicated_df.text.substr(1, 5))
    ) == to_multiset(
        [(3, " \n"), (5, "twice"), (5, "other"), (9, "x"), (None, "yyyyy")]
    )
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_corpus_report_matches_reference_grouping(spark, archive):
    groups = defaultdict(list)
    for doc in spark.read.parquet(f"{archive}/documents.parquet").collect():
        groups[b"".join(doc.text.encode().split())].append((-len(doc.text), doc.doc_id))
    result_df = exact_duplicate_groups(spark, archive).select(
        "doc_id", "keep_id", "group_size"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    )
