import math
import random
import re
from collections import Counter

import duckdb
import pytest

from reelstage.llm.lexical_search import (
    BEST_MATCHES_SQL,
    RankingConfig,
    TilingConfig,
    benchmark_matches,
    search,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    random_text,
)
from tests.support import to_multiset, frame

ITEM_SCHEMA = "item_id long, text string"


def terms(text) -> Counter:
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").encode().lower()))


def reference_search(docs, items, top=10):
    """Yield each item's top matches by brute force, using Python integers for the scores."""
    doc_term_counts = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    for item_id, text in items:
        query_terms, scored = terms(text), []
        for doc_id, counts in doc_term_counts:
            length_norm = 10 + 90 * counts.total() * len(doc_term_counts) // total_terms
            score = sum(
                math.floor(
                    1000
                    * math.log(
                        (2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1)
                    )
                )
                * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
                for term in query_terms
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (neg_score, _, doc_id) in enumerate(sorted(scored)[:top], 1):
            yield item_id, rank, doc_id, -neg_score


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(3, 7, 5), TilingConfig(2, 16, 50, block_bytes=700)],
)
def test_ranking_matches_brute_force_for_each_tiling(spark, tiling):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 40), "abA_é") for _ in range(150)]
    docs = list(zip(rng.sample(range(-500, 500), 230), texts + [texts[0]] * 80))
    rng.shuffle(docs)
    items = list(
        enumerate(
            [*texts[:2], *(random_text(rng, 4, "aBÉé-") for _ in range(12)), "unseen"]
        )
    )
    docs_df = frame(spark, docs, DOCUMENT_SCHEMA).repartition(3)
    result_df = search(
        docs_df, frame(spark, items, ITEM_SCHEMA), RankingConfig(top=4), tiling
    )
    assert to_multiset(result_df) == to_multiset(reference_search(docs, items, top=4))


def test_handles_edge_case_documents_and_queries(spark):
    docs = [*EDGE_CASE_ROWS, (None, "twice"), (9, "TWICE"), (8, "a\xa0b c")]
    items = [
        (1, "twice"),
        (1, "no"),
        (None, "Twice twice"),
        (2, None),
        (3, "?"),
        (4, LONG_TEXT),
    ]
    items += [(5, "b"), (6, "A\xa0b c")]
    items_with_score_df = frame(
        spark, [(*item, "x") for item in items], f"{ITEM_SCHEMA}, score string"
    )
    result_df = search(make_edge_case_documents(spark, docs), items_with_score_df)
    assert to_multiset(result_df) == to_multiset(reference_search(docs, items))
    tied_rows = result_df.filter("item_id IS NULL").orderBy("rank").collect()
    assert [row.doc_id for row in tied_rows] == [5, 5, 9, None]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_input_returns_no_matches(spark, docs, items):
    result_df = search(
        frame(spark, docs, DOCUMENT_SCHEMA), frame(spark, items, ITEM_SCHEMA)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_rejects_tile_size_that_risks_rounding_errors():
    with pytest.raises(ValueError, match="rounded"):
        TilingConfig(terms=1_000_000)


def test_corpus_report_matches_sql(spark, archive):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
    expected = connection.execute(BEST_MATCHES_SQL).fetchall()
    assert expected and to_multiset(benchmark_matches(spark, archive)) == to_multiset(
        expected
    )
