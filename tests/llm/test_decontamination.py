import random

import pytest

from reelstage.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from reelstage.sources.storage import Location
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import to_multiset, frame

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    costs[j] + (pattern_char != text_char),
                    costs[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        costs = row
    return min(costs)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_filtered_search_matches_brute_force_alignment(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(10)
    config = OverlapConfig(window=20, edits=3, q=4)
    items = ["".join(rng.choices("abc", k=rng.randint(20, 25))) for _ in range(3)]

    def generate_mutated_text() -> str:
        chars = list(rng.choice(items))
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                "abcd", k=rng.randrange(2)
            )
        return "d" * rng.randrange(20) + "".join(chars) + "c" * rng.randrange(4)

    texts = [generate_mutated_text() for _ in range(150)]
    expected = {
        (doc_id, str(item_id), edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            edits := min(
                substring_edit_distance(item[k : k + 20], text)
                for k in range(len(item) - 19)
            )
        )
        <= 3
    }
    result_df = find_leaks(
        documents(spark, texts),
        frame(spark, enumerate(items), BENCHMARK_SCHEMA),
        config,
        30,
    )
    assert {
        (r.doc_id, m.item_id, m.edits) for r in result_df.collect() for m in r.leaks
    } == expected
    assert 60 < len(expected) < 150


def test_finds_fuzzy_and_partial_matches_with_offsets(spark):
    rng = random.Random(3)
    item = random_text(rng, 40)
    item_words = item.split()
    texts = [
        f"🎬 Intro!! {item} outro",
        ",\n ".join(item_words).upper(),
        " ".join("x" if n % 15 == 7 else word for n, word in enumerate(item_words)),
        f"{random_text(rng, 50)} {item[60:160]}",
        f"{random_text(rng, 50)} {item[60:100]}",
        item[:50],
        item[50:100],
    ]
    results = collect_by_id(
        find_leaks(documents(spark, texts), frame(spark, [(7, item)], BENCHMARK_SCHEMA))
    )
    assert [len(results[n].leaks) for n in range(7)] == [1, 1, 1, 1, 0, 0, 0]
    (leak,) = results[0].leaks
    assert (leak.item_id, leak.edits, texts[0][leak.start : leak.end]) == (
        "7",
        0,
        item[:80],
    )


def test_short_items_require_full_exact_match(spark):
    items = [
        "What is 17 * 23? 391",
        "中国的首都是哪一个城市？答案是北京。",
        "2 + 2 = 4",
        "北京",
    ]
    texts = [f"Quiz: {items[0]}.", f"请问{items[1]}", "so 2+2=4!"]
    texts += ["12 + 2 = 4", "What is 17 * 24? 391"]
    results = collect_by_id(
        find_leaks(
            documents(spark, texts), frame(spark, enumerate(items), BENCHMARK_SCHEMA)
        )
    )
    matched_ids = [[leak.item_id for leak in results[n].leaks] for n in range(5)]
    assert matched_ids == [["0"], ["1", "3"], ["2"], [], []]
    assert results[2].leaks == [("2", 3, 8, 0)]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_small_blocks_give_same_results_without_checkpointing_text(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    items = [random_text(rng, 20) for _ in range(9)] + ["0 " * 100]
    texts = [f"{random_text(rng, 4000)} {item}" for item in items] + [
        "0 " * 50_000,
        "clean",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = frame(spark, enumerate(items), BENCHMARK_SCHEMA)
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    size_before = checkpoint_dir.total_size()
    blockwise_results = collect_by_id(
        find_leaks(docs_df, benchmark_df, block_chars=400)
    )
    assert checkpoint_dir.total_size() - size_before < sum(map(len, texts)) / 5
    assert blockwise_results == collect_by_id(find_leaks(docs_df, benchmark_df))
    assert blockwise_results[10].leaks == [("9", 0, 80, 0)]


def test_report_flags_documents_containing_benchmark_items(spark, archive):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{archive}/{n}.parquet") for n in ("documents", "benchmark")
    )
    item_texts = [item.text for item in benchmark_df.collect()]
    expected = [
        (doc.doc_id, any(text in doc.text for text in item_texts))
        for doc in docs_df.collect()
    ]
    report_df = contamination_report(spark, archive)
    assert to_multiset(report_df.select("doc_id", "contaminated")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("with_items", [True, False])
def test_handles_edge_case_rows(spark, with_items):
    items = [
        (1, None),
        (2, ""),
        (3, "wice"),
        (None, LONG_TEXT[-200:]),
        (None, LONG_TEXT[-200:]),
    ]
    benchmark_df = frame(spark, items * with_items, BENCHMARK_SCHEMA)
    docs_df = make_edge_case_documents(spark)
    matched_ids = [
        m.item_id
        for row in find_leaks(docs_df, benchmark_df).collect()
        for m in row.leaks
    ]
    assert matched_ids == [None] * with_items
    clean_rows = [row for row in EDGE_CASE_ROWS if not (with_items and row[0] == 4)]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        make_edge_case_documents(spark, clean_rows)
    )
    assert find_leaks(documents(spark, []), benchmark_df).isEmpty()
