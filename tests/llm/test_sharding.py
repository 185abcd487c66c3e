import random
import zlib
from collections import defaultdict

import pytest

from reelstage.llm.sharding import assign_shards, shard_manifest, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import to_multiset, frame, physical_plan


def collect_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shard_sizes_are_balanced_with_skewed_keys(strained):
    rng = random.Random(2)
    random_rows = [
        ("é" * rng.randrange(60), rng.choice(["en", "fr", None]), f"s{n % 9}")
        for n in range(1500)
    ]
    rows = [
        (n, *row) for n, row in enumerate(random_rows + [("copy", "en", "hot")] * 1500)
    ]
    docs_df = frame(
        strained, rows, "doc_id long, text string, lang string, source string"
    )
    sharded_df = assign_shards(docs_df, shards=7)
    shards = collect_by_shard(sharded_df)
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(7)]
    assert sum(sizes) == sum(len(row[1].encode()) + 8 for row in rows)
    assert max(sizes) - min(sizes) <= 2 * 128
    assert "Python" not in physical_plan(sharded_df)


def test_splits_grid_into_quadrants_along_widest_dimension(spark, tmp_path):
    grid = [(8 * x + y, "ab", x, y) for x in range(8) for y in range(8)]
    docs_df = frame(spark, grid, "doc_id long, text string, x int, y int")
    sharded_df = assign_shards(docs_df, ["x", "y"], target_bytes=160)
    quadrants = {
        n: {(r.x // 4, r.y // 4) for r in rows}
        for n, rows in collect_by_shard(sharded_df).items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}
    write_shards(sharded_df, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/shard=*"))) == 4


def test_handles_edge_case_rows(spark):
    shards = collect_by_shard(
        assign_shards(make_edge_case_documents(spark), ["size", "root"], shards=3)
    )
    rows = [row for rows in shards.values() for row in rows]
    assert sorted(row.size for row in rows) == sorted(
        len(text or "") + 8 for _, text in EDGE_CASE_ROWS
    )
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert {row.document for row in rows} == {"document"}
    assert assign_shards(documents(spark, []), ["size"], shards=3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["size"], shards=0)


def reference_tree_shards(rows, first_shard: int, num_shards: int):
    """Return (id, shard) pairs from a k-d tree over (id, size, x, y) rows. x and y must share a scale."""
    if num_shards == 1:
        return [(row[0], first_shard) for row in rows]
    axis = max(
        (2, 3), key=lambda k: max(row[k] for row in rows) - min(row[k] for row in rows)
    )
    sorted_rows = sorted(rows, key=lambda row: row[axis])
    num_left_shards = num_shards // 2
    target_bytes = sum(row[1] for row in rows) * num_left_shards // num_shards
    split_index = min(
        range(len(rows), -1, -1),
        key=lambda n: abs(sum(r[1] for r in sorted_rows[:n]) - target_bytes),
    )
    right = reference_tree_shards(
        sorted_rows[split_index:],
        first_shard + num_left_shards,
        num_shards - num_left_shards,
    )
    return (
        reference_tree_shards(sorted_rows[:split_index], first_shard, num_left_shards)
        + right
    )


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(7)
    values = rng.sample(range(100_000), 120)
    rows = list(
        zip(range(120), rng.choices(range(60, 300), k=120), values, sorted(values))
    )
    docs = [(doc_id, "x" * (size - 8), x, y) for doc_id, size, x, y in rows]
    docs_df = frame(spark, docs, "doc_id long, text string, x long, y long")
    result_df = assign_shards(docs_df, ["x", "y"], shards=5).select("doc_id", "shard")
    assert to_multiset(result_df) == to_multiset(reference_tree_shards(rows, 0, 5))


def test_manifest_matches_corpus(spark, archive):
    manifest = shard_manifest(spark, archive).collect()
    docs = spark.read.parquet(f"{archive}/documents.parquet").collect()
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in manifest) == to_multiset(expected)
    assert {row.shard for row in manifest} == set(range(24))
