import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstage.llm.packing import (
    assemble_sequences,
    best_fit,
    fix_dominant_sets,
    pack_pieces,
    packed_pieces,
    plan_sequences,
)
from reelstage.llm.token_pieces import TOKEN_DTYPE, TOKENIZER_FILE, tokenize_into_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import to_multiset, frame


def tokenizer_path(filename=TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_chunks(rows, capacity, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                token_ids[start:end], TOKEN_DTYPE
            ).tobytes()


def min_sequence_count(lengths, capacity) -> int:
    """Return the optimal sequence count, using dynamic programming over all subsets of pieces."""
    best = [(0, capacity)]
    for mask in range(1, 1 << len(lengths)):
        candidates = []
        for index, length in enumerate(lengths):
            if mask >> index & 1:
                count, used = best[mask ^ 1 << index]
                fits = used + length <= capacity
                candidates.append(
                    (count, used + length) if fits else (count + 1, length)
                )
        best.append(min(candidates))
    return best[-1][0]


def expand_packing_plan(plan) -> list[list[int]]:
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, num_sequences in plan
        for _ in range(num_sequences)
    ]


def assert_gapless(packed_rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_reduction_preserves_optimality():
    rng, set_sizes = random.Random(1), Counter()
    for _ in range(400):
        min_length = rng.choice([1, 6, 9])
        lengths = [
            rng.randint(min_length, rng.choice([14, 30]))
            for _ in range(rng.randint(1, 9))
        ]
        plan, remaining_counts = fix_dominant_sets(Counter(lengths), 30)
        fixed_sequences, remaining_lengths = expand_packing_plan(plan), list(
            Counter(remaining_counts).elements()
        )
        assert sorted(sum(fixed_sequences, remaining_lengths)) == sorted(lengths)
        assert all(sum(sequence) <= 30 for sequence in fixed_sequences)
        assert len(fixed_sequences) + min_sequence_count(
            remaining_lengths, 30
        ) == min_sequence_count(lengths, 30)
        set_sizes.update(map(len, fixed_sequences))
    assert set(set_sizes) == {1, 2, 3}


def test_reduction_uses_fewer_sequences_than_best_fit_alone():
    rng = random.Random(2)
    instances = [Counter(rng.randint(20, 55) for _ in range(12)) for _ in range(300)]
    reduced_total, best_fit_total = (
        sum(len(expand_packing_plan(pack(counts, 100))) for counts in instances)
        for pack in (plan_sequences, best_fit)
    )
    assert reduced_total < best_fit_total


def test_best_fit_on_counts_matches_per_piece_best_fit():
    rng = random.Random(3)
    for _ in range(50):
        lengths = rng.choices(rng.sample(range(1, 41), 6), k=120)
        bin_loads = []
        for length in sorted(lengths, reverse=True):
            candidate_bins = [
                index for index, used in enumerate(bin_loads) if used + length <= 40
            ]
            if candidate_bins:
                bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
            else:
                bin_loads.append(length)
        assert sorted(
            map(sum, expand_packing_plan(best_fit(Counter(lengths), 40)))
        ) == sorted(bin_loads)


def test_plan_size_stays_bounded_for_large_corpus():
    counts = {length: 10**10 // length for length in range(1, 2049)}
    plan = plan_sequences(counts, 2048)
    total_tokens = sum(length * count for length, count in counts.items())
    assert sum(len(runs) for runs, _ in plan) < 20 * 2048
    assert sum(num_sequences for _, num_sequences in plan) < 1.001 * total_tokens / 2048


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(4)
    fragments = [
        *"  \n\n\t,.!?'s1é中\u00a0\u2003\u0085\x1f🎬",
        "the",
        "'ll",
        "<|endoftext|>",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts).coalesce(2), tokenizer_path(name), capacity=7
    )
    assert to_multiset(pieces_df) == to_multiset(
        reference_chunks(enumerate(texts), 7, name)
    )


def test_edge_case_documents_round_trip_through_packing(strained):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_edge_case_documents(strained), capacity=512), 512
    )
    expected = list(reference_chunks(EDGE_CASE_ROWS, 512))
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)
    assert_gapless(packed_df.collect(), 512)
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        ends = [piece.offset for piece in sequence.pieces[1:]] + [sequence.length]
        for (offset, doc_id, piece), end in zip(sequence.pieces, ends):
            actual.append((doc_id, piece, sequence.token_ids[4 * offset : 4 * end]))
    assert to_multiset(actual) == to_multiset(
        (row[0], row[1], row[4]) for row in expected
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(make_edge_case_documents(strained, []))
        ).collect()
        == []
    )


def test_handles_duplicate_pieces_and_invalid_lengths(strained):
    rows = [(None, 3, "x", "x")] * 300 + [(n, 7, "x", "x") for n in range(300)]
    invalid_rows = [(1, None, "x", "x"), (2, 0, "x", "x")]
    pieces_df = frame(
        strained,
        rows + invalid_rows,
        "doc_id long, length int, rank string, offset string",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert assert_gapless(packed_df.filter("length > 0").collect(), 10) == 300
    unassigned_df = packed_df.filter("sequence_id IS NULL").select(
        "doc_id", "rank", "offset"
    )
    assert to_multiset(unassigned_df) == to_multiset([(1, "x", None), (2, "x", None)])
    with pytest.raises(ValueError, match="300 pieces are longer"):
        pack_pieces(pieces_df, 5)


def test_corpus_sequence_count_is_near_lower_bound(spark, archive):
    packed_rows = packed_pieces(spark, archive).collect()
    docs = (
        spark.read.parquet(f"{archive}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row[:4], zlib.crc32(row[4])) for row in reference_chunks(docs, 2048)]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    assert (
        assert_gapless(packed_rows, 2048)
        <= 1.005 * sum(row.length for row in packed_rows) / 2048
    )
