import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from reelstage.llm import byte_pairs
from reelstage.llm.byte_pairs import (
    Tokenizer,
    decode_tokens,
    encode_and_verify,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import to_multiset, frame

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0　'sdtae1٣.!é漢🎬́\x00",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def whole():
    """Return the reference tiktoken encoder, which encodes a text without chunking it."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = byte_pairs.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(count)
    ]


@pytest.mark.parametrize("leaf_size", [1, 3, 16])
def test_encoding_matches_reference_for_any_leaf_size(whole, leaf_size):
    tokenizer = Tokenizer(leaf_size=leaf_size)
    for text in [
        *random_texts(leaf_size, 1000),
        "ab" * 700,
        " " * 900 + "x",
        "漢🎬" * 300,
    ]:
        token_ids = tokenizer.encode(text)
        assert token_ids == whole(text)
        assert tokenizer.decode(token_ids) == text.encode()


def test_encodes_long_whitespace_runs_and_unspaced_scripts(whole):
    tokenizer = Tokenizer(leaf_size=16)
    rng = random.Random(5)
    fragments = [
        "\n" * 1001,
        " " * 999,
        " ",
        "\xa0",
        "\x1c",
        "漢字" * 9,
        "，",
        "。",
        "x",
        "²",
        "_",
        "”",
    ]
    for _ in range(200):
        text = "".join(rng.choices(fragments, k=8))
        assert tokenizer.encode(text) == whole(text)
    text = "before" + " " * 1_200_000 + "after"
    assert Tokenizer().decode(Tokenizer().encode(text)) == text.encode()


def test_join_matches_reference_at_every_split_around_whitespace(whole):
    join = Tokenizer().join
    for space in filter(str.isspace, map(chr, range(0x3001))):
        text = f"it's {space}the{space} end  {space} of {space}{space} да 'll {space}"
        for split_at in range(len(text) + 1):
            assert join(whole(text[:split_at]), whole(text[split_at:])) == whole(
                text
            ), (space, split_at)


def test_corpus_token_counts_match_reference(spark, archive, whole):
    docs = spark.read.parquet(f"{archive}/documents.parquet").collect()
    result_df = byte_pairs.token_digests(spark, archive).select("doc_id", "n_tokens")
    assert to_multiset(result_df) == to_multiset(
        (doc.doc_id, len(whole(doc.text))) for doc in docs
    )


def test_join_is_associative_with_empty_sequence_as_identity(whole):
    join = Tokenizer().join
    texts = random_texts(0, 600)
    for a, b, c in zip(*[map(whole, texts)] * 3):
        assert join(join(a, b), c) == join(a, join(b, c))
        assert join([], a) == a == join(a, [])


def test_digests_match_reference_for_edge_case_rows(spark, whole):
    def build_expected_row(doc_id, text):
        token_ids = whole(text or "")
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        text_bytes = (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )

    result_df = encode_and_verify(make_edge_case_documents(spark), Tokenizer()).drop(
        "token_ids"
    )
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in EDGE_CASE_ROWS
    )
    assert encode_texts(documents(spark, []), Tokenizer()).isEmpty()


def test_null_ids_decode_to_null(spark):
    tokens_df = frame(
        spark, [(None, "old"), ([], "old")], "token_ids array<int>, decoded string"
    )
    assert [row.decoded for row in decode_tokens(tokens_df, Tokenizer()).collect()] == [
        None,
        b"",
    ]
