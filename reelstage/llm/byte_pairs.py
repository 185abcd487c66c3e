"""Byte-level BPE as a tree reduction over a monoid.

Token sequences form a monoid under ``join``, for which ``join(encode(a), encode(b))`` equals
``encode(a + b)``. A text is recursively halved into short leaves, which tiktoken encodes. Adjacent
results are then joined by re-encoding a window around their boundary.

Tokens outside the window can't change because no match of the split pattern contains whitespace
after a non-whitespace character, or punctuation after a letter or digit. Such a position, called
an *anchor*, ends a match regardless of context. The pattern has no lookbehind and uses lookahead
only after whitespace, so the two sides of an anchor are split, and hence merged, independently.
The position before a word's leading space is also an anchor: a match always starts there, and any
preceding whitespace is a single match, just as at the end of a text. This kind of anchor can be
detected from the token ID alone.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from reelstage.llm.batches import list_array, map_text_batches
from reelstage.llm.corpus import text_or_empty, read_corpus_table

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Punctuation: ASCII, Arabic, Indic, general, East Asian and full-width.
_MARKS = (
    r"!-/:-@\[-`{-~\u060c\u061f\u0964\u0965\u2010-\u2027"
    r"\u3001-\u3003\u3008-\u3011\uff01-\uff0f\uff1a-\uff20"
)
_ANCHOR = re.compile(rf"(?<=\S)[\t-\r ]|(?<=[^\W_])[{_MARKS}]|(?<=[A-Za-z])[0-9]")
# A space followed by a byte that cannot start a UTF-8 whitespace character.
_WORD_START = re.compile(rb" [^\x00-\x20\xc2\xe1-\xe3]")
# Whitespace as defined by the split pattern, whose regex engine overflows on very long runs of it.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_RUN = 1000
_LONG_SPACE = re.compile(rf"(?<!{_SPACE})({_SPACE}{{{_LONG_RUN},}})(?={_SPACE}|\Z)")
_INITIAL_WINDOW_TOKENS = 8


class Tokenizer:
    """BPE tokenizer backed by a rank file. ``leaf_size`` limits the characters or IDs per leaf."""

    def __init__(self, rank_file: str | None = None, leaf_size: int = 512):
        """Load ``rank_file``, which defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        if leaf_size < 1:
            raise ValueError("A leaf must hold at least one character.")
        self._rank_lines = Path(
            rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        ).read_bytes()
        self._leaf_size = leaf_size

    def __getstate__(self) -> dict:
        return {"_rank_lines": self._rank_lines, "_leaf_size": self._leaf_size}

    @cached_property
    def _leaves(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self._rank_lines.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def _word_starts(self) -> frozenset[int]:
        return frozenset(
            rank for token, rank in self._ranks.items() if _WORD_START.match(token)
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_at_once(self, text: str) -> list[int]:
        """Encode directly with tiktoken, bypassing the split pattern for long whitespace runs."""
        if len(text) < _LONG_RUN:
            return self._leaves.encode_ordinary(text)
        ids = []
        for index, segment in enumerate(_LONG_SPACE.split(text)):
            ids += (self._unsplit if index % 2 else self._leaves).encode_ordinary(
                segment
            )
        return ids

    def encode(self, text: str) -> list[int]:
        # Without an anchor, joining the halves would just re-encode the entire text.
        if len(text) <= self._leaf_size or not _ANCHOR.search(text):
            return self._encode_at_once(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Combine the encodings of two texts into the encoding of their concatenation."""
        prefix_end = len(left) - self._unsettled(left, at_end=True)
        suffix_start = self._unsettled(right, at_end=False)
        boundary_text = self._leaves.decode_bytes(
            left[prefix_end:] + right[:suffix_start]
        ).decode()
        return (
            left[:prefix_end]
            + self._encode_at_once(boundary_text)
            + right[suffix_start:]
        )

    def _unsettled(self, ids: list[int], at_end: bool) -> int:
        """Count the tokens to re-encode between one end of ``ids`` and a nearby anchor.

        Scan for a word-start token first. If none is nearby, fall back to decoding and searching
        windows that double in size.
        """
        window_size = _INITIAL_WINDOW_TOKENS
        word_starts = self._word_starts
        for count, token in enumerate(
            ids[: -window_size - 1 : -1] if at_end else ids[:window_size]
        ):
            if token in word_starts:
                return count + at_end
        while True:
            window = ids[-window_size:] if at_end else ids[:window_size]
            # Only a character at the window's inner edge can be incomplete.
            text = self._leaves.decode_bytes(window).decode(errors="ignore")
            if anchors := [match.start() for match in _ANCHOR.finditer(text)]:
                break
            if window_size >= len(ids):
                return len(ids)
            window_size *= 2
        remaining_bytes = len(
            (text[anchors[-1] :] if at_end else text[: anchors[0]]).encode()
        )
        tokens = reversed(window) if at_end else iter(window)
        count = 0
        while remaining_bytes:
            remaining_bytes -= len(self._leaves.decode_single_token_bytes(next(tokens)))
            count += 1
        return count


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``, with no special-token handling.

    Null or empty text yields no tokens. All rows, including duplicates, and all other columns are
    preserved. An existing ``token_ids`` column is replaced.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return _to_id_list_array([tokenizer.encode(text) for text in texts.to_pylist()])

    return docs.withColumn(
        "token_ids", map_text_batches(encode, text_or_empty("text"), "array<int>")
    )


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    Null ``token_ids`` decode to null. An out-of-vocabulary ID raises an error.
    """

    @arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        id_lists = (
            row.values.to_numpy().tolist() if row.is_valid else None for row in rows
        )
        return pa.array(
            (None if ids is None else tokenizer.decode(ids) for ids in id_lists),
            pa.binary(),
        )

    return encoded.withColumn("decoded", decode("token_ids"))


def encode_and_verify(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the IDs and decoded bytes.

    IDs are hashed as little-endian 32-bit integers, the format that training jobs read.
    Each block is encoded and decoded in one worker to avoid transferring IDs between workers.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text) for text in texts.to_pylist()]
        id_lists = _to_id_list_array(encoded)
        packed = (row.values.to_numpy().astype("<u4") for row in id_lists)
        columns = [
            _sha256_digests(packed),
            _sha256_digests(map(tokenizer.decode, encoded)),
            id_lists,
        ]
        return pa.StructArray.from_arrays(
            columns, ["ids_sha256", "decoded_sha256", "token_ids"]
        )

    schema = "ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    results = docs.select(
        "doc_id",
        map_text_batches(round_trip, text_or_empty("text"), schema).alias("found"),
    )
    n_tokens = size("found.token_ids").cast("long").alias("n_tokens")
    return results.select("doc_id", n_tokens, "found.*")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests used to verify the round trip."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return encode_and_verify(docs, Tokenizer()).drop("token_ids")


def _to_id_list_array(encoded: list[list[int]]) -> pa.Array:
    ids = [np.array(row, np.int32) for row in encoded]
    return list_array(
        [len(row) for row in ids], np.concatenate([np.empty(0, np.int32), *ids])
    )


def _sha256_digests(contents: Iterable) -> pa.Array:
    return pa.array(
        (hashlib.sha256(content).hexdigest() for content in contents), pa.string()
    )
