"""Tokenize documents and split them into pieces that fit a training sequence.

A tokenizer spends most of its time re-encoding repeated words. To avoid that, each batch of texts
is split at boundaries where a byte-level tokenizer always splits, each distinct word is encoded
once, and each text's token ids are gathered from the encoded words.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from reelstage.llm.batches import (
    blocks,
    counts_to_offsets,
    concat_ranges,
    array_from_bytes,
    text_bytes,
)
from reelstage.llm.corpus import text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
# Trainers read token ids as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SHARING_BYTES = 32 << 20
_WORDS_PER_CALL = 4096
_SINGLE_WORD_PATTERN = r"^ ?\p{L}+$"
_PLAIN_WORD_BYTES = 256
_WORD_ENDS = ",.;:!?\n"
# UTF-8 lead bytes of all whitespace characters, including control characters.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


class WordEncoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_starts = bytes(token.content.encode()[0] for token in added_tokens)
        self._may_cut = _splits_at_words(self._tokenizer)
        self._ranks = (
            _ranks(self._tokenizer, json.loads(definition)) if self._may_cut else {}
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text offsets for each block of texts."""
        data, text_offsets = text_bytes(texts)
        word_offsets = self._word_starts(data, text_offsets)
        words = array_from_bytes(data, word_offsets, pa.string()).dictionary_encode()
        token_counts, word_token_ids = self._encode_words(words.dictionary)
        word_indexes = words.indices.to_numpy()
        token_offsets = counts_to_offsets(token_counts)
        text_word_offsets = np.searchsorted(word_offsets, text_offsets)
        for rows in blocks(texts):
            word_bounds = text_word_offsets[rows.start : rows.stop + 1]
            block_words = word_indexes[word_bounds[0] : word_bounds[-1]]
            ids = word_token_ids[
                concat_ranges(token_offsets[block_words], token_counts[block_words])
            ]
            yield rows, ids, counts_to_offsets(token_counts[block_words])[
                word_bounds - word_bounds[0]
            ]

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where text can be split without changing its token ids.

        The byte-level regex starts a match at every space followed by non-whitespace, and at every
        punctuation mark after a letter. For other tokenizers, texts are not split.
        """
        is_start = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_unsafe = _byte_mask(_WHITESPACE_LEAD_BYTES + self._added_starts)
            space_offsets = np.flatnonzero(data[:-1] == ord(" "))
            is_start[space_offsets[~is_unsafe[data[space_offsets + 1]]]] = True
            # Don't split at a trailing space: the byte after it belongs to the next text.
            is_start[text_offsets[text_offsets > 0] - 1] = False
            is_letter = _byte_mask(string.ascii_letters.encode())
            for punctuation in _WORD_ENDS.encode():
                preceding_offsets = np.flatnonzero(data[1:] == punctuation)
                is_start[preceding_offsets[is_letter[data[preceding_offsets]]] + 1] = (
                    True
                )
        is_start[text_offsets] = True
        return np.flatnonzero(is_start)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each word and the concatenated token ids."""
        token_counts, ids = [], [np.empty(0, TOKEN_DTYPE)]
        is_plain = pc.and_(
            pc.match_substring_regex(words, _SINGLE_WORD_PATTERN), bool(self._ranks)
        )
        is_plain = pc.and_(
            is_plain, pc.less(pc.binary_length(words), _PLAIN_WORD_BYTES)
        )
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch, plain_mask = (
                values[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
                for values in (words, is_plain)
            )
            fallback_encodings = self._tokenizer.encode_batch_fast(
                list(batch[~plain_mask]), add_special_tokens=False
            )
            fallback_ids = (encoding.ids for encoding in fallback_encodings)
            encoded = [
                self._merge(w) if use_fast_path else next(fallback_ids)
                for w, use_fast_path in zip(batch, plain_mask)
            ]
            token_counts += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE))
        return np.array(token_counts, np.int64), np.concatenate(ids)

    @cached_property
    def _merge(self) -> Callable[[str], list[int]]:
        """Encoder for words that need no splitting, several times faster than ``tokenizers``."""
        options = {
            "pat_str": ".+",
            "mergeable_ranks": self._ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("words", **options).encode_ordinary


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter.
    Output rows have ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``token_ids``,
    serialized as :data:`TOKEN_DTYPE` bytes. Null or empty text produces a single one-token piece,
    duplicate rows produce duplicate pieces, null ids are preserved, and other columns are dropped.
    ``tokenizer_file`` is a ``tokenizers`` JSON definition and defaults to ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``. The tokenizer adds no special tokens.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoder = WordEncoder(path.read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for block in blocks(batch["text"], _SHARING_BYTES):
                doc_ids = batch["doc_id"][block]
                for rows, ids, offsets in encoder.encode(batch["text"][block]):
                    ids_with_eos = np.insert(ids, offsets[1:], end_id)
                    yield _build_pieces_batch(
                        doc_ids[rows], ids_with_eos, np.diff(offsets) + 1, capacity
                    )

    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            t.lstrip or t.rstrip or set(t.content) & set(f" {_WORD_ENDS}")
            for t in added_tokens
        )
    )


def _ranks(tokenizer: Tokenizer, definition: dict) -> dict[bytes, int]:
    """Return the vocabulary as BPE merge ranks, or an empty dict if they might change token ids.

    Merging by rank is safe if ids follow the merge order and every merged token encodes as itself.
    """
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in definition["model"].get("merges", [])
    ]
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    char_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    encoded = [tokenizer.model.tokenize(token) for token in alphabet + merged_tokens]
    ids = [tokens[0].id for tokens in encoded if len(tokens) == 1]
    if (
        not merged_tokens
        or len(set(ids)) < len(encoded)
        or ids[256:] != sorted(ids[256:])
    ):
        return {}
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in zip(alphabet + merged_tokens, ids)
    }


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
):
    pieces_per_doc = (token_counts - 1) // capacity + 1
    doc_indexes = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
    piece_indexes = concat_ranges(np.zeros_like(token_counts), pieces_per_doc)
    ends = (
        token_counts[doc_indexes]
        - (pieces_per_doc[doc_indexes] - 1 - piece_indexes) * capacity
    )
    lengths = np.minimum(ends, capacity)
    token_ids = array_from_bytes(
        ids.view(np.uint8),
        counts_to_offsets(lengths) * TOKEN_DTYPE.itemsize,
        pa.binary(),
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_indexes),
            piece_indexes.astype(np.int32),
            ends - lengths,
            lengths,
            token_ids,
        ],
        ["doc_id", "piece", "start", "length", "token_ids"],
    )
