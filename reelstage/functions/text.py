"""Tokenization and keyword matching for free text.

Text is lowercased and split on ASCII whitespace. Punctuation and markup stay attached to their
token, so ``good.`` and ``good<br`` do not match the token ``good``.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    reverse,
    rlike,
    rtrim,
    split,
    transform,
    when,
)

from reelstage.functions.stop_words import ENGLISH_STOP_WORDS

# Token delimiters: exactly the characters that \s matches in Spark regexes.
WHITE_SPACE = " \t\n\x0b\f\r"
# Default keyword for labeling a review as positive.
KEYWORD = "good"


def split_tokens(text: Column) -> Column:
    """Lowercase the text and split it on each whitespace character, keeping empty tokens."""
    return split(lower(text), r"\s")


def tokens(text: Column) -> Column:
    """Tokenize text like Spark ML's ``Tokenizer``, except that null input returns null.

    Only trailing empty tokens are dropped. The empty string yields one token.
    """
    trimmed = rtrim(text, lit(WHITE_SPACE))
    is_whitespace = (trimmed == "") & (text != "")
    return when(is_whitespace, array().cast("array<string>")).otherwise(
        split_tokens(trimmed)
    )


def extract_words(text: Column) -> Column:
    """Split lowercase text into words for models, dropping punctuation and line-break tags."""
    cleaned = replace(text, lit("<br />"), lit(" "))
    return array_remove(split(cleaned, r"""[ \t\n\x0B\f\r\xA0.,!?;:"()]+"""), "")


def is_stop_word(
    token: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Check whether a lowercase token is a stop word."""
    return token.isin([word.lower() for word in stop_words])


def is_content_word(token: Column) -> Column:
    """Check that a lowercase token is neither empty nor an English stop word."""
    return ~is_stop_word(token, ("", *ENGLISH_STOP_WORDS))


def has_partial_token_match(text: Column, word: str) -> Column:
    """Check whether any token contains the lowercase ``word`` as a proper substring."""
    return rlike(*_build_word_search(text, [word], r"{word}(?:\S|(?<=\S{word}))"))


def preceding_tokens(text: Column, word: str) -> Column:
    """Return the non-empty token before each token equal to ``word``, or an empty string."""
    # Match in reverse so the pattern starts with the word and most positions fail on one character.
    reversed_word = re.escape(word[::-1])
    pattern = rf"{reversed_word}(?<!\S{reversed_word})(?!\S)(?=\s*+(\S*+))"
    matches = regexp_extract_all(reverse(lower(text)), lit(pattern))
    return reverse(transform(matches, reverse))


def without_stop_words(
    words: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words from a token array, ignoring case and preserving order and duplicates."""
    return F.filter(words, lambda word: ~is_stop_word(lower(word), stop_words))


def count_keyword_matches(
    text: Column,
    keywords: Sequence[str],
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> Column:
    """Count the tokens that equal a keyword, excluding stop words; null for null text."""
    return regexp_count(*_build_keyword_search(text, keywords, stop_words))


def has_keyword(
    text: Column,
    keywords: Sequence[str],
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> Column:
    """Check whether any token equals a keyword, excluding stop words; null for null text."""
    return rlike(*_build_keyword_search(text, keywords, stop_words))


def bool_to_int(flag: Column) -> Column:
    """Return 1 for true, and 0 for false or null."""
    return when(flag, 1).otherwise(0)


def positive_review(text: Column, keywords: Sequence[str] = (KEYWORD,)) -> Column:
    """Return the sentiment label: 1 if any token is a keyword, otherwise 0."""
    return bool_to_int(has_keyword(text, keywords))


def _build_keyword_search(
    text: Column, keywords: Sequence[str], stop_words: Collection[str]
) -> tuple[Column, Column]:
    """Return the text to search and a regex that matches keyword tokens without tokenizing."""
    excluded_words = {word.lower() for word in stop_words} | {""}
    valid_keywords = [
        word
        for word in dict.fromkeys(keyword.lower() for keyword in keywords)
        if word not in excluded_words and not set(word) & set(WHITE_SPACE)
    ]
    return _build_word_search(text, valid_keywords, r"{word}(?<!\S{word})(?!\S)")


def _build_word_search(
    text: Column, words: Sequence[str], template: str
) -> tuple[Column, Column]:
    """Return the text to search and a regex matching ``template`` for any of the lowercase words.

    The template should start with the word, so most positions fail on the first character.
    """
    pattern = (
        "|".join(template.format(word=re.escape(word)) for word in words) or "(?!)"
    )
    # "k" and "i" are the only ASCII letters produced by lowercasing a non-ASCII letter, so most
    # words can be matched without a lowercased copy of the text.
    if all(
        word.isascii() and "k" not in word and not word.endswith("i") for word in words
    ):
        return text, lit(f"(?i){pattern}")
    return lower(text), lit(pattern)
