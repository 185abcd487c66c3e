"""DuckDB reference queries that tests use to verify the output of the review jobs."""

from reelstage.functions.stop_words import ENGLISH_STOP_WORDS

STOP_WORDS = "[{}]".format(
    ", ".join("'{}'".format(w.replace("'", "''")) for w in ENGLISH_STOP_WORDS)
)
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"

# Every review row with its ``tokens``, its ``clean`` tokens (stop words removed) and its label.
TOKENIZED = f"""
    SELECT *, list_filter(tokens, lambda t: NOT list_contains({STOP_WORDS}, t)) AS clean,
           coalesce(list_contains(tokens, 'good'), false)::INT AS positive_review
    FROM (
        SELECT *, CASE WHEN regexp_full_match(review_str, '{_WHITESPACE_PATTERN}+') THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(
                           regexp_replace(lower(review_str), '{_WHITESPACE_PATTERN}+$', ''), '{_WHITESPACE_PATTERN}')
                  END AS tokens
        FROM movie_reviews)
"""

# The same rows as they would be read from CSV, with empty strings converted to null.
LABELLED = f"""
    SELECT nullif(cid, '') AS cid, nullif(id_review, '') AS id_review,
           nullif(review_str, '') AS review_str, positive_review, source_file, arrived_at
    FROM ({TOKENIZED})
"""

CURRENT_REVIEWS = f"""
    SELECT * FROM ({LABELLED}) WHERE id_review IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_review
        ORDER BY arrived_at DESC, review_str DESC NULLS LAST, cid DESC NULLS LAST) = 1
"""

REVIEW_LABELS_SQL = f"SELECT cid, id_review, positive_review FROM ({LABELLED})"

CURRENT_LABELS_SQL = (
    f"SELECT id_review, cid, positive_review, arrived_at FROM ({CURRENT_REVIEWS})"
)

TOKEN_COUNTS_SQL = f"""
    SELECT id_review, len(tokens)::INT AS token_count,
           CASE WHEN len(tokens) = 0 THEN '' ELSE array_to_string(tokens, ' ') END AS review_words
    FROM ({TOKENIZED})
"""

STOP_WORD_COUNTS_SQL = f"""
    SELECT id_review, len(clean)::INT AS kept_count,
           (len(tokens) - len(clean))::INT AS removed_count,
           CASE WHEN len(clean) = 0 THEN '' ELSE array_to_string(clean, ' ') END AS words_clean
    FROM ({TOKENIZED})
"""

KEYWORD_HITS_SQL = f"""
    SELECT cid, id_review, keyword_hits, keyword_hits > 0 AS has_keyword,
           coalesce(keyword_hits > 0, false)::INT AS positive_review
    FROM (
        SELECT *, len(list_filter(clean, lambda t: t IN ('good', 'great', 'superb', 'very')))::INT
                  AS keyword_hits
        FROM ({TOKENIZED}))
"""

TOKENS_SQL = f"""
    SELECT id_review, (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS token
    FROM ({TOKENIZED})
"""

CONTENT_WORDS_SQL = f"""
    SELECT id_review, (generate_subscripts(clean, 1) - 1)::INT AS position, unnest(clean) AS token
    FROM ({TOKENIZED})
"""

KEYWORD_FLAG_SQL = f"""
    SELECT cid, id_review, list_contains(clean, 'good') AS positive_review FROM ({TOKENIZED})
"""

FLAG_AS_INT_SQL = f"SELECT cid, id_review, positive_review FROM ({TOKENIZED})"
