"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = "row document found score kept spans leaks size shard root digest text_hash _salt".split()
LONG_TEXT = " ".join(f"w{n * n % 9973}" for n in range(60_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, LONG_TEXT),
    (5, "twice"),
    (5, "twice"),
    (None, "no id"),
]


def documents(spark, texts):
    return frame(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Build a DataFrame of null, empty, long and duplicate rows, plus conflicting column names."""
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return frame(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{DOCUMENT_SCHEMA}, {extra_schema}",
    )


def random_text(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    )


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
