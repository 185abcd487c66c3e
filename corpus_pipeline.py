"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``. The first four filter the rows of ``docs`` and preserve
all input columns, regardless of their names. Every stage accepts an empty DataFrame.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from reelstage.llm.byte_pairs import Tokenizer, encode_and_verify
from reelstage.llm.corpus import filter_kept_documents, read_corpus_table
from reelstage.llm.decontamination import drop_contaminated
from reelstage.llm.exact_duplicates import find_exact_duplicates
from reelstage.llm.language_id import fit_language_model, filter_by_language
from reelstage.llm.near_duplicates import find_near_duplicates
from reelstage.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not in one of ``languages``.

    ``languages`` defaults to all values of the ``lang`` column. If there are none, every text with
    a letter is kept. A row does not need its own ``lang`` label to be kept, and duplicate rows are
    kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs), languages)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null and blank texts are treated as equal, null ids sort last, and identical rows are reduced
    to one.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by 80% five-word shingle similarity.

    Texts without words are always kept. Null ids sort last, and identical rows that contain words
    are reduced to one.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing a passage from the ``benchmark`` table; keep null and empty texts."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and digests of the ids and decoded text (none for null text)."""
    return encode_and_verify(docs, Tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
