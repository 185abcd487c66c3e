"""Table loading and DataFrame helpers shared by the corpus operators.

Operators read the columns ``doc_id`` (an integer) and ``text``. Together they form a document's
composite key, so different texts stay distinct even when their IDs are null or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from reelstage import settings
from reelstage.operators.joins import join_on, lookup_join
from reelstage.sources.scratch import measure
from reelstage.sources.storage import Location

IDENTITY_COLUMNS = ["doc_id", "text_hash"]

_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file across all cores."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(location.uri)
    parallelism = spark.sparkContext.defaultParallelism
    status = location.file_system.getFileStatus(location.path)
    if status.isFile() and status.getLen() < parallelism * _SMALL_BYTES_PER_CORE:
        return df.repartition(parallelism, df.columns[0])
    return df


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def identity_columns() -> list[Column]:
    """Return the expressions that compute ``IDENTITY_COLUMNS`` for a documents table."""
    return [
        col("doc_id").cast("long"),
        xxhash64(text_or_empty("text")).alias("text_hash"),
    ]


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training, one of ``num_folds``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ID column, ``row``. IDs are only stable once the result is materialized."""
    return df.withColumn("row", monotonically_increasing_id())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on potentially skewed keys to a ``lookup`` table with large values and one row per key.

    Rows are salted by ``salt_by`` to spread each key across tasks, and lookup rows are replicated
    only for the salts that occur. ``df`` is read twice, so it should be materialized.
    """
    num_salts = settings.get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_keys = salted.select(*keys, "_salt").distinct()
    replicated = join_on(
        salted_keys, lookup.hint("merge"), keys, "inner", nulls_match=True
    )
    return join_on(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, nulls_match=True
    ).drop("_salt")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` in ``decisions``, preserving all columns.

    ``decisions`` has one row per row of ``docs``. If several rows share an ID and text and only one
    is marked ``kept``, they are deduplicated to a single row.
    """
    removals = measure(
        decisions.groupBy(*IDENTITY_COLUMNS)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
        .drop("all_stay"),
        repeated=count_if("one_stays"),
    )
    keyed_docs = docs.select(*identity_columns(), struct("*").alias("document"))
    kept_docs = lookup_join(
        keyed_docs, removals.frame, IDENTITY_COLUMNS, "anti", nulls_match=True
    )
    if removals.metrics["repeated"]:
        duplicates = lookup_join(
            keyed_docs,
            removals.frame.filter("one_stays"),
            IDENTITY_COLUMNS,
            "semi",
            nulls_match=True,
        )
        kept_docs = kept_docs.unionByName(duplicates.dropDuplicates(IDENTITY_COLUMNS))
    return kept_docs.select("document.*")
