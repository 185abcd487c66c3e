"""Deduplication and upsert operators for records that are delivered more than once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from reelstage import settings
from reelstage.operators.joins import lookup_join
from reelstage.parallel import run_in_parallel
from reelstage.sources.versioned import Table, Version

_ROW_POSITION_COLUMNS = ["_file", "_row"]
_MASKED_ROW_BYTES = 24


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``; nulls sort lowest.

    This uses an aggregation, so each task keeps one row per key before the shuffle, regardless of
    key skew. Columns outside ``order_by`` break any remaining ties.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def cluster_by_keys(
    draft: Version, table: Table, keys: Sequence[str], max_files: int
) -> None:
    """Rewrite a table into at most ``max_files`` files, range-partitioned by ``keys``.

    Afterwards, :func:`replace_by_keys` reads and rewrites only a few files for a narrow key range,
    such as recent invoices. A hot key is split across several files.
    """
    if draft.has(table):
        salt = xxhash64("_metadata.file_name", "_metadata.file_block_start")
        salted = draft.read(table).withColumn("_origin", salt)
        partitioned = salted.repartitionByRange(max_files, *keys, "_origin")
        draft.replace(table, partitioned.sortWithinPartitions(*keys))


def replace_by_keys(
    draft: Version, table: Table, keys: DataFrame, updates: DataFrame
) -> None:
    """Replace all table rows matching ``keys`` with ``updates``. ``keys`` must be distinct.

    Only the key columns are scanned, and only within the range of ``keys``. Matching rows are
    masked (soft-deleted) and stay in their files, so a merge writes no more than its batch however
    scattered the keys are. Masked rows are purged only once the mask exceeds the broadcast limit.
    """
    if not draft.has(table):
        draft.append(table, updates)
        return
    spark, key_cols = keys.sparkSession, keys.columns
    min_key, max_key = keys.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
    in_range = col(key_cols[0]).between(lit(min_key), lit(max_key))
    candidates = (
        _read_with_row_positions(draft, table)
        .filter(in_range)
        .select(*key_cols, *_ROW_POSITION_COLUMNS)
    )
    matches = lookup_join(candidates, keys, key_cols, "semi")
    run_in_parallel(
        spark,
        lambda: draft.append(table.mask, matches),
        lambda: draft.append(table, updates),
    )
    masked_count = draft.read(table.mask).count()
    if not masked_count:
        draft.drop(table.mask)
    elif masked_count * _MASKED_ROW_BYTES > settings.get_max_broadcast_bytes(spark):
        purge_masked_rows(draft, table)


def purge_masked_rows(draft: Version, table: Table) -> None:
    """Remove masked rows by rewriting only the files that contain them."""
    if draft.has(table.mask):
        mask = draft.read(table.mask)
        draft.drop(table.mask)
        # Safe to collect: one name per file is no larger than Spark's own file listing.
        (affected_files,) = mask.agg(collect_set("_file")).first()
        file_rows = _read_with_row_positions(draft, table).filter(
            col("_file").isin(affected_files)
        )
        draft.append(table, lookup_join(file_rows, mask, _ROW_POSITION_COLUMNS, "anti"))
        draft.retire(table, affected_files)


def rewrite_matches(
    draft: Version,
    table: Table,
    key: Column,
    keys: DataFrame,
    change: Callable[[DataFrame], DataFrame],
) -> int:
    """Rewrite the files containing a row whose ``key`` is in ``keys``, which must be distinct.

    ``change`` receives all rows of those files with an ``is_match`` flag and returns their
    replacements. Other files are left untouched. Returns the number of matching rows.
    """
    if not draft.has(table):
        return 0
    existing = _read_with_row_positions(draft, table).withColumn("_key", key)
    lookup = keys.toDF("_key").withColumn("is_match", lit(True))
    matches = lookup_join(existing.select("_key", "_file"), lookup, ["_key"], "semi")
    match_count, affected_files = matches.agg(count("*"), collect_set("_file")).first()
    if match_count:
        flagged = lookup_join(
            existing.filter(col("_file").isin(affected_files)), lookup, ["_key"]
        )
        draft.append(table, change(flagged.fillna({"is_match": False})))
        draft.retire(table, affected_files)
    return match_count


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, dropping rows without a positive count.

    Large counts are split into chunks and distributed across tasks.
    """
    chunk_size = settings.get_max_task_rows(df.sparkSession)
    copies = col(count_col)
    chunk_offsets = explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    chunks = df.filter(copies > 0).withColumn("_first", chunk_offsets)
    partitioned = chunks.repartition(
        settings.get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_indices = sequence(lit(1), least(lit(chunk_size), copies - col("_first")))
    return partitioned.withColumn("_first", explode(copy_indices)).drop(
        count_col, "_first"
    )


def _read_with_row_positions(draft: Version, table: Table) -> DataFrame:
    """Read a table, adding the file name ``_file`` and row index ``_row`` (null unless Parquet)."""
    row_index = (
        col("_metadata.row_index") if table.file_format == "parquet" else lit(None)
    )
    return draft.read(table).withColumns(
        {"_file": col("_metadata.file_name"), "_row": row_index}
    )
