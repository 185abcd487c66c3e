"""Idempotent incremental loading of purchase files, deduplicated by file name and content."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reelstage import schemas
from reelstage.functions.fingerprints import HASH_COLUMNS, fingerprint, row_hashes
from reelstage.functions.values import time_literal
from reelstage.operators.joins import lookup_join
from reelstage.parallel import run_in_parallel
from reelstage.plans.purchases import (
    PURCHASES,
    validate_purchases,
    with_validation_flags,
)
from reelstage.plans.screening import DONE, REFUSED, build_file_report
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure, scratch_path, materialize
from reelstage.sources.versioned import Table, TableFolder

LEDGER = Table(
    "ledger",
    schemas.schema(
        schemas.DELIVERY_METADATA,
        status=schemas.TEXT,
        duplicate_of=schemas.TEXT,
        rows_read=schemas.COUNT,
        rows_loaded=schemas.COUNT,
        fault=schemas.TEXT,
        fingerprint=schemas.TEXT,
    ),
)


def load_new_files(raw_df: DataFrame, store: TableFolder) -> None:
    """Process every ``source_file`` that is not yet in the ledger.

    A file with the same rows as an earlier one is a ``duplicate``. Otherwise it is ``refused`` for
    an invalid value or ``loaded``. Rows and ledger entries are committed atomically, so an
    interrupted run can't cause a file to load twice. A run without new files is a no-op.
    """
    version = store.current()
    ledger_df = version.read(LEDGER)
    new_df = lookup_join(
        raw_df, ledger_df.select("source_file"), ["source_file"], "anti"
    )
    hashed_df = new_df.withColumns(row_hashes(PURCHASE_COLUMNS))
    validated = measure(
        with_validation_flags(validate_purchases(hashed_df)).select(
            *PURCHASE_COLUMNS,
            *schemas.DELIVERY_METADATA.names,
            *HASH_COLUMNS,
            "fault",
            "dropped"
        )
    )
    if not validated.rows:
        return
    entries_df = materialize(_build_ledger_entries(validated.frame, ledger_df))
    skipped_df = entries_df.filter(col("status") != "loaded").select("source_file")
    df = lookup_join(
        validated.frame.filter(~col("dropped")), skipped_df, ["source_file"], "anti"
    )
    with version.change() as draft:
        run_in_parallel(
            raw_df.sparkSession,
            lambda: draft.append(PURCHASES, df),
            lambda: draft.append(LEDGER, entries_df),
        )


def purchase_incremental_load(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2022, 2, 15)
) -> DataFrame:
    """Load the files that arrived before ``first_run``, then all files, and return the ledger."""
    raw_df = read_table(spark, data_dir, "purchase_raw")
    store = TableFolder(spark, scratch_path(spark, "purchases"))
    initial_df = raw_df.filter(col("arrived_at") < time_literal(first_run))
    initial_files_df = initial_df.select("source_file").distinct()
    load_new_files(
        lookup_join(raw_df, initial_files_df, ["source_file"], "semi"), store
    )
    load_new_files(raw_df, store)
    return store.read(LEDGER).drop("fault", "fingerprint")


def _build_ledger_entries(validated_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Build ledger entries for new files. Only the first file per fingerprint may be loaded."""
    files_df = build_file_report(
        validated_df, F.min("arrived_at").alias("arrived_at"), fingerprint()
    )

    def select_candidates(entries_df: DataFrame, is_new: bool) -> DataFrame:
        sort_key = struct(lit(is_new).alias("is_new"), "arrived_at", "source_file")
        return entries_df.select("fingerprint", sort_key.alias("rank"))

    first_files_df = (
        select_candidates(ledger_df, False)
        .unionByName(select_candidates(files_df, True))
        .groupBy("fingerprint")
        .agg(F.min("rank")["source_file"].alias("first_file"))
    )
    is_original = col("first_file") == col("source_file")
    status = when(~is_original, "duplicate").when(col("status") == DONE, "loaded")
    return lookup_join(files_df, first_files_df, ["fingerprint"]).withColumns(
        {
            "status": status.otherwise(REFUSED),
            "duplicate_of": when(~is_original, col("first_file")),
            "rows_loaded": when(is_original, col("rows_added")).otherwise(0),
        }
    )
