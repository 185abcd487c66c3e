"""Load purchases with row-level validation, quarantining invalid rows for manual review."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, count_if, get, when

from reelstage import schemas
from reelstage.functions.values import null_if_missing
from reelstage.parallel import run_in_parallel
from reelstage.plans.purchases import (
    LOADED,
    NO_CUSTOMER,
    PURCHASES,
    REJECTED,
    validate_purchases,
)
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure, scratch_path
from reelstage.sources.versioned import Table, TableFolder

PURCHASE_QUARANTINE = Table(
    "quarantine", schemas.schema(schemas.PURCHASE_FEED, bad_columns=schemas.TEXT)
)
# The columns that identify a row in the outcome report.
_IDENTIFIER_COLUMNS = ("invoice_number", "stock_code")


@dataclass(frozen=True)
class ValidatedFeed:
    """A materialized, typed purchase feed, with counts of all rows and of rows missing a customer.

    A row's raw strings are retained in the ``original`` array only where they are needed.
    """

    frame: DataFrame
    rows_read: int
    rows_dropped: int
    metrics: dict

    @property
    def loaded(self) -> DataFrame:
        """The typed rows that passed validation."""
        return self.frame.filter(col("outcome") == LOADED)

    @property
    def rejected(self) -> DataFrame:
        """The rows to quarantine, with their unmodified raw values."""
        rejected_df = self.frame.filter(col("outcome") == REJECTED)
        return rejected_df.withColumns(
            {name: _original_value(name) for name in PURCHASE_COLUMNS}
        )

    @property
    def outcomes(self) -> DataFrame:
        """The outcome of each row, identified by its untruncated invoice number and stock code."""
        id_columns = (
            coalesce(null_if_missing(_original_value(name)), name).alias(name)
            for name in _IDENTIFIER_COLUMNS
        )
        return self.frame.select("source_file", *id_columns, "outcome", "bad_columns")


def validate_rows(
    df: DataFrame, required: Sequence[str] = (), **metrics: Column
) -> ValidatedFeed:
    """Validate and materialize a feed. A null in any ``required`` column also rejects its row."""
    outcome = col("outcome")
    validated_df = validate_purchases(
        df.withColumn("original", array(*PURCHASE_COLUMNS))
    )
    if required:
        null_columns = concat_ws(
            ",", *(when(col(name).isNull(), name) for name in required)
        )
        is_incomplete = (outcome == LOADED) & (null_columns != "")
        validated_df = validated_df.withColumns(
            {
                "outcome": when(is_incomplete, REJECTED).otherwise(outcome),
                "bad_columns": when(is_incomplete, null_columns).otherwise(
                    col("bad_columns")
                ),
            }
        )
    keep_raw = outcome == REJECTED
    for name in _IDENTIFIER_COLUMNS:
        keep_raw |= ~col(name).eqNullSafe(col("given")[name])
    pruned_df = validated_df.withColumn(
        "original", when(keep_raw, col("original"))
    ).drop("given")
    result = measure(pruned_df, dropped=count_if(outcome == NO_CUSTOMER), **metrics)
    return ValidatedFeed(
        result.frame, result.rows, result.metrics["dropped"], result.metrics
    )


def load_with_quarantine(raw_df: DataFrame, store: TableFolder) -> DataFrame:
    """Atomically append valid rows and quarantine invalid ones. Return each row's outcome.

    The change is committed only if the written and dropped row counts add up to the input count.
    """
    validated = validate_rows(raw_df)
    with store.change() as draft:
        written_counts = run_in_parallel(
            raw_df.sparkSession,
            lambda: draft.append(PURCHASES, validated.loaded).count(),
            lambda: draft.append(PURCHASE_QUARANTINE, validated.rejected).count(),
        )
        if sum(written_counts) + validated.rows_dropped != validated.rows_read:
            raise RuntimeError(
                f"{validated.rows_read} rows were read, but {written_counts[0]} loaded, "
                f"{written_counts[1]} rejected and {validated.rows_dropped} dropped."
            )
    return validated.outcomes


def purchase_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole purchase feed with row-level validation and return each row's outcome."""
    store = TableFolder(spark, scratch_path(spark, "purchases"))
    return load_with_quarantine(read_table(spark, data_dir, "purchase_raw"), store)


def _original_value(name: str) -> Column:
    return get("original", PURCHASE_COLUMNS.index(name))
