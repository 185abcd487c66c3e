"""File-level validation: each input file is accepted or rejected as a whole.

All files in a run are validated in one pass and written in one job, regardless of file count.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from reelstage import schemas
from reelstage.operators.joins import lookup_join
from reelstage.parallel import run_in_parallel
from reelstage.sources.csv_layout import NO_RECORDS, Layout
from reelstage.sources.csv_scan import Validator, materialize_validated
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.scratch import measure
from reelstage.sources.versioned import Table, TableFolder

log = logging.getLogger(__name__)

DONE, REFUSED = "done", "refused"
# Placeholder error for every listed file; it applies only if nothing is read from that file.
EMPTY_FILE = "empty file"
FILE_REPORT_SCHEMA = schemas.schema(
    source_file=schemas.TEXT,
    status=schemas.TEXT,
    rows_read=schemas.COUNT,
    rows_dropped=schemas.COUNT,
    rows_added=schemas.COUNT,
    faulty_rows=schemas.COUNT,
    fault=schemas.TEXT,
)
FILE_REPORTS = Table("files", FILE_REPORT_SCHEMA)
_MAX_LOGGED_FILES = 100


@dataclass(frozen=True)
class Screened:
    """The ``rows`` to stage and a ``report`` with one :data:`FILE_REPORT_SCHEMA` row per file."""

    rows: DataFrame
    report: DataFrame

    def stage(
        self, write_fn: Callable[[DataFrame], None], report_path: str | None
    ) -> DataFrame:
        """Write the rows without ``source_file`` and save the report if the write succeeds."""
        return append_report(
            self.report, report_path, lambda: write_fn(self.rows.drop("source_file"))
        )


def validate_files(
    source: Deliveries | DataFrame,
    layout: Layout,
    validator: Validator,
    *extra_aggs: Column,
) -> Screened:
    """Reject each ``source_file`` with a ``fault`` and filter ``dropped`` rows out of the rest.

    ``validator`` supplies these columns, either for records parsed using ``layout`` or for an
    existing DataFrame. Its output is materialized so that parsing runs only once. The report covers
    every file and includes any ``extra_aggs``. Files from which nothing was read are rejected.
    """
    if isinstance(source, Deliveries):
        validated = source.read_once(layout, validator)
        placeholders = source.listing.select(
            "source_file", lit(EMPTY_FILE).alias("fault")
        )
        report_input = validated.rows.unionByName(
            placeholders, allowMissingColumns=True
        )
    else:
        validated = materialize_validated(validator(source))
        report_input = validated.rows
    report = build_file_report(report_input, *extra_aggs)
    valid_rows = validated.rows.filter(col("fault").isNull() & ~col("dropped")).drop(
        "fault", "dropped"
    )
    if not validated.may_have_faults:
        return Screened(valid_rows, report)
    report = materialize_report(report)
    rejected_files = report.filter(col("status") == REFUSED).select("source_file")
    return Screened(
        lookup_join(valid_rows, rejected_files, ["source_file"], "anti"), report
    )


def coalesce_record_error(df: DataFrame, error: Column) -> Column:
    """Return the parse error in ``record_fault`` if present and non-null, otherwise ``error``."""
    return coalesce("record_fault", error) if "record_fault" in df.columns else error


def append_report(
    report: DataFrame,
    report_path: str | None,
    action: Callable[[], None] = lambda: None,
    table: Table = FILE_REPORTS,
) -> DataFrame:
    """Upsert ``report`` into ``table`` at ``report_path``, if given, and return the report.

    ``action``, the operation being reported on, runs concurrently and must succeed for the report
    to be committed. A previously validated file keeps only its latest entry.
    """
    if not report_path:
        action()
        return report
    with TableFolder(report.sparkSession, report_path).change() as txn:
        merged_report = report
        if txn.has(table):
            merged_report = (
                txn.read(table).join(report, "source_file", "anti").unionByName(report)
            )
        run_in_parallel(
            report.sparkSession, action, lambda: txn.replace(table, merged_report)
        )
    return report


def build_file_report(validated_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's status, row counts, one sample error and any ``extra_aggs``."""
    is_read = ~col("fault").eqNullSafe(EMPTY_FILE)
    is_data_row = is_read & ~col("fault").eqNullSafe(NO_RECORDS)
    error = when(is_data_row, col("fault"))
    is_dropped = when(is_data_row, col("dropped"))
    is_valid_file = bool_or(is_read) & (F.count(error) == 0)
    return validated_rows.groupBy("source_file").agg(
        when(is_valid_file, DONE).otherwise(REFUSED).alias("status"),
        count_if(is_data_row).alias("rows_read"),
        when(is_valid_file, count_if(is_dropped)).otherwise(0).alias("rows_dropped"),
        when(is_valid_file, count_if(~is_dropped)).otherwise(0).alias("rows_added"),
        F.count(error).alias("faulty_rows"),
        when(bool_or(is_read), F.min(error)).otherwise(EMPTY_FILE).alias("fault"),
        *extra_aggs,
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Materialize a file report and log a warning if any files were rejected."""
    is_rejected = col("status") == REFUSED
    materialized = measure(report, refused=count_if(is_rejected))
    if materialized.metrics["refused"]:
        rejected_files = materialized.frame.filter(is_rejected).select(
            "source_file", "fault"
        )
        reasons = [
            f"{name} ({error})"
            for name, error in rejected_files.take(_MAX_LOGGED_FILES)
        ]
        count = materialized.metrics["refused"]
        examples = ", ".join(sorted(reasons))
        log.warning(
            "Refused %d files, among them %s. The report names all.", count, examples
        )
    return materialized.frame
