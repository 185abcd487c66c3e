"""Persistent report of the archived files that the jobs would reject, with rejection reasons."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, when

from reelstage import schemas
from reelstage.functions import csv
from reelstage.parallel import run_in_parallel
from reelstage.plans import uploads
from reelstage.plans.logs import parse_logs
from reelstage.plans.purchases import REJECTED, validate_purchases
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path
from reelstage.sources.versioned import Table, TableFolder

REJECTIONS = Table(
    "refusals",
    schemas.schema(
        schemas.string_schema(["source_table", "source_file", "reason"]),
        bad_rows=schemas.COUNT,
    ),
)


def refused_file_report(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Validate the log and purchase feeds and both raw upload types; return the saved report.

    Each rejected file is listed once, with the first reason that applies: ``header`` (invalid
    header), ``syntax`` (malformed CSV), ``document`` (malformed XML) or ``value`` (failed type
    conversion). ``bad_rows`` counts the invalid rows where they can be identified. Overwrites any
    existing report at ``report_path``.
    """
    validators = {
        "log_reviews": lambda logs: _rejections_with_counts(
            parse_logs(logs).filter("malformed"), "document"
        ),
        "purchase_raw": _find_conversion_errors,
        "review_csv_lines": _find_rejected_review_uploads,
        "purchase_csv_lines": _find_rejected_purchase_uploads,
    }

    def find_rejections(name: str) -> DataFrame:
        rejections = validators[name](read_table(spark, data_dir, name))
        return rejections.withColumn("source_table", lit(name))

    reports = run_in_parallel(
        spark, *(lambda name=name: find_rejections(name) for name in validators)
    )
    store = TableFolder(spark, report_path or scratch_path(spark, "refusals"))
    return store.replace(REJECTIONS, reduce(DataFrame.unionByName, reports))


def _rejections_with_counts(bad_rows: DataFrame, reason: str) -> DataFrame:
    bad_row_count = count("*").alias("bad_rows")
    return bad_rows.groupBy("source_file").agg(
        lit(reason).alias("reason"), bad_row_count
    )


def _rejections_without_counts(files: DataFrame, reason: Column) -> DataFrame:
    null_bad_rows = lit(None).cast("long").alias("bad_rows")
    return files.select("source_file", reason.alias("reason"), null_bad_rows)


def _find_conversion_errors(raw: DataFrame) -> DataFrame:
    return _rejections_with_counts(
        validate_purchases(raw).filter(col("outcome") == REJECTED), "value"
    )


def _find_rejected_review_uploads(lines: DataFrame) -> DataFrame:
    error_store = TableFolder(
        lines.sparkSession, scratch_path(lines.sparkSession, "findings")
    )
    uploads.scan_review_lines(lines, error_store)
    header_errors = _rejections_without_counts(
        error_store.read(uploads.INVALID_FILES), lit("header")
    )
    syntax_errors = _rejections_with_counts(
        error_store.read(uploads.MALFORMED_LINES), "syntax"
    )
    return header_errors.unionByName(
        syntax_errors.join(header_errors, "source_file", "anti")
    )


def _find_rejected_purchase_uploads(lines: DataFrame) -> DataFrame:
    error_store = TableFolder(
        lines.sparkSession, scratch_path(lines.sparkSession, "findings")
    )
    records = uploads.scan_purchase_lines(lines, error_store)
    # A file with invalid quoting has no records, so treat its first non-empty line as the header.
    non_empty_line_no = when(col("line_text") != "", col("line_no"))
    first_lines = lines.groupBy("source_file").agg(
        min_by("line_text", non_empty_line_no).alias("first")
    )
    first_line, error = col("first"), col("fault")
    quotes_closed = ~csv.ends_inside_quotes(first_line, starts_inside=False)
    is_valid_header = quotes_closed & uploads.is_purchase_header(
        csv.split_doubled_quote_fields(first_line)
    )
    reason = when(
        is_valid_header | (error == uploads.TOO_MANY_FIELDS), "syntax"
    ).otherwise("header")
    files = first_lines.join(
        error_store.read(uploads.INVALID_FILES), "source_file", "left"
    )
    unparseable_files = files.filter(error.isNotNull() | first_line.isNull())
    return _rejections_without_counts(unparseable_files, reason).unionByName(
        _find_conversion_errors(records)
    )
