"""Ingest raw purchase uploads into the table and export it, reconciling files and row counts.

This variant of the purchase job assumes the table has no concurrent writers, which allows it to
reconcile its report against both the upload folder and the table itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from reelstage import schemas
from reelstage.functions.money import line_amount, money_sum
from reelstage.operators.columns import project
from reelstage.plans import purchases
from reelstage.plans.screening import DONE, EMPTY_FILE, Screened, append_report
from reelstage.sources import csv_layout
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.files import STANDARD, Dialect
from reelstage.sources.scratch import measure
from reelstage.sources.versioned import Table

UPLOAD_REPORT = Table(
    "uploads",
    schemas.schema(
        source_file=schemas.TEXT,
        status=schemas.TEXT,
        rows_dropped=schemas.COUNT,
        rows_loaded=schemas.COUNT,
        net_amount=schemas.MONEY,
        fault=schemas.TEXT,
    ),
)
_HEADER_FAULTS = csv_layout.NO_HEADER, csv_layout.BROKEN_HEADER, csv_layout.WRONG_HEADER
_SYNTAX_FAULTS = (
    csv_layout.BROKEN_QUOTING,
    csv_layout.TOO_MANY_FIELDS,
    csv_layout.WRONG_ENCODING,
)


def ingest_uploads(
    spark: SparkSession,
    upload_path: str,
    table: purchases.PurchaseTable,
    export_path: str,
    *,
    report_path: str,
    dialect: Dialect = STANDARD,
) -> DataFrame:
    """Append each uploaded file all-or-nothing, export the table, and return the report.

    The report is also saved as :data:`UPLOAD_REPORT` at ``report_path``. A file's ``status`` is the
    first match among ``header``, ``syntax``, ``value`` and ``loaded``, and its totals are 0
    unless it was loaded. Nothing is appended unless every file has exactly one row in the report,
    and nothing is exported unless the table grew by exactly the reported row count.
    """
    files = Deliveries(spark, upload_path, dialect)
    validated = _validate_uploads(files)
    report = measure(validated.report, loaded=coalesce(F.sum("rows_loaded"), lit(0)))
    _check_every_file_is_reported(files.listing, report.frame)

    table.create()
    count_before = table.read().count()
    valid_df = project(validated.rows, schemas.PURCHASE_COLUMNS)
    append_report(
        report.frame, report_path, lambda: table.append(valid_df), UPLOAD_REPORT
    )
    loaded = report.metrics["loaded"]
    table_df = table.read()
    if (added := table_df.count() - count_before) != loaded:
        raise RuntimeError(
            f"{loaded} rows are reported as loaded, but the table gained {added}."
        )
    purchases.export_purchases(table_df, export_path)
    return report.frame


def _validate_uploads(files: Deliveries) -> Screened:
    fault = col("fault")
    is_done = col("status") == DONE
    totals = [
        F.min(when(fault.isin(*_HEADER_FAULTS), fault)).alias("header_fault"),
        F.min(when(fault.isin(*_SYNTAX_FAULTS), fault)).alias("syntax_fault"),
        money_sum(when(~col("dropped"), line_amount())).alias("amount"),
    ]
    validated = purchases.screen_purchases(files, totals=totals)
    status = (
        when(is_done, purchases.LOADED)
        .when(col("header_fault").isNotNull() | (fault == EMPTY_FILE), "header")
        .when(col("syntax_fault").isNotNull(), "syntax")
        .otherwise("value")
    )
    net_amount = coalesce(when(is_done, col("amount")), lit(0).cast(schemas.MONEY))
    report_df = validated.report.select(
        "source_file",
        status.alias("status"),
        "rows_dropped",
        col("rows_added").alias("rows_loaded"),
        net_amount.alias("net_amount"),
        coalesce("header_fault", "syntax_fault", fault).alias("fault"),
    )
    return Screened(validated.rows, report_df)


def _check_every_file_is_reported(listing_df: DataFrame, report_df: DataFrame) -> None:
    listed_df = listing_df.distinct().withColumn("balance", lit(1))
    union_df = listed_df.unionByName(
        report_df.select("source_file", lit(-1).alias("balance"))
    )
    balances_df = union_df.groupBy("source_file").agg(F.sum("balance").alias("balance"))
    if mismatched := [
        row.source_file for row in balances_df.filter("balance != 0").take(10)
    ]:
        raise RuntimeError(
            f"The report and the upload folder disagree on {', '.join(mismatched)}."
        )
