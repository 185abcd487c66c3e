"""The command line: one sub-command per job.

The exit status is 0 if all went well, 3 if the job finished but refused some files, 4 if an erasure
has left superseded files for you to destroy, and 1 if the job failed.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstage import reports, schemas
from reelstage.functions.text import KEYWORD
from reelstage.plans.erasure import erase_from_workflow
from reelstage.plans.logs import LOG_LAYOUT, stage_logs
from reelstage.plans.purchase_intake import ingest_uploads
from reelstage.plans.purchase_runs import PurchaseRun, roll_back_run
from reelstage.plans.purchases import (
    LOADED,
    PURCHASE_LAYOUT,
    PurchaseTable,
    stage_purchases,
)
from reelstage.plans.reviews import REVIEW_LAYOUT, stage_reviews
from reelstage.plans.screening import REFUSED
from reelstage.plans.table_workflow import TableWorkflow
from reelstage.plans.workflow import RETRY_SECONDS, Workflow
from reelstage.settings import build_session
from reelstage.sources.catalog import CatalogTable, get_external_location
from reelstage.sources.database import DatabaseTable
from reelstage.sources.files import BACKSLASH, SINGLE_LINE, STANDARD, Dialect, read_csv
from reelstage.sources.versioned import TableFolder
from reelstage.streaming import staging, totals
from reelstage.streaming.intake import CsvIngestor

SUCCESS = 0
SOME_FILES_REFUSED = 3
FILES_LEFT_TO_DESTROY = 4

_DIALECTS = {"standard": STANDARD, "single_line": SINGLE_LINE, "backslash": BACKSLASH}
# Read database credentials from the environment so they never appear in a process list.
_CREDENTIAL_ENV_VARS = {
    "user": "REELSTAGE_DB_USER",
    "password": "REELSTAGE_DB_PASSWORD",
}
# Stream name -> (function that starts the stream, input file layout).
_STREAMS = {
    "reviews": (staging.stream_review_labels, REVIEW_LAYOUT),
    "logs": (staging.stream_logs, LOG_LAYOUT),
    "purchases": (staging.stream_purchases, PURCHASE_LAYOUT),
    "log_counts": (totals.stream_log_counts, LOG_LAYOUT),
    "customer_totals": (totals.stream_customer_totals, REVIEW_LAYOUT),
}
_PURCHASE_TABLE = "user_purchase"
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, print its report if it has one, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelstage").setLevel(logging.INFO)
    return options.run(build_session(f"reelstage {options.job}"), options) or SUCCESS


def _run_reviews(spark: SparkSession, options: Namespace) -> int:
    read_options = _build_read_options(options, options.output_path)
    paths = options.input_file, options.output_path
    report_df = stage_reviews(spark, *paths, keywords=options.keywords, **read_options)
    return _show_report(report_df, col("status") == REFUSED)


def _run_logs(spark: SparkSession, options: Namespace) -> int:
    read_options = _build_read_options(options, options.output_path)
    report_df = stage_logs(
        spark, options.input_file, options.output_path, **read_options
    )
    return _show_report(report_df, col("status") == REFUSED)


def _build_read_options(options: Namespace, output_path: str) -> dict:
    report_path = options.report_path or _sibling_path(output_path, "report")
    print(f"The whole report on the files is kept in {report_path}.")
    return {"dialect": _dialect(options), "report_path": report_path}


def _dialect(options: Namespace) -> Dialect:
    return replace(_DIALECTS[options.dialect], encoding=options.encoding)


def _sibling_path(path: str, suffix: str) -> str:
    return f"{path.rstrip('/')}_{suffix}"


def _get_purchase_table(spark: SparkSession, options: Namespace) -> PurchaseTable:
    table_name = options.table or _PURCHASE_TABLE
    if options.jdbc_url:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        url = options.jdbc_url
        schema = schemas.PURCHASE_TABLE
        return DatabaseTable(
            spark, url, table_name, schema, credentials, split_by="customer_id"
        )
    location = options.table_path or get_external_location(spark, table_name)
    return CatalogTable(spark, table_name, schemas.PURCHASE_TABLE, location)


def _run_purchases(spark: SparkSession, options: Namespace) -> int:
    table = _get_purchase_table(spark, options)
    read_options = _build_read_options(options, options.export_path)
    report_df = stage_purchases(
        spark, options.input_file, table, options.export_path, **read_options
    )
    return _show_report(report_df, col("status") == REFUSED)


def _run_intake(spark: SparkSession, options: Namespace) -> int:
    table = PurchaseRun(TableFolder(spark, options.table_path), options.run_id)
    read_options = _build_read_options(options, options.export_path)
    report_df = ingest_uploads(
        spark, options.upload_path, table, options.export_path, **read_options
    )
    return _show_report(report_df, col("status") != LOADED)


def _run_rollback(spark: SparkSession, options: Namespace) -> None:
    store = TableFolder(spark, options.table_path)
    print("Removed", roll_back_run(store, options.run_id, options.export_path), "rows.")


def _run_erase(spark: SparkSession, options: Namespace) -> int:
    customers_df = read_csv(spark, options.customers_file, columns=["customer_id"])
    erasure = erase_from_workflow(
        customers_df, Workflow(spark, "", options.staging_path)
    )
    print(f"Deleted {erasure.reviews_deleted} reviews and {erasure.logs_deleted} logs.")
    print(f"Took the customer out of {erasure.purchases_unlinked} purchase lines.")
    if erasure.left_to_destroy:
        print("To complete the erasure, destroy:", *erasure.left_to_destroy, sep="\n")
    return FILES_LEFT_TO_DESTROY if erasure.left_to_destroy else SUCCESS


def _run_workflow(spark: SparkSession, options: Namespace) -> int:
    paths = options.raw_path, options.staging_path
    workflow_options = {
        "dialect": _dialect(options),
        "retry_delay": options.retry_delay,
    }
    if options.table or options.table_path or options.jdbc_url:
        workflow = TableWorkflow(
            spark, *paths, _get_purchase_table(spark, options), **workflow_options
        )
    else:
        workflow = Workflow(spark, *paths, **workflow_options)
    exit_code = _show_report(workflow.run(), col("rows_refused") > 0)
    print("The current export is", *workflow.export_paths())
    return exit_code


def _stream(spark: SparkSession, options: Namespace) -> None:
    start_stream, layout = _STREAMS[options.name]
    feed_path = _sibling_path(options.output_path, "feed")
    report_path = options.report_path or _sibling_path(options.output_path, "report")
    dialect = _dialect(options)
    ingestor = CsvIngestor(
        spark, options.input_path, layout, feed_path, report_path, dialect=dialect
    )
    ingest_query = ingestor.start(options.interval)
    if options.interval:
        start_stream(ingestor.feed(), options.output_path, options.interval)
        spark.streams.awaitAnyTermination()
    else:
        ingest_query.awaitTermination()
        start_stream(ingestor.feed(), options.output_path).awaitTermination()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write a report. Side outputs, such as a model or findings, go to sibling paths."""
    report_fn = reports.REPORTS[options.name]
    path_params = [
        name
        for name in inspect.signature(report_fn).parameters
        if name.endswith("_path")
    ]
    paths = {
        name: _sibling_path(options.output_path, name.removesuffix("_path"))
        for name in path_params
    }
    report_fn(spark, options.data_dir, **paths).write.parquet(options.output_path)


def _show_report(report_df: DataFrame, is_rejected: Column) -> int:
    report_df.orderBy(is_rejected.desc(), report_df.columns[0]).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return SUCCESS if report_df.filter(is_rejected).isEmpty() else SOME_FILES_REFUSED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelstage", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, help_text: str, *required_args: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        for arg in required_args:
            command.add_argument(f"--{arg}", required=True)
        reads_raw_files = handler not in (_report, _run_rollback, _run_erase)
        if reads_raw_files:
            command.add_argument("--dialect", choices=_DIALECTS, default="standard")
            command.add_argument(
                "--encoding", default="utf-8", help="or one such as cp1252"
            )
        if reads_raw_files and handler is not _run_workflow:
            command.add_argument(
                "--report_path", help="by default the output path plus _report"
            )
        return command

    reviews = add_job(
        "reviews",
        _run_reviews,
        "label reviews: CSV to Avro",
        "input_file",
        "output_path",
    )
    reviews.add_argument("--keywords", nargs="+", default=[KEYWORD])

    add_job(
        "logs", _run_logs, "parse XML logs: CSV to Avro", "input_file", "output_path"
    )

    purchases = add_job(
        "purchases",
        _run_purchases,
        "load and export purchases",
        "input_file",
        "export_path",
    )
    workflow = add_job(
        "workflow", _run_workflow, "all three, on new files", "raw_path", "staging_path"
    )
    workflow.add_argument(
        "--retry_delay", type=float, default=RETRY_SECONDS, help="in seconds"
    )
    for command in (purchases, workflow):
        command.add_argument(
            "--table", help=f"the purchase table, by default {_PURCHASE_TABLE}"
        )
        target_group = command.add_mutually_exclusive_group()
        target_group.add_argument(
            "--table_path", help="folder of the table, if not in the warehouse"
        )
        target_group.add_argument(
            "--jdbc_url", help="load into this database instead of the catalog"
        )

    run_args = "table_path", "run_id", "export_path"
    add_job(
        "intake",
        _run_intake,
        "load uploads as a run that can be undone",
        "upload_path",
        *run_args,
    )
    add_job(
        "rollback",
        _run_rollback,
        "undo one run of the intake and export again",
        *run_args,
    )
    add_job(
        "erase",
        _run_erase,
        "erase customers from a workflow",
        "customers_file",
        "staging_path",
    )

    stream = add_job(
        "stream", _stream, "handle CSV files as they land", "input_path", "output_path"
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    report = add_job(
        "report", _report, "write a report as Parquet", "data_dir", "output_path"
    )
    report.add_argument(
        "name", choices=reports.REPORTS, metavar="name", help="one of %(choices)s"
    )
    return parser
