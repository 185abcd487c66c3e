"""Idempotent entry point for the review, log and purchase staging jobs.

::

    <raw>/reviews    ->  <staging>/reviews    labels as Avro
    <raw>/logs       ->  <staging>/logs       typed logs as Avro
    <raw>/purchases  ->  <staging>/purchases  the purchase table  ->  <staging>/purchase_export

Each job commits its rows together with a ledger of their source files. Later runs process
only files missing from the ledger, so a rerun resumes interrupted work, picks up new
files, and is otherwise a no-op. Scheduling is left to an external scheduler.
"""

import logging
import time
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelstage import schemas
from reelstage.parallel import run_in_parallel
from reelstage.plans import purchases
from reelstage.plans.logs import screen_logs
from reelstage.plans.reviews import screen_reviews
from reelstage.plans.screening import EMPTY_FILE, FILE_REPORT_SCHEMA, REFUSED, Screened
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.files import AVRO_FORMAT, STANDARD, Dialect
from reelstage.sources.scratch import scratch_scope
from reelstage.sources.storage import Location
from reelstage.sources.versioned import Table, TableFolder, Version, create_empty_df

log = logging.getLogger(__name__)

OUTPUTS = {
    "reviews": Table("labels", schemas.REVIEW_LABELS, AVRO_FORMAT),
    "logs": Table("logs", schemas.STAGED_LOGS, AVRO_FORMAT),
    "purchases": purchases.PURCHASES,
}
LEDGER = Table("ledger", FILE_REPORT_SCHEMA)
# Delay before a failed step's only retry, giving transient outages time to clear.
RETRY_SECONDS = 20 * 60
MAX_FILES_PER_BATCH = 10_000
# Metadata keys for an output's committed row count and size in bytes.
ROWS, _BYTES = "rows", "bytes"


class WorkflowError(RuntimeError):
    """Raised when the jobs in ``errors`` fail despite retrying; all other jobs completed."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{dataset}: {error}" for dataset, error in errors.items())
        )
        self.errors = errors


class Workflow:
    """Orchestrates the three jobs that load data from a raw location into staging."""

    def __init__(
        self,
        spark: SparkSession,
        raw_path: str,
        staging_path: str,
        *,
        dialect: Dialect = STANDARD,
        retry_delay: float = RETRY_SECONDS,
        files_at_once: int = MAX_FILES_PER_BATCH,
    ):
        self.spark = spark
        self.raw_path = str(raw_path)
        self.dialect = dialect
        self.retry_delay = retry_delay
        self.files_at_once = files_at_once
        self.outputs = dict(OUTPUTS)
        self.folders = {
            name: TableFolder(spark, f"{staging_path}/{name}") for name in OUTPUTS
        }
        self.export = TableFolder(spark, f"{staging_path}/purchase_export")

    def run(self) -> DataFrame:
        """Run the jobs in parallel and return this run's row counts per dataset.

        A failed step is retried once after ``retry_delay`` seconds. If it fails again, its job
        stops, the others continue, and :class:`WorkflowError` is raised at the end.
        """
        jobs = {
            "reviews": [self.stage_reviews],
            "logs": [self.stage_logs],
            "purchases": [
                self.create_purchase_table,
                self.load_purchases,
                self.export_purchases,
            ],
        }
        tasks = [
            partial(self._run_job, dataset, steps) for dataset, steps in jobs.items()
        ]
        results = dict(zip(jobs, run_in_parallel(self.spark, *tasks)))
        errors = {
            name: error
            for name, error in results.items()
            if isinstance(error, Exception)
        }
        if errors:
            raise WorkflowError(errors) from next(iter(errors.values()))
        return reduce(DataFrame.unionByName, results.values())

    def ledger(self) -> DataFrame:
        """Return the status of every processed file, by ``dataset`` and ``source_file``."""
        ledger_dfs = [
            store.read(LEDGER).select(lit(dataset).alias("dataset"), "*")
            for dataset, store in self.folders.items()
        ]
        return reduce(DataFrame.unionByName, ledger_dfs)

    def read_output(self, dataset: str) -> DataFrame:
        """Read a dataset's output: the staged labels, the staged logs or the purchase export."""
        if dataset == "purchases":
            return self.export.read(purchases.EXPORT)
        return self.folders[dataset].read(self.outputs[dataset])

    def export_paths(self) -> list[str]:
        """Return the paths of the current purchase export for downstream consumers."""
        return self.export.current().paths(purchases.EXPORT.name)

    def stage_reviews(self) -> None:
        """Label the reviews in new files, rejecting only malformed CSV files."""
        self._stage_new("reviews", screen_reviews)

    def stage_logs(self) -> None:
        """Parse the logs in new files, rejecting any file with a malformed document."""
        self._stage_new("logs", screen_logs)

    def create_purchase_table(self) -> None:
        """Create the typed purchase table if it does not exist. Existing rows are preserved."""
        version = self.folders["purchases"].current()
        if not version.has(purchases.PURCHASES):
            with version.change() as draft:
                draft.append(
                    purchases.PURCHASES, create_empty_df(self.spark, schemas.PURCHASES)
                )

    def load_purchases(self) -> None:
        """Append new purchase files, rejecting those with an invalid header or value."""
        self._stage_new("purchases", purchases.screen_purchases)

    def export_purchases(self) -> None:
        """Export the full purchase table, unless its current version is already exported."""
        version = self.folders["purchases"].current()
        if self.export.current().marks.get("table_version") != version.number:
            purchases_df = version.read(purchases.PURCHASES)
            with self.export.change() as draft:
                written_df, expected_count = run_in_parallel(
                    self.spark,
                    lambda: draft.replace(purchases.EXPORT, purchases_df),
                    purchases_df.count,
                )
                _check_count("the export", written_df, expected_count)
                size_bytes = self._size(draft.paths(purchases.EXPORT.name))
                draft.marks.update(
                    {
                        "table_version": version.number,
                        ROWS: expected_count,
                        _BYTES: size_bytes,
                    }
                )

    def _stage_new(
        self, dataset: str, validate_files: Callable[[Deliveries], Screened]
    ) -> None:
        """Stage the files missing from the ledger, committing any backlog in batches."""
        version = self.folders[dataset].current()
        source_files = Deliveries(
            self.spark, f"{self.raw_path}/{dataset}", self.dialect
        )
        for batch in source_files.not_in(version.read(LEDGER), self.files_at_once):
            with scratch_scope(self.spark):
                version = self._publish(dataset, version, validate_files(batch))

    def _publish(self, dataset: str, version: Version, validation: Screened) -> Version:
        """Commit rows and ledger entries atomically if the written row count matches the ledger.

        A zero-byte file may be an upload in progress, so it is left for a later run.
        """
        entries_df = validation.report.filter(~col("fault").eqNullSafe(EMPTY_FILE))
        file_count, expected_count = entries_df.agg(
            count("*"), F.sum("rows_added")
        ).first()
        if not file_count:
            return version
        output = self.outputs[dataset]
        with version.change() as draft:
            written_df, _ = run_in_parallel(
                self.spark,
                lambda: draft.append(output, validation.rows),
                lambda: draft.append(LEDGER, entries_df),
            )
            _check_count(dataset, written_df, expected_count)
            added_bytes = self._size(
                [f"{draft.folder.path}/{draft.parts[output.name][-1]}"]
            )
            draft.marks[ROWS] = draft.marks.get(ROWS, 0) + expected_count
            draft.marks[_BYTES] = draft.marks.get(_BYTES, 0) + added_bytes
        return draft

    def _run_job(
        self, dataset: str, steps: list[Callable[[], None]]
    ) -> DataFrame | Exception:
        try:
            start_version = self.folders[dataset].current()
            for step in steps:
                self._with_retry(step)
            return self._account(dataset, start_version)
        except Exception as error:
            log.error("The %s job failed: %s", dataset, error)
            return error

    def _with_retry(self, step: Callable[[], None]) -> None:
        try:
            with scratch_scope(self.spark):
                step()
        except Exception as error:
            log.warning(
                "Retrying %s in %s seconds: %s", step.__name__, self.retry_delay, error
            )
            time.sleep(self.retry_delay)
            with scratch_scope(self.spark):
                step()

    def _rows_in_output(self, dataset: str) -> int:
        """Return the output's recorded row count, verifying it only if the byte size changed."""
        is_export = dataset == "purchases"
        version = (self.export if is_export else self.folders[dataset]).current()
        output = purchases.EXPORT if is_export else self.outputs[dataset]
        expected_count = version.marks.get(ROWS, 0)
        size_bytes = self._size(version.paths(output.name))
        if size_bytes != version.marks.get(_BYTES, 0):
            _check_count(dataset, version.read(output), expected_count)
            with version.change() as draft:
                draft.marks[_BYTES] = size_bytes
        return expected_count

    def _size(self, paths: list[str]) -> int:
        return sum(Location(self.spark, path).total_size() for path in paths)

    def _account(self, dataset: str, start_version: Version) -> DataFrame:
        """Return one row of counts since ``start_version``: read = refused + dropped + added."""
        output_count = self._rows_in_output(dataset)
        entries_df = (
            self.folders[dataset]
            .read(LEDGER)
            .join(start_version.read(LEDGER), "source_file", "anti")
        )
        metrics = {
            "rows_read": col("rows_read"),
            "rows_refused": when(col("status") == REFUSED, col("rows_read")),
            "rows_dropped": col("rows_dropped"),
            "rows_added": col("rows_added"),
        }
        return entries_df.agg(
            lit(dataset).alias("dataset"),
            *(
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in metrics.items()
            ),
            lit(output_count).cast("long").alias("rows_in_output"),
        )


def _check_count(name: str, written_df: DataFrame, expected_count: int) -> None:
    actual_count = written_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{actual_count} rows are stored for {name}, but {expected_count} are recorded."
        )
