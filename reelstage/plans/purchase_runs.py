"""Roll back a single load of the purchase table, which has no key identifying that load's rows.

Each run atomically appends one subdirectory to the table and an entry to the run log. While that
subdirectory is unmodified, a rollback just commits a version without it and rewrites no data,
regardless of table size. If maintenance has moved the rows, the subdirectory still records what the
run added, and that many copies of each row are deleted from the files that contain it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from reelstage import schemas
from reelstage.functions.values import time_literal
from reelstage.operators.joins import lookup_join
from reelstage.operators.versions import rewrite_matches, replicate_rows
from reelstage.plans.purchases import PURCHASES, export_purchases, load_purchases
from reelstage.plans.screening import append_report
from reelstage.plans.upserts import DEDUPLICATED_IN
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path
from reelstage.sources.storage import Location
from reelstage.sources.versioned import Table, TableFolder, Version, create_empty_df

LOADED, ROLLED_BACK = "loaded", "rolled_back"
# Run log: one row per load or rollback, with the affected row count and the resulting version.
RUNS = Table(
    "runs",
    schemas.schema(
        schemas.string_schema(["run_id", "event", "part"]),
        rows=schemas.COUNT,
        version=schemas.COUNT,
    ),
)
# Keeps each run's subdirectory referenced so it isn't expired after maintenance replaces it.
_RUN_ROWS = "run_rows"


@dataclass(frozen=True)
class PurchaseRun:
    """A store's purchase table, exposed as the target for a single run of the purchase job."""

    folder: TableFolder
    run_id: str

    def create(self) -> None:
        """Do nothing: a store with no versions is already an empty table."""

    def append(self, rows: DataFrame) -> None:
        """Atomically append the rows and their run log entry, matching columns by position."""
        with self.folder.change() as draft:
            if _get_run_events(draft, self.run_id):
                raise ValueError(f"The run id {self.run_id!r} has been used before.")
            row_count = draft.append(PURCHASES, rows.toDF(*PURCHASE_COLUMNS)).count()
            part = draft.parts[PURCHASES.name][-1]
            draft.parts.setdefault(_RUN_ROWS, []).append(part)
            _record(draft, self.run_id, LOADED, part, row_count)

    def read(self) -> DataFrame:
        """Read the whole table, including rows loaded by other runs."""
        return self.folder.read(PURCHASES)


def roll_back_run(store: TableFolder, run_id: str, export_path: str) -> int:
    """Delete the row copies a run added, export the table, and return the deleted row count.

    The deletion and its run log entry are committed atomically. Repeating a rollback deletes
    nothing but reruns the export, in case it was interrupted. If any of the rows have since been
    corrected, erased or deduplicated, the rollback is ambiguous, so it raises an error and changes
    nothing.
    """
    version = store.current()
    events = _get_run_events(version, run_id)
    if LOADED not in events:
        raise ValueError(f"No run {run_id!r} has loaded {store.path}.")
    run = events[LOADED]
    needs_rollback = ROLLED_BACK not in events
    if needs_rollback:
        with version.change() as draft:
            _delete_run_rows(draft, run)
            deleted = version.read(PURCHASES).count() - draft.read(PURCHASES).count()
            if deleted != run.rows:
                raise RuntimeError(
                    f"Only {deleted} of the {run.rows} rows of {run_id!r} are left."
                )
            draft.parts[_RUN_ROWS].remove(run.part)
            _record(draft, run_id, ROLLED_BACK, run.part, deleted)
    export_purchases(store.read(PURCHASES), export_path)
    return run.rows if needs_rollback else 0


def purchase_load_rollback(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Return a copy of the purchase table after three monthly runs and a rollback of the second.

    The second run simulates a common mistake: reloading the first month's files.
    """
    store = TableFolder(spark, scratch_path(spark, "purchases"))
    store.replace(PURCHASES, read_table(spark, data_dir, "user_purchase"))
    raw_df = read_table(spark, data_dir, "purchase_raw")
    landed = col("landed")
    arrivals_df = raw_df.groupBy("source_file").agg(F.min("arrived_at").alias("landed"))
    feed_df = lookup_join(raw_df, arrivals_df, ["source_file"])
    february, march = (time_literal(datetime(2022, month, 1)) for month in (2, 3))
    report_path = report_path or scratch_path(spark, "report")
    for run_id, cond in {
        "1": landed < february,
        "2": landed < march,
        "3": landed >= march,
    }.items():
        append_report(
            load_purchases(feed_df.filter(cond), PurchaseRun(store, run_id)),
            report_path,
        )
    roll_back_run(store, "2", scratch_path(spark, "export"))
    return store.read(PURCHASES)


def _get_run_events(version: Version, run_id: str) -> dict[str, Row]:
    return {
        row.event: row
        for row in version.read(RUNS).filter(col("run_id") == run_id).collect()
    }


def _record(draft: Version, *fields: str | int) -> None:
    values = map(lit, (*fields, draft.number))
    event_df = draft.folder.spark.range(1, numPartitions=1).select(*values)
    draft.append(RUNS, event_df.toDF(*RUNS.schema.names))


def _delete_run_rows(draft: Version, run: Row) -> None:
    if draft.marks.get(DEDUPLICATED_IN, 0) > run.version:
        raise RuntimeError(
            f"The table has been deduplicated since {run.run_id!r} loaded it."
        )
    spark = draft.folder.spark
    part = Location(spark, draft.folder.path) / run.part
    if run.part in draft.parts[PURCHASES.name]:
        if set(part.names()).isdisjoint(draft.retired.get(PURCHASES.name, [])):
            draft.parts[PURCHASES.name].remove(run.part)
            return

    reader = spark.read.schema(schemas.PURCHASES)
    run_df = (
        reader.parquet(part.uri)
        if part.exists()
        else create_empty_df(spark, schemas.PURCHASES)
    )

    def subtract_run_rows(rows: DataFrame) -> DataFrame:
        matched_df = rows.filter("is_match").select(
            *PURCHASE_COLUMNS, lit(1).alias("copies")
        )
        union_df = matched_df.unionByName(run_df.withColumn("copies", lit(-1)))
        remaining_df = union_df.groupBy(*PURCHASE_COLUMNS).agg(
            F.sum("copies").alias("copies")
        )
        unmatched_df = rows.filter("NOT is_match").select(*PURCHASE_COLUMNS)
        return unmatched_df.unionByName(replicate_rows(remaining_df, "copies"))

    row_hash = xxhash64(*PURCHASE_COLUMNS)
    rewrite_matches(
        draft,
        PURCHASES,
        row_hash,
        run_df.select(row_hash).distinct(),
        subtract_run_rows,
    )
