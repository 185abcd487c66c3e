"""Staging workflow for a purchase table shared with other jobs and applications.

A shared table can't be committed atomically with the workflow's ledger, and adding a lineage column
to it is not allowed. New rows are therefore committed to an outbox together with their ledger
entries, then appended to the table. Table rows that match an outbox row are counted before the
append. After an interruption, comparing against that count shows whether the append succeeded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reelstage import schemas
from reelstage.functions.values import time_literal
from reelstage.operators.joins import lookup_join
from reelstage.plans import purchases
from reelstage.plans.workflow import Workflow
from reelstage.sources.versioned import Table, TableFolder

OUTBOX = Table("outbox", schemas.PURCHASES)
_MATCHES_BEFORE_APPEND_KEY = "equal_rows_before_append"


class TableWorkflow(Workflow):
    """A :class:`Workflow` that loads purchases into the caller's catalog or database ``table``.

    Other writers may modify the table, so every run exports it as plain CSV directly under
    ``<staging_path>/purchase_export``.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_path: str,
        staging_path: str,
        table: purchases.PurchaseTable,
        **options,
    ):
        super().__init__(spark, raw_path, staging_path, **options)
        self.table = table
        self.outputs["purchases"] = OUTBOX

    def create_purchase_table(self) -> None:
        """Create the table if it does not exist. An existing table keeps its data and schema."""
        self.table.create()

    def load_purchases(self) -> None:
        """Complete any interrupted append, then append the new files that pass validation."""
        flush_outbox(self.folders["purchases"], self.table)
        super().load_purchases()
        flush_outbox(self.folders["purchases"], self.table)

    def export_purchases(self) -> None:
        """Export the full table, including rows loaded by other writers."""
        purchases.export_purchases(self.table.read(), self.export.path)

    def export_paths(self) -> list[str]:
        return [self.export.path]

    def read_output(self, dataset: str) -> DataFrame:
        if dataset == "purchases":
            return purchases.read_export(self.spark, self.export.path)
        return super().read_output(dataset)

    def _rows_in_output(self, dataset: str) -> int:
        if dataset == "purchases":
            return self.read_output(dataset).count()
        return super()._rows_in_output(dataset)


def flush_outbox(store: TableFolder, table: purchases.PurchaseTable) -> None:
    """Append the store's outbox to ``table`` exactly once, even across interruptions and retries.

    After an interruption, the table must have gained either all of the pending rows or none.
    Anything else raises an error, since skipping the append could lose rows and retrying could
    duplicate them. Rows from concurrent writers matter only if they match a pending row in every
    column.
    """
    version = store.current()
    if not version.has(OUTBOX):
        return
    pending_rows = version.read(OUTBOX)
    match_count = _count_matching_rows(table.read(), pending_rows)
    if _MATCHES_BEFORE_APPEND_KEY not in version.marks:
        with version.change() as version:
            version.marks[_MATCHES_BEFORE_APPEND_KEY] = match_count

    appended_count = match_count - version.marks[_MATCHES_BEFORE_APPEND_KEY]
    if not appended_count:
        table.append(pending_rows)
    elif appended_count != (expected_count := pending_rows.count()):
        raise RuntimeError(
            f"The purchase table has gained {appended_count} of the {expected_count} rows waiting in "
            f"{store.path}. Take them out or add the rest, then start again."
        )
    with version.change() as txn:
        txn.drop(OUTBOX)
        del txn.marks[_MATCHES_BEFORE_APPEND_KEY]


def _count_matching_rows(target_rows: DataFrame, pending_rows: DataFrame) -> int:
    """Count target rows matching a pending row, filtering by time range to skip older files."""
    invoice_date = col("invoice_date")
    row_hash = xxhash64(*schemas.PURCHASE_COLUMNS).alias("line")
    earliest, latest = pending_rows.agg(
        F.min(invoice_date), F.max(invoice_date)
    ).first()
    in_range = (
        invoice_date.between(time_literal(earliest), time_literal(latest))
        if earliest
        else False
    )
    candidates = target_rows.filter(invoice_date.isNull() | in_range)
    return lookup_join(
        candidates.select(row_hash),
        pending_rows.select(row_hash).distinct(),
        ["line"],
        "semi",
    ).count()
