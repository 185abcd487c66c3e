"""Erase customer data from the staged purchases, reviews and logs.

Logs contain addresses and phone numbers but no customer id, so they link to a customer only through
reviews. Logs are therefore deleted before reviews: an interrupted erasure can be rerun without
missing any logs, and without persisting a list of the customers' reviews.

Only files containing a match are rewritten, and the superseded files must then be permanently
deleted. Those written by this run are deleted here. The library never deletes other files, so it
reports their paths, and the erasure is complete only once their owner has deleted them.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract, when

from reelstage.functions.values import null_if_empty, time_literal
from reelstage.operators.joins import lookup_join
from reelstage.operators.versions import purge_masked_rows, rewrite_matches
from reelstage.parallel import run_in_parallel
from reelstage.plans.logs import (
    FLAGGED_LOGS,
    LOG_QUARANTINE,
    stage_logs_with_quarantine,
)
from reelstage.plans.purchases import EXPORT, PURCHASES
from reelstage.plans.reviews import label_reviews
from reelstage.plans.workflow import OUTPUTS, ROWS, Workflow
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path, scratch_scope, materialize
from reelstage.sources.storage import Location
from reelstage.sources.versioned import Table, TableFolder

log = logging.getLogger(__name__)


class StoredTable(NamedTuple):
    """A table and the versioned store that contains it."""

    folder: TableFolder
    table: Table

    def read(self) -> DataFrame:
        return self.folder.read(self.table)


@dataclass(frozen=True)
class ErasureResult:
    """Affected row counts for one run, and superseded paths that may still contain erased data."""

    logs_deleted: int
    reviews_deleted: int
    purchases_unlinked: int
    left_to_destroy: list[str]


def normalize_numeric_id(text: Column) -> Column:
    """Strip padding, leading zeros and a trailing ``.0`` from a numeric id; null for other text."""
    digits = regexp_extract(text, r"\A *+(?:0(?=[0-9]))*+([0-9]++)(?:\.0)? *+\z", 1)
    return null_if_empty(digits)


def erase_customers(
    customers: DataFrame,
    purchases: StoredTable,
    reviews: StoredTable,
    logs: Sequence[StoredTable],
) -> ErasureResult:
    """Erase every ``customer_id`` in ``customers`` (of any size), ignoring nulls and duplicates.

    Their purchases are kept with a null customer id. Their reviews are deleted, along with every
    row of ``logs`` (which should include any quarantine table) that references those reviews.
    String ids are matched using :func:`normalize_numeric_id`. The operation is idempotent.
    """
    author_id = normalize_numeric_id(col("cid"))
    review_id = normalize_numeric_id(col("id_review"))
    customer_id = col("customer_id").cast("string")
    with scratch_scope(customers.sparkSession):
        requested_ids = customers.select(
            coalesce(normalize_numeric_id(customer_id), customer_id).alias("author")
        )
        customer_ids = materialize(requested_ids.dropna().distinct())
        review_authors = reviews.read().select(
            author_id.alias("author"), review_id.alias("review")
        )
        review_ids = materialize(
            lookup_join(review_authors, customer_ids, ["author"], "semi")
            .select("review")
            .distinct()
        )
        counts = (
            sum(
                _erase_matches(stored, review_id, review_ids, _drop_matches)
                for stored in logs
            ),
            _erase_matches(reviews, author_id, customer_ids, _drop_matches),
            _erase_matches(
                purchases, customer_id, customer_ids, _nullify_matched_customers
            ),
        )
    remaining_paths = [
        path
        for stored in (*logs, reviews, purchases)
        for path in delete_superseded_files(stored)
    ]
    return ErasureResult(*counts, remaining_paths)


def erase_from_workflow(customers: DataFrame, workflow: Workflow) -> ErasureResult:
    """Erase customers from all of a workflow's staged tables, including its export.

    The ledger is preserved so the raw files are not reloaded; their owner must clean them up.
    """
    purchases, reviews, logs = (
        StoredTable(workflow.folders[name], OUTPUTS[name])
        for name in ("purchases", "reviews", "logs")
    )
    if not purchases.folder.current().has(PURCHASES):
        raise ValueError(f"{purchases.folder.path} holds no purchase table of its own.")
    result = erase_customers(customers, purchases, reviews, [logs])
    workflow.export_purchases()
    result.left_to_destroy.extend(
        delete_superseded_files(StoredTable(workflow.export, EXPORT))
    )
    return result


def delete_superseded_files(stored: StoredTable) -> list[str]:
    """Delete superseded table files written by this run; return the remaining superseded paths."""
    name = stored.table.name
    table_dir = Location(stored.folder.spark, stored.folder.path) / name
    live_paths = set(stored.folder.current().paths(name))
    live_parents = {path.rpartition("/")[0] for path in live_paths}
    remaining_paths = []
    for part in (table_dir / entry for entry in table_dir.names()):
        candidates = (
            [part / file for file in part.names()]
            if part.uri in live_parents
            else [part]
        )
        remaining_paths += [
            p.uri
            for p in candidates
            if p.uri not in live_paths and not p.remove_if_own()
        ]
    if remaining_paths:
        log.warning(
            "%d superseded paths in %s are left for you to destroy.",
            len(remaining_paths),
            table_dir.uri,
        )
    return remaining_paths


def customer_erasure(
    spark: SparkSession, data_dir: str, inactive_since: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Erase inactive customers from staged copies of the archive; count rows before and after."""
    archived = read_table(spark, data_dir, "user_purchase")
    purchases, reviews, logs = (
        StoredTable(TableFolder(spark, scratch_path(spark, table.name)), table)
        for table in (PURCHASES, OUTPUTS["reviews"], FLAGGED_LOGS)
    )
    labeled_reviews = label_reviews(read_table(spark, data_dir, "movie_reviews"))
    run_in_parallel(
        spark,
        lambda: purchases.folder.replace(PURCHASES, archived),
        lambda: reviews.folder.replace(reviews.table, labeled_reviews),
        lambda: stage_logs_with_quarantine(
            read_table(spark, data_dir, "log_reviews"), logs.folder
        ),
    )
    datasets = {"purchases": (purchases, "customer_id"), "reviews": (reviews, "cid")}
    datasets["logs"] = logs, "id_review"

    def count_rows_by_id(count_col: str) -> DataFrame:
        id_dfs = [
            stored.read().select(lit(dataset), col(key).cast("string"))
            for dataset, (stored, key) in datasets.items()
        ]
        all_ids = reduce(DataFrame.union, id_dfs).toDF("dataset", "stored_id")
        return all_ids.groupBy("dataset", "stored_id").agg(count("*").alias(count_col))

    counts_before = materialize(count_rows_by_id("rows_before"))
    is_inactive = F.max("invoice_date") < time_literal(inactive_since)
    inactive = (
        archived.groupBy("customer_id")
        .agg(is_inactive.alias("lapsed"))
        .filter("lapsed")
    )
    erase_customers(
        inactive, purchases, reviews, [logs, StoredTable(logs.folder, LOG_QUARANTINE)]
    )
    counts = counts_before.unionByName(
        count_rows_by_id("rows_after"), allowMissingColumns=True
    )
    totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    return counts.groupBy("dataset", "stored_id").agg(*totals).fillna(0)


def _erase_matches(
    stored: StoredTable,
    key: Column,
    keys: DataFrame,
    change: Callable[[DataFrame], DataFrame],
) -> int:
    with stored.folder.change() as draft:
        # Rows masked by an earlier merge may also reference the customer.
        purge_masked_rows(draft, stored.table)
        match_count = rewrite_matches(draft, stored.table, key, keys, change)
        if change is _drop_matches and ROWS in draft.marks:
            draft.marks[ROWS] -= match_count
    return match_count


def _drop_matches(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("is_match"))


def _nullify_matched_customers(rows: DataFrame) -> DataFrame:
    return rows.withColumn("customer_id", when(~col("is_match"), col("customer_id")))
