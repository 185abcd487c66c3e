"""Tests for customer data erasure. All people, addresses and phone numbers are fictitious."""

import pytest

from reelstage import cli, schemas
from reelstage.operators.versions import replace_by_keys
from reelstage.plans import erasure
from reelstage.plans.erasure import ErasureResult, StoredTable, erase_customers
from reelstage.plans.logs import (
    FLAGGED_LOGS,
    LOG_QUARANTINE,
    stage_logs_with_quarantine,
)
from reelstage.plans.purchases import PURCHASES
from reelstage.plans.workflow import OUTPUTS, Workflow
from reelstage.sources.versioned import TableFolder
from tests.sample_files import (
    DOCUMENT,
    LOADED_ROW,
    LOG_FILES,
    PURCHASE_FILES,
    REVIEW_FILE,
    write_input_files,
)
from tests.support import to_multiset, frame

ERASED_REVIEWS = [("7", "1"), (" 007.0 ", "02"), ("7", None), ("7", "x")]
RETAINED_REVIEWS = [("70", "3"), ("7.5", "4"), ("7\t", "5"), (None, "6")]
LOGS = [
    ("1", DOCUMENT),
    (" 2.0", DOCUMENT),
    ("1", "<cut"),
    ("3", "<cut"),
    ("x", "<r/>"),
]
EXPECTED_REMAINING = [
    {(None,): 2, (70,): 1},
    to_multiset(RETAINED_REVIEWS),
    {("3",): 1, ("x",): 1},
    {("3",): 1},
]
ID_COLUMNS = [["customer_id"], ["cid", "id_review"], ["id_review"], ["id_review"]]


@pytest.fixture
def stored(strained, tmp_path) -> list[StoredTable]:
    purchase_store, review_store, log_store = (
        TableFolder(strained, tmp_path / name) for name in "prl"
    )
    purchase_rows = [
        (*LOADED_ROW[:6], customer_id, "X") for customer_id in (7, 70, None)
    ]
    purchase_store.replace(PURCHASES, frame(strained, purchase_rows, schemas.PURCHASES))
    label_rows = [(*ids, 1) for ids in ERASED_REVIEWS + RETAINED_REVIEWS]
    review_store.replace(
        OUTPUTS["reviews"],
        frame(strained, label_rows, schemas.REVIEW_LABELS).coalesce(3),
    )
    logs_df = frame(strained, [(*log, "f", None) for log in LOGS], schemas.LOG_FEED)
    stage_logs_with_quarantine(logs_df, log_store)
    tables = PURCHASES, OUTPUTS["reviews"], FLAGGED_LOGS, LOG_QUARANTINE
    return [
        StoredTable(*pair)
        for pair in zip((purchase_store, review_store, log_store, log_store), tables)
    ]


def erase(tables: list[StoredTable]) -> ErasureResult:
    customers_df = frame(
        tables[0].folder.spark, [(7,), (7,), (None,), (8,)], "customer_id int"
    )
    return erase_customers(customers_df, tables[0], tables[1], tables[2:])


def read_ids_from_all_files(tables: list[StoredTable]) -> list:
    def read_all_files(store, table):
        return store.spark.read.load(f"{store.path}/{table.name}/*", table.file_format)

    return [
        to_multiset(read_all_files(*stored_table).select(*id_cols))
        for stored_table, id_cols in zip(tables, ID_COLUMNS)
    ]


def test_interrupted_erasure_resumes_and_purges_customer_from_all_files(
    spark, stored, monkeypatch
):
    # Reassign an extra purchase row to another customer; the old row stays on disk, masked.
    store = stored[0].folder
    purchase_fields = ("9", *LOADED_ROW[1:6])
    for customer_id in (7, 70):
        updates_df = frame(
            spark, [(*purchase_fields, customer_id, "X")], schemas.PURCHASES
        )
        with TableFolder(spark, store.path).change() as txn:
            replace_by_keys(
                txn, PURCHASES, updates_df.select("invoice_number"), updates_df
            )
    original_rewrite = erasure.rewrite_matches

    def rewrite_then_interrupt(txn, table, *args):
        matches = original_rewrite(txn, table, *args)
        if table == OUTPUTS["reviews"]:
            raise InterruptedError
        return matches

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "rewrite_matches", rewrite_then_interrupt)
        erase(stored)
    assert erase(stored) == ErasureResult(0, 4, 1, [])
    assert erase(stored) == ErasureResult(0, 0, 0, [])
    assert read_ids_from_all_files(stored) == [
        {(None,): 2, (70,): 2},
        *EXPECTED_REMAINING[1:],
    ]


def test_workflow_rerun_after_cli_erasure_does_not_restore_rows(spark, tmp_path):
    feeds = {
        "reviews": {"r.csv": REVIEW_FILE},
        "logs": LOG_FILES,
        "purchases": PURCHASE_FILES,
    }
    for name, files in feeds.items():
        write_input_files(tmp_path / "raw" / name, files)
    workflow = Workflow(spark, tmp_path / "raw", tmp_path / "staging", retry_delay=0)
    workflow.run()
    (tmp_path / "list.csv").write_text("customer_id\n7\n17850.0\n")
    flags = (
        f"--customers_file={tmp_path}/list.csv",
        f"--staging_path={tmp_path}/staging",
    )
    assert cli.main(["erase", *flags]) == cli.SUCCESS
    totals_df = workflow.run().select("dataset", "rows_added", "rows_in_output")
    assert to_multiset(totals_df) == to_multiset(
        [("reviews", 0, 3), ("logs", 0, 1), ("purchases", 0, 2)]
    )
    assert not any(
        "17850" in file.read_text() for file in tmp_path.glob("staging/**/*.csv")
    )
