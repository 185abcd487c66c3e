"""Idempotency and failure recovery tests for table loads, merges and refreshes."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from reelstage import schemas
from reelstage.analytics import dimensions, warehouse
from reelstage.plans import (
    logs_sql,
    purchase_steps,
    purchases_sql,
    reviews_sql,
    upserts,
)
from reelstage.plans.log_partitions import DatePartitionedLogs
from reelstage.plans.purchase_ledger import LEDGER, load_new_files
from reelstage.plans.purchase_quarantine import (
    PURCHASE_QUARANTINE,
    load_with_quarantine,
)
from reelstage.plans.purchases import PURCHASES
from reelstage.sources.datasets import read_table
from reelstage.sources.storage import Location
from reelstage.sources.versioned import TableFolder, Version
from tests.support import assert_matches_sql, to_multiset, frame, snapshot

JANUARY = datetime(2022, 1, 1)
FEBRUARY = datetime(2022, 2, 1)


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path)


def interrupt_before_step(monkeypatch, target, method_name: str, job) -> None:
    """Run a job with the given method patched to raise InterruptedError, and expect it to fail."""

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, method_name, interrupt)
        job()


def make_raw_purchase_line(
    invoice_number, quantity, arrived_at=JANUARY, source_file="a.csv", customer="1"
):
    return (
        invoice_number,
        "A",
        "NA",
        quantity,
        None,
        "1",
        customer,
        None,
        source_file,
        arrived_at,
    )


def make_purchase_line(invoice_number, quantity):
    return (invoice_number, "A", None, quantity, None, Decimal(1), 1, None)


def test_quarantine_preserves_raw_values(spark, folder):
    rows = [
        make_raw_purchase_line("1", "2"),
        make_raw_purchase_line("x" * 11, "six"),
        make_raw_purchase_line("3", "six", customer=""),
    ]
    load_with_quarantine(frame(spark, rows, schemas.PURCHASE_FEED), folder)
    assert to_multiset(folder.read(PURCHASES)) == {make_purchase_line("1", 2): 1}
    assert to_multiset(folder.read(PURCHASE_QUARANTINE)) == {
        (*rows[1], "invoice_number,quantity"): 1
    }


def test_incremental_load_recovers_from_interruption_and_is_idempotent(
    spark, awkward, folder, tmp_path, monkeypatch
):
    raw_df = read_table(spark, awkward, "purchase_raw")
    interrupt_before_step(
        monkeypatch, Location, "publish_text", lambda: load_new_files(raw_df, folder)
    )
    load_new_files(raw_df, folder)
    ledger_df = folder.read(LEDGER)
    assert_matches_sql(
        ledger_df.drop("fault", "fingerprint"), purchases_sql.LEDGER_SQL, awkward
    )
    assert (
        ledger_df.agg(F.sum("rows_loaded")).first()[0] == folder.read(PURCHASES).count()
    )
    before = snapshot(tmp_path)
    load_new_files(raw_df, folder)
    assert snapshot(tmp_path) == before


def test_merge_rewrites_only_affected_files_and_is_idempotent(
    spark, folder, monkeypatch
):
    with folder.change() as txn:
        unaffected_df = txn.append(
            PURCHASES, frame(spark, [make_purchase_line("1", 1)] * 2, schemas.PURCHASES)
        )
        txn.append(
            PURCHASES,
            frame(
                spark,
                [
                    make_purchase_line("2", 1),
                    make_purchase_line("2", 2),
                    make_purchase_line(None, 1),
                ],
                schemas.PURCHASES,
            ),
        )
    rows = [
        make_raw_purchase_line("2", "7"),
        *[make_raw_purchase_line("2", "8", FEBRUARY, "b.csv")] * 2,
        make_raw_purchase_line("3", "9"),
        make_raw_purchase_line("1", "six"),
        make_raw_purchase_line("NA", "5"),
    ]
    raw_df = frame(spark, rows, schemas.PURCHASE_FEED)
    interrupt_before_step(
        monkeypatch,
        Location,
        "publish_text",
        lambda: upserts.merge_purchases(raw_df, folder),
    )
    assert folder.read(PURCHASES).count() == 5

    for _ in range(2):
        upserts.merge_purchases(raw_df, folder)
        expected = {
            make_purchase_line("1", 1): 2,
            make_purchase_line("2", 8): 2,
            make_purchase_line("3", 9): 1,
            make_purchase_line(None, 1): 1,
        }
        assert to_multiset(folder.read(PURCHASES)) == expected
        assert to_multiset(
            folder.read(PURCHASE_QUARANTINE).select("bad_columns")
        ) == to_multiset([("quantity",), ("invoice_number",)])
    file_paths_df = (
        folder.read(PURCHASES)
        .filter("invoice_number = '1'")
        .select("_metadata.file_path")
    )
    assert {row[0].rsplit("/", 1)[1] for row in file_paths_df.collect()} <= {
        path.rsplit("/", 1)[1] for path in unaffected_df.inputFiles()
    }


def test_change_feed_matches_sql(spark, awkward):
    changes_df = upserts.purchase_change_feed(spark, awkward)
    assert_matches_sql(changes_df, purchases_sql.MERGE_CHANGES_SQL, awkward)


def test_second_export_replaces_first(spark, awkward):
    exports_df = purchase_steps.purchase_export_publish(spark, awkward)
    assert_matches_sql(exports_df, purchases_sql.TWO_EXPORTS_SQL, awkward)


def test_deduplication_is_atomic_and_idempotent(spark, folder, monkeypatch):
    folder.replace(
        PURCHASES,
        frame(
            spark,
            [make_purchase_line(None, 1)] * 3 + [make_purchase_line(None, 2)],
            schemas.PURCHASES,
        ),
    )
    interrupt_before_step(
        monkeypatch,
        Location,
        "publish_text",
        lambda: upserts.deduplicate_purchases(folder),
    )
    assert folder.read(PURCHASES).count() == 4
    for expected_count in (3, 1):
        counts_df = upserts.deduplicate_purchases(folder)
        assert to_multiset(counts_df) == to_multiset(
            [
                (*make_purchase_line(None, 1), expected_count),
                (*make_purchase_line(None, 2), 1),
            ]
        )
    assert folder.read(PURCHASES).count() == 2


def test_review_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, awkward, folder
):
    reviews_df = read_table(spark, awkward, "movie_reviews")
    bucket = pmod(F.hash("review_str", "cid"), lit(3))
    for bucket_id in (2, 0, 1, 2):
        with folder.change() as txn:
            upserts.merge_reviews(reviews_df.filter(bucket == bucket_id), txn)
    labels_df = folder.read(upserts.CURRENT_REVIEWS).select(
        "id_review", "cid", "positive_review", "arrived_at"
    )
    assert_matches_sql(labels_df, reviews_sql.CURRENT_LABELS_SQL, awkward)


def test_refresh_is_append_only_and_recovers_from_interruption(
    spark, awkward, tmp_path, monkeypatch
):
    logs_df = read_table(spark, awkward, "log_reviews")
    table = DatePartitionedLogs(spark, tmp_path)
    table.refresh(logs_df.filter("arrived_at < '2021-05-01'"))
    initial_snapshot = snapshot(tmp_path)
    assert (tmp_path / "log_date=2021-03-01").is_dir()

    # Fail after the rows are written but before their deliveries are recorded in the ledger.
    interrupt_before_step(
        monkeypatch,
        Version,
        "append",
        lambda: table.refresh(logs_df.filter("arrived_at < '2021-09-01'")),
    )
    # Simulate a killed refresh, which also leaves completed task output in _temporary.
    shutil.copytree(
        tmp_path / "log_date=2021-03-01",
        tmp_path / "_temporary/0/task_1/log_date=2001-01-01",
    )
    table.refresh(logs_df.filter("arrived_at >= '2021-09-01'"))
    table.refresh(logs_df)
    assert_matches_sql(
        table.read().drop(*schemas.DELIVERY_METADATA.names),
        logs_sql.TYPED_LOGS_SQL,
        awkward,
    )
    assert not TableFolder(spark, tmp_path / "_ledger").current().marks["unfinished"]
    final_snapshot = snapshot(tmp_path)
    assert initial_snapshot.items() <= final_snapshot.items()
    table.refresh(logs_df)
    assert snapshot(tmp_path) == final_snapshot


def test_dimension_member_ids_are_stable_across_incremental_loads(
    spark, awkward, folder
):
    logs_df = read_table(spark, awkward, "log_reviews")
    is_odd_file = col("source_file").startswith("odd")
    key_columns = ["dimension", "member", "member_id"]
    dimensions.load_dimensions(logs_df.filter(~is_odd_file), folder)
    before = to_multiset(
        dimensions.read_dimensions(folder.current()).select(*key_columns)
    )
    dimensions.load_dimensions(logs_df.filter(is_odd_file), folder)
    members_df = dimensions.read_dimensions(folder.current())
    assert before < to_multiset(members_df.select(*key_columns))
    assert (
        members_df.select("dimension", "member_id").dropna().distinct().count()
        == members_df.count()
    )
    assert to_multiset(members_df) == to_multiset(
        dimensions.log_dimension_tables(spark, awkward)
    )


def test_warehouse_table_is_overwritten_on_rerun(spark, archive, awkward, tmp_path):
    warehouse.customer_review_metrics(spark, archive, str(tmp_path))
    latest_df = warehouse.customer_review_metrics(spark, awkward, str(tmp_path))
    assert to_multiset(
        warehouse.read_warehouse_table(spark, str(tmp_path), "customer_review_metrics")
    ) == to_multiset(latest_df)
