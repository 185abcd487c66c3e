"""Streaming tests on the edge-case dataset, with a restart after each batch and a forced replay."""

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstage import schemas, settings
from reelstage.analytics.inputs import review_aggregates
from reelstage.plans import purchases
from reelstage.plans.logs import parse_logs
from reelstage.plans.purchase_quarantine import PURCHASE_QUARANTINE
from reelstage.plans.reviews import REVIEW_LAYOUT, get_latest_reviews, label_reviews
from reelstage.sources.datasets import TABLE_SCHEMAS, read_table
from reelstage.sources.versioned import TableFolder
from reelstage.streaming import matching, staging, totals
from reelstage.streaming.intake import CsvIngestor
from reelstage.streaming.runtime import read_parquet_stream
from tests.support import to_multiset, write_csv_file


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Provide a runner that feeds tables to a job in three batches and returns the output path."""

    def run_stream(
        job, *tables: str, split_points: dict | None = None, session=spark
    ) -> str:
        output = tmp_path / "out"
        for batch_id in range(3):
            for name in tables:
                rows = pq.read_table(Path(awkward, f"{name}.parquet"))
                rows = rows.sort_by("arrived_at") if split_points else rows
                bounds = [
                    0,
                    *(
                        split_points[name]
                        if split_points
                        else (len(rows) // 3, len(rows) // 2)
                    ),
                    len(rows),
                ]
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    rows[bounds[batch_id] : bounds[batch_id + 1]],
                    tmp_path / name / f"{batch_id}.parquet",
                )
            streams = [
                read_parquet_stream(
                    session, str(tmp_path / name), TABLE_SCHEMAS[name], 1
                )
                for name in tables
            ]
            job(*streams, str(output)).awaitTermination()
            if batch_id == 1:
                # Simulate a crash after the output is written but before the checkpoint commit.
                for commit_file in output.glob("_checkpoint/commits/*1*"):
                    commit_file.unlink()
        return str(output)

    return run_stream


def test_review_labels(spark, awkward, replay):
    output = replay(staging.stream_review_labels, "movie_reviews")
    expected_df = label_reviews(
        read_table(spark, awkward, "movie_reviews"), keep=["source_file"]
    )
    assert to_multiset(staging.read_review_labels(spark, output)) == to_multiset(
        expected_df
    )


def test_every_log_is_staged_or_quarantined_once(spark, awkward, replay):
    output = replay(staging.stream_logs, "log_reviews")
    parsed_df = parse_logs(read_table(spark, awkward, "log_reviews"))
    valid_df = parsed_df.filter("NOT malformed")
    malformed_df = parsed_df.filter("malformed")
    assert to_multiset(staging.read_staged_logs(spark, output)) == to_multiset(
        valid_df.select(*schemas.STAGED_LOGS.names)
    )
    assert to_multiset(staging.read_quarantined_logs(spark, output)) == to_multiset(
        malformed_df.select("id_review", "source_file", "log")
    )


def test_purchase_lines_are_loaded_once(spark, awkward, replay):
    store = TableFolder(spark, replay(staging.stream_purchases, "purchase_raw"))
    validated_df = purchases.validate_purchases(
        read_table(spark, awkward, "purchase_raw")
    )
    loaded_df = validated_df.filter("outcome = 'loaded'").select(
        *schemas.PURCHASE_COLUMNS
    )
    assert to_multiset(store.read(purchases.PURCHASES)) == to_multiset(
        loaded_df.distinct()
    )
    assert (
        store.read(PURCHASE_QUARANTINE).count()
        == validated_df.filter("outcome = 'rejected'").count()
    )


def test_log_counts(spark, awkward, replay):
    store = TableFolder(spark, replay(totals.stream_log_counts, "log_reviews"))
    counts = defaultdict(lambda: [0, 0])
    for log in parse_logs(read_table(spark, awkward, "log_reviews")).collect():
        if log.log_date:
            counts[log.log_date, log.device][
                (log.arrived_at.date() - log.log_date).days > 14
            ] += 1
    assert to_multiset(store.read(totals.LOG_COUNTS)) == to_multiset(
        (*key, *n) for key, n in counts.items()
    )


def test_daily_revenue(spark, awkward, replay):
    store = TableFolder(spark, replay(totals.stream_revenue, "user_purchase"))
    sums = defaultdict(lambda: [0, 0, 0])
    for row in read_table(spark, awkward, "user_purchase").collect():
        if row.invoice_date:
            key, quantity = (row.invoice_date.date(), row.country), row.quantity or 0
            sums[key] = [
                a + b
                for a, b in zip(
                    sums[key], (1, quantity, quantity * (row.unit_price or 0))
                )
            ]
    assert to_multiset(store.read(totals.DAILY_REVENUE)) == to_multiset(
        (*key, *s) for key, s in sums.items()
    )


def test_review_updates_retract_previous_versions(spark, awkward, replay):
    store = TableFolder(spark, replay(totals.stream_customer_totals, "movie_reviews"))
    latest_df = get_latest_reviews(read_table(spark, awkward, "movie_reviews")).dropna(
        subset=["cid"]
    )
    expected_df = latest_df.groupBy("cid").agg(
        *review_aggregates(), F.max("arrived_at")
    )
    assert to_multiset(store.read(totals.CUSTOMER_SENTIMENT)) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize(
    "review_cuts, log_cuts", [((60, 120), (200, 300)), ((200, 330), (50, 170))]
)
def test_stream_join_handles_lag_on_either_side(
    spark, strained, awkward, replay, review_cuts, log_cuts
):
    split_points = {"movie_reviews": review_cuts, "log_reviews": log_cuts}
    session = strained if review_cuts < log_cuts else spark
    output = replay(
        matching.stream_matches,
        *split_points,
        split_points=split_points,
        session=session,
    )
    for _ in range(2):
        matching.flush_unmatched_reviews(spark, output)

    logs = parse_logs(read_table(spark, awkward, "log_reviews")).collect()
    expected = []
    for review in label_reviews(
        read_table(spark, awkward, "movie_reviews"), keep=["arrived_at"]
    ).collect():
        matched_logs = [
            (log.arrived_at, log.log_date, log.device)
            for log in logs
            if review.id_review
            and log.id_review == review.id_review
            and abs(log.arrived_at - review.arrived_at) <= timedelta(hours=168)
        ]
        review_fields = (
            review.id_review,
            review.cid,
            review.positive_review,
            review.arrived_at,
        )
        expected += [
            review_fields + log for log in matched_logs or [(None, None, None)]
        ]
    assert to_multiset(
        TableFolder(spark, output).read(matching.MATCHES)
    ) == to_multiset(expected)


def test_running_query_processes_ingested_csv_files(spark, tmp_path):
    header = ["cid", "review_str", "id_review"]
    arrived_at = datetime(2021, 3, 14, 2, 30)
    path = write_csv_file(tmp_path / "in/week 1.csv", [header, ["1", "so\ngood", "7"]])
    os.utime(path, (0, arrived_at.replace(tzinfo=timezone.utc).timestamp()))
    output_paths = f"{tmp_path}/feed", f"{tmp_path}/bad"
    ingestor = CsvIngestor(spark, f"{tmp_path}/in", REVIEW_LAYOUT, *output_paths)
    query = totals.stream_customer_totals(
        ingestor.feed(), str(tmp_path / "out"), interval="1 second"
    )
    try:
        ingestor.start().awaitTermination()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        TableFolder(spark, tmp_path / "out").read(totals.CUSTOMER_SENTIMENT)
    ) == {("1", 1, 1, arrived_at): 1}


def test_ingestor_splits_large_files_and_ingests_each_file_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.LARGE_FILE_BYTES_KEY, 100)
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    rows = [(str(i), "7", "so\ngood") for i in range(100)]
    write_csv_file(
        tmp_path / "in/week[1].csv", [REVIEW_LAYOUT.columns, *rows, (*rows[0], "more")]
    )
    output_paths = f"{tmp_path}/feed", f"{tmp_path}/bad"
    CsvIngestor(
        session, f"{tmp_path}/in", REVIEW_LAYOUT, *output_paths
    ).start().awaitTermination()
    assert len(list(tmp_path.glob("feed/batch-*/*.parquet"))) > 3

    # Delete the checkpoint commit so Spark treats the batch as incomplete and replays it.
    for commit_file in tmp_path.glob("feed/_checkpoint/commits/*"):
        commit_file.unlink()
    (tmp_path / "in/open.csv").write_text('id_review,cid,review_str\n1,2,"open')
    CsvIngestor(
        session, f"{tmp_path}/in", REVIEW_LAYOUT, *output_paths
    ).start().awaitTermination()
    valid_df = spark.read.parquet(f"{output_paths[0]}/batch-*").filter(
        "record_fault IS NULL"
    )
    assert to_multiset(valid_df.select(*REVIEW_LAYOUT.columns)) == to_multiset(rows)
    assert to_multiset(
        spark.read.parquet(output_paths[1]).select("source_file", "record_fault")
    ) == to_multiset(
        [("week[1].csv", "too many fields"), ("open.csv", "broken quoting")]
    )
