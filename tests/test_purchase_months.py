from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstage import schemas
from reelstage.plans.purchase_months import MonthlyPurchases, purchase_table_compaction
from reelstage.plans.purchases_sql import COMPACTED_MONTHS_SQL
from tests.support import assert_matches_sql, to_multiset, frame, snapshot

MARCH, APRIL = date(2021, 3, 1), date(2021, 4, 1)
IN_MARCH, IN_APRIL, UNDATED = (
    ("1", "A", "mug", 2, timestamp, Decimal("1.500"), 7, None)
    for timestamp in (datetime(2021, 3, 31, 23, 59), datetime(2021, 4, 1), None)
)
ROWS = {IN_MARCH: 2, IN_APRIL: 1, UNDATED: 2}


@pytest.fixture
def table(spark, tmp_path) -> MonthlyPurchases:
    table = MonthlyPurchases(spark, tmp_path)
    for batch in ([IN_MARCH, IN_APRIL, UNDATED], [IN_MARCH, UNDATED]):
        table.append(frame(spark, batch, schemas.PURCHASES).coalesce(1))
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    table, tmp_path
):
    (april_file,) = tmp_path.glob("*/*=2021-04-01/*.parquet")
    table.compact()
    assert to_multiset(table.census()) == to_multiset(
        [(MARCH, 2, 6, 1), (APRIL, 1, 3, 1), (None, 2, 6, 1)]
    )
    assert to_multiset(table.read([MARCH, None])) == {IN_MARCH: 2, UNDATED: 2}
    assert april_file.exists() and len(list(tmp_path.rglob("*.parquet"))) == 3

    before = snapshot(tmp_path)
    table.compact()
    assert snapshot(tmp_path) == before


def test_compaction_row_count_mismatch_leaves_table_unchanged(table, monkeypatch):
    original_write = table._write
    monkeypatch.setattr(
        table, "_write", lambda df, kind: original_write(df.limit(3), kind)
    )
    with pytest.raises(RuntimeError, match="Merging 4 rows gave 3"):
        table.compact()
    assert to_multiset(table.read()) == ROWS


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    table = MonthlyPurchases(spark, tmp_path)
    table.append(frame(spark, [IN_MARCH] * 600, schemas.PURCHASES).repartition(6))
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    table.compact(target_bytes=total_bytes // 2 + 1)
    assert to_multiset(table.census()) == {(MARCH, 600, 1800, 2): 1}


def test_empty_table_has_no_partitions(spark, tmp_path):
    table = MonthlyPurchases(spark, tmp_path)
    table.append(frame(spark, [], schemas.PURCHASES))
    table.compact()
    assert table.census().isEmpty()


def test_monthly_stats_match_sql(spark, archive):
    stats_df = purchase_table_compaction(spark, archive)
    assert stats_df.agg(F.max("files_after"), F.max("files_before") > 1).first() == (
        1,
        True,
    )
    assert_matches_sql(
        stats_df.drop("files_before", "files_after"), COMPACTED_MONTHS_SQL, archive
    )
