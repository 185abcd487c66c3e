"""Tests for merging into a table whose files are clustered by key range."""

import pytest
from pyspark.sql.functions import col, lit

from reelstage import schemas, settings
from reelstage.operators.versions import cluster_by_keys, replace_by_keys
from reelstage.plans.purchases import PURCHASES
from reelstage.plans.upserts import cluster_purchases
from reelstage.sources.datasets import read_table
from reelstage.sources.versioned import Table, TableFolder
from tests.support import to_multiset

VALUES = Table("values", schemas.schema(key=schemas.COUNT, value=schemas.TEXT))


def values(spark, start: int, end: int, value: str):
    return spark.range(start, end).select(
        col("id").alias("key"), lit(value).alias("value")
    )


def count_rows_by_file(store: TableFolder, table: Table) -> dict[str, int]:
    files_df = store.read(table).select(col("_metadata.file_name").alias("file"))
    return dict(files_df.groupBy("file").count().collect())


@pytest.mark.parametrize("changed", [0, 64])
def test_small_batch_of_adjacent_keys_rewrites_few_rows(spark, tmp_path, changed):
    store = TableFolder(spark, tmp_path)
    store.replace(VALUES, values(spark, 0, 6400, "old").repartition(32))
    with store.change() as txn:
        cluster_by_keys(txn, VALUES, ["key"], 32)
    before = count_rows_by_file(store, VALUES)

    batch_df = values(spark, 6400 - changed, 6400, "new")
    with store.change() as txn:
        replace_by_keys(txn, VALUES, batch_df.select("key"), batch_df)

    after = count_rows_by_file(store, VALUES)
    assert len(before) == 32
    assert (
        sum(row_count for name, row_count in after.items() if name not in before) < 640
    )
    assert to_multiset(store.read(VALUES)) == to_multiset(
        values(spark, 0, 6400 - changed, "old").union(batch_df)
    )


def test_clustering_distributes_duplicate_rows_across_files(spark, tmp_path):
    store = TableFolder(spark, tmp_path)
    duplicates_df = values(spark, 0, 1600, "same").withColumn("key", lit(1))
    store.replace(VALUES, duplicates_df.repartition(16))
    with store.change() as txn:
        cluster_by_keys(txn, VALUES, ["key"], 8)
    row_counts = count_rows_by_file(store, VALUES).values()
    assert sum(row_counts) == 1600
    assert max(row_counts) <= 400


def test_clustering_preserves_all_purchases(spark, tmp_path, awkward):
    store = TableFolder(spark, tmp_path)
    purchases_df = read_table(spark, awkward, "user_purchase")
    cluster_purchases(store, 4)
    store.replace(PURCHASES, purchases_df)
    cluster_purchases(store, 4)
    assert to_multiset(store.read(PURCHASES)) == to_multiset(purchases_df)


def test_scattered_keys_are_masked_until_mask_exceeds_broadcast_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_KEY, 4000)
    store = TableFolder(session, tmp_path)
    store.replace(VALUES, values(session, 0, 6400, "old").repartition(8))
    for batch_id, is_masked in enumerate([True, True, False]):
        batch_df = values(session, 0, 6400, f"new {batch_id}").filter("key % 100 = 0")
        with store.change() as txn:
            replace_by_keys(txn, VALUES, batch_df.select("key"), batch_df)
        assert to_multiset(store.read(VALUES).select("value")) == {
            ("old",): 6336,
            (f"new {batch_id}",): 64,
        }
        assert store.current().has(VALUES.mask) == is_masked
        if is_masked:
            assert (
                spark.read.parquet(f"{tmp_path}/values/*").count()
                == 6464 + 64 * batch_id
            )
            with pytest.raises(ValueError, match="compacted"):
                store.current().paths(VALUES.name)
    assert spark.read.parquet(*store.current().paths(VALUES.name)).count() == 6400
