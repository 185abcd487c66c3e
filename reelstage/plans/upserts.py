"""Upsert and deduplication jobs for stored tables.

Each job commits atomically, so readers see either the old table or the new one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from reelstage import schemas
from reelstage.functions.values import time_literal
from reelstage.operators.joins import lookup_join
from reelstage.operators.versions import (
    cluster_by_keys,
    get_latest_records,
    replace_by_keys,
)
from reelstage.parallel import run_in_parallel
from reelstage.plans.purchase_quarantine import PURCHASE_QUARANTINE, validate_rows
from reelstage.plans.purchases import PURCHASES
from reelstage.plans.reviews import VERSION_ORDER, get_latest_reviews
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path, materialize
from reelstage.sources.versioned import Table, TableFolder, Version

LINE_KEY = ("invoice_number", "stock_code")
# Metadata key for the last version in which the table was deduplicated.
DEDUPLICATED_IN = "deduplicated_in"
# The review text is stored because it breaks ties between versions with the same arrival time.
CURRENT_REVIEWS = Table(
    "reviews",
    schemas.schema(
        schemas.RAW_REVIEWS, arrived_at=schemas.TIME, positive_review=schemas.INT
    ),
)
PURCHASE_CHANGES = Table(
    "changes",
    schemas.schema(
        schemas.PURCHASES,
        change=schemas.TEXT,
        copies_before=schemas.COUNT,
        copies_after=schemas.COUNT,
    ),
)


def merge_purchases(raw_df: DataFrame, store: TableFolder) -> DataFrame:
    """Upsert invoice lines, replacing stored rows with the same invoice number and stock code.

    For each key, all rows from the latest file containing it are kept. Rows with an invalid
    value or an incomplete key are quarantined once; rows without a customer are dropped.
    Returns the upserted rows.
    """
    validation = validate_rows(raw_df, required=LINE_KEY)
    file_order = struct("arrived_at", "source_file")
    # Only keys that appear in multiple files need a latest-file lookup.
    latest_file = when(F.max(file_order) != F.min(file_order), F.max(file_order)).alias(
        "newest"
    )
    keys_df = materialize(validation.loaded.groupBy(*LINE_KEY).agg(latest_file))
    latest_df = lookup_join(validation.loaded, keys_df.dropna(), LINE_KEY).filter(
        col("newest").isNull() | (file_order == col("newest"))
    )
    with store.change() as draft:
        quarantined_files_df = (
            draft.read(PURCHASE_QUARANTINE)
            .select(*schemas.DELIVERY_METADATA.names)
            .distinct()
        )
        rejected_df = lookup_join(
            validation.rejected,
            quarantined_files_df,
            schemas.DELIVERY_METADATA.names,
            "anti",
        )
        run_in_parallel(
            raw_df.sparkSession,
            lambda: replace_by_keys(
                draft, PURCHASES, keys_df.select(*LINE_KEY), latest_df
            ),
            lambda: draft.append(PURCHASE_QUARANTINE, rejected_df),
        )
    return latest_df.select(*PURCHASE_COLUMNS)


def cluster_purchases(store: TableFolder, num_files: int) -> None:
    """Cluster the purchase table by invoice so upserts of recent invoices rewrite few files."""
    with store.change() as draft:
        cluster_by_keys(draft, PURCHASES, LINE_KEY, num_files)


def purchase_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the purchase feed into a copy of the purchase table and return that table."""
    store = _copy_purchase_table(spark, data_dir)
    merge_purchases(read_table(spark, data_dir, "purchase_raw"), store)
    return store.read(PURCHASES)


def diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct purchase row whose count differs between two table snapshots.

    The change type is ``insert`` for a new line key, otherwise ``update_new`` or ``update_old``.
    """
    combined_df = before_df.withColumn("is_after", lit(False)).unionByName(
        after_df.withColumn("is_after", lit(True))
    )
    counts_df = combined_df.groupBy(*PURCHASE_COLUMNS).agg(
        count_if(~col("is_after")).alias("copies_before"),
        count_if("is_after").alias("copies_after"),
    )
    changed_df = materialize(
        counts_df.filter(col("copies_before") != col("copies_after"))
    )
    existing_keys_df = lookup_join(
        before_df.select(*LINE_KEY),
        changed_df.select(*LINE_KEY).distinct(),
        LINE_KEY,
        "semi",
    )
    change_type = (
        when(col("is_known").isNull(), "insert")
        .when(col("copies_after") > col("copies_before"), "update_new")
        .otherwise("update_old")
    )
    flagged_df = lookup_join(
        changed_df,
        existing_keys_df.distinct().withColumn("is_known", lit(True)),
        LINE_KEY,
    )
    return flagged_df.withColumn("change", change_type).select(
        *PURCHASE_CHANGES.schema.names
    )


def merge_and_publish_changes(
    raw_df: DataFrame, store: TableFolder, changes_path: str
) -> DataFrame:
    """Merge corrections and write a change feed to a new Parquet directory for replicas.

    Only rows with upserted keys are compared, since no others can have changed.
    """
    before_df = store.read(PURCHASES)
    merged_df = merge_purchases(raw_df, store)
    replaced_df = materialize(
        lookup_join(before_df, merged_df.select(*LINE_KEY).distinct(), LINE_KEY, "semi")
    )
    diff_snapshots(replaced_df, merged_df).write.parquet(changes_path)
    return raw_df.sparkSession.read.parquet(changes_path)


def purchase_change_feed(
    spark: SparkSession, data_dir: str, changes_path: str | None = None
) -> DataFrame:
    """Merge the purchase feed into a copy of the purchase table and return the change feed."""
    return merge_and_publish_changes(
        read_table(spark, data_dir, "purchase_raw"),
        _copy_purchase_table(spark, data_dir),
        changes_path or scratch_path(spark, "changes"),
    )


def deduplicate_purchases(store: TableFolder) -> DataFrame:
    """Deduplicate the table, treating nulls as equal. Returns each row with its ``copies``."""
    with store.change() as draft:
        grouped = draft.read(PURCHASES).groupBy(*PURCHASE_COLUMNS)
        counts_df = materialize(grouped.agg(count("*").alias("copies")))
        draft.replace(PURCHASES, counts_df)
        draft.marks[DEDUPLICATED_IN] = draft.number
    return counts_df


def purchase_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the purchase table and return each row with its original count."""
    return deduplicate_purchases(_copy_purchase_table(spark, data_dir))


def merge_reviews(reviews_df: DataFrame, draft: Version) -> DataFrame:
    """Upsert reviews by id; an older version never replaces a newer one.

    Returns the incoming and the previously stored version of every review in the batch.
    """
    incoming_df = get_latest_reviews(reviews_df).select(*CURRENT_REVIEWS.schema.names)
    if not draft.has(CURRENT_REVIEWS):
        return draft.append(CURRENT_REVIEWS, incoming_df)
    incoming_df = materialize(incoming_df)
    ids_df = incoming_df.select("id_review")
    existing_df = lookup_join(
        draft.read(CURRENT_REVIEWS), ids_df, ["id_review"], "semi"
    )
    versions_df = incoming_df.unionByName(existing_df)
    replace_by_keys(
        draft,
        CURRENT_REVIEWS,
        ids_df,
        get_latest_records(versions_df, ["id_review"], VERSION_ORDER),
    )
    return versions_df


def review_sentiment_upsert(
    spark: SparkSession, data_dir: str, second_batch: datetime = datetime(2021, 10, 1)
) -> DataFrame:
    """Merge the review feed into an empty table in two batches and return its current labels."""
    reviews_df = read_table(spark, data_dir, "movie_reviews")
    store = TableFolder(spark, scratch_path(spark, "reviews"))
    is_first_batch = col("arrived_at") < time_literal(second_batch)
    for batch_df in (
        reviews_df.filter(is_first_batch),
        reviews_df.filter(~is_first_batch),
    ):
        with store.change() as draft:
            merge_reviews(batch_df, draft)
    return store.read(CURRENT_REVIEWS).select(
        "id_review", "cid", "positive_review", "arrived_at"
    )


def _copy_purchase_table(spark: SparkSession, data_dir: str) -> TableFolder:
    store = TableFolder(spark, scratch_path(spark, "purchases"))
    store.replace(PURCHASES, read_table(spark, data_dir, "user_purchase"))
    return store
