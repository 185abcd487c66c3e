"""Reports on duplicate data and unmatched join keys in the feeds.

The staging jobs do not deduplicate, so these reports show how much duplicates inflate totals.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    to_date,
    when,
    xxhash64,
)

from reelstage import schemas
from reelstage.functions import text, values
from reelstage.functions.fingerprints import fingerprint, row_hashes
from reelstage.functions.money import line_amount, money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.operators.cleaning import empty_to_null
from reelstage.operators.joins import lookup_join
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import materialize

FEEDS = {"reviews": "movie_reviews", "logs": "log_reviews", "purchases": "purchase_raw"}


def audit_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """List each feed's files. For a duplicate, ``resend_of`` is the first file with its rows."""
    file_stats_dfs = [
        df.withColumns(row_hashes(df.drop(*schemas.DELIVERY_METADATA.names).columns))
        .groupBy(lit(name).alias("feed"), "source_file")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            count("*").alias("rows_read"),
            fingerprint(),
        )
        for name, df in feeds.items()
    ]
    files_df = materialize(reduce(DataFrame.unionByName, file_stats_dfs))
    join_keys = ["feed", "fingerprint"]
    first_file = F.min(struct("arrived_at", "source_file"))["source_file"].alias(
        "first_file"
    )
    return lookup_join(
        files_df, files_df.groupBy(*join_keys).agg(first_file), join_keys
    ).select(
        "feed",
        "source_file",
        "arrived_at",
        "rows_read",
        nullif("first_file", "source_file").alias("resend_of"),
    )


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all source files, flagging duplicates resent under a different name."""
    return audit_deliveries(
        {name: read_table(spark, data_dir, FEEDS[name]) for name in FEEDS}
    )


def find_duplicate_daily_loads(purchases_df: DataFrame) -> DataFrame:
    """Report duplicate lines, their amount and a ``loaded_twice`` flag per invoice day.

    An invoice can legitimately repeat a line, so a day is flagged only if most lines repeat.
    """
    row_count = col("count")
    counts_df = purchases_df.groupBy(*schemas.PURCHASE_COLUMNS).count()
    return counts_df.groupBy(to_date("invoice_date").alias("invoice_day")).agg(
        F.sum(row_count).alias("line_count"),
        F.sum(row_count - 1).alias("surplus_lines"),
        money_sum(line_amount() * (row_count - 1).cast("decimal(18,0)")).alias(
            "surplus_amount"
        ),
        (count_if(row_count > 1) * 2 > count("*")).alias("loaded_twice"),
    )


def doubled_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days in the purchase table are inflated by duplicate loads, and by how much."""
    return find_duplicate_daily_loads(read_table(spark, data_dir, "user_purchase"))


def find_edits(reviews_df: DataFrame) -> DataFrame:
    """Find reviews with multiple ``versions`` and flag changes to their label or author.

    Versions are compared by a hash of the full text to avoid shuffling the text itself.
    """
    review = col("review_str")
    author = coalesce("cid", lit(""))
    versions_df = (
        empty_to_null(reviews_df.filter(col("id_review") != ""), ["review_str"])
        .groupBy(
            "id_review",
            author.alias("author"),
            xxhash64(review).alias("text"),
            text.positive_review(review).alias("label"),
        )
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    edits_df = versions_df.groupBy("id_review").agg(
        count("*").alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_edited_at"),
        (F.min("label") != F.max("label")).alias("label_changed"),
        (F.min("author") != F.max("author")).alias("author_changed"),
    )
    return edits_df.filter(col("versions") > 1)


def review_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edited reviews. The review job labels every version, so labels may conflict."""
    return find_edits(read_table(spark, data_dir, "movie_reviews"))


def find_unmatched_authors(reviews_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Return each ``cid`` with no exact customer id match, its review count and the ``reason``.

    The reason is ``missing``, ``not_a_number``, ``never_bought`` or ``misspelt``. A misspelt id
    matches the returned ``customer_id`` once parsed with the purchase job's rules.
    """
    cid = col("cid")
    customer_id = col("customer_id")
    authors_df = (
        empty_to_null(reviews_df, ["cid"])
        .groupBy(cid)
        .agg(count("*").alias("review_rows"))
        .withColumn("customer_id", values.to_key(cid))
    )
    customers_df = purchases_df.select(
        customer_id, lit(True).alias("bought")
    ).distinct()
    reason = (
        when(cid.isNull(), "missing")
        .when(customer_id.isNull(), "not_a_number")
        .when(col("bought").isNull(), "never_bought")
        .when(customer_id.cast("string") != cid, "misspelt")
    )
    classified_df = lookup_join(
        authors_df, customers_df, ["customer_id"], costly_rows=True
    ).select(
        cid,
        "review_rows",
        reason.alias("reason"),
        when(col("bought"), customer_id).alias("customer_id"),
    )
    return classified_df.filter(all_not_null("reason"))


def unmatched_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why review author ids fail to join to purchases, and which can be corrected."""
    return find_unmatched_authors(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "user_purchase"),
    )
