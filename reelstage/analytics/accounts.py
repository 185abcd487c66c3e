"""Rating manipulation signals: review bursts from one IP and accounts sharing phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_replace

from reelstage.analytics.inputs import read_reviews_with_logs, review_aggregates
from reelstage.functions.nulls import all_not_null
from reelstage.operators.cleaning import empty_to_null
from reelstage.operators.graphs import connected_components
from reelstage.operators.joins import lookup_join
from reelstage.plans.logs import extract_fields
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import materialize


def find_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, min_accounts: int = 3
) -> DataFrame:
    """Return the (IP, date) pairs whose current reviews meet the review and account thresholds."""
    per_account = (
        reviews.filter(all_not_null("ip", "log_date"))
        .groupBy("ip", "log_date", "cid")
        .agg(*review_aggregates())
    )
    per_ip = per_account.groupBy("ip", "log_date").agg(
        F.sum("review_count").alias("review_count"),
        count("cid").alias("accounts"),
        F.sum("review_score").alias("review_score"),
    )
    return per_ip.filter(
        (col("review_count") >= min_reviews) & (col("accounts") >= min_accounts)
    )


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IP addresses from which several accounts posted many reviews on one day."""
    return find_review_bursts(read_reviews_with_logs(spark, data_dir))


def group_linked_accounts(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each ``cid`` in the review feed with its group's id (minimum ``cid``) and size.

    Groups are connected components: accounts are linked when their review logs share a normalized
    phone number. All-zero numbers are placeholders and are ignored.
    """
    cleaned_reviews = empty_to_null(reviews, ["id_review", "cid"]).select(
        "id_review", "cid"
    )
    authors = materialize(cleaned_reviews.filter(all_not_null("cid")).distinct())
    components = connected_components(_build_phone_edges(authors, logs)).toDF(
        "cid", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    account_groups = (
        authors.select("cid")
        .distinct()
        .join(components, "cid", "left")
        .withColumn("group_id", coalesce("group_id", "cid"))
    )
    with_group_size = lookup_join(
        account_groups, group_sizes, ["group_id"], costly_rows=True
    )
    return with_group_size.fillna(1, ["group_size"]).select(
        "cid", "group_id", "group_size"
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts linked transitively by phone number, such as households and fraud rings."""
    return group_linked_accounts(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "log_reviews"),
    )


def _build_phone_edges(authors: DataFrame, logs: DataFrame) -> DataFrame:
    """Build a linear-size edge list that connects accounts sharing a phone number.

    Each review is represented by its minimum ``cid``, and each phone by the minimum representative
    of its reviews. This preserves connectivity without generating every pair of accounts.
    """
    normalized_phone = regexp_replace("phone_number", "[^0-9]", "").alias("phone")
    valid_phone_logs = extract_fields(logs).filter(col("phone_number").rlike("[1-9]"))
    phones = valid_phone_logs.select("id_review", normalized_phone).distinct()
    review_reps = (
        authors.filter(all_not_null("id_review"))
        .groupBy("id_review")
        .agg(F.min("cid").alias("lead"))
    )
    joined = materialize(
        lookup_join(phones, review_reps, ["id_review"], "inner", costly_rows=True)
    )

    phone_accounts = joined.select("phone", "lead").distinct()
    phone_reps = joined.groupBy("phone").agg(F.min("lead").alias("first"))
    phone_edges = lookup_join(phone_accounts, phone_reps, ["phone"]).select(
        "lead", "first"
    )
    phone_reviews = joined.select("id_review", "lead").distinct()
    review_edges = lookup_join(authors, phone_reviews, ["id_review"], "inner").select(
        "cid", "lead"
    )
    return phone_edges.union(review_edges).toDF("a", "b")
