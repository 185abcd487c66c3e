"""Review and purchase views shared by multiple reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, to_date

from reelstage.functions.money import line_amount, money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.plans.logs import LOG_PATHS, get_latest_logs, parse_logs
from reelstage.plans.reviews import get_latest_reviews
from reelstage.sources.datasets import read_table


def join_reviews_with_logs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Left join each current review's label to its latest log's fields; ``has_log`` flags a match.

    Both feeds are deduplicated by id first, so the join is one-to-one and reuses their
    partitioning. Only logs that match a review are parsed.
    """
    labels = get_latest_reviews(reviews).select("id_review", "cid", "positive_review")
    latest_logs = get_latest_logs(logs).withColumn("has_log", lit(True))
    joined = labels.join(latest_logs, "id_review", "left").fillna(False, ["has_log"])
    return parse_logs(joined).select(*labels.columns, "has_log", *LOG_PATHS)


def read_reviews_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived feeds and apply :func:`join_reviews_with_logs`."""
    return join_reviews_with_logs(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "log_reviews"),
    )


def review_aggregates() -> list[Column]:
    """Return the ``review_count`` and ``review_score`` (positive review count) aggregates."""
    return [
        count("*").alias("review_count"),
        count_if(col("positive_review") == 1).alias("review_score"),
    ]


def customer_id_as_cid() -> Column:
    """Cast ``customer_id`` to the string join key ``cid``. Padded ids like ``007`` never match."""
    return col("customer_id").cast("string").alias("cid")


def aggregate_spend_by_cid(purchases: DataFrame) -> DataFrame:
    """Aggregate ``purchase_lines`` and ``amount_spent`` (net of returns) per customer ``cid``."""
    return (
        purchases.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_lines"),
            money_sum(line_amount()).alias("amount_spent"),
        )
        .select(customer_id_as_cid(), "purchase_lines", "amount_spent")
    )


def get_dated_sales(purchases: DataFrame) -> DataFrame:
    """Return sale lines with a non-null customer and invoice date, adding a ``day`` column."""
    sales = purchases.filter(col("quantity") > 0).filter(
        all_not_null("customer_id", "invoice_date")
    )
    return sales.withColumn("day", to_date("invoice_date"))


def get_basket_items(purchases: DataFrame) -> DataFrame:
    """Return the distinct products sold on each invoice as (``basket``, ``product``) rows."""
    sales = purchases.filter(
        (col("quantity") > 0) & all_not_null("invoice_number", "stock_code")
    )
    items = sales.select(
        col("invoice_number").alias("basket"), col("stock_code").alias("product")
    )
    return items.distinct()
