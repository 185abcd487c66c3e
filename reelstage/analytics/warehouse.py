"""Warehouse tables for analysts: latest reviews, review facts, customers and device history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, struct

from reelstage.analytics.inputs import (
    read_reviews_with_logs,
    review_aggregates,
    aggregate_spend_by_cid,
)
from reelstage.functions.money import to_money
from reelstage.functions.nulls import all_not_null
from reelstage.operators.joins import lookup_join
from reelstage.operators.versions import get_latest_records
from reelstage.plans.reviews import get_latest_reviews
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path
from reelstage.sources.versioned import Table, TableFolder


def review_log_wide(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the latest version of each review, with its label and log fields."""
    return _publish(
        read_reviews_with_logs(spark, data_dir), warehouse, "review_log_wide"
    )


def build_fact(reviews_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Aggregate review counts and scores by author, device, location and OS, and add author spend.

    ``reviews_df`` holds the latest reviews with their logs. ``amount_spent`` is non-additive: it
    repeats the author's total spend on each of their rows, so it must not be summed across them.
    """
    review_stats_df = (
        reviews_df.filter(all_not_null("cid"))
        .groupBy("cid", "device", "location", "os")
        .agg(*review_aggregates())
    )
    spend_df = aggregate_spend_by_cid(purchases_df).select("cid", "amount_spent")
    fact_df = lookup_join(review_stats_df, spend_df, ["cid"], costly_rows=True)
    return fact_df.withColumn("amount_spent", to_money("amount_spent"))


def review_analytics_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the fact table, replacing any previous version."""
    fact_df = build_fact(
        read_reviews_with_logs(spark, data_dir),
        read_table(spark, data_dir, "user_purchase"),
    )
    return _publish(fact_df, warehouse, "review_analytics_fact")


def build_customer_metrics(reviews_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Aggregate spend and latest reviews to one row per buyer or author in the review feed.

    Both sides are aggregated before the join to avoid fan-out.
    """
    authors_df = (
        get_latest_reviews(reviews_df)
        .filter(all_not_null("cid"))
        .groupBy("cid")
        .agg(*review_aggregates())
    )
    customers_df = aggregate_spend_by_cid(purchases_df).join(authors_df, "cid", "full")
    return (
        customers_df.fillna(0, ["purchase_lines", "review_count", "review_score"])
        .withColumn("amount_spent", to_money("amount_spent"))
        .withColumnRenamed("cid", "customer")
    )


def customer_review_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return every customer's spend, review count and review score."""
    metrics_df = build_customer_metrics(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "user_purchase"),
    )
    return _publish(metrics_df, warehouse, "customer_review_metrics")


def build_device_history(reviews_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's device and operating system.

    ``reviews_df`` holds the latest reviews with their logs. The highest review ID per author and
    day is used. Each period ends at the next ``valid_from``; the last has a null ``valid_to``.
    """
    valid_df = reviews_df.select("cid", "log_date", "id_review", "device", "os").filter(
        all_not_null("cid", "log_date", "device")
    )
    daily_df = get_latest_records(valid_df, ["cid", "log_date"], ["id_review"])
    # With one row per author and day, the date range bounds the size of each window partition.
    customer_window = Window.partitionBy("cid").orderBy("log_date")
    device_state = struct("device", "os")
    changes_df = daily_df.withColumn(
        "same", device_state.eqNullSafe(lag(device_state).over(customer_window))
    ).filter("NOT same")
    return changes_df.select(
        "cid",
        col("log_date").alias("valid_from"),
        lead("log_date").over(customer_window).alias("valid_to"),
        "device",
        "os",
    )


def customer_device_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the history of every author's device and operating system."""
    history_df = build_device_history(read_reviews_with_logs(spark, data_dir))
    return _publish(history_df, warehouse, "customer_device_history")


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read the current version of a table. Each is named after the function that writes it."""
    version = TableFolder(spark, f"{warehouse}/{name}").current()
    return spark.read.parquet(*version.paths(name))


def _publish(df: DataFrame, warehouse: str | None, name: str) -> DataFrame:
    """Write a table to its own directory in ``warehouse``, or to scratch space if none is given."""
    path = f"{warehouse}/{name}" if warehouse else scratch_path(df.sparkSession, name)
    return TableFolder(df.sparkSession, path).replace(Table(name, df.schema), df)
