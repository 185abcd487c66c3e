"""Review sentiment by context and over time, and its relationship to purchases.

Unless noted otherwise, ``reviews_df`` holds the latest version of each review with its log fields.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    grouping_id,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from reelstage.analytics.inputs import (
    customer_id_as_cid,
    get_dated_sales,
    read_reviews_with_logs,
    review_aggregates,
)
from reelstage.analytics.warehouse import build_customer_metrics
from reelstage.functions.money import line_amount, to_money
from reelstage.functions.nulls import all_not_null
from reelstage.operators.joins import lookup_join
from reelstage.operators.ordered import as_of_join, exact_quantiles
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import materialize

_CUBE_DIMENSIONS = ["location", "device", "os"]


def build_sentiment_cube(reviews_df: DataFrame) -> DataFrame:
    """Build a cube of review counts and positive share by location, device and OS.

    ``rolled_up`` is the grouping ID, which distinguishes a rolled-up dimension from a real null:
    its bits are 4 for location, 2 for device and 1 for OS. Reviews are pre-aggregated first.
    """
    counts_df = reviews_df.groupBy(*_CUBE_DIMENSIONS).agg(*review_aggregates())
    count = F.sum("review_count")
    score = F.sum("review_score")
    cube_df = counts_df.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count.alias("review_count"),
        score.alias("review_score"),
        (score / count).alias("positive_share"),
    )
    return cube_df.select(
        "rolled_up", *_CUBE_DIMENSIONS, "review_count", "review_score", "positive_share"
    )


def sentiment_context_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of positive reviews by location, device and operating system."""
    return build_sentiment_cube(read_reviews_with_logs(spark, data_dir))


def compute_sentiment_trend(reviews_df: DataFrame) -> DataFrame:
    """Compute review counts and the trailing seven-day positive share for each day with reviews."""
    daily_df = (
        reviews_df.filter(all_not_null("log_date"))
        .groupBy("log_date")
        .agg(*review_aggregates())
    )
    # Explode each day into the seven dates it contributes to, avoiding an unpartitioned window.
    exploded_df = daily_df.withColumn("ahead", explode(sequence(lit(0), lit(6))))
    is_same_day = col("ahead") == 0
    return (
        exploded_df.groupBy(date_add("log_date", "ahead").alias("log_date"))
        .agg(
            F.max(when(is_same_day, col("review_count"))).alias("review_count"),
            F.max(when(is_same_day, col("review_score"))).alias("review_score"),
            (F.sum("review_score") / F.sum("review_count")).alias("share_7_days"),
        )
        .filter(all_not_null("review_count"))
    )


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily review counts and scores, with a trailing seven-day positive share."""
    return compute_sentiment_trend(read_reviews_with_logs(spark, data_dir))


def aggregate_spend_by_sentiment_band(customers_df: DataFrame) -> DataFrame:
    """Compute buyers' total and exact median spend, banded by their share of positive reviews.

    ``customers_df`` is the customer metrics table.
    """
    count = col("review_count")
    score = col("review_score")
    band = (
        when(count == 0, "no_reviews")
        .when(score == 0, "none_positive")
        .when(score * 2 < count, "under_half")
        .when(score < count, "half_or_more")
        .otherwise("all_positive")
    )
    buyers_df = customers_df.filter(col("purchase_lines") > 0).select(
        band.alias("band"), "amount_spent"
    )
    band_stats_df = exact_quantiles(
        buyers_df,
        ["band"],
        "amount_spent",
        {"median_spend": Fraction(1, 2)},
        total="total_spend",
    )
    return band_stats_df.select(
        "band",
        col("n").alias("customers"),
        to_money("total_spend").alias("total_spend"),
        "median_spend",
    )


def spend_by_sentiment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend by sentiment band, to show whether positive reviewers spend more."""
    reviews_df = read_table(spark, data_dir, "movie_reviews")
    return aggregate_spend_by_sentiment_band(
        build_customer_metrics(reviews_df, read_table(spark, data_dir, "user_purchase"))
    )


def attach_last_purchase(reviews_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """As-of join each dated review to its author's latest sale on or before that day, if any."""
    dated_reviews_df = reviews_df.filter(all_not_null("cid", "log_date")).select(
        "id_review", "cid", "log_date"
    )
    last_daily_sale_df = (
        get_dated_sales(purchases_df)
        .groupBy("customer_id", "day")
        .agg(F.max(struct("invoice_date", "invoice_number")).alias("sale"))
        .select(customer_id_as_cid(), col("day").alias("log_date"), "sale")
    )
    return as_of_join(
        dated_reviews_df, last_daily_sale_df, ["cid"], "log_date", "sale"
    ).select(
        *dated_reviews_df.columns,
        col("sale").isNotNull().alias("verified_buyer"),
        "sale.invoice_number",
        "sale.invoice_date",
        datediff("log_date", to_date("sale.invoice_date")).alias("days_since"),
    )


def review_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reviews come from a verified buyer, and the days since the last purchase."""
    purchases_df = read_table(spark, data_dir, "user_purchase")
    return attach_last_purchase(read_reviews_with_logs(spark, data_dir), purchases_df)


def sum_spend_around_reviews(
    reviews_df: DataFrame, purchases_df: DataFrame, days: int = 30
) -> DataFrame:
    """Sum the author's net spend in the ``days`` before and after each dated review.

    Reviews are never joined directly to purchase lines. Both are aggregated to one row per author
    and day, bounding each window by the date range, and the sums are joined back to the reviews.
    """
    join_keys = ["cid", "log_date"]
    dated_reviews_df = materialize(
        reviews_df.filter(all_not_null(*join_keys)).select(
            "id_review", *join_keys, "positive_review"
        )
    )
    purchase_lines_df = purchases_df.filter(
        all_not_null("customer_id", "invoice_date")
    ).select(
        customer_id_as_cid(),
        to_date("invoice_date").alias("log_date"),
        line_amount().alias("amount"),
    )
    daily_df = (
        purchase_lines_df.unionByName(
            dated_reviews_df.select(*join_keys, lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(F.sum("amount").alias("amount"), bool_or("asked").alias("asked"))
    )
    customer_window = Window.partitionBy("cid").orderBy(unix_date("log_date"))
    rolling_spend_df = daily_df.select(
        *join_keys,
        "asked",
        to_money(F.sum("amount").over(customer_window.rangeBetween(-days, -1))).alias(
            "spend_before"
        ),
        to_money(F.sum("amount").over(customer_window.rangeBetween(1, days))).alias(
            "spend_after"
        ),
    )
    joined_df = lookup_join(
        dated_reviews_df, rolling_spend_df.filter("asked").drop("asked"), join_keys
    )
    return joined_df.select(*dated_reviews_df.columns, "spend_before", "spend_after")


def spend_around_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the author's spend before and after each review, alongside its sentiment label."""
    purchases_df = read_table(spark, data_dir, "user_purchase")
    return sum_spend_around_reviews(
        read_reviews_with_logs(spark, data_dir), purchases_df
    )
