"""Sketch-based approximations for aggregates whose exact computation would shuffle most rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from reelstage.functions import text
from reelstage.functions.money import line_amount, money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.plans.logs import parse_logs
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure

# 2**15 HLL registers give a standard error of about 0.6% and near-exact counts at low cardinality.
_IP_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SKETCH_GROUPS = 256


def estimate_distinct_ips(logs: DataFrame) -> DataFrame:
    """Estimate distinct IPs per location and month, with location totals under null ``log_month``.

    Totals merge the monthly HyperLogLog sketches, so an IP seen in several months counts once.
    """
    monthly_sketches = (
        parse_logs(logs)
        .filter(all_not_null("log_date", "ip"))
        .groupBy("location", trunc("log_date", "month").alias("month"))
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("ip", _IP_SKETCH_BITS).alias("sketch"),
        )
    )
    exploded = monthly_sketches.withColumn(
        "log_month", explode(array("month", lit(None)))
    )
    return exploded.groupBy("location", "log_month").agg(
        F.sum("log_rows").alias("log_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate counts of distinct IP addresses in the review logs."""
    return estimate_distinct_ips(read_table(spark, data_dir, "log_reviews"))


def estimate_invoice_quantiles(purchases: DataFrame) -> DataFrame:
    """Return each country's exact invoice count and approximate p50, p90 and p99 invoice totals."""
    totals = (
        purchases.filter(col("quantity") > 0)
        .filter(all_not_null("invoice_number", "unit_price"))
        .groupBy("country", "invoice_number")
        .agg(money_sum(line_amount()).alias("total"))
    )
    quantiles = percentile_approx(
        "total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats = totals.groupBy("country").agg(
        count("*").alias("invoices"), quantiles.alias("found")
    )
    return stats.select(
        "country",
        "invoices",
        *(col("found")[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper percentiles of invoice value per country."""
    return estimate_invoice_quantiles(read_table(spark, data_dir, "user_purchase"))


def estimate_frequent_words(
    reviews: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find heavy-hitter words, excluding stop words.

    The result includes every word with a relative frequency of at least ``min_support``, and none
    below half of that.

    Each task keeps a fixed-size frequent-items sketch, regardless of vocabulary size. Sketches are
    merged into a bounded number of groups, whose top-k counts are then summed. Sketching and top-k
    truncation each undercount by less than ``min_support / 8`` of the total token count.
    """
    top_k = math.ceil(8 / min_support)
    max_items_tracked = math.ceil(32 / min_support)
    words = reviews.select(explode(text.split_tokens(col("review_str"))).alias("word"))
    top_words = call_function(
        "approx_top_k", col("word"), lit(top_k), lit(max_items_tracked)
    )
    sketch_groups = measure(
        words.filter(text.is_content_word(col("word")))
        .groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(count("*").alias("tokens"), top_words.alias("top")),
        total=F.sum("tokens"),
    )
    total_tokens = sketch_groups.metrics["total"] or 0
    return (
        sketch_groups.frame.select(inline("top"))
        .groupBy(col("item").alias("word"))
        .agg(F.sum("count").alias("occurrences"))
        .filter(col("occurrences") >= 0.75 * min_support * total_tokens)
        .withColumn("total_tokens", lit(total_tokens).cast("long"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent words across all reviews, with approximate counts."""
    return estimate_frequent_words(read_table(spark, data_dir, "movie_reviews"))
