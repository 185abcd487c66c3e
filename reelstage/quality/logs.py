"""Reports on the structure, completeness and arrival delay of the log feed."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    trunc,
    when,
)

from reelstage.functions import values, xml
from reelstage.functions.nulls import all_not_null
from reelstage.operators.ordered import quantile_from_cumulative_counts
from reelstage.operators.text import explode_for_counting
from reelstage.plans.logs import extract_fields, parse_logs
from reelstage.sources.datasets import read_table

# A log that arrives more than this many days after its log date is late.
LATE_AFTER_DAYS = 14

_MISSING_COUNTS = {
    "no_date": "log_date",
    "no_device": "device",
    "no_location": "location",
    "no_os": "os",
    "no_ip": "ip",
    "no_phone": "phone_number",
}


def count_elements(logs_df: DataFrame) -> DataFrame:
    """Return the well-formed document count, occurrences and first arrival per element ``path``.

    Logs are pre-aggregated by XML skeleton, so each distinct structure is parsed only once.
    """
    skeletons_df = logs_df.groupBy(
        xml.document_skeleton(col("log")).alias("outline")
    ).agg(count("*").alias("logs"), F.min("arrived_at").alias("arrived_at"))
    paths_df = skeletons_df.select(
        "logs", "arrived_at", xml.element_paths(col("outline")).alias("paths")
    )
    once_per_log = col("once_per_row")
    return (
        explode_for_counting(paths_df, "paths", "path")
        .groupBy("path")
        .agg(
            F.sum(when(once_per_log, col("logs"))).alias("documents"),
            F.sum(when(~once_per_log, col("logs"))).alias("occurrences"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )


def log_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every XML element in the logs and when it first appeared, to detect schema drift."""
    return count_elements(read_table(spark, data_dir, "log_reviews"))


def count_field_errors(logs_df: DataFrame) -> DataFrame:
    """Count malformed documents per file, plus invalid dates and missing fields in the rest."""
    is_well_formed = ~col("malformed")
    date_text = col("log_date")
    return (
        extract_fields(logs_df)
        .groupBy("source_file")
        .agg(
            count("*").alias("log_rows"),
            count_if("malformed").alias("malformed_rows"),
            (count(date_text) - count(values.to_date(date_text))).alias("bad_dates"),
            *(
                count_if(is_well_formed & col(field).isNull()).alias(name)
                for name, field in _MISSING_COUNTS.items()
            ),
        )
    )


def log_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality report with one row per log file."""
    return count_field_errors(read_table(spark, data_dir, "log_reviews"))


def with_delay(logs_df: DataFrame) -> DataFrame:
    """Return the parsed logs that have a date, with their arrival ``delay`` in calendar days."""
    dated_df = parse_logs(logs_df).filter(col("log_date").isNotNull())
    return dated_df.withColumn("delay", datediff(to_date("arrived_at"), "log_date"))


def measure_delays(
    logs_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count late-arriving logs and compute exact delay quantiles per month of the log date."""
    delay, log_count = col("delay"), col("logs")
    counts_df = (
        with_delay(logs_df)
        .groupBy(trunc("log_date", "month").alias("log_month"), delay)
        .agg(count("*").alias("logs"))
    )
    # Each month has one row per distinct delay in days, so the window partitions stay small.
    month_window = Window.partitionBy("log_month")
    cumulative_df = counts_df.withColumns(
        {
            "reached": F.sum(log_count).over(month_window.orderBy(delay)),
            "total": F.sum(log_count).over(month_window),
        }
    )
    cumulative_count = col("reached")
    total = col("total")
    return cumulative_df.groupBy("log_month").agg(
        F.sum(log_count).alias("logs"),
        F.sum(when(delay > late_after_days, log_count).otherwise(0)).alias("late_logs"),
        quantile_from_cumulative_counts(
            delay, cumulative_count, total, Fraction(1, 2)
        ).alias("median_days"),
        quantile_from_cumulative_counts(
            delay, cumulative_count, total, Fraction(95, 100)
        ).alias("p95_days"),
        F.max(delay).alias("max_days"),
    )


def log_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log arrival delays, which determine the lookback window for reloads."""
    return measure_delays(read_table(spark, data_dir, "log_reviews"))


def reconcile_ids(reviews_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return the ids that don't have exactly one review row and one log row, with the reason.

    Rows without an id never match and are counted together under a null id.
    """
    id_review = values.null_if_empty(col("id_review")).alias("id_review")
    combined_df = reviews_df.select(
        id_review, lit(True).alias("is_review")
    ).unionByName(logs_df.select(id_review, lit(False).alias("is_review")))
    review_rows = col("review_rows")
    log_rows = col("log_rows")
    status = (
        when(col("id_review").isNull(), "no_id")
        .when(log_rows == 0, "no_log")
        .when(review_rows == 0, "no_review")
        .when((review_rows > 1) | (log_rows > 1), "repeated")
    )
    counts_df = combined_df.groupBy("id_review").agg(
        count_if("is_review").alias("review_rows"),
        count_if(~col("is_review")).alias("log_rows"),
    )
    return counts_df.withColumn("status", status).filter(all_not_null("status"))


def review_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ids whose rows would be dropped or duplicated by joining reviews to logs."""
    return reconcile_ids(
        read_table(spark, data_dir, "movie_reviews"),
        read_table(spark, data_dir, "log_reviews"),
    )
