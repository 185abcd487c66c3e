"""Individual steps for parsing XML logs into typed columns, each run on the full log feed.

Null or malformed documents yield nulls here; only the log job rejects files that contain them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstage import schemas
from reelstage.operators.cleaning import parse_date
from reelstage.operators.columns import flatten_struct
from reelstage.operators.xml import xml_first_text, xml_to_struct
from reelstage.plans.logs import LOG_PATHS, parse_logs
from reelstage.sources.datasets import read_table

# Elements that newer clients send and the log job doesn't stage.
FURTHER_PATHS = {
    "app_version": "log/appVersion",
    "channel": "log/session/channel",
    "proxy_ip": "log/proxy/ipAddress",
    "trace": "log/trace",
}
SESSION_PATHS = {"channel": "log/session/channel", "seconds": "log/session/seconds"}


def log_path_text(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = FURTHER_PATHS
) -> DataFrame:
    """Extract one column per XML path, at any nesting depth, from every log."""
    logs = read_table(spark, data_dir, "log_reviews")
    parsed = xml_to_struct(logs, "log", paths, "info", strict=False)
    return flatten_struct(parsed, "info", keep=["id_review"])


def log_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six standard fields of every log as raw strings, including the date."""
    return log_path_text(spark, data_dir, LOG_PATHS)


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each log's nested ``session`` element into columns alongside the review id."""
    return log_path_text(spark, data_dir, SESSION_PATHS)


def log_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each log's first ``location`` element."""
    logs = read_table(spark, data_dir, "log_reviews")
    parsed = xml_first_text(
        logs, "log", LOG_PATHS["location"], "location", strict=False
    )
    return parsed.select("id_review", "location")


def log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's raw date string alongside the parsed date used for staging."""
    raw_fields = log_field_texts(spark, data_dir)
    raw_dates = raw_fields.select(
        "id_review", col("log_date").alias("date_text"), "log_date"
    )
    return parse_date(raw_dates, "log_date")


def review_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log job's typed table directly from the archived feed, one row per input row."""
    return parse_logs(read_table(spark, data_dir, "log_reviews")).select(
        *schemas.STAGED_LOGS.names
    )
