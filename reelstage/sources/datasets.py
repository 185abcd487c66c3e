"""Reader for the shop's archive, a directory with one Parquet table per feed."""

from pyspark.sql import DataFrame, SparkSession

from reelstage import schemas

TABLE_SCHEMAS = {
    "movie_reviews": schemas.REVIEW_FEED,
    "log_reviews": schemas.LOG_FEED,
    "purchase_raw": schemas.PURCHASE_FEED,
    "user_purchase": schemas.PURCHASES,
    "review_labels": schemas.GROUND_TRUTH_LABELS,
    "review_csv_lines": schemas.FILE_LINES,
    "review_torn_lines": schemas.FILE_LINES,
    "purchase_csv_lines": schemas.FILE_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
