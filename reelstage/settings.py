"""SparkSession setup for the CLI and configuration accessors for the library."""

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.reelstage.taskRows"
BROADCAST_BYTES_KEY = "spark.reelstage.broadcastBytes"
LARGE_FILE_BYTES_KEY = "spark.reelstage.largeFileBytes"
DATABASE_URL_KEY = "spark.reelstage.databaseUrl"

_MIB = 1024 * 1024


def build_session(name: str = "reelstage") -> SparkSession:
    """Get or create a session. ``spark-submit`` sets master, memory and checkpoint directory."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * _MIB)))


def large_file_bytes(spark: SparkSession) -> int:
    """Return the size above which a CSV file is split across multiple tasks."""
    return int(spark.conf.get(LARGE_FILE_BYTES_KEY, str(16 * _MIB)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"
